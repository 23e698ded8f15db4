"""Reports on model calls: failures, cost, consistency and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from tablescribe.functions.annotation import HTTP_OK
from tablescribe.functions.instants import (
    MINUTE,
    bucket_start,
    to_microseconds,
    utc_date,
)
from tablescribe.operators.messages import deduplicate_messages, join_by_message
from tablescribe.operators.ordered import Slices, running_total
from tablescribe.operators.parsing import (
    TOKEN_KINDS,
    parse_annotation,
    with_reply,
    with_tokens,
    with_verdict,
)
from tablescribe.operators.relational import null_safe_join, with_share
from tablescribe.session import staged
from tablescribe.vocabulary import MESSAGE_ID, RISK_LEVELS

_TOKENS_PER_PRICE_UNIT = 1_000_000
_VERDICTS = ("dropped", *RISK_LEVELS, "unrated")


def model_failure_report(responses: DataFrame) -> DataFrame:
    """Count calls per day, model and outcome, distinguishing auth or billing errors from malformed replies."""
    status = col("http_status")
    outcome = (
        when(col("keep").isNotNull(), "ok")
        .when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, concat(lit("http_"), status.cast("string")))
        .when(col("reply").isNull(), "bad_body")
        .otherwise("bad_reply")
    )
    classified = with_verdict(with_reply(responses), "reply").withColumn(
        "outcome", outcome
    )
    calls = classified.select(
        utc_date(col("finished_at")).alias("call_date"), "model_name", "outcome"
    )
    counts = calls.groupBy(*calls.columns).agg(count("*").alias("calls"))
    return with_share(counts, ["call_date", "model_name"], "calls")


def model_outages(responses: DataFrame) -> DataFrame:
    """Find each model's outages: consecutive minutes in which more than half of its calls failed."""
    is_failed = ~col("http_status").eqNullSafe(HTTP_OK)
    per_minute = responses.groupBy(
        "model_name", bucket_start(col("finished_at"), MINUTE).alias("minute")
    ).agg(count("*").alias("calls"), count_if(is_failed).alias("failed_calls"))
    # With one row per minute, the window size is bounded by the time range, regardless of call volume.
    row_num = (
        row_number()
        .over(Window.partitionBy("model_name").orderBy("minute"))
        .cast("bigint")
    )
    outage_minutes = per_minute.filter(col("failed_calls") * 2 > col("calls"))
    runs = outage_minutes.withColumn(
        "run", unix_micros("minute") - row_num * to_microseconds(MINUTE)
    )
    outages = runs.groupBy("model_name", "run").agg(
        F.min("minute").alias("started_at"),
        (F.max("minute") + expr("INTERVAL 1 MINUTE")).alias("ended_at"),
        F.sum("calls").alias("calls"),
        F.sum("failed_calls").alias("failed_calls"),
    )
    return outages.drop("run")


def model_cost(
    responses: DataFrame, deliveries: DataFrame, prices: DataFrame
) -> DataFrame:
    """Report token usage and cost in cents per campaign and model, breaking out repeat calls for a message."""
    per_model = (
        with_tokens(responses)
        .fillna(0, list(TOKEN_KINDS))
        .groupBy(*MESSAGE_ID, "model_name")
        .agg(
            count("*").alias("calls"),
            F.min("call_id").alias("first_call"),
            *(F.sum(name).alias(name) for name in TOKEN_KINDS),
            *(min_by(name, "call_id").alias(f"first_{name}") for name in TOKEN_KINDS),
        )
    )
    # This window stays small: each message is already aggregated to one row per model.
    has_first_call = col("first_call") == F.min("first_call").over(
        Window.partitionBy(*MESSAGE_ID)
    )
    campaigns = deduplicate_messages(deliveries, ["campaign"]).select(
        *MESSAGE_ID, "campaign"
    )
    usage = join_by_message(
        per_model.withColumn("came_first", has_first_call), campaigns, "left"
    )

    def sum_repeats(name: str, first_value: Column) -> Column:
        return F.sum(
            col(name) - when(col("came_first"), first_value).otherwise(0)
        ).alias(f"repeat_{name}")

    def compute_cost_cents(prefix: str) -> Column:
        cost = expr(
            f"double({prefix}input_tokens) * input_cents + double({prefix}output_tokens) * output_cents"
        )
        return cost / _TOKENS_PER_PRICE_UNIT

    totals = usage.groupBy("campaign", "model_name").agg(
        *(F.sum(name).alias(name) for name in ("calls", *TOKEN_KINDS)),
        sum_repeats("calls", lit(1)),
        *(sum_repeats(name, col(f"first_{name}")) for name in TOKEN_KINDS),
    )
    return totals.join(prices, "model_name", "left").select(
        "campaign",
        "model_name",
        "calls",
        "repeat_calls",
        *TOKEN_KINDS,
        compute_cost_cents("").alias("cost_cents"),
        compute_cost_cents("repeat_").alias("repeat_cents"),
    )


def estimate_backfill(
    utterances: DataFrame, responses: DataFrame, prices: DataFrame
) -> DataFrame:
    """Estimate the cost and serial runtime of one call per utterance, for each session and priced model.

    Estimates are based on the model's past calls that report token usage (``history_calls``), and are null without any.
    """
    means = (avg(name).alias(name) for name in (*TOKEN_KINDS, "latency_ms"))
    history = (
        with_tokens(responses).dropna(subset=list(TOKEN_KINDS)).groupBy("model_name")
    )
    rate_sql = f"""struct(
        model_name,
        coalesce(calls, 0) AS history_calls,
        (input_tokens * input_cents + output_tokens * output_cents) / {_TOKENS_PER_PRICE_UNIT} AS cents,
        latency_ms / 1000 AS seconds
    )"""
    # Safe to collect into one array: the price table has one row per model, regardless of archive size.
    rates = prices.join(
        history.agg(count("*").alias("calls"), *means), "model_name", "left"
    )
    sessions = utterances.groupBy("session_id").agg(count("*").alias("calls"))
    session_rates = sessions.withColumn(
        "rates", rates.agg(collect_list(expr(rate_sql))).scalar()
    )
    return session_rates.select("session_id", "calls", inline("rates")).selectExpr(
        "session_id",
        "model_name",
        "calls",
        "history_calls",
        "calls * cents AS cost_cents",
        "calls * seconds AS serial_seconds",
    )


def repeated_call_agreement(responses: DataFrame) -> DataFrame:
    """Count each (first verdict, last verdict) pair among messages annotated more than once."""
    annotated = parse_annotation(with_reply(responses), "reply", ["party_risk"]).filter(
        col("annotation").isNotNull()
    )
    risk = col("annotation.party_risk")
    labels = lit(list(_VERDICTS))
    label = (
        when(~col("annotation.keep"), "dropped")
        .when(risk.isin(*RISK_LEVELS), risk)
        .otherwise("unrated")
    )
    # Encode verdicts as integers to get a hash aggregate; strings would force a sort aggregate.
    encoded = annotated.withColumn("verdict", array_position(labels, label).cast("int"))
    per_message = encoded.groupBy(*MESSAGE_ID).agg(
        count("*").alias("calls"),
        element_at(labels, min_by("verdict", "call_id")).alias("first_verdict"),
        element_at(labels, max_by("verdict", "call_id")).alias("last_verdict"),
    )
    verdict_pairs = per_message.filter(col("calls") > 1).groupBy(
        "first_verdict", "last_verdict"
    )
    return with_share(verdict_pairs.agg(count("*").alias("messages")), [], "messages")


def enrichment_latency(
    deliveries: DataFrame,
    responses: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact percentiles of the latency from sending a message to its first response, per day and model.

    Spark's built-in exact percentile holds a whole group in memory. This instead computes a
    cumulative count over the distinct latencies, in slices.
    """
    group_keys = ["sent_date", "model_name"]
    first_calls = responses.groupBy(*MESSAGE_ID).agg(
        min_by(struct("model_name", "finished_at"), "call_id").alias("first")
    )
    latencies = join_by_message(_get_first_send_times(deliveries), first_calls).select(
        utc_date(col("sent_at")).alias("sent_date"),
        "first.model_name",
        (unix_micros("first.finished_at") - unix_micros("sent_at")).alias("wait_us"),
    )
    counts = staged(latencies.groupBy(*group_keys, "wait_us").count(), "waits")
    cumulative = Slices.of(counts, group_keys, ["wait_us"]).running(
        counts, reached=running_total(col("count"))
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("reached") * 100 >= col("total") * percent
        return F.min(when(reaches_percentile, col("wait_us"))).alias(f"p{percent}_us")

    totals = staged(
        counts.groupBy(*group_keys).agg(F.sum("count").alias("total")), "totals"
    )
    return (
        null_safe_join(cumulative, totals, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max("total").alias("messages"),
            *map(compute_percentile, percentiles),
            F.max("wait_us").alias("max_us"),
        )
    )


def enrichment_backlog(deliveries: DataFrame, responses: DataFrame) -> DataFrame:
    """Count sent, answered and pending messages per topic partition and minute."""
    first_responses = responses.groupBy(*MESSAGE_ID).agg(
        F.min("finished_at").alias("answered_at")
    )
    dequeued_at = when(
        col("answered_at").isNotNull(), greatest("answered_at", "sent_at")
    )
    queue_events = (
        join_by_message(_get_first_send_times(deliveries), first_responses, "left")
        .select(
            "topic_partition",
            col("sent_at").alias("sent"),
            dequeued_at.alias("answered"),
        )
        .unpivot("topic_partition", ["sent", "answered"], "move", "at")
        .filter(col("at").isNotNull())
    )
    per_minute = queue_events.groupBy(
        "topic_partition", bucket_start(col("at"), MINUTE).alias("bucket")
    ).agg(
        *(
            count_if(col("move") == event_type).alias(event_type)
            for event_type in ("sent", "answered")
        )
    )
    # With one row per minute, the window size is bounded by the time range, regardless of message volume.
    window = (
        Window.partitionBy("topic_partition")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_minute.withColumn(
        "backlog", F.sum(col("sent") - col("answered")).over(window)
    )


def _get_first_send_times(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*MESSAGE_ID).agg(F.min("sent_at").alias("sent_at"))
