"""Low-cost approximate aggregations using mergeable sketches with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tablescribe.functions.instants import utc_date
from tablescribe.functions.text import normalize_text

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
_DAYS_IN_WEEK = 7

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_PERCENTILES = (50, 95, 99)


def approx_active_sessions(events: DataFrame) -> DataFrame:
    """Estimate distinct active sessions and campaigns per day and over a trailing 7-day window."""
    metric_columns = {"sessions": "session_id", "campaigns": "campaign"}

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
        )

    daily_sketches = events.groupBy(utc_date(col("ts")).alias("day")).agg(
        count("*").alias("events"),
        *(
            build_hll_sketch(column).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    exploded = daily_sketches.withColumn(
        "later", explode(sequence(lit(0), lit(_DAYS_IN_WEEK - 1)))
    )
    is_same_day = col("later") == 0
    report = exploded.groupBy(date_add("day", "later").alias("event_date")).agg(
        F.sum(when(is_same_day, col("events"))).alias("events"),
        *(
            F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
            for name in metric_columns
        ),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
            for name in metric_columns
        ),
    )
    return report.filter(col("events").isNotNull())


def approx_call_latency(responses: DataFrame) -> DataFrame:
    """Return the call count, maximum latency and approximate latency percentiles per model and day."""
    quantiles = percentile_approx(
        "latency_ms", [percentile / 100 for percentile in _PERCENTILES], _RANK_ACCURACY
    )
    return responses.groupBy(
        utc_date(col("finished_at")).alias("call_date"), "model_name"
    ).agg(
        count("*").alias("calls"),
        F.max("latency_ms").alias("max_ms"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(_PERCENTILES)
        ),
    )


def approx_frequent_utterances(
    messages: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every phrase with a relative frequency of at least ``min_support``, and none below half of that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the message count. This one
    is sized to keep the error under ``min_support / 4``, and reports estimates of at least ``0.75 * min_support``.
    """
    phrases = messages.select(normalize_text(col("text")).alias("phrase")).filter(
        col("phrase") != ""
    )
    top_k = math.ceil(2 / min_support)
    num_counters = math.ceil(16 / min_support)
    summary = phrases.agg(
        call_function(
            "approx_top_k", col("phrase"), lit(top_k), lit(num_counters)
        ).alias("top"),
        count("*").alias("total_messages"),
    )
    estimates = summary.select(
        inline("top").alias("phrase", "estimated_messages"), "total_messages"
    )
    return estimates.filter(
        col("estimated_messages") >= 0.75 * min_support * col("total_messages")
    )
