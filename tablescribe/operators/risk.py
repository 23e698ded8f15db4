"""Analyze changes in party risk between consecutive events.

Only events rated low, medium or high are included. Other events are skipped without breaking a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    inline_outer,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tablescribe.functions.expressions import alias_columns
from tablescribe.functions.instants import SECOND, to_microseconds
from tablescribe.operators.ordered import (
    WindowMeasure,
    Slices,
    previous_value,
    running_total,
)
from tablescribe.vocabulary import GAME_KEY, RISK_LEVELS

_SAFER_LEVELS = ("low", "medium")


def risk_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration of risk transitions per campaign, including self-transitions."""
    transitions = _with_running_game_measures(
        events,
        from_risk=previous_value(col("party_risk")),
        since=previous_value(col("ts")),
    )
    elapsed_seconds = (unix_micros("ts") - unix_micros("since")) / to_microseconds(
        SECOND
    )

    def build_transition_stats(level: str) -> Column:
        is_target = col("party_risk") == level
        return struct(
            lit(level).alias("to_risk"),
            count_if(is_target).alias("transitions"),
            (count_if(is_target) / count("*")).alias("share"),
            avg(when(is_target, elapsed_seconds)).alias("mean_seconds"),
        )

    return (
        transitions.filter(col("from_risk").isNotNull())
        .groupBy("campaign", "from_risk")
        .agg(array(*map(build_transition_stats, RISK_LEVELS)).alias("moves"))
        .select("campaign", "from_risk", inline_outer("moves"))
        .filter(col("transitions") > 0)
    )


def high_risk_episodes(events: DataFrame, shortest: int = 3) -> DataFrame:
    """Find runs of at least ``shortest`` consecutive high-risk events and the risk level that ended each run."""
    is_high = col("party_risk") == "high"
    run_end_flag = (~is_high).cast("int")
    with_run_counts = _with_running_game_measures(
        events, ended=running_total(run_end_flag)
    )
    # Subtract the row's own flag so that a terminating event is grouped with the run it ends.
    runs = with_run_counts.groupBy(
        *GAME_KEY, (col("ended") - run_end_flag).alias("run")
    ).agg(
        min_by("doc_id", struct("ts", "doc_id")).alias("first_doc_id"),
        F.min("ts").alias("started_at"),
        F.max(when(is_high, col("ts"))).alias("ended_at"),
        count_if(is_high).alias("events"),
        F.max(when(~is_high, col("party_risk"))).alias("next_risk"),
    )
    episodes = runs.filter(col("events") >= shortest)
    return episodes.select(
        "first_doc_id", *GAME_KEY, "started_at", "ended_at", "events", "next_risk"
    )


def risk_outlook(events: DataFrame, horizon: int = 10) -> DataFrame:
    """Estimate each campaign's probability of reaching high risk within the next 1 to ``horizon`` events.

    Transitions are modeled as a Markov chain per campaign, with high risk as an absorbing state.
    A level with no observed outgoing transitions has a self-transition probability of 1.
    """

    def estimate_transition_probability(source: str, target: str) -> Column:
        is_source = col("from_risk") == source
        probability = try_divide(
            count_if(is_source & (col("party_risk") == target)), count_if(is_source)
        )
        return coalesce(probability, lit(float(source == target))).alias(
            f"{source}_to_{target}"
        )

    def append_next_step(acc: Column, _: Column) -> Column:
        previous_step = element_at(acc, -1)
        next_step = {
            source: col(f"{source}_to_high")
            + sum(
                col(f"{source}_to_{via}") * previous_step[via] for via in _SAFER_LEVELS
            )
            for source in _SAFER_LEVELS
        }
        return array_append(acc, struct(*alias_columns(next_step)))

    transitions = _with_running_game_measures(
        events, from_risk=previous_value(col("party_risk"))
    )
    transition_matrices = transitions.groupBy("campaign").agg(
        *(
            estimate_transition_probability(source, target)
            for source in _SAFER_LEVELS
            for target in RISK_LEVELS
        )
    )
    initial_probabilities = array(
        struct(*(lit(0.0).alias(level) for level in _SAFER_LEVELS))
    )
    probabilities = aggregate(
        sequence(lit(1), lit(horizon)), initial_probabilities, append_next_step
    )
    return (
        transition_matrices.select(
            "campaign", posexplode(probabilities).alias("horizon", "chances")
        )
        .filter(col("horizon") > 0)
        .select("campaign", "horizon", "chances.*")
        .unpivot(["campaign", "horizon"], list(_SAFER_LEVELS), "from_risk", "chance")
        .select("campaign", "from_risk", "horizon", "chance")
    )


def _with_running_game_measures(
    events: DataFrame, **measures: WindowMeasure
) -> DataFrame:
    rated_events = events.filter(col("party_risk").isin(*RISK_LEVELS)).select(
        *GAME_KEY, "ts", "doc_id", "party_risk"
    )
    return Slices.of(
        rated_events, GAME_KEY, ["ts", "doc_id"], row_id=["doc_id"]
    ).running(rated_events, **measures)
