"""Summary statistics for sessions, campaigns, characters and dice rolls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    try_divide,
    when,
)

from tablescribe.functions.annotation import is_fallback
from tablescribe.functions.clock import clock_to_seconds
from tablescribe.functions.expressions import integer_divide
from tablescribe.functions.instants import week_start
from tablescribe.functions.text import normalize_text
from tablescribe.operators.ordered import Slices, running_total
from tablescribe.operators.relational import with_totals
from tablescribe.session import staged
from tablescribe.vocabulary import GAME_KEY, RISK_LEVELS

COMBAT_ROLL_TYPES = ("attack", "damage", "saving_throw")

# Candidate clips are scored in time ranges of this many clip lengths, one window partition per range.
_CLIPS_PER_RANGE = 100


def character_key() -> Column:
    """Return the normalized character name used for matching, or null if the event has no character."""
    return nullif(normalize_text(col("character")), lit(""))


def session_summary(events: DataFrame) -> DataFrame:
    """Summarise each session's duration, characters, rolls, high-risk events and latest non-fallback hint."""
    hint = col("dm_hint")
    hint_sort_key = when((hint != "") & ~is_fallback(hint), struct("ts", "doc_id"))
    parsed = events.withColumns(
        {"t_sec": clock_to_seconds(col("event_time")), "name": character_key()}
    )
    return parsed.groupBy(*GAME_KEY).agg(
        F.count("*").alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.max("t_sec") - F.min("t_sec")).alias("game_seconds"),
        count_distinct("name").alias("characters"),
        F.count("roll").alias("rolls"),
        count_if(col("party_risk") == "high").alias("high_risk"),
        count_if(is_fallback(hint)).alias("fallbacks"),
        max_by(hint, hint_sort_key).alias("last_hint"),
    )


def campaign_overview(events: DataFrame) -> DataFrame:
    """Aggregate activity and risk at three grains: per campaign and week, per campaign, and overall."""
    risk = col("party_risk")
    # Every grain is derived from this much smaller pre-aggregate, whose shuffle Spark reuses.
    per_session = events.groupBy(
        "campaign", week_start(col("ts")).alias("week_start"), "session_id"
    ).agg(
        F.count("*").alias("events"),
        count_if(risk == "high").alias("high_risk"),
        count_if(risk.isin(*RISK_LEVELS)).alias("rated"),
    )
    metrics = [
        coalesce(F.sum("events"), lit(0)).alias("events"),
        count_distinct("session_id").alias("sessions"),
        coalesce(F.sum("high_risk"), lit(0)).alias("high_risk"),
        try_divide(F.sum("high_risk"), F.sum("rated")).alias("high_share"),
    ]
    grain = when(grouping("week_start") == 0, "week").otherwise("campaign")
    grouped = per_session.groupingSets(
        [["campaign", "week_start"], ["campaign"]], "campaign", "week_start"
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no events.
    overall = per_session.agg(lit("all").alias("grain"), *metrics)
    report = grouped.agg(grain.alias("grain"), *metrics).unionByName(
        overall, allowMissingColumns=True
    )
    return report.select(
        "grain",
        "campaign",
        "week_start",
        "events",
        "sessions",
        "high_risk",
        "high_share",
    )


def character_stats(events: DataFrame) -> DataFrame:
    """Compute each character's share of the campaign's events and their attack and damage roll statistics."""
    attack, damage = (
        when(col("roll_type") == roll_type, col("roll"))
        for roll_type in ("attack", "damage")
    )
    character_events = events.withColumn("character_key", character_key()).filter(
        col("character_key").isNotNull()
    )
    stats = character_events.groupBy("campaign", "character_key").agg(
        F.count("*").alias("events"),
        count_distinct("session_id").alias("sessions"),
        F.count(attack).alias("attack_rolls"),
        avg(attack).alias("mean_attack"),
        coalesce(F.sum(damage), lit(0)).alias("damage_total"),
    )
    return with_totals(
        staged(stats, "characters"), ["campaign"], campaign_events=F.sum("events")
    ).select(
        "campaign",
        "character_key",
        "events",
        (col("events") / col("campaign_events")).alias("spotlight"),
        "sessions",
        "attack_rolls",
        "mean_attack",
        "damage_total",
    )


def roll_distribution(events: DataFrame) -> DataFrame:
    """Compute the frequency of each result per roll type, and the share of rolls at or above that result."""
    counts = (
        events.filter(col("roll").isNotNull())
        .groupBy("roll_type", "roll")
        .agg(F.count("*").alias("events"))
    )
    histogram = staged(
        with_totals(counts, ["roll_type"], total=F.sum("events")), "rolls"
    )
    count, total = col("events"), col("total")
    return (
        Slices.of(histogram, ["roll_type"], ["roll"])
        .running(histogram, at_most=running_total(count))
        .select(
            "roll_type",
            "roll",
            "events",
            (count / total).alias("share"),
            ((total - col("at_most") + count) / total).alias("share_at_least"),
        )
    )


def best_combat_clip(events: DataFrame, seconds: int = 900) -> DataFrame:
    """Find each session's ``seconds``-long clip with the most combat events, breaking ties by earliest start.

    Each window partition holds at most one row per second of one time range, regardless of the session's event count.
    """
    start = col("start_sec")
    combat_events = events.filter(col("roll_type").isin(*COMBAT_ROLL_TYPES))
    timed_events = combat_events.select(
        *GAME_KEY, clock_to_seconds(col("event_time")).alias("start_sec"), "raw_text"
    )
    per_second = (
        timed_events.filter(start.isNotNull())
        .distinct()
        .groupBy(*GAME_KEY, "start_sec")
        .count()
    )

    # Replicate a row into the previous range if a clip starting there could include it.
    own_range, first_range = (
        integer_divide(second, seconds * _CLIPS_PER_RANGE)
        for second in (start, start - seconds)
    )
    clip_window = (
        Window.partitionBy(*GAME_KEY, "stretch")
        .orderBy("start_sec")
        .rangeBetween(0, seconds - 1)
    )
    clips = (
        per_second.withColumn("stretch", explode(sequence(first_range, own_range)))
        .withColumn("clip_events", F.sum("count").over(clip_window))
        .filter(col("stretch") == own_range)
    )
    best_clips = clips.groupBy(*GAME_KEY).agg(
        max_by(start, struct("clip_events", -start)).alias("start_sec"),
        F.max("clip_events").alias("clip_events"),
        F.sum("count").alias("session_events"),
    )
    return best_clips.select(
        *GAME_KEY,
        "start_sec",
        (start + seconds).alias("end_sec"),
        "clip_events",
        "session_events",
    )
