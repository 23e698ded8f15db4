"""Game master dashboard panels built from stored events: feeds, counts, pie charts and histograms.

Values are not normalized or deduplicated. Nulls form their own group, and repeated utterances are all counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tablescribe.functions.clock import clock_to_seconds
from tablescribe.functions.instants import MINUTE, bucket_start, to_microseconds
from tablescribe.operators.ordered import Slices, row_number, running_total
from tablescribe.operators.relational import top_n_per_group, with_share, with_totals
from tablescribe.session import staged
from tablescribe.vocabulary import FEED_FIELDS

# Larger than any game clock value, so events without one sort last.
_MISSING_CLOCK_SENTINEL = 2**62


def filter_events(events: DataFrame, **filters: object) -> DataFrame:
    """Return the events whose columns equal the given values."""
    return events.filter(
        reduce(and_, (col(name) == value for name, value in filters.items()), lit(True))
    )


def get_latest_timestamp(events: DataFrame) -> Column:
    """Return the maximum ``ts`` as a literal, so time filters that use it can be pushed down to the scan."""
    (max_micros,) = events.agg(unix_micros(F.max("ts"))).first()
    return timestamp_micros(lit(max_micros).cast("bigint"))


def in_time_range(lookback: timedelta, now: Column) -> Column:
    """Return a predicate for ``ts`` between ``now - lookback`` and ``now``, inclusive."""
    return col("ts").between(
        timestamp_micros(unix_micros(now) - to_microseconds(lookback)), now
    )


def filter_recent_events(
    events: DataFrame, now: Column, minutes: Sequence[int] = (15, 30, 60)
) -> DataFrame:
    """Return recent events numbered in processing order, each tagged with its shortest matching range in ``minutes``."""
    recent = events.filter(in_time_range(max(minutes) * MINUTE, now))
    shortest_range = coalesce(
        *(
            when(in_time_range(length * MINUTE, now), length)
            for length in sorted(minutes)
        )
    )
    numbered = Slices.of(recent, [], ["ts", "doc_id"]).running(
        recent, feed_pos=row_number()
    )
    return numbered.select(
        "doc_id", "feed_pos", shortest_range.alias("range_minutes"), "ts", *FEED_FIELDS
    )


def event_feed(events: DataFrame, by: str = "campaign", length: int = 20) -> DataFrame:
    """Return the latest ``length`` events for each value of the ``by`` column."""
    latest_events = top_n_per_group(
        events, [by], [desc("ts"), desc("doc_id")], length, "feed_pos"
    )
    return latest_events.select(by, "feed_pos", "doc_id", "ts", *FEED_FIELDS)


def with_feed_position(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``t_sec`` and ``feed_pos``, the row number within each group by game clock, then processing order."""
    timed = events.withColumn("t_sec", clock_to_seconds(col("event_time")))
    timed = timed.withColumn(
        "game_order", coalesce("t_sec", lit(_MISSING_CLOCK_SENTINEL))
    )
    slices = Slices.of(timed, by, ["game_order", "ts", "doc_id"], row_id=["doc_id"])
    return slices.running(timed, feed_pos=row_number()).drop("game_order")


def session_feed(events: DataFrame) -> DataFrame:
    """Return each session's events, numbered in game clock order."""
    return with_feed_position(events, ["session_id"]).select(
        "doc_id", "session_id", "feed_pos", "t_sec", *FEED_FIELDS
    )


def total_events(events: DataFrame) -> DataFrame:
    """Return a single row with the total event count."""
    return events.agg(count("*").alias("events"))


def risk_distribution(
    events: DataFrame, by: Sequence[str] = ("campaign",)
) -> DataFrame:
    """Return the event count and share of each risk level per group, or overall if ``by`` is empty."""
    risk_counts = events.groupBy(*by, "party_risk").agg(count("*").alias("events"))
    counts_with_totals = with_totals(risk_counts, by, total_events=F.sum("events"))
    return counts_with_totals.withColumn("share", col("events") / col("total_events"))


def histogram(
    events: DataFrame, bucket_width: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Count batch or streaming events per epoch-aligned ``bucket`` and group. Empty buckets are omitted."""
    return events.groupBy(
        bucket_start(col("ts"), bucket_width).alias("bucket"), *by
    ).agg(count("*").alias("events"))


def event_histogram(events: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Count events per bucket and add a running total."""
    counts = staged(histogram(events, bucket_width), "buckets")
    return Slices.of(counts, [], ["bucket"]).running(
        counts, total_events=running_total(col("events"))
    )


def risk_histogram(events: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Count events per bucket and risk level for the stacked bar chart."""
    return histogram(events, bucket_width, ["party_risk"])


def build_count_panels(bucket_counts: DataFrame) -> dict[str, DataFrame]:
    """Build the total and risk panels from the risk histogram to avoid a second scan of the events."""
    event_count = coalesce(F.sum("events"), lit(0)).alias("events")
    return {
        "total": bucket_counts.agg(event_count),
        "risk": with_share(
            bucket_counts.groupBy("party_risk").agg(event_count), [], "events"
        ),
    }


def union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Union the panels, tagging each row with its ``panel`` name. Missing columns are filled with nulls."""
    tagged = [df.withColumn("panel", lit(name)) for name, df in panels.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def dashboard_snapshot(
    events: DataFrame,
    now: Column,
    lookback: timedelta,
    bucket_width: timedelta,
    feed_length: int = 500,
) -> DataFrame:
    """Build the total, risk, histogram and feed panels for the ``lookback`` period ending at ``now``."""
    recent = events.filter(in_time_range(lookback, now))
    newest_first = [desc("ts"), desc("doc_id")]
    # This unpartitioned window runs after the limit, so its input is bounded.
    feed_pos = F.row_number().over(Window.orderBy(*newest_first))
    feed = (
        recent.orderBy(*newest_first)
        .limit(feed_length)
        .select(feed_pos.alias("feed_pos"), *FEED_FIELDS)
    )
    return _build_all_panels(risk_histogram(recent, bucket_width), feed)


def build_recent_panels(events: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Build the total, risk and histogram panels, plus a feed of all input events, oldest first."""
    numbered = Slices.of(events, [], ["ts", "doc_id"]).running(
        events, feed_pos=row_number()
    )
    return _build_all_panels(
        risk_histogram(events, bucket_width), numbered.select("feed_pos", *FEED_FIELDS)
    )


def _build_all_panels(bucket_counts: DataFrame, feed: DataFrame) -> DataFrame:
    panels = union_panels(
        {**build_count_panels(bucket_counts), "histogram": bucket_counts, "feed": feed}
    )
    detail_columns = (name for name in FEED_FIELDS if name != "party_risk")
    return panels.select(
        "panel", "bucket", "party_risk", "feed_pos", "events", "share", *detail_columns
    )
