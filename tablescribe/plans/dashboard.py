"""Plans for the game master's dashboard: feeds, searches, counts and charts of stored events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablescribe.functions import clock
from tablescribe.functions.instants import HOUR, MINUTE
from tablescribe.jobs.indexing import SearchIndex
from tablescribe.operators import dashboard, search
from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path
from tablescribe.sources.stores import matches_store_pattern
from tablescribe.vocabulary import DEFAULT_CAMPAIGN, FEED_FIELDS

SEARCHES = ("drago rame", "trappola veleno", "fuga ponte crollato")


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "enriched*",
    span: timedelta = HOUR,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Compute all panels over the most recent ``span`` of events in stores matching ``pattern``."""
    events = inputs.events(spark, data_dir).filter(matches_store_pattern(pattern))
    return dashboard.dashboard_snapshot(
        events, dashboard.get_latest_timestamp(events), span, width
    )


def filter_events(
    spark: SparkSession,
    data_dir: str,
    campaign: str = DEFAULT_CAMPAIGN,
    party_risk: str = "high",
) -> DataFrame:
    """Filter events by campaign and risk level."""
    matching_events = dashboard.filter_events(
        inputs.events(spark, data_dir), campaign=campaign, party_risk=party_risk
    )
    return matching_events.select("doc_id", "ts", "session_id", *FEED_FIELDS)


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events from the archive's last 15, 30 and 60 minutes in processing order."""
    events = inputs.events(spark, data_dir)
    return dashboard.filter_recent_events(
        events, now=dashboard.get_latest_timestamp(events)
    )


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 events per campaign with their hints."""
    return dashboard.event_feed(inputs.events(spark, data_dir))


def session_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's events in game order, regardless of processing order."""
    return dashboard.session_feed(inputs.events(spark, data_dir))


def clock_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's offset into its recording in seconds, for seeking in a media player."""
    seconds = clock.clock_to_seconds(col("event_time"))
    return inputs.events(spark, data_dir).select(
        "doc_id", "event_time", seconds.alias("t_sec")
    )


def search_events(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("Trappola", "furtività", "20"),
) -> DataFrame:
    """Find events that contain any of the given terms."""
    matching_events = search.search_events(inputs.events(spark, data_dir), terms)
    return matching_events.select(
        "doc_id", "matched_terms", "session_id", *search.SEARCHED_FIELDS
    )


def search_ranked(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES
) -> DataFrame:
    """Return the 100 most relevant events for each search query."""
    return search.search_ranked(inputs.events(spark, data_dir), searches)


def search_indexed(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES
) -> DataFrame:
    """Build a full-text index of the archive, then run the :func:`search_ranked` queries without rescanning text."""
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    index.rebuild(inputs.events(spark, data_dir))
    return index.search(searches)


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events across all stores."""
    return dashboard.total_events(inputs.events(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's all-time risk distribution for the pie chart."""
    return dashboard.risk_distribution(inputs.events(spark, data_dir))


def event_histogram(
    spark: SparkSession, data_dir: str, width: timedelta = MINUTE
) -> DataFrame:
    """Count all archived events per time bucket, with a running total."""
    return dashboard.event_histogram(inputs.events(spark, data_dir), width)


def risk_histogram(
    spark: SparkSession, data_dir: str, width: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count all archived events per time bucket and risk level for the stacked bar chart."""
    return dashboard.risk_histogram(inputs.events(spark, data_dir), width)
