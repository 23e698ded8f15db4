"""Read-only reports over the event stores written by streaming and backfill jobs. No report calls a model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from tablescribe.functions.annotation import is_fallback
from tablescribe.operators import aliases, dashboard, quality, recaps, risk
from tablescribe.operators.events import decode_enriched_events, utterance_digest
from tablescribe.operators.relational import null_safe_join
from tablescribe.session import staged
from tablescribe.sources.stores import EventStores
from tablescribe.vocabulary import FEED_FIELDS, GAME_KEY, MESSAGE_ID, UTTERANCE_ID

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "filter_events": lambda events: events.select(
        "doc_id", "ts", "session_id", *FEED_FIELDS
    ),
    "event_feed": dashboard.event_feed,
    "session_feed": dashboard.session_feed,
    "total_events": dashboard.total_events,
    "risk_distribution": dashboard.risk_distribution,
    "session_summary": recaps.session_summary,
    "campaign_overview": recaps.campaign_overview,
    "character_stats": recaps.character_stats,
    "character_aliases": aliases.character_aliases,
    "roll_distribution": recaps.roll_distribution,
    "best_combat_clip": recaps.best_combat_clip,
    "risk_transitions": risk.risk_transitions,
    "high_risk_episodes": risk.high_risk_episodes,
    "risk_outlook": risk.risk_outlook,
    "annotation_audit": quality.annotation_audit,
    "field_top_values": quality.field_top_values,
}


def build_report(
    stores: EventStores, name: str, pattern: str = "*", **filters: object
) -> DataFrame:
    """Build one of the ``REPORTS`` from events in the matching stores that satisfy the equality ``filters``."""
    return REPORTS[name](dashboard.filter_events(stores.read(pattern), **filters))


def get_session_events(
    stores: EventStores, pattern: str = "*", **filters: object
) -> DataFrame:
    """Return events matching the equality ``filters``, with ``feed_pos`` and totals computed over the whole game."""
    events = stores.read(pattern)
    filtered_events = dashboard.filter_events(
        dashboard.with_feed_position(events, GAME_KEY), **filters
    )
    # Events that did not come through the stream have no status header, so check their dm_hint instead.
    is_failed = coalesce(
        col("headers")["status"] == "fallback", is_fallback(col("dm_hint"))
    )
    totals = events.groupBy(*GAME_KEY).agg(
        count("*").alias("session_events"),
        count_if(is_failed).alias("session_fallbacks"),
    )
    # Stage the totals: Spark can split a skewed join partition only if neither side comes directly from an aggregate.
    return null_safe_join(filtered_events, staged(totals, "games"), GAME_KEY)


def reconcile(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile an enriched log against stored events.

    Returns ``published``, ``stored``, ``missing`` and ``surplus`` event counts per game. Counts are compared per
    utterance, so surplus events never mask missing ones. ``reload_offset`` is the first offset at which an
    utterance with missing events was published.
    """
    utterance_key = utterance_digest().alias("utterance")
    messages = (
        decode_enriched_events(deliveries, UTTERANCE_ID)
        .select(*GAME_KEY, utterance_key, *MESSAGE_ID)
        .distinct()
    )
    combined = messages.unionByName(
        events.select(*GAME_KEY, utterance_key), allowMissingColumns=True
    )
    counts = combined.groupBy("utterance", *GAME_KEY).agg(
        count("msg_offset").alias("published"),
        count_if(col("msg_offset").isNull()).alias("stored"),
        F.min("msg_offset").alias("first_offset"),
    )
    count_diff = col("published") - col("stored")
    return counts.groupBy(*GAME_KEY).agg(
        F.sum("published").alias("published"),
        F.sum("stored").alias("stored"),
        F.sum(greatest(count_diff, lit(0))).alias("missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus"),
        F.min(when(count_diff > 0, col("first_offset"))).alias("reload_offset"),
    )
