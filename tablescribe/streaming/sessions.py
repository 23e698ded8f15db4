"""Per-session live views: the latest events and gap-based session windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tablescribe.functions.instants import MINUTE, bucket_start, to_microseconds
from tablescribe.operators.events import decode_enriched_events
from tablescribe.operators.relational import top_n_per_group
from tablescribe.sources.logs import Source
from tablescribe.sources.versioned import BatchId
from tablescribe.streaming.live_view import LiveView
from tablescribe.streaming.running import DEFAULT_TRIGGER, Pace
from tablescribe.vocabulary import FEED_FIELDS, MESSAGE_ID


class SessionFeed(LiveView):
    """The latest events of each session, ordered by event time even when they arrive late.

    The overall top N is contained in the union of each batch's top N, so a batch writes only those rows.
    No other state is needed: a redelivered event is simply deduplicated and ranked again.
    """

    schema = """
        msg_offset bigint, topic_partition int, session_id string, ts timestamp,
        event_time string, character string, action string, party_risk string, dm_hint string
    """
    key = ("session_id",)
    length = 5

    def start(self, source: Source, pace: Pace = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start the query that maintains the feed."""
        events = decode_enriched_events(
            self._deliveries(source, pace), ["session_id", *FEED_FIELDS]
        )
        return self._maintain(events, source, pace)

    def read(self) -> DataFrame:
        return self._state().select(
            "msg_offset", "session_id", "feed_pos", "ts", *FEED_FIELDS
        )

    def _record(self, changes: DataFrame, batch: BatchId) -> None:
        super()._record(self._fold(changes), batch)

    def _fold(self, changes: DataFrame) -> DataFrame:
        newest_first = [desc(name) for name in ("ts", *MESSAGE_ID)]
        return top_n_per_group(
            changes.dropDuplicates(list(MESSAGE_ID)),
            self.key,
            newest_first,
            self.length,
            "feed_pos",
        )


class Sittings(LiveView):
    """Gap-based session windows for each session ID. A late event may extend a window or merge two.

    ``session_window`` would either need a watermark that drops late events or write every window in
    every batch. Instead, the stream aggregates into time buckets as long as the maximum gap. A bucket
    cannot span two windows, so readers only have to merge adjacent buckets.
    """

    schema = """
        session_id string, slot timestamp, started_at timestamp, ended_at timestamp, events bigint, high_risk bigint
    """
    key = ("session_id", "slot")
    longest_pause = 30 * MINUTE

    def start(self, source: Source, pace: Pace = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start the query that maintains the session windows."""
        events = self._events(source, pace, "session_id", "party_risk")
        buckets = events.groupBy(
            "session_id", bucket_start(col("ts"), self.longest_pause).alias("slot")
        ).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("events"),
            count_if(col("party_risk") == "high").alias("high_risk"),
        )
        return self._maintain(buckets, source, pace)

    def read(self) -> DataFrame:
        # One row per bucket, so the window partition size is bounded by the time span, not the event count.
        window_spec = Window.partitionBy("session_id").orderBy("slot")
        gap_micros = unix_micros("started_at") - unix_micros(
            lag("ended_at").over(window_spec)
        )
        buckets = self._state().withColumn(
            "after_break", gap_micros > to_microseconds(self.longest_pause)
        )
        sessionized = buckets.withColumn(
            "sitting", count_if("after_break").over(window_spec)
        )
        session_windows = sessionized.groupBy("session_id", "sitting").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("high_risk").alias("high_risk"),
        )
        return session_windows.drop("sitting")
