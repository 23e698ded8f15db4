"""Streaming counts over the enriched log. Partial aggregation before the shuffle avoids hot keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tablescribe.functions.annotation import is_fallback
from tablescribe.functions.instants import HOUR, MINUTE, to_interval_string
from tablescribe.operators.dashboard import (
    build_count_panels,
    risk_histogram,
    union_panels,
)
from tablescribe.operators.events import decode_enriched_events
from tablescribe.sources.logs import Source
from tablescribe.streaming.live_view import LiveView
from tablescribe.streaming.running import DEFAULT_TRIGGER, Pace
from tablescribe.vocabulary import MESSAGE_ID


class LivePanels(LiveView):
    """Panels for the event total, the risk pie chart and both histograms. Late events are always counted.

    Only counts by bucket and risk level are stored. All panels are derived from them, so they stay consistent.
    """

    schema = "bucket timestamp, party_risk string, events bigint"
    key = ("bucket", "party_risk")

    def start(
        self,
        source: Source,
        pace: Pace = DEFAULT_TRIGGER,
        bucket_width: timedelta = HOUR,
    ) -> StreamingQuery:
        """Start updating the panels, using time buckets of ``bucket_width``."""
        return self._maintain(
            risk_histogram(self._events(source, pace, "party_risk"), bucket_width),
            source,
            pace,
        )

    def read(self) -> DataFrame:
        risk_counts = self._state()
        bucket_totals = risk_counts.groupBy("bucket").agg(
            F.sum("events").alias("events")
        )
        panels = union_panels(
            {
                **build_count_panels(risk_counts),
                "histogram": bucket_totals,
                "risk_histogram": risk_counts,
            }
        )
        return panels.select("panel", "bucket", "party_risk", "events", "share")


class BoundedHistogram(LiveView):
    """A risk histogram with bounded state: a watermark finalizes old buckets and drops very late events."""

    schema = "bucket timestamp, party_risk string, events bigint"
    key = ("bucket", "party_risk")

    def start(
        self,
        source: Source,
        pace: Pace = DEFAULT_TRIGGER,
        bucket_width: timedelta = 5 * MINUTE,
        watermark_delay: timedelta = 10 * MINUTE,
    ) -> StreamingQuery:
        """Count every event that is less than ``watermark_delay`` behind the latest event time seen so far."""
        risk_counts = (
            decode_enriched_events(self._deliveries(source, pace), ["party_risk"])
            .select(*MESSAGE_ID, "ts", "party_risk")
            .withWatermark("ts", to_interval_string(watermark_delay))
            .dropDuplicates([*MESSAGE_ID, "ts"])
            .groupBy(window("ts", to_interval_string(bucket_width)), "party_risk")
            .agg(count("*").alias("events"))
        )
        return self._maintain(
            risk_counts.withColumn("bucket", col("window.start")), source, pace
        )

    def read(self) -> DataFrame:
        return self._state()


class FallbackRate(LiveView):
    """The fraction of fallback events per sliding window, which rises when an API key fails or credit runs out."""

    schema = "window_start timestamp, events bigint, fallbacks bigint"
    key = ("window_start",)

    def start(
        self,
        source: Source,
        pace: Pace = DEFAULT_TRIGGER,
        window_duration: timedelta = 15 * MINUTE,
        slide_duration: timedelta = 5 * MINUTE,
    ) -> StreamingQuery:
        """Count events in windows of ``window_duration`` starting every ``slide_duration``, including late events."""
        events = self._events(source, pace, "dm_hint").withColumn(
            "failed", is_fallback(col("dm_hint"))
        )
        windows = events.groupBy(
            window(
                "ts",
                to_interval_string(window_duration),
                to_interval_string(slide_duration),
            )
        ).agg(count("*").alias("events"), count_if("failed").alias("fallbacks"))
        return self._maintain(
            windows.withColumn("window_start", col("window.start")), source, pace
        )

    def read(self) -> DataFrame:
        """Return the fallback rate per window. ``alarm`` is true when more than half of the events are fallbacks."""
        event_count = col("events")
        fallback_count = col("fallbacks")
        return self._state().withColumns(
            {
                "fallback_share": fallback_count / event_count,
                "alarm": fallback_count * 2 > event_count,
            }
        )
