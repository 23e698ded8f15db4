"""Replay archived logs through the live views, restarting halfway, and return each view's final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path, staged
from tablescribe.sources.tables import stream_table
from tablescribe.streaming.alerts import HighRiskAlerts
from tablescribe.streaming.dashboard import RecentDashboard, get_latest_arrival_time
from tablescribe.streaming.overdue import OverdueMessages
from tablescribe.streaming.panels import BoundedHistogram, FallbackRate, LivePanels
from tablescribe.streaming.running import CATCH_UP_TRIGGER, await_queries
from tablescribe.streaming.sessions import SessionFeed, Sittings
from tablescribe.streaming.store_loader import start_store_loader

_EventView = (
    LivePanels
    | BoundedHistogram
    | FallbackRate
    | SessionFeed
    | Sittings
    | HighRiskAlerts
)


def live_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the total count, risk distribution and both hourly histograms as events arrive."""
    return _run_live_view(spark, data_dir, LivePanels)


def live_histogram_late_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a risk histogram with five-minute buckets, using a ten-minute watermark to bound state."""
    return _run_live_view(spark, data_dir, BoundedHistogram)


def live_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the fallback rate over a 15-minute window to detect model failures during play."""
    return _run_live_view(spark, data_dir, FallbackRate)


def live_session_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest five events per session with their hints."""
    return _run_live_view(spark, data_dir, SessionFeed)


def live_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into session windows per session ID, splitting on gaps longer than 30 minutes."""
    return _run_live_view(spark, data_dir, Sittings)


def live_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a party has three consecutive high-risk events."""
    return _run_live_view(spark, data_dir, HighRiskAlerts, in_waves=False)


def live_overdue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the raw stream against the model call stream and list messages with no response within 30 seconds."""
    view = OverdueMessages(spark, new_scratch_path(spark, "view"))
    calls = stream_table(
        spark, data_dir, "model_responses", spark.sparkContext.defaultParallelism
    )
    inputs.run_with_restart(
        inputs.read_raw_log(spark, data_dir),
        lambda log: [view.start(log, calls, CATCH_UP_TRIGGER)],
    )
    return view.read()


def live_recent_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a single dashboard of the last 15 minutes as the log is loaded, and return the final snapshot."""
    stores = inputs.create_empty_stores(spark)
    checkpoint_path = new_scratch_path(spark, "progress")
    dashboard = RecentDashboard(
        stores, clock=lambda: get_latest_arrival_time(stores.read())
    )
    for log in inputs.load_log_in_halves(inputs.read_enriched_log(spark, data_dir)):
        await_queries(
            start_store_loader(
                spark, log, stores, checkpoint_path, pace=CATCH_UP_TRIGGER
            )
        )
        panels = staged(dashboard.panels(), "panels")
    return panels


def _run_live_view(
    spark: SparkSession, data_dir: str, kind: type[_EventView], in_waves: bool = True
) -> DataFrame:
    view = kind(spark, new_scratch_path(spark, "view"))
    trigger, segment_rows = (
        (inputs.bounded_batch_pace(spark), inputs.BATCH_ROWS_PER_CORE)
        if in_waves
        else (CATCH_UP_TRIGGER, None)
    )
    inputs.run_with_restart(
        inputs.read_enriched_log(spark, data_dir),
        lambda log: [view.start(log, trigger)],
        segment_rows,
    )
    return view.read()
