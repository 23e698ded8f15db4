"""A periodically refreshed dashboard over a rolling time window of the event stores."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tablescribe.functions.instants import MINUTE, SECOND
from tablescribe.operators.dashboard import build_recent_panels, in_time_range
from tablescribe.session import short_lived_tables, create_temp_dir
from tablescribe.sources.stores import EventStores
from tablescribe.streaming.running import Pace, for_each_batch
from tablescribe.vocabulary import DEFAULT_STORE

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def get_latest_arrival_time(events: DataFrame) -> datetime:
    """Return the latest arrival time in ``events``, for use as the clock when replaying a log."""
    (latest_micros,) = events.agg(unix_micros(F.max("sent_at"))).first()
    return _EPOCH + timedelta(microseconds=latest_micros or 0)


@dataclass(frozen=True, eq=False)
class RecentDashboard:
    """Panels covering the last ``span`` of events in the stores matching ``pattern``, which need not exist yet."""

    stores: EventStores
    pattern: str = f"{DEFAULT_STORE}*"
    span: timedelta = 15 * MINUTE
    width: timedelta = MINUTE
    clock: Callable[[], datetime] = wall_clock

    def panels(self) -> DataFrame:
        """Build all panels from a single snapshot of the stores, reading only the dates in range."""
        now = self.clock().astimezone(UTC)
        events = self.stores.read(
            self.pattern, since=(now - self.span).date(), until=now.date()
        )
        return build_recent_panels(
            events.filter(in_time_range(self.span, lit(now))), self.width
        )

    def start(
        self,
        spark: SparkSession,
        render: Callable[[DataFrame], None],
        refresh_interval: timedelta = 5 * SECOND,
    ) -> StreamingQuery:
        """Call ``render`` with the panels every ``refresh_interval``, even if there are no new events."""

        def on_tick(*_: object) -> None:
            with short_lived_tables():
                render(self.panels())

        ticks = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return Pace(refresh_interval).start(
            spark, for_each_batch(ticks, on_tick), create_temp_dir(spark, "ticks")
        )
