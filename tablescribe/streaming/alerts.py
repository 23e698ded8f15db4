"""Alert the game master as soon as a party has several consecutive high-risk events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_position, col, element_at, reverse
from pyspark.sql.streaming import StreamingQuery

from tablescribe.operators.events import decode_enriched_events
from tablescribe.operators.ordered import Slices
from tablescribe.session import cached
from tablescribe.sources.logs import Source
from tablescribe.streaming.repeats import NewBatch, for_each_new_batch
from tablescribe.streaming.running import DEFAULT_TRIGGER, Pace
from tablescribe.streaming.tables import (
    MergeOnReadTable,
    LookbackBuffer,
    union_with_lookback,
)
from tablescribe.vocabulary import GAME_KEY, MESSAGE_ID, RISK_LEVELS

_ALERT_SCHEMA = """
    msg_offset bigint, campaign string, session_id string, first_offset bigint, ts timestamp,
    character string, dm_hint string
"""
_RATED_EVENT_SCHEMA = "topic_partition int, campaign string, session_id string, msg_offset bigint, party_risk string"

# Offsets are only ordered within a topic partition.
_KEYS = ("topic_partition", *GAME_KEY)


class HighRiskAlerts:
    """Emits one alert per streak of high-risk events, on its third event. Only low or medium risk ends a streak."""

    run_length = 3

    def __init__(
        self, spark: SparkSession, location: str, forget_after: timedelta | None = None
    ) -> None:
        self._spark = spark
        self._progress = f"{location}/progress"
        self._alerts = MergeOnReadTable(
            spark, f"{location}/rows", _ALERT_SCHEMA, fold=lambda alerts: alerts
        )
        self._tails = LookbackBuffer(
            spark,
            f"{self._progress}/runs",
            _RATED_EVENT_SCHEMA,
            _KEYS,
            self.run_length,
            forget_after,
        )

    def start(self, source: Source, pace: Pace = DEFAULT_TRIGGER) -> StreamingQuery:
        """Write each alert exactly once, in the batch that triggers it. Ongoing streaks survive a restart."""
        envelopes = source.stream(
            self._spark, self._progress, "earliest", pace.batch_rows
        )
        writer = for_each_new_batch(
            envelopes, source.repeats, self._progress, self._watch
        )
        return pace.start(self._spark, writer, f"{self._progress}/alerts")

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerts.changes().drop("batch_no")

    def _watch(self, batch: NewBatch) -> None:
        if self._tails.are_past(batch.id):
            return
        events = decode_enriched_events(
            batch.deliveries.drop("headers"),
            [*GAME_KEY, "party_risk", "character", "dm_hint"],
        )
        with cached(
            events.filter(col("party_risk").isin(*RISK_LEVELS)).dropDuplicates(
                list(MESSAGE_ID)
            )
        ) as rated_events:
            game_slices = Slices.of(
                rated_events,
                _KEYS,
                ["msg_offset"],
                largest_group=batch.largest_partition,
            )
            alerts = self._raising(
                union_with_lookback(rated_events, self._tails.of(rated_events)),
                game_slices,
            )
            self._alerts.append(alerts.filter("NOT carried"), batch.id)
            self._tails.extend(rated_events, batch.id)

    def _raising(self, rated_events: DataFrame, game_slices: Slices) -> DataFrame:
        """Return the events at which a streak reaches ``run_length``, with the streak's ``first_offset``."""
        is_high = col("party_risk") == "high"
        offset = col("msg_offset")
        with_history = game_slices.recent(
            rated_events, self.run_length, were_high=is_high, offsets=offset
        )
        # Scanning backwards, a streak stops at the first non-high event or at the start of the session.
        reversed_flags = array_append(
            reverse(array_append("were_high", is_high)), False
        )
        alerts = with_history.filter(
            array_position(reversed_flags, False) - 1 == self.run_length
        )
        return alerts.withColumn(
            "first_offset",
            element_at(array_append("offsets", offset), -self.run_length),
        )
