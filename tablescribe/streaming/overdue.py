"""Track messages that did not get a model response before the deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from tablescribe.functions.annotation import HTTP_OK
from tablescribe.functions.instants import SECOND, to_interval_string, to_microseconds
from tablescribe.operators.messages import decode_messages
from tablescribe.sources.logs import Source
from tablescribe.streaming.live_view import LiveView
from tablescribe.streaming.running import DEFAULT_TRIGGER, Pace
from tablescribe.vocabulary import MESSAGE_ID


class OverdueMessages(LiveView):
    """A view of raw messages with no successful model call between their send time and the deadline.

    A stream-stream outer join would need a watermark and would delay the latest messages until more
    arrive. Instead, the streams are unioned and aggregated by message and by a tumbling window as long as
    the deadline. A deadline spans at most two windows, so it is met if and only if the first or last
    response in some window meets it. State per key has a fixed size and is unaffected by duplicates.
    """

    schema = """
        msg_offset bigint, topic_partition int, slot timestamp, session_id string, sent_at timestamp,
        first_answer timestamp, last_answer timestamp
    """
    key = (*MESSAGE_ID, "slot")
    remembers_every_message = True
    deadline = 30 * SECOND

    def start(
        self,
        source: Source,
        calls: DataFrame,
        pace: Pace = DEFAULT_TRIGGER,
        watermark_delay: timedelta | None = None,
    ) -> StreamingQuery:
        """Match raw messages to a stream of model responses, regardless of which arrives first.

        If ``watermark_delay`` is set, state for older windows is evicted and rows behind the watermark are dropped.
        """
        messages = decode_messages(self._deliveries(source, pace), ["session_id"])
        successful_calls = calls.filter(col("http_status") == HTTP_OK).select(
            *MESSAGE_ID, "finished_at"
        )
        combined = messages.unionByName(successful_calls, allowMissingColumns=True)
        combined = combined.withColumn("at", coalesce("sent_at", "finished_at"))
        if watermark_delay is not None:
            combined = combined.withWatermark("at", to_interval_string(watermark_delay))
        windows = combined.groupBy(
            *MESSAGE_ID, window("at", to_interval_string(self.deadline))
        ).agg(
            F.max("session_id").alias("session_id"),
            F.max("sent_at").alias("sent_at"),
            F.min("finished_at").alias("first_answer"),
            F.max("finished_at").alias("last_answer"),
        )
        return self._maintain(
            windows.withColumn("slot", col("window.start")), source, pace
        )

    def read(self) -> DataFrame:
        """Return messages with no on-time response so far. A message is removed if one is ingested later."""
        windows = self._state()
        messages = windows.filter(col("sent_at").isNotNull()).select(
            *MESSAGE_ID, "session_id", "sent_at"
        )
        responses = windows.select(
            *MESSAGE_ID, explode(array("first_answer", "last_answer")).alias("at")
        )
        key_conditions = [
            col(f"sent.{name}") == col(f"answer.{name}") for name in MESSAGE_ID
        ]
        within_deadline = (unix_micros("at") - unix_micros("sent_at")).between(
            0, to_microseconds(self.deadline)
        )
        overdue = messages.alias("sent").join(
            responses.alias("answer"), [*key_conditions, within_deadline], "left_anti"
        )
        return overdue.select("topic_partition", "msg_offset", "session_id", "sent_at")
