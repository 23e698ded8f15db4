"""Record and replay model calls, so that a log can be re-enriched without paying for new calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    max_by,
    unix_micros,
)

from tablescribe.functions.annotation import get_call_error, is_kept
from tablescribe.models.base import Model, build_response_column
from tablescribe.operators.messages import join_by_message
from tablescribe.operators.parsing import with_reply, with_verdict
from tablescribe.vocabulary import MESSAGE_ID

_EXCHANGE_SCHEMA = "body string, finished_at timestamp, latency_ms int"


@dataclass(frozen=True, eq=False)
class RecordedModel(Model):
    """Replays each message's latest call in ``responses``, or returns the error ``no_call`` if there is none."""

    responses: DataFrame

    reads_context = False

    def narrowed_to(self, offsets: range) -> RecordedModel:
        return RecordedModel(
            self.responses.filter(col("msg_offset").between(offsets[0], offsets[-1]))
        )

    def prepare(self, utterances: DataFrame) -> DataFrame:
        """Add the latest call's ``answer`` and its ``keep`` flag, which is null if there is no annotation.

        Replies are parsed before the shuffle, so a job that only uses ``keep`` shuffles one boolean per call.
        """
        name, status, reply = map(col, ("model_name", "http_status", "reply"))
        answer = build_response_column(
            model_name=name,
            http_status=status,
            reply=reply,
            error=get_call_error(status, reply),
        )
        calls = with_verdict(with_reply(self.responses), "reply").withColumn(
            "answer", answer
        )
        latest = calls.groupBy(*MESSAGE_ID).agg(
            *(max_by(name, "call_id").alias(name) for name in ("answer", "keep"))
        )
        return join_by_message(utterances, latest, "left")

    def keeps(self) -> Column:
        return is_kept(col("keep"))

    def ask(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.withColumn(
            "answer", coalesce("answer", build_response_column(error="no_call"))
        ).drop("keep")


def record_calls(responses_df: DataFrame, output_path: str) -> None:
    """Append the service calls in ``responses_df`` to a ``model_responses`` Parquet table.

    The response timestamp is used as ``call_id``, which only needs to order the calls for one message.
    Lookahead responses in ``superseded`` were also billed, so they are recorded too.
    """
    if "superseded" in responses_df.columns:
        all_responses = concat(coalesce("superseded", array()), array("answer"))
        responses_df = responses_df.withColumn("answer", explode(all_responses))
    sent_df = responses_df.filter(col("answer.exchange").isNotNull())
    calls = sent_df.withColumn(
        "exchange", from_json("answer.exchange", _EXCHANGE_SCHEMA)
    ).select(
        unix_micros("exchange.finished_at").alias("call_id"),
        *MESSAGE_ID,
        "answer.model_name",
        "answer.http_status",
        "exchange.*",
    )
    calls.hint("rebalance").write.mode("append").parquet(output_path)
