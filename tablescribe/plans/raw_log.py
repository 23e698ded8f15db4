"""Plans that prepare the raw log for inference: validation, ordering, context and request building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablescribe.functions import instants, prompt
from tablescribe.operators import context, estimates, messages
from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate raw messages, quarantining rejected ones with their original bytes."""
    deliveries = inputs.read_raw_log(spark, data_dir)
    messages.quarantine_rejected(deliveries, new_scratch_path(spark, "rejected"))
    return messages.decode_events(deliveries)


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each session's send order and flag late-arriving messages."""
    return messages.order_events(inputs.read_raw_log(spark, data_dir))


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions that were replayed under the same ID into separate runs."""
    return messages.replay_runs(inputs.read_raw_log(spark, data_dir))


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingest timestamp assigned to each message's event when backfilling by send time."""
    ingest_ts = instants.format_ingest_ts(col("sent_at")).alias("ingest_ts")
    send_times = inputs.read_raw_log(spark, data_dir).select(
        "topic_partition", "msg_offset", "sent_at"
    )
    return send_times.distinct().select("topic_partition", "msg_offset", ingest_ts)


def seen_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each utterance's context: the previous five utterances in its session, whether accepted or not."""
    utterances = inputs.read_messages(spark, data_dir, "session_id", "t", "text").drop(
        "sent_at"
    )
    session_slices = messages.slice_sessions(utterances)
    return context.seen_context(session_slices.settle(utterances), session_slices).drop(
        "t"
    )


def build_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each utterance's prompt, using the preceding utterances as context."""
    prompt_text = prompt.build_prompt(col("context"), col("text"))
    return seen_context(spark, data_dir).select(
        "topic_partition", "msg_offset", prompt_text.alias("prompt")
    )


def build_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each utterance's prompt and request body, ready for bulk submission."""
    return build_prompt(spark, data_dir).withColumn(
        "request", prompt.build_request(col("prompt"))
    )


def approx_frequent_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent utterances in bounded memory, as candidates for caching or skipping."""
    return estimates.approx_frequent_utterances(
        inputs.read_messages(spark, data_dir, "text")
    )
