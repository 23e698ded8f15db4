"""Reports on how the model classified messages.

Each takes deduplicated messages with ``keep``: true for gameplay, false for table talk, null if annotation failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_if, desc, lit, when

from tablescribe.functions.text import normalize_text
from tablescribe.operators.messages import SESSION_KEYS
from tablescribe.operators.ordered import Slices, row_number


def outcome_status(messages: DataFrame) -> DataFrame:
    """Count the messages per session that were accepted, kept as a fallback after a failure, or dropped."""
    keep = col("keep")
    counts = messages.groupBy("campaign", "session_id").agg(
        F.count("*").alias("messages"),
        count_if(keep).alias("ok"),
        count_if(keep.isNull()).alias("fallback"),
        count_if(~keep).alias("dropped"),
    )
    return counts.withColumn(
        "kept_share", (col("ok") + col("fallback")) / col("messages")
    )


def trim_off_game_edges(messages: DataFrame, slices: Slices) -> DataFrame:
    """Find each session's first and last gameplay offsets, and count the messages before, within and after that range.

    A failed annotation leaves an utterance unclassified, so it does not count as gameplay.
    """
    numbered = slices.running(
        slices.settle(messages.select(*SESSION_KEYS, "msg_offset", "keep")),
        place=row_number(),
    )
    play_offset, play_row_num = (
        when(col("keep"), col(name)) for name in ("msg_offset", "place")
    )
    first_row = F.min(play_row_num)
    last_row = F.max(play_row_num)
    total = F.count("*")
    return numbered.groupBy(*SESSION_KEYS).agg(
        F.min(play_offset).alias("first_offset"),
        F.max(play_offset).alias("last_offset"),
        coalesce(first_row - 1, total).alias("intro"),
        coalesce(last_row - first_row + 1, lit(0)).alias("kept"),
        coalesce(total - last_row, lit(0)).alias("outro"),
    )


def top_dropped_phrases(messages: DataFrame, count: int = 100) -> DataFrame:
    """Return the phrases most often dropped as table talk, as candidates to filter out before a paid model call."""
    phrases = messages.select(normalize_text(col("text")).alias("phrase"), "keep")
    phrase_counts = (
        phrases.filter(col("keep").isNotNull() & (col("phrase") != ""))
        .groupBy("phrase")
        .agg(F.count("*").alias("messages"), count_if(~col("keep")).alias("dropped"))
    )
    order = [desc("dropped"), asc("phrase")]
    top_phrases = phrase_counts.filter(col("dropped") > 0).orderBy(*order).limit(count)
    # The unpartitioned window is safe because it runs after the limit.
    return top_phrases.select(
        F.row_number().over(Window.orderBy(*order)).alias("phrase_no"),
        "phrase",
        "messages",
        "dropped",
        (col("dropped") / col("messages")).alias("drop_share"),
    )
