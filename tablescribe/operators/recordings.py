"""Build transcripts from speech recognition output.

A recording's segments arrive as one array, already in spoken order. Transforming that array before
exploding it numbers the utterances without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from tablescribe.functions.clock import (
    parse_clock_setting,
    clock_to_seconds,
    seconds_to_clock,
)
from tablescribe.functions.expressions import let
from tablescribe.functions.text import strip
from tablescribe.vocabulary import DEFAULT_CAMPAIGN

# Start times below zero or above this limit are speech recognition errors.
_MAX_START_SECONDS = 1e9

# Default bounds for clips that do not specify their own.
DEFAULT_CLIP_START = "00:00:00"
DEFAULT_CLIP_END = "99:59:59"


def recording_session_id(recording_id: Column) -> Column:
    """Build the session id for a recording that is treated as its own session."""
    return concat(lit("recording-"), recording_id.cast("string"))


def assign_recording_sessions(recordings: DataFrame) -> DataFrame:
    """Assign each recording its own session id, and fill null campaigns with the default."""
    session_id = recording_session_id(col("recording_id"))
    return recordings.withColumn("session_id", session_id).fillna(
        {"campaign": DEFAULT_CAMPAIGN}
    )


def clean_segments(recordings: DataFrame) -> DataFrame:
    """Strip each segment's text, and drop segments with no text or an invalid start time."""
    stripped = transform(
        "segments", lambda segment: segment.withField("text", strip(segment["text"]))
    )
    valid_segments = F.filter(
        stripped,
        lambda segment: _is_valid_start(segment["start"]) & (segment["text"] != ""),
    )
    return recordings.withColumn("segments", valid_segments)


def clip_segments(recordings: DataFrame) -> DataFrame:
    """Clip each linked recording to the requested time range, making start times relative to the clip.

    Local files are never clipped.
    """

    def apply_clip(clip_bounds: Column) -> Column:
        start, end = clip_bounds[0], clip_bounds[1]
        segments_in_range = F.filter(
            "segments",
            lambda segment: (segment["start"] >= start) & (segment["start"] < end),
        )
        return transform(
            segments_in_range,
            lambda segment: segment.withField("start", segment["start"] - start),
        )

    bounds = array(
        coalesce(
            clock_to_seconds(col("clip_start")), parse_clock_setting(DEFAULT_CLIP_START)
        ),
        coalesce(
            clock_to_seconds(col("clip_end")), parse_clock_setting(DEFAULT_CLIP_END)
        ),
    )
    should_clip = col("is_link") & ((col("clip_start") != "") | (col("clip_end") != ""))
    return recordings.withColumn(
        "segments",
        when(should_clip, let(bounds, apply_clip)).otherwise(col("segments")),
    )


def explode_segments(recordings: DataFrame) -> DataFrame:
    """Return one row per segment, with its array index as ``seq`` and its start time as the clock string ``t``."""
    start = col("item.start")
    columns = {
        "start": start,
        "t": when(_is_valid_start(start), seconds_to_clock(start)),
        "text": col("item.text"),
    }
    return (
        _explode_with_position(recordings, col("segments"))
        .withColumns(columns)
        .drop("segments", "item")
    )


def clean_text(utterances: DataFrame) -> DataFrame:
    """Strip the ``text`` column, and drop rows where the result is empty or null."""
    return utterances.withColumn("text", strip(col("text"))).filter(col("text") != "")


def build_transcripts(recordings: DataFrame) -> DataFrame:
    """Return each recording's cleaned and clipped utterances, numbered in spoken order."""
    return explode_segments(clip_segments(clean_segments(recordings))).select(
        "recording_id", "seq", "t", "text"
    )


def collapse_repeats(recordings: DataFrame) -> DataFrame:
    """Collapse each run of consecutive duplicate utterances into one row, ignoring case."""

    def find_run_starts(texts: Column) -> Column:
        indices = transform(texts, lambda _, i: i)
        return F.filter(indices, lambda i: ~get(texts, i).eqNullSafe(get(texts, i - 1)))

    def summarise_run(
        segments: Column, start_index: Column, next_start_index: Column
    ) -> Column:
        end_index = coalesce(next_start_index, size(segments))
        return struct(
            get(segments, start_index)["text"].alias("text"),
            floor(get(segments, start_index)["start"]).alias("first_sec"),
            floor(get(segments, end_index - 1)["start"]).alias("last_sec"),
            (end_index - start_index).cast("bigint").alias("utterances"),
        )

    def build_runs(segments: Column) -> Column:
        return let(
            let(
                transform(segments, lambda segment: lower(segment["text"])),
                find_run_starts,
            ),
            lambda starts: transform(
                starts,
                lambda start, i: summarise_run(segments, start, get(starts, i + 1)),
            ),
        )

    runs = _explode_with_position(
        clean_segments(recordings), let(col("segments"), build_runs)
    )
    return runs.select("recording_id", "seq", "item.*")


def _is_valid_start(start: Column) -> Column:
    return start.between(0, _MAX_START_SECONDS)


def _explode_with_position(df: DataFrame, items: Column) -> DataFrame:
    # Use an outer explode: for an inner one, Catalyst would evaluate the array again just to check if it is empty.
    exploded = df.select("*", posexplode_outer(items).alias("seq", "item"))
    return exploded.filter(col("seq").isNotNull()).withColumn(
        "seq", col("seq").cast("bigint")
    )
