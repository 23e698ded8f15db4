"""Transformations on transcript lines: rows of ``file_id``, ``line_no`` and ``line_text``.

Line order defines event order. Clock values can repeat or decrease, so they are never used as a sort key.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    when,
)

from tablescribe.functions.clock import (
    parse_clock_setting,
    clock_to_seconds,
    seconds_to_clock,
)
from tablescribe.functions.strict_json import has_key
from tablescribe.functions.text import encode_json, strip
from tablescribe.operators.ordered import (
    Slices,
    previous_value,
    row_number,
    running_total,
)
from tablescribe.operators.parsing import RECORD_COL, with_parsed_record
from tablescribe.operators.recordings import DEFAULT_CLIP_END, DEFAULT_CLIP_START
from tablescribe.vocabulary import (
    DEFAULT_CAMPAIGN,
    DEFAULT_SESSION,
    LINE_ID,
    MESSAGE_FIELDS,
)

DEFAULT_SPEED = 8.0
MAX_DELAY_SECONDS = 30.0


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines, adding ``t``, ``text``, ``t_sec`` and ``status`` columns.

    The status is ``malformed`` if the line is not a single JSON object, and ``bad_clock`` if ``t``
    cannot be parsed. If the ``t`` key is missing, ``t_sec`` defaults to zero.
    """
    stripped = lines.withColumn("_line", strip(col("line_text")))
    parsed = with_parsed_record(stripped, "try_validate_utf8(_line)", ["t", "text"])
    is_object = col(RECORD_COL).isNotNull()
    clock = col(f"{RECORD_COL}.t")
    is_clock_missing = is_object & clock.isNull() & ~expr(has_key("_line", "t"))
    fields = {
        "t": clock,
        "text": when(is_object, expr(f"coalesce({RECORD_COL}.text, '')")),
        "t_sec": when(is_clock_missing, 0).otherwise(clock_to_seconds(clock)),
    }
    status = (
        when(~is_object, "malformed")
        .when(col("t_sec").isNull(), "bad_clock")
        .otherwise("ok")
    )
    non_blank = parsed.filter(is_object | (col("_line") != ""))
    return (
        non_blank.withColumns(fields)
        .withColumn("status", status)
        .drop(RECORD_COL, "_line")
    )


def filter_well_formed(parsed_lines: DataFrame) -> DataFrame:
    """Return parsed lines that contain an utterance, including those with an invalid clock value."""
    return parsed_lines.filter(col("text").isNotNull()).select(
        *LINE_ID, "t", "text", "t_sec"
    )


def parse_utterances(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those that contain an utterance."""
    return filter_well_formed(parse_lines(lines))


def read_transcript(lines: DataFrame) -> DataFrame:
    """Return non-blank lines with their parse status, numbering the well-formed lines within each file."""
    file_slices = _files(lines)
    is_utterance = col("text").isNotNull()
    with_counts = file_slices.running(
        parse_lines(lines), seen=running_total(is_utterance.cast("int"))
    )
    seq = when(is_utterance, col("seen") - 1)
    return with_counts.select(
        *LINE_ID, "status", seq.alias("seq"), "t", "text", "t_sec"
    )


def clip_range(
    lines: DataFrame, start: str = DEFAULT_CLIP_START, end: str = DEFAULT_CLIP_END
) -> DataFrame:
    """Return utterances in the range ``[start, end)``, with clock values relative to ``start``."""
    start_sec = parse_clock_setting(start)
    end_sec = parse_clock_setting(end)
    seconds = col("t_sec")
    in_range = parse_utterances(lines).filter(
        (seconds >= start_sec) & (seconds < end_sec)
    )
    numbered = _files(lines).running(in_range, place=row_number())
    return numbered.select(
        *LINE_ID,
        (col("place") - 1).alias("seq"),
        seconds_to_clock(seconds - start_sec).alias("t"),
        "text",
    )


def event_gaps(lines: DataFrame) -> DataFrame:
    """Compute the seconds since the previous utterance in the same file.

    The gap is null for a file's first utterance and when either clock value is invalid.
    """
    return _compute_gaps(lines, _files(lines))


def compress_timeline(
    lines: DataFrame,
    settings: DataFrame,
    default_speed: float = DEFAULT_SPEED,
    max_delay: float = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Compute each utterance's replay time at its file's ``speed``, capping delays at ``max_delay`` seconds."""
    file_slices = _files(lines)
    gaps = file_slices.settle(_compute_gaps(lines, file_slices))
    is_valid_speed = (col("speed") > 0) & (col("speed") <= sys.float_info.max)
    with_speed = gaps.join(settings.select("file_id", "speed"), "file_id", "left")
    with_speed = with_speed.withColumn(
        "speed", when(is_valid_speed, col("speed")).otherwise(default_speed)
    )
    gap_seconds = greatest("gap_sec", lit(0)).cast("double")
    delay = gap_seconds / col("speed")
    is_capped = delay > max_delay
    # Sum whole seconds before dividing to avoid accumulating rounding error.
    with_totals = file_slices.running(
        with_speed,
        played=running_total(when(is_capped, 0.0).otherwise(gap_seconds)),
        shortened=running_total(is_capped.cast("int")),
    )
    replay_seconds = col("played") / col("speed") + col("shortened") * max_delay
    return with_totals.select(
        *LINE_ID,
        least(delay, lit(max_delay)).alias("delay_sec"),
        replay_seconds.alias("replay_sec"),
    )


def tag_session(
    df: DataFrame,
    settings: DataFrame | None = None,
    default_session: str | Column = DEFAULT_SESSION,
    default_campaign: str = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Add ``session_id`` and ``campaign`` from each file's settings, falling back to the defaults."""
    defaults = {"session_id": lit(default_session), "campaign": lit(default_campaign)}
    if settings is None:
        return df.withColumns(defaults)
    tagged = df.join(settings.select("file_id", *defaults), "file_id", "left")
    return tagged.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def to_messages(tagged_utterances: DataFrame) -> DataFrame:
    """Serialize tagged utterances as raw messages keyed by session, with the source line ID in the headers."""
    return tagged_utterances.select(
        *LINE_ID,
        col("session_id").cast("binary").alias("msg_key"),
        encode_json(*MESSAGE_FIELDS).cast("binary").alias("msg_value"),
        map_from_arrays(
            lit(list(LINE_ID)), array(*LINE_ID).cast("array<string>")
        ).alias("headers"),
    )


def _files(lines: DataFrame) -> Slices:
    return Slices.of(lines, ["file_id"], ["line_no"])


def _compute_gaps(lines: DataFrame, file_slices: Slices) -> DataFrame:
    with_previous = file_slices.running(
        parse_utterances(lines).select(*LINE_ID, "t_sec"),
        before=previous_value(col("t_sec")),
    )
    return with_previous.select(
        *LINE_ID, "t_sec", (col("t_sec") - col("before")).alias("gap_sec")
    )
