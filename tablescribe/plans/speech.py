"""Plans that convert recordings to transcripts and publish transcripts to the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from tablescribe.functions import clock
from tablescribe.jobs import publishing
from tablescribe.operators import recordings, transcripts
from tablescribe.operators.messages import VALUE_TEXT_EXPR
from tablescribe.operators.ordered import Slices, row_number
from tablescribe.operators.parsing import RECORD_COL, with_parsed_record
from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path
from tablescribe.sources import transcripts as transcript_files
from tablescribe.sources.logs import FileLog
from tablescribe.vocabulary import LINE_ID, MESSAGE_FIELDS


def explode_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw speech segment, with its sequence number and clock time."""
    segments = recordings.explode_segments(inputs.recordings(spark, data_dir))
    return segments.select("recording_id", "seq", "t", "text")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the speech recogniser's padding from each segment and drop empty segments."""
    return recordings.clean_text(explode_segments(spark, data_dir))


def seconds_to_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each recording's last valid segment, in seconds and as a clock time."""
    last_start = array_max("segments.start")
    cleaned = recordings.clean_segments(inputs.recordings(spark, data_dir))
    return cleaned.select(
        "recording_id",
        last_start.alias("last_start"),
        clock.seconds_to_clock(last_start).alias("t"),
    )


def build_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned and clipped transcripts of all recordings as JSON Lines, and read them back."""
    output_path = new_scratch_path(spark, "transcripts")
    transcript_files.write_transcripts(
        recordings.build_transcripts(inputs.recordings(spark, data_dir)), output_path
    )
    return transcript_files.read_transcripts(spark, output_path)


def write_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a plain transcript of each recording, and read the files back with line numbers."""
    output_path = new_scratch_path(spark, "transcripts")
    transcript_files.export_transcripts(
        recordings.build_transcripts(inputs.recordings(spark, data_dir)), output_path
    )
    lines = with_parsed_record(
        transcript_files.read_lines(spark, output_path), "line_text", ["t", "text"]
    )
    recording_id = transcript_files.recording_of_line().alias("recording_id")
    return lines.select(
        recording_id, "line_no", f"{RECORD_COL}.t", f"{RECORD_COL}.text"
    )


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive duplicate segments so that each run needs only one model call."""
    return recordings.collapse_repeats(inputs.recordings(spark, data_dir))


def read_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transcripts in line order, parsing clock times and flagging invalid lines."""
    return transcripts.read_transcript(inputs.read_transcript_lines(spark, data_dir))


def clip_range(
    spark: SparkSession, data_dir: str, start: str = "00:10:00", end: str = "00:25:00"
) -> DataFrame:
    """Clip every transcript to the given time range and rebase its times to zero."""
    return transcripts.clip_range(
        inputs.read_transcript_lines(spark, data_dir), start, end
    )


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gap before each utterance."""
    return transcripts.event_gaps(inputs.read_transcript_lines(spark, data_dir))


def compress_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale every transcript to its replay speed, capping gaps at 30 seconds."""
    return transcripts.compress_timeline(
        inputs.read_transcript_lines(spark, data_dir),
        inputs.read_file_settings(spark, data_dir),
    )


def tag_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each utterance with the session and campaign it would be published under."""
    utterances = transcripts.parse_utterances(
        inputs.read_transcript_lines(spark, data_dir)
    )
    return transcripts.tag_session(
        utterances, inputs.read_file_settings(spark, data_dir)
    ).select(*LINE_ID, *MESSAGE_FIELDS)


def publish_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all transcripts to a raw log, and read it back with each session numbered in offset order."""
    output_dir = new_scratch_path(spark, "publish")
    log = FileLog(f"{output_dir}/raw")
    publishing.publish_transcripts(
        inputs.read_transcript_lines(spark, data_dir),
        log,
        f"{output_dir}/rejected",
        inputs.read_file_settings(spark, data_dir),
    )
    return _read_published_messages(spark, log)


def publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all recordings to a raw log without writing transcripts first, and read it back."""
    log = FileLog(new_scratch_path(spark, "raw"))
    publishing.publish_recordings(inputs.recordings(spark, data_dir), log)
    return _read_published_messages(spark, log).drop(*LINE_ID)


def _read_published_messages(spark: SparkSession, log: FileLog) -> DataFrame:
    published = log.read(spark).withColumn("msg_key", col("msg_key").cast("string"))
    numbered = Slices.of(published, ["msg_key"], ["msg_offset"]).running(
        published, place=row_number()
    )
    return with_parsed_record(numbered, VALUE_TEXT_EXPR, MESSAGE_FIELDS).selectExpr(
        *(f"cast(headers.{name} AS bigint) AS {name}" for name in LINE_ID),
        "msg_key",
        "place - 1 AS seq",
        *(f"{RECORD_COL}.{name} AS {name}" for name in MESSAGE_FIELDS),
    )
