"""Read and write transcripts as UTF-8 JSON Lines: one ``{"t": time, "text": utterance}`` per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    monotonically_increasing_id,
    regexp_extract,
)

from tablescribe.operators.ordered import Slices, row_number
from tablescribe.session import staged
from tablescribe.sources.versioned import VersionedTable

_SCHEMA = "recording_id bigint, seq bigint, t string, text string"


def write_transcripts(utterances: DataFrame, location: str) -> None:
    """Overwrite the transcripts at ``location`` with ``utterances``.

    Recordings share files to avoid the small-files problem in large archives.
    Each line therefore includes ``recording_id`` and ``seq`` as well as ``t`` and ``text``.
    """
    _table(utterances.sparkSession, location).replace(utterances)


def read_transcripts(spark: SparkSession, location: str) -> DataFrame:
    """Read the utterances last written by :func:`write_transcripts`."""
    return _table(spark, location).read()


def export_transcripts(utterances: DataFrame, folder: str) -> None:
    """Export one transcript file per recording to a new directory, for tools that expect single files."""
    sorted_utterances = utterances.repartition("recording_id").sortWithinPartitions(
        "recording_id", "seq"
    )
    lines = sorted_utterances.select("recording_id", "t", "text")
    lines.write.partitionBy("recording_id").json(folder, ignoreNullFields=False)


def recording_of_line() -> Column:
    """Extract the recording ID of a :func:`read_lines` row from its partition path, then its JSON, else null."""
    id_from_path = regexp_extract("file_name", "/recording_id=(-?[0-9]+)/[^/]*$", 1)
    return coalesce(
        id_from_path.try_cast("bigint"),
        get_json_object("line_text", "$.recording_id").try_cast("bigint"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as ``file_id``, ``file_name``, ``line_no`` and ``line_text``.

    Files are numbered by path and lines by position, both starting at 1. Large files are read in parallel.
    For :func:`write_transcripts` output, only the latest version's files are read.
    """
    raw_lines = spark.read.option("recursiveFileLookup", "true").text(
        _table(spark, folder).paths() or folder
    )
    lines = staged(
        raw_lines.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    numbered_lines = Slices.of(lines, ["file_name"], ["block", "place"]).running(
        lines, line_no=row_number()
    )
    return numbered_lines.join(_assign_file_ids(lines), "file_name").select(
        "file_id", "file_name", "line_no", "line_text"
    )


def _assign_file_ids(lines: DataFrame) -> DataFrame:
    sorted_files = lines.select("file_name").distinct().orderBy("file_name")
    files = staged(
        sorted_files.withColumn("rank", monotonically_increasing_id()), "files"
    )
    return (
        Slices.of(files, [], ["rank"]).running(files, file_id=row_number()).drop("rank")
    )


def _table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, location, _SCHEMA, file_format="json")
