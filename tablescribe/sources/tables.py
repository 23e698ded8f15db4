"""Read from an archive: a directory with one Parquet table per stage of the speech pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescribe.files import MAX_FILE_AGE_OPTIONS
from tablescribe.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table's existing and newly added files, in no particular order."""
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    # The table may be a file or a directory. Use a glob, since streaming sources reject plain file paths.
    path_glob = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**MAX_FILE_AGE_OPTIONS, **rate_limit_options)
        .parquet(path_glob)
    )
