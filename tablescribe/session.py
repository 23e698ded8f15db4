"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablescribe.files import Files

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("lifetime", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Its settings do not affect job results."""
    builder = SparkSession.builder.appName("tablescribe").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started inside the block keep the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``."""
    return f"{_get_shared_root(spark)}/tablescribe-{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a shared directory that is deleted when the application or :func:`short_lived_tables` block exits."""
    root = _get_shared_root(spark)
    return Files(spark, root).make_temporary_folder(
        root, f"tablescribe-{label}", _CLEANUP_STACK.get()
    )


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that long-running streams do not accumulate them."""
    with ExitStack() as stack:
        stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(stack))
        yield


def staged(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in a directory from :func:`create_temp_dir`, and read them back.

    This truncates the lineage, so the result can be reused by several branches and survives executor loss.
    """
    spark = rows.sparkSession
    staging_path = f"{create_temp_dir(spark, label)}/rows"
    rows.write.parquet(staging_path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablescribe-"))
    return sc.getCheckpointDir()
