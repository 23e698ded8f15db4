from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablescribe.operators.ordered import SLICE_ROWS_SETTING
from tablescribe.session import build_session, overridden
from tests import samples

_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "3g",
        # Reduce startup overhead for the many short-lived streaming queries.
        "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_MANAGER,
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # On small inputs the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """Return the path of a sample archive under ``TEST_DATA_DIR`` with one month of gameplay data."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_archive(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive in which nearly every row is an edge case."""
    return samples.write_archive(
        spark, tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
    )


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that small groups are split like the largest groups on a cluster."""
    with overridden(spark, {SLICE_ROWS_SETTING: "8"}):
        yield
