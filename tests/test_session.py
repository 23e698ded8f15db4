"""Tests for intermediate table staging and streaming query startup configuration."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark import SparkContext

from tablescribe.session import overridden, new_scratch_path, short_lived_tables, staged
from tablescribe.sources.logs import FileLog
from tablescribe.streaming.running import (
    CATCH_UP_TRIGGER,
    for_each_batch,
    await_queries,
)
from tests.samples import make_delivery, append_to_log


@contextmanager
def _override_checkpoint_dir(spark, folder):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": folder}):
            yield


def test_staging_writes_to_checkpoint_dir_and_truncates_lineage(spark, tmp_path):
    with _override_checkpoint_dir(spark, f"{tmp_path.as_uri()}/"):
        df = staged(spark.range(5), "numbers")
    assert df.count() == 5
    assert {
        file.startswith(f"{tmp_path.as_uri()}/tablescribe-numbers-")
        for file in df.inputFiles()
    } == {True}


def test_short_lived_tables_cleans_up_only_tables_staged_in_scope(spark, tmp_path):
    with _override_checkpoint_dir(spark, str(tmp_path)):
        before = staged(spark.range(2), "lasting")
        with pytest.raises(InterruptedError), short_lived_tables():
            assert staged(spark.range(3), "passing").count() == 3
            raise InterruptedError
        after = staged(spark.range(4), "lasting")
    assert [folder.name.split("-")[1] for folder in tmp_path.iterdir()] == [
        "lasting",
        "lasting",
    ]
    assert (before.count(), after.count()) == (2, 4)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with _override_checkpoint_dir(spark, ""), pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        new_scratch_path(spark, "numbers")


def test_large_state_uses_rocksdb_without_changing_session_conf(spark, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    partitions_key = "spark.sql.shuffle.partitions"
    log, query_conf = FileLog(f"{tmp_path}/log"), {}
    append_to_log(spark, log, [make_delivery(0, {})])
    deliveries = log.stream(spark, f"{tmp_path}/progress")
    writer = for_each_batch(
        deliveries, lambda batch, _: query_conf.update(batch.sparkSession.conf.getAll)
    )
    await_queries(
        [
            CATCH_UP_TRIGGER.start(
                spark, writer, f"{tmp_path}/progress/query", large_state=True
            )
        ]
    )
    assert "RocksDB" in query_conf[provider_key]
    assert query_conf[partitions_key] == spark.conf.get(partitions_key)
    assert spark.conf.get(provider_key, None) is None
