"""Tests for event stores and the jobs that modify them in place."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tablescribe.jobs import maintenance
from tablescribe.jobs.backfill import reprocess_log
from tablescribe.models.rules import LowRollModel
from tablescribe.operators.events import to_documents, decode_enriched_events
from tablescribe.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS
from tablescribe.sources.stores import EventStores
from tablescribe.sources.versioned import (
    BatchId,
    ConcurrentRewriteError,
    find_orphaned_paths,
)
from tablescribe.vocabulary import FALLBACK_HINT
from tests.echo_model import EchoModel
from tests.samples import make_timestamp, make_delivery, make_raw_delivery
from tests.support import collect_sorted_rows, table

SECONDS_PER_DAY = 86_400


@pytest.fixture
def stores(spark, tmp_path):
    return EventStores(spark, f"{tmp_path}/stores")


@pytest.fixture
def events(spark):
    def make_events(*rows):
        defaults = {"store_name": "enriched", "ts": make_timestamp(0)}
        return table(
            spark,
            TABLE_SCHEMAS["stored_events"],
            [defaults | {"doc_id": n} | row for n, row in enumerate(rows)],
        )

    return make_events


def test_store_pattern_matches_full_name_case_sensitively(stores, events):
    names = ["enriched", "enriched-1", "Enriched", "test-enriched", "a/b=è %*", ""]
    stores.append(events(*({"store_name": name} for name in names)))
    assert collect_sorted_rows(stores.read("enriched*"), "store_name") == [
        ("enriched",),
        ("enriched-1",),
    ]
    assert collect_sorted_rows(stores.read(), "store_name") == [
        (name,) for name in sorted(names)
    ]


def test_empty_view_has_schema_and_can_be_reopened(spark, stores, events):
    empty_df = stores.open_view("all_events", "enriched*")
    assert empty_df.isEmpty()
    stores.append(events({}))
    assert stores.open_view("all_events", "enriched*").dtypes == empty_df.dtypes
    assert spark.table("all_events").count() == 1


def test_date_range_prunes_partitions(stores, events):
    stores.append(
        events(*({"ts": make_timestamp(n * SECONDS_PER_DAY)} for n in range(4)))
    )
    filtered_df = stores.read(since=date(2026, 3, 15), until=date(2026, 3, 16))
    assert (
        collect_sorted_rows(filtered_df, "doc_id"),
        len(filtered_df.inputFiles()),
    ) == ([(1,), (2,)], 2)


def test_append_is_idempotent_per_batch_id(stores, events):
    for batch_id in (
        BatchId("q", 0),
        BatchId("q", 0),
        BatchId("q", 1),
        BatchId("other", 0),
    ):
        stores.append(events({}), batch_id)
    assert stores.read().count() == 3


def test_failed_rewrite_leaves_store_unchanged(stores, events):
    stores.append(events({"action": "prima"}))
    with pytest.raises(PySparkException):
        stores.replace(
            "enriched",
            stores.read().withColumn("action", raise_error("disk full").cast("string")),
        )
    assert collect_sorted_rows(stores.read(), "action") == [("prima",)]


def test_snapshot_isolates_reads_and_rejects_stale_rewrite(stores, events):
    stores.append(events({"action": "prima"}))
    snapshot = stores.snapshot()
    stores.replace("enriched", events({"action": "dopo"}))
    assert collect_sorted_rows(snapshot.read(), "action") == [("prima",)]
    with pytest.raises(ConcurrentRewriteError):
        snapshot.rewrite(snapshot.read())
    assert collect_sorted_rows(stores.read(), "action") == [("dopo",)]


def test_rewrite_preserves_concurrent_appends(stores, events):
    stores.append(events({"action": "prima"}))
    snapshot = stores.snapshot()
    stores.append(events({"action": "intanto"}))
    snapshot.rewrite(events({"action": "dopo"}))
    assert collect_sorted_rows(stores.read(), "action") == [("dopo",), ("intanto",)]


def test_compaction_merges_fragmented_partitions_and_orphans_are_safe_to_delete(
    spark, stores, events, tmp_path
):
    assert find_orphaned_paths(spark, f"{tmp_path}/stores") == []
    stores.append(events({}, {"ts": make_timestamp(SECONDS_PER_DAY)}))
    stores.append(events({}))
    rows_before = collect_sorted_rows(stores.read())
    stores.compact()
    assert (collect_sorted_rows(stores.read()), len(stores.read().inputFiles())) == (
        rows_before,
        2,
    )
    orphaned_paths = list(map(Path, find_orphaned_paths(spark, f"{tmp_path}/stores")))
    assert [path.name for path in orphaned_paths] == ["event_date=2026-03-14"] * 2 + [
        f"{n:012d}.json" for n in (1, 2)
    ]
    assert find_orphaned_paths(spark, str(tmp_path)) == []

    for path in orphaned_paths:
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    stores.append(events({}))
    assert stores.read().count() == len(rows_before) + 1


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    spark, stores, events
):
    stores.append(
        events(
            {"raw_text": "a"},
            {"raw_text": "a"},
            {"raw_text": "b", "ts": make_timestamp(SECONDS_PER_DAY)},
        )
    )
    unchanged_files = stores.read(since=date(2026, 3, 15)).inputFiles()
    deliveries = [
        make_delivery(n, {"raw_text": text, "roll": n})
        for n, text in enumerate(["a", "a", "b", None], start=1)
    ]
    for _ in range(2):
        maintenance.merge_into_store(
            stores, decode_enriched_events(table(spark, ENVELOPE_SCHEMA, deliveries))
        )
        merged_rows = collect_sorted_rows(
            stores.read(), "raw_text", "roll", "last_change"
        )
        assert merged_rows == [
            (None, 4, "inserted"),
            ("a", 2, "updated"),
            ("b", None, None),
        ]
    assert stores.read(since=date(2026, 3, 15)).inputFiles() == unchanged_files


def test_deduplication_prefers_non_fallback_annotation_and_is_idempotent(
    stores, events
):
    stores.append(
        events(
            {"dm_hint": FALLBACK_HINT},
            {"ts": make_timestamp(SECONDS_PER_DAY + 1)},
            {"ts": make_timestamp(SECONDS_PER_DAY)},
            {"store_name": "other"},
        )
    )
    for _ in range(2):
        maintenance.dedupe_store(stores)
        assert collect_sorted_rows(stores.read(), "doc_id", "copies") == [
            (2, 3),
            (3, 1),
        ]


def test_repair_calls_model_once_per_fallback_and_skips_other_events(
    spark, stores, events
):
    fallback_fields = {"dm_hint": FALLBACK_HINT, "action": "resta"}
    fallbacks = [fallback_fields | {"raw_text": text} for text in ("b", "guasto")]
    stores.append(events({"raw_text": "a", "dm_hint": "x"}, *fallbacks))
    model = EchoModel(spark)
    maintenance.repair_fallbacks(stores, model)
    assert model.calls == 2
    assert collect_sorted_rows(stores.read(), "raw_text", "action", "dm_hint") == [
        ("a", None, "x"),
        ("b", "resta", ""),
        ("guasto", "resta", FALLBACK_HINT),
    ]


def test_reprocessing_creates_or_replaces_only_target_store(spark, stores, events):
    stores.append(events({"store_name": "enriched-week1", "roll": 1}))
    for text in ("tiro 5", "tiro 17"):
        reprocess_log(
            table(spark, ENVELOPE_SCHEMA, [make_raw_delivery(0, text)]),
            stores,
            LowRollModel(),
        )
    assert collect_sorted_rows(stores.read(), "store_name", "roll") == [
        ("enriched", 17),
        ("enriched-week1", 1),
    ]


def test_compaction_skips_large_appends(stores, events):
    large_folders = stores.append(
        events(*({"raw_text": f"tiro {n}"} for n in range(10_000)))
    ).folders
    for text in ("salto", "paro", "curo"):
        stores.append(events({"raw_text": text}))
    rows_before = collect_sorted_rows(stores.read())
    stores.compact(small_bytes=20_000)
    folders = stores.snapshot().folders
    assert len(folders) == 2 and large_folders.keys() < folders.keys()
    assert collect_sorted_rows(stores.read()) == rows_before


def test_commits_from_other_writers_are_visible_even_after_manifest_purge(
    spark, stores, events, tmp_path
):
    other_writer = EventStores(spark, f"{tmp_path}/stores")
    stores.append(events({"raw_text": "tiro"}))
    other_writer.append(events({"raw_text": "salto"}))
    assert stores.read().count() == 2
    for text in ("paro", "curo"):
        other_writer.append(events({"raw_text": text}))
    for old_manifest in find_orphaned_paths(spark, f"{tmp_path}/stores"):
        Path(old_manifest).unlink()
    assert stores.read().count() == 4


@pytest.mark.parametrize("place", [(0, 4096), (2**52 + 1, 0), (1, -1)])
def test_rejects_log_position_that_would_cause_doc_id_collision(spark, place):
    documents_df = to_documents(
        table(spark, "msg_offset bigint, topic_partition int", [(1, 0), place]),
        "enriched",
    )
    with pytest.raises(PySparkException, match="does not fit into a doc_id"):
        documents_df.collect()
