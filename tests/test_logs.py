"""Tests for file-based logs: ordering, starting offsets, deduplication and rate limits."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from operator import itemgetter
from unittest.mock import Mock

import pytest

from tablescribe.files import Files
from tablescribe.plans import streams
from tablescribe.schemas import ENVELOPE_SCHEMA
from tablescribe.sources.logs import FileLog, Repeats
from tablescribe.streaming.intake import LogIngestion
from tablescribe.streaming.repeats import deduplicate_messages
from tablescribe.streaming.running import CATCH_UP_TRIGGER, Pace, await_queries
from tests.samples import (
    make_timestamp,
    make_delivery,
    generate_edge_case_tables,
    append_to_log,
)
from tests.support import collect_sorted_rows, table


def _consume_offsets(spark, log, base_dir, start="earliest"):
    messages = deduplicate_messages(
        log.stream(spark, f"{base_dir}/progress", start), log.repeats
    )
    await_queries(
        [
            CATCH_UP_TRIGGER.append(
                messages, f"{base_dir}/received", f"{base_dir}/progress/messages"
            )
        ]
    )
    return collect_sorted_rows(
        spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{base_dir}/received"),
        "topic_partition",
        "msg_offset",
    )


def _make_numbered_messages(spark, numbers):
    return table(
        spark,
        "n int, msg_key binary, msg_value binary",
        [(n, bytes([n % 3]), bytes([n])) for n in numbers],
    )


def test_key_partitioning_and_order_are_preserved_across_publishes(spark, tmp_path):
    log = FileLog(str(tmp_path), segment_rows=7)
    for start in (0, 30):
        log.publish(
            _make_numbered_messages(spark, reversed(range(start, start + 30))),
            order=["n"],
        )
    assert [
        value[0]
        for _, value in collect_sorted_rows(log.read(spark), "msg_offset", "msg_value")
    ] == list(range(60))
    assert log.read(spark).select("msg_key", "topic_partition").distinct().count() == 3


def test_starting_from_latest_skips_backlog_and_resumes_from_checkpoint(
    spark, tmp_path
):
    log = FileLog(f"{tmp_path}/log")
    append_to_log(spark, log, [make_delivery(1, {}), make_delivery(2, {})])
    assert _consume_offsets(spark, log, tmp_path, "latest") == []
    append_to_log(
        spark,
        log,
        [make_delivery(3, {}), make_delivery(0, {}, partition=1), make_delivery(2, {})],
    )
    assert _consume_offsets(spark, log, tmp_path, "latest") == [(0, 3), (1, 0)]


def test_starting_timestamp_resolves_to_starting_offset_per_partition(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log")
    deliveries = [
        make_delivery(offset, {}, seconds=seconds)
        for offset, seconds in ((1, 5), (2, 10), (3, 4))
    ]
    append_to_log(spark, log, [*deliveries, make_delivery(9, {}, partition=1)])
    assert _consume_offsets(spark, log, tmp_path, make_timestamp(10)) == [
        (0, 2),
        (0, 3),
    ]


@pytest.mark.parametrize("repeats", [Repeats.IN_ORDER, Repeats.ANYWHERE])
def test_late_redeliveries_are_deduplicated(spark, tmp_path, repeats):
    log = FileLog(f"{tmp_path}/log", repeats)
    for offsets in ([0, 0, 1], [1, 2, 10**6], [0, 10**9], [2, 10**6, 10**9, 10**9 + 1]):
        append_to_log(
            spark, log, [make_delivery(offset, {}, seconds=0) for offset in offsets]
        )
        received = _consume_offsets(spark, log, tmp_path)
    assert [offset for _, offset in received] == [0, 1, 2, 10**6, 10**9, 10**9 + 1]


def test_rejects_rate_limit_below_segment_size(spark, tmp_path):
    with pytest.raises(ValueError, match="exceed the cap"):
        FileLog(f"{tmp_path}/log", segment_rows=100).stream(
            spark, f"{tmp_path}/progress", batch_rows=10
        )


@pytest.mark.parametrize("written_with", [None, 50])
def test_rejects_rate_limit_below_written_segment_size_regardless_of_reader_config(
    spark, tmp_path, written_with
):
    append_to_log(
        spark,
        FileLog(f"{tmp_path}/log", segment_rows=written_with),
        [make_delivery(n, {}) for n in range(60)],
    )
    with pytest.raises(ValueError, match="exceed the cap"):
        FileLog(f"{tmp_path}/log", segment_rows=10).stream(
            spark, f"{tmp_path}/progress", batch_rows=10
        )


def test_consumer_rate_limit_caps_segment_size_of_later_writes(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log")
    ingestion = LogIngestion(spark, f"{tmp_path}/intake")
    await_queries([ingestion.start(log, Pace(None, 10))])
    log.publish(_make_numbered_messages(spark, range(25)), order=["n"])
    await_queries([ingestion.start(log, Pace(None, 10))])
    assert [
        batch_id
        for _, batch_id in collect_sorted_rows(
            ingestion.read(), "msg_value", "batch_no"
        )
    ] == [0] * 10 + [1] * 10 + [2] * 5


def test_publish_is_atomic_and_does_not_read_log(spark, tmp_path, monkeypatch):
    log = FileLog(str(tmp_path))
    with monkeypatch.context() as no_read_patch:
        no_read_patch.setattr(FileLog, "read", None)
        no_read_patch.setattr(Files, "date_in_order", None)
        log.publish(_make_numbered_messages(spark, range(20)), order=["n"])
        with monkeypatch.context() as interrupt_patch, pytest.raises(InterruptedError):
            interrupt_patch.setattr(Files, "adopt", Mock(side_effect=InterruptedError))
            log.publish(_make_numbered_messages(spark, range(20, 40)), order=["n"])
        log.publish(_make_numbered_messages(spark, range(20, 40)), order=["n"])
    assert [
        value[0]
        for _, value in collect_sorted_rows(log.read(spark), "msg_offset", "msg_value")
    ] == list(range(40))


def test_rate_limit_delays_messages_without_dropping_or_reordering(spark, odd_archive):
    deliveries = generate_edge_case_tables()["raw_messages"]
    rows = collect_sorted_rows(streams.rate_limit(spark, odd_archive))
    assert [row[:2] for row in rows] == sorted(
        {
            (delivery["topic_partition"], delivery["msg_offset"])
            for delivery in deliveries
        }
    )
    batch_sizes = Counter(batch_id for *_, batch_id in rows)
    assert min(batch_sizes) == 0
    assert max(batch_sizes.values()) <= len(deliveries) / 5
    for _, partition_rows in groupby(rows, key=itemgetter(0)):
        batch_ids = [batch_id for *_, batch_id in partition_rows]
        assert batch_ids == sorted(batch_ids)
