"""Tests that the enrichment stream avoids redundant passes over a batch. All messages and replies are synthetic."""

from __future__ import annotations

import json
from contextlib import contextmanager
from uuid import uuid4

import pytest

from tablescribe.models.recorded import RecordedModel
from tablescribe.plans import inputs
from tablescribe.schemas import TABLE_SCHEMAS
from tablescribe.session import staged
from tablescribe.sources.logs import ArchivedLog, FileLog, Repeats
from tablescribe.sources.versioned import BatchId
from tablescribe.streaming import outcomes
from tablescribe.streaming.enrichment import Enrichment, decode_published_events
from tablescribe.streaming.outcomes import Trace
from tablescribe.streaming.running import CATCH_UP_TRIGGER, await_queries
from tablescribe.streaming.tables import LookbackBuffer
from tablescribe.vocabulary import CONTEXT_SIZE, FALLBACK_HINT
from tests.echo_model import EchoModel
from tests.samples import (
    make_response_body,
    make_delivery,
    make_raw_delivery,
    append_to_log,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

_MESSAGES_SCHEMA = "session_id string, msg_offset bigint"


@pytest.fixture
def enriched(tmp_path):
    return FileLog(f"{tmp_path}/enriched", Repeats.NEVER)


@pytest.fixture
def run(spark, enriched, tmp_path):
    raw = FileLog(f"{tmp_path}/raw")

    def run_job(job, deliveries):
        append_to_log(spark, raw, deliveries)
        await_queries(
            job.start(
                spark,
                raw,
                enriched,
                f"{tmp_path}/progress",
                start="earliest",
                pace=CATCH_UP_TRIGGER,
            )
        )
        return decode_published_events(enriched.read(spark))

    return run_job


def _make_recorded_model(spark, verdicts):
    """Build a model with one recorded response for each given offset in partition 0."""
    replies = {
        offset: json.dumps({"is_game_event": is_game_event, "dm_hint": "vai"})
        for offset, is_game_event in verdicts.items()
    }
    calls = [
        {
            "call_id": offset,
            "topic_partition": 0,
            "msg_offset": offset,
            "http_status": 200,
            "body": make_response_body(reply),
        }
        for offset, reply in replies.items()
    ]
    return RecordedModel(table(spark, TABLE_SCHEMAS["model_responses"], calls))


@contextmanager
def _assert_no_spark_jobs(spark):
    """Fail if Spark runs a job within the block."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert sc.statusTracker().getJobIdsForGroup(job_group) == []


def test_dropped_and_rejected_messages_are_not_staged(
    spark, run, tmp_path, monkeypatch
):
    staged_rows = []
    trace = Trace(f"{tmp_path}/trace")

    def spy_staged(df, label):
        staged_df = staged(df, label)
        staged_rows.extend(collect_sorted_rows(staged_df, "msg_offset", "status"))
        return staged_df

    monkeypatch.setattr(outcomes, "staged", spy_staged)
    messages = [
        make_raw_delivery(0, "tiro"),
        make_raw_delivery(1, "pizza?"),
        make_delivery(2, b"{rotto"),
        make_raw_delivery(3, "paro"),
    ]
    run(
        Enrichment(_make_recorded_model(spark, {0: True, 1: False}), trace=trace),
        messages,
    )
    assert staged_rows == [(0, "ok"), (3, "fallback")]
    assert collect_sorted_rows(trace.counts(spark)) == [(0, 1, 1, 1, 1)]


def test_valid_batch_writes_nothing_to_quarantine(spark, run, tmp_path):
    run(
        Enrichment(_make_recorded_model(spark, {0: True, 1: False})),
        [make_raw_delivery(0, "tiro"), make_raw_delivery(1, "pizza?")],
    )
    assert list(tmp_path.glob("progress/rejected/*")) == []


@pytest.mark.parametrize("context", ["accepted", "seen"])
def test_edge_case_and_duplicate_messages_are_traced_once_even_without_events(
    spark, run, tmp_path, context
):
    trace = Trace(f"{tmp_path}/trace")
    job = Enrichment(
        _make_recorded_model(spark, {0: False, 1: False, 2: True, 4: True, 6: False}),
        context,
        trace=trace,
    )
    non_events = [
        make_delivery(0, {"text": None}),
        make_raw_delivery(1, "🎲" * 61, None),
        make_delivery(2, None),
        make_delivery(3, b"[]", None),
    ]
    assert run(job, non_events * 2).isEmpty()
    run(
        job,
        [
            *non_events[:3],
            make_delivery(4, {}),
            make_raw_delivery(5, "tiro", partition=None),
            make_raw_delivery(6, ""),
        ]
        * 2,
    )
    assert collect_sorted_rows(trace.read(spark)) == [
        (None, 3, "rejected", None, None, None, None, 0, 2),
        (None, 5, "fallback", "no_call", "a", "5", FALLBACK_HINT, 1, 1),
        (0, 0, "dropped", None, None, None, "", 0, 2),
        (0, 1, "dropped", None, None, "1", "🎲" * 60, 0, 2),
        (0, 2, "rejected", None, None, None, None, 0, 2),
        (0, 4, "ok", None, None, None, "vai", 1, 1),
        (0, 6, "dropped", None, "a", "6", "", 1, 1),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/progress/rejected")
    assert collect_sorted_rows(quarantine, "msg_offset", "msg_value", "status") == [
        (2, None, "empty"),
        (3, b"[]", "not_object"),
    ]


def test_empty_lookback_buffer_does_not_scan_batch(spark, tmp_path):
    lookback = LookbackBuffer(
        spark, str(tmp_path), _MESSAGES_SCHEMA, ["session_id"], length=2
    )
    batch = table(spark, _MESSAGES_SCHEMA, [("a", 0), ("b", 1)])
    with _assert_no_spark_jobs(spark):
        history = lookback.of(batch)
    assert "Exchange" not in get_physical_plan(history)
    assert history.isEmpty()


def test_large_batch_lookback_matches_key_lookup_without_collecting_keys(
    spark, tmp_path
):
    lookback = LookbackBuffer(
        spark, str(tmp_path), _MESSAGES_SCHEMA, ["session_id"], length=2
    )
    lookback.extend(
        table(spark, _MESSAGES_SCHEMA, list(zip(["a", "b", "", None] * 3, range(12)))),
        BatchId("query", 0),
    )
    batch = table(
        spark, _MESSAGES_SCHEMA, [("a", 20), ("", 21), (None, 22), ("c", 23)] * 1000
    )
    with _assert_no_spark_jobs(spark):
        history = lookback.of(batch, batch_rows=4000)
    assert (
        collect_sorted_rows(history)
        == collect_sorted_rows(lookback.of(batch))
        == [(None, 7), (None, 11), ("", 6), ("", 10), ("a", 4), ("a", 8)]
    )


def test_large_batch_restores_context_including_null_and_empty_session_ids(spark, run):
    sessions = [("a", None, "")[n % 3] for n in range(1500)]
    messages = [
        make_raw_delivery(n, "tiro" if n % 2 else None, session)
        for n, session in enumerate(sessions)
    ]
    job = Enrichment(_make_recorded_model(spark, {n: n % 4 > 0 for n in range(1500)}))
    run(job, messages[:30])
    accepted_offsets = [n for n in range(1500) if n % 4]
    expected = [
        (
            n,
            [m for m in accepted_offsets if m < n and sessions[m] == sessions[n]][
                -CONTEXT_SIZE:
            ],
        )
        for n in accepted_offsets
    ]
    assert (
        collect_sorted_rows(
            run(job, messages[20:] + messages[25:35]), "msg_offset", "context_offsets"
        )
        == expected
    )


def test_archive_is_read_once(spark, odd_archive, enriched, tmp_path):
    raw = ArchivedLog(odd_archive)
    job = Enrichment(inputs.load_recorded_model(spark, odd_archive))
    (query,) = job.start(
        spark,
        raw,
        enriched,
        f"{tmp_path}/progress",
        start="earliest",
        pace=CATCH_UP_TRIGGER,
    )
    await_queries([query])
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == raw.read(spark).count()
    )


@pytest.mark.parametrize("lookahead", [False, True])
@pytest.mark.parametrize("at_first", [0, 4])
def test_appending_to_edge_case_or_empty_archive_processes_each_message_once(
    spark, enriched, tmp_path, at_first, lookahead
):
    messages = [
        make_raw_delivery(0, "tiro", None),
        make_raw_delivery(1, None, None),
        make_delivery(2, b"{rotto"),
        make_delivery(3, None, partition=1),
    ]
    raw = ArchivedLog(str(tmp_path))
    trace = Trace(f"{tmp_path}/trace")
    model = (
        EchoModel(spark, lookahead)
        if lookahead
        else _make_recorded_model(spark, {0: True, 1: True, 4: True, 99: False})
    )
    job = Enrichment(model, trace=trace)
    for deliveries in (
        messages[:at_first] * 2,
        [*messages, make_raw_delivery(4, "paro", None)],
    ):
        table(spark, TABLE_SCHEMAS["raw_messages"], deliveries).write.parquet(
            f"{tmp_path}/raw_messages.parquet", "append"
        )
        await_queries(
            job.start(
                spark,
                raw,
                enriched,
                f"{tmp_path}/progress",
                start="earliest",
                pace=CATCH_UP_TRIGGER,
            )
        )
    statuses = ["ok", "ok", "rejected", "rejected", "ok"]
    assert collect_sorted_rows(trace.read(spark), "msg_offset", "status") == list(
        enumerate(statuses)
    )
    events = decode_published_events(enriched.read(spark))
    assert collect_sorted_rows(events, "msg_offset", "context_offsets") == [
        (0, []),
        (1, [0]),
        (4, [0, 1]),
    ]
