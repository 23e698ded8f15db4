"""Tests for streaming enrichment across micro-batches, restarts and failures. All utterances are synthetic."""

from __future__ import annotations

import json
import time
from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tablescribe.models.rules import PoorStreakModel
from tablescribe.operators.enrichment import enrich
from tablescribe.operators.ordered import SLICE_ROWS_SETTING
from tablescribe.plans import sql, streams
from tablescribe.schemas import ENVELOPE_SCHEMA
from tablescribe.session import overridden
from tablescribe.sources.logs import FileLog, Repeats
from tablescribe.sources.stores import EventStores
from tablescribe.streaming.enrichment import Enrichment, decode_published_events
from tablescribe.streaming.outcomes import OutcomeSinks, Trace
from tablescribe.streaming.running import CATCH_UP_TRIGGER, Pace, await_queries
from tablescribe.streaming.stages import Stages
from tablescribe.vocabulary import CONTEXT_SIZE, EVENT_FIELDS, FALLBACK_HINT
from tests.echo_model import CrashingEchoModel, EchoModel, compute_expected_events
from tests.samples import make_delivery, make_raw_delivery, append_to_log
from tests.support import (
    assert_same_table,
    delete_last_commit,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    table,
)

parametrize_context = pytest.mark.parametrize("context", ["accepted", "seen"])


@pytest.fixture
def raw(tmp_path):
    return FileLog(f"{tmp_path}/raw", segment_rows=20)


@pytest.fixture
def enriched(tmp_path):
    return FileLog(f"{tmp_path}/enriched", Repeats.NEVER)


@pytest.fixture
def run(spark, raw, enriched, tmp_path):
    def run_job(job, deliveries):
        append_to_log(spark, raw, deliveries)
        await_queries(
            job.start(
                spark,
                raw,
                enriched,
                f"{tmp_path}/progress",
                start="earliest",
                pace=Pace(None, 20),
            )
        )
        return decode_published_events(enriched.read(spark))

    return run_job


@parametrize_context
def test_output_is_unaffected_by_batch_boundaries_restarts_and_duplicates(
    spark, run, context
):
    rng = Random(1)
    texts = ["tiro", "salto", "guasto", "paro", "curo", "fuggo", "miro", "è 🎲"]
    messages = [
        make_raw_delivery(n, rng.choice(texts), rng.choice(["a", "a", "a", "b", None]))
        for n in range(45)
    ]
    job = Enrichment(EchoModel(spark), context)
    run(job, messages[:25] + messages[3:6])
    events = run(job, messages[18:])
    assert collect_sorted_rows(
        events, "msg_offset", "dm_hint"
    ) == compute_expected_events(messages, context)
    assert job.model.calls == len(messages)


def test_column_expression_model_gives_same_results_in_streaming_and_batch(spark, run):
    messages = [
        make_raw_delivery(n, text)
        for n, text in enumerate(
            ["tiro 1", "ciao", "tiro 2", "eco " * 60, "tiro 15"] * 3
        )
    ]
    job = Enrichment(PoorStreakModel())
    columns = ("msg_offset", "status", "roll", "party_risk")
    run(job, messages[:7])
    batch_events = enrich(table(spark, ENVELOPE_SCHEMA, messages), job.model)
    assert collect_sorted_rows(run(job, messages[7:]), *columns) == collect_sorted_rows(
        batch_events, *columns
    )


@parametrize_context
def test_retried_batch_does_not_publish_duplicates(spark, run, tmp_path, context):
    messages = [
        make_raw_delivery(n, text) for n, text in enumerate(["tiro", "salto", "paro"])
    ]
    job = Enrichment(EchoModel(spark), context)
    run(job, messages[:2])
    delete_last_commit(tmp_path / "progress/events")
    assert collect_sorted_rows(
        run(job, messages[2:]), "msg_offset", "dm_hint"
    ) == compute_expected_events(messages)


@parametrize_context
def test_completed_batch_with_lost_commit_does_not_repeat_model_calls(
    spark, run, tmp_path, context
):
    messages = [
        make_raw_delivery(n, text) for n, text in enumerate(["tiro", "salto", "paro"])
    ]
    job = Enrichment(EchoModel(spark, lookahead=True), context)
    run(job, messages[:2])
    delete_last_commit(tmp_path / "progress/events")
    assert collect_sorted_rows(
        run(job, messages[2:]), "msg_offset", "dm_hint"
    ) == compute_expected_events(messages)
    assert job.model.calls == len(messages)


def test_lookahead_parallelizes_long_session_and_preserves_context_across_restart(
    spark, enriched, tmp_path
):
    rng = Random(2)
    texts = ["guasto", "è 🎲", "", *(f"tiro {n}" for n in range(10))]
    messages = [
        make_raw_delivery(n, rng.choice(texts), "a" if n % 10 else None)
        for n in range(2000)
    ]
    raw = FileLog(f"{tmp_path}/raw")
    job = Enrichment(EchoModel(spark, lookahead=True))
    with overridden(spark, {SLICE_ROWS_SETTING: "300"}):
        for deliveries in (messages[:1000], messages[990:]):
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
    assert collect_sorted_rows(
        decode_published_events(enriched.read(spark)), "msg_offset", "dm_hint"
    ) == compute_expected_events(messages)
    assert len(messages) < job.model.calls <= 1.1 * len(messages)


def test_lookahead_collects_context_offsets_without_extra_sort(
    spark, enriched, tmp_path, monkeypatch
):
    rng = Random(4)
    plans = []
    original_write = OutcomeSinks.write
    texts = ["guasto", *(f"tiro {n}" for n in range(30))]
    sessions = ["a" if n % 10 else None for n in range(400)]
    messages = [
        make_raw_delivery(n, rng.choice(texts), session)
        for n, session in enumerate(sessions)
    ]

    def spy_write(sinks, predictions, batch):
        plans.append(get_physical_plan(predictions))
        original_write(sinks, predictions, batch)

    monkeypatch.setattr(OutcomeSinks, "write", spy_write)
    raw = FileLog(f"{tmp_path}/raw")
    job = Enrichment(EchoModel(spark, lookahead=True))
    with overridden(
        spark,
        {SLICE_ROWS_SETTING: "60", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        for deliveries in (messages[:200], messages[190:]):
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
    accepted_offsets = [offset for offset, _ in compute_expected_events(messages)]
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
            decode_published_events(enriched.read(spark)),
            "msg_offset",
            "context_offsets",
        )
        == expected
    )
    assert job.model.calls > len(messages)
    assert ["Window" in plan for plan in plans] == [False, False]


def test_restart_raises_if_saved_context_would_be_lost(spark, run):
    run(Enrichment(PoorStreakModel()), [make_raw_delivery(0, "tiro 3")])
    with pytest.raises(ValueError, match="needs a new folder"):
        run(Enrichment(EchoModel(spark)), [make_raw_delivery(1, "salto")])


@parametrize_context
def test_worker_crash_does_not_lose_events_or_context(spark, run, context):
    messages = [
        make_raw_delivery(n, text)
        for n, text in enumerate(["tiro", "paro", "salto", "paro", "curo"])
    ]
    job = Enrichment(CrashingEchoModel(spark), context)
    run(job, messages[:2])
    assert collect_sorted_rows(
        run(job, messages[2:]), "msg_offset", "dm_hint"
    ) == compute_expected_events(messages, context)


def test_batch_of_non_game_messages_publishes_nothing(spark, run, enriched, tmp_path):
    run(
        Enrichment(PoorStreakModel()),
        [make_raw_delivery(0, "ciao"), make_raw_delivery(1, "pizza?")],
    )
    assert enriched.read(spark).inputFiles() == []
    assert list(tmp_path.glob("enriched/*/*")) == []


def test_events_are_unkeyed_json_and_malformed_messages_are_quarantined(
    spark, run, enriched, tmp_path
):
    started_at = datetime.now(UTC)
    run(
        Enrichment(PoorStreakModel()),
        [
            make_delivery(0, b"{rotto"),
            make_raw_delivery(1, "ciao"),
            make_delivery(2, {"text": "è 17"}),
        ],
    )
    ((key, value),) = collect_sorted_rows(enriched.read(spark), "msg_key", "msg_value")
    event = json.loads(value)
    assert (key, tuple(event), event["session_id"]) == (None, EVENT_FIELDS, None)
    assert "è".encode() in value
    assert started_at <= datetime.fromisoformat(event["ingest_ts"]) <= datetime.now(UTC)
    quarantine = spark.read.parquet(f"{tmp_path}/progress/rejected")
    assert collect_sorted_rows(quarantine, "msg_value", "status") == [
        (b"{rotto", "malformed")
    ]


@pytest.mark.parametrize(
    ("context", "lookahead"), [("accepted", False), ("accepted", True), ("seen", False)]
)
def test_every_outcome_is_traced_counted_and_echoed_once(
    spark, run, tmp_path, capfd, context, lookahead
):
    messages = [
        make_raw_delivery(0, "tiro"),
        make_delivery(1, b"[]"),
        make_raw_delivery(2, "tiro"),
        make_raw_delivery(3, "guasto"),
        make_raw_delivery(4, "paro"),
    ]
    trace = Trace(f"{tmp_path}/trace")
    job = Enrichment(EchoModel(spark, lookahead), context, trace=trace, echo=True)
    run(job, messages[:4])
    assert job.model.calls == 3
    assert capfd.readouterr().out.splitlines() == [
        'ok       0/0 ["0","","unknown",""]',
        'rejected 0/1 ["not_object"]',
        'dropped  0/2 ["2","tiro"]',
        f'fallback 0/3 ["3","","unknown","{FALLBACK_HINT}","no_answer"]',
        "batch 0: 1 ok, 1 fallback, 1 dropped, 1 rejected",
    ]
    delete_last_commit(tmp_path / "progress/events")
    run(job, messages[1:])
    assert collect_sorted_rows(
        trace.read(spark), "msg_offset", "status", "error", "detail", "batch_no"
    ) == [
        (0, "ok", None, "", 0),
        (1, "rejected", None, None, 0),
        (2, "dropped", None, "tiro", 0),
        (3, "fallback", "no_answer", FALLBACK_HINT, 0),
        (
            4,
            "ok",
            None,
            "tiro;guasto" if context == "accepted" else "tiro;tiro;guasto",
            1,
        ),
    ]
    assert collect_sorted_rows(trace.counts(spark)) == [
        (0, 1, 1, 1, 1),
        (1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("pace", [None, CATCH_UP_TRIGGER])
def test_stream_runs_with_default_log_and_job_settings(spark, enriched, tmp_path, pace):
    raw = FileLog(f"{tmp_path}/raw")
    messages = [make_raw_delivery(n, f"tiro {n}") for n in range(30)]
    append_to_log(spark, raw, messages)
    (query,) = Enrichment(EchoModel(spark)).start(
        spark, raw, enriched, f"{tmp_path}/p", start="earliest", pace=pace
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(
        decode_published_events(enriched.read(spark)), "msg_offset", "dm_hint"
    ) == compute_expected_events(messages)


@parametrize_context
def test_idle_session_state_expires_after_configured_timeout(spark, run, context):
    job = Enrichment(EchoModel(spark), context, forget_after=timedelta(milliseconds=1))
    for message in (
        make_raw_delivery(0, "tiro", "a"),
        make_raw_delivery(1, "salto", "b"),
        make_raw_delivery(2, "paro", "a"),
    ):
        events = run(job, [message])
    assert collect_sorted_rows(events, "msg_offset", "context_offsets") == [
        (0, []),
        (1, []),
        (2, []),
    ]


def test_running_pipeline_writes_new_message_to_store(spark, raw, enriched, tmp_path):
    append_to_log(spark, raw, [make_raw_delivery(0, "ieri 3")])
    stores = EventStores(spark, f"{tmp_path}/stores")
    stages = Stages(
        spark,
        raw,
        Enrichment(PoorStreakModel()),
        enriched,
        stores,
        f"{tmp_path}/progress",
    )
    queries = stages.start(Pace(timedelta(milliseconds=200), 20))
    try:
        append_to_log(spark, raw, [make_raw_delivery(1, "tiro 17")])
        deadline = time.monotonic() + 120
        while not stores.snapshot().folders and time.monotonic() < deadline:
            assert not any(query.awaitTermination(1) for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(stores.read(), "raw_text", "roll") == [("tiro 17", 17)]


def test_streaming_over_archive_matches_batch(spark, odd_archive):
    expected = run_sql(odd_archive, sql.render_statement("enrich")).drop_columns(
        "ingest_ts"
    )
    assert_same_table(
        streams.enrich_stream(spark, odd_archive).drop("ingest_ts"), expected
    )


def test_archive_trace_counts_match_outcome_totals(spark, odd_archive):
    trace = streams.live_outcome_trace(spark, odd_archive)
    counts = collect_sorted_rows(
        trace.groupBy("batch_no", "status", "batch_count").count()
    )
    assert all(reported == actual for _, _, reported, actual in counts)
    expected = run_sql(odd_archive, sql.render_statement("outcome_status")).to_pydict()
    for status in ("ok", "fallback", "dropped"):
        assert sum(row[2] for row in counts if row[1] == status) == sum(
            expected[status]
        )
    assert trace.count() == len(
        run_sql(odd_archive, sql.render_statement("decode_events"))
    )
