"""Tests for plans on small synthetic inputs with hand-computed results, covering ties, nulls and boundaries."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tablescribe.plans.catalogue import get_all_plans
from tests.samples import (
    make_timestamp,
    make_response_body,
    make_delivery,
    write_archive,
)
from tests.support import collect_sorted_rows

PRICES = [{"model_name": "m", "input_cents": 100, "output_cents": 400}]


@pytest.fixture
def result(spark, tmp_path):
    return lambda plan_name, **tables: collect_sorted_rows(
        get_all_plans()[plan_name](spark, write_archive(spark, tmp_path, tables))
    )


def make_lines(file_id, *values):
    texts = (value if isinstance(value, str) else json.dumps(value) for value in values)
    return [
        {"file_id": file_id, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]


def make_risk_events(first_id, session_id, risk_levels, campaign=None):
    """Build one event per risk level. Consecutive pairs share a timestamp to force tie-breaking on doc_id."""
    common_fields = {"session_id": session_id, "campaign": campaign}
    return [
        {
            "doc_id": first_id + n,
            "ts": make_timestamp(n // 2),
            "party_risk": risk,
            **common_fields,
        }
        for n, risk in enumerate(risk_levels)
    ]


def make_model_call(
    call_id, offset, seconds=0, status=200, model="m", tokens=None, latency_ms=0
):
    usage = dict(zip(("input_tokens", "output_tokens"), tokens or ()))
    metadata = {
        "call_id": call_id,
        "topic_partition": 0,
        "msg_offset": offset,
        "model_name": model,
    }
    response = {"http_status": status, "body": make_response_body("", usage=usage)}
    return (
        metadata
        | response
        | {"finished_at": make_timestamp(seconds), "latency_ms": latency_ms}
    )


def test_compress_timeline(result):
    # At speed 2: a 10 s gap, a delay exactly at the cap, one above it, a backward jump, and a null clock.
    timed_records = [
        {"t": clock} for clock in ("5", "15", "1:15", "10:00", "9:00", None, "1")
    ]
    first_file_lines = make_lines(1, *timed_records[:2], "no json", *timed_records[2:])
    # A missing clock defaults to second 0, and speed 0 falls back to 8.
    second_file_lines = make_lines(2, {}, {"t": "4"})
    settings = [{"file_id": 1, "speed": 2.0}, {"file_id": 2, "speed": 0.0}]
    assert result(
        "compress_timeline",
        transcript_lines=first_file_lines + second_file_lines,
        transcript_files=settings,
    ) == [
        *(
            (1, 1, 0, 0),
            (1, 2, 5, 5),
            (1, 4, 30, 35),
            (1, 5, 30, 65),
            (1, 6, 0, 65),
            (1, 7, 0, 65),
            (1, 8, 0, 65),
        ),
        *((2, 1, 0, 0), (2, 2, 0.5, 0.5)),
    ]


def test_replay_runs(result):
    clocks = ["10", "0:10", "bad", "20", "19", None, "19", "0"]
    deliveries = [
        make_delivery(offset, {"t": clock}) for offset, clock in enumerate(clocks)
    ]
    assert result(
        "replay_runs",
        raw_messages=[
            *deliveries,
            deliveries[0],
            make_delivery(3, {"t": "1"}, partition=1),
        ],
    ) == [
        (0, None, 1, 0, 3, 10, 20, 3),
        (0, None, 2, 4, 6, 19, 19, 2),
        (0, None, 3, 7, 7, 0, 0, 1),
        (1, None, 1, 3, 3, 1, 1, 1),
    ]


def test_best_combat_clip(result):
    # The clip starting at 0 excludes 900. Clips at 899 and 5000 tie with three events each, so the earlier is selected.
    attacks = [
        ("0", "a"),
        ("899", "a"),
        ("14:59", "a"),
        ("900", None),
        ("900", None),
        ("900", "b"),
    ]
    attacks += [("5000", "a"), ("5001", "a"), ("5899", "a"), ("bad", "a")]
    events = [
        {"event_time": clock, "raw_text": text, "roll_type": "attack"}
        for clock, text in attacks
    ]
    events += [
        {"event_time": "1", "roll_type": roll_type}
        for roll_type in ("skill", "Attack", None)
    ]
    events_with_ids = [{"doc_id": n, **event} for n, event in enumerate(events)]
    assert result("best_combat_clip", stored_events=events_with_ids) == [
        (None, None, 899, 1799, 3, 7)
    ]


def test_risk_outlook(result):
    # Low transitions to low or high with equal probability. Medium only ends a session, so it is an absorbing state.
    events = make_risk_events(
        0, "a", ["low", "unknown", "low", "high", "medium"]
    ) + make_risk_events(10, "b", ["high"])
    assert result(
        "risk_outlook",
        stored_events=events + make_risk_events(20, "a", ["High"], "unrated"),
    ) == [
        *((None, "low", horizon, 1 - 0.5**horizon) for horizon in range(1, 11)),
        *((None, "medium", horizon, 0.0) for horizon in range(1, 11)),
    ]


def test_high_risk_episodes(result):
    risk_levels = [
        "high",
        "high",
        "low",
        "high",
        None,
        "high",
        "high",
        "medium",
        "high",
        "high",
        "unknown",
        "high",
    ]
    assert result(
        "high_risk_episodes",
        stored_events=make_risk_events(0, None, risk_levels)
        + make_risk_events(20, "b", ["high"] * 2),
    ) == [
        (3, None, None, make_timestamp(1), make_timestamp(3), 3, "medium"),
        (8, None, None, make_timestamp(4), make_timestamp(5), 3, None),
    ]


def test_model_cost(result):
    calls = [
        make_model_call(1, 0, status=500, tokens=(9, 9), model="unpriced"),
        make_model_call(2, 0, tokens=(10_000, 5_000)),
        make_model_call(3, 1, tokens=(10**9, 10**9 + 1)),
        make_model_call(4, 2, tokens=("7", 2_500)),
    ]
    deliveries = [make_delivery(0, {"campaign": "c"})] * 2 + [
        make_delivery(1, {"campaign": "c"}),
        make_delivery(2, b"[]"),
    ]
    assert result(
        "model_cost",
        model_responses=calls,
        raw_messages=deliveries,
        model_prices=PRICES,
    ) == [
        (None, "m", 1, 0, 0, 2_500, 1.0, 0.0),
        ("c", "m", 2, 1, 10**9 + 10_000, 5_000, 100_003.0, 3.0),
        ("c", "unpriced", 1, 0, 0, 0, None, None),
    ]


def test_model_outages(result):
    # Minutes 0, 1, 3 and 5 are outage minutes. Minute 2 has a failure rate of exactly 50%, and minute 4 has no calls.
    statuses = [
        (0, None),
        (59.9, 429),
        (30, 200),
        (60, 500),
        (120, 500),
        (121, 200),
        (180, 401),
        (300, 401),
    ]
    calls = [
        make_model_call(n, n, seconds, status)
        for n, (seconds, status) in enumerate(statuses)
    ]
    assert result(
        "model_outages", model_responses=[*calls, make_model_call(9, 9, 60, model="M")]
    ) == [
        ("m", make_timestamp(0), make_timestamp(120), 4, 3),
        ("m", make_timestamp(180), make_timestamp(240), 1, 1),
        ("m", make_timestamp(300), make_timestamp(360), 1, 1),
    ]


def test_enrichment_latency(result):
    # Twenty latencies of -1, 0, ... 18 seconds: the percentiles are the 10th, 19th and 20th values.
    deliveries = [make_delivery(n, b"", seconds=0) for n in range(21)]
    calls = [make_model_call(n, n, n - 1, status=None) for n in range(20)] + [
        make_model_call(50, 0, 99, model="late"),
        make_model_call(51, 77),
    ]
    assert result(
        "enrichment_latency",
        raw_messages=deliveries + deliveries[:3],
        model_responses=calls,
    ) == [(date(2026, 3, 14), "m", 20, 8_000_000, 17_000_000, 18_000_000, 18_000_000)]


def test_enrichment_backlog(result):
    # One message completes on a minute boundary, one has a response that predates it, and one has no response.
    deliveries = [
        make_delivery(0, {}, seconds=59),
        make_delivery(1, None, seconds=60),
        make_delivery(2, {}, seconds=0),
    ]
    calls = [
        make_model_call(1, 0, 500),
        make_model_call(2, 0, 180, status=None),
        make_model_call(3, 1, 0),
        make_model_call(4, 9, 240),
    ]
    assert result(
        "enrichment_backlog",
        raw_messages=deliveries + deliveries[:1],
        model_responses=calls,
    ) == [
        (0, make_timestamp(0), 2, 0, 2),
        (0, make_timestamp(60), 1, 1, 2),
        (0, make_timestamp(180), 0, 1, 1),
    ]


def test_estimate_backfill(result):
    valid_calls = [
        make_model_call(1, 0, tokens=(10_000, 0), latency_ms=500),
        make_model_call(2, 0, tokens=(30_000, 5_000), latency_ms=1000),
    ]
    excluded_calls = [
        make_model_call(3, 1, tokens=(5,)),
        make_model_call(4, 1, status=500, tokens=(5, 5)),
        make_model_call(5, 1, model="M", tokens=(5, 5)),
    ]
    assert result(
        "estimate_backfill",
        transcript_lines=make_lines(1, {}, {}, "[]", " "),
        model_responses=valid_calls + excluded_calls,
        model_prices=[*PRICES, PRICES[0] | {"model_name": "new"}],
    ) == [
        ("session-001", "m", 2, 2, 6.0, 1.5),
        ("session-001", "new", 2, 0, None, None),
    ]


def test_reconcile_store(result):
    published = [
        make_delivery(offset, {"raw_text": text})
        for offset, text in enumerate(["a", "b", "b", None])
    ]
    stored = [
        ("enriched", "a"),
        ("enriched-2", "a"),
        ("enriched", "b"),
        ("Enriched", "b"),
        ("enriched", None),
    ]
    events = [{"store_name": name, "raw_text": text} for name, text in stored]
    events.append({"store_name": "enriched", "campaign": ""})
    published += [published[0], make_delivery(9, b"{")]
    assert result(
        "reconcile_store", enriched_messages=published, stored_events=events
    ) == [
        (None, None, 4, 4, 1, 1, 1),
        ("", None, 0, 1, 0, 1, None),
    ]
