"""Tests for batch enrichment. All utterances and replies are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tablescribe.models.base import FunctionModel
from tablescribe.models.rules import PoorStreakModel
from tablescribe.operators import lookahead as ahead
from tablescribe.operators.enrichment import (
    infer_with_feedback,
    enrich,
    infer_in_context,
)
from tablescribe.operators.messages import rejected
from tablescribe.operators.ordered import SLICE_ROWS_SETTING, Slices
from tablescribe.schemas import ENVELOPE_SCHEMA
from tablescribe.session import overridden
from tablescribe.vocabulary import FALLBACK_HINT
from tests.echo_model import CrashingEchoModel, EchoModel, compute_expected_events
from tests.samples import make_delivery, make_raw_delivery
from tests.support import collect_sorted_rows, table


def test_one_utterance_produces_one_event(spark):
    message = {
        "t": "00:00:47",
        "text": "mira tira diciassette",
        "session_id": "s",
        "campaign": "L'Isola",
    }
    annotation = {
        "character": "Mira",
        "action": "Mira colpisce il goblin",
        "roll": 17,
        "roll_type": "attack",
        "party_risk": "low",
        "dm_hint": "Fai fuggire il goblin.",
    }
    model = FunctionModel(
        lambda *_: f"```json\n{json.dumps({'is_game_event': True, **annotation})}\n```"
    )
    (event,) = enrich(
        table(spark, ENVELOPE_SCHEMA, [make_delivery(5, message)]),
        model,
        clock=col("sent_at"),
    ).collect()
    assert event.asDict() == {
        "topic_partition": 0,
        "msg_offset": 5,
        "error": None,
        "status": "ok",
        "event_time": "00:00:47",
        "session_id": "s",
        "campaign": "L'Isola",
        "raw_text": "mira tira diciassette",
        **annotation,
        "ingest_ts": "2026-03-14T20:00:05.000000Z",
    }


@pytest.mark.parametrize("context", ["accepted", "seen"])
@pytest.mark.parametrize("slice_rows", [4, 1000])
def test_model_is_called_once_per_message_with_correct_context(
    spark, context, slice_rows
):
    rng = Random(0)
    texts = ["tiro", "salto", "guasto", "paro", "curo", "fuggo", "miro", "è 🎲"]
    sessions = ["a"] * 8 + ["b", None]
    messages = [
        make_raw_delivery(n, rng.choice(texts), rng.choice(sessions), int(n > 60))
        for n in range(70)
    ]
    deliveries = rng.sample(messages * 2 + [make_delivery(99, b"{")], 141)
    model = EchoModel(spark)
    with overridden(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        events = enrich(
            table(spark, ENVELOPE_SCHEMA, deliveries), model, context=context
        )
        assert collect_sorted_rows(
            events, "msg_offset", "dm_hint"
        ) == compute_expected_events(messages, context)
    assert model.calls == len(messages)


@pytest.mark.parametrize(
    ("count", "slice_rows", "most_calls"), [(3000, 500, 3300), (12, 3, 30)]
)
def test_lookahead_produces_same_events_with_bounded_extra_calls(
    spark, count, slice_rows, most_calls
):
    rng = Random(0)
    texts = ["guasto", "è 🎲", *(f"tiro {n}" for n in range(min(count // 6, 10)))]
    messages = [
        make_raw_delivery(n, rng.choice(texts), "a" if n % 10 else None)
        for n in range(count)
    ]
    model = EchoModel(spark, lookahead=True)
    with overridden(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        events = enrich(table(spark, ENVELOPE_SCHEMA, messages), model)
    assert collect_sorted_rows(
        events, "msg_offset", "dm_hint"
    ) == compute_expected_events(messages)
    assert count < model.calls <= most_calls


@pytest.mark.parametrize("lookahead", [False, True])
def test_context_column_matches_model_input_across_arrow_batches(spark, lookahead):
    rng = Random(3)
    texts = ["", "è 🎲", *(f"tiro {n}" for n in range(12))]
    rows = [
        ("a" if n % 5 else None, n, rng.choice([None, "0"]), rng.choice(texts))
        for n in range(400)
    ]
    utterances = table(spark, "session_id string, n int, t string, text string", rows)
    with overridden(
        spark,
        {
            SLICE_ROWS_SETTING: "100",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    ):
        slices = Slices.of(utterances, ["session_id"], ["n"])
        predictions = infer_in_context(utterances, EchoModel(spark, lookahead), slices)
        actual = collect_sorted_rows(predictions, "n", "context.text", "answer.reply")
    assert slices.cuts
    assert [n for n, _, _ in actual] == list(range(400))
    assert all(
        ";".join(context) == json.loads(reply)["dm_hint"]
        for _, context, reply in actual
    )


def test_lookahead_reprocesses_only_slices_with_incorrect_initial_context(
    spark, monkeypatch
):
    # The third slice only repeats the second slice's last text, so the fourth slice's initial context is wrong twice.
    texts = [f"tiro {19 if 20 <= n < 30 else n}" for n in range(60)]
    utterances = table(spark, "n int, text string", list(enumerate(texts))).selectExpr(
        "*", "'a' AS id", "'0' AS t"
    )
    ((group_hash,),) = collect_sorted_rows(utterances.limit(1), xxhash64(lit(0), "id"))
    slices = Slices(("id",), ("n",), tuple((group_hash, n) for n in range(9, 50, 10)))
    passes, original_revised = [], ahead._revised

    def spy_revised(starts, predictions, *args):
        passes.append([n for (n,) in collect_sorted_rows(predictions, "n")])
        return original_revised(starts, predictions, *args)

    monkeypatch.setattr(ahead, "_revised", spy_revised)
    predictions = infer_in_context(utterances, EchoModel(spark, lookahead=True), slices)
    assert collect_sorted_rows(predictions, "n", "kept") == [
        (n, not 20 <= n < 30) for n in range(60)
    ]
    assert passes == [list(range(10, 60)), list(range(30, 40))]


@pytest.mark.parametrize("lookahead", [False, True])
def test_collected_context_values_distinguish_identical_utterances(spark, lookahead):
    rows = [
        (None, n, "0", "guasto" if n % 4 == 1 else "tiro", False) for n in range(16)
    ]
    utterances = table(
        spark, "id string, n int, t string, text string, carried boolean", rows
    )
    with overridden(
        spark,
        {SLICE_ROWS_SETTING: "3", "spark.sql.execution.arrow.maxRecordsPerBatch": "2"},
    ):
        slices = Slices.of(utterances, ["id"], ["n"])
        model = EchoModel(spark, lookahead)
        actual = collect_sorted_rows(
            infer_with_feedback(utterances, model, slices, 1, {"before": col("n")}),
            "n",
            "before",
        )
    accepted_indices = [0, 1, 2, 5, 6, 9, 10, 13, 14]
    assert actual == [
        (n, [m for m in accepted_indices if m < n][-1:]) for n in range(16)
    ]


def test_long_session_recovers_from_worker_crash_in_each_stage(spark):
    messages = [
        make_raw_delivery(n, text)
        for n, text in enumerate(
            ["tiro", "salto", "paro", "curo", "tiro", "miro", "fuggo"] * 3
        )
    ]
    with overridden(spark, {SLICE_ROWS_SETTING: "1"}):
        events = enrich(
            table(spark, ENVELOPE_SCHEMA, messages), CrashingEchoModel(spark)
        )
    assert collect_sorted_rows(
        events, "msg_offset", "dm_hint"
    ) == compute_expected_events(messages)


def test_output_and_context_include_fallbacks_but_not_non_game_messages(spark):
    messages = [
        make_raw_delivery(n, text)
        for n, text in enumerate(["1 " + "eco " * 60, "ciao", "tiro 2", "tiro 15"])
    ]
    events = enrich(table(spark, ENVELOPE_SCHEMA, messages), PoorStreakModel())
    assert collect_sorted_rows(
        events, "msg_offset", "status", "party_risk", "dm_hint"
    ) == [
        (0, "fallback", "unknown", FALLBACK_HINT),
        (2, "ok", "medium", ""),
        (3, "ok", "medium", ""),
    ]


def test_unknown_context_mode_raises(spark):
    with pytest.raises(ValueError, match="no kind of context"):
        enrich(
            table(spark, ENVELOPE_SCHEMA, [make_raw_delivery(0, "tiro")]),
            PoorStreakModel(),
            context="heard",
        )


def test_rejected_messages_include_raw_payload_and_reason(spark):
    status_by_payload = {
        None: "empty",
        b"": "empty",
        b"[1]": "not_object",
        b"{} {}": "malformed",
        b'{"a": "\xff"}': "malformed",
    }
    deliveries = [
        make_delivery(n, payload)
        for n, payload in enumerate([*status_by_payload, b"{}"])
    ]
    assert (
        dict(
            collect_sorted_rows(
                rejected(table(spark, ENVELOPE_SCHEMA, deliveries)),
                "msg_value",
                "status",
            )
        )
        == status_by_payload
    )
