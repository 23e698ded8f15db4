"""Tests for the HTTP model with a mocked network. The API key and URL are dummy values."""

from __future__ import annotations

import json
import socket
import threading
from dataclasses import replace
from io import BytesIO
from unittest.mock import ANY, Mock

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from tablescribe.jobs.backfill import reprocess_log
from tablescribe.models import live
from tablescribe.models.base import ModelResponse, FunctionModel, ModelRequest
from tablescribe.models.live import LiveModel, ModelSetupError
from tablescribe.models.recorded import RecordedModel
from tablescribe.models.rules import LowRollModel
from tablescribe.operators.enrichment import enrich, infer
from tablescribe.operators.model_calls import model_failure_report
from tablescribe.plans import enrichment, sql
from tablescribe.schemas import ENVELOPE_SCHEMA
from tablescribe.sources.logs import FileLog
from tablescribe.sources.stores import EventStores
from tablescribe.sources.tables import read_table
from tablescribe.streaming.enrichment import Enrichment, decode_published_events
from tablescribe.streaming.running import CATCH_UP_TRIGGER, await_queries
from tablescribe.vocabulary import FALLBACK_HINT
from tests.samples import (
    make_response_body,
    make_delivery,
    make_raw_delivery,
    append_to_log,
    write_archive,
)
from tests.support import collect_sorted_rows, run_sql, table

KEY = "made-up-key-123"


@pytest.fixture(autouse=True)
def environment(monkeypatch):
    monkeypatch.setenv(live.URL_ENV_VAR, "https://model.invalid/messages")
    monkeypatch.setenv(live.MODEL_NAME_ENV_VAR, "scriba-saggio")
    monkeypatch.setenv(live.API_KEY_ENV_VAR, KEY)
    monkeypatch.setenv(live.HEADERS_ENV_VAR, '{"api-version": "1"}')


def _answer(transport):
    return LiveModel.from_environment(transport=transport).responder()(
        ModelRequest("tiro 17", [])
    )


def test_request_uses_configured_model_and_api_key_with_30s_timeout():
    requests = []

    def transport(*request):
        requests.append(request)
        return 200, make_response_body(" {}\n").encode()

    model_response = _answer(transport)
    assert model_response == ModelResponse(
        "scriba-saggio", 200, reply="{}", exchange=ANY
    )
    assert json.loads(model_response.exchange) == {
        "body": make_response_body(" {}\n"),
        "finished_at": ANY,
        "latency_ms": ANY,
    }
    ((url, headers, payload, timeout),) = requests
    assert (url, timeout, json.loads(payload)["model"]) == (
        "https://model.invalid/messages",
        30,
        "scriba-saggio",
    )
    assert (headers["x-api-key"], headers["api-version"]) == (KEY, "1")


@pytest.mark.parametrize(
    ("status", "response", "error"),
    [
        (429, make_response_body("{}").encode(), "http_error"),
        (200, b"<p>", "bad_body"),
        (200, b"\xff", "bad_body"),
    ],
)
def test_bad_response_is_reported_as_error(status, response, error):
    model_response = _answer(lambda *_: (status, response))
    assert model_response == ModelResponse(
        "scriba-saggio", status, error=error, exchange=ANY
    )
    assert json.loads(model_response.exchange)["body"] == response.decode(
        errors="replace"
    )


@pytest.mark.parametrize("status", [200, 302, 429])
def test_transport_posts_once_and_does_not_follow_redirects(monkeypatch, status):
    response = f"HTTP/1.1 {status} -\r\nLocation: http://other.invalid/\r\nContent-Length: 2\r\n\r\n{{}}"
    mock_socket = Mock(makefile=lambda _: BytesIO(response.encode()))
    mock_connect = Mock(return_value=mock_socket)
    monkeypatch.setattr(socket, "create_connection", mock_connect)
    monkeypatch.setenv("no_proxy", "*")
    assert live.post(
        "http://model.invalid/messages", {"x-api-key": KEY}, b"domanda", 30
    ) == (status, b"{}")
    assert [call.args[:2] for call in mock_connect.call_args_list] == [
        (("model.invalid", 80), 30)
    ]
    sent_bytes = b"".join(call.args[0] for call in mock_socket.sendall.call_args_list)
    assert sent_bytes.startswith(b"POST /messages ")
    assert sent_bytes.endswith(b"domanda")


@pytest.mark.parametrize("failure", [TimeoutError, RuntimeError])
def test_transport_failure_is_not_retried(failure):
    attempts = []

    def transport(*request):
        attempts.append(request)
        raise failure

    assert (_answer(transport).error, len(attempts)) == ("no_answer", 1)


@pytest.mark.parametrize("key", ["", "  ", "your_key_here", "due\nrighe"])
def test_missing_or_invalid_api_key_raises_config_error(monkeypatch, key):
    monkeypatch.setenv(live.API_KEY_ENV_VAR, key)
    with pytest.raises(ModelSetupError, match=live.API_KEY_ENV_VAR):
        LiveModel.from_environment()


def test_api_key_is_excluded_from_repr_and_pickle():
    model = LiveModel.from_environment()
    assert KEY not in repr(model)
    assert KEY.encode() not in cloudpickle.dumps(model.responder())


def test_independent_calls_run_concurrently_within_task(spark):
    class ConcurrentModel(FunctionModel):
        concurrency = 4

    barriers = {}

    def echo_after_barrier(text, _):
        barriers.setdefault("all", threading.Barrier(4)).wait(timeout=20)
        return text

    texts = table(spark, "text string", [(str(n),) for n in range(8)]).coalesce(1)
    assert collect_sorted_rows(
        infer(texts, ConcurrentModel(echo_after_barrier)), "text", "answer.reply"
    ) == [(str(n), str(n)) for n in range(8)]


@pytest.mark.parametrize(
    ("context", "lookahead"), [("accepted", False), ("accepted", True), ("seen", False)]
)
def test_recorded_calls_report_failures_and_replay_same_events(
    spark, tmp_path, monkeypatch, context, lookahead
):
    responses = {
        "tiro": (200, make_response_body('{"roll": 17}')),
        "pizza": (200, make_response_body('{"is_game_event": false}')),
        "paro": (401, f"{KEY} is not valid"),
    }

    def transport(_url, _headers, request, _timeout):
        text = json.loads(request)["messages"][0]["content"].split('"')[-2]
        if text not in responses:
            raise TimeoutError
        status, response = responses[text]
        return status, response.encode()

    monkeypatch.setitem(spark.sparkContext.environment, live.API_KEY_ENV_VAR, KEY)
    raw_log = FileLog(f"{tmp_path}/raw", segment_rows=10)
    enriched_log = FileLog(f"{tmp_path}/enriched")
    append_to_log(
        spark,
        raw_log,
        [make_raw_delivery(n, text) for n, text in enumerate([*responses, "salto"])],
    )
    model = replace(LiveModel.from_environment(transport), lookahead=lookahead)
    job = Enrichment(model, context, calls=f"{tmp_path}/model_responses.parquet")
    await_queries(
        job.start(
            spark,
            raw_log,
            enriched_log,
            f"{tmp_path}/progress",
            start="earliest",
            pace=CATCH_UP_TRIGGER,
        )
    )

    calls = read_table(spark, str(tmp_path), "model_responses")
    columns = ("msg_offset", "status", "roll")
    outcomes = collect_sorted_rows(model_failure_report(calls), "outcome", "calls")
    assert outcomes == [("http_401", 1), ("no_answer", 1), ("ok", 2)]
    assert KEY not in str(collect_sorted_rows(calls))
    published = collect_sorted_rows(
        decode_published_events(enriched_log.read(spark)), *columns
    )
    assert published == [(0, "ok", 17), (2, "fallback", None), (3, "fallback", None)]
    assert (
        collect_sorted_rows(enrich(raw_log.read(spark), RecordedModel(calls)), *columns)
        == published
    )


def test_api_key_is_only_required_setting(monkeypatch):
    for env_var in (live.URL_ENV_VAR, live.MODEL_NAME_ENV_VAR, live.HEADERS_ENV_VAR):
        monkeypatch.delenv(env_var)
    transport = Mock(return_value=(200, make_response_body("{}").encode()))
    assert _answer(transport).model_name == live.DEFAULT_MODEL_NAME
    url, headers, *_ = transport.call_args.args
    assert url == live.DEFAULT_URL
    assert headers.items() >= live.VERSION_HEADER.items()


def test_missing_executor_api_key_fails_job_and_leaves_store_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(spark.sparkContext.environment, live.API_KEY_ENV_VAR, "")
    deliveries = table(spark, ENVELOPE_SCHEMA, [make_raw_delivery(0, "tiro 3")])
    stores = EventStores(spark, str(tmp_path))
    reprocess_log(deliveries, stores, LowRollModel())
    with pytest.raises(
        PySparkException, match=f"On an executor, {live.API_KEY_ENV_VAR}"
    ):
        reprocess_log(
            deliveries, stores, LiveModel.from_environment(lambda *_: (200, b""))
        )
    assert collect_sorted_rows(stores.read(), "roll", "party_risk") == [(3, "high")]


def test_live_plan_enriches_with_accepted_context_and_quarantines_malformed_messages(
    spark, tmp_path, monkeypatch
):
    def transport(_url, _headers, request, _timeout):
        context, utterance, _ = json.loads(request)["messages"][0][
            "content"
        ].splitlines()
        context_text = ";".join(
            entry["text"] for entry in json.loads(context.partition(": ")[2])
        )
        reply = json.dumps(
            {
                "is_game_event": "pizza" not in utterance,
                "character": "Mira",
                "dm_hint": context_text,
            }
        )
        return 529 if "paro" in utterance else 200, json.dumps(
            {"content": [{"text": reply}]}
        ).encode()

    monkeypatch.setitem(spark.sparkContext.environment, live.API_KEY_ENV_VAR, KEY)
    raw_messages = [
        *(
            make_raw_delivery(n, text)
            for n, text in enumerate(["tiro", "pizza", "paro", "salto"])
        ),
        make_delivery(4, b"\xff{"),
    ]
    archive = write_archive(spark, tmp_path, {"raw_messages": raw_messages})
    events = enrichment.enrich_with_live_model(
        spark, archive, transport, quarantine=f"{tmp_path}/rejected"
    )
    assert collect_sorted_rows(
        events, "msg_offset", "error", "character", "dm_hint"
    ) == [
        (0, None, "Mira", ""),
        (2, "http_error", "", FALLBACK_HINT),
        (3, None, "Mira", "tiro;paro"),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_sorted_rows(quarantined, "msg_offset", "msg_value", "status") == [
        (4, b"\xff{", "malformed")
    ]


def test_missing_api_key_keeps_all_utterances_as_fallback_events(
    spark, odd_archive, monkeypatch, caplog
):
    monkeypatch.delenv(live.API_KEY_ENV_VAR)
    statuses = collect_sorted_rows(
        enrichment.enrich_with_live_model(spark, odd_archive), "status", "error"
    )
    assert statuses == [("fallback", "not_configured")] * len(
        run_sql(odd_archive, sql.render_statement("infer"))
    )
    assert live.API_KEY_ENV_VAR in caplog.text
