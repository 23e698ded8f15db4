"""End-to-end tests that chain CLI commands into typical workflows. All utterances are synthetic."""

from __future__ import annotations

import pytest

from tablescribe import cli
from tablescribe.models.live import API_KEY_ENV_VAR
from tablescribe.operators.messages import decode_messages
from tablescribe.schemas import TABLE_SCHEMAS
from tablescribe.sources.logs import FileLog
from tablescribe.sources.stores import EventStores
from tablescribe.vocabulary import DEFAULT_SESSION
from tests.samples import (
    make_timestamp,
    make_delivery,
    make_raw_delivery,
    append_to_log,
)
from tests.support import collect_sorted_rows, table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def recordings(spark, tmp_path):
    texts = ["tiro 3", "ciao", "paro con 4", "tiro 5", "eco " * 60]
    segments = [{"start": 2.5 * n, "text": f" {text}"} for n, text in enumerate(texts)]
    recording = {
        "recording_id": 1,
        "is_link": False,
        "recorded_at": make_timestamp(0),
        "segments": segments,
    }
    table(spark, TABLE_SCHEMAS["recordings"], [recording]).write.parquet(
        f"{tmp_path}/recordings"
    )


def test_streaming_pipeline_from_recordings_to_dashboard(
    spark, run, recordings, tmp_path, capfd
):
    run("build-transcripts --recordings @recordings --location @transcripts")
    run(
        "publish --transcripts @transcripts --sink @raw --quarantine @rejected --session s"
    )
    stream_args = "--source @raw --sink @enriched --stores @stores --progress @p"
    run(f"run {stream_args} --model low-roll --start earliest --once --echo")
    run("dashboard --stores @stores --output @panels")
    run(
        "report filter_events --stores @stores --where party_risk=high roll=4 --output @matching"
    )
    for name in ("session_feed", "session_summary"):
        run(f"report {name} --stores @stores --output @{name}")
    run("reconcile --source @enriched --stores @stores --output @reconciled")
    for view in ("alerts", "sittings"):
        run(f"watch {view} --source @enriched --location @views/{view} --once")
        run(f"show {view} --location @views/{view} --output @{view}")

    def read_output(name, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    assert "batch 0: 3 ok, 1 fallback, 1 dropped, 0 rejected" in capfd.readouterr().out
    assert read_output("matching", "event_time") == [("00:00:05",)]
    assert read_output("session_feed", "feed_pos", "t_sec") == [
        (1, 0),
        (2, 5),
        (3, 7),
        (4, 10),
    ]
    assert read_output("session_summary", "events", "high_risk", "fallbacks") == [
        (4, 3, 1)
    ]
    assert read_output("reconciled", "published", "stored", "reload_offset") == [
        (4, 4, None)
    ]
    risk_panel = spark.read.parquet(f"{tmp_path}/panels").filter("panel = 'risk'")
    assert collect_sorted_rows(risk_panel, "party_risk", "events") == [
        ("high", 3),
        ("unknown", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/alerts"), "session_id"
    ) == [("s",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sittings"), "session_id", "events"
    ) == [("s", 4)]


@pytest.mark.parametrize("layout", ["", "--file-per-recording"])
def test_publish_creates_one_session_per_recording_and_limits_file_count(
    spark, run, tmp_path, layout
):
    segments = [{"start": float(n), "text": f"tiro {n}"} for n in range(40)]
    recording_rows = [
        {"recording_id": n, "is_link": False, "segments": segments} for n in (7, 8, 9)
    ]
    table(spark, TABLE_SCHEMAS["recordings"], recording_rows).coalesce(1).write.parquet(
        f"{tmp_path}/recordings"
    )
    run(f"build-transcripts --recordings @recordings --location @transcripts {layout}")
    run("publish --transcripts @transcripts --sink @raw --quarantine @rejected")
    log = FileLog(f"{tmp_path}/raw").read(spark)
    messages = collect_sorted_rows(
        decode_messages(log), "session_id", "msg_offset", "text"
    )
    assert [row[::2] for row in messages] == [
        (f"recording-{n}", segment["text"]) for n in (7, 8, 9) for segment in segments
    ]
    assert len(log.inputFiles()) <= 2


def test_publish_applies_per_file_settings(spark, run, tmp_path):
    (tmp_path / "transcripts").mkdir()
    for name in ("friday 1+2.jsonl", "other.jsonl"):
        (tmp_path / "transcripts" / name).write_text('{"t": "1", "text": "tiro"}')
    settings = [{"file_name": "friday 1+2.jsonl", "session_id": "friday"}] * 2
    table(spark, TABLE_SCHEMAS["transcript_files"], settings).write.parquet(
        f"{tmp_path}/settings"
    )
    run(
        "publish --transcripts @transcripts --sink @raw --quarantine @rejected --settings @settings --campaign c"
    )
    messages = decode_messages(FileLog(f"{tmp_path}/raw").read(spark))
    assert collect_sorted_rows(messages, "session_id", "campaign") == [
        ("friday", "c"),
        (DEFAULT_SESSION, "c"),
    ]


def test_backfilled_store_can_be_maintained_and_searched(
    spark, run, recordings, tmp_path, capfd
):
    run("backfill --recordings @recordings --stores @stores --model poor-streak")
    run("repair --stores @stores --model fresh-opening")
    run("dedupe --stores @stores")
    assert (
        collect_sorted_rows(EventStores(spark, f"{tmp_path}/stores").read(), "dm_hint")
        == [("",)] * 4
    )
    run("search PARO --stores @stores")
    stdout = capfd.readouterr().out
    assert "paro con 4" in stdout
    assert "tiro" not in stdout
    run("index --stores @stores --index @index")
    run("rank tiro 5 --stores @stores --index @index --output @hits")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/hits"), "hit_no", "raw_text"
    ) == [(1, "tiro 5"), (2, "tiro 3")]


def test_raw_log_can_be_reprocessed_merged_and_monitored(spark, run, tmp_path, capfd):
    append_to_log(
        spark,
        FileLog(f"{tmp_path}/raw"),
        [
            make_raw_delivery(n, text)
            for n, text in enumerate(["tiro 3", "tiro 5", "paro"])
        ],
    )
    append_to_log(
        spark,
        FileLog(f"{tmp_path}/enriched"),
        [make_delivery(0, {"raw_text": "fuggo"})],
    )
    run("reprocess --source @raw --stores @stores --model fresh-opening --lookahead")
    run("merge --source @enriched --stores @stores --quarantine @rejected")
    run("compact --stores @stores")
    assert collect_sorted_rows(
        EventStores(spark, f"{tmp_path}/stores").read(), "raw_text"
    ) == [("fuggo",), ("paro",), ("tiro 3",)]
    run("unused --table @stores")
    assert capfd.readouterr().out.count("event_date=2026-03-14") == 2

    call = {
        "topic_partition": 0,
        "msg_offset": 1,
        "http_status": 200,
        "finished_at": make_timestamp(2),
    }
    table(spark, TABLE_SCHEMAS["model_responses"], [call]).write.parquet(
        f"{tmp_path}/calls"
    )
    run("watch-overdue --source @raw --calls @calls --location @view --once")
    run("show overdue --location @view --output @overdue")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/overdue"), "msg_offset"
    ) == [(0,), (2,)]


def test_report_runs_plan_by_name(spark, run, odd_archive, tmp_path):
    run(f"report total_events --archive {odd_archive} --output @total")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/total")) == [(500,)]


def test_missing_api_key_exits_before_job_starts(run, monkeypatch, capsys, tmp_path):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        run("enrich --source @raw --sink @enriched --progress @progress")
    assert API_KEY_ENV_VAR in capsys.readouterr().err
    assert not (tmp_path / "progress").exists()
