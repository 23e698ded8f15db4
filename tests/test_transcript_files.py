"""Tests for reading, writing and publishing transcript files. Utterances and malformed lines are synthetic."""

from __future__ import annotations

import json

from tablescribe.jobs.publishing import publish_transcripts
from tablescribe.operators.transcripts import read_transcript
from tablescribe.schemas import TABLE_SCHEMAS
from tablescribe.session import overridden
from tablescribe.sources.logs import FileLog
from tablescribe.sources.transcripts import (
    export_transcripts,
    read_lines,
    read_transcripts,
    write_transcripts,
)
from tests.support import collect_sorted_rows, table

UTTERANCES_SCHEMA = "recording_id bigint, seq bigint, t string, text string"


def test_export_writes_json_lines_in_sequence_order(spark, tmp_path):
    utterances_df = table(
        spark,
        UTTERANCES_SCHEMA,
        [(1, 1, "00:00:04", "a\ncapo"), (1, 0, "00:00:09", "è 🎲")],
    )
    export_transcripts(utterances_df, f"{tmp_path}/out")
    (file,) = tmp_path.glob("out/recording_id=1/*.json")
    assert (
        file.read_text("utf-8")
        == '{"t":"00:00:09","text":"è 🎲"}\n{"t":"00:00:04","text":"a\\ncapo"}\n'
    )


def test_write_transcripts_overwrites_previous_output(spark, tmp_path):
    for rows in (
        [(1, 0, "00:00:00", "prima"), (2, 0, "00:00:00", "prima")],
        [(1, 0, "00:00:00", "dopo")],
    ):
        write_transcripts(table(spark, UTTERANCES_SCHEMA, rows), str(tmp_path))
    assert collect_sorted_rows(read_transcripts(spark, str(tmp_path))) == rows
    assert collect_sorted_rows(
        read_transcript(read_lines(spark, str(tmp_path))), "text"
    ) == [("dopo",)]


def test_line_numbers_follow_file_order_across_input_splits(
    spark, tmp_path, tiny_slices
):
    (tmp_path / "b.jsonl").write_text("".join(f"riga {n}\n" for n in range(1, 201)))
    (tmp_path / "a.jsonl").write_text("riga 1\r\nriga 2")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "file_id", "line_no", "line_text"
        )
    assert lines == [
        (file_id, n, f"riga {n}")
        for file_id, count in ((1, 2), (2, 200))
        for n in range(1, count + 1)
    ]


def test_invalid_lines_are_flagged_without_failing_the_read(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes(
        b'{"t": "2:40"}\n\n{"t": \n{"text": "\xff"}\n{"text": "a"}\n{"t": null}\n'
    )
    assert collect_sorted_rows(
        read_transcript(read_lines(spark, str(tmp_path))),
        "line_no",
        "status",
        "seq",
        "t_sec",
    ) == [
        (1, "ok", 0, 160),
        (3, "malformed", None, None),
        (4, "malformed", None, None),
        (5, "ok", 1, 0),
        (6, "bad_clock", 2, None),
    ]


def test_publishing_adds_session_and_campaign_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines_df = table(
        spark,
        TABLE_SCHEMAS["transcript_lines"],
        [(1, 1, '{"text": "è", "x": 1}'), (1, 2, " "), (1, 3, " {rotto")],
    )
    log = FileLog(f"{tmp_path}/raw")
    publish_transcripts(
        lines_df, log, f"{tmp_path}/rejected", default_session="s", default_campaign="c"
    )
    ((key, value),) = collect_sorted_rows(log.read(spark), "msg_key", "msg_value")
    assert (key, json.loads(value)) == (
        b"s",
        {"t": None, "text": "è", "session_id": "s", "campaign": "c"},
    )
    assert "è".encode() in value
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected")) == [
        (1, 3, " {rotto")
    ]
