"""Test data builders. All utterances, names, replies and corrupted values are synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tablescribe.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS
from tablescribe.sources.logs import FileLog
from tablescribe.vocabulary import (
    DEFAULT_CAMPAIGN,
    DEFAULT_SESSION,
    FALLBACK_HINT,
    ROLL_TYPES,
)
from tests.support import table

Row = dict[str, Any]

BASE_TIME = datetime(2026, 3, 14, 20, tzinfo=UTC)

INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "42",
    '"tiro"',
    '[{"text": "tiro"}]',
    '{"text": "tiro',
    '{"text": "tiro",}',
    "{'text': 'tiro'}",
    '{"text": NaN}',
    '{"text": "tiro"} e poi',
    '{"text": "tiro"}{"text": "tiro"}',
    '{"text": "tiro"},{"text": "tiro"}',
    '{"text": "tiro"}]}',
    '{"text": "tiro\n}',
    '{"text": "\\x"}',
    "} {",
]

_TEXTS = [
    "tiro 17 contro il drago di rame",
    "Tiro 17 contro il drago di rame",
    "tiro 3",
    "faccio 20 in furtività",
    "faccio 120 danni",
    "\u00a0una TRAPPOLA col veleno\t",
    "l'ultima fuga dal ponte crollato, 9",
    'dice "fermi"\\ e\nva 🎲',
    "furtivita\u0300 1234567890",
    "eco 8 " * 60,
    "ok",
    " ok ",
    "\u200b",
    " ",
    "",
    None,
]
_CLOCKS = [
    "00:00:05",
    "2:40",
    "00:02:40",
    "0:75",
    "600",
    "12:00",
    "00:24:59",
    "00:25:00",
    "100:00:00",
    "1:2:3:4",
    None,
]
_SESSIONS = [DEFAULT_SESSION] * 4 + ["Session-001", "città", "", None]
_CAMPAIGNS = [DEFAULT_CAMPAIGN] * 4 + ["L'Isola", "", None]
_RISKS = ["high"] * 8 + ["low", "medium"] * 2 + ["High", "unknown", "", None]
_NAMES = ["Mirò", "miro", " Mira ", "Mirra", "Irra", "Tobo", "T", "🎲", " ", "", None]
_HINTS = [
    "Apri una via di fuga.",
    "Arma la trappola.",
    "piano " * 36,
    FALLBACK_HINT,
    FALLBACK_HINT,
    "",
    None,
]
_FLAGS = [True] * 8 + [False, False, None, 0, 0.0, "", [], {}, "false", 1, [0]]
_ROLLS = [
    17,
    3,
    20,
    None,
    "17",
    "017",
    "-3",
    "17.5",
    "3d6",
    17.9,
    -3.9,
    True,
    [4],
    2**31,
    "9" * 30,
]
_STORES = ["enriched"] * 4 + [
    "enriched-week1",
    "Enriched",
    "enriched/à=1 %",
    "scratch",
    "",
]


def make_timestamp(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_delivery(
    offset: int,
    value: Row | bytes | None,
    partition: int = 0,
    seconds: float | None = None,
) -> Row:
    """Build a log message sent ``seconds`` after ``BASE_TIME``; ``seconds`` defaults to ``offset``."""
    return {
        "topic_partition": partition,
        "msg_offset": offset,
        "msg_value": (
            json.dumps(value, ensure_ascii=False).encode()
            if isinstance(value, dict)
            else value
        ),
        "sent_at": make_timestamp(offset if seconds is None else seconds),
    }


def make_raw_delivery(
    offset: int, text: str, session_id: str | None = "a", partition: int = 0
) -> Row:
    """Build a well-formed message for the raw log."""
    return make_delivery(
        offset,
        {"t": str(offset), "text": text, "session_id": session_id, "campaign": "c"},
        partition,
    )


def append_to_log(spark: SparkSession, log: FileLog, deliveries: list[Row]) -> None:
    """Append messages to a log, preserving their offsets."""
    log.append(table(spark, ENVELOPE_SCHEMA, deliveries))


def make_response_body(reply: Any, **extra_fields: Any) -> str:
    """Build a JSON response body with ``reply`` in its first content block."""
    return json.dumps({"content": [{"type": "text", "text": reply}], **extra_fields})


def write_archive(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[Row]]
) -> str:
    """Write a Parquet archive and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            table(spark, schema, tables.get(name, [])).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Row]]:
    """Generate small tables of low-cardinality values so that duplicate keys, ties and nulls are common."""
    rng = Random(seed)
    raw = [_random_raw_delivery(rng, i) for i in range(300)]
    enriched = [_random_enriched_delivery(rng, i) for i in range(300)]
    return {
        "recordings": [_random_recording(rng, i) for i in range(25)],
        "transcript_files": [_random_file_settings(rng, i) for i in range(7)],
        "transcript_lines": [_random_line(rng, i) for i in range(1, 250)],
        "raw_messages": rng.sample(
            raw + rng.choices(raw, k=20) + raw[200:201] * 100, 420
        ),
        "model_responses": [_call(rng, i, rng.choice(raw)) for i in range(500)],
        "model_prices": [
            {"model_name": "scriba", "input_cents": 80, "output_cents": 400}
        ],
        "enriched_messages": rng.sample(
            enriched + rng.choices(enriched, k=20) + enriched[150:151] * 100, 420
        ),
        "stored_events": [_random_stored_event(rng, i) for i in range(500)],
    }


def _drop_random_fields(rng: Random, fields: Row) -> Row:
    return {name: value for name, value in fields.items() if rng.random() > 0.1}


def _random_json_text(rng: Random, fields: Row) -> str:
    """Serialize most of ``fields`` as a JSON object, occasionally duplicating a key or returning invalid text."""
    text = json.dumps(
        _drop_random_fields(rng, fields) | {"extra": {"text": 1}},
        ensure_ascii=rng.random() < 0.5,
    )
    with_duplicate_key = f'{{"{rng.choice(list(fields))}": "prima", {text[1:]}'
    return rng.choices(
        [text, f" {text}\r\n", with_duplicate_key, rng.choice(INVALID_JSON_OBJECTS)],
        [14, 2, 2, 2],
    )[0]


def _random_payload(rng: Random, fields: Row) -> bytes | None:
    return rng.choices(
        [_random_json_text(rng, fields).encode(), b'{"text": "\xff"}', None], [38, 1, 1]
    )[0]


def _random_utterance(rng: Random) -> Row:
    return {
        "t": rng.choice([*_CLOCKS, 700, "5\n"]),
        "text": rng.choice([*_TEXTS, 12, True, ["è", "🎲"]]),
    }


def _random_game(rng: Random) -> Row:
    return {"session_id": rng.choice(_SESSIONS), "campaign": rng.choice(_CAMPAIGNS)}


def _random_annotation(rng: Random) -> Row:
    return {
        "character": rng.choice(_NAMES),
        "action": rng.choice(_TEXTS),
        "roll": rng.choice(_ROLLS),
        "roll_type": rng.choice([*ROLL_TYPES, "Attack", None]),
        "party_risk": rng.choice(_RISKS),
        "dm_hint": rng.choice(_HINTS),
    }


def _random_event(rng: Random, seconds: float) -> Row:
    ts = make_timestamp(seconds).isoformat().removesuffix("+00:00")
    ts_variants = [f"{ts}Z"] * 10 + [
        f"{ts}+02:00",
        f"{ts}-00:30",
        ts,
        "2026-02-30T10:00:00Z",
        "00:00:47",
        None,
    ]
    utterance = {
        "event_time": rng.choice(_CLOCKS),
        "raw_text": rng.choice(_TEXTS[2:7] + _TEXTS[8:11] + [None]),
    }
    return (
        utterance
        | _random_game(rng)
        | _random_annotation(rng)
        | {"ingest_ts": rng.choice(ts_variants)}
    )


def _random_recording(rng: Random, index: int) -> Row:
    starts = [
        0.0,
        4.9,
        75.5,
        160.0,
        599.99,
        700.0,
        360_000.5,
        -0.5,
        2e9,
        math.nan,
        None,
    ]
    segments = [
        {"start": rng.choice(starts), "text": rng.choice(_TEXTS)} for _ in range(60)
    ]
    return {
        "recording_id": 2**62 - index,
        "origin": "sessione.mp3",
        "is_link": rng.random() < 0.6,
        "clip_start": rng.choice([None, "", "0:75", "presto", "00:10:00"]),
        "clip_end": rng.choice([None, "", "160", "tardi", "00:25:00"]),
        "campaign": rng.choice(_CAMPAIGNS),
        "recorded_at": make_timestamp(index * 1799.5),
        "segments": rng.choice(
            [None, [], [None, *segments], segments[:3] * 2 + segments, segments]
        ),
    }


def _random_file_settings(rng: Random, file_id: int) -> Row:
    speed = [4.0, 0.0, None, -1.0, math.nan, math.inf, 0.3][file_id]
    return {
        "file_id": file_id,
        "file_name": "sessione.jsonl",
        "speed": speed,
    } | _random_game(rng)


def _random_line(rng: Random, line_no: int) -> Row:
    text = rng.choice(["", "\u00a0"]) + _random_json_text(rng, _random_utterance(rng))
    return {
        "file_id": rng.choice([0] * 4 + list(range(8))),
        "line_no": line_no,
        "line_text": text,
    }


def _random_raw_delivery(rng: Random, index: int) -> Row:
    fields = _random_utterance(rng) | _random_game(rng)
    key = rng.choice([fields["session_id"], DEFAULT_SESSION, None])
    seconds = index * 20 - rng.choice([0, 0, 0, 20.0005, 500])
    # Each offset appears in both partitions, and offsets are too large to distinguish as doubles.
    delivery = make_delivery(
        2**60 + index // 2, _random_payload(rng, fields), index % 2, seconds
    )
    return delivery | {"msg_key": None if key is None else key.encode()}


def _random_enriched_delivery(rng: Random, offset: int) -> Row:
    seconds = offset * 60 + offset // 50 * 1740
    fields = _random_event(rng, seconds - rng.choice([0, 0, 0, 60, 599.5, 200_000])) | {
        "@version": "1"
    }
    return make_delivery(offset, _random_payload(rng, fields), seconds=seconds)


def _call(rng: Random, call_id: int, message: Row) -> Row:
    reply = _random_json_text(
        rng, {"is_game_event": rng.choice(_FLAGS)} | _random_annotation(rng)
    )
    reply = rng.choice(
        [reply, reply, f"\u00a0```json\n{reply}\n``` ", f"Ecco: {reply}. Buon gioco!"]
    )
    token_counts = [400] * 5 + [-1, 10**9, 10**9 + 1, 1.5, "7", None]
    usage = _drop_random_fields(
        rng,
        {
            "input_tokens": rng.choice(token_counts),
            "output_tokens": rng.choice(token_counts),
        },
    )
    mixed_type_body = json.dumps({"content": [{"text": reply}, 5], "usage": []})
    malformed_bodies = [
        make_response_body({"is_game_event": False}),
        make_response_body(reply)[:-1],
        '{"content": []}',
        '{"content": "x"}',
        mixed_type_body,
        "<p>",
        None,
    ]
    return {
        "call_id": call_id,
        "topic_partition": rng.choices([message["topic_partition"], 9], [30, 1])[0],
        "msg_offset": message["msg_offset"],
        "model_name": rng.choice(["scriba", "scriba", "Scriba"]),
        "finished_at": message["sent_at"]
        + timedelta(seconds=rng.choice([0, 1.5, 30, 30.000001, -1, 90_000])),
        "latency_ms": rng.randrange(3000),
        "http_status": rng.choice([200] * 8 + [429, None]),
        "body": (
            make_response_body(reply, usage=usage)
            if rng.random() < 0.85
            else rng.choice(malformed_bodies)
        ),
    }


def _random_stored_event(rng: Random, index: int) -> Row:
    seconds = rng.randrange(150) * 60 - rng.choice([0, 0, 0, 0.25, 7 * 86_400])
    metadata = {
        "doc_id": -(2**61) + index * 7,
        "store_name": rng.choice(_STORES),
        "ts": make_timestamp(seconds),
    }
    return (
        _random_event(rng, seconds)
        | metadata
        | {"roll": rng.choice([17, 3, 20, 0, -4, 2**31 - 1, None])}
    )
