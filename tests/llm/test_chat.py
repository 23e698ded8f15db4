"""Tests for chat parsing and formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col

from tablescribe.llm.chat import format_conversations, extract_loss_texts, parse_turns
from tablescribe.llm.chat_layouts import (
    extract_canonical_turns,
    build_layout_report,
    map_records,
)
from tests.support import collect_sorted_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EQUIVALENT_CONVERSATIONS = [
    {
        "messages": [
            {"role": "user", "content": "a\n\nb"},
            {"role": "assistant", "content": [{"text": "7"}]},
        ]
    },
    {
        "id": 1,
        "conversations": [
            {"from": "human", "value": "a\n\nb"},
            {"from": "gpt", "value": "7"},
        ],
    },
    {
        "contents": [
            {"role": "user", "parts": [{"text": "a"}, {"text": "b"}]},
            {"role": "bot", "parts": [{"text": 7}]},
        ]
    },
    {"instruction": "a", "input": "b", "output": 7, "system": ""},
    {"prompt": "a\n\nb", "completion": "7"},
    {"question": "a", "context": "b", "answer": "7"},
]
FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### user: ",
    "</turn>",
    "</turn",
    "\n",
    ": ",
    r"\e",
    r"\b",
    "h",
    "c",
    "🎲",
    " ",
]


def make_records(spark, texts):
    return table(
        spark,
        "conv_id bigint, record string, turns int",
        [(i, text, 0) for i, text in enumerate(texts)],
    )


def parse_formatted(formatted):
    text = col("formatted")
    return collect_sorted_rows(
        formatted,
        "conv_id",
        "part",
        parse_turns(text),
        extract_loss_texts(text, col("loss_spans")),
    )


def test_all_layouts_normalize_to_same_turns(spark):
    turns = extract_canonical_turns(
        make_records(spark, map(json.dumps, EQUIVALENT_CONVERSATIONS))
    )
    assert collect_sorted_rows(turns) == [
        (i, *turn)
        for i in range(6)
        for turn in ((0, "user", "a\n\nb"), (1, "assistant", "7"))
    ]


def test_layout_report_groups_by_json_paths_and_includes_unrecognized_records(spark):
    same_layout = [
        '{"messages": [{"role": "a", "content": 1}]}',
        '{"messages": [{"content": null}, {"role": "b"}]}',
    ]
    report = build_layout_report(
        make_records(
            spark,
            [*same_layout, '{"a": {"b": 1}}', None, "", "[1]", "{", "[" * 100_000],
        )
    )
    assert collect_sorted_rows(report, "conv_id", "layout", "records") == [
        (0, "messages", 2),
        (2, None, 1),
        (3, None, 5),
    ]


def test_invalid_values_become_empty_strings_and_null_numbers(spark):
    invalid_records = [
        '{"turn": "x", "role": null}',
        '{"turn": 4, "role": "tool", "text": "\\ud800"}',
    ]
    assert collect_sorted_rows(
        extract_canonical_turns(make_records(spark, invalid_records))
    ) == [(0, None, "", ""), (1, 4, "tool", "?")]
    assert map_records(make_records(spark, [])).isEmpty()


def test_template_delimits_turns_and_loss_spans_cover_only_assistant_text(spark):
    df = table(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", r"\### x</turn>"), (1, 0, "user", "🎲?")],
    )
    ((text, spans),) = collect_sorted_rows(
        format_conversations(df), "formatted", "loss_spans"
    )
    assert text == "### user: 🎲?</turn>\n### assistant: \\b\\h x\\e</turn>\n"
    assert [text[span["start"] : span["end"]] for span in spans] == [r"\b\h x\e"]


def test_arbitrary_turns_round_trip_when_conversation_is_split(spark, tiny_slices):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "", "a: b", "### </turn>\n"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=i % 9)))
        for i in range(400)
    ]
    turns.append(("assistant", "é#" * 500_000))
    parts = parse_formatted(
        format_conversations(
            table(spark, TURNS_SCHEMA, [(5, i, *turn) for i, turn in enumerate(turns)])
        )
    )
    assert len(parts) > 10
    assert [(turn["role"], turn["text"]) for part in parts for turn in part[2]] == turns
    assert [text for part in parts for text in part[3]] == [
        text for role, text in turns if role == "assistant"
    ]


def test_is_whole_is_false_only_for_split_conversations(spark, tiny_slices):
    df = table(
        spark,
        TURNS_SCHEMA,
        [(1, 0, "user", "a"), *((2, i, "user", "b") for i in range(100))],
    )
    assert collect_sorted_rows(
        format_conversations(df).select("conv_id", "is_whole").distinct()
    ) == [(1, True), (2, False)]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, "assistant", None),
        (2, "user", "b"),
        (2, "user", "a"),
        (2, "user", "a"),
        (-1, None, "x"),
    ]
    df = table(spark, f"{TURNS_SCHEMA}, part int", [(None, *row, 9) for row in rows])
    ((conv_id, _, turns, loss_texts),) = parse_formatted(format_conversations(df))
    expected = [
        ("", "x"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
    ]
    assert [tuple(turn.values()) for turn in turns] == expected
    assert (conv_id, loss_texts) == (None, [""])
    assert format_conversations(df.limit(0)).isEmpty()
