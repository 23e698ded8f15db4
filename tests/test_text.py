"""Tests for Unicode text functions and prompt construction. Utterances are synthetic."""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.functions import array, array_distinct, col

from tablescribe.functions.prompt import DEFAULT_MODEL, build_prompt, build_request
from tablescribe.functions.text import (
    normalize_text,
    count_occurrences,
    whitespace_word_count,
    strip,
    word_count,
    words,
    words_of,
)
from tablescribe.models.base import ModelRequest, Utterance
from tablescribe.models.live import LiveModel
from tablescribe.plans import raw_log, sql
from tablescribe.schemas import CONTEXT_TYPE
from tablescribe.vocabulary import ANNOTATION_FIELDS
from tests.support import evaluate, collect_sorted_rows, run_sql

_EDGE_CASE_TEXTS = [
    "".join(map(chr, range(0x21))),
    '},{"t":',
    "\\u001B \\\x1b",
    'è "🎲" /\x7f\u2028',
    "%s",
    "",
]


def test_strip_removes_unicode_whitespace(spark):
    texts = ["\t\u00a0 a b\u3000\n", "\u200ba\x1c", "\u2003", None]
    assert evaluate(spark, strip(col("x")), texts) == ["a b", "\u200ba\x1c", "", None]


def test_normalize_text_lowercases_and_preserves_accents(spark):
    assert evaluate(spark, normalize_text(col("x")), [" MIRÒ ", "Miro\u0300"]) == [
        "mirò",
        "miro\u0300",
    ]


def test_apostrophes_and_combining_marks_separate_words(spark):
    assert evaluate(spark, words(col("x")), ["L'Abilità, cafe\u0301s 1d20", None]) == [
        ["l", "abilità", "cafe", "s", "1d20"],
        [],
    ]


def test_word_counts_match_tokenization(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["20", "2", "à", "\u0300", " ", "'", "\n", "🎲", "𐐨"], k=8))
        for _ in range(2000)
    ]
    text_col = col("x")
    tokens_col = words(col("x"))
    assert evaluate(spark, array_distinct(tokens_col), texts) == list(
        map(words_of, texts)
    )
    counts = evaluate(
        spark, array(word_count(text_col), count_occurrences(text_col, "20")), texts
    )
    assert counts == [
        [len(tokens), tokens.count("20")]
        for tokens in evaluate(spark, tokens_col, texts)
    ]


def test_whitespace_word_count_splits_only_on_whitespace(spark):
    assert evaluate(
        spark, whitespace_word_count(col("x")), ["l'ultima\u00a0prova , ", " ", None]
    ) == [3, 0, 0]


def test_build_request_matches_live_model_request_body(spark):
    model_requests = [
        ModelRequest(text, [Utterance(None, text), Utterance("00:05", "a")])
        for text in _EDGE_CASE_TEXTS
    ]
    request_col = build_request(build_prompt(col("x.context"), col("x.text")))
    request_bodies = evaluate(
        spark,
        request_col,
        [request[:2] for request in model_requests],
        f"struct<text string, context {CONTEXT_TYPE}>",
    )
    model = LiveModel(name=DEFAULT_MODEL)
    assert list(map(json.loads, request_bodies)) == [
        json.loads(model.request_body(request)) for request in model_requests
    ]


def test_each_request_contains_prompt_for_its_message(spark, odd_archive, tiny_slices):
    expected = {
        (row["topic_partition"], row["msg_offset"]): (
            f"Ultime frasi: {json.dumps(row['context'], ensure_ascii=False)}\n"
            f'Nuova frase: "{row["text"]}"\nRispondi solo con il JSON.'
        )
        for row in run_sql(
            odd_archive, sql.render_statement("seen_context")
        ).to_pylist()
    }
    rows = collect_sorted_rows(raw_log.build_request(spark, odd_archive))
    assert {
        (partition, offset): prompt for partition, offset, prompt, _ in rows
    } == expected
    for *_, prompt, request in rows:
        payload = json.loads(request)
        assert all(
            name in payload["system"] for name in ("is_game_event", *ANNOTATION_FIELDS)
        )
        assert (payload["model"], payload["max_tokens"]) == ("scriba-lesto", 400)
        assert payload["messages"] == [{"role": "user", "content": prompt}]
