"""Tests for strict JSON parsing, using Python's parser as the reference. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import expr

from tablescribe.functions import strict_json
from tests.samples import INVALID_JSON_OBJECTS
from tests.support import evaluate

_INVALID = object()


def _try_parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return _INVALID


def _parse_object(text, fields):
    return strict_json.null_if_malformed(
        strict_json.parse_first_object(text, fields), text, fields
    )


def _build_field_expr(data_type):
    return f"{_parse_object('x', {'a': data_type})}.a"


def _corrupt_text(rng, text):
    for _ in range(rng.randint(1, 3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *"{}[]\",:\\\n 0.-e'x"])
            + text[pos + rng.randint(0, 2) :]
        )
    return text


def test_only_a_single_object_is_parsed(spark):
    is_object = expr(_parse_object("x", {"text": "string"})).isNotNull()
    assert not any(
        evaluate(
            spark,
            is_object,
            [*INVALID_JSON_OBJECTS, None, "\u00a0{}", "\ufeff{}", '{"a": 01}'],
        )
    )
    assert all(
        evaluate(spark, is_object, ["{}", ' \t{"text": null}\r\n', '{"fault": "x"}'])
    )


@pytest.mark.parametrize("kind", ["string", "variant", "array<int>"])
def test_validation_matches_python_parser_on_fuzzed_input(spark, kind):
    rng = Random(0)
    valid_texts = [
        '{"a": "tiro \\"17\\"", "b": [1, {"c": null}], "d": -2.5e3}',
        '{"a": "x"}',
        '[{"a": true}, 7]',
    ]
    texts = [_corrupt_text(rng, rng.choice(valid_texts)) for _ in range(20_000)]
    validity_flags = expr(
        f"array({strict_json.is_json('x')}, {_parse_object('x', {'a': kind})} IS NOT NULL)"
    )
    expected = [
        [value is not _INVALID, isinstance(value, dict)]
        for value in map(_try_parse_json, texts)
    ]
    assert list(zip(texts, evaluate(spark, validity_flags, texts))) == list(
        zip(texts, expected)
    )


def test_non_string_values_in_string_field_are_read_as_compact_json(spark):
    values = [12, -0.5, 17.0, True, [], ["è", "🎲", None], {"z": 1, "b": {"c": "\n"}}]
    actual = evaluate(
        spark,
        expr(_build_field_expr("string")),
        [json.dumps({"a": value}, indent=1) for value in values],
    )
    assert actual == [
        json.dumps(value, ensure_ascii=False, separators=(",", ":")) for value in values
    ]


def test_literal_escape_sequence_is_preserved(spark):
    assert evaluate(
        spark, expr(_build_field_expr("string")), [json.dumps({"a": "\\uD83C"})]
    ) == ["\\uD83C"]


def test_keys_are_case_sensitive_and_duplicate_keys_use_last_value(spark):
    texts = [
        '{"A": "x"}',
        '{"a": "x", "a": "y"}',
        '{"a": "x", "a": null}',
        '{"b": {"a": "x"}}',
        '{"\\u0061": "x"}',
    ]
    assert evaluate(spark, expr(_build_field_expr("string")), texts) == [
        None,
        "y",
        None,
        None,
        "x",
    ]


def test_null_false_zero_and_empty_values_are_falsy(spark):
    falsy = [
        "null",
        "false",
        "0",
        "-0",
        "0.00",
        "-0.0",
        "0e5",
        "-0e0",
        '""',
        "[ ]",
        "{ }",
    ]
    truthy = ["true", "1", "0.01", '"false"', '"0"', '" "', "[0]", '{"a": null}']
    actual = evaluate(
        spark,
        expr(strict_json.is_falsy(_build_field_expr("variant"))),
        [f'{{"a": {v}}}' for v in falsy + truthy],
    )
    assert actual == [True] * len(falsy) + [False] * len(truthy)


def test_extract_int_field_accepts_only_numbers_and_digit_strings(spark):
    cases = {
        "17": 17,
        "17.9": 17,
        "-3.9": -3,
        "1e2": 100,
        '"017"': 17,
        "2147483647.5": 2**31 - 1,
    }
    cases |= dict.fromkeys(
        [
            "2147483648",
            "1e400",
            '"-3"',
            '"1.5"',
            '" 1"',
            '"1\\n"',
            '"3d6"',
            '"٣"',
            "true",
            "[1]",
        ]
    )
    int_expr = strict_json.extract_int_field(
        _parse_object("x", {"a": "string"}), "x", "a"
    )
    actual = evaluate(spark, expr(int_expr), [f'{{"a": {v}}}' for v in cases])
    assert dict(zip(cases, actual)) == cases
