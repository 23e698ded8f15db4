"""Tests for PII detection and masking. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import random
import re

import pytest

from tablescribe.llm.pii import detect_pii, mask_pii
from tests.llm.corpus import collect_by_doc_id, documents
from tests.support import get_physical_plan, collect_sorted_rows, table


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+- _()0\n🎲é٣",
    "a",
    "b.c",
    "x@y.z",
    "1.2",
    "255.",
    "256",
    "007",
    "4111 1111 ",
    "0000",
    "+49 30 ",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=40)) for seed in range(1500)
]
EXTENDED_PII_CASES = {
    "pay DE89 3704 0044 0532 0130 00 BIC": [
        ("iban", "DE89 3704 0044 0532 0130 00", 0.85)
    ],
    "IBAN GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 1.0)],
    "pay DE88 3704 0044 0532 0130 00": [],
    "🎲 4111111111111111 12 34 56": [("embedded_card", "4111111111111111", 0.5)],
    "tracking 4111111111111111 12 34 56": [],
    "my card 4111111111111111": [("card", "4111111111111111", 1.0)],
    "version 1.2.3.4": [("ip", "1.2.3.4", 0.25)],
    "+1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 0.65)],
    "at (202) 555-0100": [("us_phone", "(202) 555-0100", 0.5)],
    "Telefon: 030 1234567": [("local_phone", "030 1234567", 0.55)],
    "got 030 1234567 and 078-05-1120": [],
    "SSN 078-05-1120, not 000-05-1120": [("us_ssn", "078-05-1120", 0.65)],
    "at 12:30:45 from 2001:db8::8a2e:1": [("ipv6", "2001:db8::8a2e:1", 0.6)],
}
LONG_RUNS_TEXT = (
    "a" * 500_000
    + " "
    + "1" * 500_000
    + " "
    + "1 " * 200_000
    + "x@"
    + "y." * 100_000
    + "z"
)
MANY_EMAILS_TEXT = "é a@b.c" * 30_000


def find_reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def spans(spark):
    texts = [
        None,
        "",
        *RANDOM_TEXTS,
        *EXTENDED_PII_CASES,
        LONG_RUNS_TEXT,
        MANY_EMAILS_TEXT,
    ]
    detected_df = detect_pii(documents(spark, texts))
    assert not any(
        node in get_physical_plan(detected_df) for node in ("Python", "Exchange")
    )
    return dict(zip(texts, collect_by_doc_id(detected_df, "personal_data")))


def test_base_spans_match_reference_patterns(spans):
    for text in [None, "", *RANDOM_TEXTS, MANY_EMAILS_TEXT]:
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans[text]
            if span["kind"] in REFERENCE_PATTERNS
        ] == find_reference_spans(text)
    assert {
        kind for text in RANDOM_TEXTS for kind, _, _ in find_reference_spans(text)
    } == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize("text", EXTENDED_PII_CASES)
def test_extended_spans_and_scores_depend_on_checksums_and_context(spans, text):
    assert [
        (span["kind"], text[span["start"] : span["end"]], span["score"])
        for span in spans[text]
    ] == EXTENDED_PII_CASES[text]


def test_scans_long_character_runs_without_truncation(spans):
    assert [
        (span["kind"], span["start"], span["end"]) for span in spans[LONG_RUNS_TEXT]
    ] == [("email", LONG_RUNS_TEXT.index("x"), len(LONG_RUNS_TEXT))]


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        None: None,
        "": "",
        "﻿no 12 here": "﻿no 12 here",
        "🎲 a@b.c, 10.0.0.1": "🎲 [EMAIL], [IP]",
        "root@10.0.0.1.example\n": "[EMAIL]\n",
        "+1 202 555 0100@x.yz!": "[PHONE]!",
        MANY_EMAILS_TEXT: "é [EMAIL]" * 30_000,
    }
    schema = "doc_id bigint, text string, personal_data int"
    docs, expected = (
        table(spark, schema, [(None, text, 1) for text in texts] * 2)
        for texts in (cases, cases.values())
    )
    assert collect_sorted_rows(mask_pii(docs)) == collect_sorted_rows(expected)
    assert mask_pii(docs.limit(0)).isEmpty()
