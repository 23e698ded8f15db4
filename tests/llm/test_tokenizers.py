"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablescribe.llm.bpe import decode_ids, encode_texts, merge_leaf_encodings
from tablescribe.llm.plans import BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER
from tablescribe.llm.token_counts import count_tokens, build_token_count_table
from tablescribe.llm.vocabularies import ByteLevelCodec, resolve_tokenizer_path
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import get_physical_plan, collect_sorted_rows, table

BYTE_LEVEL = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
PIECES = resolve_tokenizer_path(PIECE_TOKENIZER)
LIBRARY = Tokenizer.from_file(str(BYTE_LEVEL))
CODEC = ByteLevelCodec(BYTE_LEVEL.read_bytes())

FRAGMENTS = [
    *" \n\r\t'!1aé語🎲▁\0\xa0　",
    "'ll",
    "'s",
    " the",
    "  ",
    "<|endoftext|>",
    "<s>",
    "a" * 150,
    "=" * 333,
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed)) for seed in range(120)
]
LONG_TEXTS = [
    generate_text(1, 20_000),
    "a" * 40_001,
    "ab " * 9_000 + " " * 600_000 + "x",
    "語🎲" * 9_000,
    "<|endoftext|>" * 3_000,
]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=40),
    st.integers(1, 30),
    st.integers(20, 400),
)
def test_merged_leaf_encodings_match_full_text_encoding(fragments, repeats, leaf_chars):
    text = "".join(fragments) * repeats
    leaves = [
        CODEC.encode(text[i : i + leaf_chars]) for i in range(0, len(text), leaf_chars)
    ]
    assert merge_leaf_encodings(leaves, CODEC).tolist() == library_ids(text)


def test_encoding_matches_reference_and_round_trips_at_any_length(spark):
    texts = [None, *EDGE_CASE_TEXTS, *LONG_TEXTS]
    decoded_df = decode_ids(
        encode_texts(documents(spark, texts), BYTE_LEVEL, leaf_chars=1000), BYTE_LEVEL
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, library_ids(text), text or "") for doc_id, text in enumerate(texts)
    ]


def test_encodes_duplicate_rows_and_ids_independently(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    rows = [
        (1, first, 0),
        (1, first, 0),
        (1, second, 0),
        (None, first, 0),
        (None, second, 0),
        (2, "a", 0),
        (2, "a", 0),
    ]
    docs = table(spark, "doc_id bigint, text string, count int", rows)
    expected = table(
        spark,
        "doc_id bigint, ids array<int>",
        [(row[0], library_ids(row[1])) for row in rows],
    )
    assert collect_sorted_rows(
        encode_texts(docs, BYTE_LEVEL, leaf_chars=64)
    ) == collect_sorted_rows(expected)
    assert encode_texts(docs.limit(0), BYTE_LEVEL).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark):
    token_id_lists = [
        random.Random(seed).choices([*range(90, 260), 50256, 99_999], k=seed)
        for seed in range(40)
    ]
    df = table(
        spark,
        "doc_id bigint, token_ids array<int>",
        list(enumerate([*token_id_lists, None, [None, -1, 64]])),
    )
    expected = [
        LIBRARY.decode(ids, skip_special_tokens=False) for ids in token_id_lists
    ]
    assert collect_by_doc_id(decode_ids(df, BYTE_LEVEL), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("tokenizer", [PIECES, BYTE_LEVEL], ids=["pieces", "bytes"])
def test_token_counts_match_reference_when_lookup_table_and_cache_overflow(
    spark, tokenizer
):
    encode = (
        sentencepiece.SentencePieceProcessor(model_file=str(PIECES)).encode
        if tokenizer == PIECES
        else library_ids
    )
    texts = [
        None,
        " ",
        "a ",
        "a▁ b",
        "a\n  b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
    ]
    docs = documents(spark, texts)
    counts_df = count_tokens(
        docs,
        tokenizer,
        build_token_count_table(docs, tokenizer, entries=50),
        cache_bits=8,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert "Exchange" not in get_physical_plan(counts_df)


def test_count_tokens_accepts_empty_lookup_table_and_overwrites_output_columns(spark):
    docs = table(
        spark, "doc_id bigint, text string, n_tokens string", [(None, "the cat", "old")]
    )
    empty_lookup = build_token_count_table(docs.limit(0), PIECES)
    assert collect_sorted_rows(
        count_tokens(docs, PIECES, empty_lookup), "doc_id", "n_tokens"
    ) == [(None, 2)]
    assert count_tokens(docs.limit(0), PIECES, empty_lookup).isEmpty()
