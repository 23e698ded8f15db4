"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablescribe.llm.decontamination import drop_contaminated, find_leaks
from tablescribe.llm.latent import fit_latent_space, fit_idf
from tablescribe.llm.leak_checks import lcs_length
from tablescribe.llm.passages import PASSAGE_WORDS, split_into_passages, tokenize_words
from tablescribe.llm.plans import benchmark_leaks, read_corpus
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, words
from tests.support import get_physical_plan, collect_sorted_rows, table

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"
BENCHMARK_ITEMS = [words(1000 + item, 8 + 3 * item) for item in range(30)]


def make_contaminated_text(seed, inserted_words):
    return f"{generate_text(seed, 7 * seed % 200)} {' '.join(inserted_words)} {generate_text(seed + 500, 60)}"


def replace_every_nth_word(item, n):
    return [f"other{i}" if i % n == 1 else word for i, word in enumerate(item)]


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (i, " ".join(item), "zorblat seven" if i == 6 else None)
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    return table(
        spark,
        BENCHMARK_SCHEMA,
        [*rows, rows[0], (90, None, None), (91, "", "a"), (92, "the of", None)],
    )


@given(
    st.lists(st.integers(0, 4), max_size=20), st.lists(st.integers(0, 4), max_size=20)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for i, other in enumerate(second):
            row.append(
                prev_row[i] + 1 if word == other else max(row[-1], prev_row[i + 1])
            )
    masks = {
        word: sum(1 << i for i, other in enumerate(second) if other == word)
        for word in second
    }
    assert lcs_length(first, masks, len(second)) == row[-1]


def test_latent_space_contains_top_singular_vectors(spark):
    texts = [" ".join(BENCHMARK_ITEMS[seed % 3 + 3]) for seed in range(40)] + [
        generate_text(seed, 90) for seed in range(10)
    ]
    docs = documents(spark, texts).repartition(3)
    idf_model = fit_idf(docs)
    corpus, benchmark = (
        split_into_passages(
            tokenize_words(pa.array(source_texts), idf_model.folding), PASSAGE_WORDS
        )
        for source_texts in (texts, map(" ".join, BENCHMARK_ITEMS))
    )
    space = fit_latent_space(docs, idf_model, benchmark, rank=3, passes=3)

    def to_dense_matrix(passages):
        vectors = passages.weighted(idf_model.idf)
        matrix = np.zeros((vectors.height, len(space.basis) + 1))
        matrix[vectors.rows, space.column_of[vectors.columns]] = vectors.divided(
            vectors.norms()
        ).values
        return matrix[:, :-1] / np.sqrt(vectors.height)

    top_vectors = np.linalg.svd(
        np.vstack([to_dense_matrix(corpus), to_dense_matrix(benchmark)])
    ).Vh[:3]
    assert np.linalg.norm(top_vectors @ space.basis, axis=1) == pytest.approx(
        1, abs=0.01
    )


@pytest.mark.parametrize("block_chars", [10**6, 6000])
def test_finds_exact_copies_regardless_of_position_or_frequency(
    spark, items, block_chars
):
    leaked_ids = [*range(30), *[3] * 40]
    texts = [
        make_contaminated_text(seed, BENCHMARK_ITEMS[item_id])
        for seed, item_id in enumerate(leaked_ids)
    ] + [generate_text(seed, 300) for seed in range(30)]
    leaks = collect_by_doc_id(
        find_leaks(documents(spark, texts), items, block_chars=block_chars), "leaks"
    )
    actual = [
        [(leak["item_id"], leak["coverage"]) for leak in doc_leaks]
        for doc_leaks in leaks
    ]
    assert actual == [[(item_id, 1.0)] for item_id in leaked_ids] + [[]] * 30


def test_detects_paraphrases_and_ignores_superficial_similarity(spark, items):
    cases = [
        (
            make_contaminated_text(
                1, [f"{word.upper()},\n" for word in BENCHMARK_ITEMS[5]]
            ),
            [(5, "subsequence")],
        ),
        (
            make_contaminated_text(2, replace_every_nth_word(BENCHMARK_ITEMS[9], 5)),
            [(9, "subsequence")],
        ),
        (
            make_contaminated_text(
                3,
                [
                    *replace_every_nth_word(BENCHMARK_ITEMS[6], 3),
                    "it",
                    "is",
                    "Zorblat",
                    "seven",
                ],
            ),
            [(6, "answer")],
        ),
        (make_contaminated_text(4, replace_every_nth_word(BENCHMARK_ITEMS[6], 3)), []),
        (make_contaminated_text(5, BENCHMARK_ITEMS[29][20:50]), [(29, "excerpt")]),
        (make_contaminated_text(6, sorted(BENCHMARK_ITEMS[12])), []),
        (
            f"{generate_text(7, 150_000)} {' '.join(BENCHMARK_ITEMS[2] + BENCHMARK_ITEMS[1])}",
            [(1, "subsequence"), (2, "subsequence")],
        ),
    ]
    result = find_leaks(documents(spark, [text for text, _ in cases]), items)
    assert [
        [(leak["item_id"], leak["evidence"]) for leak in doc_leaks]
        for doc_leaks in collect_by_doc_id(result, "leaks")
    ] == [expected for _, expected in cases]
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rows_and_empty_tables(spark, items):
    clean = [(None, None, 1), (1, "", 2), (1, "", 2), (2, "?!", 3)]
    contaminated = [(None, " ".join(BENCHMARK_ITEMS[4]), 4)] * 2
    docs = table(spark, "doc_id bigint, text string, _leaks int", clean + contaminated)
    assert collect_sorted_rows(drop_contaminated(docs, items)) == clean
    assert drop_contaminated(docs, items.limit(0)).count() == 6
    assert find_leaks(docs.limit(0), items).isEmpty()


def test_sample_corpus_leaks_match_substring_search(spark, sample_archive):
    benchmark_rows = collect_sorted_rows(
        read_corpus(spark, sample_archive, "benchmark")
    )
    texts = collect_by_doc_id(read_corpus(spark, sample_archive), "text")
    expected = [
        [item_id for item_id, item in benchmark_rows if item in text] for text in texts
    ]
    leaks = collect_by_doc_id(benchmark_leaks(spark, sample_archive), "leaks")
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == expected
    assert any(expected)
