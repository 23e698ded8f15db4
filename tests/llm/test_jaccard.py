from __future__ import annotations

import random

import pytest

from tablescribe.llm import columns, jaccard
from tablescribe.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, words
from tests.support import collect_sorted_rows, table


def cluster_brute_force(texts, width, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    adjacency = [
        [
            i
            for i, b in enumerate(shingle_sets)
            if a and b is not a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    roots = list(range(len(texts)))
    while roots != (
        new_roots := [
            min([root, *(roots[i] for i in neighbours)])
            for root, neighbours in zip(roots, adjacency)
        ]
    ):
        roots = new_roots
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def make_near_duplicate_corpus():
    """Build a corpus of edited copies, overlapping windows, texts with a long shared prefix, and edge cases."""
    rng = random.Random(0)
    texts = []
    for cluster_id, (size, copies) in enumerate(
        [(150, 120), (40, 30), (12, 20), (20_000, 2)]
    ):
        for _ in range(copies):
            edited = words(cluster_id, size)
            for _ in range(rng.randint(0, 4)):
                i = rng.randrange(size)
                edited[i : i + 1] = words(rng.randrange(9999), rng.randint(0, 2))
            texts.append(edited)
    texts += [words(50, 400)[i : i + 100] for i in range(0, 300, 6)]
    texts += [words(51, 80) + words(100 + i, i) for i in range(40)]
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(60)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        None,
        "",
        " \n",
        "A\tB",
        "a b",
        "É b",
        "é b",
        "a\xa0b",
    ]


@pytest.mark.parametrize(
    ("width", "percent", "members"), [(4, 85, 1024), (5, 80, 7), (1, 50, 16)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, members
):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", members)
    monkeypatch.setattr(columns, "BROADCAST_ROWS", members)
    texts = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts).repartition(3),
        SimilarityConfig(width, percent, sketch_bits=10),
    )
    assert collect_sorted_rows(clusters_df) == cluster_brute_force(
        texts, width, percent
    )


@pytest.mark.parametrize(("width", "percent", "members"), [(5, 80, 7), (4, 90, 2)])
def test_deduplication_keeps_first_document_of_each_brute_force_cluster(
    spark, monkeypatch, width, percent, members
):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", members)
    monkeypatch.setattr(columns, "BROADCAST_ROWS", members)
    texts = make_near_duplicate_corpus()
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts).repartition(3),
        SimilarityConfig(width, percent, sketch_bits=10),
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,)
        for doc_id, _, root, _ in cluster_brute_force(texts, width, percent)
        if doc_id == root
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of group pairs compared in each pass, using groups of about 16 shingle sets."""
    counts = []
    original_comparisons = jaccard._comparisons

    def comparisons_spy(groups, pairs):
        counts.append(pairs.count())
        return original_comparisons(groups, pairs)

    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", 16)
    monkeypatch.setattr(jaccard, "_comparisons", comparisons_spy)
    return counts


def test_deduplicating_a_cluster_needs_fewer_comparisons_than_groups(spark, compared):
    near_duplicates = [" ".join([*words(1, 100), str(i)]) for i in range(40 * 16)]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, near_duplicates)), "doc_id"
    ) == [(0,)]
    assert sum(compared) < 40


def test_counts_clique_links_without_group_comparisons(spark, compared):
    original = words(1, 160)
    near_duplicates = [
        " ".join([*original[: i % 160], str(i), *original[i % 160 + 1 :]])
        for i in range(40 * 16)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, near_duplicates + near_duplicates[:10]),
        SimilarityConfig(4, 85),
    )
    assert (
        collect_sorted_rows(clusters_df, "component_id", "n_links") == [(0, 649)] * 650
    )
    assert sum(compared) == 0


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, range(count))) for count in (20, 17)] + [
        " ".join(map(str, range(4, 20)))
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts), SimilarityConfig(1, 85))
    ) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 16, 2, 0),
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = " ".join(words(1, 100))
    expected_rows = [
        (None, text, 0),
        (None, text, 0),
        (1, text, 1),
        (2, "other words", 0),
        (4, None, 0),
        (5, "", 0),
    ]
    duplicate_rows = [
        (1, text, 1),
        (1, text, 2),
        (2, f"{text} more", 0),
        (3, text.upper(), 0),
        (5, "", 0),
    ]
    docs = table(
        spark, "doc_id bigint, text string, _key int", duplicate_rows + expected_rows
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == expected_rows


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
