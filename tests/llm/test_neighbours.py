from __future__ import annotations

import math

import numpy as np
import pytest

from tablescribe.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from tests.support import collect_sorted_rows, table

SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_is_at_least_90_percent_with_a_dense_cluster(spark):
    vectors = np.random.default_rng(0).standard_normal((6000, 48)).astype(np.float32)
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    df = table(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(df)
    queries = df.filter("vec_id % 100 = 0")
    expected = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest = enumerate(np.argsort(distances)[1:11], 1)
        expected += [
            (query_id, rank, vec_id, pytest.approx(distances[vec_id], rel=1e-12))
            for rank, vec_id in nearest
        ]
    assert (
        collect_sorted_rows(
            find_exact_neighbours(index, queries, shard_rows=2000, block_rows=25)
        )
        == expected
    )
    actual = collect_sorted_rows(
        find_nearest_neighbours(index, queries), "query_id", "vec_id"
    )
    recall = len(set(actual) & {(row[0], row[2]) for row in expected}) / len(expected)
    assert recall >= 0.9
    assert measure_recall(index, queries) == pytest.approx(recall)


def test_breaks_ties_by_smallest_id_across_shards(spark):
    df = table(spark, SCHEMA, [(vec_id, [1.0, 2.0]) for vec_id in range(900, 0, -1)])
    neighbours_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id = 2"), k=3, shard_rows=400
    )
    assert collect_sorted_rows(neighbours_df) == [
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (2, 3, 4, 0.0),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (1, [4.0, 4.0]), (1, [9.0, 9.0])]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 2)]
    df = table(
        spark, f"{SCHEMA}, vector int, shard int", [(*row, 0, 0) for row in rows]
    )
    assert collect_sorted_rows(find_nearest_neighbours(build_index(df), df)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(table(spark, SCHEMA, []))
    assert find_nearest_neighbours(index, table(spark, SCHEMA, [(0, [1.0])])).isEmpty()
