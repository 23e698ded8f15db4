from __future__ import annotations

from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, struct

from tablescribe.llm.arrays import hash_spans
from tablescribe.llm.columns import between, split_into_pages, running, expand_struct
from tablescribe.llm.workers import chunk_ranges, tree_aggregate_texts
from tests.llm.corpus import documents
from tests.support import evaluate, collect_sorted_rows, table


@given(
    st.lists(
        st.binary(max_size=80)
        | st.sampled_from([b"", b"\0", b"a" * 64, b"a" * 65, b"a" * 64 + b"b"])
    )
)
def test_span_hashes_are_equal_iff_bytes_are_equal(chunks):
    offsets = np.cumsum([0, *map(len, chunks)])
    hashes = hash_spans(b"".join(chunks), offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(chunks)) == len(set(zip(hashes, chunks)))


def test_chunk_ranges_respect_size_limit_except_for_oversized_items():
    assert list(chunk_ranges(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_running_totals_carry_across_block_boundaries(spark):
    arrays = [
        [7 * i % 11 for i in range(length)] for length in (0, 1, 255, 256, 257, 1000)
    ]
    assert evaluate(spark, running(col("x")), arrays, "array<int>") == [
        list(accumulate([0, *x])) for x in arrays
    ]
    assert evaluate(spark, running(col("x"), greatest), [[3, 1, 5]], "array<int>") == [
        [0, 3, 3, 5]
    ]


def test_between_slices_by_code_point_across_pages(spark):
    text = "é🎲\n" * 700
    assert evaluate(
        spark, between(split_into_pages(col("x")), lit(500), lit(1537)), [text]
    ) == [text[500:1537]]


def test_expand_struct_overwrites_matching_columns_and_preserves_others(spark):
    df = table(spark, "_record int, a int", [(1, 2)])
    assert collect_sorted_rows(
        expand_struct(df, struct(lit(3).alias("a"), col("a").alias("b")))
    ) == [(1, 3, 2)]


def test_tree_aggregate_merges_results_from_all_partitions(spark):
    def count_characters(batches):
        return sum(len(text) for batch in batches for text in batch.to_pylist())

    docs = documents(spark, [None, *["abc"] * 50])
    assert (
        tree_aggregate_texts(docs.repartition(20), count_characters, int.__add__) == 150
    )
    assert tree_aggregate_texts(docs.limit(0), count_characters, int.__add__) == 0
