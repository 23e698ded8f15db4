"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

Nearby vectors rank a fixed set of pivots in a similar order. Each vector is therefore represented by its nearest
pivots, nearest first, and added to their posting lists in an inverted index. A query scans the posting lists of its
nearest pivots, ranks candidates by Spearman's footrule, and reranks the best by exact distance. See Amato and Savino,
"Approximate Similarity Search in Metric Spaces Using Inverted Files" (2008).

The index is hash-partitioned by id into shards, each with its own inverted index, so hot pivots and duplicate vectors
do not cause skew. Queries are grouped into blocks, and each block is searched against every shard.

Input rows are (``vec_id``, ``embedding``); other columns are ignored. A row is dropped if its id is null, or if its
vector is null, is all zeros, has a null or non-finite component, or does not match the index dimension. Rows are
deduplicated by id, keeping the lexicographically smallest vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tablescribe.llm.arrays import positions_within_lists
from tablescribe.llm.workers import build_list_array, broadcast_worker_singleton
from tablescribe.operators.relational import top_n_per_group
from tablescribe.session import staged

_SAMPLE_PER_PIVOT = 4
_INITIAL_CANDIDATES_PER_NEIGHBOUR = 16
_VECTOR_BATCH_SIZE = 1024

# For each query in a block, the shard row indices of its neighbours and their distances.
Hits = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PermutationIndex:
    """The ``pivots`` and the materialised ``entries``: each vector with the indices of its ``depth`` nearest pivots."""

    pivots: np.ndarray
    depth: int
    entries: DataFrame


def build_index(
    embeddings: DataFrame, num_pivots: int = 1024, depth: int = 96
) -> PermutationIndex:
    """Index all valid vectors of the most common dimension (the smaller on a tie).

    Pivots are selected by farthest-first traversal of ``4 * num_pivots`` vectors, sampled by a hash of the id.
    """
    valid_df = _filter_valid_vectors(embeddings)
    most_common = (
        valid_df.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        pivots = np.zeros((1, 1))
    else:
        sample_df = valid_df.filter(size("vector") == most_common.length).orderBy(
            xxhash64("vec_id"), "vector"
        )
        pivots = _select_farthest_first(
            _to_matrix(
                sample_df.limit(_SAMPLE_PER_PIVOT * num_pivots).toArrow()["vector"]
            ),
            num_pivots,
        )
    depth = min(depth, len(pivots))
    return PermutationIndex(
        pivots,
        depth,
        staged(_add_permutations(valid_df, pivots, depth), "permutations"),
    )


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The query's own id is excluded. The score is the exact distance in double precision, with ties broken by smaller
    id. The candidate count is adaptive: candidates are reranked in footrule order, in batches of doubling size, until
    a whole batch leaves the top ``k`` unchanged.
    """
    return _search(
        index, queries, partial(_scan_by_footrule, k=k), k, shard_rows, block_rows
    )


def find_exact_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the exact neighbours by brute force, as ground truth for :func:`find_nearest_neighbours`."""
    return _search(
        index, queries, partial(_scan_by_distance, k=k), k, shard_rows, block_rows
    )


def measure_recall(index: PermutationIndex, queries: DataFrame, k: int = 10) -> float:
    """Return recall@k: the fraction of the exact ``k`` nearest neighbours found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    approximate_df = find_nearest_neighbours(index, queries, k).select(
        *join_keys, lit(1.0).alias("hit")
    )
    ground_truth_df = find_exact_neighbours(index, queries, k).join(
        approximate_df, join_keys, "left"
    )
    return ground_truth_df.agg(
        coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))
    ).first()[0]


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors_df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _select_farthest_first(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` distinct vectors by farthest-first traversal, so dense clusters get few pivots."""
    selected_indices = [0]
    min_distances = _euclidean_distances(sample, sample[0])
    while len(selected_indices) < num_pivots and min_distances.max() > 0:
        selected_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, _euclidean_distances(sample, sample[selected_indices[-1]])
        )
    return sample[selected_indices]


def _add_permutations(valid_df: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    """Keep vectors of the pivots' dimension, deduplicate by id, and add the ``permutation`` of their nearest pivots."""
    get_pivots = broadcast_worker_singleton(
        valid_df.sparkSession, partial(np.asarray, pivots)
    )

    @arrow_udf("array<int>")
    def compute_permutations(vectors: pa.Array) -> pa.Array:
        centroid = get_pivots().mean(axis=0)
        centred_pivots = get_pivots() - centroid
        centred_vectors = _to_matrix(vectors) - centroid
        nearest_pivots = np.empty((len(centred_vectors), depth), np.int32)
        for start in range(0, len(centred_vectors), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            nearest_pivots[batch] = np.argsort(
                np.square(centred_pivots).sum(axis=1)
                - 2 * centred_vectors[batch] @ centred_pivots.T
            )[:, :depth]
        return build_list_array(
            nearest_pivots.ravel(), np.full(len(centred_vectors), depth)
        )

    same_dimension_df = valid_df.filter(size("vector") == pivots.shape[1])
    deduplicated_df = same_dimension_df.groupBy("vec_id").agg(
        F.min("vector").alias("vector")
    )
    return deduplicated_df.withColumn("permutation", compute_permutations("vector"))


def _search(
    index: PermutationIndex,
    queries: DataFrame,
    scan: Callable[[pa.Table, pa.Table], Hits],
    k: int,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        hits = list(scan(block, shard)) if len(block) and len(shard) else []
        neighbour_indices, scores = map(
            np.concatenate, zip((np.empty(0, np.int64), np.empty(0)), *hits)
        )
        query_indices = np.repeat(
            np.arange(len(hits)), [len(neighbours) for neighbours, _ in hits]
        )
        pairs = {
            "query_id": block["vec_id"].take(query_indices),
            "vec_id": shard["vec_id"].take(neighbour_indices),
        }
        return pa.table(pairs | {"score": scores})

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), num_buckets).cast("int")
        )
        return bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    staged_queries_df = staged(
        _add_permutations(_filter_valid_vectors(queries), index.pivots, index.depth),
        "queries",
    )
    num_shards = index.entries.count() // shard_rows + 1
    num_blocks = staged_queries_df.count() // block_rows + 1
    grouped_queries = bucket_and_replicate(
        staged_queries_df, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    grouped_entries = bucket_and_replicate(
        index.entries, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    candidates_df = grouped_queries.cogroup(grouped_entries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    return top_n_per_group(
        candidates_df, ["query_id"], ["score", "vec_id"], k, "rank"
    ).select("query_id", "rank", "vec_id", "score")


def _scan_by_footrule(block: pa.Table, shard: pa.Table, k: int) -> Hits:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    permutations = _to_matrix(shard["permutation"])
    depth = permutations.shape[1]
    postings = np.argsort(permutations.ravel(), kind="stable")
    posting_pivots, (posting_rows, posting_ranks) = permutations.ravel()[
        postings
    ], np.divmod(postings, depth)
    queries = zip(
        block["vec_id"].to_numpy(),
        _to_matrix(block["vector"]),
        _to_matrix(block["permutation"]),
    )
    for query_id, query, query_pivots in queries:
        starts = posting_pivots.searchsorted(query_pivots)
        lengths = posting_pivots.searchsorted(query_pivots, "right") - starts
        matched_postings = np.repeat(starts, lengths) + positions_within_lists(lengths)
        # A pivot missing from a permutation has rank `depth`, so each shared pivot cuts the distance by a known amount.
        reductions = 2 * (
            depth
            - np.maximum(
                posting_ranks[matched_postings], np.repeat(np.arange(depth), lengths)
            )
        )
        footrule = depth * (depth + 1) - np.bincount(
            posting_rows[matched_postings], reductions, len(ids)
        )
        candidates = np.argsort(
            footrule.astype(np.min_scalar_type(depth * (depth + 1))), kind="stable"
        )
        yield _rerank(candidates[ids[candidates] != query_id], vectors, query, k)


def _rerank(
    candidates: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.empty(0)
    while True:
        num_scored = len(distances)
        batch = candidates[
            num_scored : 2 * num_scored
            or _INITIAL_CANDIDATES_PER_NEIGHBOUR * max(k, 10)
        ]
        distances = np.append(distances, _euclidean_distances(vectors[batch], query))
        top_k = np.lexsort([candidates[: len(distances)], distances])[:k]
        if not (top_k >= num_scored).any():
            return candidates[top_k], distances[top_k]


def _scan_by_distance(block: pa.Table, shard: pa.Table, k: int) -> Hits:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    for query_id, query in zip(block["vec_id"].to_numpy(), _to_matrix(block["vector"])):
        distances = _euclidean_distances(vectors, query)
        order = np.argsort(distances, kind="stable")
        top_k = order[ids[order] != query_id][:k]
        yield top_k, distances[top_k]


def _euclidean_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - point).sum(axis=1))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)
