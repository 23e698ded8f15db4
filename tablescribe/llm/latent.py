"""Latent semantic retrieval of corpus passages that are similar to passages of the query texts.

The latent space is spanned by the leading right singular vectors of the TF-IDF matrix of all passages, with the corpus
and the queries weighted equally. The vectors come from a distributed randomised SVD: each task multiplies its passages'
Gram matrix by a thin test matrix, the products are summed by tree aggregation, and the Nyström method factors the
sum. See Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).

Only terms with significant weight in a query passage are assigned a column. Other terms are left out of dot products
with the query passages and contribute only to the vector norms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablescribe.llm.passages import (
    PASSAGE_WORDS,
    NUM_TERM_BUCKETS,
    Passages,
    SparseMatrix,
    split_into_passages,
    build_case_folding_table,
    tokenize_words,
)
from tablescribe.llm.workers import tree_aggregate_texts, broadcast_worker_singleton

# Terms share columns beyond this limit, which bounds the size of every broadcast or aggregated matrix.
_MAX_COLUMNS = 2**14
_OVERSAMPLING = 8
_MINOR_WEIGHT = 0.05
_PASSAGE_BATCH_SIZE = 2**10


@dataclass(frozen=True)
class IdfModel:
    """The tokenizer's case-folding table and each term's inverse document frequency over the corpus passages."""

    folding: np.ndarray
    idf: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """The term-to-column mapping (-1 if unmapped), the ``basis`` over those columns, and the projected queries."""

    column_of: np.ndarray
    basis: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray

    def candidates(
        self, vectors: SparseMatrix, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of similar pairs as (passage indices, query passage indices).

        Even an exact copy of a low-norm passage has low cosine similarity to a higher-norm passage that contains it,
        so ``min_cosine`` is scaled down by the ratio of their norms.
        """
        norms = vectors.norms()
        projected = _map_terms_to_columns(vectors, self.column_of) @ self.basis
        for row_start in range(0, vectors.height, _PASSAGE_BATCH_SIZE):
            rows = slice(row_start, row_start + _PASSAGE_BATCH_SIZE)
            for query_start in range(0, len(self.lengths), _PASSAGE_BATCH_SIZE):
                query_rows = slice(query_start, query_start + _PASSAGE_BATCH_SIZE)
                thresholds = np.minimum(
                    min_cosine * norms[rows, None],
                    min_cosine * self.lengths[query_rows],
                )
                hits = np.flatnonzero(
                    projected[rows] @ self.directions[query_rows].T >= thresholds
                )
                yield row_start + hits // thresholds.shape[
                    1
                ], query_start + hits % thresholds.shape[1]


def fit_idf(docs: DataFrame) -> IdfModel:
    """Fit smoothed IDF weights over the full texts, treating each passage as a document."""
    folding_table = build_case_folding_table()
    get_folding_table = broadcast_worker_singleton(
        docs.sparkSession, partial(np.asarray, folding_table)
    )

    def count_document_frequencies(text_slices: Iterator[pa.Array]) -> np.ndarray:
        # The last element holds the total number of passages.
        counts = np.zeros(NUM_TERM_BUCKETS + 1, np.float32)
        for texts in text_slices:
            frequencies = split_into_passages(
                tokenize_words(texts, get_folding_table()), PASSAGE_WORDS
            ).frequencies
            np.add.at(counts, frequencies.columns, np.float32(1))
            counts[-1] += frequencies.height
        return counts

    totals = tree_aggregate_texts(docs, count_document_frequencies, np.add)
    return IdfModel(folding_table, 1 + np.log((totals[-1] + 1) / (totals[:-1] + 1)))


def fit_latent_space(
    docs: DataFrame,
    idf_model: IdfModel,
    query_passages: Passages,
    rank: int = 192,
    passes: int = 1,
) -> LatentSpace:
    """Fit the latent space by randomised SVD. More ``passes`` over the corpus give more accurate singular vectors."""
    vectors = query_passages.weighted(idf_model.idf)
    norms = vectors.norms()
    unit_vectors = vectors.divided(norms)
    terms = np.unique(unit_vectors.columns[_select_significant_entries(unit_vectors)])
    term_to_column = np.full(NUM_TERM_BUCKETS, -1, np.int16)
    term_to_column[terms] = np.arange(len(terms)) % _MAX_COLUMNS
    query_matrix = _map_terms_to_columns(unit_vectors, term_to_column)
    random_matrix = np.random.default_rng(0).standard_normal(
        (query_matrix.height, rank + _OVERSAMPLING), np.float32
    )
    product = query_matrix.transposed(min(len(terms), _MAX_COLUMNS)) @ random_matrix
    for _ in range(passes):
        test_matrix = np.linalg.qr(product).Q
        product = (
            _corpus_gram_product(docs, idf_model, term_to_column, test_matrix)
            + _gram_product(query_matrix, test_matrix) / query_matrix.height
        )
    basis = np.ascontiguousarray(
        _compute_singular_vectors(test_matrix, product)[:, :rank], np.float32
    )
    projected = query_matrix @ basis
    # Dividing by the squared norm of the projection restores each passage's self-similarity to 1.
    squared_norms = np.maximum(np.square(projected).sum(axis=1, keepdims=True), 1e-12)
    return LatentSpace(term_to_column, basis, projected / squared_norms, norms)


def _select_significant_entries(unit_vectors: SparseMatrix) -> np.ndarray:
    """Return entry indices, excluding each row's smallest entries whose squares sum to at most ``_MINOR_WEIGHT``."""
    order = np.lexsort([unit_vectors.values, unit_vectors.rows])
    cumulative_weight = np.cumsum(
        np.square(unit_vectors.values[order], dtype=np.float64)
    )
    weight_before_row = np.append(0, cumulative_weight)[
        np.searchsorted(unit_vectors.rows, unit_vectors.rows)
    ]
    return order[cumulative_weight - weight_before_row > _MINOR_WEIGHT]


def _map_terms_to_columns(
    vectors: SparseMatrix, term_to_column: np.ndarray
) -> SparseMatrix:
    columns = term_to_column.take(vectors.columns)
    return SparseMatrix(vectors.rows, columns, vectors.values, vectors.height).keeping(
        np.flatnonzero(columns >= 0)
    )


def _gram_product(matrix: SparseMatrix, test_matrix: np.ndarray) -> np.ndarray:
    return matrix.transposed(len(test_matrix)) @ (matrix @ test_matrix)


def _corpus_gram_product(
    docs: DataFrame,
    idf_model: IdfModel,
    term_to_column: np.ndarray,
    test_matrix: np.ndarray,
) -> np.ndarray:
    """Multiply the mean outer product of the corpus's unit passage vectors by ``test_matrix``."""
    get_broadcast_state = broadcast_worker_singleton(
        docs.sparkSession,
        lambda: (idf_model, term_to_column, np.ascontiguousarray(test_matrix)),
    )

    def compute_partial_product(
        text_slices: Iterator[pa.Array],
    ) -> tuple[np.ndarray, int]:
        model, column_map, local_test_matrix = get_broadcast_state()
        partial_product = np.zeros_like(local_test_matrix)
        num_passages = 0
        for texts in text_slices:
            vectors = split_into_passages(
                tokenize_words(texts, model.folding), PASSAGE_WORDS
            ).weighted(model.idf)
            partial_product += _gram_product(
                _map_terms_to_columns(vectors, column_map).divided(vectors.norms()),
                local_test_matrix,
            )
            num_passages += vectors.height
        return partial_product, num_passages

    product, total_passages = tree_aggregate_texts(
        docs,
        compute_partial_product,
        lambda left, right: (left[0] + right[0], left[1] + right[1]),
    )
    return product / max(total_passages, 1)


def _compute_singular_vectors(
    test_matrix: np.ndarray, product: np.ndarray
) -> np.ndarray:
    """Approximate a Gram matrix's leading eigenvectors from its ``product`` with an orthonormal ``test_matrix``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        test_matrix.T.astype(np.float64) @ product
    )
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    return np.linalg.svd(
        product
        @ (eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])),
        full_matrices=False,
    ).U
