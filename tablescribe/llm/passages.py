"""Split texts into overlapping passages and represent the passages as sparse TF-IDF vectors.

Words are lower-cased runs of letters, marks and digits, so matching ignores punctuation, whitespace and case. Each
Chinese or Japanese character counts as one word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablescribe.llm.arrays import (
    unicode_category_mask,
    concat_code_points,
    positions_within_lists,
    hash_spans,
)

PASSAGE_WORDS = 32
NUM_TERM_BUCKETS = 2**20

_ENTRY_BATCH_SIZE = 2**10
_SINGLE_CHARACTER_WORDS = range(0x3040, 0xA000)
_SUBLINEAR_TF = (1 + np.log(np.maximum(np.arange(PASSAGE_WORDS + 1), 1))).astype(
    np.float32
)


@dataclass(frozen=True)
class HashedWords:
    """The concatenated word ``hashes`` of a batch of texts, in order, with the text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at ``text_index``."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix of ``height`` rows in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        return np.sqrt(
            np.bincount(self.rows, np.square(self.values), self.height)
        ).astype(np.float32)

    def keeping(self, selection: np.ndarray) -> SparseMatrix:
        """Return a matrix with only the entries selected by an index array or boolean mask."""
        return SparseMatrix(
            self.rows[selection],
            self.columns[selection],
            self.values[selection],
            self.height,
        )

    def divided(self, divisors: np.ndarray) -> SparseMatrix:
        """Return a matrix with each row divided by the corresponding element of ``divisors``."""
        return SparseMatrix(
            self.rows, self.columns, self.values / divisors[self.rows], self.height
        )

    def transposed(self, num_columns: int) -> SparseMatrix:
        """Return the transpose, given the number of columns in this matrix."""
        order = np.argsort(self.columns, kind="stable")
        return SparseMatrix(
            self.columns[order], self.rows[order], self.values[order], num_columns
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        # Group rows by entry count so that they can use batched matrix multiplication.
        row_lengths = np.bincount(self.rows, minlength=self.height)
        row_starts = np.cumsum(row_lengths) - row_lengths
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        for length in np.unique(row_lengths[row_lengths > 0]):
            group_rows, batch_size = (
                np.flatnonzero(row_lengths == length),
                _ENTRY_BATCH_SIZE // length + 1,
            )
            for rows in (
                group_rows[start : start + batch_size]
                for start in range(0, len(group_rows), batch_size)
            ):
                entries = row_starts[rows, None] + np.arange(length)
                product[rows] = (
                    self.values[entries][:, None, :]
                    @ dense.take(self.columns[entries], axis=0)
                )[:, 0]
        return product


@dataclass(frozen=True)
class Passages:
    """Each passage's source text index, word offset within that text, and row of term frequencies."""

    texts: np.ndarray
    offsets: np.ndarray
    frequencies: SparseMatrix

    def weighted(self, idf: np.ndarray) -> SparseMatrix:
        """Return the passages' TF-IDF vectors."""
        tf = self.frequencies
        return SparseMatrix(
            tf.rows, tf.columns, tf.values * idf.take(tf.columns), tf.height
        )


def build_case_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to a 16-bit lower-case code, or to 0 for non-word characters."""
    folded = np.where(
        unicode_category_mask("L", "M", "N"),
        np.arange(len(unicode_category_mask("L"))),
        0,
    )
    for code_point in np.flatnonzero(unicode_category_mask("Lu", "Lt")):
        folded[code_point] = ord(chr(code_point).lower()[0])
    # Hash code points above 16 bits into the surrogate and private-use ranges, which contain no letters.
    return np.where(folded > 0xFFFF, 0xD800 + folded % 0x2000, folded).astype(np.uint16)


def tokenize_words(texts: pa.Array, folding_table: np.ndarray) -> HashedWords:
    """Split each text into case-folded words and hash them."""
    code_points, bounds = concat_code_points(texts)
    folded = folding_table.take(code_points)
    is_word_char = folded != 0
    is_joinable = is_word_char & (
        (folded < _SINGLE_CHARACTER_WORDS.start)
        | (folded >= _SINGLE_CHARACTER_WORDS.stop)
    )
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    starts = np.flatnonzero(is_word_char & np.append(True, is_boundary))
    ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
    return HashedWords(
        hash_spans(folded.tobytes(), 2 * starts, 2 * ends),
        np.searchsorted(starts, bounds),
    )


def split_into_passages(words: HashedWords, stride: int) -> Passages:
    """Split texts into passages of ``PASSAGE_WORDS`` words, starting every ``stride`` words.

    The last passage is aligned to the end of its text, and a shorter non-empty text forms a single passage. Words are
    hashed into ``NUM_TERM_BUCKETS`` buckets, and term frequencies are log-scaled.
    """
    text_lengths = np.diff(words.bounds)
    last_offsets = np.maximum(text_lengths - PASSAGE_WORDS, 0)
    passage_counts = (text_lengths > 0) * (1 + (last_offsets + stride - 1) // stride)
    text_indices = np.repeat(np.arange(len(text_lengths)), passage_counts)
    offsets = np.minimum(
        positions_within_lists(passage_counts) * stride, last_offsets[text_indices]
    )
    terms = np.append(
        (words.hashes & np.uint64(NUM_TERM_BUCKETS - 1)).astype(np.int32),
        np.zeros(PASSAGE_WORDS, np.int32),
    )
    windows = sliding_window_view(terms, PASSAGE_WORDS)[
        words.bounds[text_indices] + offsets
    ]
    short_rows = np.flatnonzero(text_lengths[text_indices] < PASSAGE_WORDS)
    windows[short_rows] = np.where(
        np.arange(PASSAGE_WORDS) < text_lengths[text_indices[short_rows], None],
        windows[short_rows],
        NUM_TERM_BUCKETS,
    )
    windows.sort(axis=1)
    is_group_start = np.ones(windows.shape, bool)
    is_group_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
    group_starts = np.flatnonzero(is_group_start)
    tf_weights = _SUBLINEAR_TF.take(np.diff(group_starts, append=windows.size))
    frequencies = SparseMatrix(
        group_starts // PASSAGE_WORDS,
        windows.take(group_starts),
        tf_weights,
        len(windows),
    )
    return Passages(
        text_indices,
        offsets,
        frequencies.keeping(frequencies.columns != NUM_TERM_BUCKETS),
    )
