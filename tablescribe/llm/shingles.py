"""Convert documents to sets of word shingles.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width produces one
shingle containing all its words, and a text with no words produces none. Shingles are stored as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablescribe.llm.arrays import (
    concat_utf8,
    mix64,
    positions_within_lists,
    find_true_runs,
    hash_spans,
)

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_HASH_BASE = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts: a flat ``tokens`` array, sorted per text, with offsets in ``bounds``."""

    tokens: np.ndarray
    bounds: list[int]

    def each(self, values: np.ndarray | None = None) -> list[np.ndarray]:
        """Split ``values`` (one per token, defaulting to ``tokens``) into one slice per text."""
        values = self.tokens if values is None else values
        return [values[start:end] for start, end in zip(self.bounds, self.bounds[1:])]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct shingles of ``width`` words in each text."""
    data, text_offsets = concat_utf8(texts)
    starts, ends = find_true_runs(np.frombuffer(data.translate(_IS_WORD_BYTE), bool))
    word_offsets = np.searchsorted(starts, text_offsets)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded = np.insert(
        hash_spans(data.lower(), starts, ends),
        np.repeat(word_offsets[1:], width - 1),
        0,
    )
    hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        hashes *= _HASH_BASE
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    text_starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    offsets = np.append(0, np.cumsum(counts))
    shingles = ShingleSets(
        mix64(
            hashes[np.repeat(text_starts, counts) + positions_within_lists(counts)]
        ).view(np.int64),
        offsets.tolist(),
    )
    for tokens in shingles.each():
        tokens.sort()
    is_first = np.ones(len(shingles.tokens) + 1, bool)
    is_first[1:-1] = shingles.tokens[1:] != shingles.tokens[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return ShingleSets(
        shingles.tokens[unique_indices],
        np.searchsorted(unique_indices, offsets).tolist(),
    )
