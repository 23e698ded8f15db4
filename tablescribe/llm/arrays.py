"""Vectorized NumPy helpers for processing batches of text as characters, words and 64-bit hashes."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Short spans are hashed in vectorized 8-byte steps."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    seeds = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mix64(
        seeds ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, for consecutive lists of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a newline after each. Return the UTF-8 bytes and offsets, from 0 to the total length."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*encoded, b""]), np.cumsum(
        [0, *(len(text) + 1 for text in encoded)]
    )


def concat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each. Return the code points and offsets, from 0 to the total length."""
    strings = texts.to_pylist()
    return to_code_points("\n".join([*strings, ""])), np.cumsum(
        [0, *(len(text) + 1 for text in strings)]
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def unicode_categories() -> np.ndarray:
    """Return every code point's two-letter general category. Operators send derived lookup tables to workers."""
    return np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(sys.maxunicode + 1)
        ],
        "S2",
    )


def unicode_category_mask(*prefixes: str) -> np.ndarray:
    """Return a boolean mask of the code points whose general category starts with one of ``prefixes``."""
    return np.any(
        [
            np.char.startswith(unicode_categories(), prefix.encode())
            for prefix in prefixes
        ],
        axis=0,
    )
