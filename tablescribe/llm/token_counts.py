"""Exact token counting with a two-tier cache to minimise tokenizer calls.

Tokens never cross the space that ends a word, so a text can be split into pre-tokens at those spaces and their counts
summed. Each task looks up pre-tokens first in a broadcast table of the corpus's frequent pre-tokens, then in a
per-worker cache, and encodes only those that miss both. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tablescribe.llm.arrays import hash_spans
from tablescribe.llm.vocabularies import (
    WORD_BOUNDARY_MARKER,
    ByteLevelCodec,
    SentencePieceCodec,
)
from tablescribe.llm.workers import (
    tree_aggregate_texts,
    map_texts,
    broadcast_worker_singleton,
)

Codec = ByteLevelCodec | SentencePieceCodec

_LENGTH_MASK = np.uint64(255)
_FREQUENT_BYTES = 64
_ENCODE_BATCH_SIZE = 2**14
# Non-ASCII characters that a tokenizer may merge with the following space.
_MULTIBYTE_SPACES = [
    WORD_BOUNDARY_MARKER,
    *(chr(cp) for cp in range(0x80, 0x3001) if chr(cp).isspace()),
]


class TokenCountCache:
    """A fixed-size hash table mapping pre-tokens to token counts, using eight bytes per slot.

    The low bits of a pre-token's 64-bit hash select its slot, which frees the entry's low byte to store the count.
    On a collision, the new entry evicts the existing one.
    """

    def __init__(self, bits: int) -> None:
        self._slots = np.zeros(2 ** max(bits, 8), np.uint64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 on a cache miss."""
        entries = self._slots.take(self._places(hashes))
        return ((entries & _LENGTH_MASK) * ((entries ^ hashes) <= _LENGTH_MASK)).view(
            np.int64
        )

    def store(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Cache the token counts, skipping any that do not fit in one byte."""
        fits = counts <= _LENGTH_MASK
        self._slots[self._places(hashes[fits])] = hashes[fits] & ~_LENGTH_MASK | counts[
            fits
        ].astype(np.uint64)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)


def build_token_count_table(
    docs: DataFrame, tokenizer: Path | str, entries: int = 2**16
) -> TokenCountCache:
    """Build a token count lookup table for the ``entries`` most frequent pre-tokens, at about 32 bytes per entry.

    The selection is approximate because each task emits only its own most frequent pre-tokens. The table affects
    performance but not results, so it can be built from a sample or an earlier corpus with the same tokenizer.
    """
    codec = _codec(tokenizer)
    prefix = codec.prefix
    empty_freqs = pa.table(
        {"values": pa.array([], pa.large_binary()), "counts": pa.array([], pa.int64())}
    )

    def merge_top_k(*freq_tables: pa.Table) -> pa.Table:
        combined = pa.concat_tables(freq_tables).combine_chunks()
        totals = combined.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        order = np.argsort(-totals["counts_sum"].to_numpy(), kind="stable")[:entries]
        return pa.table(
            {"values": totals["values"], "counts": totals["counts_sum"]}
        ).take(order)

    def count_pre_tokens(batches: Iterator[pa.Array]) -> pa.Table:
        freq_tables = [empty_freqs]
        for texts in batches:
            data, offsets, _ = _pre_tokenize(texts, prefix)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            freqs = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            ).value_counts()
            is_short = pc.less_equal(
                pc.binary_length(freqs.field("values")), _FREQUENT_BYTES
            )
            freq_tables.append(pa.Table.from_struct_array(freqs.filter(is_short)))
            if sum(map(len, freq_tables)) > 8 * entries:
                freq_tables = [merge_top_k(*freq_tables)]
        return merge_top_k(*freq_tables)

    rarest_first = tree_aggregate_texts(docs, count_pre_tokens, merge_top_k)[
        "values"
    ].to_pylist()[::-1]
    offsets = np.cumsum([0, *map(len, rarest_first)])
    table = TokenCountCache((4 * entries - 1).bit_length())
    table.store(
        hash_spans(b"".join(rarest_first), offsets[:-1], offsets[1:]),
        np.array(codec.lengths(rarest_first)),
    )
    return table


def count_tokens(
    docs: DataFrame,
    tokenizer: Path | str,
    lookup: TokenCountCache,
    cache_bits: int = 22,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle. Both are 0 for null text.

    ``tokenizer`` is a SentencePiece ``.model`` or byte-level ``.json`` file. Counts match the tokenizer's library with
    no special tokens added. ``lookup`` comes from :func:`build_token_count_table`, and each worker caches up to
    ``2**cache_bits`` additional pre-tokens.
    """
    get_counter = broadcast_worker_singleton(
        docs.sparkSession,
        partial(_CachedTokenCounter, _codec(tokenizer), lookup, cache_bits),
    )
    n_bytes = coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
    n_tokens = map_texts(
        "text", lambda texts: pa.array(get_counter().count(texts)), pa.int64()
    )
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


class _CachedTokenCounter:
    """A per-worker token counter backed by the broadcast lookup table and a local cache."""

    def __init__(self, codec: Codec, lookup: TokenCountCache, cache_bits: int) -> None:
        self._codec = codec
        self._frequent = lookup
        self._cache = TokenCountCache(cache_bits)

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets, text_offsets = _pre_tokenize(texts, self._codec.prefix)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        counts = self._frequent.find(hashes)
        lookup_misses = np.flatnonzero(counts == 0)
        for batch_start in range(0, len(lookup_misses), _ENCODE_BATCH_SIZE):
            batch = lookup_misses[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            counts[batch] = self._cache.find(hashes[batch])
            misses = batch[counts[batch] == 0]
            unique_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            spans = zip(
                offsets[misses[first_indices]].tolist(),
                offsets[misses[first_indices] + 1].tolist(),
            )
            new_counts = np.array(
                self._codec.lengths([data[start:end] for start, end in spans]), np.int64
            )
            self._cache.store(unique_hashes, new_counts)
            counts[misses] = new_counts[inverse]
        return np.diff(
            np.append(0, np.cumsum(counts))[np.searchsorted(offsets, text_offsets)]
        )


def _codec(tokenizer: Path | str) -> Codec:
    path = Path(tokenizer)
    return (ByteLevelCodec if path.suffix == ".json" else SentencePieceCodec)(
        path.read_bytes()
    )


def _pre_tokenize(
    texts: pa.Array, prefix: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the pre-token offsets and the text offsets."""
    encoded = [
        text and prefix + text for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (values[1:] == ord(" ")) & (values[:-1] > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:] & (values > 0x7F)) + 1
    suffixes = (
        values[after_multibyte - 2].astype(np.int64) << 8 | values[after_multibyte - 1]
    )
    is_boundary[
        after_multibyte[
            np.isin(
                suffixes,
                [int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES],
            )
        ]
    ] = False
    is_boundary[text_offsets] = True
    return data, np.flatnonzero(is_boundary), text_offsets
