"""Byte-pair encoding (BPE) of arbitrarily long texts using a tree merge, and decoding of token IDs.

A long text is recursively split at its midpoint, and the leaves are encoded in parallel across the cluster. Adjacent
halves are then merged bottom-up by re-encoding a window around their boundary. The window is doubled until its
leading tokens match the corresponding tokens of the left half and its trailing tokens match those of the right half.

This check makes the result exact. A token sequence is the encoding of its text if every adjacent token pair is the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every adjacent pair in the
result was also adjacent in one half or in the window, too far from its edges for the split to affect pre-tokenization.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
)

from tablescribe.llm.vocabularies import ByteLevelCodec
from tablescribe.llm.workers import (
    build_list_array,
    map_texts,
    broadcast_worker_singleton,
)

LEAF_CHARS = 2**15
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode_texts(
    docs: DataFrame, tokenizer_path: Path | str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, exactly as the ``tokenizers`` library encodes the full text.

    No special tokens are added and no truncation or padding is applied; a special token's string in the text encodes
    to that token. Null or empty text yields an empty array. Duplicate rows and rows with a null ``doc_id`` are
    preserved, and other columns are ignored. Text of up to ``leaf_chars`` characters is a single leaf and is encoded
    without a shuffle.
    """
    driver_codec = ByteLevelCodec(Path(tokenizer_path).read_bytes())
    get_codec = broadcast_worker_singleton(docs.sparkSession, lambda: driver_codec)

    def encode_leaves(texts: pa.Array) -> pa.Array:
        return _to_token_id_array(
            [get_codec().encode(text) for text in texts.to_pylist()]
        )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [
                _split_into_leaves(text, leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            rows = batch.select(["doc_id", "digest"]).take(
                [row for row, tree in enumerate(trees) for _ in tree]
            )
            indexed = rows.append_column(
                "leaf", pa.array([i for tree in trees for i in range(len(tree))])
            )
            yield indexed.append_column(
                "text", pa.array([leaf for tree in trees for leaf in tree], pa.string())
            )

    @arrow_udf("array<int>")
    def merge_leaves(trees: pa.Array) -> pa.Array:
        return _to_token_id_array(
            [
                merge_leaf_encodings(
                    [leaf.values.to_numpy() for leaf in tree.values], get_codec()
                )
                for tree in trees
            ]
        )

    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    token_ids = map_texts("text", encode_leaves, _TOKEN_IDS_TYPE).alias("token_ids")
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    long_texts = texts.filter(is_long).withColumn("digest", sha2("text", 256))
    leaf_schema = long_texts.select(
        "doc_id", "digest", lit(0).cast("long").alias("leaf"), "text"
    ).schema
    # This shuffle distributes the leaves across partitions and deduplicates those from identical rows.
    leaves = (
        long_texts.mapInArrow(split_texts, leaf_schema)
        .groupBy(*leaf_schema.names)
        .count()
    )
    encoded = leaves.select(
        "doc_id", "digest", "count", struct("leaf", token_ids).alias("leaf")
    )
    trees = encoded.groupBy("doc_id", "digest", "count").agg(
        sort_array(collect_list("leaf")).alias("leaves")
    )
    merged = trees.select(
        "doc_id", "count", merge_leaves("leaves.token_ids").alias("token_ids")
    )
    with_duplicates = merged.withColumn(
        "count", explode(sequence(lit(1), "count"))
    ).drop("count")
    return (
        texts.filter(~is_long).select("doc_id", token_ids).unionByName(with_duplicates)
    )


def decode_ids(encoded: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a new ``decoded`` column.

    A null array decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    driver_codec = ByteLevelCodec(Path(tokenizer_path).read_bytes())
    get_codec = broadcast_worker_singleton(encoded.sparkSession, lambda: driver_codec)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_pylist()
        byte_strings = (
            get_codec().spell(ids[start:end])
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )

    return encoded.withColumn("decoded", decode(col("token_ids").cast("array<int>")))


def merge_leaf_encodings(
    leaves: Sequence[np.ndarray], codec: ByteLevelCodec
) -> np.ndarray:
    """Recursively merge the encodings of consecutive chunks into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_adjacent_encodings(
        merge_leaf_encodings(leaves[:middle], codec),
        merge_leaf_encodings(leaves[middle:], codec),
        codec,
    )


def _merge_adjacent_encodings(
    left: np.ndarray, right: np.ndarray, codec: ByteLevelCodec
) -> np.ndarray:
    # Each token is at least one byte, so this many tokens extend past any effect of a split on pre-tokenization.
    margin = codec.reach
    width = 2 * margin
    while True:
        start = _find_char_boundary(left, max(len(left) - width, 0), -1, codec)
        stop = _find_char_boundary(right, min(width, len(right)), 1, codec)
        left_suffix = left[start:]
        right_prefix = right[:stop]
        window = codec.encode(
            (codec.spell(left_suffix) + codec.spell(right_prefix)).decode()
        )
        left_matches = start == 0 or np.array_equal(
            window[:margin], left_suffix[:margin]
        )
        right_matches = stop == len(right) or np.array_equal(
            window[-margin:], right_prefix[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[stop:]])
        width *= 2


def _find_char_boundary(
    ids: np.ndarray, index: int, step: int, codec: ByteLevelCodec
) -> int:
    """Move ``index`` by ``step`` until the token there does not start with a UTF-8 continuation byte."""
    while (
        0 < index < len(ids) and codec.spell(ids[index : index + 1])[0] & 0xC0 == 0x80
    ):
        index += step
    return index


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _split_into_leaves(text[:middle], leaf_chars) + _split_into_leaves(
        text[middle:], leaf_chars
    )


def _to_token_id_array(id_lists: list[np.ndarray]) -> pa.Array:
    return build_list_array(
        np.concatenate([np.empty(0, np.int32), *id_lists]),
        np.array([len(ids) for ids in id_lists]),
    )
