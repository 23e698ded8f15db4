"""Language-agnostic text statistics covering characters, words, lines and repetition."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tablescribe.llm.arrays import (
    unicode_category_mask,
    concat_code_points,
    mix64,
    find_true_runs,
    hash_spans,
)
from tablescribe.llm.workers import map_texts, broadcast_worker_singleton

_CHAR_CLASSES = (
    "symbol",
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "exclamation",
    "pause",
)
_SYMBOL, _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _EXCLAMATION, _PAUSE = range(
    len(_CHAR_CLASSES)
)

STATISTICS = (
    "chars",
    "words",
    "lines",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "non_letter_word_share",
    "capital_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
)
_STATISTICS_TYPE = pa.struct([(name, pa.float64()) for name in STATISTICS])
_SHORT_WORD, _LONG_WORD = 3, 20
_TEXT_INDEX_SHIFT = np.uint64(44)


def text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` computed over the full text. All fields are 0 for null or empty text.

    Words are split on whitespace, and only lines containing at least one word are counted.
    """
    get_class_table = broadcast_worker_singleton(
        spark, partial(np.asarray, _build_char_class_table())
    )
    return map_texts(
        text,
        lambda texts: _compute_statistics(texts, get_class_table()),
        _STATISTICS_TYPE,
    )


def _build_char_class_table() -> np.ndarray:
    table = np.where(unicode_category_mask("L", "M"), _LOWER, _SYMBOL).astype(np.uint8)
    table[unicode_category_mask("Lu", "Lt")] = _UPPER
    table[unicode_category_mask("N")] = _DIGIT
    table[unicode_category_mask("Z")] = _SPACE
    table[unicode_category_mask("Pd", "Pi", "Pf")] = _PAUSE
    overrides = {
        _SPACE: "\t\n\v\f\r",
        _STOP: ".。।…",
        _EXCLAMATION: "!?！？",
        _PAUSE: ",;:'\"()，、",
    }
    for char_class, characters in overrides.items():
        table[[ord(character) for character in characters]] = char_class
    return table


def _compute_statistics(texts: pa.Array, class_table: np.ndarray) -> pa.Array:
    code_points, offsets = concat_code_points(texts)
    classes = class_table.take(code_points)
    n_chars = np.diff(offsets) - 1
    class_counts = np.array(
        [
            np.bincount(classes[a : b - 1], minlength=len(_CHAR_CLASSES))
            for a, b in zip(offsets, offsets[1:])
        ]
    )

    starts, ends = find_true_runs(classes != _SPACE)
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    hashes = hash_spans(code_points.astype(np.uint16).tobytes(), 2 * starts, 2 * ends)
    lengths = ends - starts
    initial_classes = classes[starts]

    def count(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    distinct_word_text_ids, word_freqs = _count_hashes_per_text(text_ids, hashes)
    max_word_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freqs, distinct_word_text_ids, word_freqs)
    is_doubled = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    within_text = text_ids[2:] == text_ids[:-2]
    trigrams = mix64(mix64(hashes[:-2] * np.uint64(3) + hashes[1:-1]) + hashes[2:])[
        within_text
    ]
    n_trigrams = np.maximum(n_words - 2, 0)
    n_repeated_trigrams = n_trigrams - count(
        _count_hashes_per_text(text_ids[2:][within_text], trigrams)[0]
    )

    line_offsets = np.unique(
        np.append(0, np.searchsorted(starts, np.flatnonzero(code_points == ord("\n"))))
    )
    line_text_ids = text_ids[line_offsets[:-1]]
    end_classes = classes[ends[line_offsets[1:] - 1] - 1]
    line_hashes = hash_spans(
        hashes.tobytes(), 8 * line_offsets[:-1], 8 * line_offsets[1:]
    )
    n_lines = count(line_text_ids)

    ratios = {
        **{
            f"{char_class}_share": (class_counts[:, i], n_chars)
            for i, char_class in enumerate(_CHAR_CLASSES)
        },
        "mean_word_length": (n_chars - class_counts[:, _SPACE], n_words),
        "short_word_share": (count(text_ids[lengths <= _SHORT_WORD]), n_words),
        "long_word_share": (count(text_ids[lengths >= _LONG_WORD]), n_words),
        "non_letter_word_share": (
            count(text_ids[(initial_classes != _LOWER) & (initial_classes != _UPPER)]),
            n_words,
        ),
        "capital_word_share": (count(text_ids[initial_classes == _UPPER]), n_words),
        "distinct_word_share": (count(distinct_word_text_ids), n_words),
        "top_word_share": (max_word_freqs, n_words),
        "doubled_word_share": (count(text_ids[1:][is_doubled]), n_words),
        "repeated_trigram_share": (n_repeated_trigrams, n_trigrams),
        "words_per_line": (n_words, n_lines),
        "finished_line_share": (
            count(
                line_text_ids[(end_classes == _STOP) | (end_classes == _EXCLAMATION)]
            ),
            n_lines,
        ),
        "repeated_line_share": (
            n_lines - count(_count_hashes_per_text(line_text_ids, line_hashes)[0]),
            n_lines,
        ),
    }
    values = {"chars": n_chars, "words": n_words, "lines": n_lines}
    values |= {
        name: numerator / np.maximum(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }
    return pa.StructArray.from_arrays(
        [values[name].astype(np.float64) for name in STATISTICS],
        fields=list(_STATISTICS_TYPE),
    )


def _count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, hash) pair."""
    keys = text_ids.astype(np.uint64) << _TEXT_INDEX_SHIFT | hashes >> (
        np.uint64(64) - _TEXT_INDEX_SHIFT
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    return (unique_keys >> _TEXT_INDEX_SHIFT).astype(np.int64), counts
