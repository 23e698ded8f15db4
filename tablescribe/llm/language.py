"""Language identification using rank-order n-gram profiles.

A profile lists the most frequent character n-grams (of one to three characters) of a text or a language, in descending
order of frequency. Each text is assigned the language with the smallest out-of-place distance: the sum of the rank
differences of its n-grams between the two profiles. See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tablescribe.llm.arrays import to_code_points, unicode_category_mask
from tablescribe.llm.columns import expand_struct
from tablescribe.llm.workers import (
    map_texts,
    broadcast_worker_singleton,
    iter_text_slices,
)
from tablescribe.operators.relational import top_n_per_group

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 1_000_000

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")
_CHUNK_CHARS = 2**17

# Distinct n-grams in ascending order, each packed into one integer, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``depth`` n-grams per language, most frequent first. A space marks a word boundary."""

    grams: dict[str, tuple[str, ...]]
    depth: int


def learn_profiles(docs: DataFrame, depth: int = 1000) -> LanguageProfiles:
    """Count n-grams over the full texts by ``lang`` and keep the ``depth`` most frequent per language.

    Counts are pre-aggregated in each task, so a dominant language does not skew the shuffle. Rows with a null
    ``lang`` or no letters are ignored, and duplicate rows are counted each time. Ties are broken by shorter n-gram,
    then alphabetically. Profiles are broadcast, so more than ``MAX_PROFILE_ENTRIES`` in total raises ``ValueError``.
    """
    get_alphabet = broadcast_worker_singleton(
        docs.sparkSession,
        partial(_build_alphabet_table, unicode_category_mask("L", "M")),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                partial_counts = [
                    _count_ngrams(text_slice.to_pylist(), get_alphabet())
                    for text_slice in iter_text_slices(texts)
                ]
                ngrams, counts = _merge_counts(partial_counts)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    labelled_df = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    totals_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked_df = top_n_per_group(totals_df, ["lang"], [desc("n"), "gram"], depth, "rank")
    entries = (
        ranked_df.select("lang", "rank", "gram")
        .limit(MAX_PROFILE_ENTRIES + 1)
        .collect()
    )
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"The profiles exceed {MAX_PROFILE_ENTRIES} n-grams. Is lang a language code?"
        )
    profiles: dict[str, list[str]] = {}
    for lang, _, ngram in sorted(entries):
        profiles.setdefault(lang, []).append(_unpack_ngram(ngram))
    return LanguageProfiles(
        {lang: tuple(ngrams) for lang, ngrams in profiles.items()}, depth
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_depth: int = 400
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based on the top ``text_depth`` n-grams of each full text, without a shuffle.

    The score is ``1 - distance / maximum possible distance``. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if there are no profiles. Ties are broken alphabetically by language.
    """
    get_matcher = broadcast_worker_singleton(
        docs.sparkSession,
        partial(_ProfileMatcher, profiles, text_depth, unicode_category_mask("L", "M")),
    )

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(map(get_matcher().nearest, texts.to_pylist()), _PREDICTION_TYPE)

    return expand_struct(docs, map_texts("text", predict, _PREDICTION_TYPE))


class _ProfileMatcher:
    """Matches texts to languages using a rank matrix with one row per n-gram and one column per language."""

    def __init__(
        self, profiles: LanguageProfiles, text_depth: int, in_words: np.ndarray
    ) -> None:
        self._alphabet = _build_alphabet_table(in_words)
        self._languages = sorted(profiles.grams)
        self._text_depth = text_depth
        self._penalty = max(profiles.depth, text_depth)
        packed_profiles = [
            [_pack_ngram(ngram) for ngram in profiles.grams[lang]]
            for lang in self._languages
        ]
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self._grams = np.array(
            [*sorted(set().union(*packed_profiles)), np.iinfo(np.int64).max]
        )
        self._ranks = np.full(
            (len(self._grams), len(packed_profiles)), 2 * self._penalty, np.int32
        )
        for column, ngrams in enumerate(packed_profiles):
            self._ranks[np.searchsorted(self._grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams([text], self._alphabet)
        sorted_keys = np.sort((counts.max() - counts) << 32 | np.arange(len(ngrams)))
        profile = ngrams[sorted_keys[: self._text_depth] & 0xFFFFFFFF]
        rows = self._grams.searchsorted(profile)
        rows[self._grams[rows] != profile] = -1
        rank_diffs = np.abs(self._ranks[rows].T - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self._penalty).sum(axis=1)
        best_index = distances.argmin()
        return self._languages[best_index], 1 - distances[best_index] / (
            self._penalty * len(profile)
        )


def _build_alphabet_table(in_words: np.ndarray) -> np.ndarray:
    """Build a lookup table that maps letters and marks to themselves and all other code points to a space."""
    return np.where(
        in_words, np.arange(len(in_words), dtype=np.int32), np.int32(_WORD_BOUNDARY)
    )


def _count_ngrams(texts: list[str], alphabet: np.ndarray) -> NgramCounts:
    """Count the n-grams within the lower-cased words of ``texts``, padding each word with a space on both sides."""
    code_points = alphabet.take(to_code_points(f" {' '.join(texts).lower()}  "))
    chunk_counts = []
    for start in range(0, len(code_points) - 2, _CHUNK_CHARS):
        chunk = code_points[start : start + _CHUNK_CHARS + 2].astype(np.int64)
        chunk_counts.append(
            np.unique(
                (chunk[:-2] << _CODE_POINT_BITS | chunk[1:-1]) << _CODE_POINT_BITS
                | chunk[2:],
                return_counts=True,
            )
        )
    trigrams, trigram_counts = (
        chunk_counts[0] if len(chunk_counts) == 1 else _merge_counts(chunk_counts)
    )
    # Every unigram and bigram is a prefix of a trigram, so the text itself is sorted only once.
    bigrams, bigram_counts = _sum_sorted_counts(
        trigrams >> _CODE_POINT_BITS, trigram_counts
    )
    unigrams, unigram_counts = _sum_sorted_counts(
        bigrams >> _CODE_POINT_BITS, bigram_counts
    )
    middle_chars = trigrams >> _CODE_POINT_BITS & (2**_CODE_POINT_BITS - 1)
    is_within_word = np.concatenate(
        [
            unigrams != _WORD_BOUNDARY,
            bigrams != _WORD_BOUNDARY << _CODE_POINT_BITS | _WORD_BOUNDARY,
            middle_chars != _WORD_BOUNDARY,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    return (
        ngrams[is_within_word],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[is_within_word],
    )


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams)
    return _sum_sorted_counts(ngrams[order], counts[order])


def _sum_sorted_counts(sorted_ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    is_group_start = np.ones(len(sorted_ngrams), bool)
    is_group_start[1:] = sorted_ngrams[1:] != sorted_ngrams[:-1]
    group_starts = is_group_start.nonzero()[0]
    return sorted_ngrams[group_starts], np.add.reduceat(counts, group_starts)


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _CODE_POINT_BITS * position
        for position, character in enumerate(reversed(ngram))
    )


def _unpack_ngram(packed: int) -> str:
    code_points = (
        packed >> _CODE_POINT_BITS * position & (2**_CODE_POINT_BITS - 1)
        for position in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)
