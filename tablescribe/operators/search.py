"""Full-text search over stored events. Matching is case-insensitive, accent-sensitive and whole-word only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    lower,
    struct,
    when,
)

from tablescribe.functions.text import count_occurrences, word_count, words_of
from tablescribe.operators.relational import with_pushdown_barrier, top_n_per_group
from tablescribe.session import staged

SEARCHED_FIELDS = ("raw_text", "action", "dm_hint")

# Okapi BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

_SEARCH_TEXT_COL = "_lowered"


class CorpusStats(NamedTuple):
    """Document count and total word count of the searched events."""

    documents: int
    words: int


def search_events(
    events: DataFrame, terms: Sequence[str], fields: Sequence[str] = SEARCHED_FIELDS
) -> DataFrame:
    """Return events containing any of the terms, listing the matches in ``matched_terms``."""
    normalized_terms = sorted(
        {term.lower() for term in terms if words_of(term) == [term.lower()]}
    )
    matched_terms = concat_ws(
        ",",
        *(
            when(count_occurrences(col(_SEARCH_TEXT_COL), term) > 0, term)
            for term in normalized_terms
        ),
    )
    with_matches = with_pushdown_barrier(
        _with_search_text(events, fields).withColumn("matched_terms", matched_terms),
        "matched_terms",
    )
    return with_matches.filter(col("matched_terms") != "").drop(_SEARCH_TEXT_COL)


def search_ranked(
    events: DataFrame,
    queries: Sequence[str],
    hits: int = 100,
    fields: Sequence[str] = SEARCHED_FIELDS,
) -> DataFrame:
    """Return the top ``hits`` events for each query, ranked by Okapi BM25.

    The text is scanned once to compute term counts per event, which are reused for the corpus
    statistics and the scores of all queries. Only each task's top hits are shuffled.
    """
    term_columns = get_term_columns(queries)
    term_counts = staged(_count_terms(events, term_columns, fields), "counts")
    doc_count, total_words = term_counts.agg(F.count("*"), F.sum("length")).first()
    return rank_by_bm25(
        term_counts, queries, CorpusStats(doc_count, total_words or 0), hits
    )


def get_term_columns(queries: Sequence[str]) -> dict[str, str]:
    """Map each distinct query term to the name of its term frequency column."""
    terms = sorted({term for query in queries for term in words_of(query)})
    if not terms:
        raise ValueError("The searches hold no words.")
    return {term: f"term_{index}" for index, term in enumerate(terms)}


def rank_by_bm25(
    term_counts: DataFrame, queries: Sequence[str], corpus: CorpusStats, hits: int
) -> DataFrame:
    """Rank events by BM25, given ``doc_id``, ``length`` and the columns from :func:`get_term_columns`.

    Events that contain no query term may be omitted from ``term_counts``.
    """
    term_freqs = {term: col(name) for term, name in get_term_columns(queries).items()}
    doc_freqs = term_counts.agg(
        *(count_if(count > 0) for count in term_freqs.values())
    ).first()
    idf = {
        term: math.log(1 + (corpus.documents - n + 0.5) / (n + 0.5))
        for term, n in zip(term_freqs, doc_freqs)
    }
    mean_length = corpus.words / corpus.documents if corpus.words else 1
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * col("length") / mean_length)

    def score_term(term: str) -> Column:
        return (
            idf[term]
            * (_BM25_K1 + 1)
            * term_freqs[term]
            / (term_freqs[term] + length_norm)
        )

    def score_query(query: str) -> Column:
        score = reduce(add, map(score_term, words_of(query)), lit(0.0))
        return struct(lit(query).alias("search_text"), score.alias("score"))

    scores = term_counts.select(
        "doc_id", inline(array(*map(score_query, dict.fromkeys(queries))))
    ).filter("score > 0")
    # Round the score so that floating-point noise does not break ties.
    top_hits = top_n_per_group(
        scores, ["search_text"], [F.round("score", 9).desc(), "doc_id"], hits, "hit_no"
    )
    return top_hits.select("search_text", "hit_no", "doc_id", "score")


def _count_terms(
    events: DataFrame, term_columns: Mapping[str, str], fields: Sequence[str]
) -> DataFrame:
    """Compute each event's word count (``length``) and term frequencies."""
    term_freqs = (
        count_occurrences(col(_SEARCH_TEXT_COL), term).alias(name)
        for term, name in term_columns.items()
    )
    return _with_search_text(events, fields).select(
        "doc_id", word_count(col(_SEARCH_TEXT_COL)).alias("length"), *term_freqs
    )


def _with_search_text(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    return events.withColumn(_SEARCH_TEXT_COL, lower(concat_ws(" ", *fields)))
