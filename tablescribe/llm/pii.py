"""PII detection and masking using only built-in Spark functions.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and context
words adjust their scores. Each row is processed independently, in time linear in its text length, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    format_string,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tablescribe.functions.expressions import let
from tablescribe.llm.columns import between, split_into_pages, running
from tablescribe.llm.pii_recognisers import RECOGNISERS, Recogniser

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.35
_CANDIDATES_SCHEMA = "array<struct<advance: int, length: int, score: double>>"


def find_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> Column:
    """Return all PII spans in a text: ``kind``, ``start``, ``end`` (code points, end exclusive) and ``score``.

    Spans are sorted by start offset, then by recogniser order. Each recogniser takes its leftmost non-overlapping
    matches and drops those that fail validation without rescanning. Spans from base recognisers are always kept, even
    when kinds overlap. Other spans must score at least ``min_score`` and must not be contained in an earlier span.
    Null text has no spans.
    """
    kinds = lit([recogniser.kind for recogniser in recognisers])
    is_base = lit([recogniser.is_base for recogniser in recognisers])

    def resolve_spans(candidates: Column, rank: Column) -> Column:
        def build_span(ends: Column, candidate: Column, i: Column) -> Column:
            start = (ends[i + 1] - candidate["length"]).alias("start")
            end = ends[i + 1].alias("end")
            return struct(
                start, rank.alias("rank"), end, candidate["score"].alias("score")
            )

        ends = running(candidates["advance"])
        spans = let(
            ends,
            lambda totals: transform(
                candidates, lambda candidate, i: build_span(totals, candidate, i)
            ),
        )
        valid_spans = F.filter(
            spans,
            lambda span: span["score"] >= when(is_base[rank], 0.0).otherwise(min_score),
        )
        return when(size(candidates) > 0, valid_spans).otherwise(array())

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: is_base[span["rank"]] | (span["end"] > max_ends[i]),
            )

        return when(
            size(spans) > 1, let(running(spans["end"], greatest), filter_spans)
        ).otherwise(spans)

    def label_span(span: Column) -> Column:
        offsets_and_score = (
            span[name].alias(name) for name in ("start", "end", "score")
        )
        return struct(kinds[span["rank"]].alias("kind"), *offsets_and_score)

    def run_recognisers(full_text: Column) -> Column:
        cues = sorted({recogniser.cue for recogniser in recognisers})

        def search_if_cue_matches(has_cue: Column) -> Column:
            return array(
                *(
                    when(has_cue[cues.index(r.cue)], _find_candidates(full_text, r))
                    for r in recognisers
                )
            )

        return let(
            array(*(full_text.rlike(cue) for cue in cues)), search_if_cue_matches
        )

    spans = sort_array(
        flatten(transform(let(text.cast("string"), run_recognisers), resolve_spans))
    )
    return transform(let(spans, drop_nested_spans), label_span)


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``personal_data`` column with the result of :func:`find_pii_spans` for each text."""
    # Wrap the expression in a generator so Spark does not recompute it for every reference to the column.
    return docs.withColumn(
        "personal_data", explode(array(find_pii_spans(col("text"), min_score)))
    )


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask with the first span's kind. Other text and nulls are left unchanged.
    """
    text = col("text").cast("string")

    def mask_text(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            let(split_into_pages(text), lambda pages: _mask_spans(pages, spans)),
        ).otherwise(text)

    return docs.withColumn(
        "text", explode(array(let(find_pii_spans(text, min_score), mask_text)))
    )


def _find_candidates(text: Column, recogniser: Recogniser) -> Column:
    """Return each match's end offset relative to the previous match's end, length, and score (null if invalid)."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(match: Column, i: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[i], lit(_CONTEXT_BEFORE)),
                gaps[i + 1].substr(1, _CONTEXT_AFTER),
            )
            score = when(recogniser.check(match), _score_match(context, recogniser))
            return struct(length(gaps[i]) + length(match), length(match), score)

        return transform(matches, build_candidate).cast(_CANDIDATES_SCHEMA)

    def locate_matches(matches: Column) -> Column:
        candidates = let(
            split(text, recogniser.pattern),
            lambda gaps: build_candidates(matches, gaps),
        )
        return when(size(matches) > 0, candidates)

    return let(regexp_extract_all(text, lit(recogniser.pattern), 0), locate_matches)


def _score_match(context: Column, recogniser: Recogniser) -> Column:
    score = lit(recogniser.score)
    for words, weight in (
        (recogniser.supporting, _CONTEXT_WEIGHT),
        (recogniser.opposing, -_CONTEXT_WEIGHT),
    ):
        if words:
            score += when(
                context.rlike(rf"(?iuU)\b(?:{'|'.join(words.split())})\b"), weight
            ).otherwise(0.0)
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)


def _mask_spans(pages: Column, spans: Column) -> Column:
    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            mask = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(between(pages, max_ends[i], span["start"]), mask),
            )

        suffix = between(pages, element_at(max_ends, -1))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(running(spans["end"], greatest), build_masked_text)
