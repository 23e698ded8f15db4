"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Each text is split into overlapping passages. A cosine similarity search in a latent semantic space retrieves candidate
items for each passage. Each candidate is then verified against the surrounding words, using their longest common
subsequence and whether they contain the item's answer. Only fixed-size summaries are shuffled, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tablescribe.llm.columns import unique_column_name
from tablescribe.llm.latent import LatentSpace, IdfModel, fit_latent_space, fit_idf
from tablescribe.llm.leak_checks import LeakMatch, LeakCriteria, check_window
from tablescribe.llm.passages import (
    PASSAGE_WORDS,
    Passages,
    HashedWords,
    split_into_passages,
    tokenize_words,
)
from tablescribe.llm.workers import map_texts, broadcast_worker_singleton
from tablescribe.session import staged

BLOCK_CHARS = 2**22

_LEAKS_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("coverage", pa.float64()),
            ("evidence", pa.string()),
            ("word", pa.int64()),
        ]
    )
)
# With 50% overlap, two adjacent passages cover any benchmark passage, and one of them has at least half of its weight.
_STRIDE = PASSAGE_WORDS // 2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``leaks``, the benchmark items found anywhere in each text sorted by id, and a ``contaminated`` flag.

    Each leak has the ``item_id``, its ``coverage``, the ``evidence`` (``subsequence``, ``answer`` or ``excerpt``) and
    its approximate starting ``word`` offset. If an item matches more than once, the match with the highest coverage is
    reported, with ties going to the earliest.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Null and duplicate items are ignored, and null
    ids are passed through. Null and empty texts are never flagged, and an empty benchmark flags nothing. Items are
    broadcast in blocks of about ``block_chars`` characters, and each block adds two passes over the corpus.
    """
    leaks_col = unique_column_name(docs, "_leaks")
    with_leaks = _add_leaks_column(docs, leaks_col, benchmark, criteria, block_chars)
    return with_leaks.withColumns(
        {"leaks": sort_array(leaks_col), "contaminated": size(leaks_col) > 0}
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated and return the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _add_leaks_column(docs, leaks_col, benchmark, criteria, block_chars)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _add_leaks_column(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    criteria: LeakCriteria,
    block_chars: int,
) -> DataFrame:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    columns = [
        col("item_id").cast("long"),
        col("text").cast("string"),
        answer.cast("string").alias("answer"),
    ]
    items = benchmark.select(*columns).fillna("", ["text", "answer"])
    n_blocks = (
        items.agg(F.sum(length("text") + length("answer") + 1)).first()[0] or 0
    ) // block_chars + 1
    idf_model = fit_idf(docs)
    with_leaks = docs.withColumn(output_col, array().cast(from_arrow_type(_LEAKS_TYPE)))
    for block in range(n_blocks):
        block_items = (
            items.where(pmod(xxhash64(*items.columns), n_blocks) == block)
            .distinct()
            .toArrow()
        )
        block_leaks = _build_leaks_column(
            docs,
            block_items.sort_by([(column, "ascending") for column in items.columns]),
            idf_model,
            criteria,
        )
        # Materialize the results of earlier blocks so that workers hold only one block at a time.
        with_leaks = (staged(with_leaks, "leaks") if block else with_leaks).withColumn(
            output_col, concat(output_col, block_leaks)
        )
    return with_leaks


def _build_leaks_column(
    docs: DataFrame, items: pa.Table, idf_model: IdfModel, criteria: LeakCriteria
) -> Column:
    word_counts = np.diff(tokenize_words(items["text"], idf_model.folding).bounds)
    items = items.filter(word_counts >= max(criteria.min_words, 1))
    if not len(items):
        return array()
    item_words, answer_words = (
        tokenize_words(items[column], idf_model.folding)
        for column in ("text", "answer")
    )
    passages = split_into_passages(item_words, _STRIDE)
    latent_space = fit_latent_space(docs, idf_model, passages)
    searcher = _LeakSearcher(
        items["item_id"].to_pylist(),
        item_words,
        answer_words,
        passages,
        idf_model,
        latent_space,
        criteria,
    )
    get_searcher = broadcast_worker_singleton(docs.sparkSession, lambda: searcher)
    return map_texts("text", lambda texts: get_searcher().leaks(texts), _LEAKS_TYPE)


@dataclass(frozen=True)
class _LeakSearcher:
    """Search index over one block of benchmark items."""

    item_ids: list[int | None]
    items: HashedWords
    answers: HashedWords
    sought: Passages
    weighting: IdfModel
    space: LatentSpace
    standard: LeakCriteria

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts, self.weighting.folding)
        matches_by_text: list[dict[int, LeakMatch]] = [{} for _ in range(len(texts))]
        for text_index, item_index, start, stop in self._stretches(
            split_into_passages(words, _STRIDE)
        ):
            best_match = matches_by_text[text_index].get(item_index)
            if best_match and best_match.coverage == 1:
                continue
            sequences = (
                words.of(text_index)[start:stop],
                self.items.of(item_index),
                self.answers.of(item_index),
            )
            match = check_window(
                *(sequence.tolist() for sequence in sequences), self.standard
            )
            if match and (not best_match or match.coverage > best_match.coverage):
                matches_by_text[text_index][item_index] = match._replace(
                    word=start + match.word
                )
        return pa.array(
            [
                [
                    (self.item_ids[item_index], *match)
                    for item_index, match in matches.items()
                ]
                for matches in matches_by_text
            ],
            _LEAKS_TYPE,
        )

    def _stretches(self, passages: Passages) -> list[tuple[int, int, int, int]]:
        """Return ``(text, item, start, stop)`` word windows around similar passages, sized to fit the whole item."""
        windows: set[tuple[int, int, int, int]] = set()
        item_lengths = np.diff(self.items.bounds) + np.diff(self.answers.bounds)
        for doc_passages, item_passages in self.space.candidates(
            passages.weighted(self.weighting.idf), self.standard.min_cosine
        ):
            item_indices = self.sought.texts[item_passages]
            margins = PASSAGE_WORDS + item_lengths[item_indices] // 2
            # Round the offsets down so that the many passage pairs from one occurrence can share a window.
            item_starts = (
                (passages.offsets[doc_passages] - self.sought.offsets[item_passages])
                // margins
                * margins
            )
            bounds = (
                np.maximum(item_starts - margins, 0),
                item_starts + item_lengths[item_indices] + 2 * margins,
            )
            windows.update(
                zip(
                    *(
                        column.tolist()
                        for column in (
                            passages.texts[doc_passages],
                            item_indices,
                            *bounds,
                        )
                    )
                )
            )
        return sorted(windows)
