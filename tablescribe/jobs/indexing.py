"""An inverted index over event text, for read-heavy archives.

:func:`tablescribe.operators.search.search_ranked` does a full scan on every call. The index returns
the same hits while reading only the partitions that hold the query terms, and Parquet statistics skip
the other terms within those partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    explode,
    lit,
    size,
)

from tablescribe.functions.text import words
from tablescribe.operators.search import (
    SEARCHED_FIELDS,
    CorpusStats,
    rank_by_bm25,
    get_term_columns,
)
from tablescribe.session import staged
from tablescribe.sources.versioned import VersionedTable

# One row per term occurrence. Changing the shard count makes existing indexes unreadable.
_SCHEMA = "term string, doc_id bigint, length bigint, documents bigint, shard int"
_NUM_SHARDS = 64

# Each write adds one row to this shard, holding the count and total length of the events written.
_TOTALS_SHARD = -1


class SearchIndex:
    """An inverted index at ``location``, which need not exist yet. Events are identified by ``doc_id`` alone."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = VersionedTable(
            spark, location, _SCHEMA, partition_by=["shard"], sort_by=["term"]
        )

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the index from these events only. Searches use the old index until the new one is complete."""
        self._table.replace(_build_index_entries(events))

    def add(self, events: DataFrame) -> None:
        """Append events to the index without rewriting existing data."""
        self._table.write(_build_index_entries(events))

    def uses_of(self, terms: Collection[str]) -> DataFrame:
        """Return one row per occurrence of the lowercase ``terms``, with the event's ``doc_id`` and ``length``."""
        entries = self._read(
            {zlib.crc32(term.encode()) % _NUM_SHARDS for term in terms}
        )
        return entries.filter(col("term").isin(*terms)).select(
            "term", "doc_id", "length"
        )

    def search(self, queries: Sequence[str], hits: int = 100) -> DataFrame:
        """Return the top ``hits`` events for each query, ranked by Okapi BM25."""
        terms = get_term_columns(queries)
        term_frequencies = (
            count_if(col("term") == term).alias(name) for term, name in terms.items()
        )
        counts = staged(
            self.uses_of(terms).groupBy("doc_id", "length").agg(*term_frequencies),
            "counts",
        )
        num_docs, total_words = (
            self._read({_TOTALS_SHARD}).agg(F.sum("documents"), F.sum("length")).first()
        )
        return rank_by_bm25(
            counts, queries, CorpusStats(num_docs or 0, total_words or 0), hits
        )

    def _read(self, shards: Collection[int]) -> DataFrame:
        suffixes = tuple(f"/shard={shard}" for shard in shards)
        return self._table.read(
            [folder for folder in self._table.folders() if folder.endswith(suffixes)]
        )


def _build_index_entries(events: DataFrame) -> DataFrame:
    """Build one row per term occurrence, plus a totals row.

    Occurrences are not aggregated, so the only shuffle is in the table write, which splits shards skewed by
    common terms.
    """
    tokenized = events.select(
        "doc_id", words(concat_ws(" ", *SEARCHED_FIELDS)).alias("words")
    )
    tokenized = staged(tokenized.withColumn("length", size("words")), "words")
    postings = tokenized.select(explode("words").alias("term"), "doc_id", "length")
    postings = postings.withColumn(
        "shard", crc32(col("term").cast("binary")) % _NUM_SHARDS
    )
    totals = tokenized.agg(
        count("*").alias("documents"),
        F.sum("length").alias("length"),
        lit(_TOTALS_SHARD).alias("shard"),
    )
    return postings.unionByName(totals, allowMissingColumns=True)
