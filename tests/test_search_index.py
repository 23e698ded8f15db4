"""Tests comparing the search index with a full-scan search. The utterances are synthetic."""

from __future__ import annotations

import re

import pytest

from tablescribe.jobs.indexing import SearchIndex
from tablescribe.operators.search import search_ranked
from tablescribe.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

SEARCH_QUERIES = ["drago", "FURTIVITÀ l'ombra", "120 nessuno", "assente"]


@pytest.fixture
def index(spark, tmp_path):
    return SearchIndex(spark, f"{tmp_path}/index")


@pytest.fixture
def events(spark):
    texts = [
        "il Drago, il drago!",
        None,
        "",
        "🎲",
        "furtività 20",
        "l'ombra del drago",
        "eco " * 5000 + "drago 120",
    ]
    rows = [
        {"doc_id": n, "raw_text": text, "dm_hint": texts[n % 3]}
        for n, text in enumerate(texts * 2)
    ]
    return table(spark, TABLE_SCHEMAS["stored_events"], rows)


def test_incremental_index_matches_full_scan_ranking(index, events):
    index.rebuild(events.filter("doc_id < 5"))
    index.add(events.filter("doc_id >= 5"))
    assert_same_table(
        index.search(SEARCH_QUERIES, hits=6),
        search_ranked(events, SEARCH_QUERIES, hits=6).toArrow(),
    )


def test_missing_index_returns_no_hits_and_rebuild_drops_old_documents(index, events):
    assert collect_sorted_rows(index.search(SEARCH_QUERIES)) == []
    index.rebuild(events)
    index.rebuild(events.filter("doc_id = 5"))
    assert collect_sorted_rows(index.search(["drago"]), "doc_id") == [(5,)]


def test_term_lookup_reads_one_shard_with_filter_pushdown(index, events):
    index.rebuild(events)
    postings = index.uses_of(["furtività"])
    assert collect_sorted_rows(postings, "doc_id") == [(4,), (11,)]
    assert len(postings.inputFiles()) == 1
    assert re.search(r"PushedFilters: .*EqualTo\(term,", get_physical_plan(postings))
