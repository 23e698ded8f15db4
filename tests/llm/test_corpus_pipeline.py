"""Tests for the corpus pipeline. The corpus, email address and benchmark item are synthetic."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablescribe.llm.plans import BYTE_LEVEL_TOKENIZER, read_corpus
from tablescribe.llm.vocabularies import resolve_tokenizer_path
from tablescribe.session import staged
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(999, 36)
CLEAN_TEXTS = [generate_text(seed, 90 + seed) for seed in range(40)]
PII_TEXT = (
    f"{generate_text(50, 300)} Ask mira@example.org now. {generate_text(51, 300)}"
)
INJECTED_TEXTS = [
    PII_TEXT,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} The end.",
    f"{generate_text(52, 90)} {BENCHMARK_ITEM} {generate_text(53, 90)}",
]
LOW_QUALITY_TEXTS = [*("$$$ WIN!! " * count for count in range(20, 40)), "", None]


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(text not in LOW_QUALITY_TEXTS))
        for doc_id, text in enumerate(texts)
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_TEXTS + INJECTED_TEXTS + LOW_QUALITY_TEXTS,
    )
    docs, results = read_corpus(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = staged(stage(spark, docs, corpus_dir), name)
    return results


def test_each_stage_drops_expected_documents_and_preserves_schema(results):
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        for name, docs in results.items()
    }
    assert ids_by_stage["quality"] == list(range(44))
    assert ids_by_stage["near_duplicates"] == [*range(41), 43]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii"]
        == ids_by_stage["bpe"]
        == list(range(41))
    )
    assert {docs.schema.toDDL().lower() for docs in list(results.values())[:-1]} == {
        DOCUMENTS_SCHEMA.replace(", ", ",")
    }


def test_char_counts_and_token_ids_reflect_masked_text(results):
    texts = [*CLEAN_TEXTS, PII_TEXT.replace("mira@example.org", "[EMAIL]")]
    assert collect_sorted_rows(results["pii"], "doc_id", "text", "n_chars") == [
        (i, text, len(text)) for i, text in enumerate(texts)
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)))
    assert [
        tokenizer.decode(ids)
        for _, ids in collect_sorted_rows(results["bpe"], "doc_id", "token_ids")
    ] == texts


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
