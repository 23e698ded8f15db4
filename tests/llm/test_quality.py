from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablescribe.llm.plans import document_quality, read_corpus
from tablescribe.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tablescribe.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from tablescribe.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import evaluate, get_physical_plan, collect_sorted_rows, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    actual, *empty_text_stats = evaluate(
        spark, text_statistics(spark, "x"), ["Go go go!\n\n#1 ok\n#1 ok", "", None]
    )
    expected = {
        "chars": 22,
        "words": 7,
        "lines": 3,
        "upper_share": 1 / 22,
        "symbol_share": 2 / 22,
        "distinct_word_share": 5 / 7,
        "top_word_share": 2 / 7,
        "non_letter_word_share": 2 / 7,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert empty_text_stats == [dict.fromkeys(STATISTICS, 0.0)] * 2


def test_sparse_ensemble_learns_interaction_and_spark_scores_match_reference(spark):
    features = dict(zip("abc", np.random.default_rng(1).random((3, 1500))))
    labels = ((features["a"] > 0.3) & (features["b"] <= 0.6)).astype(int)
    ensemble = fit_rule_ensemble(
        {name: values[:1000] for name, values in features.items()},
        labels[:1000],
        penalty=0.05,
    )
    test_rows = [dict(zip(features, row)) for row in zip(*features.values())][1000:]
    scores = evaluate(
        spark,
        ensemble.probability(col("x")),
        test_rows,
        "struct<a double, b double, c double>",
    )

    def compute_reference_score(row):
        matched_weights = (
            weight
            for rule, weight in ensemble.weights.items()
            if all(c.holds(row[c.statistic]) for c in rule)
        )
        return 1 / (1 + math.exp(-ensemble.intercept - sum(matched_weights)))

    assert scores == pytest.approx([compute_reference_score(row) for row in test_rows])
    assert np.mean((np.array(scores) >= 0.5) == labels[1000:]) > 0.98
    assert len(ensemble.weights) < 20


def test_detects_low_quality_text_from_bounded_sample_with_noisy_labels(spark):
    texts = [
        generate_text(seed, 30 + seed) if seed % 3 else "BUY!! " * (20 + seed)
        for seed in range(150)
    ]
    noisy_labels = [(None, 1), (1, None), (2, 7), (3, 1), (999, 0)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(seed, int(seed % 3 > 0)) for seed in range(120)] * 2 + noisy_labels,
    )
    docs = documents(spark, [*texts, generate_text(0, 200_000)])
    ensemble = fit_quality_model(docs.union(docs), labels, sample_rows=80)
    assert ensemble == fit_quality_model(docs.repartition(3), labels, sample_rows=80)
    assert collect_by_doc_id(score_quality(docs, ensemble), "predicted") == [
        *(int(seed % 3 > 0) for seed in range(150)),
        1,
    ]


def test_scoring_and_filtering_agree_on_edge_case_rows(spark):
    ensemble = RuleEnsemble(-2.0, {(Condition("words", True, 1),): 2.0})
    rows = [(None, "a b", "x"), (None, "a b", "x"), (1, None, None), (2, "", "y")]
    docs = table(spark, "doc_id bigint, text string, score string", rows)
    assert [
        row[1]
        for row in collect_sorted_rows(
            score_quality(docs, ensemble, 0.5), "doc_id", "predicted"
        )
    ] == [1, 1, 0, 0]
    assert collect_sorted_rows(drop_low_quality(docs, ensemble, 0.5)) == rows[:2]
    assert (
        get_physical_plan(drop_low_quality(docs, ensemble)).count(") ArrowEvalPython")
        == 1
    )
    assert score_quality(docs.limit(0), ensemble).isEmpty()


def test_fitting_without_labels_returns_empty_ensemble(spark):
    assert fit_quality_model(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    ) == RuleEnsemble(0.0, {})


def test_quality_accuracy_on_held_out_documents(spark, sample_archive):
    joined_df = document_quality(spark, sample_archive).join(
        read_corpus(spark, sample_archive, "labels"), "doc_id"
    )
    pairs = collect_sorted_rows(joined_df.filter("held_out"), "quality", "predicted")
    assert (
        sum(label == predicted for label, predicted in pairs) >= 0.97 * len(pairs) > 50
    )
