"""Tests for the local models, evaluated on held-out rows."""

from __future__ import annotations

from collections import Counter
from itertools import product
from statistics import fmean

import pytest

from tablescribe.learning import predictors
from tablescribe.learning.themes import cluster_hint_themes
from tablescribe.plans import learning
from tablescribe.schemas import TABLE_SCHEMAS
from tablescribe.vocabulary import FALLBACK_HINT, RISK_LEVELS, ROLL_TYPES
from tests.samples import make_timestamp, generate_edge_case_tables, write_archive
from tests.support import collect_sorted_rows, table


def _mean_recall(pairs):
    labels = {label for label, _ in pairs} - {None}
    return fmean(
        fmean(predicted == label for label, predicted in pairs if label == target)
        for target in labels
    )


def test_relevance_classifier_meets_recall_threshold(spark, sample_archive):
    rows = collect_sorted_rows(
        learning.learn_relevance(spark, sample_archive), "label", "predicted", "score"
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, predicted, score in rows
    )
    assert _mean_recall([row[:2] for row in rows]) >= 0.85


def test_roll_type_classifier_recognises_all_types(spark, sample_archive):
    pairs = collect_sorted_rows(
        learning.learn_roll_type(spark, sample_archive), "label", "predicted_type"
    )
    assert {predicted for _, predicted in pairs} == set(ROLL_TYPES)
    assert _mean_recall(pairs) >= 0.75


def test_party_risk_classifier_beats_majority_class_baseline(spark, sample_archive):
    rows = collect_sorted_rows(
        learning.learn_party_risk(spark, sample_archive),
        "label",
        "predicted_risk",
        "confidence",
    )
    assert all(
        predicted in RISK_LEVELS and 0 <= confidence <= 1
        for _, predicted, confidence in rows
    )
    label_counts = Counter(label for label, *_ in rows if label)
    assert (
        sum(label == predicted for label, predicted, _ in rows)
        - max(label_counts.values())
        >= 0.15 * label_counts.total()
    )


@pytest.mark.parametrize("plan", [learning.learn_party_risk, learning.learn_roll_type])
def test_labels_and_hints_after_cutoff_do_not_leak_into_predictions(
    spark, odd_archive, tmp_path, plan
):
    cutoff = make_timestamp(4500)
    overrides = {"party_risk": "low", "roll_type": "skill", "dm_hint": "Altro."}
    events = [
        event | overrides if event["ts"] >= cutoff else event
        for event in generate_edge_case_tables()["stored_events"]
    ]
    archives = (odd_archive, write_archive(spark, tmp_path, {"stored_events": events}))
    before, after = (
        collect_sorted_rows(plan(spark, archive, cutoff).drop("label", "confidence"))
        for archive in archives
    )
    assert before == after
    assert all(predicted for _, predicted in before)


def test_party_risk_context_uses_only_earlier_text_in_same_session(spark, tmp_path):
    training_rows = [
        {"raw_text": text, "party_risk": risk}
        for text, risk in zip(["calma", "allerta", "agguato"], RISK_LEVELS)
    ]
    predictors.train_party_risk(
        table(spark, TABLE_SCHEMAS["stored_events"], training_rows * 5), str(tmp_path)
    )
    session_lags = {"after": 1, "same moment": 0, "before": -1, None: 1}
    test_rows = [
        (name, make_timestamp(seconds), text)
        for name, lag in session_lags.items()
        for seconds, text in ((0, "agguato"), (lag, None))
    ]
    events = table(spark, "session_id string, ts timestamp, raw_text string", test_rows)
    predictions = predictors.predict_party_risk(events, str(tmp_path))
    high_risk_counts = Counter(
        session
        for session, risk in collect_sorted_rows(
            predictions, "session_id", "predicted_risk"
        )
        if risk == "high"
    )
    assert high_risk_counts == {"after": 2, "same moment": 1, "before": 1, None: 1}


def test_hints_differing_only_in_names_and_numbers_share_theme(spark):
    hints = [
        ("x", "Mira", "Chiedi a Mira una prova di furtività con 12."),
        ("x", "Tobo", "Chiedi a Tobo una prova di furtività con 15."),
        ("x", "Tobo", "Chiedi a Tobo una prova di furtività con 15."),
        ("x", None, "Apri una via di fuga."),
        (None, "", "Apri una via di fuga."),
        *(("x", "Mira", hint) for hint in (FALLBACK_HINT, " ", None)),
    ]
    themes = cluster_hint_themes(
        table(spark, "campaign string, character string, dm_hint string", hints)
    )
    assert collect_sorted_rows(
        themes, "campaign", "theme", "hints", "share", "commonest_hint"
    ) == [
        (None, "apri via fuga", 1, 1.0, "Apri una via di fuga."),
        ("x", "apri via fuga", 1, 0.25, "Apri una via di fuga."),
        (
            "x",
            "chiedi prova furtività",
            3,
            0.75,
            "Chiedi a Tobo una prova di furtività con 15.",
        ),
    ]


def test_hints_cluster_by_main_action_not_shared_phrases(spark):
    actions = [
        "Offri un riparo",
        "Annuncia la trappola",
        "Premia l'idea",
        "Apri un varco",
    ]
    locations = ["sul ponte crollato", "nella miniera", "accanto al pozzo", "🎲", ""]
    suffixes = [
        ".",
        ", così la scelta pesa di più.",
        " e ricorda chi ha ancora velo di sale.",
        ", poi passa il turno.",
    ]
    hints = [
        (None, None, "{} {}{}".format(*parts))
        for parts in product(actions, locations, suffixes)
    ]
    themes = cluster_hint_themes(
        table(
            spark,
            "campaign string, character string, dm_hint string",
            [*hints, (None, "", "20")],
        )
    )
    expected_themes = [
        (name, 20)
        for name in ("annuncia trappola", "apri varco", "offri riparo", "premia idea")
    ]
    assert collect_sorted_rows(themes, "theme", "hints") == [("", 1), *expected_themes]


def test_small_campaign_keeps_theme_despite_large_vocabulary(spark):
    synthetic_words = [
        "".join(syllables)
        for syllables in product("ba ce di fo gu la me ni ro".split(), repeat=4)
    ][:5000]
    hints = [
        ("large", None, " ".join(synthetic_words[start : start + 5]))
        for start in range(0, 5000, 5)
    ] * 5
    hints += [("small", None, "Apri una via di fuga")] * 4
    themes = cluster_hint_themes(
        table(spark, "campaign string, character string, dm_hint string", hints)
    )
    assert themes.filter("theme_no = 0").isEmpty()
    assert collect_sorted_rows(
        themes.filter("campaign = 'small'"), "theme", "hints"
    ) == [("apri via fuga", 4)]
