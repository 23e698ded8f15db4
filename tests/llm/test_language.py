from __future__ import annotations

import re
from collections import Counter

import pytest

from tablescribe.llm.language import LanguageProfiles, identify_language, learn_profiles
from tablescribe.llm.plans import document_languages, read_corpus
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows, table

SYLLABLES = {
    "xx": "ka ta mi ro nu".split(),
    "yy": "ßch ür öl enz äb".split(),
    "zz": "да ми ко ше лу".split(),
}
LABELLED_TEXTS = [
    (lang, generate_text(seed, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in (1, 2, 2)
]


def get_top_ngrams(text, depth):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return tuple(
        sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:depth]
    )


def nearest(text, profiles, depth):
    text_ngrams = get_top_ngrams(text, depth)

    def out_of_place_distance(ngrams):
        return sum(
            abs(ngrams.index(ngram) - rank) if ngram in ngrams else profiles.depth
            for rank, ngram in enumerate(text_ngrams)
        )

    min_distance, lang = min(
        (out_of_place_distance(ngrams), lang) for lang, ngrams in profiles.grams.items()
    )
    return lang, pytest.approx(1 - min_distance / (profiles.depth * len(text_ngrams)))


@pytest.fixture(scope="module")
def profiles(spark):
    edge_case_rows = [
        (None, "qqq " * 99),
        ("xx", None),
        ("no-letters", "123"),
        ("yy", ""),
    ]
    return learn_profiles(
        table(
            spark, "lang string, text string", LABELLED_TEXTS + edge_case_rows
        ).repartition(3),
        depth=60,
    )


def test_profiles_contain_most_frequent_ngrams_per_language(profiles):
    text_by_lang = {
        lang: " ".join(text for label, text in LABELLED_TEXTS if label == lang)
        for lang in SYLLABLES
    }
    assert profiles.grams == {
        lang: get_top_ngrams(text, 60) for lang, text in text_by_lang.items()
    }


def test_predictions_use_out_of_place_distance_over_full_text(spark, profiles):
    mixed_language_text = generate_text(5, 500, SYLLABLES["xx"]) + generate_text(
        6, 40_000, SYLLABLES["zz"]
    )
    texts = [
        *(generate_text(9, 30, syllables) for syllables in SYLLABLES.values()),
        mixed_language_text,
        "ÜR",
        "語",
    ]
    predictions = collect_sorted_rows(
        identify_language(documents(spark, texts), profiles, 40),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predictions] == [
        nearest(text, profiles, 40) for text in texts
    ]
    assert [row[1] for row in predictions] == ["xx", "yy", "zz", "zz", "yy", "xx"]


def test_rows_without_letters_are_kept_as_undetermined(spark, profiles):
    rows = [(None, None, "old"), (1, "", None), (1, "", None), (2, "12 - 3 ́", "old")]
    predictions_df = identify_language(
        table(spark, "doc_id bigint, text string, score string", rows), profiles
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)] * 4
    )


def test_empty_input_returns_no_profiles_and_no_rows(spark):
    empty_profiles = learn_profiles(table(spark, "lang string, text string", []))
    assert empty_profiles == LanguageProfiles({}, 1000)
    assert collect_sorted_rows(
        identify_language(documents(spark, ["kata"]), empty_profiles), "lang_pred"
    ) == [("und",)]
    assert identify_language(documents(spark, []), empty_profiles).isEmpty()


def test_language_accuracy_on_held_out_documents(spark, sample_archive):
    joined_df = document_languages(spark, sample_archive).join(
        read_corpus(spark, sample_archive), "doc_id"
    )
    pairs = collect_sorted_rows(joined_df.filter("held_out"), "lang", "lang_pred")
    assert (
        sum(label == predicted for label, predicted in pairs) > 0.98 * len(pairs) > 200
    )
