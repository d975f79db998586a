"""Tests for hierarchical language identification, which predicts the family and then the language."""

import numpy as np
import pyarrow as pa

from loglantern.llm.language_id import (
    fit_linear_svm,
    compute_ngram_profiles,
    train_language_identifier,
)
from tests.llm.support import documents, random_words, records
from tests.support import assert_same_rows, collect_tuples

# Synthetic languages: alphabets in the same family differ by a single letter.
ALPHABETS = {
    "nb": "abdeklø",
    "sv": "abdeklö",
    "es": "imnoprñ",
    "pt": "imnoprã",
    "it": "imnoprz",
    "xx": "αβγδεζ",
}


def sample(seeds):
    return [
        (seed, " ".join(random_words(seed, 40, alphabet)), lang)
        for seed in seeds
        for lang, alphabet in ALPHABETS.items()
    ]


def test_linear_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    labels = np.where(features[:, 0] + rng.normal(size=200) > 0, 1, -1)
    weights = fit_linear_svm(features, labels, cost=0.5, tolerance=1e-7)
    slack = np.maximum(0, 1 - labels * (features @ weights))
    assert np.abs(weights - (slack * labels) @ features).max() < 1e-4


def test_ngram_profile_ignores_case_punctuation_and_adjacent_rows():
    profiles = compute_ngram_profiles(pa.array(["first", "Ein Wort", "", "EIN-WORT"]))
    assert np.array_equal(
        profiles[[1, 3]],
        compute_ngram_profiles(pa.array(["ein wort"])).repeat(2, axis=0),
    )
    assert not profiles[2].any()


def test_identifies_related_languages_in_held_out_and_edge_case_rows(spark):
    edge_case_rows = [(None, None, "nb"), (1, "123", "zz"), (2, "abd", None)] + sample(
        [0]
    ) * 30
    model = train_language_identifier(
        documents(spark, sample(range(40)) + edge_case_rows), examples_per_class=24
    )
    assert model.families.classes == ["Germanic", "Romance", "xx"]
    assert [
        len(classifier.weights) for classifier in [model.families, *model.languages]
    ] == [3, 1, 3, 0]

    held_out_rows = [
        (doc_id, text, lang)
        for doc_id, (_, text, lang) in enumerate(sample(range(100, 120)))
    ]
    mostly_swedish = " ".join(
        random_words(0, 2000, ALPHABETS["es"])
        + random_words(1, 200_000, ALPHABETS["sv"])
    )
    held_out_rows += [
        held_out_rows[0],
        (None, None, "und"),
        (500, "", "und"),
        (501, "12 — 3!", "und"),
        (502, mostly_swedish, "sv"),
    ]
    predictions = records(
        model.identify(documents(spark, [row[:2] for row in held_out_rows]))
    )
    assert_same_rows(
        [(row["doc_id"], row["lang_pred"]) for row in predictions],
        [(row[0], row[2]) for row in held_out_rows],
    )
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.5 < row["score"] <= 1
        for row in predictions
    )
    assert model.identify(documents(spark, [])).count() == 0


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, [(1, "word", "en")])
    assert collect_tuples(train_language_identifier(docs).identify(docs)) == [
        (1, "Germanic", "en", 1.0)
    ]
    assert collect_tuples(
        train_language_identifier(documents(spark, [])).identify(docs)
    ) == [(1, "und", "und", 0.0)]
