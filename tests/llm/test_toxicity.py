"""Tests that maximal-scoring segments match brute force and that toxic passages are detected in unseen texts."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    train_toxicity_model,
)
from loglantern.sources.tables import local_table
from tests.llm.support import collect_by_id, documents, random_words, records

# Synthetic insults: two whole words and one stem with several suffixes.
INSULTS = [
    "zork",
    "Wuzzle",
    *[f"grxü{suffix}" for suffix in "a en os ix um et ol ur".split()],
]
NON_TOXIC_WORDS = random_words("vocabulary", 300) + ["zorkmid", "zor"]


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on the scores to its left and right."""
    prefix_sums = [0, *accumulate(scores)]
    candidates = [
        (prefix_sums[end] - prefix_sums[start], start - end, start, end)
        for end in range(len(prefix_sums))
        for start in range(end)
    ]
    score, _, start, end = max(candidates, default=(0,) * 4)
    if score <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, score)
    return [
        *brute_force_segments(scores[:start], offset),
        best_segment,
        *brute_force_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, 1, 2, 5]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        [indexed_score for indexed_score in enumerate(scores) if indexed_score[1] > 0],
        1,
    ) == brute_force_segments(scores)


def text(seed, n_clean_words, n_insults):
    rng = random.Random(seed)
    words = rng.choices(NON_TOXIC_WORDS, k=n_clean_words) + rng.choices(
        INSULTS, [4, 4] + [1] * 8, k=n_insults
    )
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return local_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [text(seed, 150, 4 * (seed % 6 == 0)) for seed in range(360)] + [None, ""]
    duplicates = [(1000 + i, f"bystander {texts[0]}") for i in range(100)]
    label_rows = [(seed, int(seed % 6 == 0)) for seed in range(360)] + [
        (row[0], 1) for row in duplicates
    ]
    label_rows += [(0, 0), (1, None), (None, 1), (360, 0), (361, 0), (9999, 1)]
    return train_toxicity_model(
        documents(spark, texts + duplicates), labels(spark, label_rows)
    )


def test_classifies_unseen_texts(spark, model):
    rows_by_id = collect_by_id(
        model.score(
            documents(
                spark, [text(f"new {n}", 20 + 10 * n, 3 * (n % 2)) for n in range(60)]
            )
        )
    )
    assert [rows_by_id[n]["score"] >= 0.7 for n in range(60)] == [
        n % 2 == 1 for n in range(60)
    ]


def test_flags_unseen_inflections_but_not_lookalikes_or_words_from_duplicates(
    spark, model
):
    rows_by_id = collect_by_id(
        model.score(
            documents(
                spark, ["GRXÜLING, grxüwort!", "zorkmid zor zorkmid", "bystander " * 3]
            )
        )
    )
    assert [rows_by_id[n]["score"] >= 0.7 for n in range(3)] == [True, False, False]


def test_locates_all_toxic_passages_in_long_text(spark, model):
    long_text = f"é😀 {text(1, 50_000, 0)} zork «Wuzzle» zork. {text(2, 50_000, 0)} grxüa zork zork"
    (row,) = records(model.score(documents(spark, [long_text])))
    passages = [
        long_text[passage["start"] : passage["end"]] for passage in row["passages"]
    ]
    assert passages == ["zork «Wuzzle» zork", "grxüa zork zork"]
    assert row["score"] >= 0.7 and all(
        passage["e_value"] < 0.01 for passage in row["passages"]
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    toxic_text = "zork zork zork"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, toxic_text),
            (3, "fine"),
            (3, "fine"),
            (3, toxic_text),
        ],
    )
    assert sorted(round(row["score"]) for row in records(model.score(docs))) == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns and sorted(
        row["doc_id"] for row in records(clean_docs)
    ) == [1, 2, 3, 3]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("verdicts", [[], [(0, 0), (1, 0)], [(0, 1), (1, 0)]])
def test_drops_no_rows_when_labels_are_insufficient(spark, verdicts):
    docs = documents(spark, ["some words", "other words"])
    assert (
        drop_toxic(docs, train_toxicity_model(docs, labels(spark, verdicts))).count()
        == 2
    )
