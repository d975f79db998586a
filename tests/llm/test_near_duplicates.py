"""Tests that HyperMinHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loglantern.llm import hyperminhash
from loglantern.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, connected_components, random_words, tokenize
from tests.support import assert_same_rows, collect_tuples


def shingles(text):
    words = tokenize(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force(texts, threshold_pct):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups = connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in groups.items()
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def build_sketches(*word_lists):
    shingle_sets = hyperminhash.build_shingle_sets(
        pa.array([" ".join(words) for words in word_lists]), 1
    )
    return hyperminhash.compute_sketches(shingle_sets), shingle_sets.sizes()


@pytest.mark.parametrize(
    ("size", "shared"), [(30, 20), (1000, 900), (50_000, 25_000), (50_000, 0)]
)
def test_jaccard_estimate_is_close_to_exact_similarity(size, shared):
    words = [f"w{i}" for i in range(2 * size)]
    registers, sizes = build_sketches(
        words[:size], words[size - shared : 2 * size - shared]
    )
    estimate, _ = hyperminhash.estimate_jaccard(
        registers[:1], registers[1:], sizes[:1], sizes[1:]
    )
    assert estimate[0] == pytest.approx(shared / (2 * size - shared), abs=0.09)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers, sizes = build_sketches(
        *[[f"{doc_id}-{i}" for i in range(2000)] for doc_id in range(200)]
    )
    mean_collisions = np.mean(
        [
            ((left == right) & (left != 0)).sum()
            for left, right in combinations(registers, 2)
        ]
    )
    assert hyperminhash.expected_collisions(sizes[:1], sizes[:1])[0] == pytest.approx(
        mean_collisions, rel=0.15
    )


def test_band_keys_of_short_texts_do_not_collide_on_empty_registers():
    registers, _ = build_sketches(*[[f"w{i}"] for i in range(100)])
    band_keys = hyperminhash.compute_band_keys(
        registers, hyperminhash.registers_per_band(0.85, 1e-4)
    )
    assert len(np.unique(band_keys)) == band_keys.size == 100 * 32


@pytest.mark.parametrize(
    ("percent", "crowd", "either_size"),
    [(85, 8, "broadcast"), (80, 2, "salted")],
    indirect=["either_size"],
)
def test_matches_brute_force_with_oversized_buckets(
    spark, either_size, monkeypatch, percent, crowd
):
    monkeypatch.setattr("loglantern.llm.near_duplicates._TEXTS_PER_BLOCK", 16)
    rng = random.Random(percent)
    texts = [
        apply_random_edits(random_words(seed, 160), rng.randint(0, 4), rng)
        for seed in range(15)
        for _ in range(4)
    ]
    texts += [
        apply_random_edits(random_words("template", 140), rng.randint(1, 3), rng)
        for _ in range(90)
    ]
    texts += [
        " ".join(
            random_words("quote", 80) + random_words(f"own{i // 2}", 18) + [str(i)]
        )
        for i in range(50)
    ]
    texts += [
        " ".join(random_words("chain", 400)[start : start + 100])
        for start in range(0, 200, 5)
    ]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        documents(spark, texts), percent / 100, crowd=crowd
    )
    assert sorted(collect_tuples(result)) == brute_force(texts, percent)


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    first_words = random_words(1, 24)
    second_words = random_words(2, 24)
    long_doc_words = random_words(3, 100_000)
    word_lists = [
        first_words,
        first_words[:21],
        second_words,
        second_words[:20],
        long_doc_words,
        long_doc_words[:99_000],
        long_doc_words[:60_000] + random_words(4, 40_000),
    ]
    result = find_near_duplicate_groups(
        documents(spark, [" ".join(words) for words in word_lists]), 0.85
    )
    assert [row[2] for row in sorted(collect_tuples(result))] == [0, 0, 2, 3, 4, 4, 6]


EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, " \n"),
    (4, "Two words"),
    (5, "two\tWORDS"),
    (4, "Two words"),
]
EDGE_CASE_ROWS += [
    (None, "two words"),
    (6, "É"),
    (7, "é"),
    (8, "short"),
    (8, "the longer text"),
    (9, "the longer text"),
]


def test_handles_edge_case_rows(spark):
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    expected += [(None, 1, None, True), (6, 1, 6, True), (7, 1, 7, True)]
    expected += [(8, 1, 8, True), (8, 1, 8, True), (9, 1, 8, False)]
    assert_same_rows(
        collect_tuples(find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS))),
        expected,
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = [
        *EDGE_CASE_ROWS[:4],
        (None, "two words"),
        (6, "É"),
        (7, "é"),
        (8, "the longer text"),
    ]
    assert_same_rows(
        collect_tuples(deduplicated_docs.select("doc_id", "text")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
