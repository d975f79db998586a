"""Tests that the HMM recursions match brute-force sums over all state paths and that token counts are exact."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from loglantern.llm.hidden_markov import Chain
from loglantern.llm.language_model import train_language_model
from loglantern.llm.words import lengths_to_offsets, spaced_words
from tests.llm.support import documents, random_words, tokenize
from tests.support import assert_same_rows, collect_tuples

SEQUENCES = [[0, 1], [2], [3, 3, 0, 2, 1], [1, 0, 2], [2, 2]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)
RNG = np.random.default_rng(0)
CHAIN = Chain(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3)
)


def path_probabilities(sequence):
    return {
        path: CHAIN.start[path[0]]
        * math.prod(CHAIN.transitions[transition] for transition in pairwise(path))
        * math.prod(CHAIN.emissions[emission] for emission in zip(path, sequence))
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(path_probabilities(sequence).values())) for sequence in SEQUENCES
    ]
    assert CHAIN.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior():
    start, transitions, emissions = (np.zeros(table.shape) for table in CHAIN)
    for sequence in SEQUENCES:
        probabilities = path_probabilities(sequence)
        for path, probability in probabilities.items():
            posterior = probability / sum(probabilities.values())
            start[path[0]] += posterior
            for table, indices in (
                (transitions, pairwise(path)),
                (emissions, zip(path, sequence)),
            ):
                for index in indices:
                    table[index] += posterior
    assert CHAIN.expected_counts(*PACKED_SEQUENCES) == pytest.approx(
        [*start, *transitions.ravel(), *emissions.ravel()]
    )


def test_counts_and_scores_are_exact_with_small_head_vocabulary(spark, either_size):
    train_texts = [
        " ".join(random_words(seed, 60, "abc")) + " The the" for seed in range(30)
    ] + [None, "", "É é x"] * 2
    model = train_language_model(
        documents(spark, train_texts), states=3, passes=1, stretch=16, head_size=20
    )
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    assert (model.tokens, model.distinct_tokens) == (
        counts.total(),
        len(counts),
    ) and len(model.head.words) <= 20

    def compute_expected_row(doc_id, text):
        tokens = [*tokenize(text), None]
        log_counts = math.fsum(math.log10(counts[token] + 0.1) for token in tokens)
        words = spaced_words(pa.array([text or ""]))
        symbols, offsets = model.head.sequences(
            words, model.head.ranks(words.strings())
        )
        score = model.chain.log10_likelihoods(symbols, offsets)[0]
        score += log_counts - np.log10(model.symbol_mass[symbols]).sum()
        unigram_score = log_counts - len(tokens) * math.log10(
            counts.total() + 0.1 * (len(counts) + 1)
        )
        return (
            doc_id,
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            unigram_score,
            float(score),
        )

    rows = [
        (1, train_texts[0]),
        (1, train_texts[0]),
        (1, "unknown THE é"),
        (None, None),
        (2, ""),
        (3, train_texts[1] * 300),
    ]
    assert_same_rows(
        collect_tuples(model.score(documents(spark, rows)).drop("perplexity")),
        [compute_expected_row(*row) for row in rows],
    )
    assert model.symbol_mass.sum() == pytest.approx(
        counts.total() + 0.1 * (len(counts) + 2048)
    )
    assert model.score(documents(spark, [])).count() == 0


def test_hidden_states_learn_word_cooccurrence(spark):
    train_texts = [
        " ".join(random_words(seed, 80, "ab" if seed % 2 else "xy"))
        for seed in range(200)
    ]
    model = train_language_model(documents(spark, train_texts), states=4)
    ab_words = random_words("first", 50, "ab")
    xy_words = random_words("second", 50, "xy")
    texts = [
        " ".join(ab_words + xy_words),
        " ".join(word for pair in zip(ab_words, xy_words) for word in pair),
    ]
    grouped, interleaved = (
        model.score(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert grouped.unigram_score == pytest.approx(interleaved.unigram_score)
    assert grouped.score > grouped.unigram_score + 20 > interleaved.score + 40


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    (row,) = (
        train_language_model(documents(spark, []), passes=1)
        .score(documents(spark, ["a b"]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -20 < row.score < 0
