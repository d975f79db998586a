"""Tests for term extraction and TF-IDF weights on small corpora."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.features.term_matrix import extract_terms
from loglantern.features.text import (
    TextSettings,
    normalize_text,
    ngram_terms,
    remove_stop_words,
    tokenize,
    with_label,
)
from loglantern.features.vocabulary import (
    count_terms,
    collect_top_terms,
    fit_vocabulary,
    load_vocabulary,
    store_vocabulary,
    tfidf_rows,
)
from loglantern.sources.tables import local_table
from tests.brute_force import text_terms
from tests.support import physical_plan, collect_tuples

STOP_WORDS = ("the", "aa")
UNUSUAL_TEXTS = [
    "größe a_b 1.0.22 x it's",
    "ΟΔΟΣ İstanbul ǅ2 ½Ⅷ",
    "été 物流 🎁🎁 𝐀𝐁",
    "the THE a",
    "",
    "x yy zz",
]


def _make_corpus(spark, texts):
    return local_table(spark, enumerate(texts, 1), "log_id bigint, text string")


@given(
    st.lists(st.text('aaAb1_ÉİΣ ."\\\n\0é物½́ 🎁', max_size=30), min_size=1, max_size=6)
)
def test_batch_term_extraction_matches_per_text_extraction(texts):
    extracted = extract_terms(pa.array(["skipped text", *texts]).slice(1), STOP_WORDS)
    terms = extracted.terms.to_pylist()
    expected = Counter(
        (row, term)
        for row, text in enumerate(texts)
        for term in text_terms(text, STOP_WORDS)
    )
    assert (
        Counter(
            (row, terms[code]) for row, code in zip(extracted.rows, extracted.codes)
        )
        == expected
    )


def test_ngrams_and_term_counts_match_reference_on_non_ascii_text(spark):
    corpus = _make_corpus(spark, UNUSUAL_TEXTS)
    expected = [text_terms(text, STOP_WORDS) for text in UNUSUAL_TEXTS]
    ngrams = ngram_terms(remove_stop_words(tokenize(corpus), STOP_WORDS)).orderBy(
        "log_id"
    )
    assert [row.terms for row in ngrams.collect()] == expected
    term_counts = count_terms(corpus, TextSettings(STOP_WORDS)).select(
        "term", "total_count"
    )
    assert dict(collect_tuples(term_counts)) == Counter(
        term for terms in expected for term in terms
    )


def test_ascii_fast_path_produces_same_terms(spark):
    texts = [
        f"Ab{chr(code)}cd {chr(code) * 2}{suffix}"
        for code in range(128)
        for suffix in ("", " é")
    ]
    ngrams = ngram_terms(
        tokenize(_make_corpus(spark, texts).repartition(2)), "tokens"
    ).orderBy("log_id")
    assert r"\w\w+" in physical_plan(ngrams)
    assert [row.terms for row in ngrams.collect()] == list(map(text_terms, texts))


def test_higher_order_ngrams(spark):
    ngrams = ngram_terms(
        tokenize(_make_corpus(spark, ["aa bb cc dd"])), "tokens", sizes=(3, 5)
    )
    assert ngrams.first().terms == ["aa bb cc", "bb cc dd"]


def test_tfidf_weights_on_small_corpus(spark):
    corpus = _make_corpus(spark, ["Login failed: the login", "login ok", "a"])
    weights = tfidf_rows(corpus, fit_vocabulary(corpus, TextSettings(("the",)), size=3))
    expected = {
        (1, "login"): 0.732359,
        (1, "failed"): 0.481482,
        (1, "failed login"): 0.481482,
        (2, "login"): 1.0,
    }
    assert {
        (key, term): weight for key, term, _, weight in collect_tuples(weights)
    } == pytest.approx(expected, abs=1e-6)


def test_texts_without_terms_produce_no_features(spark):
    corpus = _make_corpus(spark, ["", "a", None])
    assert tfidf_rows(corpus, fit_vocabulary(corpus, TextSettings())).isEmpty()


def test_top_terms_include_rare_terms_when_too_few_are_frequent(spark):
    counts = local_table(
        spark,
        [("aa", 900), ("bb", 800), ("dd", 1), ("cc", 1)],
        "term string, total_count bigint",
    )
    for size, expected in ((2, ["aa", "bb"]), (3, ["aa", "bb", "cc"])):
        assert [
            row.term for row in collect_top_terms(counts, texts=10_000_000, size=size)
        ] == expected


def test_vocabulary_round_trips_with_settings(spark, tmp_path):
    corpus = _make_corpus(spark, UNUSUAL_TEXTS)
    settings = TextSettings(STOP_WORDS, ("severity",))
    store_vocabulary(corpus, settings, str(tmp_path))
    loaded = load_vocabulary(spark, str(tmp_path))
    fitted = fit_vocabulary(corpus, settings)
    assert (loaded.settings, loaded.terms, loaded.idf.tolist()) == (
        settings,
        fitted.terms,
        fitted.idf.tolist(),
    )


def test_normalize_text_is_idempotent(spark):
    corpus = _make_corpus(spark, ['{"A":"it\'s  [x|y=Z]\\n",}'])
    normalized = normalize_text("text")
    row = corpus.select(
        normalized,
        normalize_text(normalized),
        normalize_text("text", strip_apostrophes=True),
    ).first()
    assert tuple(row) == ("a it's x y z \\n", "a it's x y z \\n", "a it s x y z \\n")


def test_missing_label_column_defaults_to_normal(spark):
    assert with_label(_make_corpus(spark, ["x"])).first().label == 0
