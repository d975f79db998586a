"""Tests for the built-in corpus queries on sample data: held-out accuracy and parity with reference implementations."""

import hashlib
import zlib
from statistics import fmean

import pytest

from loglantern.llm import queries
from tests.llm import (
    test_line_dedup,
    test_near_duplicates,
    test_personal_data,
    test_secret_scan,
)
from tests.llm.support import collect_by_id, records
from tests.support import read_table_rows, collect_tuples


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_held_out_rows(rows_by_id, n_folds, held_out_fold):
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold)
        for doc_id, row in rows_by_id.items()
    )
    return {doc_id: row for doc_id, row in rows_by_id.items() if row["held_out"]}


def test_language_id_accuracy_on_held_out_texts(spark, corpus_dir):
    predictions = get_held_out_rows(
        collect_by_id(queries.language_id(spark, corpus_dir)), 4, 2
    )
    docs = [
        doc
        for doc in read_table_rows(corpus_dir, "documents")
        if doc["doc_id"] in predictions
    ]
    assert (
        fmean(predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in docs)
        > 0.97
    )


def test_toxicity_false_positive_rate_and_recall_on_held_out_texts(spark, corpus_dir):
    predictions = get_held_out_rows(
        collect_by_id(queries.toxicity_scores(spark, corpus_dir)), 3, 1
    )
    labels = [
        label
        for label in read_table_rows(corpus_dir, "labels")
        if label["doc_id"] in predictions
    ]
    positive_rates = [
        fmean(
            predictions[row["doc_id"]]["predicted"]
            for row in labels
            if row["toxic"] == toxic
        )
        for toxic in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    held_out_rows = get_held_out_rows(
        collect_by_id(queries.language_model_scores(spark, corpus_dir)), 10, 0
    ).values()
    assert sum(row["score"] - row["base_score"] for row in held_out_rows) > 0.2 * sum(
        row["n_tokens"] for row in held_out_rows
    )


def test_contamination_flags_all_verbatim_matches_with_high_precision(
    spark, corpus_dir
):
    items = [item["text"] for item in read_table_rows(corpus_dir, "benchmark")]
    docs = read_table_rows(corpus_dir, "documents")
    result_rows = records(queries.benchmark_contamination(spark, corpus_dir))
    verbatim_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {row["doc_id"] for row in result_rows if row["contaminated"]}
    assert verbatim_match_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(
        verbatim_match_ids
    )


def test_line_dedup_digests_match_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, *counts, sha256(text))
        for doc_id, text, *counts, _ in test_line_dedup.brute_force(rows, 10)
    ]
    assert sorted(collect_tuples(queries.line_dedup(spark, sample_dir))) == sorted(
        expected
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert sorted(
        collect_tuples(queries.minhash_dedup(spark, sample_dir))
    ) == test_near_duplicates.brute_force(texts, 85)


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.personal_data_spans, test_personal_data),
        (queries.secret_spans, test_secret_scan),
    ],
)
def test_span_digests_match_reference_regexes(spark, corpus_dir, query, plain):
    rows_by_id = collect_by_id(query(spark, corpus_dir))
    for doc in read_table_rows(corpus_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in plain.format_spans(doc["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in plain.FORMATS
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [(queries.source_mix, "documents"), (queries.embedding_dedup, "embeddings")],
)
def test_returns_one_row_per_input_row(spark, sample_dir, query, table):
    assert sorted(row[0] for row in collect_tuples(query(spark, sample_dir))) == list(
        range(len(read_table_rows(sample_dir, table)))
    )
