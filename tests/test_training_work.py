"""Tests for per-record processing cost during training. All requests and texts are synthetic."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglantern.classifier.evaluation import ranking_quality
from loglantern.classifier.model import build_linear_model
from loglantern.classifier.monitoring import compare_models
from loglantern.classifier.scoring import score_logs
from loglantern.classifier.training import fit_logs, train_with_hold_out
from loglantern.classifier.validation import tune_regularisation
from loglantern.features import term_matrix
from loglantern.features.text import TextSettings
from loglantern.features.tokenized import tokenized
from loglantern.features.vocabulary import Vocabulary, count_terms, fit_vocabulary
from loglantern.sources.tables import local_table
from tests.brute_force import text_terms

NUM_RECORDS = 60
SETTINGS = TextSettings(("the",))


@pytest.fixture
def logs(spark):
    rows = [
        (n, f"/the/page{n % 3}/item{n}", f"pattern {n % 3}", n % 2)
        for n in range(NUM_RECORDS)
    ]
    return local_table(
        spark,
        rows,
        "log_id bigint, endpoint string, suspicious_pattern string, label int",
    ).coalesce(1)


@pytest.fixture
def texts_written(spark, monkeypatch):
    """Return an accumulator that is incremented each time a record is serialized to JSON."""
    serialization_count = spark.sparkContext.accumulator(0)
    to_json = F.to_json

    @F.arrow_udf("string")
    def count_serializations(texts: pa.Array) -> pa.Array:
        serialization_count.add(len(texts))
        return texts

    monkeypatch.setattr(
        F, "to_json", lambda *args: count_serializations(to_json(*args))
    )
    return serialization_count


def test_fit_and_refit_each_serialize_records_once(logs, texts_written):
    model = fit_logs(logs, SETTINGS)
    assert texts_written.value == NUM_RECORDS
    assert fit_logs(logs, SETTINGS, start=model).weights == pytest.approx(
        model.weights, abs=0.01
    )
    assert texts_written.value == 2 * NUM_RECORDS


def test_tokenized_aligns_partition_count_with_default_parallelism(spark, monkeypatch):
    monkeypatch.setattr("loglantern.features.tokenized._LEAST_TASK_BYTES", 1)
    cores = spark.sparkContext.defaultParallelism
    corpus = spark.range(NUM_RECORDS, numPartitions=cores + 1).selectExpr(
        "'aa the bb' as text", "0 as label"
    )
    with tokenized(corpus, SETTINGS.stop_words) as tokens:
        assert tokens.rdd.getNumPartitions() == cores
        term_counts = count_terms(tokens, SETTINGS).collect()
    assert sorted(term_counts) == [
        (term, NUM_RECORDS, NUM_RECORDS) for term in ("aa", "aa bb", "bb")
    ]


def test_regularisation_tuning_serializes_records_once_across_folds_and_strengths(
    logs, texts_written
):
    assert [row.records for row in tune_regularisation(logs, SETTINGS).collect()] == [
        NUM_RECORDS
    ] * 4
    assert texts_written.value == NUM_RECORDS


@pytest.mark.parametrize("counts_per_merge", [1, 30, 1_000])
def test_term_counts_are_exact_for_any_batch_merge_threshold(
    spark, monkeypatch, counts_per_merge
):
    monkeypatch.setattr(
        "loglantern.features.vocabulary._COUNTS_PER_MERGE", counts_per_merge
    )
    corpus = spark.range(25_000, numPartitions=1).withColumn(
        "text", F.expr("concat('aa the aa aa b', id % 7)")
    )
    term_freqs, doc_freqs = Counter(), Counter()
    for n in range(25_000):
        terms = [
            (n % 2, term)
            for term in text_terms(f"aa the aa aa b{n % 7}", SETTINGS.stop_words)
        ]
        term_freqs.update(terms)
        doc_freqs.update(set(terms))
    term_counts = count_terms(
        corpus, SETTINGS, part=F.col("id") % 2, weight=F.lit(0.5)
    ).collect()
    assert sorted(term_counts) == sorted(
        (*key, term_freqs[key], doc_freqs[key], doc_freqs[key] / 2)
        for key in term_freqs
    )


def test_held_out_records_are_serialized_once_for_vocabulary_and_excluded_from_training(
    logs, texts_written
):
    run = train_with_hold_out(logs, SETTINGS)
    assert texts_written.value == NUM_RECORDS
    near_zero_weight_terms = {
        term for term, _, weight in run.model.rows() if abs(weight) < 0.005
    }
    assert all(
        (f"item{row.log_id}" in near_zero_weight_terms) == row.held_out
        for row in run.logs.collect()
    )


def test_lowercase_non_ascii_letters_skip_regex_replacement():
    texts = [
        "skipped É",
        "größe Logística",
        "CAFÉ au lait",
        "物流 ok",
        "aa—bb",
        "ΟΔΟΣ. οδος",
    ]
    original_replace = term_matrix.pc.replace_substring_regex
    with patch.object(
        term_matrix.pc, "replace_substring_regex", wraps=original_replace
    ) as replace_spy:
        extracted = term_matrix.extract_terms(pa.array(texts).slice(1), ())
    assert len(replace_spy.call_args.args[0]) == 3
    for row, text in enumerate(texts[1:]):
        assert extracted.terms.take(
            extracted.codes[extracted.rows == row]
        ).to_pylist() == text_terms(text)


def test_training_only_vocabulary_serializes_only_training_records_once(
    logs, texts_written
):
    run = train_with_hold_out(logs, SETTINGS, vocabulary_from_all=False)
    assert texts_written.value == NUM_RECORDS * 4 // 5
    terms = run.model.vocabulary.terms.to_pylist()
    assert all(
        (f"item{row.log_id}" in terms) != row.held_out for row in run.logs.collect()
    )


def test_compare_models_shares_serialization_between_models_with_same_input_text(
    logs, texts_written
):
    def make_model(settings):
        weights = {
            "endpoint": 1.0,
            "item1": 2.0,
            "item2": -3.0,
            "pattern": 5.0,
            "the": 0.5,
        }
        return build_linear_model(
            Vocabulary.of(settings, dict.fromkeys(weights, 1.0)), weights
        )

    models = {
        "all": make_model(SETTINGS),
        "blind": make_model(TextSettings((), ("endpoint",))),
    }
    models["honest"] = make_model(TextSettings((), ("suspicious_pattern",)))
    logs = logs.withColumn("response_time", F.col("log_id"))
    comparison = compare_models(logs, models).collect()
    assert texts_written.value == 2 * NUM_RECORDS
    assert [row.model for row in comparison] == list(models)
    for name, *metrics in comparison:
        expected_metrics = ranking_quality(
            score_logs(logs.drop("suspicious_pattern"), models[name])
        ).first()
        assert metrics == pytest.approx(list(expected_metrics), rel=1e-12)
