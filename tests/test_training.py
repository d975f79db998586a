"""Tests comparing fitted models with an exact reference solution computed locally by Newton's method."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from loglantern.classifier import jobs, queries
from loglantern.classifier.model import load_model
from loglantern.classifier.scoring import score_corpus, score_logs
from loglantern.classifier.training import fit_corpus, fit_logs, train_with_hold_out
from loglantern.classifier.validation import backtest_by_week, tune_regularisation
from loglantern.errors import InputError
from loglantern.features.text import TextSettings, text_settings, with_label, with_text
from loglantern.features.vocabulary import fit_vocabulary
from loglantern.schema import ATTACK_FIELDS
from loglantern.sources.tables import local_table, request_logs, table_path
from tests import brute_force as plain
from tests.support import make_logs_df, read_table_rows, collect_tuples


def _extract_labels(records):
    return np.array([record["label"] == 1 for record in records], float)


def _column(rows, records, column_name):
    values_by_id = {row["log_id"]: row[column_name] for row in rows}
    assert len(values_by_id) == len(rows) == len(records)
    return np.array([values_by_id[record["log_id"]] for record in records])


def _fit_reference_model(terms, labels, training_rows, vocabulary_rows=None, c=1.0):
    """Return the feature matrix for all rows and the exact coefficients fitted on the training rows."""
    matrix = plain.features(
        terms,
        plain.fit_idf(
            terms[training_rows if vocabulary_rows is None else vocabulary_rows]
        ),
    )
    return matrix, plain.fit_exact_coefficients(
        matrix[training_rows], labels[training_rows], c
    )


@pytest.mark.parametrize(
    ("query", "excluded", "data"),
    [
        (queries.classifier_weights, (), "awkward_dir"),
        (queries.train_classifier, ATTACK_FIELDS, "sample_dir"),
    ],
)
def test_fitted_weights_minimise_objective(spark, request, query, excluded, data):
    data_dir = request.getfixturevalue(data)
    records, terms = plain.load_logs_and_term_counts(data_dir, excluded)
    labels = _extract_labels(records)
    idf = {"(intercept)": 0.0} | plain.fit_idf(terms)
    matrix, reference_weights = _fit_reference_model(terms, labels, slice(None))
    rows = collect_tuples(query(spark, data_dir))
    assert {term: value for term, value, _ in rows} == pytest.approx(idf)
    weights = {term: weight for term, _, weight in rows}
    fitted_weights = np.array([weights[term] for term in idf])
    assert (
        plain.objective(matrix, labels, fitted_weights)
        <= plain.objective(matrix, labels, reference_weights) * 1.00001
    )


@pytest.mark.parametrize(
    ("query", "excluded", "vocabulary_rows"),
    [
        (queries.train_reload_and_score, (), slice(None)),
        (queries.train_without_leaks, ATTACK_FIELDS, None),
    ],
)
def test_probabilities_match_reference_model(
    spark, sample_dir, query, excluded, vocabulary_rows
):
    records, terms = plain.load_logs_and_term_counts(sample_dir, excluded)
    rows = query(spark, sample_dir).toArrow().to_pylist()
    labels = _extract_labels(records)
    test_mask = _column(rows, records, "held_out")
    probabilities = _column(rows, records, "probability")
    assert all(
        test_mask[labels == label].sum() == round((labels == label).sum() / 5)
        for label in (0, 1)
    )
    expected = plain.predict_probabilities(
        *_fit_reference_model(terms, labels, ~test_mask, vocabulary_rows)
    )
    assert probabilities == pytest.approx(expected, abs=0.005)
    assert (_column(rows, records, "prediction") == (probabilities > 0.5)).all()
    assert (_column(rows, records, "label") == labels).all()


def test_hold_out_report_covers_20_percent_and_meets_accuracy_threshold(
    spark, sample_dir
):
    report = {
        row.report_row: row
        for row in queries.train_log_classifier(spark, sample_dir).collect()
    }
    assert list(report) == ["0", "1", "macro", "weighted", "accuracy"]
    assert (
        report["accuracy"].support == report["0"].support + report["1"].support == 400
    )
    assert report["accuracy"].f1 >= 0.95


def test_reloaded_model_scores_match_fitted_model(spark, awkward_dir, tmp_path):
    settings = text_settings(spark, awkward_dir, ATTACK_FIELDS)
    run = jobs.train(
        spark, table_path(awkward_dir, "request_logs"), str(tmp_path), settings
    )
    reloaded_model = load_model(spark, str(tmp_path))
    assert reloaded_model.vocabulary.settings == settings
    fitted_scores = dict(
        collect_tuples(score_logs(run.logs, run.model).select("log_id", "score"))
    )
    reloaded_scores = dict(
        collect_tuples(score_logs(run.logs, reloaded_model).select("log_id", "score"))
    )
    assert fitted_scores == reloaded_scores and len(fitted_scores) == run.records


@pytest.mark.parametrize("train", [fit_logs, train_with_hold_out, tune_regularisation])
def test_training_rejects_empty_and_single_class_input(spark, train):
    with pytest.raises(InputError, match="no records"):
        train(make_logs_df(spark, []), TextSettings())
    with pytest.raises(InputError, match="only one class"):
        train(make_logs_df(spark, [{"label": 0}, {"label": 2}, {}]), TextSettings())


def test_intercept_equals_prior_log_odds_when_records_have_no_terms(spark):
    model = fit_logs(make_logs_df(spark, [{"label": 1}, {}, {}, {}]), TextSettings())
    assert model.intercept == pytest.approx(np.log(1 / 3))


def test_fit_corpus_supports_multilingual_text(spark):
    texts = [
        ("Größe stimmt nicht", 1),
        ("livraison très lente", 1),
        ("всё отлично", 0),
        ("all is well", 0),
    ] * 5
    corpus_df = local_table(spark, texts, "text string, label int")
    scored_df = score_corpus(corpus_df, fit_corpus(corpus_df, TextSettings()))
    assert set(collect_tuples(scored_df.select("label", "flagged"))) == {
        (0, False),
        (1, True),
    }


def test_cross_validation_matches_reference_models(spark, awkward_dir):
    records, terms = plain.load_logs_and_term_counts(awkward_dir, ATTACK_FIELDS)
    labels = _extract_labels(records)
    folds = np.array([record["log_id"] % 3 for record in records])
    expected = Counter()
    for c in (0.01, 0.1, 1.0, 10.0):
        for fold in range(3):
            matrix, reference_weights = _fit_reference_model(
                terms, labels, folds != fold, c=c
            )
            expected[c] += plain.log_losses(matrix, labels, reference_weights)[
                folds == fold
            ].sum() / len(records)
    rows = collect_tuples(queries.tune_regularisation(spark, awkward_dir))
    assert {c: loss for c, _, loss, _ in rows} == pytest.approx(expected, rel=5e-4)
    assert [(c, count) for c, count, _, is_best in rows if is_best] == [
        (min(expected, key=expected.get), len(records))
    ]


def test_weekly_backtest_matches_reference_models(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("loglantern.classifier.validation.TRIALS_PER_GROUP", 3)
    records, terms = plain.load_logs_and_term_counts(sample_dir, ATTACK_FIELDS)
    has_timestamp = np.array([record["logged_at"] is not None for record in records])
    labels = _extract_labels(records)[has_timestamp]
    terms = terms[has_timestamp]
    days = [record["logged_at"].date() for record in records if record["logged_at"]]
    weeks = np.array([day - timedelta(days=day.weekday()) for day in days])
    rows = collect_tuples(queries.backtest_by_week(spark, sample_dir))
    assert [row[0] for row in rows] == [
        week for week in sorted(set(weeks)) if len(set(labels[weeks < week])) == 2
    ]
    for week, *counts, expected_suspicious, log_loss in rows:
        test_mask = weeks == week
        matrix, reference_weights = _fit_reference_model(terms, labels, weeks < week)
        assert counts == [
            (weeks < week).sum(),
            test_mask.sum(),
            labels[test_mask].sum(),
        ]
        assert expected_suspicious == pytest.approx(
            plain.predict_probabilities(matrix, reference_weights)[test_mask].sum(),
            rel=1e-3,
        )
        assert log_loss == pytest.approx(
            plain.log_losses(matrix, labels, reference_weights)[test_mask].mean(),
            rel=1e-3,
        )


def test_backtest_skips_weeks_until_training_data_has_both_classes(spark):
    sunday = datetime(2025, 3, 9, 23, 59, 59)
    monday = datetime(2025, 3, 10)
    logs_df = make_logs_df(
        spark, [{"logged_at": sunday}, {"logged_at": monday, "label": 1}, {"label": 1}]
    )
    assert backtest_by_week(logs_df, TextSettings()).isEmpty()


def test_model_comparison_uses_same_test_set_without_attack_fields(spark, sample_dir):
    records, terms = plain.load_logs_and_term_counts(sample_dir, ATTACK_FIELDS)
    labels = _extract_labels(records)
    deployed_terms = read_table_rows(sample_dir, "model_terms")
    test_mask = (
        _column(
            queries.stratified_split(spark, sample_dir).toArrow().to_pylist(),
            records,
            "split",
        )
        == "test"
    )
    weights = {row["term"]: row["weight"] for row in deployed_terms}
    idf = {row["term"]: row["idf"] for row in deployed_terms}
    models = {
        "deployed": (
            plain.features(terms, idf),
            np.array([weights["(intercept)"], *weights.values()]),
        ),
        "retrained": _fit_reference_model(terms, labels, ~test_mask),
    }
    metrics = {
        row.model: row for row in queries.model_comparison(spark, sample_dir).collect()
    }
    assert metrics.keys() == models.keys()
    for name, (matrix, coefficients) in models.items():
        scores = matrix @ coefficients
        roc_auc = (
            scores[test_mask & (labels == 1)][:, None]
            > scores[test_mask & (labels == 0)]
        ).mean()
        log_loss = plain.log_losses(matrix, labels, coefficients)[test_mask].mean()
        assert (metrics[name].roc_auc, metrics[name].log_loss) == pytest.approx(
            (roc_auc, log_loss), rel=1e-3
        )


def test_fit_stops_early_only_with_max_iterations_and_warm_start_converges(
    spark, caplog
):
    records = [
        {"endpoint": f"/a{n % 5}/b{n % 3}", "label": int(n % 5 == 0 or n == 7)}
        for n in range(60)
    ]
    logs_df = make_logs_df(spark, records)
    converged_model = fit_logs(logs_df, TextSettings())
    assert "not converged" not in caplog.text
    unconverged_model = fit_logs(logs_df, TextSettings(), max_iterations=2)
    assert (
        "not converged after 2" in caplog.text
        and unconverged_model.weights
        != pytest.approx(converged_model.weights, abs=0.01)
    )
    assert fit_logs(
        logs_df, TextSettings(), start=unconverged_model
    ).weights == pytest.approx(converged_model.weights, abs=0.01)
