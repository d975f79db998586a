"""Tests for the scoring jobs and their reports."""

from collections import Counter

import pytest

from loglantern.classifier import jobs, queries, sql
from loglantern.classifier.evaluation import (
    classification_report,
    ranking_quality,
    threshold_sweep,
)
from loglantern.classifier.model import load_deployed_model, load_model
from loglantern.errors import InputError
from loglantern.sources.tables import local_table, table_path
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_classification_report_matches_known_confusion_matrix(spark):
    rows = [(0, False)] * 5 + [(0, True)] + [(1, False)] * 2 + [(1, True)] * 2
    report_df = classification_report(
        local_table(spark, rows, "label int, flagged boolean")
    )
    expected = {
        "0": [0.714286, 0.833333, 0.769231, 6],
        "1": [0.666667, 0.5, 0.571429, 4],
        "macro": [0.690476, 0.666667, 0.670330, 10],
        "weighted": [0.695238, 0.7, 0.690110, 10],
        "accuracy": [0.7, 0.7, 0.7, 10],
    }
    assert {
        name: [round(value, 6) for value in values]
        for name, *values in collect_tuples(report_df)
    } == expected


def test_threshold_sweep_excludes_probability_equal_to_threshold(spark):
    probabilities = [0.0, 0.07, 0.29, 0.5, 0.57, 0.995, 1.0]
    sweep_df = threshold_sweep(
        local_table(
            spark, [(1, p) for p in probabilities], "label int, probability double"
        )
    )
    expected = {
        percent: sum(p > percent / 100 for p in probabilities)
        for percent in range(1, 100)
    }
    assert (
        dict(collect_tuples(sweep_df.select("threshold_percent", "true_positives")))
        == expected
    )


def test_ranking_quality_gives_ties_half_credit_and_requires_both_classes(spark):
    scored_df = local_table(
        spark,
        [(1, 800.0), (1, 1e-12), (0, -1e-12), (0, -3.0)],
        "label int, score double",
    )
    metrics = ranking_quality(scored_df).first()
    assert (metrics.roc_auc, metrics.average_precision) == pytest.approx(
        (3.5 / 4, (1 + 2 / 3) / 2)
    )
    assert ranking_quality(scored_df.filter("label = 1")).first()[:4] == (
        2,
        2,
        None,
        None,
    )


def test_dashboard_sample_matches_sql_predictions_and_has_consistent_totals(
    spark, sample_dir
):
    model = load_deployed_model(spark, sample_dir)
    sample = jobs.score_dashboard_sample(
        spark, table_path(sample_dir, "request_logs"), model
    )
    rows = collect_tuples(sample.table())
    assert len(set(rows)) == 200 and set(rows) <= set(
        collect_tuples(run_sql(sample_dir, sql.PREDICTION_TABLE))
    )
    flagged, suspicious = (
        sum(row[index] == "SUSPICIOUS" for row in rows) for index in (-1, -2)
    )
    assert collect_tuples(sample.summary()) == [
        (2_000, 200, flagged, 200 - flagged, suspicious)
    ]
    assert {row[0]: row[1] for row in collect_tuples(sample.distribution())} == {
        "SUSPICIOUS": flagged,
        "NORMAL": 200 - flagged,
    }
    assert_same_rows(
        collect_tuples(queries.dashboard_sample_scoring(spark, sample_dir)), rows
    )
    assert {row.log_id for row in queries.sample_logs(spark, sample_dir).collect()} == {
        row[0] for row in rows
    }


def test_scoring_check_is_exact_on_small_table_and_previews_twenty_rows(
    spark, awkward_dir
):
    ((record_count, *counts),) = collect_tuples(
        run_sql(awkward_dir, sql.PREDICTION_SUMMARY)
    )
    assert collect_tuples(queries.batch_scoring_check(spark, awkward_dir)) == [
        (record_count, record_count, *counts)
    ]
    preview = set(collect_tuples(queries.prediction_preview(spark, awkward_dir)))
    assert len(preview) == 20 and preview <= set(
        collect_tuples(run_sql(awkward_dir, sql.PREDICTION_TABLE))
    )


def test_stratified_split_holds_out_20_percent_of_each_class(spark, awkward_dir):
    counts = Counter(
        (label, split)
        for _, label, split in collect_tuples(
            queries.stratified_split(spark, awkward_dir)
        )
    )
    assert len(counts) == 4
    assert all(
        counts[label, "test"]
        == round((counts[label, "test"] + counts[label, "train"]) / 5)
        for label in (0, 1)
    )


def test_scoring_json_omits_missing_fields_and_overwrites_output(
    spark, awkward_dir, tmp_path
):
    input_path = tmp_path / "day.json"
    output_path = str(tmp_path / "predictions")
    input_path.write_text('{"status_code": 401}\n{"method": "GET"}\n')
    for _ in range(2):
        predictions_df = jobs.score_all(
            spark, str(input_path), load_deployed_model(spark, awkward_dir), output_path
        )
    assert predictions_df.columns == [
        "log_id",
        "method",
        "status_code",
        "true_label",
        "predicted_label",
        "probability",
    ]
    assert dict(
        collect_tuples(predictions_df.select("status_code", "predicted_label"))
    ) == {"401": "SUSPICIOUS", None: "NORMAL"}
    assert predictions_df.count() == 2


def test_scoring_raises_descriptive_errors_for_invalid_input(
    spark, awkward_dir, empty_dir, tmp_path
):
    model = load_deployed_model(spark, awkward_dir)
    with pytest.raises(InputError, match="no log records"):
        jobs.score_sample(spark, table_path(empty_dir, "request_logs"), model)
    with pytest.raises(InputError, match="50 to 2,000"):
        jobs.score_dashboard_sample(
            spark, table_path(awkward_dir, "request_logs"), model, size=49
        )
    with pytest.raises(InputError, match="no saved model"):
        load_model(spark, str(tmp_path / "absent"))
    with pytest.raises(InputError, match="stop words"):
        load_model(spark, table_path(awkward_dir, "model_terms"))
