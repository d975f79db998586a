"""Tests for jobs that depend on a client's request order: the funnel, blocking and the behaviour detector."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglantern.classifier import behaviour
from loglantern.classifier.blocking import blocking_impact
from loglantern.cli import main
from loglantern.errors import InputError
from loglantern.reports.funnel import purchase_funnel
from loglantern.sources.tables import request_logs
from tests.support import (
    assert_same_rows,
    make_df,
    make_logs_df,
    with_log_ids,
    collect_tuples,
)


def at(seconds):
    return datetime(2025, 3, 9, 1, 45) + timedelta(seconds=seconds)


def test_funnel_counts_only_successful_ordered_steps_within_a_session(spark):
    steps_by_user = {
        "patient": [
            (0, "order"),
            (1, "browse"),
            (1801, "order"),
            (3601, "payment"),
            (3602, "order"),
        ],
        "paused": [(0, "browse"), (1801, "order"), (1802, "payment")],
        "tied": [(0, "browse"), (0, "payment"), (0, "order")],
    }
    records = [
        {
            "user_name": user,
            "device": user,
            "logged_at": at(offset),
            "endpoint": f"/{step}/7?a",
            "status_code": "200",
        }
        for user, steps in steps_by_user.items()
        for offset, step in steps
    ]
    records.append(
        {
            "user_name": "refused",
            "logged_at": at(0),
            "endpoint": "/browse/7",
            "status_code": "403",
        }
    )
    routes = [
        (f"/{step}/{{id}}", "GET", step, 1, 2)
        for step in ("browse", "order", "payment")
    ]
    funnel = purchase_funnel(
        make_logs_df(spark, records), make_df(spark, "api_routes", routes)
    )
    expected = [
        ("patient", 1, 1, 1, 1, 1.0),
        ("paused", 2, 1, 0, 0, 0.0),
        ("tied", 1, 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        collect_tuples(funnel),
        [(date(2025, 3, 9), *row) for row in [*expected, (None, 1, 0, 0, 0, 0.0)]],
    )


def test_block_starts_after_alert_and_is_not_extended(spark, either_size):
    requests = [
        ("a", 0, "ada", 0, "/before"),
        ("a", 0, "eve", 1, "/alert"),
        ("a", 0, "bo", None, "/blocked"),
        ("a", 3599, "eve", 1, "/alert"),
        ("a", 3599, "bo", 0, "/blocked"),
        ("a", 3600, "cy", 0, "/free"),
        ("a", 3600, "eve", 1, "/alert"),
        ("a", 7199, None, 0, "/blocked"),
        ("a", 90_000, "eve", 1, "/missed"),
        ("b", 1, "eve", 1, "/missed"),
        (None, 1, "eve", 1, "/alert"),
    ]
    records = [
        {
            "ip_address": address,
            "logged_at": at(offset),
            "user_name": user,
            "label": label,
            "endpoint": endpoint,
        }
        for address, offset, user, label, endpoint in requests
    ]
    scored = make_logs_df(spark, records).withColumn(
        "flagged", F.col("endpoint") == "/alert"
    )
    assert collect_tuples(blocking_impact(scored)) == [("a", 2, 1, 3, 1, 3)]


def test_behaviour_features_match_brute_force(spark, either_size):
    choose = random.Random(5).choice
    choices = {
        "ip_address": ["a", "a", "b", None],
        "logged_at": [None, at(599.999999), *map(at, range(0, 6_000, 100))],
        "status_code": ["200", "401", "403", "404", " 404", None],
        "user_name": [*"uvwxU", "", None],
        "endpoint": [*"uvabcdefgh", None],
    }
    records = [
        {name: choose(values) for name, values in choices.items()} for _ in range(300)
    ]
    rows = [
        row for row in with_log_ids(records) if row["ip_address"] and row["logged_at"]
    ]
    expected = []
    for row in rows:
        start, end = row["logged_at"] - timedelta(minutes=10), row["logged_at"]
        window_rows = [
            r
            for r in rows
            if r["ip_address"] == row["ip_address"] and start < r["logged_at"] <= end
        ]
        codes = [r["status_code"] for r in window_rows]
        distinct_counts = [
            len({r[name] for r in window_rows} - {None})
            for name in ("user_name", "endpoint")
        ]
        denied_count = codes.count("401") + codes.count("403")
        expected.append(
            (
                row["log_id"],
                0,
                len(window_rows),
                denied_count,
                codes.count("404"),
                *distinct_counts,
            )
        )
    assert_same_rows(
        collect_tuples(
            behaviour.compute_behaviour_features(make_logs_df(spark, records))
        ),
        expected,
    )


def test_saved_detector_matches_reference_logistic_regression(
    spark, sample_dir, tmp_path
):
    model_dir = str(tmp_path / "detector")
    features = behaviour.train_detector(request_logs(spark, sample_dir), model_dir)
    scored = (
        behaviour.score_behaviour(features, behaviour.load_detector(spark, model_dir))
        .toArrow()
        .to_pandas()
    )
    assert all(
        stratum.held_out.sum() == round(len(stratum) / 5)
        for _, stratum in scored.groupby("label")
    )

    x_all = np.column_stack(
        [np.ones(len(scored)), np.log1p(scored[list(behaviour.COUNT_FEATURES)])]
    )
    x_train = x_all[~scored.held_out]
    y_train = scored.label[~scored.held_out].to_numpy()
    weights = np.zeros(6)
    penalty = np.diag([0.0, 1, 1, 1, 1, 1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (
            x_train.T @ (x_train * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probabilities - y_train) + penalty @ weights
        )
    assert np.abs(scored.probability - 1 / (1 + np.exp(-x_all @ weights))).max() < 0.01


@pytest.mark.parametrize(
    ("rows", "message"), [(0, "no records"), (3, "only one class")]
)
def test_detector_requires_both_classes(spark, rows, message):
    counts = spark.range(rows).select(
        F.lit(0).alias("label"),
        *[F.col("id").alias(name) for name in behaviour.COUNT_FEATURES],
    )
    with pytest.raises(InputError, match=message):
        behaviour.fit_detector(counts)


def test_train_behaviour_prints_holdout_metrics_or_input_error(
    spark, sample_dir, empty_dir, tmp_path, capsys
):
    assert main(["train-behaviour", sample_dir, str(tmp_path / "detector")]) == 0
    assert "weighted" in capsys.readouterr().out
    assert main(["train-behaviour", empty_dir, str(tmp_path / "detector")]) == 1
    assert "no records" in capsys.readouterr().err
