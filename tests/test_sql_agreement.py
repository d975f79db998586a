"""Tests that every query expressible in SQL matches its reference SQL statement."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from loglantern.catalog import AREAS, get_all_queries, get_area_queries
from loglantern.errors import InputError
from loglantern.reports.queries import dashboard_report
from tests.support import assert_matches_sql, physical_plan

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for area in AREAS
    if find_spec(f"loglantern.{area}.sql")
    for name, query in get_area_queries(area).items()
    if (
        statement := getattr(
            import_module(f"loglantern.{area}.sql"), name.upper(), None
        )
    )
]

# Sampling, sketch, training and graph queries. Other modules test these against brute-force results or invariants.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_clients",
    "approx_latency_percentiles",
    "approx_heavy_hitters",
    "attack_campaigns",
    "watchlist_exposure",
    "sample_logs",
    "stratified_split",
    "dashboard_sample_scoring",
    "batch_scoring_check",
    "prediction_preview",
    "train_log_classifier",
    "train_reload_and_score",
    "train_without_leaks",
    "train_behaviour_detector",
    "train_classifier",
    "classifier_weights",
    "tune_regularisation",
    "backtest_by_week",
    "model_comparison",
    "address_behaviour_clusters",
    "unlabelled_anomaly_scores",
    "stream_model_refresh",
}


def test_every_query_has_reference_sql_unless_exempt():
    assert (
        set(get_all_queries()) - {case.id for case in QUERIES_WITH_SQL}
        == QUERIES_WITHOUT_SQL
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, statement, data):
    data_dir = request.getfixturevalue(data)
    if query is dashboard_report and data == "empty_dir":
        with pytest.raises(InputError, match="no log records"):
            query(spark, data_dir)
        return
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, statement)
    plan = physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )


SALTING_QUERIES = {
    "merge_uploads",
    "upload_lateness",
    "address_sessions",
    "purchase_funnel",
    "blocking_impact",
    "credential_stuffing_sources",
    "stream_login_takeovers",
}


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in QUERIES_WITH_SQL if case.id in SALTING_QUERIES],
)
def test_salted_joins_do_not_change_results(
    spark, as_if_huge, awkward_dir, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)
