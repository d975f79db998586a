"""Tests for streaming jobs with out-of-order input, multiple micro-batches and recovery from a post-write crash."""

import itertools
import random
import threading
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from loglantern.classifier.model import load_deployed_model, load_model
from loglantern.classifier.scoring import score_logs
from loglantern.classifier.sql import SCORED_LOGS
from loglantern.classifier.training import fit_logs
from loglantern.ingest.sql import INGEST_LOG_LINES
from loglantern.sources.tables import read_table, stream_table
from loglantern.streaming import queries, sql
from loglantern.streaming.alerts import LoginTakeovers, ScoringAlerts
from loglantern.streaming.ingest import LineIngest, verdict_counts
from loglantern.streaming.monitors import (
    AddressProfiles,
    ErrorWindows,
    StreamingDashboard,
)
from loglantern.streaming.retraining import ModelRefresh
from loglantern.streaming.sessions import UserSessions
from tests.support import (
    assert_matches_sql,
    append_table_file,
    make_df,
    make_logs_df,
    physical_plan,
    read_table_rows,
    collect_tuples,
)


def _simulate_crash_before_commit(job, stream_df):
    """Simulate a crash after batch 1 is written but before it is committed to the checkpoint."""
    job.catch_up(stream_df)
    for commit_file in ("1", ".1.crc"):
        Path(job.folder, "checkpoint", "commits", commit_file).unlink()


def _run_with_crash_recovery(spark, make_job, input_dir, table, batches):
    """Run the job over the given micro-batches. A simulated crash causes the second to be written twice."""
    first_batch, second_batch, *remaining_batches = batches

    def read_stream():
        return stream_table(spark, input_dir, table, files_per_batch=1)

    append_table_file(input_dir, table, first_batch)
    make_job().catch_up(read_stream())
    append_table_file(input_dir, table, second_batch)
    _simulate_crash_before_commit(make_job(), read_stream())
    for rows in remaining_batches:
        append_table_file(input_dir, table, rows)
    return make_job().catch_up(read_stream())


def _split_into_shuffled_batches(data_dir, table):
    rows = read_table_rows(data_dir, table)
    random.Random(10).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def _make_takeovers_job(spark, folder, data_dir):
    return LoginTakeovers(spark, folder, read_table(spark, data_dir, "api_routes"))


def _make_alerts_job(spark, folder, data_dir):
    return ScoringAlerts(
        spark,
        folder,
        load_deployed_model(spark, data_dir),
        read_table(spark, data_dir, "ip_watchlist"),
    )


JOBS = {
    "dashboard": (
        lambda spark, folder, _: StreamingDashboard(spark, folder),
        sql.STREAM_DASHBOARD_REPORT,
    ),
    "windows": (
        lambda spark, folder, _: ErrorWindows(spark, folder),
        sql.STREAM_ERROR_WINDOWS,
    ),
    "profiles": (
        lambda spark, folder, _: AddressProfiles(spark, folder),
        sql.STREAM_ADDRESS_PROFILES,
    ),
    "sessions": (
        lambda spark, folder, _: UserSessions(spark, folder),
        sql.STREAM_USER_SESSIONS,
    ),
    "takeovers": (_make_takeovers_job, sql.STREAM_LOGIN_TAKEOVERS),
    "alerts": (_make_alerts_job, sql.STREAM_SCORING_ALERTS),
}


@pytest.mark.parametrize(("make", "statement"), JOBS.values(), ids=JOBS)
def test_job_matches_batch_result_after_crash_recovery(
    spark, awkward_dir, tmp_path, make, statement
):
    batches = _split_into_shuffled_batches(awkward_dir, "request_logs")
    result_df = _run_with_crash_recovery(
        spark,
        lambda: make(spark, str(tmp_path / "job"), awkward_dir),
        str(tmp_path),
        "request_logs",
        batches,
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, awkward_dir, statement)


def test_dashboard_write_stage_has_no_sort(spark, tmp_path):
    job = StreamingDashboard(spark, str(tmp_path))
    job.report = Mock(read=job.report.read)
    job.store(job.changes(make_logs_df(spark, [{"endpoint": "/shop"}])), 0)
    last_stage = physical_plan(job.report.upsert.call_args.args[1]).partition(
        "Exchange"
    )[0]
    assert "Sort" not in last_stage


def _make_login_batches(*batches):
    """Build login batches for one synthetic user from (seconds after noon, status code) pairs."""
    noon = datetime(2025, 3, 1, 12)
    ids = itertools.count(1)
    login = {"user_name": "ada", "endpoint": "/in"}
    return [
        [
            {
                **login,
                "log_id": next(ids),
                "logged_at": noon + timedelta(seconds=offset),
                "status_code": status,
            }
            for offset, status in batch
        ]
        for batch in batches
    ]


def _iter_results_per_batch(job, input_dir, batches, *columns):
    for rows in batches:
        append_table_file(input_dir, "request_logs", rows)
        yield sorted(
            collect_tuples(
                job.catch_up(
                    stream_table(job.spark, str(input_dir), "request_logs")
                ).select(*columns)
            )
        )


def test_late_request_merges_sessions_exactly_30_minutes_away(spark, tmp_path):
    batches = _make_login_batches(
        [(0, "200"), (3_600, "500"), (5_401, "200")],
        [(1_800, "200")],
        [(-1_800, "404")],
    )
    results = _iter_results_per_batch(
        UserSessions(spark, str(tmp_path / "job")),
        tmp_path,
        batches,
        "records",
        "errors",
    )
    assert list(results) == [
        [(1, 0), (1, 0), (1, 1)],
        [(1, 0), (3, 1)],
        [(1, 0), (4, 2)],
    ]


def test_late_failures_trigger_and_update_alert_only_within_lookback_window(
    spark, awkward_dir, tmp_path
):
    batches = _make_login_batches(
        [*[(599, "401")] * 4, (600, "200"), (600, "401"), (-1, "401")],
        [(0, "403")],
        [(300, "401")],
        [(1_201, "401")],
    )
    job = _make_takeovers_job(spark, str(tmp_path / "job"), awkward_dir)
    results = _iter_results_per_batch(job, tmp_path, batches, "log_id", "failures")
    assert list(results) == [[], [(5, 5)], [(5, 6)], [(5, 6)]]


def test_alert_retains_failures_from_before_midnight_when_other_dates_arrive(
    spark, awkward_dir, tmp_path
):
    midnight_offset, seconds_per_day = 43_200, 86_400
    around_midnight = [
        *[(midnight_offset - 60, "401")] * 2,
        *[(midnight_offset, "401")] * 5,
        (midnight_offset + 60, "200"),
    ]
    batches = _make_login_batches(
        around_midnight, [(-5 * seconds_per_day, "200"), (seconds_per_day, "200")]
    )
    job = _make_takeovers_job(spark, str(tmp_path / "job"), awkward_dir)
    assert list(_iter_results_per_batch(job, tmp_path, batches, "failures")) == [
        [(7,)],
        [(7,)],
    ]


def test_ingest_stores_each_line_exactly_once_after_crash_recovery(
    spark, awkward_dir, tmp_path
):
    batches = _split_into_shuffled_batches(awkward_dir, "log_lines")
    batches.append(batches[0])
    folder = str(tmp_path / "job")
    stored_df = _run_with_crash_recovery(
        spark, lambda: LineIngest(spark, folder), str(tmp_path), "log_lines", batches
    )
    assert_matches_sql(verdict_counts(stored_df), awkward_dir, sql.STREAM_INGEST_LINES)
    job = LineIngest(spark, folder)
    records_sql = (
        f"SELECT * EXCLUDE (verdict) FROM ({INGEST_LOG_LINES}) WHERE verdict = 'loaded'"
    )
    raw_lines_sql = f"SELECT DISTINCT l.*, verdict FROM log_lines l JOIN ({INGEST_LOG_LINES}) USING (line_id)"
    assert_matches_sql(job.records(), awkward_dir, records_sql)
    assert_matches_sql(
        job.quarantine(), awkward_dir, f"{raw_lines_sql} WHERE verdict <> 'loaded'"
    )
    assert list(tmp_path.glob("job/checkpoint/state/**/*.changelog"))


def test_starting_job_preserves_session_config(spark, awkward_dir, tmp_path):
    original_conf = spark.conf.getAll
    ErrorWindows(spark, str(tmp_path)).catch_up(
        stream_table(spark, awkward_dir, "request_logs"), partitions=2
    )
    assert spark.conf.getAll == original_conf
    assert {path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")} == {
        "0",
        "1",
    }


def test_scoring_continues_during_refit_then_switches_to_new_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    fit_unblocked = threading.Event()

    def wait_then_fit(logs, settings, start):
        assert fit_unblocked.wait(120)
        return fit_logs(logs, settings, start=start)

    monkeypatch.setattr("loglantern.streaming.retraining.fit_logs", wait_then_fit)
    rows = read_table_rows(awkward_dir, "request_logs")
    job = ModelRefresh(
        spark, str(tmp_path / "job"), load_deployed_model(spark, awkward_dir)
    )
    append_table_file(tmp_path, "request_logs", rows[:500])
    query = job.start(
        stream_table(spark, str(tmp_path), "request_logs"), every="100 milliseconds"
    )

    def await_scored_rows(count):
        while job.read().count() < count:
            query.processAllAvailable()

    try:
        await_scored_rows(500)
        append_table_file(tmp_path, "request_logs", rows[500:550])
        await_scored_rows(550)
        fit_unblocked.set()
        job.await_refit()
        append_table_file(tmp_path, "request_logs", rows[550:600])
        await_scored_rows(600)
        query.processAllAvailable()
    finally:
        query.stop()
    job.await_refit()
    assert dict(collect_tuples(job.read().groupBy("model_version").count())) == {
        0: 550,
        2: 50,
    }


def test_each_batch_is_scored_by_model_trained_on_previous_batches(
    spark, sample_dir, tmp_path
):
    rows = read_table_rows(sample_dir, "request_logs")
    deployed_model = load_deployed_model(spark, sample_dir)
    batches = [rows[:600], rows[600:1_700], rows[1_700:]]

    def make_job():
        return ModelRefresh(spark, str(tmp_path / "job"), deployed_model)

    result_df = _run_with_crash_recovery(
        spark, make_job, str(tmp_path), "request_logs", batches
    )
    assert result_df.count() == len(rows)
    models = [
        deployed_model,
        *[load_model(spark, make_job().model_folder(version)) for version in (1, 2)],
    ]
    labelled_count = 0
    for version, (batch, model) in enumerate(zip(batches, models)):
        expected_df = score_logs(make_df(spark, "request_logs", batch), model).select(
            "log_id", "probability"
        )
        scored_df = result_df.filter(
            f"model_version = {version} AND trained_on = {labelled_count}"
        )
        assert dict(collect_tuples(scored_df.select("log_id", "probability"))) == dict(
            collect_tuples(expected_df)
        )
        labelled_count += sum(row["label"] is not None for row in batch)
    assert max(collect_tuples(make_job().releases.read())) == (3, labelled_count)


def test_single_batch_is_scored_by_deployed_model(spark, awkward_dir):
    result_df = queries.stream_model_refresh(spark, awkward_dir).select(
        "log_id", "model_version", "probability"
    )
    assert_matches_sql(
        result_df,
        awkward_dir,
        f"SELECT log_id, 0 AS model_version, probability FROM ({SCORED_LOGS})",
    )
