"""Tests for the retention store, which rolls up expired requests into summaries."""

from datetime import date, datetime
from pathlib import Path

import pytest

from loglantern.cli import main
from loglantern.errors import InputError
from loglantern.ingest.retention import RetentionStore
from loglantern.sources import files
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    with_log_ids,
    collect_tuples,
    write_tables,
)

FIRST, SECOND, THIRD = (datetime(2025, 3, day) for day in (1, 2, 3))
LOGS = with_log_ids(
    [
        {"logged_at": FIRST, "response_time": 10, "label": 1},
        {"logged_at": SECOND},
        {"endpoint": "/undated"},
        {"logged_at": FIRST.replace(minute=59), "response_time": -1},
        {"logged_at": THIRD, "response_time": 7, "endpoint": "/kept"},
    ]
)


def test_interrupted_overlapping_and_repeated_runs_count_each_request_once(
    spark, tmp_path, monkeypatch
):
    store = RetentionStore(spark, str(tmp_path))
    early_df = make_df(spark, "request_logs", LOGS[:3])
    late_df = make_df(spark, "request_logs", LOGS[1:])
    store.apply(early_df, date(2025, 3, 2))
    traffic_before = collect_tuples(store.hourly_traffic())
    create_marker = files.create_marker

    def fail_on_summary_marker(session, path):
        if "/summaries/" in path:
            raise InterruptedError
        create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", fail_on_summary_marker)
        store.apply(late_df, date(2025, 3, 3))
    assert_same_rows(collect_tuples(store.hourly_traffic()), traffic_before)
    assert store.expired_folders() == []

    store.apply(late_df, date(2025, 3, 3))
    store.apply(early_df, date(2025, 3, 2))
    expected = [
        ("summary", FIRST, None, None, 2, 1, 4.5, -1, 10),
        ("summary", SECOND, None, None, 1, 0, None, None, None),
        ("raw", THIRD, None, None, 1, 0, 7.0, 7, 7),
        ("raw", None, None, None, 1, 0, None, None, None),
    ]
    assert_same_rows(collect_tuples(store.hourly_traffic()), expected)
    assert_same_rows(
        collect_tuples(store.requests()),
        collect_tuples(make_arrow_table("request_logs", [LOGS[2], LOGS[4]])),
    )
    # Expect the expired partition and the one orphaned by the interrupted run.
    expired_partitions = [
        Path(folder).name
        for folder in store.expired_folders()
        if "/requests/" in folder
    ]
    assert expired_partitions == ["log_date=2025-03-02", "log_date=2025-03-03"]


def test_rejects_requests_without_log_id(spark, tmp_path):
    with pytest.raises(InputError, match="no log_id"):
        RetentionStore(spark, str(tmp_path)).apply(
            make_df(spark, "request_logs", LOGS).drop("log_id"), date(2025, 3, 2)
        )


def test_expire_command_expires_stored_requests_without_modifying_source(
    spark, tmp_path, capsys
):
    data_dir = write_tables(tmp_path, request_logs=LOGS)
    source_bytes = (tmp_path / "request_logs.parquet").read_bytes()
    assert main(["expire", data_dir, str(tmp_path / "store"), "2025-04-01"]) == 0
    assert "summary" in capsys.readouterr().out
    assert collect_tuples(
        RetentionStore(spark, str(tmp_path / "store")).requests().select("endpoint")
    ) == [("/undated",)]
    assert (tmp_path / "request_logs.parquet").read_bytes() == source_bytes
