"""Tests for report ordering, skipped sections, history updates and approximation error bounds."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from loglantern.errors import InputError
from loglantern.reports import estimates, queries
from loglantern.reports.daily import update_history
from loglantern.reports.dashboard import dashboard_report, report_from_logs
from loglantern.sources.tables import request_logs
from tests.support import (
    make_logs_df,
    with_log_ids,
    read_table_rows,
    collect_tuples,
    write_tables,
)


def test_json_dashboard_is_ordered_and_skips_sections_with_missing_keys(
    spark, tmp_path
):
    # Synthetic data; the last line is intentionally truncated.
    lines = [
        '{"timestamp": "2025-03-09 10:30:00", "status_code": "404", "response_time": 10, "device": null}',
        '{"timestamp": "2025-03-09 02:30:00", "status_code": "200", "status_code": 500, "response_time": "30"}',
        '{"timestamp": "not a time", "status_code": "500", "response_time": "slow"}',
        "",
        "{broken",
    ]
    (tmp_path / "day.json").write_text("\n".join(lines))
    assert collect_tuples(dashboard_report(spark, str(tmp_path))) == [
        ("total", None, 4),
        ("errors", "500", 2),
        ("errors", "404", 1),
        ("hour", "2", 1),
        ("hour", "10", 1),
        ("hour", None, 2),
        ("ip_address", None, 4),
        ("endpoint", None, 4),
        ("method", None, 4),
        ("device", None, 4),
        ("response_time", "avg", 20),
        ("response_time", "max", 30),
        ("response_time", "min", 10),
    ]


def test_dashboard_raises_on_unreadable_or_empty_input(spark, tmp_path):
    with pytest.raises(InputError, match="Cannot read"):
        dashboard_report(spark, str(tmp_path / "absent"))
    (tmp_path / "day.json").write_text("\n \t\n")
    with pytest.raises(InputError, match="no log records"):
        dashboard_report(spark, str(tmp_path))


def test_typed_dashboard_skips_sections_with_missing_columns(spark):
    logs = make_logs_df(spark, [{"method": "GET"}]).drop(
        "logged_at", "device", "response_time", "referrer"
    )
    sections = [section for section, _, _ in collect_tuples(report_from_logs(logs))]
    assert sections == [
        "total",
        "ip_address",
        "endpoint",
        "method",
        "suspicious_pattern",
    ]


def test_rerun_overwrites_only_the_requested_date_partition(spark, tmp_path):
    first = {"logged_at": datetime(2025, 3, 1, 23, 59, 59)}
    second = {"logged_at": datetime(2025, 3, 2)}
    update_history(
        make_logs_df(spark, [first, {**second, "status_code": "500"}, {}]),
        str(tmp_path),
    )
    history = update_history(
        make_logs_df(spark, [first, second] * 3), str(tmp_path), [date(2025, 3, 2)]
    )
    totals = dict(
        collect_tuples(
            history.filter("section = 'total'").select("log_date", "records")
        )
    )
    assert totals == {date(2025, 3, 1): 1, date(2025, 3, 2): 3, None: 1}
    assert history.filter("section = 'errors'").isEmpty()


def test_rerun_clears_dates_with_no_logs_even_without_attack_columns(spark, tmp_path):
    logs = make_logs_df(
        spark, [{"logged_at": datetime(2025, 3, day)} for day in (1, 2)]
    ).select("log_id", "logged_at")
    update_history(logs, str(tmp_path))
    history = update_history(
        logs.filter("log_id = 1"), str(tmp_path), [date(2025, 3, 2), date(2025, 3, 3)]
    )
    assert {row.log_date for row in history.collect()} == {date(2025, 3, 1)}


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write logs whose cardinality is too high for any of the sketches to represent exactly."""
    rng = random.Random(9)
    endpoints = (
        ["/big"] * 9_000
        + ["/just-in"] * 300
        + [""] * 300
        + ["/just-out"] * 239
        + [None] * 5_000
    )
    endpoints += [f"/rare/{index}" for index in range(59_999 - len(endpoints))]
    records = [
        {
            "logged_at": rng.choice(
                [None, *[datetime(2025, 3, day) for day in (1, 2, 7, 8)]]
            ),
            "ip_address": f"address-{rng.randrange(40_000)}",
            "user_name": rng.choice(["", "ada", "bo", None]),
            "endpoint": endpoint,
            "response_time": rng.choice(
                [None, -1, int(rng.lognormvariate(6, 2)), rng.randrange(9_000)]
            ),
        }
        for endpoint in endpoints
    ]
    records.append({"logged_at": datetime(2025, 3, 30)})
    return write_tables(
        tmp_path_factory.mktemp("crowd"), request_logs=with_log_ids(records)
    )


def _count_distinct(records, field, start, end):
    return len(
        {
            r[field]
            for r in records
            if r["logged_at"] and start <= r["logged_at"].date() <= end
        }
        - {None}
    )


def test_distinct_estimates_are_within_five_percent(spark, crowd_dir):
    records = read_table_rows(crowd_dir, "request_logs")
    result = collect_tuples(queries.approx_distinct_clients(spark, crowd_dir))
    assert {row[0]: row[1] for row in result} == Counter(
        r["logged_at"].date() for r in records if r["logged_at"]
    )
    for day, _, *estimated in result:
        start_dates = (day, day - timedelta(days=6))
        exact = [
            _count_distinct(records, field, start, day)
            for start in start_dates
            for field in ("ip_address", "user_name")
        ]
        assert estimated == pytest.approx(exact, rel=0.05)


def test_stored_summaries_support_arbitrary_date_ranges(spark, crowd_dir, tmp_path):
    for date_filter in ("day(logged_at) <= 7", "day(logged_at) >= 7"):
        estimates.store_client_summaries(
            request_logs(spark, crowd_dir).filter(date_filter), str(tmp_path)
        )
    date_range = date(2025, 3, 2), date(2025, 3, 9)
    estimated = estimates.estimate_clients_between(
        estimates.open_client_summary_table(spark, str(tmp_path)).read(), *date_range
    ).first()
    exact = _count_distinct(
        read_table_rows(crowd_dir, "request_logs"), "ip_address", *date_range
    )
    assert (estimated.addresses, estimated.users) == pytest.approx((exact, 3), rel=0.05)


def test_latency_percentiles_are_within_rank_error_bound(spark, crowd_dir):
    records = [
        r
        for r in read_table_rows(crowd_dir, "request_logs")
        if r["logged_at"] and r["response_time"] is not None
    ]
    result = collect_tuples(queries.approx_latency_percentiles(spark, crowd_dir))
    assert {row[0] for row in result} == {
        None,
        *[r["logged_at"].date() for r in records],
    }
    for day, count, *estimated in result:
        latencies = sorted(
            r["response_time"] for r in records if day in (None, r["logged_at"].date())
        )
        assert count == len(latencies)
        for quantile, value in zip((0.5, 0.9, 0.99), estimated):
            assert (
                latencies[math.floor((quantile - 0.002) * count) - 1]
                <= value
                <= latencies[math.ceil((quantile + 0.002) * count)]
            )


def test_heavy_hitters_respect_frequency_threshold_and_error_bound(spark, crowd_dir):
    result = collect_tuples(queries.approx_heavy_hitters(spark, crowd_dir))
    assert {(field, total) for field, _, _, total in result} == {("endpoint", 60_000)}
    expected = {"/big": 9_000, "/just-in": 300, "": 300}
    assert {item: count for _, item, count, _ in result} == pytest.approx(
        expected, abs=60
    )
