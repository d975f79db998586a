"""Tests that reports scan their input only once, even when they use it in several computations."""

from datetime import datetime, timedelta

import pytest

from loglantern.operators.ranking import exact_percentiles
from loglantern.reports.visits import address_sessions
from tests.support import make_logs_df

REQUESTS = [
    {
        "logged_at": datetime(2025, 3, 1) + timedelta(minutes=7 * n),
        "ip_address": f"10.0.0.{n % 3}",
        "user_name": f"user{n % 5}",
        "response_time": n,
    }
    for n in range(40)
]


def medians(logs):
    return exact_percentiles(logs, ["ip_address"], "response_time", {"median": 50})


@pytest.mark.parametrize("report", [address_sessions, medians])
def test_report_scans_input_once(spark, as_if_huge, report):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    logs = make_logs_df(spark, REQUESTS)
    assert len(report(logs.mapInArrow(count_rows, logs.schema)).collect()) == 3
    assert rows_read.value == len(REQUESTS)
