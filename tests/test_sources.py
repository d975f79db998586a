"""Tests for JSON Lines I/O and the keyed table."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from loglantern.errors import InputError
from loglantern.reports import panels
from loglantern.sources.json_lines import (
    cast_to_log_schema,
    open_logs,
    publish_logs,
    read_logs,
    read_logs_inferred,
    write_logs,
)
from loglantern.sources.keyed_table import KeyedTable
from loglantern.sources.tables import local_table, table_path
from tests.support import (
    assert_same_rows,
    make_logs_df,
    read_table_rows,
    collect_tuples,
)

# Synthetic data; the last line is deliberately truncated.
MIXED_LINES = """{"timestamp": "2025-03-09 02:30:00", "status_code": "404", "response_time": 10, "label": 1}

{"timestamp": "not a time", "status_code": 500}
{"status_code": "4xx", "response_time": 30, "label": null}
{broken
"""


def test_write_logs_omits_nulls_and_does_not_shift_timestamps(spark, tmp_path):
    record = {
        "logged_at": datetime(2025, 3, 9, 2, 30, 1, 999),
        "user_name": ' Zoë "x"\n',
        "status_code": "404",
    }
    write_logs(make_logs_df(spark, [record]), str(tmp_path / "new" / "logs"))
    (line,) = [
        line
        for path in tmp_path.glob("new/logs/*.json")
        for line in path.read_text("utf-8").splitlines()
    ]
    expected = {
        "log_id": 1,
        "timestamp": "2025-03-09 02:30:01",
        "user": ' Zoë "x"\n',
        "status_code": "404",
    }
    assert list(json.loads(line).items()) == list(expected.items())


def test_publish_logs_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        published_df = publish_logs(
            spark, table_path(awkward_dir, "request_logs"), str(tmp_path / "logs")
        )
    assert published_df.count() == len(read_table_rows(awkward_dir, "request_logs"))


@pytest.mark.parametrize(
    "line",
    [
        "{broken",
        '{"label": 1} tail',
        '{"label": 1}{"label": 0}',
        "[{}]",
        '{"label": "1"}',
    ],
)
def test_strict_read_fails_on_malformed_line_even_when_only_counting(
    spark, tmp_path, line
):
    (tmp_path / "day.json").write_text(f"{{}}\n \t\n{line}\n")
    with pytest.raises(PySparkException, match="Bad JSON record in .*day.json"):
        read_logs(spark, str(tmp_path)).count()


def test_inferred_read_keeps_malformed_line_as_corrupt_record(spark, tmp_path):
    (tmp_path / "day.json").write_text(MIXED_LINES)
    logs_df = read_logs_inferred(spark, str(tmp_path))
    expected = [("404", None), ("500", None), ("4xx", None), (None, "{broken")]
    assert_same_rows(
        collect_tuples(logs_df.select("status_code", "_corrupt_record")), expected
    )


def test_panels_support_permissive_read(spark, tmp_path):
    (tmp_path / "day.json").write_text(MIXED_LINES)
    logs_df = cast_to_log_schema(read_logs_inferred(spark, str(tmp_path)))
    assert collect_tuples(panels.error_frequency(logs_df)) == [
        ("404", 1),
        ("4xx", 1),
        ("500", 1),
    ]
    assert collect_tuples(panels.traffic_by_hour(logs_df)) == [(2, 1), (None, 3)]
    assert collect_tuples(panels.response_time_stats(logs_df)) == [(20.0, 30, 10)]


def test_open_logs_assigns_unique_ids_and_omits_missing_fields(spark, tmp_path):
    (tmp_path / "day.json").write_text('{"user": "a"}\n\n{"user": "a"}\n{"label": 1}\n')
    logs_df = open_logs(spark, str(tmp_path))
    assert logs_df.columns == ["log_id", "user_name", "label"]
    assert logs_df.select("log_id").distinct().count() == 3


def test_open_logs_raises_on_missing_folder_or_malformed_line(spark, tmp_path):
    with pytest.raises(InputError, match="Cannot read"):
        open_logs(spark, str(tmp_path / "absent"))
    (tmp_path / "day.json").write_text(MIXED_LINES)
    with pytest.raises(InputError, match="Bad JSON record"):
        open_logs(spark, str(tmp_path))


def test_write_logs_refuses_to_overwrite_unrelated_data(spark, tmp_path):
    logs_df = make_logs_df(spark, [{}])
    logs_df.write.parquet(str(tmp_path / "table"))
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "table", tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="Will not replace"):
            write_logs(logs_df, str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "name string, n int", ("name",), fold_every=2
    )
    changes = [
        ({"a": 1, "c": 1, None: 1}, []),
        ({"b": 2}, ["a"]),
        ({None: 3}, ["c"]),
        ({"a": 4}, ["a", "b"]),
        ({}, [None]),
        ({}, []),
        ({"b": 7}, []),
    ]
    expected = {}
    for version, (upserts, deleted_keys) in enumerate(changes):
        previous_rows = list(expected.items())
        expected = {
            name: n for name, n in expected.items() if name not in deleted_keys
        } | upserts
        deletes_df = local_table(
            spark, [(name,) for name in deleted_keys], "name string"
        )
        table.upsert(
            version, local_table(spark, upserts.items(), table.schema), deletes_df
        )
        assert_same_rows(collect_tuples(table.read()), list(expected.items()))
        assert_same_rows(collect_tuples(table.read(version)), previous_rows)
    retained_folders = sorted(
        path.name
        for path in tmp_path.glob("[0-9]*")
        if str(path) not in table.expired_folders()
    )
    assert [tuple(map(int, name.split("-")[:2])) for name in retained_folders] == [
        (0, 3),
        (4, 5),
        (6, 6),
    ]


def test_keyed_table_reads_latest_committed_attempt_and_rejects_stale_version(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "name string")

    def upsert_row(version, name):
        table.upsert(version, local_table(spark, [(name,)], table.schema))

    upsert_row(0, "settled")
    upsert_row(1, "first attempt")
    upsert_row(1, "second attempt")
    monkeypatch.setattr("loglantern.sources.files.create_marker", lambda *_: None)
    upsert_row(1, "unfinished attempt")
    upsert_row(2, "unfinished version")
    assert (table.next_version(), sorted(collect_tuples(table.read()))) == (
        2,
        [("second attempt",), ("settled",)],
    )
    with pytest.raises(InputError, match="already past"):
        upsert_row(0, "too late")


def test_keyed_table_avoids_directory_listing_and_prunes_by_date(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), "at timestamp_ntz", fold_every=3, period=("at", "at")
    )
    for version in range(8):
        table.upsert(
            version,
            local_table(spark, [(datetime(2025, 3, version + 1),)] * 10, table.schema),
        )
        monkeypatch.setattr(
            "loglantern.sources.files.names_in",
            lambda *_: pytest.fail("The table was listed."),
        )
    assert len(json.loads((tmp_path / "_MANIFEST").read_text())["folders"]) <= 5
    recent_df = table.read(dates=[date(2025, 3, 8), date(2025, 3, 20)])
    assert len(recent_df.collect()) == 10
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 10

    monkeypatch.undo()
    (tmp_path / "_MANIFEST").write_text('{"since": 6, "fol')
    assert table.read().count() == 80
