"""Tests for line validation, schema inference and stores updated incrementally from uploads."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from loglantern.functions.json_text import is_object
from loglantern.ingest import sql
from loglantern.ingest.daily_counts import DailyCounts
from loglantern.ingest.discovery import infer_schema
from loglantern.ingest.lines import (
    validate_lines,
    deduplicate_dated_records,
    ingest_lines,
)
from loglantern.ingest.uploads import LineStore
from loglantern.sources import files
from loglantern.sources.tables import read_table, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_lines_df,
    physical_plan,
    read_table_rows,
    collect_tuples,
    write_tables,
)

# Synthetic lines, most of them intentionally invalid.
EXPECTED_VERDICTS = {
    "{}": "loaded",
    ' {"label": null, "timestamp": null, "other": {"a": 1, "a": 2}}\t': "loaded",
    '{"Label": "x", "bytes_sent": 9223372036854775807, "label": -2147483648}': "loaded",
    '{"timestamp": "2024-02-29 23:59:59"}': "loaded",
    "null": "not_json",
    '"text"': "not_json",
    "[{}]": "not_json",
    "{}{}": "not_json",
    "{},{}": "not_json",
    '{}],"seal":0}': "not_json",
    '{"label":1}],"x":[': "not_json",
    '{"user":"a"}],"found":[{"user":"b"}': "not_json",
    '{"user":"a"}]},"found":{"0":[{"user":"b"}': "not_json",
    '{"pool": "blue"}, "label": 0}': "not_json",
    "{'label': 1}": "not_json",
    '{"label": 1,}': "not_json",
    '{"other": NaN}': "not_json",
    '{"label": 01}': "not_json",
    '{"label": "x", "user": "cut': "not_json",
    " ": "not_json",
    '{"timestamp": "2025-02-29 10:00:00"}': "bad_timestamp",
    '{"timestamp": "2025-03-01 24:00:00"}': "bad_timestamp",
    '{"timestamp": "2025-03-01 10:00:60"}': "bad_timestamp",
    '{"timestamp": "2025-3-1 10:00:00"}': "bad_timestamp",
    '{"timestamp": "2025-03-01 10:00:00\\n"}': "bad_timestamp",
    '{"timestamp": 1741000000, "label": "x"}': "bad_timestamp",
    '{"response_time": "207"}': "bad_number",
    '{"response_time": ""}': "bad_number",
    '{"response_time": 2.0}': "bad_number",
    '{"response_time": 1e2}': "bad_number",
    '{"bytes_sent": 9223372036854775808}': "bad_number",
    '{"label": 2147483648}': "bad_number",
    '{"label": true}': "bad_number",
    '{"label": [1]}': "bad_number",
}


def test_validate_lines_assigns_expected_verdicts(spark):
    validated = validate_lines(make_lines_df(spark, [*EXPECTED_VERDICTS, "", " \t "]))
    assert (
        dict(collect_tuples(validated.select("line", "verdict"))) == EXPECTED_VERDICTS
    )


def _is_json_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_validation_of_fuzzed_lines_matches_strict_parser(spark):
    rng = random.Random(11)
    valid_line = '{"user": "a\\"\\u00e9", "x": {"y": [1, -2.5e3, null, {}]}, "label": 10, "device": [true]}'
    lines = set()
    while len(lines) < 4_000:
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\ 0e.-+/\t'])
                + line[pos + rng.choice([0, 1, 1, 6]) :]
            )
        lines.add(line)
    lines_df = make_lines_df(spark, lines)
    verdicts = dict(collect_tuples(validate_lines(lines_df).select("line", "verdict")))
    accepted = set(filter(_is_json_object, lines))
    assert {line for line in lines if verdicts[line] != "not_json"} == accepted
    assert {
        row.line for row in lines_df.filter(is_object(lines_df.line)).collect()
    } == accepted
    key_counts = Counter(key for line in accepted for key in json.loads(line))
    inferred_counts = dict(
        collect_tuples(infer_schema(lines_df).select("field", "present"))
    )
    assert inferred_counts == {**key_counts, "_corrupt_record": len(lines - accepted)}


def test_string_fields_are_unescaped_and_non_strings_become_compact_json(spark):
    line = (
        '{"timestamp": "2025-03-09 02:30:00", "\\u0075ser": " \\u00c9\\" ", '
        '"status_code": 500, "device": {"a": [1, true]}}'
    )
    fields = validate_lines(make_lines_df(spark, [line])).select(
        "logged_at", "user_name", "status_code", "device"
    )
    assert collect_tuples(fields) == [
        (datetime(2025, 3, 9, 2, 30), ' É" ', "500", '{"a":[1,true]}')
    ]


def test_infer_schema_distinguishes_types_and_uses_last_duplicate_key(spark):
    lines = [
        '{"big": 123456789012345678901234567890, "whole": 1.0, "exp": 1e3, "quoted": "7", "twice": "x", "twice": 2}',
        '{"big": -0, "whole": 2, "looks": "{}", "a\\" b": true, "nested": {"k": 1, "k": 2}, "mixed": [], "": ""}',
        '{"mixed": {}, "gone": 1, "gone": null}',
        '{"cut": ',
        " ",
    ]
    expected = [
        ("big", "integer", 2, 2),
        ("whole", "number", 2, 2),
        ("exp", "number", 1, 1),
        ("quoted", "string", 1, 1),
        ("twice", "integer", 1, 1),
        ("looks", "string", 1, 1),
        ('a" b', "boolean", 1, 1),
        ("nested", "object", 1, 1),
        ("mixed", "string", 2, 2),
        ("", "string", 1, 1),
        ("gone", "string", 1, 0),
        ("_corrupt_record", "string", 1, 1),
    ]
    assert_same_rows(
        collect_tuples(infer_schema(make_lines_df(spark, lines))), expected
    )


def test_ingest_deduplicates_across_overlapping_and_repeated_runs(
    spark, awkward_dir, tmp_path
):
    lines = read_table_rows(awkward_dir, "log_lines")
    table_dir = str(tmp_path / "logs")
    quarantine_dir = str(tmp_path / "quarantine")
    # Redirect the first run's quarantine output to simulate a failure before it was written.
    subset_path = table_path(write_tables(tmp_path, log_lines=lines[:200]), "log_lines")
    ingest_lines(spark, subset_path, table_dir, str(tmp_path / "lost"))
    for _ in range(2):
        ingested = ingest_lines(
            spark, table_path(awkward_dir, "log_lines"), table_dir, quarantine_dir
        )
    assert_matches_sql(ingested, awkward_dir, sql.INGEST_LOG_LINES)
    assert (tmp_path / "logs" / "log_date=2025-03-09").is_dir()
    plan = physical_plan(
        deduplicate_dated_records(
            validate_lines(read_table(spark, awkward_dir, "log_lines"))
        )
    )
    assert "Sort" not in plan and plan.count("Exchange") == 1
    quarantined = collect_tuples(
        spark.read.parquet(quarantine_dir).select("line_id", "line")
    )
    assert quarantined and set(quarantined) <= {
        (row["line_id"], row["line"]) for row in lines
    }


STORES = [(LineStore, sql.MERGE_UPLOADS), (DailyCounts, sql.REFRESH_DAILY_COUNTS)]


@pytest.mark.parametrize(("kind", "statement"), STORES, ids=["lines", "counts"])
def test_store_converges_after_out_of_order_repeated_and_interrupted_runs(
    spark, awkward_dir, tmp_path, monkeypatch, kind, statement
):
    uploads = read_table_rows(awkward_dir, "log_uploads")
    random.Random(8).shuffle(uploads)
    store = kind(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_dir, "log_lines")
    store.apply(make_df(spark, "log_uploads", uploads[:5]), lines_df)
    rows_before_interrupt = collect_tuples(store.read())

    markers, create_marker = [], files.create_marker

    def interrupt_before_second_marker(session, path):
        if markers:
            raise KeyboardInterrupt
        markers.append(create_marker(session, path))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_marker", interrupt_before_second_marker)
        store.apply(make_df(spark, "log_uploads", uploads), lines_df)
    assert_same_rows(collect_tuples(store.read()), rows_before_interrupt)

    for batch in (uploads[9:], uploads[3:9], uploads):
        store.apply(make_df(spark, "log_uploads", batch), lines_df)
    assert_matches_sql(store.read(), awkward_dir, statement)
