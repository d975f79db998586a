"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from loglantern.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name, rows):
    """Build an Arrow table with the named schema from tuples or dicts. Missing columns are null."""
    columns = [
        column.split() for column in TABLE_SCHEMAS[name].replace("`", "").split(", ")
    ]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def with_log_ids(records):
    return [{**record, "log_id": log_id} for log_id, record in enumerate(records, 1)]


def make_logs_df(spark, records):
    return make_df(spark, "request_logs", with_log_ids(records))


def make_lines_df(spark, lines):
    return make_df(
        spark,
        "log_lines",
        [(line_no, 1, line_no, line) for line_no, line in enumerate(lines, 1)],
    )


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def append_table_file(folder, name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, preserving row order and avoiding time zone conversion."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df, data_dir, statement):
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types or any(
        map(pa.types.is_list, actual.schema.types)
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
