"""Helpers for building input tables and comparing results."""

import math
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tilltrail.cross_checks import load_sql
from tilltrail.plans.sizing import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tilltrail.sources.tables import SCHEMAS, get_table_path

# Shortly before a day boundary, a week boundary and the start of DST in the test session's time zone.
START_TIME = datetime(2024, 3, 9, 22, 0)

LOW_LIMITS_CONF = {
    MAX_GROUP_ROWS: "4",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema, rows):
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], dtype)
            for index, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, list(rows)), schema)


def create_lines_df(spark, lines):
    """Create a DataFrame of lines, using each line's index as its ``line_id``."""
    return create_df(spark, "line_id bigint, line string", enumerate(lines))


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(SCHEMAS[name], rows), path)


def write_tables(folder, **tables):
    """Write all tables to a data directory, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(get_table_path(folder, name), name, tables.get(name, []))
    return str(folder)


def timestamp_at(second):
    """Return ``START_TIME`` offset by the given number of seconds."""
    return START_TIME + timedelta(seconds=second)


def make_log_line(
    second=0,
    ip="10.0.0.1",
    resource="/",
    status=200,
    method="GET",
    size=10,
    user="-",
    referrer="-",
):
    timestamp = f"{timestamp_at(second):%d/%b/%Y:%H:%M:%S} +0000"
    return f'{ip} - {user} [{timestamp}] "{method} {resource} HTTP/1.1" {status} {size} "{referrer}" "agent/1.0"'


def make_log_rows(lines, arrival_second=0, first_id=1):
    """Build ``access_log`` rows that share a source file and arrival time."""
    return [
        (line_id, "web01", 1, line_id, timestamp_at(arrival_second), line)
        for line_id, line in enumerate(lines, first_id)
    ]


def run_reference_sql(name, data_dir):
    """Run a reference SQL query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(load_sql(name)).to_arrow_table()


@cache
def sql_rows(name, data_dir):
    """Return a reference query's rows as dictionaries. They are cached across tests and must not be mutated."""
    return run_reference_sql(name, data_dir).to_pylist()


def collect_sorted(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_df_matches(df, expected_table):
    """Assert that a DataFrame has the same columns and rows as an Arrow table, ignoring row order."""
    assert df.columns == expected_table.column_names
    actual_rows = collect_sorted(df)
    expected_rows = sorted(
        (tuple(row.values()) for row in expected_table.to_pylist()), key=_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, got, want)), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row):
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_equal(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return type(got) is type(want) and got == want
