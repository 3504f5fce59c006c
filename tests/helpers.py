"""Helpers for building small test inputs and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa

from playmart.operators.joins import BROADCAST_LIMIT_SETTING
from playmart.queries.dataset import APP_EVENTS, SONG_RECORDS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Make a small input behave like a large one by disabling partition coalescing and broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts; omitted columns are null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(spark, columns, rows):
    """A DataFrame whose ``columns`` are a mapping or text such as ``"id int, name string"``."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
    return spark.createDataFrame(arrow_table(columns, rows), schema)


def make_events_df(spark, rows):
    """Build a DataFrame of log events, with ``page`` defaulting to ``NextSong`` (a play)."""
    return make_df(
        spark, APP_EVENTS.columns, [{"page": "NextSong", **row} for row in rows]
    )


def make_records_df(spark, rows):
    return make_df(spark, SONG_RECORDS.columns, rows)


def to_epoch_millis(iso_timestamp):
    """Convert a UTC timestamp in ISO format to epoch milliseconds."""
    return round(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def reference_pattern_match(value, pattern):
    """Return whether a value matches a SQL LIKE pattern, comparing character by character."""
    if value is None or pattern is None:
        return False
    if pattern in ("", "\\"):
        return value == ""
    if pattern[0] == "%":
        return any(
            reference_pattern_match(value[offset:], pattern[1:])
            for offset in range(len(value) + 1)
        )
    if pattern[0] == "\\":
        return value[:1] == pattern[1] and reference_pattern_match(
            value[1:], pattern[2:]
        )
    return (
        value != ""
        and pattern[0] in ("_", value[0])
        and reference_pattern_match(value[1:], pattern[1:])
    )


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    """Like :func:`collect_rows`, but return a Counter for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, with a float tolerance for summation order."""

    def sort_key(row):
        return [
            (value is None, f"{value:.6e}" if isinstance(value, float) else value)
            for value in row
        ]

    def is_close(left, right):
        return (
            left == right
            or isinstance(left, float)
            and isinstance(right, float)
            and math.isclose(left, right)
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@cache
def _connection(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def sql_rows(data_dir, query):
    """Run a DuckDB query against a dataset directory and return its rows."""
    return _connection(data_dir).sql(query).fetchall()


def assert_matches_sql(df, data_dir, query):
    assert_table_matches_sql(df.toArrow(), data_dir, query)


def assert_table_matches_sql(table, data_dir, query):
    """Assert that an Arrow table has the same column names, column types and rows as the query result."""
    expected = _connection(data_dir).sql(query).to_arrow_table()
    assert (table.column_names, table.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in result.to_pylist()]
            for result in (table, expected)
        )
    )


def write_files(root, files):
    """Write text files from a mapping of relative paths to lines, and return the root path as a string."""
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(root)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_keys(df):
    """Execute a DataFrame and return the columns its shuffles use as hash partitioning keys."""
    keys = " ".join(re.findall(r"Exchange hashpartitioning(.*)", get_final_plan(df)))
    return set(re.findall(r"(\w+)#\d+", keys))


def get_broadcast_row_counts(df):
    """Execute a DataFrame and return the row count of each broadcast table, to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"BroadcastQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()
        )
    ]


@contextmanager
def override_conf(spark, values):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
