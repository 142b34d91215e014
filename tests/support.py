"""Test data builders and result comparison helpers. All rows built here are synthetic."""

import hashlib
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from adtally.schedule import RunInstant
from adtally.sources.tables import SCHEMAS

RUN = RunInstant.parse("2025-01-05T07:50:00")
NOW = RUN.unixtime

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
}


def device(label):
    """Return a valid, deterministic device ID for any label."""
    return hashlib.sha256(str(label).encode()).hexdigest()[:32]


def make_impression(**overrides):
    """Build an impression that is eligible for the default run, then apply ``overrides``."""
    return {
        "ifa": device(0),
        "exchange": "unity",
        "ad_placement": "banner",
        "ad_format_type": "display",
        "app_id": "example.app",
        "activity": "acquisition",
        "traffic_type": "modelled",
        "request_unixtime": NOW - 60,
        "publisher_type": "app",
        "os": "ios",
        "partition_date": "2025-01-05",
        "request_id": 1,
        "price_micros": 100,
    } | overrides


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is a table name or a DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def normalize_rows(rows):
    """Return rows as sorted tuples. The sort is null-safe and skips floats, which may be noisy."""

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    return normalize_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and b is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def assert_matches_sql(actual_df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "the tables give this plan nothing to do"
    assert_same_rows(actual_df.collect(), expected_rows)


def compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def list_file_mtimes(directory):
    """Map each file path to its modification time, excluding local ``.crc`` checksum files."""
    paths = Path(str(directory).removeprefix("file:")).rglob("*")
    return {
        p: p.stat().st_mtime_ns for p in paths if p.is_file() and p.suffix != ".crc"
    }
