"""Test helpers for comparing results and reading tables without Spark."""

import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema


def read_rows(data_dir, table):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def current_listings(data_dir):
    rows = sorted(
        read_rows(data_dir, "listings"),
        key=lambda row: (row["last_scraped"] or date.min, row["row_id"]),
    )
    return {row["id"]: row for row in rows if row["id"] is not None}


def current_reviews(data_dir):
    rows = sorted(read_rows(data_dir, "reviews"), key=lambda row: row["row_id"])
    return {row["id"]: row for row in rows if row["id"] is not None}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame or list has the expected rows in any order, with a 1e-9 relative float tolerance."""
    actual = actual if isinstance(actual, list) else actual.collect()
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} among {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's schema and rows match the result of running `sql` in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(df, expected.to_pylist())


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
