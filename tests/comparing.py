"""Helpers for comparing Spark results against expected rows and DuckDB queries."""

import math
from datetime import datetime, timezone

import duckdb

from floorpulse.sources.tables import TABLE_SCHEMAS, table_path


def plain(value):
    """Convert a datetime to epoch seconds; return other values unchanged."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).timestamp()
    return value


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps converted to epoch seconds."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [
        [plain(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(zip(*values), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(query)
        return result.columns, [tuple(map(plain, row)) for row in result.fetchall()]


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_duckdb_query(query, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(collect_sorted_rows(df), expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-13, abs_tol=1e-7)
    return got == wanted


def _row_sort_key(row):
    def value_sort_key(value):
        if isinstance(value, (int, float)) and not math.isnan(value):
            return 0, round(value + 1e-7 / 3, 5), ""
        return 1, 0, repr(value)

    return [value_sort_key(value) for value in row]
