"""Helpers for inspecting Spark results and comparing them with DuckDB results."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from tierpay.sources.schemas import TABLE_SCHEMAS


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row for order-independent comparison. Only floats are rounded."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    )


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    result = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(result) == len(rows), f"{keys} repeats"
    return result


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of the requesting module's selected tests that use the fixture."""
    return [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result is non-empty and has the same columns and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        expected = to_multiset(relation.fetchall())
    actual = to_multiset(result_df)
    assert expected, "the comparison is empty"
    assert (
        actual == expected
    ), f"only in Spark: {list(actual - expected)[:3]}; only in SQL: {list(expected - actual)[:3]}"
