"""Helpers for comparing Spark results with each other and with DuckDB query results."""

from collections.abc import Iterable, Sequence
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# These columns have implementation-defined values, so the reference SQL omits them.
SURROGATE_KEYS = {
    "location_key",
    "customer_key",
    "seller_key",
    "product_key",
    "order_item_sk",
}
IGNORED_COLUMNS = SURROGATE_KEYS | {"check_name"}


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-11, abs_tol=1e-10)
    return type(one) is type(other) and one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``df`` matches the SQL result and has positive, unique surrogate keys. Return the row count."""
    column_names, expected = run_sql(data_dir, sql)
    table = df.toArrow()
    assert [name for name in df.columns if name not in IGNORED_COLUMNS] == column_names
    for name in SURROGATE_KEYS.intersection(df.columns):
        keys = table[name].to_pylist()
        assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
    assert_same_rows(
        (tuple(row.values()) for row in table.select(column_names).to_pylist()),
        expected,
    )
    return len(expected)
