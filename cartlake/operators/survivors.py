"""Deterministic deduplication by key, independent of row order, duplicate count and partitioning.

Uses an aggregate rather than a window: partial aggregation runs before the shuffle, so even a
heavily skewed key shuffles only one row per task. Spark uses a sort-based aggregate here and
compares the first key column fastest, so callers should list the most selective key first.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def _nulls_last(columns: Sequence[str]) -> list[str]:
    return [f"{name} IS NULL AS _no_{name}, {name}" for name in columns]


def row_order(columns: Sequence[str], carried: Sequence[str] = ()) -> Column:
    """Build a struct sort key that orders by ``columns``, ascending with nulls last.

    ``carried`` columns are functionally dependent on ``columns``, so including them does not affect the order.
    """
    return expr(f"struct({', '.join([*_nulls_last(columns), *carried])})")


def latest_first_order(date_col: str, columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by ``date_col`` descending, then by ``columns`` as in ``row_order``."""
    fields = [f"-unix_date({date_col}) AS _age", date_col, *_nulls_last(columns)]
    return expr(f"struct({', '.join(fields)})")


def struct_field_exprs(struct_col: str, field_names: Sequence[str]) -> list[str]:
    """Return expressions that select the given fields of a struct column."""
    return [f"{struct_col}.{name}" for name in field_names]


def required_sort_columns(
    order_by: Sequence[str], selected_columns: Collection[str]
) -> list[str]:
    """Return the prefix of ``order_by`` that ends at the last selected column.

    Rows that tie on this prefix produce the same output, so the remaining columns can be pruned.
    """
    prefix_length = max(
        (
            position
            for position, name in enumerate(order_by, start=1)
            if name in selected_columns
        ),
        default=0,
    )
    return list(order_by[:prefix_length])


def first_rows_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` and ``carried`` from the first row per key, as sorted by ``row_order``."""
    deduplicated_df = df.groupBy(*keys).agg(
        F.min(row_order(columns, carried)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *keys, *struct_field_exprs("_row", [*columns, *carried])
    )


def latest_rows(
    df: DataFrame, keys: Sequence[str], date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``date_col`` and ``columns`` from the latest row per key, breaking ties by ``columns`` ascending."""
    deduplicated_df = df.groupBy(*keys).agg(
        F.min(latest_first_order(date_col, columns)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *keys, *struct_field_exprs("_row", [date_col, *columns])
    )
