"""Upsert gold snapshots into the stored star schema, dimensions first, in a single commit.

Rows are never deleted. Dimension updates overwrite all attributes, even with nulls. Fact updates overwrite
only the seven updatable columns, and fact rows with an unknown customer, product or seller are rejected.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, when

from cartlake.entities import INGESTION_DATE
from cartlake.frames import union_all
from cartlake.layers.gold import list_gold_dates, read_gold
from cartlake.operators.joins import flag_by_keys, join_lookup_results
from cartlake.operators.merge import FIRST_LOADED, LAST_LOADED
from cartlake.operators.survivors import first_rows_by_key
from cartlake.parallel import run_each, run_together
from cartlake.sources.scratch import materialize, observed, temporary_scratch
from cartlake.sources.slices import as_date
from cartlake.tables import COMPRESSION, DIMENSIONS, FACT, Table
from cartlake.warehouse.store import UpsertCounts, Warehouse

log = logging.getLogger(__name__)

# Reasons to reject a fact row, evaluated after key resolution. An unknown zip code is allowed.
REJECTION_RULES = {
    "null_item_id": "order_item_id IS NULL",
    "unknown_customer": "customer_key IS NULL",
    "unknown_product": "product_key IS NULL",
    "unknown_seller": "seller_key IS NULL",
}
IS_REJECTED = " OR ".join(REJECTION_RULES.values())
IS_ACCEPTED = f"NOT ({IS_REJECTED})"

# The ids and zip codes of a gold fact row, which the warehouse stores as surrogate keys.
NATURAL_KEY_COLUMNS = [fk.gold_column for fk in FACT.resolved_links]

_RESOLVED_KEYS = [fk.column for fk in FACT.resolved_links]
_REQUIRED_KEYS = ("customer_key", "product_key", "seller_key")


class LoadResult(NamedTuple):
    """Row counts from loading one table. Duplicate fact keys count once, except in ``input_rows``."""

    table_name: str
    input_rows: int
    rejected: int
    inserted: int
    updated: int
    unchanged: int
    total_rows: int


def load_warehouse(
    spark: SparkSession,
    gold_dir: str,
    warehouse_dir: str,
    day: date | str | None = None,
    overwrite: Sequence[str] | None = None,
) -> list[LoadResult]:
    """Load all gold snapshots, or only the one for ``day``, creating the tables if needed.

    The load is atomic across all six tables and idempotent for each date.
    ``overwrite`` overrides the list of fact columns that are updated for existing items.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    days = [as_date(day)] if day else list_gold_dates(spark, gold_dir)
    return commit_loads(warehouse, load_dates(warehouse, gold_dir, days, overwrite))


def commit_loads(
    warehouse: Warehouse, results_by_date: Mapping[date, Sequence[LoadResult]]
) -> list[LoadResult]:
    """Commit the loads to make them visible to readers, then log and return their results in order."""
    warehouse.commit()
    if not results_by_date:
        log.warning("gold has no rows, so the warehouse stays as it is")
    for day, results in results_by_date.items():
        for result in results:
            log.info("loaded %s: %s", day, result)
    return [result for results in results_by_date.values() for result in results]


def load_dates(
    warehouse: Warehouse,
    gold_dir: str,
    days: Sequence[date],
    overwrite: Sequence[str] | None = None,
) -> dict[date, list[LoadResult]]:
    """Upsert the gold snapshots for ``days`` in chronological order. The caller must commit."""
    days = sorted(days)
    dimension_results = load_dimensions(warehouse, gold_dir, days)
    fact_results = load_facts(warehouse, gold_dir, days, overwrite)
    return {day: [*dimension_results[day], fact_results[day]] for day in days}


def load_facts(
    warehouse: Warehouse,
    gold_dir: str,
    days: Sequence[date],
    overwrite: Sequence[str] | None = None,
) -> dict[date, LoadResult]:
    """Upsert the fact rows for ``days`` in the given order. Their dimensions must already be loaded.

    Keys for all dates are resolved in one pass using point-in-time lookups, so catching up on
    several dates gives the same result as loading them individually.
    """
    gold_df = read_gold(warehouse.spark, gold_dir, FACT.name).filter(
        col(INGESTION_DATE).isin(days)
    )
    with temporary_scratch(warehouse.spark):
        partition_by = INGESTION_DATE if len(days) > 1 else None
        resolved_df = resolve_surrogate_keys(
            warehouse,
            with_load_dates(gold_df),
            partition_by,
            spared=NATURAL_KEY_COLUMNS,
        )
        return {
            day: load_fact(
                warehouse,
                resolved_df.filter(col(INGESTION_DATE) == day),
                day,
                overwrite,
            )
            for day in days
        }


def materialize_with_row_ids(source_df: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``_row`` id. Ids are negative to avoid collisions with gold row ids."""
    numbered_df = source_df.selectExpr(
        "*", "-1 - monotonically_increasing_id() AS _row"
    )
    return materialize(numbered_df, "offered", compression=COMPRESSION)


def resolve_surrogate_keys(
    warehouse: Warehouse,
    source_df: DataFrame,
    partition_by: str | None = None,
    spared: Sequence[str] = (),
) -> DataFrame:
    """Materialize fact rows with surrogate keys resolved as of their load date, ``first_loaded``.

    ``has_rivals`` is true if the item may have a duplicate in the same load, and null otherwise.
    The ``spared`` columns are preserved in those rows and in rejected rows, but may be null elsewhere.
    Input that is already stored with a unique ``_row`` id skips the initial write that assigns one.
    """
    df = (
        source_df
        if "_row" in source_df.columns
        else materialize_with_row_ids(source_df)
    )
    lookup_results = {}
    for column, gold_column, _ in FACT.resolved_links:
        # Spark infers this filter for only one of a lookup's two uses below, which would prevent shuffle reuse.
        ids_df = df.filter("_row IS NOT NULL").select("_row", FIRST_LOADED, gold_column)
        lookup_results[column] = warehouse.resolve_keys(
            ids_df, FIRST_LOADED, filtered=_REQUIRED_KEYS
        ).select("_row", column)
    unmatched_df = union_all(
        lookup_results[key].filter(isnull(key)).select("_row") for key in _REQUIRED_KEYS
    )
    flagged_df = flag_by_keys(
        _with_duplicate_flag(df), unmatched_df, ["_row"], "_may_lack_key"
    )
    needs_full_row = expr(
        f"has_rivals OR _may_lack_key OR {REJECTION_RULES['null_item_id']}"
    )
    sparse_df = flagged_df.withColumns(
        {name: when(needs_full_row, col(name)) for name in spared}
    ).drop("_may_lack_key")
    resolved_df = join_lookup_results(sparse_df, "_row", list(lookup_results.values()))
    return materialize(resolved_df.drop("_row"), "resolved", partition_by, COMPRESSION)


def _with_duplicate_flag(df: DataFrame) -> DataFrame:
    """Flag possible duplicates in ``has_rivals``, shuffling only a hash of the item key and load date."""
    hashed_df = df.selectExpr(
        "*", f"xxhash64({', '.join(FACT.key)}, {FIRST_LOADED}) AS _item"
    )
    flagged_df = flag_by_keys(
        hashed_df,
        hashed_df.groupBy("_item").count().filter("count > 1"),
        ["_item"],
        "_is_repeated",
    )
    return flagged_df.selectExpr(
        *df.columns, "IF(_is_repeated, true, NULL) AS has_rivals"
    )


def load_dimensions(
    warehouse: Warehouse, gold_dir: str, days: Sequence[date]
) -> dict[date, list[LoadResult]]:
    """Upsert the dimensions for ``days`` in the given order. The five tables are independent and load in parallel."""

    def load_table(table: Table) -> list[LoadResult]:
        gold_df = read_gold(warehouse.spark, gold_dir, table.name)
        return [
            load_dimension(warehouse, table, gold_df.filter(col(INGESTION_DATE) == day))
            for day in days
        ]

    warehouse.create_tables()
    table_results = run_each(warehouse.spark, load_table, DIMENSIONS)
    return {day: list(results) for day, results in zip(days, zip(*table_results))}


def load_dimension(
    warehouse: Warehouse, table: Table, batch_df: DataFrame
) -> LoadResult:
    """Upsert one date's rows of a gold dimension. An empty batch logs a warning and leaves the table unchanged."""
    upsert_counts = warehouse.upsert(table, with_load_dates(batch_df))
    return _build_load_result(warehouse, table, sum(upsert_counts), 0, upsert_counts)


def load_fact(
    warehouse: Warehouse,
    resolved_df: DataFrame,
    day: date,
    overwrite: Sequence[str] | None,
) -> LoadResult:
    """Upsert accepted rows from ``resolve_surrogate_keys`` and replace the quarantine for ``day`` with its rejects."""

    def upsert() -> UpsertCounts:
        return warehouse.upsert(
            FACT, _deduplicate_accepted_rows(resolved_df), overwrite
        )

    def quarantine() -> dict[str, int]:
        batch_df = resolved_df.filter(col(INGESTION_DATE) == day).select(
            *FACT.columns, *_RESOLVED_KEYS
        )
        observed_df, observation = observed(
            batch_df, rows=count("*"), refused=expr(f"count_if({IS_REJECTED})")
        )
        warehouse.rejects.replace_slice(day, get_rejected_rows(observed_df))
        return observation.get

    upsert_counts, metrics = run_together(warehouse.spark, upsert, quarantine)
    return _build_load_result(
        warehouse, FACT, metrics["rows"], metrics["refused"], upsert_counts
    )


def _build_load_result(
    warehouse: Warehouse,
    table: Table,
    input_rows: int,
    rejected: int,
    counts: UpsertCounts,
) -> LoadResult:
    if not input_rows:
        log.warning("the batch has no rows for %s, which stays as it is", table.name)
    return LoadResult(
        table.name, input_rows, rejected, *counts, warehouse.row_count(table)
    )


def with_load_dates(df: DataFrame) -> DataFrame:
    """Add ``first_loaded`` and ``last_loaded``, both set to the row's ingestion date."""
    return df.selectExpr(
        "*", f"{INGESTION_DATE} AS {FIRST_LOADED}", f"{INGESTION_DATE} AS {LAST_LOADED}"
    )


def _deduplicate_accepted_rows(resolved_df: DataFrame) -> DataFrame:
    """Keep the first accepted row for each item, sorting by the gold columns in schema order.

    Retried rows have a null ``last_loaded``, so they sort last, oldest batch first.
    """
    sort_columns = [
        LAST_LOADED,
        INGESTION_DATE,
        *(name for name in FACT.columns if name not in FACT.key),
    ]
    accepted_df = resolved_df.filter(IS_ACCEPTED)
    deduped_df = first_rows_by_key(
        accepted_df.filter("has_rivals"),
        FACT.key,
        sort_columns,
        carried=[FIRST_LOADED, *_RESOLVED_KEYS],
    )
    return (
        accepted_df.filter("has_rivals IS NULL")
        .selectExpr(*deduped_df.columns)
        .union(deduped_df)
    )


def get_rejected_rows(resolved_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with a flag for each rejection reason and without their surrogate keys."""
    flags = {name: expr(rule) for name, rule in REJECTION_RULES.items()}
    return resolved_df.filter(IS_REJECTED).withColumns(flags).drop(*_RESOLVED_KEYS)
