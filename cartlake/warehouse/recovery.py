"""Handle late-arriving dimensions by retrying items once their customer, product or seller arrives."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cartlake.entities import INGESTION_DATE, ZIP
from cartlake.frames import union_all
from cartlake.layers.gold import list_gold_dates, read_gold
from cartlake.operators.joins import lookup, split_by_keys
from cartlake.operators.merge import FIRST_LOADED, LAST_LOADED
from cartlake.parallel import run_together
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import temporary_scratch
from cartlake.sources.slices import as_date
from cartlake.tables import FACT
from cartlake.warehouse import load
from cartlake.warehouse.history import SALES_ENTITIES
from cartlake.warehouse.load import IS_ACCEPTED, IS_REJECTED, LoadResult
from cartlake.warehouse.replay import open_warehouse, temporary_gold
from cartlake.warehouse.store import Warehouse

PENDING_TABLE = "fact_order_waiting"
RELEASED_TABLE = "fact_order_released"
RELEASED_SCHEMA = (
    "order_id string, order_item_id bigint, refused_on date, ready_on date"
)


def load_with_recovery(
    spark: SparkSession,
    gold_dir: str,
    warehouse_dir: str,
    day: date | str | None = None,
    overwrite: Sequence[str] | None = None,
) -> list[LoadResult]:
    """Load the gold layer, retry pending rows, and queue newly rejected rows for retry.

    All three steps share one commit. Pending rows are insert-only and never overwrite a loaded item.
    A recovered item's ``last_loaded`` is null until the item is accepted in a regular batch.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    days = [as_date(day)] if day else list_gold_dates(spark, gold_dir)
    return load.commit_loads(
        warehouse, _load_dates(warehouse, gold_dir, days, overwrite)
    )


def _create_tables(warehouse: Warehouse) -> None:
    warehouse.create_tables()
    warehouse.create(PENDING_TABLE, FACT.gold_schema)
    warehouse.create(RELEASED_TABLE, RELEASED_SCHEMA)


def _load_dates(
    warehouse: Warehouse,
    gold_dir: str,
    days: Sequence[date],
    overwrite: Sequence[str] | None = None,
    numbered: bool = False,
) -> dict[date, list[LoadResult]]:
    _create_tables(warehouse)
    results = load.load_dimensions(warehouse, gold_dir, days)
    gold_df = read_gold(warehouse.spark, gold_dir, FACT.name, numbered)
    for day in days:
        with temporary_scratch(warehouse.spark):
            results[day].append(_load_and_retry(warehouse, gold_df, day, overwrite))
    return results


def _fill_late_arriving_zips(
    warehouse: Warehouse, df: DataFrame, day: date
) -> DataFrame:
    """Fill zips missing from a pending row's batch using customers and sellers first loaded on ``day``."""
    for entity in ("customer", "seller"):
        new_dim_df = (
            warehouse[f"dim_{entity}"]
            .filter(col(FIRST_LOADED) == day)
            .select(f"{entity}_id", ZIP)
        )
        zip_lookup_df, _ = split_by_keys(
            new_dim_df, warehouse[PENDING_TABLE], [f"{entity}_id"]
        )
        filled_zip = coalesce(f"{entity}_{ZIP}", ZIP)
        df = (
            lookup(df, zip_lookup_df, f"{entity}_id")
            .withColumn(f"{entity}_{ZIP}", filled_zip)
            .drop(ZIP)
        )
    return df


def _load_and_retry(
    warehouse: Warehouse, gold_df: DataFrame, day: date, overwrite: Sequence[str] | None
) -> LoadResult:
    """Load a date's fact rows and the pending rows in a single merge, and store those still pending."""
    is_current_batch = col(INGESTION_DATE) == day
    # Exclude pending rows from the current date so that rerunning it does not queue duplicates.
    pending_df = warehouse[PENDING_TABLE].filter(~is_current_batch)
    retry_df = _fill_late_arriving_zips(warehouse, pending_df, day).withColumn(
        FIRST_LOADED, lit(day)
    )
    if "_row" in gold_df.columns:
        retry_df = load.materialize_with_row_ids(retry_df)
    source_df = union_all(
        [load.with_load_dates(gold_df.filter(is_current_batch)), retry_df]
    )
    resolved_df = load.resolve_surrogate_keys(
        warehouse, source_df, spared=load.NATURAL_KEY_COLUMNS
    )
    # A later batch cannot fix an unparseable item id, so those rows are not retried.
    retryable_df = (
        resolved_df.filter(IS_REJECTED)
        .dropna(subset="order_item_id")
        .select(INGESTION_DATE, *FACT.columns)
    )
    released_df = resolved_df.filter(IS_ACCEPTED).filter(~is_current_batch)
    date_exprs = (f"{INGESTION_DATE} AS refused_on", f"{FIRST_LOADED} AS ready_on")
    result, _, _ = run_together(
        warehouse.spark,
        lambda: load.load_fact(warehouse, resolved_df, day, overwrite),
        lambda: warehouse.replace(PENDING_TABLE, retryable_df),
        lambda: warehouse.append(
            RELEASED_TABLE, released_df.selectExpr(*FACT.key, *date_exprs)
        ),
    )
    return result


def recovery_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per item ever queued for retry, with its first rejection date, release date and outcome."""
    _create_tables(warehouse)
    pending_df = warehouse[PENDING_TABLE].selectExpr(
        *FACT.key, f"{INGESTION_DATE} AS refused_on"
    )
    retry_history_df = union_all([warehouse[RELEASED_TABLE], pending_df])
    date_aggs = (
        F.min("refused_on").alias("first_refused"),
        F.min("ready_on").alias("ready_on"),
    )
    items_df = retry_history_df.groupBy(*FACT.key).agg(*date_aggs)
    loaded_df, _ = split_by_keys(warehouse[FACT.name], retry_history_df, FACT.key)
    return items_df.join(loaded_df, list(FACT.key), "left").selectExpr(
        *FACT.key,
        "first_refused",
        "ready_on",
        "datediff(ready_on, first_refused) AS wait_days",
        f"""CASE WHEN {LAST_LOADED} IS NOT NULL THEN 'loaded_anyway'
                 WHEN {FIRST_LOADED} IS NOT NULL THEN 'recovered'
                 ELSE 'waiting' END AS outcome""",
    )


def warehouse_late_item_recovery(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load every batch, queuing rejected items for retry, and report the outcome of each.

    Returns one row per item ever queued. The outcome is 'loaded_anyway' if a regular load accepted
    it at any time, 'recovered' if only a retry loaded it, and otherwise 'waiting'. Only the
    five sales entities are loaded into the warehouse in ``store_dir``.
    """
    warehouse = open_warehouse(spark, store_dir)
    with temporary_gold(Extracts(spark, data_dir, SALES_ENTITIES), numbered=True) as (
        gold_dir,
        dates,
    ):
        _load_dates(warehouse, gold_dir, dates, numbered=True)
    warehouse.commit()
    return recovery_report(warehouse)
