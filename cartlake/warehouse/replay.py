"""Replay an archive of extracts through the warehouse load, batch by batch, and query the results.

Each query stores its warehouse in ``store_dir``, which defaults to a new scratch folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.entities import INGESTION_DATE
from cartlake.frames import create_report_df
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.layers.gold import write_gold_snapshots, read_gold
from cartlake.operators.joins import lookup, join_lookup_results
from cartlake.parallel import run_together
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder, temporary_scratch
from cartlake.tables import CREATED_AT, FACT, TABLES
from cartlake.warehouse.history import History
from cartlake.warehouse.load import (
    REJECTION_RULES,
    LoadResult,
    load_dimension,
    load_dimensions,
    load_facts,
)
from cartlake.warehouse.store import Warehouse

LOAD_REPORT_SCHEMA = f"""{INGESTION_DATE} date, table_name string, input_rows bigint, rejected bigint,
    inserted bigint, updated bigint, unchanged bigint, total_rows bigint"""

# Source entities for each dimension.
DIMENSION_SOURCES = {
    "dim_location": ["geolocation"],
    "dim_time": ["order"],
    "dim_product": ["product", "category_translation"],
    "dim_customer": ["customer"],
    "dim_seller": ["seller"],
}


def open_warehouse(spark: SparkSession, store_dir: str | None) -> Warehouse:
    """Open the warehouse in ``store_dir``, or a new one in a scratch folder, and create any missing tables."""
    warehouse = Warehouse(spark, store_dir or scratch_folder(spark, "warehouse"))
    warehouse.create_tables()
    return warehouse


@contextmanager
def temporary_gold(
    extracts: Extracts, only: str | None = None, numbered: bool = False
) -> Iterator[tuple[str, list[date]]]:
    """Yield a temporary directory of gold snapshots for all ingestion dates, and those dates, oldest first."""
    spark = extracts.spark
    with temporary_scratch(spark):
        gold_dir, dates = run_together(
            spark,
            lambda: write_gold_snapshots(extracts, only, numbered),
            extracts.dates,
        )
        yield gold_dir, dates


def load_archive(
    extracts: Extracts, warehouse: Warehouse
) -> dict[date, list[LoadResult]]:
    """Upsert every batch, oldest first, and commit. Dimensions load while the gold fact table is built."""
    spark = extracts.spark

    def replay_dimensions() -> dict[date, list[LoadResult]]:
        with temporary_gold(extracts, only=",".join(DIMENSION_SOURCES)) as (
            gold_dir,
            dates,
        ):
            return load_dimensions(warehouse, gold_dir, dates)

    with temporary_scratch(spark):
        dim_results, fact_dir = run_together(
            spark, replay_dimensions, lambda: write_gold_snapshots(extracts, FACT.name)
        )
        fact_results = load_facts(warehouse, fact_dir, list(dim_results))
    warehouse.commit()
    return {day: [*dim_results[day], fact_results[day]] for day in dim_results}


def get_fact_with_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with each dimension's surrogate key replaced by its natural key (id or zip)."""
    fact_df, lookup_dfs = warehouse[FACT.name], []
    aliases = {link: link.shown_as for link in FACT.resolved_links}
    for link, alias in aliases.items():
        dimension = TABLES[link.dimension]
        dim_keys_df = warehouse[dimension.name].select(
            dimension.surrogate_key, *dimension.key
        )
        fact_keys_df = fact_df.select(FACT.surrogate_key, link.column)
        lookup_dfs.append(
            lookup(
                fact_keys_df, dim_keys_df.toDF(link.column, alias), link.column
            ).drop(link.column)
        )
    fact_df = join_lookup_results(fact_df, FACT.surrogate_key, lookup_dfs)
    value_columns = [name for name in FACT.attributes if name in FACT.columns]
    return cast_decimals_to_double(
        fact_df.select(FACT.surrogate_key, *FACT.key, *aliases.values(), *value_columns)
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load every batch in order and report the load metrics for each table.

    Returns one row per ingestion date and table, with counts of gold input rows, rejected fact rows,
    inserted, updated and unchanged keys, and total rows after the load.
    """
    results_by_date = load_archive(
        Extracts(spark, data_dir), open_warehouse(spark, store_dir)
    )
    rows = [
        (day, *result) for day, results in results_by_date.items() for result in results
    ]
    return create_report_df(spark, rows, LOAD_REPORT_SCHEMA)


def warehouse_fact_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load every batch in order and return the fact table with natural keys, one row per order item.

    When an item reappears in a later batch, its locations, price, freight, payment value, review
    score and status are updated. Its customer, product, seller, date keys, payment type and
    installments keep their original values.
    """
    warehouse = open_warehouse(spark, store_dir)
    load_archive(Extracts(spark, data_dir), warehouse)
    return get_fact_with_natural_keys(warehouse)


def warehouse_fact_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rejected fact rows, each with all its rejection reasons.

    Returns one row per rejected gold row. A row is rejected if its item id is unparseable, or if its
    customer, product or seller had not arrived by its ingestion date. It stays listed even if the
    dimension record arrives later.
    """
    rejected_df = History.of_archive(spark, data_dir).refused_deliveries()
    quarantined_df = open_warehouse(spark, store_dir).rejects.replace_slices(
        rejected_df
    )
    output_columns = [
        INGESTION_DATE,
        *FACT.key,
        "customer_id",
        "product_id",
        "seller_id",
        "price",
        *REJECTION_RULES,
    ]
    return cast_decimals_to_double(quarantined_df.select(*output_columns))


def _replay_dimension(
    name: str, spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    warehouse = open_warehouse(spark, store_dir)
    with temporary_gold(
        Extracts(spark, data_dir, DIMENSION_SOURCES[name]), only=name
    ) as (gold_dir, dates):
        gold_df = read_gold(spark, gold_dir, name)
        for day in dates:
            load_dimension(
                warehouse, TABLES[name], gold_df.filter(col(INGESTION_DATE) == day)
            )
            warehouse.commit()
    return warehouse[name].drop(CREATED_AT)


def warehouse_dim_location(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert every batch in order and return the location dimension.

    One row per zip prefix ever ingested, with its stable surrogate key and the values from its latest
    batch. Mean coordinates are overwritten, not aggregated across batches.
    """
    return _replay_dimension("dim_location", spark, data_dir, store_dir)


def warehouse_dim_time(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert every batch in order and return the date dimension, one row per date referenced by an order."""
    return _replay_dimension("dim_time", spark, data_dir, store_dir)


def warehouse_dim_product(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert every batch in order and return the product dimension.

    One row per product ever ingested, with its stable surrogate key and the values from its latest
    batch. A changed category translation therefore applies only to products that are ingested again.
    """
    return _replay_dimension("dim_product", spark, data_dir, store_dir)


def warehouse_dim_customer(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert every batch in order and return the customer dimension.

    One row per customer id ever ingested, with the person id and zip from its latest batch. New ids
    get surrogate keys above all previous ones, so existing keys never change.
    """
    return _replay_dimension("dim_customer", spark, data_dir, store_dir)


def warehouse_dim_seller(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert every batch in order and return the seller dimension.

    One row per seller ever ingested, with its stable surrogate key and the zip from its latest batch.
    """
    return _replay_dimension("dim_seller", spark, data_dir, store_dir)
