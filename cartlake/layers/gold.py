"""Gold layer: a star schema snapshot of one batch, used as input to the warehouse load."""

import logging
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, monotonically_increasing_id

from cartlake.entities import INGESTION_DATE
from cartlake.frames import create_report_df, union_all
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.layers import star
from cartlake.layers.selection import select_names
from cartlake.layers.silver import backfill_silver, read_typed
from cartlake.parallel import WORKERS, run_each, run_together
from cartlake.sources import files
from cartlake.sources.drafts import replace_folders
from cartlake.sources.extracts import Extracts, distinct_dates
from cartlake.sources.scratch import scratch_folder
from cartlake.tables import COMPRESSION, FACT, TABLES, Table

log = logging.getLogger(__name__)

# Dimensions that supply the fact table's zip prefixes, mapped to their ``star.fact_order`` parameters.
_PARTY_DIMENSIONS = {"dim_customer": "customers", "dim_seller": "sellers"}


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    day: date | str,
    only: str | None = None,
    workers: int = 1,
) -> list[str]:
    """Overwrite all gold tables, or those in the comma-separated ``only``, from one date of silver.

    Unselected tables are left unchanged. An entity with no data for that date is treated as empty.
    Builds up to ``workers`` tables concurrently. If one fails, it and all subsequent tables are left
    unchanged. Returns the names of the tables built.
    """

    @cache
    def read_silver(entity: str) -> DataFrame:
        return read_typed(spark, silver_dir, entity, day)

    table_dirs = {
        name: f"{gold_dir}/{name}" for name in select_names(star.GOLD_TABLES, only)
    }
    built_tables = replace_folders(
        spark, table_dirs, lambda name: star.GOLD_TABLES[name](read_silver), workers
    )
    log.info("gold is built for %s: %s", day, ", ".join(built_tables))
    return built_tables


def write_gold_snapshots(
    extracts: Extracts, only: str | None = None, with_row_id: bool = False
) -> str:
    """Write all gold snapshots to a scratch directory, partitioned by ingestion date, and return its path.

    The archive is read once per table, regardless of the number of dates. If the customer and seller
    dimensions are selected, the fact table reuses their written output. ``with_row_id`` adds a unique,
    non-negative ``_row`` to the fact table, so a load need not materialize it again to assign row IDs.
    """
    spark = extracts.spark
    table_names = select_names(star.GOLD_TABLES, only)
    gold_dir = scratch_folder(spark, "gold")
    party_dims = [name for name in table_names if name in _PARTY_DIMENSIONS]

    def build_table(name: str, **dim_readers: star.Rule) -> None:
        df = star.GOLD_TABLES[name](extracts.typed, **dim_readers)
        if with_row_id and name == FACT.name:
            df = df.withColumn("_row", monotonically_increasing_id())
        df.write.partitionBy(INGESTION_DATE).parquet(
            f"{gold_dir}/{name}", compression=COMPRESSION
        )

    def make_reader(name: str) -> star.Rule:
        return lambda _: read_gold(spark, gold_dir, name)

    def build_party_dims_and_fact() -> None:
        run_each(spark, build_table, party_dims)
        if FACT.name in table_names:
            build_table(
                FACT.name,
                **{_PARTY_DIMENSIONS[name]: make_reader(name) for name in party_dims},
            )

    other_dims = [name for name in table_names if name not in (*party_dims, FACT.name)]
    run_together(
        spark,
        build_party_dims_and_fact,
        lambda: run_each(spark, build_table, other_dims),
    )
    return gold_dir


def read_gold(
    spark: SparkSession, gold_dir: str, table_name: str, with_row_id: bool = False
) -> DataFrame:
    """Read a single-date or backfilled gold table, including ``_row`` if ``with_row_id`` is set."""
    schema = TABLES[table_name].gold_schema + (", _row bigint" if with_row_id else "")
    return spark.read.schema(schema).parquet(files.literal(f"{gold_dir}/{table_name}"))


def list_gold_dates(spark: SparkSession, gold_dir: str) -> list[date]:
    """Return the distinct ingestion dates in the gold tables, oldest first."""
    return distinct_dates(read_gold(spark, gold_dir, name) for name in TABLES)


def get_gold_table_counts(
    spark: SparkSession, gold_dir: str
) -> dict[str, tuple[int, int]]:
    """Return the row count and distinct natural key count of each gold table."""

    def read_keys(table: Table) -> DataFrame:
        key_sql = ", ".join(f"string({name})" for name in table.key)
        df = read_gold(spark, gold_dir, table.name)
        return df.selectExpr(f"'{table.name}' AS name", f"array({key_sql}) AS key")

    keys_df = union_all(map(read_keys, TABLES.values()))
    counts = keys_df.groupBy("name").agg(count("*"), count_distinct("key")).collect()
    return dict.fromkeys(TABLES, (0, 0)) | {
        name: (row_count, key_count) for name, row_count, key_count in counts
    }


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver for each date in sequence, and report counts for each snapshot.

    Returns one row per ingestion date and table, with the row count and distinct natural key count of
    the written output. These differ only in the fact table, where duplicate orders and items fan out.
    """
    extracts = Extracts(spark, data_dir)
    silver_dir = scratch_folder(spark, "silver")
    gold_dir = scratch_folder(spark, "gold")
    run_each(
        spark,
        lambda entity: backfill_silver(extracts, entity, silver_dir),
        extracts.entities,
    )
    report = []
    for day in extracts.dates():
        build_gold(spark, silver_dir, gold_dir, day, workers=WORKERS)
        report += [
            (day, name, *counts)
            for name, counts in get_gold_table_counts(spark, gold_dir).items()
        ]
    return create_report_df(
        spark,
        report,
        f"{INGESTION_DATE} date, table_name string, row_count bigint, key_count bigint",
    )


def _apply_to_all_batches(
    transform: star.Rule, spark: SparkSession, data_dir: str
) -> DataFrame:
    return cast_decimals_to_double(transform(Extracts(spark, data_dir).typed))


def gold_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per batch and zip prefix, with its city, state and mean coordinates.

    Uses the minimum (city, state) pair in the source. Latitude and longitude are averaged over the
    batch's distinct geolocation rows, including outliers, and rounded to six decimal places.
    """
    return _apply_to_all_batches(star.dim_location, spark, data_dir)


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's customers, deduplicated by customer ID.

    Conflicts are resolved by keeping the first row ordered by person ID and then zip prefix, nulls last.
    """
    return _apply_to_all_batches(star.dim_customer, spark, data_dir)


def gold_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's sellers, deduplicated by seller ID, keeping the minimum zip prefix."""
    return _apply_to_all_batches(star.dim_seller, spark, data_dir)


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's products, deduplicated by product ID, with sizes and the English category name.

    Translations are joined within the same batch; the English name defaults to 'unknown'.
    """
    return _apply_to_all_batches(star.dim_product, spark, data_dir)


def gold_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's date dimension, with one row per order purchase, approval or delivery date.

    ``date_key`` is the date as yyyyMMdd. Weeks are ISO weeks, and day 1 of the week is Sunday.
    """
    return _apply_to_all_batches(star.dim_time, spark, data_dir)


def gold_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each batch's payments to one row per order.

    Each row has the most frequent payment type (the minimum on ties), the installments of the
    first payment, and the exact total. Input rows are not deduplicated.
    """
    return _apply_to_all_batches(star.order_payments, spark, data_dir)


def gold_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score per batch and order, to one decimal place. Duplicate rows are included."""
    return _apply_to_all_batches(star.order_reviews, spark, data_dir)


def gold_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's orders with the customer zip prefix and three date keys.

    Returns one row per source order row with non-null order and customer IDs, even if it has no items.
    """
    return _apply_to_all_batches(star.located_orders, spark, data_dir)


def gold_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's order items with date keys, zip prefixes, and order-level payment and review data.

    Returns one row per matching order row and item row within a batch. Customer, product and seller IDs
    must be non-null but need not exist in their dimensions. Price and freight must be non-negative.
    """
    return _apply_to_all_batches(star.fact_order, spark, data_dir)
