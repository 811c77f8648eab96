"""Maintain the customer and location dimensions from streams, handling out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from cartlake.analytics.places import filter_valid_coordinates
from cartlake.entities import INGESTION_DATE, PERSON_ID, ZIP
from cartlake.operators.merge import LAST_LOADED, with_surrogate_keys
from cartlake.operators.survivors import (
    struct_field_exprs,
    latest_rows,
    latest_first_order,
)
from cartlake.sources.extracts import Extracts, typed
from cartlake.sources.scratch import observed, scratch_folder
from cartlake.sources.versions import TableSet
from cartlake.streaming.increments import (
    ChangeLog,
    add_to_totals,
    run_available_now,
    table_writer,
)

# Use decimals so that sums do not depend on how the points are split across micro-batches.
SUM_TYPE = "decimal(38,18)"

LOCATION_TABLES = {
    "locations": f"{ZIP} string, point_count bigint, lat_sum {SUM_TYPE}, lng_sum {SUM_TYPE}"
}


def _latest_with_first_key(rows: DataFrame) -> DataFrame:
    # Surrogate keys increase with each micro-batch, so the minimum is the one assigned on insert.
    latest_df = rows.groupBy("customer_id").agg(
        F.min("customer_key").alias("customer_key"),
        F.min(latest_first_order(LAST_LOADED, [PERSON_ID, ZIP])).alias("row"),
        F.max("version").alias("version"),
    )
    return latest_df.select(
        "customer_key",
        "customer_id",
        *struct_field_exprs("row", [PERSON_ID, ZIP, LAST_LOADED]),
        "version",
    )


CUSTOMERS = ChangeLog(
    "dim_customer",
    f"customer_key bigint, customer_id string, {PERSON_ID} string, {ZIP} string, {LAST_LOADED} date",
    _latest_with_first_key,
)


def customer_writer(customers: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that upserts customer rows into ``CUSTOMERS``. An older batch never overwrites a newer one."""
    natural_key = ["customer_id"]

    def upsert(tables: TableSet, batch_df: DataFrame) -> None:
        max_key = tables.notes.get("highest_key", 0)
        latest_df = latest_rows(batch_df, natural_key, LAST_LOADED, [PERSON_ID, ZIP])
        keyed_df, observation = observed(
            with_surrogate_keys(latest_df, "customer_key", natural_key, max_key),
            key=F.max("customer_key"),
        )
        CUSTOMERS.add(tables, keyed_df)
        tables.notes["highest_key"] = observation.get["key"] or max_key

    select_exprs = (
        "customer_id",
        PERSON_ID,
        f"customer_{ZIP} AS {ZIP}",
        f"{INGESTION_DATE} AS {LAST_LOADED}",
    )
    return table_writer(
        customers.dropna(subset=natural_key).selectExpr(*select_exprs),
        folder,
        CUSTOMERS.declaration,
        upsert,
    )


def location_writer(geolocation: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that maintains the count and coordinate sums of distinct points per zip in ``locations``."""

    def add_points(tables: TableSet, batch_df: DataFrame) -> None:
        sum_exprs = (
            f"CAST({axis} AS {SUM_TYPE}) AS {axis}_sum" for axis in ("lat", "lng")
        )
        changes_df = batch_df.selectExpr(ZIP, "1L AS point_count", *sum_exprs)
        add_to_totals(tables, "locations", [ZIP], changes_df, count="point_count")

    # Unlike dropDuplicates, an aggregation combines duplicate points map-side before the shuffle.
    points_df = filter_valid_coordinates(typed("geolocation", geolocation)).withColumn(
        "arrived", current_timestamp()
    )
    deduplicated_df = points_df.groupBy(ZIP, "lat", "lng").agg(
        (F.min("arrived") == F.max("arrived")).alias("is_new")
    )
    return table_writer(
        deduplicated_df.filter("is_new"),
        folder,
        LOCATION_TABLES,
        add_points,
        totals=LOCATION_TABLES,
    )


def location_centroids(tables: TableSet) -> DataFrame:
    """Compute each zip's mean coordinates from the stored sums and counts."""
    avg_exprs = (
        f"double({axis}_sum) / point_count AS avg_{axis}" for axis in ("lat", "lng")
    )
    return tables["locations"].selectExpr(ZIP, "point_count", *avg_exprs)


def stream_dim_customer(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the customer dimension from a stream of customer rows and return it with stable surrogate keys.

    Keeps one row per customer ID from its latest ingestion date, breaking ties by the smallest person ID
    and zip, even if they are null. Arrival order affects only the surrogate key value.
    """
    folder = store_dir or scratch_folder(spark, "customers")
    run_available_now(
        customer_writer(Extracts(spark, data_dir).stream("customer"), folder)
    )
    return CUSTOMERS.read(TableSet(spark, folder))


def stream_location_centroids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update and return each zip's centroid over all points streamed so far, not just the latest batch.

    Each distinct valid point is counted once, regardless of its city or how late a duplicate arrives.
    """
    folder = store_dir or scratch_folder(spark, "locations")
    run_available_now(
        location_writer(Extracts(spark, data_dir).stream("geolocation"), folder)
    )
    return location_centroids(TableSet(spark, folder))
