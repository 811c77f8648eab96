"""Seller address history (SCD Type 2), preserving the changes that the Type 1 dimension load overwrites."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from cartlake.entities import INGESTION_DATE, ZIP
from cartlake.frames import union_all
from cartlake.layers.gold import read_gold
from cartlake.sources.extracts import Extracts
from cartlake.sources.versions import TableSet
from cartlake.tables import DIM_SELLER
from cartlake.warehouse.replay import open_warehouse, temporary_gold

HISTORY = "seller_address_history"
HISTORY_SCHEMA = f"""seller_id string, version int, {ZIP} string, valid_from date, valid_to date,
    is_current boolean"""


def read_address_history(tables: TableSet) -> DataFrame:
    """Read the history table, creating an empty one if it does not exist. ``valid_to`` is exclusive."""
    tables.create(HISTORY, HISTORY_SCHEMA)
    return tables[HISTORY]


def _versions(addresses: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions from existing versions and incoming rows, whose ``version`` is null."""
    # A seller has at most one stored row per batch. On the same date, the incoming row sorts last and supersedes it.
    seller_window = Window.partitionBy("seller_id").orderBy(
        "valid_from", asc_nulls_last("version")
    )
    address = struct(ZIP)
    next_valid_from = lead("valid_from").over(seller_window)
    return (
        addresses.withColumn(
            "is_superseded", next_valid_from.eqNullSafe(col("valid_from"))
        )
        .filter("NOT is_superseded")
        .withColumn(
            "is_unchanged", lag(address).over(seller_window).eqNullSafe(address)
        )
        .filter("NOT is_unchanged")
        .withColumns(
            {"version": row_number().over(seller_window), "valid_to": next_valid_from}
        )
        .selectExpr(
            "seller_id",
            "version",
            ZIP,
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def merge_addresses(tables: TableSet, sellers: DataFrame, batch_date: date) -> None:
    """Merge one date's gold seller dimension into the stored history, and commit.

    The latest date can be merged again, but an earlier one cannot, because the history does not record
    the dates on which an address was unchanged.
    """
    if batch_date.isoformat() < tables.notes.get(f"{HISTORY}.newest", ""):
        raise ValueError(f"the address history is already past {batch_date}")
    incoming_addresses = sellers.select(
        "seller_id", ZIP, lit(batch_date).alias("valid_from")
    )
    # Overwrite the whole table: nearly all sellers appear in every batch, so a merge would touch every partition.
    tables.replace(
        HISTORY,
        _versions(union_all([read_address_history(tables), incoming_addresses])),
    )
    tables.notes[f"{HISTORY}.newest"] = batch_date.isoformat()
    tables.commit()


def seller_address_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge every batch in order and return the SCD Type 2 history of seller addresses.

    Returns one row per seller and version. A zip change starts a new version, even if it restores an earlier zip;
    absence from a batch does not close a version. ``valid_to`` is exclusive, and null for the current version.
    The history table is stored in ``store_dir``.
    """
    warehouse = open_warehouse(spark, store_dir)
    with temporary_gold(
        Extracts(spark, data_dir, ["seller"]), only=DIM_SELLER.name
    ) as (gold_dir, batch_dates):
        sellers = read_gold(spark, gold_dir, DIM_SELLER.name)
        for batch_date in batch_dates:
            merge_addresses(
                warehouse, sellers.filter(col(INGESTION_DATE) == batch_date), batch_date
            )
    return read_address_history(warehouse)
