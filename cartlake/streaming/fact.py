"""Merge streamed order items into the fact table using the daily load's rules, handling out-of-order data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import INGESTION_DATE
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.layers.star import ORDER_BATCH_KEY, filter_valid_items
from cartlake.operators.joins import lookup
from cartlake.operators.merge import FIRST_LOADED, LAST_LOADED
from cartlake.operators.survivors import struct_field_exprs, latest_first_order
from cartlake.parallel import run_together
from cartlake.sources.extracts import Extracts, typed
from cartlake.sources.scratch import materialize, materialize_measured, scratch_folder
from cartlake.sources.versions import TableSet
from cartlake.streaming.increments import ChangeLog, run_available_now, table_writer
from cartlake.tables import FACT
from cartlake.warehouse.history import (
    IS_LOADABLE_ITEM,
    History,
    winning_headers,
    with_key_if_known,
)
from cartlake.warehouse.load import REJECTION_RULES, with_load_dates, get_rejected_rows

_IMMUTABLE_COLUMNS = [
    FIRST_LOADED,
    "seller_id",
    "product_id",
    "customer_id",
    "order_date_key",
]
# The latest record's seller and product are stored only to break ties with later rows of the same date.
_UPDATABLE_COLUMNS = [
    "last_seller",
    "last_product",
    "price",
    "freight_value",
    "order_status",
]


def _first_and_last_delivery(rows: DataFrame) -> DataFrame:
    """For each item, take the immutable columns from its earliest record and the updatable ones from its latest."""
    aggregated_df = rows.groupBy(*FACT.key).agg(
        F.min(struct(*_IMMUTABLE_COLUMNS)).alias("first"),
        F.min(latest_first_order(LAST_LOADED, _UPDATABLE_COLUMNS)).alias("last"),
        F.max("version").alias("version"),
    )
    merged_df = aggregated_df.select(
        *FACT.key,
        "version",
        "first.*",
        *struct_field_exprs("last", [LAST_LOADED, *_UPDATABLE_COLUMNS]),
    )
    return merged_df.select(rows.columns)


def _deduplicate_replayed_files(rows: DataFrame) -> DataFrame:
    """Keep the latest read of each source file, so files replayed after checkpoint loss count only once."""
    latest_versions_df = rows.groupBy("source_file").agg(
        F.max("version").alias("version")
    )
    return lookup(rows, latest_versions_df, latest_versions_df.columns, "left_semi")


ITEMS = ChangeLog(
    FACT.name,
    f"""order_id string, order_item_id bigint, customer_id string, product_id string, seller_id string,
        order_date_key int, price decimal(12,2), freight_value decimal(12,2), order_status string,
        {FIRST_LOADED} date, {LAST_LOADED} date, last_seller string, last_product string""",
    _first_and_last_delivery,
)
REJECTS = ChangeLog(
    "fact_order_rejects",
    f"""source_file string, {INGESTION_DATE} date, order_id string, order_item_id bigint, customer_id string,
        product_id string, seller_id string, order_date_key int, approved_date_key int, delivered_date_key int,
        price decimal(12,2), freight_value decimal(12,2), order_status string,
        {", ".join(f"{reason} boolean" for reason in REJECTION_RULES)}""",
    _deduplicate_replayed_files,
)


def _select_accepted_items(
    items: DataFrame, deduplicated_headers_df: DataFrame
) -> DataFrame:
    accepted_df = with_load_dates(
        lookup(
            items.filter(IS_LOADABLE_ITEM),
            deduplicated_headers_df,
            ORDER_BATCH_KEY,
            "inner",
        )
    )
    with_tiebreakers_df = accepted_df.selectExpr(
        "*", "seller_id AS last_seller", "product_id AS last_product"
    )
    return with_tiebreakers_df.select(
        *FACT.key, *_IMMUTABLE_COLUMNS, LAST_LOADED, *_UPDATABLE_COLUMNS
    )


def fact_writer(items: DataFrame, at_rest: Extracts, folder: str) -> DataStreamWriter:
    """Build a writer that merges a file stream of items into ``ITEMS`` and quarantines rejected rows in ``REJECTS``.

    Orders, customers, products and sellers are read from ``at_rest`` once, when the writer is created.
    Orders are then deduplicated and partitioned by date, so a micro-batch reads only the dates it contains.
    """
    spark, history = at_rest.spark, History(at_rest)
    headers_df, products_df, sellers_df = run_together(
        spark,
        lambda: materialize(
            history.keyed_headers(), "headers", partitioned_by=INGESTION_DATE
        ),
        lambda: materialize(history.first_seen("product", "product_id"), "products"),
        lambda: materialize(history.first_seen("seller", "seller_id"), "sellers"),
    )
    deduplicated_headers_df = materialize(
        winning_headers(headers_df), "winning-headers", partitioned_by=INGESTION_DATE
    )

    def merge_items(tables: TableSet, batch_df: DataFrame) -> None:
        keyed_df = with_key_if_known(
            with_key_if_known(batch_df, products_df, "product"), sellers_df, "seller"
        )
        keyed_df, metrics = materialize_measured(
            keyed_df, "items", days=collect_set(col(INGESTION_DATE).cast("string"))
        )
        partition_filter = col(INGESTION_DATE).isin(
            list(map(date.fromisoformat, metrics["days"]))
        )
        rejected_df = get_rejected_rows(
            lookup(
                keyed_df, headers_df.filter(partition_filter), ORDER_BATCH_KEY, "inner"
            )
        )
        run_together(
            spark,
            lambda: ITEMS.add(
                tables,
                _select_accepted_items(
                    keyed_df, deduplicated_headers_df.filter(partition_filter)
                ),
            ),
            lambda: REJECTS.add(tables, rejected_df),
        )

    typed_items_df = typed("order_item", items, "_metadata.file_path AS source_file")
    return table_writer(
        filter_valid_items(typed_items_df),
        folder,
        ITEMS.declaration | REJECTS.declaration,
        merge_items,
    )


def streamed_fact(tables: TableSet) -> DataFrame:
    """Read the stored fact table, dropping the tiebreaker columns used only by the merge."""
    return cast_decimals_to_double(
        ITEMS.read(tables).drop("last_seller", "last_product")
    )


def stream_warehouse_fact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the order item fact table from a stream of item rows and return it.

    Each item is joined to the orders from its ingestion batch, then accepted or quarantined as in the
    daily load. Returns one row per accepted item: customer, product, seller and purchase date come from
    its earliest batch; price, freight and status come from its latest. Late data is never dropped.
    """
    extracts = Extracts(spark, data_dir)
    folder = store_dir or scratch_folder(spark, "fact")
    run_available_now(fact_writer(extracts.stream("order_item"), extracts, folder))
    return streamed_fact(TableSet(spark, folder))
