"""Erase personal data (PII) from the storage layers while preserving order counts and revenue.

No rows are deleted. The person ID and address in customer rows are set to null, as are the title and
message of the person's order reviews. Only affected date partitions and warehouse parts are rewritten.

Like all other jobs, this one never deletes stored files. Erased values are no longer visible to readers,
but remain in the ``superseded_folders`` and the CSV deliveries until their owner purges them.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from cartlake.entities import PERSON_ID, PURCHASED_AT, ZIP
from cartlake.layers.gold import read_gold
from cartlake.operators.joins import lookup
from cartlake.parallel import run_together
from cartlake.plans.daily import Folders
from cartlake.sources import files
from cartlake.sources.drafts import replace_folders, replaced_folders
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, temporary_scratch
from cartlake.sources.slices import PARTITION_COLUMN, DatedTable
from cartlake.tables import DIM_CUSTOMER
from cartlake.warehouse.publication import commit_views
from cartlake.warehouse.store import Warehouse

_PERSONAL_VIEW = "vw_customer_rfm"


class PiiSpec(NamedTuple):
    """A table's PII ``columns`` and the ``key`` that links each row to a person."""

    table_name: str
    key: str
    columns: Sequence[str]


CUSTOMERS = PiiSpec(
    "customer",
    PERSON_ID,
    (PERSON_ID, f"customer_{ZIP}", "customer_city", "customer_state"),
)
REVIEWS = PiiSpec(
    "order_review", "order_id", ("review_comment_title", "review_comment_message")
)
DIMENSION = PiiSpec(DIM_CUSTOMER.name, PERSON_ID, (PERSON_ID, ZIP))
_SCORES = PiiSpec(_PERSONAL_VIEW, PERSON_ID, (PERSON_ID,))


class ErasureResult(NamedTuple):
    """Number of rows redacted in a table, or in one partition of a date-partitioned table."""

    layer: str
    table_name: str
    batch_ingest_date: date | None
    erased_rows: int


def _orders_with_person(extracts: Extracts) -> DataFrame:
    customers_df = extracts.current("customer", PERSON_ID).dropna(subset=PERSON_ID)
    return lookup(
        extracts.current("order", "customer_id", PURCHASED_AT),
        customers_df,
        "customer_id",
        "inner",
    )


def dormant_persons(extracts: Extracts, since: date) -> DataFrame:
    """Return the persons whose latest purchase, of any status, predates the retention cutoff ``since``."""
    latest_purchases_df = (
        _orders_with_person(extracts)
        .groupBy(PERSON_ID)
        .agg(F.max(PURCHASED_AT).alias("latest"))
    )
    return latest_purchases_df.filter(to_date("latest") < since).select(PERSON_ID)


def _flag_for_erasure(rows: DataFrame, spec: PiiSpec, keys_df: DataFrame) -> DataFrame:
    """Add an ``_erased`` flag for rows that match ``keys_df`` and have non-null PII. Keys must be distinct."""
    has_pii = coalesce(*spec.columns).isNotNull()
    joined_df = lookup(rows, keys_df.selectExpr(spec.key, "true AS _erased"), spec.key)
    return joined_df.withColumn("_erased", col("_erased").isNotNull() & has_pii)


def _filter_affected_rows(
    rows: DataFrame, spec: PiiSpec, keys_df: DataFrame
) -> DataFrame:
    return _flag_for_erasure(rows, spec, keys_df).filter("_erased").drop("_erased")


def _redact_pii(rows: DataFrame, spec: PiiSpec, keys_df: DataFrame) -> DataFrame:
    redacted_columns = {name: when(~col("_erased"), col(name)) for name in spec.columns}
    return (
        _flag_for_erasure(rows, spec, keys_df)
        .withColumns(redacted_columns)
        .to(rows.schema)
    )


def _erase_partitions(
    folders: Folders, layer: str, spec: PiiSpec, keys_df: DataFrame
) -> list[ErasureResult]:
    spark = keys_df.sparkSession
    table = DatedTable(spark, f"{getattr(folders, layer)}/{spec.table_name}")
    schema = ", ".join(
        f"{name} string" for name in dict.fromkeys([spec.key, *spec.columns])
    )
    partition_counts = sorted(
        _filter_affected_rows(table.read(schema), spec, keys_df)
        .groupBy(PARTITION_COLUMN)
        .count()
        .collect()
    )

    def redact_partition(day: str) -> DataFrame:
        # Deliveries and uploads for the same date may have different extra columns; merge schemas to keep them all.
        partition_df = spark.read.parquet(
            files.literal(table.slice_folder(day)), mergeSchema=True
        )
        return _redact_pii(partition_df, spec, keys_df)

    replace_folders(
        spark,
        {str(day): table.slice_folder(day) for day, _ in partition_counts},
        redact_partition,
        workers=4,
    )
    return [ErasureResult(layer, spec.table_name, *row) for row in partition_counts]


def _erase_gold(gold_dir: str, persons: DataFrame) -> list[ErasureResult]:
    spark = persons.sparkSession
    table_name = DIMENSION.table_name
    if not files.exists(spark, f"{gold_dir}/{table_name}"):
        return []
    dimension_df = read_gold(spark, gold_dir, table_name)
    if affected_count := _filter_affected_rows(
        dimension_df, DIMENSION, persons
    ).count():
        replace_folders(
            spark,
            {table_name: f"{gold_dir}/{table_name}"},
            lambda _: _redact_pii(dimension_df, DIMENSION, persons),
        )
    return [ErasureResult("gold", table_name, None, affected_count)]


def _erase_warehouse(warehouse_dir: str, persons: DataFrame) -> list[ErasureResult]:
    """Redact the customer dimension and the published RFM scores.

    The views are not refreshed, because that would expose loads that failed their quality checks.
    """
    warehouse = Warehouse(persons.sparkSession, warehouse_dir)
    table_name = DIMENSION.table_name
    if table_name not in warehouse:
        return []
    null_columns = dict.fromkeys(DIMENSION.columns, lit(None))
    changes = warehouse.upsert(
        DIM_CUSTOMER,
        _filter_affected_rows(warehouse[table_name], DIMENSION, persons).withColumns(
            null_columns
        ),
    )
    if (
        _PERSONAL_VIEW in warehouse
        and not _filter_affected_rows(
            warehouse[_PERSONAL_VIEW], _SCORES, persons
        ).isEmpty()
    ):
        warehouse.replace(
            _PERSONAL_VIEW, _redact_pii(warehouse[_PERSONAL_VIEW], _SCORES, persons)
        )
        commit_views(warehouse)
    elif changes.updated:
        warehouse.commit()
    return [ErasureResult("warehouse", table_name, None, changes.updated)]


def erase_persons(
    spark: SparkSession, folders: Folders, persons: DataFrame
) -> list[ErasureResult]:
    """Erase every ``customer_unique_id`` of ``persons`` in bronze, silver, gold, the warehouse and its views.

    An order is a person's if its current customer is. Keys and ``created_at`` stay, null and repeated
    ids are harmless, and erasing again changes nothing. Bronze's customers change last, because they
    lead to the reviews: a job that stopped can be run again. Returns the tables and dates that changed.
    """
    with temporary_scratch(spark):
        persons = materialize(persons.select(PERSON_ID).dropna().distinct(), "persons")
        matched_orders_df = lookup(
            _orders_with_person(Extracts(spark, folders.bronze)),
            persons,
            PERSON_ID,
            "inner",
        )
        order_ids_df = materialize(matched_orders_df.select("order_id"), "orders")
        results_by_step = run_together(
            spark,
            lambda: _erase_partitions(folders, "bronze", REVIEWS, order_ids_df),
            lambda: _erase_partitions(folders, "silver", REVIEWS, order_ids_df),
            lambda: _erase_partitions(folders, "silver", CUSTOMERS, persons),
            lambda: _erase_gold(folders.gold, persons),
            lambda: _erase_warehouse(folders.warehouse, persons),
        )
        results_by_step.append(_erase_partitions(folders, "bronze", CUSTOMERS, persons))
    return [
        result
        for step_results in results_by_step
        for result in step_results
        if result.erased_rows
    ]


def superseded_folders(spark: SparkSession, folders: Folders) -> list[str]:
    """List, without deleting, the folders with old versions of PII tables. No current table references them."""
    layer_dirs = (folders.bronze, folders.silver)
    partitioned_dirs = [
        f"{layer_dir}/{spec.table_name}"
        for layer_dir in layer_dirs
        for spec in (CUSTOMERS, REVIEWS)
    ]
    versioned_dirs = tuple(
        f"{folders.warehouse}/{spec.table_name}/" for spec in (DIMENSION, _SCORES)
    )
    return [
        *(
            folder
            for table_dir in partitioned_dirs
            for folder in replaced_folders(spark, table_dir)
        ),
        *replaced_folders(spark, folders.gold, DIMENSION.table_name),
        *(
            folder
            for folder in Warehouse(spark, folders.warehouse).expired_folders(1)
            if folder.startswith(versioned_dirs)
        ),
    ]
