"""Silver layer: bronze batches with columns cast and renamed.

Unparseable numbers and timestamps become null and their rows are kept. Strings keep their whitespace
and case. Only the two lookup entities, geolocation and category translation, are deduplicated.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cartlake.entities import INGESTION_DATE, ENTITIES, Entity
from cartlake.frames import union_all
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.layers.bronze import import_extracts
from cartlake.layers.selection import select_names
from cartlake.parallel import run_each
from cartlake.sources import files
from cartlake.sources.drafts import replace_folders
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder
from cartlake.sources.slices import (
    PARTITION_COLUMN,
    DatedTable,
    as_date,
    with_processed_at,
)

log = logging.getLogger(__name__)

# ID columns that silver keeps as raw strings, mapped to the columns holding their cast values.
TYPED_COPY_COLUMNS = {"order_item_id": "order_item_number"}


def to_silver(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Cast bronze rows, which must include ``ingestion_date``, and deduplicate lookup entities per date."""
    entity.require_columns(bronze_df.columns, "bronze")
    casts = [
        f"{sql} AS {TYPED_COPY_COLUMNS.get(name, name)}"
        for name, sql in entity.typing.items()
    ]
    df = bronze_df.selectExpr(
        INGESTION_DATE,
        *casts,
        *(name for name in entity.columns if name in TYPED_COPY_COLUMNS),
    )
    return df.distinct() if entity.is_lookup else df


def build_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    day: date | str,
    only: str | None = None,
    workers: int = 1,
) -> list[str]:
    """Rebuild one silver date partition from bronze, for all entities or the comma-separated ``only``.

    Only that partition is read and overwritten. Extra bronze columns are dropped, missing columns raise
    an error, and a missing bronze partition is treated as empty. Builds up to ``workers`` entities
    concurrently. If one fails, it and all subsequent ones are left unchanged. Returns the entities built.
    """

    def build_partition(name: str) -> DataFrame:
        entity = ENTITIES[name]
        bronze = DatedTable(spark, f"{bronze_dir}/{name}")
        # Validate the Parquet schema first, or missing columns would silently be read as null.
        entity.require_columns(
            files.parquet_columns(spark, bronze.slice_folder(day)) or entity.columns,
            "bronze",
        )
        df = bronze.read_slice(day, entity.text_schema)
        return with_processed_at(
            to_silver(entity, df.withColumn(INGESTION_DATE, lit(as_date(day)))).drop(
                INGESTION_DATE
            )
        )

    names = select_names(ENTITIES, only)
    partition_dirs = {
        name: DatedTable(spark, f"{silver_dir}/{name}").slice_folder(day)
        for name in names
    }
    replace_folders(spark, partition_dirs, build_partition, workers)
    log.info("silver is built for %s: %s", day, ", ".join(names))
    return names


def backfill_silver(extracts: Extracts, entity: str, silver_dir: str) -> DataFrame:
    """Write all dates of one entity to silver in a single pass, and return the stored table."""
    silver_df = to_silver(ENTITIES[entity], extracts.text(entity))
    return DatedTable(extracts.spark, f"{silver_dir}/{entity}").replace_slices(
        silver_df
    )


def _typed_column_types(entity: Entity) -> Mapping[str, str]:
    """Map an entity's typed silver columns to their SQL types."""
    fields = zip(entity.typed_names, entity.columns.values())
    return {
        TYPED_COPY_COLUMNS.get(name, name): column_type.sql_type
        for name, column_type in fields
    }


def _to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def read_typed(
    spark: SparkSession, silver_dir: str, entity: str, day: date | str
) -> DataFrame:
    """Read one date's typed rows with ``ingestion_date``. The result is empty if the partition is missing."""
    schema = _typed_column_types(ENTITIES[entity])
    silver_df = DatedTable(spark, f"{silver_dir}/{entity}").read_slice(
        day, _to_ddl(schema)
    )
    return silver_df.toDF(*ENTITIES[entity].typed_names).withColumn(
        INGESTION_DATE, lit(as_date(day))
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze for every date, and report input and output row counts.

    Returns one row per entity and ingestion date with input. ``rows_out`` is below ``rows_in`` only when
    duplicates are removed from a lookup entity. ``null_cells`` counts missing values and cast failures.
    Item IDs are kept as strings, so they count only when missing.
    """
    extracts = Extracts(spark, data_dir)
    bronze_dir = scratch_folder(spark, "bronze")
    silver_dir = scratch_folder(spark, "silver")
    import_extracts(extracts, bronze_dir)
    run_each(
        spark,
        lambda day: build_silver(spark, bronze_dir, silver_dir, day),
        extracts.dates(),
    )

    def get_row_metrics(entity: Entity) -> DataFrame:
        fields = zip(entity.typed_names, entity.columns.values())
        schema = {
            name: "string" if name in TYPED_COPY_COLUMNS else column_type.sql_type
            for name, column_type in fields
        }
        null_count = " + ".join(f"int({name} IS NULL)" for name in schema)
        df = DatedTable(spark, f"{silver_dir}/{entity.name}").read(_to_ddl(schema))
        input_df = extracts.text(entity.name).selectExpr(
            INGESTION_DATE, "true AS is_input", "0 AS nulls"
        )
        output_df = df.selectExpr(
            f"{PARTITION_COLUMN} AS {INGESTION_DATE}",
            "false AS is_input",
            f"{null_count} AS nulls",
        )
        return input_df.union(output_df).withColumn("entity", lit(entity.name))

    return (
        union_all(map(get_row_metrics, ENTITIES.values()))
        .groupBy("entity", INGESTION_DATE)
        .agg(
            count_if("is_input").alias("rows_in"),
            count_if(~col("is_input")).alias("rows_out"),
            F.sum("nulls").alias("null_cells"),
        )
    )


def _write_and_read_silver(
    spark: SparkSession, data_dir: str, entity: str
) -> DataFrame:
    silver_df = backfill_silver(
        Extracts(spark, data_dir), entity, scratch_folder(spark, "silver")
    )
    return cast_decimals_to_double(
        silver_df.select(INGESTION_DATE, *ENTITIES[entity].typed_names)
    )


def silver_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order headers, with their five lifecycle timestamps as wall-clock times.

    Returns one row per source row. Out-of-order timestamps are left unchanged.
    """
    return _write_and_read_silver(spark, data_dir, "order")


def silver_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order items, with amounts exact to the cent.

    Returns one row per source row, including zero and negative amounts. The item ID is the raw string.
    """
    return _write_and_read_silver(spark, data_dir, "order_item")


def silver_order_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payments, with integer installments and amounts exact to the cent."""
    return _write_and_read_silver(spark, data_dir, "order_payment")


def silver_order_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reviews, with scores and timestamps cast and free text unchanged.

    Returns one row per source row. Scores outside 1 to 5 are kept for the quality checks to flag.
    """
    return _write_and_read_silver(spark, data_dir, "order_review")


def silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-checkout customer records as strings, preserving leading zeros in zip prefixes."""
    return _write_and_read_silver(spark, data_dir, "customer")


def silver_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each batch's sellers, with all attributes as strings."""
    return _write_and_read_silver(spark, data_dir, "seller")


def silver_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product catalog, with counts and sizes cast to numeric types.

    Returns one row per source row. Of the two misspelled source columns, only the description one is renamed.
    """
    return _write_and_read_silver(spark, data_dir, "product")


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the geolocation rows, deduplicated within each batch.

    Coordinates are compared numerically, so 1.5 and 1.500 are equal. Out-of-range coordinates are kept.
    """
    return _write_and_read_silver(spark, data_dir, "geolocation")


def silver_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the (category, English name) pairs, deduplicated within each batch."""
    return _write_and_read_silver(spark, data_dir, "category_translation")
