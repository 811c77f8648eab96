"""Bronze layer: raw data stored as strings, so downstream layers can always be rebuilt from it."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from cartlake.entities import ENTITIES
from cartlake.frames import union_all
from cartlake.parallel import WORKERS, run_each
from cartlake.sources import files
from cartlake.sources.deliveries import delivery_folder, read_delivery, find_layouts
from cartlake.sources.drafts import replace_folders
from cartlake.sources.extracts import Extracts
from cartlake.sources.slices import (
    PROCESSED_AT,
    PARTITION_COLUMN,
    UPLOAD_RECORD,
    DatedTable,
    with_processed_at,
)

log = logging.getLogger(__name__)


def ingest_bronze(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    day: date | str,
    only: str | None = None,
) -> list[str]:
    """Ingest one date's CSV deliveries into bronze, for all entities or just ``only``.

    Fields are stored as unmodified strings, except that empty fields become null. Adds ``processed_at``
    and ``batch_ingest_date``. A delivery overwrites the previous one for its date, even if it is
    header-only; uploaded records for that date are preserved. An entity with no delivery folder is
    skipped with a warning and left unchanged. A file missing a required column raises an error,
    leaving that entity and all subsequent ones unchanged. Returns the ingested entity names.
    """
    if only and only not in ENTITIES:
        raise ValueError(f"{only!r} is not one of the entities {', '.join(ENTITIES)}")

    source_dirs = {}
    for entity in [only] if only else ENTITIES:
        if files.exists(spark, source_dir := delivery_folder(raw_dir, entity, day)):
            source_dirs[entity] = source_dir
        else:
            log.warning("skipping %s: there is no delivery at %s", entity, source_dir)
    layouts = find_layouts(spark, source_dirs.values())
    tables = {
        entity: DatedTable(spark, f"{bronze_dir}/{entity}") for entity in source_dirs
    }

    def build_partition(name: str) -> DataFrame:
        incoming_df = with_processed_at(
            read_delivery(spark, source_dirs[name], ENTITIES[name], layouts[name])
        )
        if not tables[name].has_slice(day):
            return incoming_df
        lineage_schema = (
            f"file_path string, {UPLOAD_RECORD} int, {PROCESSED_AT} timestamp"
        )
        existing_df = tables[name].read_slice(
            day, f"{ENTITIES[name].text_schema}, {lineage_schema}"
        )
        uploaded_df = existing_df.filter(col(UPLOAD_RECORD).isNotNull())
        return (
            incoming_df
            if uploaded_df.isEmpty()
            else union_all([incoming_df, uploaded_df])
        )

    partition_dirs = {
        entity: table.slice_folder(day) for entity, table in tables.items()
    }
    ingested_entities = replace_folders(spark, partition_dirs, build_partition, WORKERS)
    log.info("bronze holds the deliveries of %s: %s", day, ", ".join(ingested_entities))
    return ingested_entities


def import_extracts(extracts: Extracts, bronze_dir: str) -> None:
    """Backfill bronze from archived extracts, loading all dates in one pass per entity."""

    def import_entity(entity: str) -> None:
        DatedTable(extracts.spark, f"{bronze_dir}/{entity}").replace_slices(
            extracts.text(entity)
        )

    run_each(extracts.spark, import_entity, extracts.entities)


def profile_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute control totals for reconciling bronze with its source.

    Returns row, null, distinct value and character counts per entity, date and source column.
    """
    unpivoted_df = union_all(
        DatedTable(spark, f"{bronze_dir}/{name}")
        .read(entity.text_schema)
        .unpivot(
            [lit(name).alias("entity"), PARTITION_COLUMN],
            list(entity.columns),
            "column_name",
            "value",
        )
        for name, entity in ENTITIES.items()
    )
    return unpivoted_df.groupBy("entity", PARTITION_COLUMN, "column_name").agg(
        expr("count(*) AS row_count"),
        expr("count_if(value IS NULL) AS null_count"),
        expr("count(DISTINCT value) AS distinct_count"),
        expr("coalesce(sum(length(value)), 0) AS total_chars"),
    )


def bronze_sizes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the ``row_count`` of each entity's non-empty date partitions without reading column values."""
    bronze_df = union_all(
        DatedTable(spark, f"{bronze_dir}/{name}")
        .read(entity.text_schema)
        .withColumn("entity", lit(name))
        for name, entity in ENTITIES.items()
    )
    return bronze_df.groupBy("entity", PARTITION_COLUMN).agg(
        count("*").alias("row_count")
    )
