"""Ingest uploaded CSV files into bronze as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import INGESTION_DATE, ENTITIES
from cartlake.frames import union_all
from cartlake.layers.uploads import OK, ingest_uploads, classify_files, refused_files
from cartlake.sources.extracts import UPLOADS, Extracts, distinct_dates
from cartlake.sources.scratch import scratch_folder, temporary_scratch
from cartlake.sources.slices import PARTITION_COLUMN, UPLOAD_RECORD, DatedTable
from cartlake.streaming.increments import run_available_now, materialize_micro_batch

LOADED_FILES = "loaded_files"
REFUSED_FILES = "refused_files"


def upload_writer(uploads: DataFrame, bronze_dir: str) -> DataStreamWriter:
    """Build a writer that appends valid files' records to their entity's bronze table and quarantines invalid files.

    Writes are idempotent: only rows missing from a date partition are appended. No data is lost or
    duplicated if a micro-batch is retried after a restart, or the stream is replayed after checkpoint loss.
    """
    spark = uploads.sparkSession

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_scratch(spark):
            classified_files = materialize_micro_batch(classify_files(batch_df), spark)
            ingest_uploads(classified_files, bronze_dir)
            batch_dates = distinct_dates([classified_files])
            loaded_files = classified_files.filter(col("status") == OK).select(
                "file_path", "entity", INGESTION_DATE
            )
            for table_name, df in (
                (LOADED_FILES, loaded_files),
                (REFUSED_FILES, refused_files(classified_files)),
            ):
                DatedTable(spark, f"{bronze_dir}/{table_name}").add_missing(
                    batch_dates, df, ["file_path"]
                )

    return uploads.writeStream.option(
        "checkpointLocation", f"{bronze_dir}/_checkpoint"
    ).foreachBatch(process_batch)


def upload_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count loaded files, rejected files and stored records per entity and ingestion date."""

    def read_table(table_name: str, schema: str) -> DataFrame:
        return (
            DatedTable(spark, f"{bronze_dir}/{table_name}")
            .read(schema)
            .withColumn("source", lit(table_name))
        )

    dfs = [
        read_table(table_name, "entity string")
        for table_name in (LOADED_FILES, REFUSED_FILES)
    ]
    for entity in ENTITIES:
        dfs.append(
            read_table(entity, f"{UPLOAD_RECORD} int")
            .dropna()
            .withColumn("entity", lit(entity))
        )
    return (
        union_all(dfs)
        .groupBy("entity", col(PARTITION_COLUMN).alias(INGESTION_DATE))
        .agg(
            expr(f"count_if(source = '{LOADED_FILES}') AS files_loaded"),
            expr(f"count_if(source = '{REFUSED_FILES}') AS files_refused"),
            count_if(col("source").isin(*ENTITIES)).alias("record_count"),
        )
    )


def stream_bronze_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream each uploaded file into bronze exactly once, and report what was loaded and rejected.

    Returns one row per entity (including unknown ones) and ingestion date, counted from the data written to
    ``store_dir``. Unlike a daily batch, a file for a past date appends to that partition instead of overwriting it.
    """
    bronze_dir = store_dir or scratch_folder(spark, "bronze")
    run_available_now(
        upload_writer(Extracts(spark, data_dir).stream(UPLOADS), bronze_dir)
    )
    return upload_totals(spark, bronze_dir)
