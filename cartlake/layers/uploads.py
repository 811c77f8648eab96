"""Validate storefront CSV uploads file by file, then load them into bronze or quarantine them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_sort,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from cartlake.entities import INGESTION_DATE, ENTITIES, Entity
from cartlake.frames import union_all
from cartlake.functions import csv_text
from cartlake.parallel import run_each
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import (
    materialize,
    materialize_measured,
    scratch_folder,
    temporary_scratch,
)
from cartlake.sources.slices import PARTITION_COLUMN, UPLOAD_RECORD, DatedTable

OK = "ok"
RECORD_KEY = ("file_path", UPLOAD_RECORD)


def _required_columns() -> Column:
    """Return the required columns for the row's ``entity``, or null for an unknown entity."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{','.join(entity.columns)}'"
        for name, entity in ENTITIES.items()
    )
    return expr(f"split(CASE entity {cases} END, ',')")


def classify_files(uploads_df: DataFrame) -> DataFrame:
    """Add each file's validation ``status``, parsed ``header`` and ``missing_columns``.

    The status is the first match among 'unknown_entity', 'malformed' (invalid quoting, as in a
    truncated file), 'empty', 'missing_columns' and 'ok'.
    """
    text = csv_text.strip_bom(col("content"))
    first_record = csv_text.first_record(text)
    header = transform(csv_text.split_raw_fields(first_record), csv_text.field_value)
    missing_columns = array_sort(array_except(_required_columns(), "header"))
    status = (
        when(_required_columns().isNull(), "unknown_entity")
        .when(~csv_text.is_well_formed(text), "malformed")
        .when(first_record == "", "empty")
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise(OK)
    )
    classified_df = uploads_df.withColumn("header", header).withColumn("status", status)
    has_missing_columns = col("status") == "missing_columns"
    return classified_df.withColumn(
        "missing_columns", when(has_missing_columns, array_join(missing_columns, ","))
    )


def refused_files(classified_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full content and rejection reason."""
    return classified_df.filter(col("status") != OK).drop("header")


def _data_records() -> Column:
    records = csv_text.records(csv_text.strip_bom(col("content")))
    return F.filter(records, lambda _, position: position > 0)


def read_records(classified_df: DataFrame) -> DataFrame:
    """Parse valid files into one row per record, with ``field_values`` in the entity's column order.

    Fields are mapped using each file's header. Fields missing from a short record are null.
    """
    positions = transform(
        _required_columns(), lambda name: array_position("header", name) - 1
    )
    values = transform(
        "positions",
        lambda index: csv_text.field_value(get("fields", index.cast("int"))),
    )
    file_columns = ["file_path", "entity", INGESTION_DATE]
    return (
        classified_df.filter(col("status") == OK)
        .withColumn("positions", positions)
        .select(
            *file_columns,
            "positions",
            posexplode(_data_records()).alias(UPLOAD_RECORD, "record"),
        )
        # Rebalance the records so that a large file is not parsed by a single task.
        .hint("rebalance")
        # Exploding a single-element array stops the optimizer from re-splitting the record for each column.
        .withColumn("fields", explode(array(csv_text.split_raw_fields(col("record")))))
        .select(*file_columns, UPLOAD_RECORD, values.alias("field_values"))
    )


def entity_records(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one entity's records as named string columns, with their source file metadata."""
    column_exprs = [
        f"field_values[{position}] AS {name}"
        for position, name in enumerate(entity.columns)
    ]
    return records_df.filter(col("entity") == entity.name).selectExpr(
        *column_exprs, *RECORD_KEY, INGESTION_DATE
    )


def validate_uploads(uploads_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Copy rejected files to quarantine and return every file's status and record counts."""

    def count_records(condition: Callable[[Column], Column]) -> Column:
        return when(col("status") == OK, size(F.filter("widths", condition))).cast(
            "bigint"
        )

    field_counts = transform(
        _data_records(), lambda record: size(csv_text.split_raw_fields(record))
    )
    metrics = {
        "record_count": count_records(lambda num_fields: num_fields > 0),
        "ragged_records": count_records(
            lambda num_fields: num_fields != size("header")
        ),
    }
    is_ok = col("status") == OK
    metrics_df = (
        classify_files(uploads_df)
        .withColumn("widths", when(is_ok, field_counts))
        .withColumns(metrics)
        .drop("widths")
    )
    # Materialize so that validation runs only once. Only rejected files keep their content.
    classified_df = materialize(
        metrics_df.withColumn("content", when(~is_ok, col("content"))), "judged-files"
    )
    DatedTable(uploads_df.sparkSession, quarantine_dir).replace_slices(
        refused_files(classified_df).drop(*metrics)
    )
    return classified_df.select(
        "file_path", "entity", "status", "missing_columns", *metrics
    )


def ingest_uploads(classified_df: DataFrame, bronze_dir: str) -> None:
    """Append records from valid files to bronze by entity and date, alongside the daily deliveries.

    Records are keyed by file path and position in the file, so reloading a file is idempotent.
    """
    spark = classified_df.sparkSession
    with temporary_scratch(spark):
        partitions = collect_set(struct("entity", col(INGESTION_DATE).cast("string")))
        records_df, metrics = materialize_measured(
            read_records(classified_df), "records", "entity", slices=partitions
        )

        def write_entity(name: str) -> None:
            days = [day for entity, day in metrics["slices"] if entity == name]
            table = DatedTable(spark, f"{bronze_dir}/{name}")
            table.add_missing(
                days, entity_records(records_df, ENTITIES[name]), RECORD_KEY
            )

        run_each(
            spark, write_entity, sorted({entity for entity, _ in metrics["slices"]})
        )


def bronze_file_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check every uploaded file for a known entity, valid quoting and the required header.

    Returns one row per file, with its status from ``classify_files``. Valid files also get counts of
    all records and of those with more or fewer fields than the header. Invalid files are quarantined
    in full in ``store_dir`` and never block the other files.
    """
    quarantine_dir = store_dir or scratch_folder(spark, "refused-files")
    return validate_uploads(Extracts(spark, data_dir).uploads(), quarantine_dir)


def bronze_csv_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load valid uploads into bronze and return all uploaded records stored there.

    Returns one row per record, including duplicates, with its source file and its values in the entity's
    column order, regardless of the order in the file. The bronze tables are written to ``store_dir``.
    """
    bronze_dir = store_dir or scratch_folder(spark, "bronze")
    ingest_uploads(classify_files(Extracts(spark, data_dir).uploads()), bronze_dir)
    return union_all(
        DatedTable(spark, f"{bronze_dir}/{name}")
        .read(f"{entity.text_schema}, file_path string, {UPLOAD_RECORD} int")
        .filter(col(UPLOAD_RECORD).isNotNull())
        .select(
            "file_path",
            lit(name).alias("entity"),
            PARTITION_COLUMN,
            array(*entity.columns).alias("field_values"),
        )
        for name, entity in ENTITIES.items()
    )
