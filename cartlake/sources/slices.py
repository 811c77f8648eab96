"""Parquet tables partitioned by ingestion date, with per-partition overwrites."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cartlake.entities import INGESTION_DATE
from cartlake.frames import Schema, create_empty_df
from cartlake.sources import files
from cartlake.sources.drafts import replace_folders

PARTITION_COLUMN = "batch_ingest_date"
PROCESSED_AT = "processed_at"
# A record's position in its uploaded source file. Not set for records from daily batches.
UPLOAD_RECORD = "upload_record"


def as_date(day: date | str) -> date:
    """Parse a date or ISO date string, rejecting anything else before it can be used in a path."""
    return date.fromisoformat(str(day))


def folder_dates(spark: SparkSession, folder: str, column: str) -> list[date]:
    """Return the dates of the ``<column>=<date>`` partition directories, oldest first."""
    split_names = (name.partition("=") for name in files.list_folders(spark, folder))
    return sorted(as_date(day) for name, _, day in split_names if name == column)


def read_existing(spark: SparkSession, schema: Schema, *folders: str) -> DataFrame:
    """Read the given Parquet directories, skipping any that do not exist."""
    existing_paths = [
        files.literal(folder) for folder in folders if files.exists(spark, folder)
    ]
    return (
        spark.read.schema(schema).parquet(*existing_paths)
        if existing_paths
        else create_empty_df(spark, schema)
    )


def with_processed_at(df: DataFrame) -> DataFrame:
    return df.withColumn(PROCESSED_AT, current_timestamp())


@dataclass(frozen=True)
class DatedTable:
    """A table stored as ``<folder>/batch_ingest_date=<date>/``. Writes stamp rows with ``processed_at``."""

    spark: SparkSession
    folder: str

    def slice_folder(self, day: date | str) -> str:
        return f"{self.folder}/{PARTITION_COLUMN}={as_date(day)}"

    def dates(self) -> list[date]:
        return folder_dates(self.spark, self.folder, PARTITION_COLUMN)

    def has_slice(self, day: date | str) -> bool:
        return files.exists(self.spark, self.slice_folder(day))

    def read_slice(self, day: date | str, schema: str) -> DataFrame:
        """Read one partition with ``schema`` without listing the others. A missing partition reads as empty."""
        return read_existing(self.spark, schema, self.slice_folder(day))

    def read(self, schema: str) -> DataFrame:
        """Read all partitions with ``schema`` plus the ``batch_ingest_date`` partition column."""
        return read_existing(
            self.spark, f"{schema}, {PARTITION_COLUMN} date", self.folder
        )

    def replace_slice(self, day: date | str, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, even if it is empty. On failure, the existing data is preserved.

        The write targets the partition directory directly, so multiple dates can be written concurrently.
        """
        replace_folders(
            self.spark,
            {PARTITION_COLUMN: self.slice_folder(day)},
            lambda _: with_processed_at(df),
        )

    def replace_slices(self, df: DataFrame) -> DataFrame:
        """Replace every ``ingestion_date`` present in ``df`` with a single dynamic partition overwrite.

        Returns the stored table with the same columns as ``df``.
        """
        output_df = df.withColumnRenamed(INGESTION_DATE, PARTITION_COLUMN)
        writer = (
            with_processed_at(output_df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(self.folder)
        stored_df = read_existing(self.spark, output_df.schema, self.folder)
        return stored_df.withColumnRenamed(PARTITION_COLUMN, INGESTION_DATE).selectExpr(
            *df.columns
        )

    def add_missing(
        self,
        partition_dates: Sequence[date | str],
        df: DataFrame,
        key_columns: Sequence[str],
    ) -> None:
        """Idempotently append to ``partition_dates`` the rows whose key is not yet in their partition.

        Only the key columns of those partitions are read.
        """
        output_df = df.withColumnRenamed(INGESTION_DATE, PARTITION_COLUMN)
        if existing_paths := [
            files.literal(self.slice_folder(day))
            for day in partition_dates
            if self.has_slice(day)
        ]:
            reader = self.spark.read.schema(
                output_df.select(*key_columns, PARTITION_COLUMN).schema
            ).option("basePath", self.folder)
            output_df = output_df.join(
                reader.parquet(*existing_paths),
                [*key_columns, PARTITION_COLUMN],
                "anti",
            ).select(output_df.columns)
        with_processed_at(output_df).write.mode("append").partitionBy(
            PARTITION_COLUMN
        ).parquet(self.folder)
