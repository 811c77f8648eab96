"""Read the extract archive, which has one Parquet table ``raw_<entity>.parquet`` per entity.

Each table holds the raw string values of all batches and the ``ingestion_date`` of every row. The
table ``raw_csv_upload.parquet`` holds whole CSV files uploaded by a storefront. A table is either a
single file or a directory of files.

A bronze directory holds the same raw data partitioned by date, so it can also be read as an archive.
This lets every report run on the data ingested by the daily job as well.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import INGESTION_DATE, ENTITIES
from cartlake.frames import create_empty_df, union_all
from cartlake.operators.survivors import required_sort_columns, latest_rows
from cartlake.sources import files
from cartlake.sources.slices import PARTITION_COLUMN, DatedTable

UPLOADS = "csv_upload"
UPLOAD_SCHEMA = (
    f"file_path string, entity string, content string, {INGESTION_DATE} date"
)

# Cap the micro-batch size so that a stream stopped while processing a backlog loses little work.
INCREMENT_BYTES = 256 << 30


def _schema(table: str) -> str:
    return (
        UPLOAD_SCHEMA
        if table == UPLOADS
        else f"{ENTITIES[table].text_schema}, {INGESTION_DATE} date"
    )


def typed(entity: str, raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Cast and rename an entity's raw columns, keeping the ingestion date and adding any ``extra_exprs``."""
    cast_exprs = (f"{sql} AS {name}" for name, sql in ENTITIES[entity].typing.items())
    return raw_df.selectExpr(INGESTION_DATE, *cast_exprs, *extra_exprs)


def distinct_dates(dfs: Iterable[DataFrame]) -> list[date]:
    """Return the distinct ingestion dates across the DataFrames, oldest first."""
    dates_df = union_all(df.select(INGESTION_DATE) for df in dfs).distinct()
    return sorted(row[INGESTION_DATE] for row in dates_df.collect())


@dataclass(frozen=True)
class Extracts:
    """Reader for a directory of extracts, optionally filtered by the SQL predicate ``batches``.

    Entities not listed in ``entities`` are never read and are treated as empty.
    """

    spark: SparkSession
    folder: str
    entities: Collection[str] = tuple(ENTITIES)
    batches: str = "true"
    # List each table's files only once so that all steps of a job see the same snapshot.
    _scans: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def before(self, batch_date: date) -> "Extracts":
        """Return a view of the batches ingested before ``batch_date``."""
        return replace(
            self, batches=f"{self.batches} AND {INGESTION_DATE} < DATE '{batch_date}'"
        )

    def without(self, batch_date: date) -> "Extracts":
        """Return a view that excludes the batch ingested on ``batch_date``."""
        return replace(
            self, batches=f"{self.batches} AND {INGESTION_DATE} != DATE '{batch_date}'"
        )

    def of_date(self, batch_date: date) -> "Extracts":
        """Return a view of only the batch ingested on ``batch_date``."""
        return replace(
            self, batches=f"{self.batches} AND {INGESTION_DATE} = DATE '{batch_date}'"
        )

    def text(self, entity: str) -> DataFrame:
        """Return an entity's raw rows with their ``ingestion_date``."""
        if entity not in self.entities:
            return create_empty_df(self.spark, _schema(entity))
        return self._scan(entity).filter(self.batches)

    def typed(self, entity: str) -> DataFrame:
        """Return an entity's rows with numbers and timestamps parsed. Unparseable values become null."""
        return typed(entity, self.text(entity))

    def current(self, entity: str, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of the latest row per key, breaking ties by the smallest values."""
        key_columns = ENTITIES[entity].key
        tiebreakers = required_sort_columns(ENTITIES[entity].attributes, columns)
        return latest_rows(
            self.typed(entity).dropna(subset=key_columns),
            key_columns,
            INGESTION_DATE,
            tiebreakers,
        ).select(*key_columns, *columns)

    def uploads(self) -> DataFrame:
        """Return one row per uploaded CSV file."""
        return self._scan(UPLOADS)

    def dates(self) -> list[date]:
        """Return the distinct ingestion dates across entities, oldest first."""
        return distinct_dates(map(self.text, self.entities))

    def stream(self, table: str, files_per_increment: int | None = None) -> DataFrame:
        """Stream an entity's raw rows, or the uploads, as files are added to the table."""
        if files_per_increment:
            reader = self.spark.readStream.option(
                "maxFilesPerTrigger", files_per_increment
            )
        else:
            reader = self.spark.readStream.option("maxBytesPerTrigger", INCREMENT_BYTES)
        if bronze_table := self._in_bronze(table):
            reader = reader.schema(
                f"{ENTITIES[table].text_schema}, {PARTITION_COLUMN} date"
            )
            return reader.parquet(files.literal(bronze_table.folder)).withColumnRenamed(
                PARTITION_COLUMN, INGESTION_DATE
            )
        pattern = files.literal(self._path(table))
        if files.is_file(self.spark, self._path(table)):
            # The streaming file source requires a directory or glob, so match a single file with a glob.
            pattern = pattern.removesuffix("parquet") + "{parquet}"
        return reader.schema(_schema(table)).parquet(pattern)

    def _path(self, table: str) -> str:
        return f"{self.folder}/raw_{table}.parquet"

    def _in_bronze(self, table: str) -> DatedTable | None:
        """Return the entity's bronze table if this is a bronze directory, otherwise None."""
        if table == UPLOADS or files.exists(self.spark, self._path(table)):
            return None
        is_bronze = not ENTITIES.keys().isdisjoint(
            files.list_folders(self.spark, self.folder)
        )
        return DatedTable(self.spark, f"{self.folder}/{table}") if is_bronze else None

    def _open(self, table: str) -> DataFrame:
        if bronze_table := self._in_bronze(table):
            return bronze_table.read(ENTITIES[table].text_schema).withColumnRenamed(
                PARTITION_COLUMN, INGESTION_DATE
            )
        return self.spark.read.schema(_schema(table)).parquet(
            files.literal(self._path(table))
        )

    def _scan(self, table: str) -> DataFrame:
        if table not in self._scans:
            self._scans.setdefault(table, self._open(table))
        return self._scans[table]
