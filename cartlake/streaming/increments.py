"""Apply streaming micro-batches to stored tables exactly once, at a cost independent of history size.

Records may arrive months late and must still be counted, which rules out watermarks. Per-key state is
therefore kept as an update-mode aggregation in Spark's state store, which emits only the keys updated
by a micro-batch. Their new rows are appended to a ``ChangeLog`` or merged into a small table of running
totals. Each micro-batch's changes are committed together with its batch ID and query ID, so a batch
replayed after a restart is skipped.

Every ``stream_`` query stores its tables and checkpoint in ``store_dir``. When rerun with the same
directory, it resumes with the files that have arrived since the last run.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.frames import create_empty_df
from cartlake.sources import files
from cartlake.sources.scratch import scratch_folder, temporary_scratch
from cartlake.sources.versions import TableSet

Update = Callable[[TableSet, DataFrame], None]

# Change log readers open one directory per micro-batch, so compact the log once it exceeds this many.
INCREMENTS_PER_FOLD = 500


class ChangeLog(NamedTuple):
    """An append-only change log. ``current`` reduces its rows, including their ``version``, to one per key."""

    name: str
    schema: str
    current: Callable[[DataFrame], DataFrame]

    @property
    def declaration(self) -> dict[str, str]:
        return {self.name: f"{self.schema}, version bigint"}

    def add(self, tables: TableSet, rows: DataFrame) -> None:
        tables.append(
            self.name, rows.withColumn("version", lit(tables.version).cast("bigint"))
        )
        if len(tables.folders(self.name)) > INCREMENTS_PER_FOLD:
            tables.replace(self.name, self.current(tables[self.name]))

    def read(self, tables: TableSet) -> DataFrame:
        return self.current(tables[self.name]).drop("version")


def latest_version_reducer(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that deduplicates a change log, keeping the latest version of each key."""

    def keep_latest_version(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*key)
            .agg(max_by(struct(*rows.columns), "version").alias("row"))
            .select("row.*")
        )

    return keep_latest_version


def emit_signed_changes(
    stream: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """Emit changes to each key's running minimum of ``value_column``: the new value with ``sign`` 1, the old with -1.

    The state holds each key's distinct values with their micro-batch timestamp, which Spark keeps
    constant within a micro-batch and across its replays.
    """
    timestamped_df = stream.withColumn("arrived", current_timestamp())
    state_df = timestamped_df.groupBy(*key).agg(
        collect_set(struct(value_column, "arrived")).alias("seen")
    )
    previous_values_expr = f"filter(seen, each -> each.arrived != now).{value_column}"
    return (
        state_df.withColumn("now", current_timestamp())
        .selectExpr(
            *key,
            f"array_min(seen.{value_column}) AS new",
            f"array_min({previous_values_expr}) AS old",
        )
        .filter("NOT new <=> old")
        .selectExpr(*key, f"stack(2, new, 1L, old, -1L) AS ({value_column}, sign)")
        .filter(col(value_column).isNotNull())
    )


def add_to_totals(
    tables: TableSet, name: str, key: Sequence[str], changes: DataFrame, count: str
) -> None:
    """Apply signed changes to a small table of running totals, dropping rows whose ``count`` falls to 0."""
    sum_exprs = (
        F.sum(column).alias(column) for column in changes.columns if column not in key
    )
    totals = tables[name].unionByName(changes).groupBy(*key).agg(*sum_exprs)
    tables.replace(name, totals.filter(col(count) > 0))


def materialize_micro_batch(increment: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a micro-batch and read it back in the caller's session to get size statistics and AQE."""
    folder = scratch_folder(spark, "increment")
    increment.write.parquet(folder)
    return spark.read.schema(increment.schema).parquet(files.literal(folder))


def table_writer(
    stream: DataFrame,
    folder: str,
    schemas: Mapping[str, str],
    update_fn: Update,
    totals: Collection[str] = (),
    partitioned_by: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Build a writer that calls ``update_fn`` with the tables in ``folder`` and each micro-batch of ``stream``.

    Spark cannot prune a micro-batch's columns later, so the stream should select only those needed.
    Scratch tables written by ``update_fn`` are deleted after each call. A stream that loses its
    checkpoint reprocesses its source, so the tables named in ``totals`` are then reset to empty.
    """
    spark = stream.sparkSession
    initial_tables = TableSet(spark, folder)
    if not all(name in initial_tables for name in schemas):
        for name, schema in schemas.items():
            initial_tables.create(name, schema, (partitioned_by or {}).get(name))
        initial_tables.commit()

    def process_micro_batch(increment: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, folder)
        # A query started from a new checkpoint gets a new query ID, and its batch IDs restart at 0.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_scratch(spark):
            # Even a skipped micro-batch must be computed, because that is what advances Spark's state store.
            batch_df = materialize_micro_batch(increment, spark)
            if query_id != tables.notes.get("stream", query_id):
                for name in totals:
                    tables.replace(name, create_empty_df(spark, schemas[name]))
            elif batch_id <= tables.notes.get("increment", -1):
                return
            update_fn(tables, batch_df)
        tables.notes.update(stream=query_id, increment=batch_id)
        tables.commit()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    return writer.foreachBatch(process_micro_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all new data since the last run, then stop. To run continuously, start the writer directly."""
    writer.trigger(availableNow=True).start().awaitTermination()
