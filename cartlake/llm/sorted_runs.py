"""An incremental index of document frequency by line hash, stored as LSM-style sorted runs.

A run is a Parquet table, bucketed and sorted by ``line_hash``, so joining a batch to it is a sort-merge
join that shuffles only the batch. Each batch adds one run at level 0. When a level has ``fan_in`` runs,
they are compacted into one run at the next level, so both the number of runs and the write
amplification grow logarithmically with the number of batches.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cartlake.sources import files

# ``holders`` is the number of documents containing the line, and ``keeper`` is the largest of their ids.
SCHEMA = "line_hash binary, holders bigint, keeper bigint"


class Run(NamedTuple):
    name: str
    level: int


def _merge_line_counts(line_counts: DataFrame) -> DataFrame:
    return line_counts.groupBy("line_hash").agg(
        F.sum("holders").alias("holders"), F.max("keeper").alias("keeper")
    )


class LineRuns:
    """A single-writer store of sorted runs in ``folder``.

    A line is *common* once it appears in ``min_docs`` documents; counts above that threshold are not exact.
    An existing store keeps its original ``min_docs`` and ``buckets`` settings. A batch is committed when
    its manifest is written, so an interrupted job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 3,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("compaction needs at least two runs")
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        state = {"min_docs": min_docs, "buckets": buckets, "batches": [], "runs": []}
        if manifests := files.list_files(spark, f"{folder}/manifests"):
            with files.open_lines(
                spark, f"{folder}/manifests/{manifests[-1].name}"
            ) as lines:
                state = json.loads("".join(lines))
        self.min_docs = state["min_docs"]
        self._buckets = state["buckets"]
        self.batches = state["batches"]
        self.runs = [Run(*run) for run in state["runs"]]

    def add(self, batch_id: str, line_counts: DataFrame) -> None:
        """Add line counts for documents that appear in no other batch. No-op if ``batch_id`` is already committed.

        The anti-joins drop rows that cannot change the result: lines that are already common in a run
        with an equal or larger ``keeper``. This avoids storing boilerplate again with every batch.
        """
        if batch_id in self.batches:
            return
        updates = _merge_line_counts(
            line_counts.repartition(self._buckets, "line_hash")
        )
        for run in self.runs:
            common = self._read(run).filter(col("holders") >= self.min_docs)
            existing = common.selectExpr(
                "line_hash AS known_hash", "keeper AS known_keeper"
            ).hint("merge")
            updates = updates.join(
                existing,
                expr("line_hash = known_hash AND keeper <= known_keeper"),
                "anti",
            )
        runs = self._compacted([*self.runs, self._write(updates, level=0)])
        batches = [*self.batches, batch_id]
        state = {
            "min_docs": self.min_docs,
            "buckets": self._buckets,
            "batches": batches,
            "runs": runs,
        }
        files.create_text(
            self._spark,
            f"{self._folder}/manifests/{len(batches):010}.json",
            json.dumps(state),
        )
        self.runs, self.batches = runs, batches

    def common_among(self, lines: DataFrame) -> DataFrame:
        """Return each ``line_hash`` in ``lines`` that is common over all committed batches, with its ``keeper``."""
        totals = (
            lines.select("line_hash")
            .distinct()
            .selectExpr("*", "0L AS holders", "bigint(NULL) AS keeper")
        )
        for run in self.runs:
            run_counts = self._read(run).toDF(
                "line_hash", "known_holders", "known_keeper"
            )
            totals = totals.join(
                run_counts.hint("merge"), "line_hash", "left"
            ).selectExpr(
                "line_hash",
                "holders + coalesce(known_holders, 0) AS holders",
                "greatest(keeper, known_keeper) AS keeper",
            )
        return totals.filter(col("holders") >= self.min_docs).drop("holders")

    def expired_folders(self) -> list[str]:
        """List superseded or uncommitted run folders without deleting them. Do not call while adding a batch."""
        unreferenced = set(files.list_folders(self._spark, self._folder)) - {
            run.name for run in self.runs
        }
        return [
            f"{self._folder}/{name}"
            for name in sorted(unreferenced)
            if name.startswith("line_run_")
        ]

    def _compacted(self, runs: list[Run]) -> list[Run]:
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._fan_in
        ):
            # Read as plain Parquet: Spark 4.1 may assume that a union of bucketed tables preserves bucketing,
            # then use a non-bucketed scan, which would leave duplicate hashes unmerged.
            paths = (files.literal(self._location(run.name)) for run in level_runs)
            line_counts = (
                self._spark.read.schema(SCHEMA)
                .parquet(*paths)
                .repartition(self._buckets, "line_hash")
            )
            runs = [
                *runs[: -len(level_runs)],
                self._write(_merge_line_counts(line_counts), level_runs[0].level + 1),
            ]
        return runs

    def _read(self, run: Run) -> DataFrame:
        """Read a run through a short-lived table, since Spark only gets bucketing metadata from the catalog."""
        table = files.unique_name("line_run").replace("-", "_")
        location = json.dumps(self._location(run.name), ensure_ascii=False)
        self._spark.sql(
            f"CREATE TABLE {table} ({SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._buckets} BUCKETS LOCATION {location}"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _write(self, line_counts: DataFrame, level: int) -> Run:
        name = files.unique_name("line_run").replace("-", "_")
        writer = line_counts.write.bucketBy(self._buckets, "line_hash").sortBy(
            "line_hash"
        )
        writer.saveAsTable(name, "parquet", path=self._location(name))
        # The table is external, so dropping it does not delete its files.
        self._spark.sql(f"DROP TABLE {name}")
        return Run(name, level)

    def _location(self, name: str) -> str:
        return files.qualify_path(self._spark, f"{self._folder}/{name}")
