"""Spark session configuration for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would prevent AQE from detecting skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state retains every key, so keep it on disk and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A multi-date run reuses a few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A single user needs no isolation, and a class loader per session or stream would recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the whole plan description after every stage, so simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Reading a table lists one folder per month. Above the default of 32, Spark would launch a listing job each time.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Tables are committed by a pointer update or a rename, so _SUCCESS files are not needed.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Recording the Python call site of every column costs more than planning a daily batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cartlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partition count come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
