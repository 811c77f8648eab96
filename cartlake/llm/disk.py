"""Keep the peak disk usage of a multi-step job close to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its table is written. By default they are only
    # cleaned up after a JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression for scratch tables and shuffle file cleanup after each step."""
    previous_conf = {name: spark.conf.get(name) for name in _SPARK_CONF}
    try:
        for name, value in _SPARK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)
