"""Working space in the shared folder named by ``spark.checkpoint.dir``.

What a job keeps there survives the loss of any executor. Each application writes below a folder
of its own, ``cartlake-<application id>``. Tables written inside a ``temporary_scratch`` block are
removed after it. The others stay, because a returned DataFrame may still read them, and can be
expired once the application has ended.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Directory of the innermost active temporary_scratch block.
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@cache
def _local_fallback() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="cartlake-", ignore_cleanup_errors=True)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = _local_fallback().name
    return f"{shared_dir.rstrip('/')}/cartlake-{sc.applicationId}"


def _parent_folder(spark: SparkSession) -> str:
    return _temporary_folder.get() or _application_folder(spark)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a temporary directory that is deleted on exit.

    Intended for recurring steps, such as a load or a streaming micro-batch. Results must be
    written elsewhere or collected before the block exits.
    """
    with files.temporary_folder(spark, _parent_folder(spark), "step") as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_parent_folder(spark)}/{files.unique_name(prefix)}"


def materialize(
    rows: DataFrame,
    prefix: str,
    partitioned_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    folder = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(folder, partitionBy=partitioned_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(folder))


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the named aggregate metrics during the next write of ``rows``.

    Do not shuffle afterwards: retried tasks can be double-counted in any stage but the write stage.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation


def materialize_measured(
    rows: DataFrame,
    prefix: str,
    partitioned_by: str | None = None,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the named aggregate metrics in the same pass."""
    rows, observation = observed(rows, **metrics)
    return materialize(rows, prefix, partitioned_by), observation.get
