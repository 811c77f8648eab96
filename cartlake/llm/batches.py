"""Helpers for running NumPy code over bounded-size Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterable[pa.RecordBatch]


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions. AQE would otherwise coalesce by size, ignoring compute cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    add_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like ``map_batches``, but rows with the same integer ``key`` are contiguous and in one batch.

    A batch holds many groups, which avoids one call per small group. Callers must bound the group size.
    """
    sorted_df = spread(df, key).sortWithinPartitions(key)
    return map_batches(
        sorted_df, lambda batches: func(_align_batches_to_groups(batches, key)), schema
    )


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(combined[key].to_numpy())[-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def runs(key: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(start, end)
        for start, end in pairwise([*run_starts(key).tolist(), len(key)])
    )


def pieces(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches at row boundaries into chunks with about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        yield from (batch[run] for run in runs(end_offsets // target_bytes))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. Inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
