"""Run independent Spark jobs concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

# Enough for one job per entity.
WORKERS = 9


def run_each(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = WORKERS,
) -> list[Result]:
    """Run ``job`` for every item, up to ``workers`` at a time, and return the results in order.

    If an item fails, later items that have not started are skipped. Running jobs finish, and then
    the first failure is raised.
    """
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [job(item) for item in items]
    failed_indices = []

    def run_item(index: int) -> Result | None:
        if any(failed_index < index for failed_index in failed_indices):
            return None
        try:
            return job(items[index])
        except BaseException:
            failed_indices.append(index)
            raise

    with ThreadPoolExecutor(workers) as pool:
        # Each item gets its own copy of the caller's context variables, job group and tags.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_item), index
            )
            for index in range(len(items))
        ]
    return [future.result() for future in futures]


def run_together(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run the given jobs concurrently and return their results in order."""
    return run_each(spark, lambda job: job(), jobs)
