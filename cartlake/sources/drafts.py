"""Replace Parquet directories via staging, so a failed job leaves the previous output intact.

New data is written to a hidden staging directory next to its target and renamed only once complete.
The previous data is backed up in ``_replaced``, which readers ignore, until its owner cleans it up.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from itertools import takewhile
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from cartlake.parallel import run_each
from cartlake.sources import files


def replace_folders(
    spark: SparkSession,
    targets: Mapping[str, str],
    build_df: Callable[[str], DataFrame],
    workers: int = 1,
) -> list[str]:
    """Overwrite the directory for each name in ``targets`` with ``build_df(name)`` and return the names.

    Up to ``workers`` targets are staged concurrently, but they are promoted in order. If one fails,
    it and all later targets are left unchanged, as in a sequential run.
    """
    staged_paths: dict[str, str] = {}
    with ExitStack() as cleanup_stack:

        def write_to_staging(name: str) -> None:
            df = build_df(name)
            staging_path = cleanup_stack.enter_context(
                files.temporary_folder(spark, dirname(targets[name]), "_draft")
            )
            df.write.mode("append").parquet(staging_path)
            staged_paths[name] = staging_path

        try:
            run_each(spark, write_to_staging, targets, workers)
        finally:
            for name in takewhile(staged_paths.__contains__, targets):
                _promote_staged_folder(spark, staged_paths[name], targets[name])
    return list(targets)


def replaced_folders(spark: SparkSession, parent: str, prefix: str = "") -> list[str]:
    """Return the backup paths of replaced directories in ``parent`` whose names start with ``prefix``."""
    names = files.list_folders(spark, f"{parent}/_replaced")
    return [f"{parent}/_replaced/{name}" for name in names if name.startswith(prefix)]


def _promote_staged_folder(
    spark: SparkSession, staging_path: str, target_path: str
) -> None:
    with ExitStack() as rollback_stack:
        if files.exists(spark, target_path):
            backup_path = f"{dirname(target_path)}/_replaced/{files.unique_name(basename(target_path))}"
            files.rename(spark, target_path, backup_path)
            rollback_stack.callback(files.rename, spark, backup_path, target_path)
        files.rename(spark, staging_path, target_path)
        rollback_stack.pop_all()
