"""Test versioned and date-partitioned tables, scratch space and concurrent jobs."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from cartlake.parallel import run_each
from cartlake.sources import files, versions
from cartlake.sources.scratch import materialize, scratch_folder, temporary_scratch
from cartlake.sources.slices import DatedTable
from cartlake.sources.versions import MissingTableError, TableSet


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_changes_are_visible_only_after_commit_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    writer = TableSet(spark, str(tmp_path))
    writer.replace("numbers", spark.range(2))
    with pytest.raises(MissingTableError):
        TableSet(spark, str(tmp_path))["numbers"]
    writer.commit()
    reader = TableSet(spark, str(tmp_path))
    writer.replace("numbers", spark.range(5, 6))
    writer.commit()
    assert ids(reader["numbers"]) == [0, 1]
    assert ids(TableSet(spark, str(tmp_path))["numbers"]) == [5]


def test_latest_version_is_found_across_folders_ignoring_incomplete_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "VERSIONS_PER_FOLDER", 3)
    for _ in range(11):
        TableSet(spark, str(tmp_path)).commit()
    (tmp_path / "_versions" / "00000004").mkdir()
    assert TableSet(spark, str(tmp_path)).version == 11


def test_second_concurrent_writer_fails_on_commit(spark, tmp_path):
    first_writer = TableSet(spark, str(tmp_path))
    second_writer = TableSet(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_append_overwrites_only_specified_partitions(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.create("numbers", "id bigint", partitioned_by="nullif(id div 10, 0)")
    tables.append("numbers", spark.range(-15, 30, 10))
    tables.commit()
    initial_folders = tables.folders("numbers")
    tables.append("numbers", spark.range(19, 21), replacing=[-1, 1])
    tables.commit()
    assert ids(tables["numbers"]) == [-5, 5, 19, 20, 25]
    assert ids(tables.read_parts("numbers", [0, 2, 7])) == [-5, 5, 20, 25]
    replaced_folders = [
        f"{tmp_path}/numbers/{folder}"
        for folder in initial_folders
        if folder.endswith("1")
    ]
    assert (
        tables.expired_folders(versions_kept=1) == replaced_folders
        and tables.expired_folders() == []
    )


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path))
    for df in (spark.range(9), spark.range(2)):
        table.replace_slice("2025-01-01", df)
    with pytest.raises(Exception, match="disk full"):
        table.replace_slice(
            "2025-01-01", spark.range(5).select(raise_error("disk full").cast("int"))
        )
    assert ids(spark.read.parquet(str(tmp_path))) == [0, 1]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_replaced",
        "batch_ingest_date=2025-01-01",
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_scratch_removes_only_tables_created_in_scope_including_by_other_threads(
    spark,
):
    def write_scratch_file(num_rows: int) -> str:
        return materialize(spark.range(num_rows), "numbers").inputFiles()[0]

    existing_path = write_scratch_file(1)
    with temporary_scratch(spark):
        temp_paths = run_each(spark, write_scratch_file, [2, 3])
    paths_exist = [
        files.exists(spark, path)
        for path in (existing_path, *temp_paths, write_scratch_file(4))
    ]
    assert paths_exist == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_non_date_partition_value_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        DatedTable(spark, str(tmp_path)).replace_slice(
            "2025-01-01/../..", spark.range(1)
        )


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("caller", "nightly")
    results = run_each(
        spark, lambda n: (n, context.getLocalProperty("caller")), range(20)
    )
    assert results == [(n, "nightly") for n in range(20)]


def test_no_job_starts_after_a_failure(spark):
    started_jobs = []

    def fail_job(job_id: int) -> None:
        started_jobs.append(job_id)
        raise KeyError(job_id)

    with pytest.raises(KeyError):
        run_each(spark, fail_job, range(50), workers=2)
    assert len(started_jobs) <= 2


def test_partition_overwrite_rolls_back_when_staging_rename_fails(
    spark, tmp_path, monkeypatch
):
    table = DatedTable(spark, str(tmp_path))
    original_rename = files.rename
    table.replace_slice("2025-01-01", spark.range(2))

    def fail_staging_rename(spark, path: str, new_path: str) -> None:
        if "/_draft" in path:
            raise OSError("store unavailable")
        original_rename(spark, path, new_path)

    monkeypatch.setattr(files, "rename", fail_staging_rename)
    with pytest.raises(OSError, match="unavailable"):
        table.replace_slice("2025-01-01", spark.range(5))
    assert ids(table.read_slice("2025-01-01", "id long")) == [0, 1]
