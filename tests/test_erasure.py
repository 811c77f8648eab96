"""Tests for erasing a person's PII from the daily job's output. All customers, locations and reviews are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake.cli import main
from cartlake.frames import create_report_df
from cartlake.plans import erasure
from cartlake.plans.daily import Folders, run_dates
from cartlake.plans.erasure import dormant_persons, erase_persons, superseded_folders
from cartlake.sources.extracts import Extracts
from cartlake.warehouse.store import Warehouse
from tests.archives import DAY_1, DAY_2, combine_archives, make_sale, write_deliveries

ERASED_CUSTOMER = {
    "customer_id": "c2",
    "customer_unique_id": "private id",
    "customer_city": "private town",
    "review_comment_message": "private words",
    "order_purchase_timestamp": "2023-12-31 23:59:59",
}
RETAINED_CUSTOMER = {
    "review_comment_title": "fine",
    "order_purchase_timestamp": "2024-01-01 00:00:00",
}


@pytest.fixture(scope="module")
def loaded_lake(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("lake")
    write_deliveries(
        root / "raw",
        combine_archives(
            make_sale(DAY_1, **RETAINED_CUSTOMER),
            make_sale(DAY_2, "o2", **ERASED_CUSTOMER),
        ),
    )
    run_dates(
        spark,
        Folders.under(str(root)),
        [DAY_1, DAY_2],
        volume_threshold=0,
        retry_delay=0,
    )
    return root


@pytest.fixture
def root(loaded_lake, tmp_path) -> Path:
    return shutil.copytree(loaded_lake, tmp_path / "lake")


@pytest.fixture
def persons(spark):
    return create_report_df(
        spark,
        [("private id",), ("private id",), (None,), ("nobody",)],
        "customer_unique_id string",
    )


def find_files_with_pii(root: Path, outside: list[str]) -> list[Path]:
    paths = (
        path
        for path in root.rglob("*.parquet")
        if not any(map(path.is_relative_to, outside))
    )
    return [
        path
        for path in paths
        if "private" in str(pq.ParquetFile(path).read().to_pylist())
    ]


def test_person_with_purchase_on_cutoff_date_is_not_dormant(spark, loaded_lake):
    dormant_df = dormant_persons(
        Extracts(spark, f"{loaded_lake}/bronze"), since=date(2024, 1, 1)
    )
    assert dormant_df.collect() == [("private id",)]


def test_erasure_leaves_pii_only_in_reported_directories(
    spark, root, persons, tmp_path, capsys
):
    def collect_customers(*columns: str) -> list:
        return sorted(
            Warehouse(spark, f"{root}/warehouse")["dim_customer"]
            .select("customer_id", *columns)
            .collect()
        )

    original_keys = collect_customers("customer_key", "created_at")
    day_1_files = set(root.glob(f"*/*/*={DAY_1}/*"))
    persons.write.parquet(f"{tmp_path}/persons")
    assert main(["erase", f"--root-dir={root}", f"--persons={tmp_path}/persons"]) == 0

    assert find_files_with_pii(root, outside=[])
    assert find_files_with_pii(root, outside=capsys.readouterr().out.splitlines()) == []
    assert collect_customers("customer_unique_id", "zip_code_prefix") == [
        ("c1", "u1", "00001"),
        ("c2", None, None),
    ]
    assert collect_customers("customer_key", "created_at") == original_keys
    assert set(root.glob(f"*/*/*={DAY_1}/*")) == day_1_files
    assert dict(
        spark.sql("SELECT customer_unique_id, frequency FROM vw_customer_rfm").collect()
    ) == {"u1": 1, None: 1}
    assert erase_persons(spark, Folders.under(str(root)), persons) == []


def test_interrupted_erasure_can_be_retried(spark, root, persons, monkeypatch):
    def raise_storage_error(*args) -> None:
        raise OSError("storage is away")

    folders = Folders.under(str(root))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "commit_views", raise_storage_error)
        erase_persons(spark, folders, persons)
    assert erase_persons(spark, folders, persons) == [
        ("warehouse", "dim_customer", None, 1),
        ("bronze", "customer", DAY_2, 1),
    ]
    assert find_files_with_pii(root, outside=superseded_folders(spark, folders)) == []
