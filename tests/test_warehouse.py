"""Test loads, restarts, repairs and recovery against a persisted warehouse."""

import shutil
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error

from cartlake.frames import create_report_df
from cartlake.layers.gold import write_gold_snapshots
from cartlake.sources.extracts import Extracts
from cartlake.tables import DIM_LOCATION, FACT, TABLES
from cartlake.warehouse import views
from cartlake.warehouse.addresses import read_address_history, merge_addresses
from cartlake.warehouse.audit import audit_states
from cartlake.warehouse.constraints import stored_violations
from cartlake.warehouse.history import History, backfill_warehouse
from cartlake.warehouse.load import load_dimension, load_warehouse
from cartlake.warehouse.publication import (
    VIEWS,
    refresh_warehouse_views,
    register_views,
)
from cartlake.warehouse.recovery import load_with_recovery, recovery_report
from cartlake.warehouse.repair import repair_fact
from cartlake.warehouse.replay import get_fact_with_natural_keys
from cartlake.warehouse.store import Warehouse
from tests.archives import (
    DAY_1,
    DAY_2,
    DAY_3,
    combine_archives,
    make_sale,
    write_archive,
)
from tests.compare import assert_same_rows, collect_rows

# Order o1 goes from shipped to delivered, with almost every value corrected. Orders o2 to o4 reference
# initially unknown products. The product for o2 and o3 arrives in the next batch, which also resends o3.
SCENARIO_ARCHIVE = combine_archives(
    make_sale(DAY_1, order_status="shipped"),
    make_sale(DAY_1, "o2", without=["product"], product_id="late"),
    make_sale(DAY_1, "o3", without=["product"], product_id="late"),
    make_sale(DAY_1, "o4", without=["product"], product_id="never"),
    make_sale(
        DAY_2,
        without=["order_review"],
        order_delivered_customer_date="2025-01-05",
        customer_id="c2",
        price="11.00",
        payment_type="wallet",
        payment_value="13.50",
    ),
    make_sale(DAY_2, "o3", product_id="late", price="30.00"),
)


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory) -> Extracts:
    return Extracts(
        spark, write_archive(tmp_path_factory.mktemp("story"), SCENARIO_ARCHIVE)
    )


@pytest.fixture(scope="module")
def gold_dir(extracts) -> str:
    return write_gold_snapshots(extracts)


@pytest.fixture(scope="module")
def after_first(spark, gold_dir, tmp_path_factory) -> Warehouse:
    warehouse_dir = str(tmp_path_factory.mktemp("first"))
    load_warehouse(spark, gold_dir, warehouse_dir, DAY_1)
    return Warehouse(spark, warehouse_dir)


@pytest.fixture(scope="module")
def after_second(spark, gold_dir, after_first, tmp_path_factory) -> Warehouse:
    warehouse_dir = copy_warehouse(
        after_first, tmp_path_factory.mktemp("second")
    ).folder
    load_warehouse(spark, gold_dir, warehouse_dir, DAY_2)
    return Warehouse(spark, warehouse_dir)


def copy_warehouse(warehouse: Warehouse, target_dir) -> Warehouse:
    shutil.copytree(warehouse.folder, target_dir, dirs_exist_ok=True)
    return Warehouse(warehouse.spark, str(target_dir))


def assert_same_facts(actual: Warehouse, expected: Warehouse) -> None:
    assert_same_rows(
        *(
            collect_rows(get_fact_with_natural_keys(state).drop("order_item_sk"))
            for state in (actual, expected)
        )
    )


def diff_first_order(before: Warehouse, after: Warehouse) -> dict:
    old_row, new_row = (
        state[FACT.name].filter("order_id = 'o1'").first().asDict()
        for state in (before, after)
    )
    return {name: value for name, value in new_row.items() if value != old_row[name]}


def test_upsert_changes_only_updatable_columns(after_first, after_second):
    assert diff_first_order(after_first, after_second) == {
        "price": Decimal("11.00"),
        "payment_value": Decimal("13.50"),
        "review_score": None,
        "order_status": "delivered",
        "last_loaded": DAY_2,
    }


def test_stored_tables_match_declared_schemas(after_second):
    for name, table in TABLES.items():
        assert after_second[name].dtypes == list(table.stored_columns.items())


def test_rejected_rows_are_quarantined_by_date(after_second):
    rejected_df = after_second.rejects.read(
        "order_id string, unknown_product boolean, unknown_seller boolean"
    )
    assert sorted(rejected_df.collect()) == [
        (order_id, True, False, DAY_1) for order_id in ("o2", "o3", "o4")
    ]


def test_overwrite_columns_are_configurable(spark, gold_dir, after_first, tmp_path):
    warehouse_dir = copy_warehouse(after_first, tmp_path).folder
    load_warehouse(
        spark, gold_dir, warehouse_dir, DAY_2, overwrite=["delivered_date_key"]
    )
    assert diff_first_order(after_first, Warehouse(spark, warehouse_dir)) == {
        "delivered_date_key": 20250105,
        "last_loaded": DAY_2,
    }


def test_load_is_atomic_on_fact_write_failure_and_idempotent_on_retry(
    spark, gold_dir, after_first, tmp_path, monkeypatch
):
    warehouse_dir = copy_warehouse(after_first, tmp_path).folder

    def failing_write(self, name, df, original_write=Warehouse.write_version):
        failing_df = df.withColumn("failure", raise_error("disk full").cast("int"))
        return original_write(self, name, failing_df if name == FACT.name else df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Warehouse, "write_version", failing_write)
        load_warehouse(spark, gold_dir, warehouse_dir, DAY_2)
    states = {"before": after_first, "stopped": Warehouse(spark, warehouse_dir)}
    assert all(
        states["stopped"].folders(name) == after_first.folders(name) for name in TABLES
    )
    for stage in ("restarted", "repeated"):
        results = load_warehouse(spark, gold_dir, warehouse_dir, DAY_2)
        states[stage] = Warehouse(spark, warehouse_dir)
    assert not any(result.inserted or result.updated for result in results)
    assert sorted(audit_states(spark, states).collect()) == [
        ("before", 1, 0, 12.5, 0, 0, 0),
        ("repeated", 2, 2, 46.0, 0, 0, 0),
        ("restarted", 2, 2, 46.0, 0, 0, 0),
        ("stopped", 1, 0, 12.5, 0, 0, 0),
    ]


def test_audits_detect_duplicate_reassigned_and_orphaned_keys(
    spark, after_first, tmp_path
):
    corrupted = copy_warehouse(after_first, tmp_path)
    corrupted.append("dim_product", corrupted["dim_product"])
    corrupted.replace(
        "dim_seller",
        corrupted["dim_seller"].withColumn("seller_key", lit(-1).cast("bigint")),
    )
    audit_df = audit_states(spark, {"sound": after_first, "damaged": corrupted})
    assert audit_df.filter("stage = 'damaged'").first()[-3:] == (1, 1, 1)
    assert sorted(stored_violations(corrupted).collect()) == [
        ("dim_product", "product_id", "duplicate", 1),
        ("dim_product", "product_key", "duplicate", 1),
        ("fact_order", "seller_key", "orphan", 1),
    ]


def test_empty_batch_warns_and_leaves_tables_unchanged(
    spark, gold_dir, after_second, tmp_path, caplog
):
    warehouse_dir = copy_warehouse(after_second, tmp_path).folder
    assert load_warehouse(spark, gold_dir, warehouse_dir, DAY_3)[-1] == (
        FACT.name,
        0,
        0,
        0,
        0,
        0,
        2,
    )
    assert caplog.text.count("stays as it is") == len(TABLES)
    assert all(
        Warehouse(spark, warehouse_dir).folders(name) == after_second.folders(name)
        for name in TABLES
    )


def test_load_defaults_to_all_gold_dates(spark, gold_dir, after_second, tmp_path):
    assert len(load_warehouse(spark, gold_dir, str(tmp_path))) == 2 * len(TABLES)
    assert_same_facts(Warehouse(spark, str(tmp_path)), after_second)


def test_empty_gold_warns_and_leaves_six_empty_tables(
    spark, archive_dir, tmp_path, caplog
):
    empty_gold_dir = write_gold_snapshots(Extracts(spark, archive_dir({})))
    assert load_warehouse(spark, empty_gold_dir, str(tmp_path)) == []
    assert "gold has no rows" in caplog.text
    assert all(Warehouse(spark, str(tmp_path))[name].isEmpty() for name in TABLES)


def test_nan_is_stored_as_null(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    batch_df = create_report_df(
        spark, [(DAY_1, "1", "a", "b", float("nan"), 2.0)], DIM_LOCATION.gold_schema
    )
    load_dimension(warehouse, DIM_LOCATION, batch_df)
    assert warehouse[DIM_LOCATION.name].select("avg_lat", "avg_lng").collect() == [
        (None, 2.0)
    ]


def test_incremental_load_rewrites_only_affected_month_partitions(
    spark, archive_dir, tmp_path
):
    def make_sale_in_month(ingestion_date, order_id: str, month: str, **overrides):
        return make_sale(
            ingestion_date,
            order_id,
            customer_id=order_id,
            order_purchase_timestamp=f"{month}-15",
            **overrides,
        )

    months = [f"{year}-{month:02}" for year in (2023, 2024) for month in range(1, 13)]
    corrected_sale = make_sale_in_month(
        DAY_2, "2023-05", "2024-08", without=["customer"], price="11.00"
    )
    archive = combine_archives(
        *(make_sale_in_month(DAY_1, month, month) for month in months),
        make_sale_in_month(DAY_2, "new", "2025-01"),
        corrected_sale,
    )
    batches = Extracts(
        spark,
        archive_dir(
            combine_archives(archive, make_sale_in_month(DAY_2, "late", "2024-02"))
        ),
    )
    before = backfill_warehouse(batches.before(DAY_2), str(tmp_path))
    load_warehouse(spark, write_gold_snapshots(batches.of_date(DAY_2)), str(tmp_path))
    after = Warehouse(spark, str(tmp_path))

    def get_partition_months(paths: set[str]) -> list[str]:
        return sorted(path.split("/")[-2].removeprefix("part=") for path in paths)

    old_files, new_files = (
        set(state[FACT.name].inputFiles()) for state in (before, after)
    )
    assert (
        len(old_files),
        get_partition_months(old_files - new_files),
        get_partition_months(new_files - old_files),
    ) == (24, ["202305"], ["202305", "202402", "202501"])
    assert set(before["dim_customer"].inputFiles()) < set(
        after["dim_customer"].inputFiles()
    )
    corrected_df = after[FACT.name].filter("order_id = '2023-05'")
    assert corrected_df.select("order_date_key", "price").collect() == [(20230515, 11)]
    assert after[FACT.name].count() == after.row_count(FACT) == 26


def test_daily_loads_resume_after_backfill(
    spark, extracts, gold_dir, after_second, tmp_path
):
    backfill_warehouse(extracts.before(DAY_2), str(tmp_path))
    load_warehouse(spark, gold_dir, str(tmp_path), DAY_2)
    assert_same_facts(Warehouse(spark, str(tmp_path)), after_second)
    with pytest.raises(ValueError, match="already holds"):
        backfill_warehouse(extracts, str(tmp_path))


def test_repair_updates_only_selected_columns_and_is_idempotent(
    spark, extracts, after_second, tmp_path
):
    columns = ["delivered_date_key", "payment_type"]
    repairs_df = repair_fact(
        copy_warehouse(after_second, tmp_path), History(extracts), columns
    )
    assert repairs_df.collect() == [
        ("o1", 1, DAY_2, None, 20250105, "voucher", "wallet")
    ]
    repaired = Warehouse(spark, str(tmp_path))
    assert diff_first_order(after_second, repaired) == {
        "delivered_date_key": 20250105,
        "payment_type": "wallet",
    }
    assert repair_fact(repaired, History(extracts), columns).isEmpty()


def test_recovery_inserts_pending_items_once_without_overwriting(
    spark, gold_dir, tmp_path
):
    for ingestion_date in (DAY_1, DAY_2, DAY_2):
        load_with_recovery(spark, gold_dir, str(tmp_path), ingestion_date)
    warehouse = Warehouse(spark, str(tmp_path))
    assert sorted(warehouse.fact("order_id", "price").collect()) == [
        ("o1", 11),
        ("o2", 10),
        ("o3", 30),
    ]
    assert sorted(recovery_report(warehouse).collect()) == [
        ("o2", 1, DAY_1, DAY_2, 31, "recovered"),
        ("o3", 1, DAY_1, DAY_2, 31, "loaded_anyway"),
        ("o4", 1, DAY_1, None, None, "waiting"),
    ]


def test_recovered_item_keeps_surrogate_key_when_reingested(
    spark, archive_dir, tmp_path
):
    archive = combine_archives(
        make_sale(DAY_1, without=["seller"]),
        make_sale(DAY_2, "o2"),
        make_sale(DAY_3, price="7.00"),
    )
    gold_dir = write_gold_snapshots(Extracts(spark, archive_dir(archive)))
    states = []
    for ingestion_date in (DAY_1, DAY_2, DAY_3):
        load_with_recovery(spark, gold_dir, str(tmp_path), ingestion_date)
        states.append(Warehouse(spark, str(tmp_path)))
    outcomes = [recovery_report(state).first().outcome for state in states]
    assert outcomes == ["waiting", "recovered", "loaded_anyway"]
    assert diff_first_order(*states[1:]) == {
        "price": Decimal("7.00"),
        "last_loaded": DAY_3,
    }


def test_refresh_publishes_all_views_atomically(
    spark, gold_dir, after_first, tmp_path, monkeypatch
):
    def read_view_totals() -> list:
        register_views(Warehouse(spark, warehouse_dir))
        return [
            spark.sql(f"SELECT sum({revenue_col}) FROM {name}").first()[0]
            for name, revenue_col in VIEWS.items()
        ]

    warehouse_dir = copy_warehouse(after_first, tmp_path).folder
    refresh_warehouse_views(spark, warehouse_dir)
    load_warehouse(spark, gold_dir, warehouse_dir, DAY_2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="no_such_column"
    ):
        patch.setattr(
            views,
            "rfm_measures",
            lambda star, as_of: star[FACT.name].select("no_such_column"),
        )
        refresh_warehouse_views(spark, warehouse_dir)
    assert read_view_totals() == [None, 12.5, 10, 10, 12.5]
    refresh_warehouse_views(spark, warehouse_dir)
    assert read_view_totals() == [46, 46, 41, 41, 46]


def test_address_history_accepts_replay_and_correction_but_rejects_older_date(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))

    def merge_and_read_history(ingestion_date, zip_prefix: str | None) -> list:
        merge_addresses(
            warehouse,
            create_report_df(
                spark, [("s", zip_prefix)], "seller_id string, zip_code_prefix string"
            ),
            ingestion_date,
        )
        return sorted(read_address_history(warehouse).collect())

    initial_history = merge_and_read_history(DAY_1, None)
    updated_history = [
        ("s", 1, None, DAY_1, DAY_2, False),
        ("s", 2, "2", DAY_2, None, True),
    ]
    assert merge_and_read_history(DAY_2, "2") == updated_history
    assert merge_and_read_history(DAY_2, "2") == updated_history
    assert merge_and_read_history(DAY_2, None) == initial_history
    with pytest.raises(ValueError, match="already past"):
        merge_and_read_history(DAY_1, "1")
