"""Tests for backfilling missed dates, quarantining invalid rows and publishing catalog views."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from cartlake.cli import main
from cartlake.layers.gold import write_gold_snapshots
from cartlake.plans.publish import load_and_publish, published_view_catalog
from cartlake.sources.extracts import Extracts
from cartlake.tables import FACT, TABLES
from cartlake.warehouse.audit import audit_states
from cartlake.warehouse.history import backfill_warehouse
from cartlake.warehouse.missed import warehouse_backfill
from cartlake.warehouse.publication import (
    VIEWS,
    published_as_of,
    refresh_warehouse_views,
    view_totals,
)
from cartlake.warehouse.quarantine import OFFENDERS_TABLE
from cartlake.warehouse.store import Warehouse
from tests.archives import DAY_1, DAY_2, DAY_3, combine_archives, make_sale
from tests.compare import assert_same_rows, collect_rows


def test_missed_date_load_preserves_keys_updates_month_partitions_and_is_idempotent(
    spark, archive_dir, tmp_path
):
    archive = combine_archives(
        make_sale(DAY_1, order_purchase_timestamp="2024-10-01", seller_id="only once"),
        make_sale(DAY_2, price="11.00"),
        make_sale(DAY_2, "o2", without=["seller"], seller_id="only once"),
        make_sale(DAY_3, "not loaded yet"),
    )
    extracts = Extracts(spark, archive_dir(archive))
    states = {"before": backfill_warehouse(extracts.of_date(DAY_2), str(tmp_path))}
    load_args = [
        "load-missed",
        f"--data-dir={extracts.folder}",
        f"--warehouse-dir={tmp_path}",
        f"--day={DAY_1}",
    ]
    for stage in ("once", "twice"):
        assert main(load_args) == 0
        states[stage] = Warehouse(spark, str(tmp_path))
    items_df = states["once"].fact("order_id", "order_date_key", "price")
    assert sorted(items_df.collect()) == [("o1", 20241001, 11), ("o2", 20241220, 10)]
    assert states["once"].read_parts(FACT.name, [202410]).count() == 1
    assert all(
        states["twice"].folders(name) == states["once"].folders(name) for name in TABLES
    )
    assert {row[-3:] for row in audit_states(spark, states).collect()} == {(0, 0, 0)}


def test_invalid_rows_fail_audit_and_are_quarantined_once_after_failed_commit(
    spark, archive_dir, tmp_path, monkeypatch, caplog
):
    archive = combine_archives(
        make_sale(DAY_1),
        make_sale(DAY_1, "o2", review_score="9"),
        make_sale(DAY_1, "o3"),
    )
    corrupted = backfill_warehouse(Extracts(spark, archive_dir(archive)), str(tmp_path))
    audit_args, recover_args = (
        [command, f"--warehouse-dir={tmp_path}"] for command in ("audit", "recover")
    )
    assert main(audit_args) == 0
    corruption_exprs = {
        "seller_location_key": "IF(order_id = 'o3', -1, seller_location_key)"
    }
    corruption_exprs["price"] = "IF(order_id = 'o3', -price, price)"
    corrupted.replace(
        FACT.name,
        corrupted[FACT.name].withColumns(
            {name: expr(sql) for name, sql in corruption_exprs.items()}
        ),
    )
    corrupted.commit()
    assert main(audit_args) == 1
    assert (
        "fact_order.seller_location_key breaks the rule 'orphan' in 1 rows"
        in caplog.text
    )
    assert Warehouse(spark, str(tmp_path)).version == corrupted.version

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "commit", lambda warehouse: 1 / 0)
        main(recover_args)
    assert (
        main(recover_args) == 1
    ), "too few rows remain for the default volume threshold"
    assert published_as_of(Warehouse(spark, str(tmp_path))) is None
    assert main([*recover_args, "--volume-threshold=0"]) == 0
    recovered = Warehouse(spark, str(tmp_path))
    assert sorted(
        recovered[OFFENDERS_TABLE].select("order_id", "failed_checks").collect()
    ) == [("o2", "16"), ("o3", "13,14")]
    combined_df = recovered[FACT.name].union(
        recovered[OFFENDERS_TABLE].drop("failed_checks")
    )
    assert_same_rows(collect_rows(combined_df), collect_rows(corrupted[FACT.name]))
    assert (recovered.row_count(FACT), published_as_of(recovered)) == (1, DAY_1)


def test_each_successful_publication_is_visible_to_another_session(spark, archive_dir):
    archive = combine_archives(
        make_sale(DAY_1, without=["geolocation"]),
        make_sale(DAY_2, order_purchase_timestamp="2025-01-01"),
        make_sale(DAY_3, "misrated", review_score="9"),
    )
    revenue_by_view = dict(zip(VIEWS, [12.5, 12.5, 10.0, 10.0, 12.5]))
    expected = [
        (
            day,
            name,
            DAY_2,
            1,
            revenue,
            date(2024, 12, 20) if name == "vw_customer_rfm" else None,
        )
        for day in (DAY_2, DAY_3)
        for name, revenue in revenue_by_view.items()
    ]
    assert_same_rows(
        collect_rows(published_view_catalog(spark, archive_dir(archive))), expected
    )


def test_open_session_sees_new_publications_but_not_failed_or_older_ones(
    spark, archive_dir, tmp_path, monkeypatch
):
    gold_dir = write_gold_snapshots(
        Extracts(
            spark,
            archive_dir(combine_archives(make_sale(DAY_1), make_sale(DAY_2, "o2"))),
        )
    )
    reader_session = spark.newSession()
    warehouse_dir = str(tmp_path / "ware house")

    def collect_revenues() -> set[float]:
        return {row.revenue for row in view_totals(reader_session, "shop.").collect()}

    load_and_publish(spark, gold_dir, warehouse_dir, DAY_1, 0, database="shop")
    assert collect_revenues() == {10, 12.5}
    for day in (DAY_2, DAY_1):
        load_and_publish(spark, gold_dir, warehouse_dir, day, 0)
        assert (
            published_as_of(Warehouse(spark, warehouse_dir)),
            collect_revenues(),
        ) == (DAY_2, {20, 25})
    recency_days, today = reader_session.sql(
        "SELECT recency_days, current_date() FROM shop.vw_customer_rfm"
    ).first()
    assert recency_days == (today - date(2024, 12, 20)).days

    truncated = Warehouse(spark, warehouse_dir)
    truncated.replace(FACT.name, truncated[FACT.name].limit(0))
    truncated.commit()
    monkeypatch.setattr(Warehouse, "commit", lambda warehouse: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh_warehouse_views(spark, warehouse_dir)
    assert collect_revenues() == {20, 25}
