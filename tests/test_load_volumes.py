"""Tests that warehouse loads shuffle IDs only when necessary."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from cartlake.layers import star
from cartlake.layers.gold import write_gold_snapshots, read_gold
from cartlake.operators.joins import join_lookup_results
from cartlake.operators.ranking import with_tiles
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder, temporary_scratch
from cartlake.tables import DIM_SELLER, FACT
from cartlake.warehouse import load
from cartlake.warehouse.constraints import _duplicate_key_violations, orphan_counts
from cartlake.warehouse.history import backfill_warehouse, keyed_final_items
from cartlake.warehouse.recovery import warehouse_late_item_recovery
from cartlake.warehouse.store import Warehouse
from cartlake.warehouse.views import customer_rfm
from tests.archives import DAY_1, DAY_2, combine_archives, make_sale
from tests.test_scaling import NO_BROADCASTS, get_executed_plan


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure(NO_BROADCASTS)


def test_shuffles_only_dimension_rows_referenced_by_batch(spark, tmp_path, capsys):
    def make_batch(step: int):
        sellers_df = spark.range(0, 20_000, step).selectExpr(
            "string(id) AS seller_id", "'1' AS zip_code_prefix"
        )
        return sellers_df.selectExpr("*", f"DATE '{DAY_1}' AS ingestion_date")

    warehouse = Warehouse(spark, str(tmp_path))
    load.load_dimension(warehouse, DIM_SELLER, make_batch(1))
    resolved_df = warehouse.resolve_keys(make_batch(200), filtered=["seller_key"])
    assert len({row.seller_key for row in resolved_df.collect()} - {None}) == 100
    resolved_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 1000


def test_only_rejected_and_duplicate_rows_retain_natural_keys(
    spark, archive_dir, tmp_path
):
    archive = combine_archives(
        make_sale(DAY_1, "plain"),
        make_sale(DAY_1, "unknown", without=["product"], product_id="late"),
        make_sale(DAY_1, "unreadable", order_item_id="x"),
        make_sale(DAY_1, "twice"),
        make_sale(DAY_1, "twice", without=["order"], price="11.00"),
    )
    extracts = Extracts(spark, archive_dir(archive))
    warehouse = backfill_warehouse(extracts, str(tmp_path))
    incoming_df = load.with_load_dates(star.fact_order(extracts.typed))
    resolved_df = load.resolve_surrogate_keys(
        warehouse, incoming_df, spared=load.NATURAL_KEY_COLUMNS
    )
    actual_df = resolved_df.selectExpr(
        "order_id", "isnotnull(product_id)", "isnotnull(product_key)", "has_rivals"
    )
    assert sorted(actual_df.collect()) == [
        ("plain", False, True, None),
        ("twice", True, True, True),
        ("twice", True, True, True),
        ("unknown", True, False, None),
        ("unreadable", True, True, None),
    ]


def test_gold_fact_reuses_materialized_customer_dimension(
    spark, messy_dir, written_plans
):
    extracts = Extracts(spark, messy_dir)
    actual_df = read_gold(spark, write_gold_snapshots(extracts), FACT.name)
    expected_df = star.fact_order(extracts.typed)
    assert Counter(actual_df.select(expected_df.columns).collect()) == Counter(
        expected_df.collect()
    )
    (plan,) = written_plans(f"/{FACT.name}")
    assert "customer_unique_id" not in plan


def test_join_lookup_results_keeps_adjacent_rows_colocated(spark, many_partitions):
    df = spark.range(-800, 800)
    halves_df = df.selectExpr("id", "IF(id % 2 = 0, id div 2, NULL) AS half")
    thirds_df = df.filter("id % 3 = 0").selectExpr("id", "id div 3 AS third")
    actual = sorted(
        join_lookup_results(df, "id", [halves_df, thirds_df])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (n, None if n % 2 else n // 2, None if n % 3 else n // 3)
        for n in range(-800, 800)
    ]
    assert [row[:3] for row in actual] == expected
    assert len({row.task for row in actual}) > 1
    assert (
        sum(row.task != next_row.task for row, next_row in zip(actual, actual[1:]))
        < len(actual) / 10
    )


def test_replay_with_recovery_materializes_only_pending_rows_to_assign_row_ids(
    spark, configure, archive_dir, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    archive = combine_archives(
        make_sale(DAY_1, "early", without=["product"], product_id="late"),
        make_sale(DAY_2, "punctual", product_id="late"),
    )
    report_df = warehouse_late_item_recovery(spark, archive_dir(archive))
    assert report_df.collect() == [("early", 1, DAY_1, DAY_2, 31, "recovered")]
    assert not any("/gold-" in plan for plan in written_plans("/offered-"))


def test_backfill_resolves_batches_only_for_redelivered_customers(
    spark, archive_dir, tmp_path, capsys
):
    new_location = {
        "customer_zip_code_prefix": "00002",
        "geolocation_zip_code_prefix": "00002",
    }
    archive = combine_archives(
        make_sale(DAY_1, "before_moving"),
        make_sale(DAY_2, "after_moving", **new_location),
        make_sale(DAY_1, "listed", customer_id="once"),
        make_sale(DAY_2, "unlisted", without=["customer"], customer_id="once"),
        {
            "customer": [
                make_sale(DAY_1, customer_id=f"idle{n}")["customer"][0]
                for n in range(1000)
            ]
        },
    )
    extracts = Extracts(spark, archive_dir(archive))
    warehouse = backfill_warehouse(extracts, str(tmp_path))
    zip_by_location_key = dict(
        warehouse["dim_location"].select("location_key", "zip_code_prefix").collect()
    )
    items_df = keyed_final_items(extracts, warehouse)
    actual = {
        row.order_id: zip_by_location_key.get(row.customer_location_key)
        for row in items_df.collect()
    }
    assert actual == {
        "before_moving": "00001",
        "after_moving": "00002",
        "listed": "00001",
        "unlisted": None,
    }
    items_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 3000


def read_scratch_footers(spark) -> list[pq.FileMetaData]:
    scratch_dir = Path(scratch_folder(spark, "unused").removeprefix("file:")).parent
    return [pq.read_metadata(path) for path in scratch_dir.rglob("*.parquet")]


def test_with_tiles_sorts_only_ids_tied_at_ntile_boundaries(spark, many_partitions):
    df = spark.range(5003).selectExpr(
        "md5(string(id)) AS id", "id % 97 AS days", "decimal(id % 701) / 4 AS spend"
    )
    expected_df = df.selectExpr(
        "*",
        *(
            f"ntile(5) OVER (ORDER BY {sort_expr}, id)"
            for sort_expr in ("days", "spend DESC")
        ),
    )
    with temporary_scratch(spark):
        actual_df = with_tiles(
            df, {"recent": col("days"), "rich": -col("spend")}, "id", 5
        )
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())
        assert (
            0
            < sum(
                footer.num_rows
                for footer in read_scratch_footers(spark)
                if "tie" in footer.schema.names
            )
            < 500
        )


def test_customer_rfm_scratch_files_use_zstd_to_compress_ids(spark, messy_dir):
    with temporary_scratch(spark):
        customer_rfm(spark, messy_dir)
        non_empty_footers = [
            footer for footer in read_scratch_footers(spark) if footer.num_rows
        ]
    assert {
        footer.row_group(0).column(0).compression for footer in non_empty_footers
    } == {"ZSTD"}


def test_duplicate_surrogate_keys_are_counted_without_shuffling_each_key(spark, capsys):
    keys_df = (
        spark.range(-10_000, 10_000)
        .union(spark.range(-70, 70))
        .union(spark.range(63, 65))
    )
    violations_df = _duplicate_key_violations(
        DIM_SELLER, keys_df.toDF("seller_key"), ["seller_key"], by=[]
    ).select("violations")
    assert violations_df.collect() == [(142,)]
    violations_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 2000


def test_orphan_foreign_keys_are_counted_in_one_shuffle(spark):
    fact_df = spark.range(100).selectExpr(
        "id % 10 AS customer_location_key",
        "IF(id < 93, NULL, id) AS seller_location_key",
        "id % 9 AS seller_key",
    )
    tables = {
        FACT.name: fact_df,
        "dim_location": spark.range(17).selectExpr(
            "IF(id < 16, id % 8, NULL) AS location_key"
        ),
        "dim_seller": spark.range(100).toDF("seller_key"),
    }
    orphans_df = orphan_counts(
        tables,
        [
            foreign_key
            for foreign_key in FACT.links
            if foreign_key.column in fact_df.columns
        ],
    )
    assert get_executed_plan(orphans_df).count("Exchange hashpartitioning") == 1
    assert dict(orphans_df.collect()) == {
        "customer_location_key": 20,
        "seller_location_key": 7,
    }
