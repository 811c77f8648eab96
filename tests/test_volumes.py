"""Test that jobs limit shuffle volume and task skew, even with automatic broadcast joins disabled."""

import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake.analytics.customers import rfm_segment_migration
from cartlake.analytics.products import product_copurchase_rank
from cartlake.analytics.revenue import revenue_cube
from cartlake.entities import PERSON_ID
from cartlake.layers import star
from cartlake.models.recommendations import _generate_candidates
from cartlake.operators.merge import (
    apply_updates,
    compute_updates,
    with_surrogate_keys,
    encode_as_ids,
)
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize
from cartlake.tables import DIM_CUSTOMER, DIM_SELLER, FACT
from cartlake.warehouse.audit import audit_states
from cartlake.warehouse.constraints import _duplicate_key_violations
from cartlake.warehouse.history import History, backfill_warehouse
from cartlake.warehouse.load import with_load_dates, resolve_surrogate_keys
from cartlake.warehouse.publication import refresh_warehouse_views
from cartlake.warehouse.replay import get_fact_with_natural_keys
from cartlake.warehouse.store import Warehouse
from cartlake.warehouse.views import revenue_by_seller
from tests.test_scaling import get_executed_plan


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def stored_dir(spark, messy_dir, tmp_path_factory) -> str:
    return backfill_warehouse(
        Extracts(spark, messy_dir), str(tmp_path_factory.mktemp("stored"))
    ).folder


def test_bestseller_candidates_avoid_partition_skew(spark, many_partitions):
    purchases_df = spark.range(2000).selectExpr(
        f"id AS {PERSON_ID}", "'own' AS product_id"
    )
    rankings_df = spark.range(1, 40).selectExpr(
        "IF(id < 30, '', 'other') AS source", "id < 30 AS is_bestsellers", "id place"
    )
    partition_ids_df = _generate_candidates(purchases_df, rankings_df, 10).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 11
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_upsert_shuffles_only_matched_target_rows(spark, capsys):
    load_date_exprs = [
        f"DATE '2025-01-01' AS {name}" for name in ("first_loaded", "last_loaded")
    ]
    target_df = spark.range(50_000).selectExpr(
        "string(id) AS key", "0 AS value", *load_date_exprs
    )
    source_df = spark.range(0, 60_000, 500).selectExpr(
        "string(id) AS key", "1 AS value", *load_date_exprs
    )
    updates_df = compute_updates(target_df, source_df, ["key"], ["value"])
    totals_df = apply_updates(target_df, updates_df, ["key"]).selectExpr(
        "count(*)", "sum(value)"
    )
    assert totals_df.collect() == [(50_000, 100)]
    totals_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 2000


def test_audit_detects_orphaned_and_rekeyed_rows_with_one_natural_key_shuffle(
    spark, stored_dir
):
    baseline = Warehouse(spark, stored_dir)
    corrupted = Warehouse(spark, stored_dir)
    sellers_df = baseline["dim_seller"]
    corrupted.replace(
        "dim_seller", sellers_df.withColumn("seller_key", -sellers_df.seller_key)
    )
    audit_df = audit_states(spark, {"sound": baseline, "damaged": corrupted})
    assert get_executed_plan(audit_df).count("Exchange hashpartitioning(key#") == 1
    actual = {
        row.stage: (row.orphan_rows, row.rekeyed_rows) for row in audit_df.collect()
    }
    assert actual == {
        "sound": (0, 0),
        "damaged": (baseline["fact_order"].count(), sellers_df.count()),
    }


def test_key_resolution_uses_narrow_rows_and_matches_chained_lookups(
    spark, messy_dir, stored_dir, written_plans
):
    warehouse = Warehouse(spark, stored_dir)
    gold_df = materialize(
        with_load_dates(star.fact_order(Extracts(spark, messy_dir).typed)), "gold"
    )
    expected_df = warehouse.resolve_keys(gold_df)
    assert Counter(
        resolve_surrogate_keys(warehouse, gold_df).select(expected_df.columns).collect()
    ) == Counter(expected_df.collect())
    (plan,) = written_plans("/resolved-")
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_warehouse_uses_zstd_compression(stored_dir):
    footers = map(pq.read_metadata, Path(stored_dir).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_backfill_joins_items_to_products_and_sellers_once(
    spark, messy_dir, tmp_path, written_plans
):
    backfill_warehouse(Extracts(spark, messy_dir), str(tmp_path))
    (plan,) = written_plans("/fact_order/")
    assert len(re.findall(r"Join \[_key_hash#\w+, (?:product|seller)_id#", plan)) == 2


def test_natural_key_lookup_shuffles_full_fact_rows_once(spark, stored_dir):
    plan = get_executed_plan(get_fact_with_natural_keys(Warehouse(spark, stored_dir)))
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_fact_insert_assigns_keys_and_repartitions_in_one_shuffle(
    spark, stored_dir, tmp_path, written_plans
):
    fact_df = Warehouse(spark, stored_dir)[FACT.name]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.insert(FACT, fact_df)
    (plan,) = written_plans("/fact_order/")
    assert plan.count("Exchange") == 1
    assert warehouse.fact(FACT.surrogate_key).distinct().count() == fact_df.count()


def test_fact_surrogate_keys_depend_only_on_natural_keys(spark, stored_dir):
    actual_df = Warehouse(spark, stored_dir).fact(*FACT.key, FACT.surrogate_key)
    expected_df = with_surrogate_keys(
        actual_df.select(*FACT.key), FACT.surrogate_key, FACT.key, above=0
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_item_deduplication_reuses_order_join_partitioning(spark, messy_dir):
    plan = get_executed_plan(
        History.of_archive(spark, messy_dir).final_items(list(star.DATE_KEYS))
    )
    assert not re.search(
        r"Exchange hashpartitioning\(order_id#\w+, order_item_id#", plan
    )


def test_segment_migration_computes_items_once_for_both_snapshots(
    spark, messy_dir, written_plans
):
    rfm_segment_migration(spark, messy_dir)
    assert sum("product_id#" in plan for plan in written_plans("")) == 1


def test_pagerank_iteration_shuffles_hub_totals_once(spark, messy_dir):
    plan = get_executed_plan(product_copurchase_rank(spark, messy_dir, iterations=1))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*hub#", plan)) == 2


def test_cube_does_not_group_by_both_member_and_level(spark, stored_dir):
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[([^]]*)]",
        get_executed_plan(revenue_cube(spark, stored_dir)),
    )
    assert grouping_keys and not any(
        "member#" in key and re.search("level#|grouping_id#", key)
        for key in grouping_keys
    )


def test_orders_payments_reviews_and_items_each_shuffle_once_by_order_id(
    spark, messy_dir
):
    plan = get_executed_plan(History.of_archive(spark, messy_dir)[FACT.name])
    assert len(re.findall(r"Exchange hashpartitioning\(_?order_id#", plan)) == 4


def test_delete_rewrites_month_partition_without_shuffle(
    spark, stored_dir, written_plans
):
    warehouse = Warehouse(spark, stored_dir)
    fact_df = warehouse[FACT.name]
    partition_expr = warehouse.part(FACT.name)
    deleted_df = materialize(fact_df.limit(1), "removed")
    warehouse.remove(
        FACT, deleted_df, list(deleted_df.select(partition_expr).first()), 1
    )
    assert Counter(warehouse[FACT.name].collect()) + Counter(
        deleted_df.collect()
    ) == Counter(fact_df.collect())
    (plan,) = written_plans("/fact_order/")
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_views_share_one_order_id_shuffle(spark, stored_dir, tmp_path, written_plans):
    warehouse_dir = str(shutil.copytree(stored_dir, tmp_path / "copy"))
    refresh_warehouse_views(spark, warehouse_dir)
    assert sum("order_id:string" in plan for plan in written_plans("")) == 1
    warehouse = Warehouse(spark, warehouse_dir)
    assert Counter(warehouse["vw_seller_performance"].collect()) == Counter(
        revenue_by_seller(warehouse).collect()
    )


def test_id_encoding_is_one_to_one_and_preserves_nulls(spark):
    ids_df = (
        spark.range(200_000)
        .selectExpr("IF(id < 2, NULL, string(id div 2)) AS id")
        .selectExpr("id", "id AS number")
    )
    count_exprs = (
        "count(number)",
        "count(DISTINCT number)",
        "count(DISTINCT id, number)",
    )
    assert encode_as_ids(ids_df, "number").selectExpr(*count_exprs).first() == (
        199_998,
        99_999,
        99_999,
    )


def test_duplicate_key_check_shuffles_only_candidate_duplicates(spark, capsys):
    sellers_df = spark.range(3010).selectExpr(
        "repeat(md5(string(id % 3000)), 30) AS seller_id"
    )
    violations_df = _duplicate_key_violations(
        DIM_SELLER, sellers_df, DIM_SELLER.key, by=[]
    ).select("violations")
    assert violations_df.collect() == [(10,)]
    violations_df.explain("formatted")
    size_units = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


def test_backfill_selects_latest_gold_row_per_customer_in_one_shuffle(spark, messy_dir):
    history = History.of_archive(spark, messy_dir)
    expected = {}
    for ingestion_date, customer_id, *values in (
        star.dim_customer(history.extracts.typed).orderBy("ingestion_date").collect()
    ):
        first_loaded = (
            expected[customer_id][-2] if customer_id in expected else ingestion_date
        )
        expected[customer_id] = (customer_id, *values, first_loaded, ingestion_date)
    customers_df = history.dimension(DIM_CUSTOMER)
    assert get_executed_plan(customers_df).count("Exchange") == 1
    assert Counter(customers_df.collect()) == Counter(expected.values())
