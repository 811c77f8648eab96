"""Test that physical plans scale to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from cartlake.catalog import all_queries
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.streaming.increments import run_available_now, table_writer
from tests.archives import DAY_2

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_even_between_aggregations(spark, configure, how):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "48",
    }
    configure(NO_BROADCASTS | skew_conf)
    skewed_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(60_000).selectExpr("id div 2 AS key").groupBy("key").count()
    joined_df = lookup(skewed_df, lookup_df, "key", how)
    # Aggregate every column so the optimizer cannot eliminate the left join.
    aggregated_df = joined_df.groupBy("key").agg(
        dict.fromkeys(joined_df.columns, "max")
    )
    aggregated_df.collect()
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize(
    "name",
    [
        "gold_fact_order",
        "raw_key_audit",
        "raw_reference_lag",
        "bronze_file_validation",
        "seller_performance",
        "revenue_cube",
        "delivery_performance",
        "customer_cohort_retention",
        "seller_revenue_concentration",
        "customer_rfm",
        "view_coverage",
        "warehouse_fact_conflicts",
        "silver_null_drift",
    ],
)
def test_plans_have_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, configure, messy_dir, name
):
    configure(NO_BROADCASTS)
    plan = get_executed_plan(all_queries()[name](spark, messy_dir))
    assert not re.findall(
        "Broadcast|CartesianProduct|SinglePartition|EvalPython|InPandas", plan
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("gold_fact_order", 12),
        ("monthly_revenue", 15),
        ("sales_by_region", 25),
        ("seller_performance", 26),
        ("product_performance", 22),
    ],
)
def test_shuffle_count_is_within_limit(spark, configure, messy_dir, name, most):
    configure(NO_BROADCASTS)
    assert (
        get_executed_plan(all_queries()[name](spark, messy_dir)).count("Exchange ")
        <= most
    )


def test_micro_batches_use_aqe_for_skew_handling(spark, messy_dir, tmp_path):
    plans = []

    def capture_plan(tables, batch_df: DataFrame) -> None:
        plans.append(get_executed_plan(batch_df.groupBy("seller_id").count()))

    run_available_now(
        table_writer(
            Extracts(spark, messy_dir).stream("seller"), str(tmp_path), {}, capture_plan
        )
    )
    assert len(plans) == 1 and plans[0].startswith("AdaptiveSparkPlan")


def test_current_rows_use_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, configure, messy_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        Extracts(spark, messy_dir).before(DAY_2).current("order_review", "review_score")
    )
    assert "review_comment_message" not in plan
    assert "LessThan(ingestion_date,2025-02-01)" in plan
    assert "partial_min" in plan


def test_top_products_apply_window_group_limit_before_shuffle(spark, messy_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(all_queries()["top_products_per_category"](spark, messy_dir)),
    )
