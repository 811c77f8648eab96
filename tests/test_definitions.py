"""Test that every query expressible in SQL matches its reference SQL definition."""

import pytest

from cartlake.catalog import all_queries
from cartlake.definitions import get_query_sql, has_definition
from tests.archives import DAY_1, make_sale
from tests.compare import assert_matches_sql

QUERIES = all_queries()
VIEWS = [
    "monthly_revenue",
    "sales_by_region",
    "seller_performance",
    "product_performance",
    "customer_rfm",
]


@pytest.mark.parametrize("name", list(filter(has_definition, QUERIES)))
def test_query_matches_sql_on_messy_data(spark, messy_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, messy_dir), messy_dir, get_query_sql(name)
        )
        > 0
    )


@pytest.mark.parametrize(
    "name", ["warehouse_load", "warehouse_stale_repair", "seller_address_history"]
)
def test_query_matches_sql_with_auto_broadcast_disabled(
    spark, configure, messy_dir, many_partitions, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        assert_matches_sql(
            QUERIES[name](spark, messy_dir), messy_dir, get_query_sql(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_on_sample_data(spark, sample_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sample_dir), sample_dir, get_query_sql(name)
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "refresh_views",
        "revenue_cube",
        "nearest_seller_location",
        "frequent_category_sets",
        "stream_hourly_orders",
        "warehouse_restart",
        "quality_failure_recovery",
        "warehouse_late_item_recovery",
        "product_copurchase_rank",
    ],
)
def test_query_matches_sql_on_empty_archive(spark, archive_dir, name):
    data_dir = archive_dir({})
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, get_query_sql(name))


def test_rfm_migration_treats_all_customers_as_new_for_single_batch(spark, archive_dir):
    migrations = QUERIES["rfm_segment_migration"](spark, archive_dir(make_sale(DAY_1)))
    assert migrations.collect() == [("none", "111", 1, 12.5)]
