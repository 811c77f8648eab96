"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    trunc,
    xxhash64,
)

from cartlake.analytics.subjects import people
from cartlake.entities import INGESTION_DATE, CATEGORY, PERSON_ID, PURCHASED_AT
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder
from cartlake.sources.versions import TableSet
from cartlake.warehouse.history import REPORT_DATE, open_star
from cartlake.warehouse.views import rfm_measures, rfm_orderings

BUYER_SKETCHES = "buyer_sketches"

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PRICE_PERCENTILES = (25, 50, 75, 95)
QUINTILE_PROBABILITIES = (0.2, 0.4, 0.6, 0.8)
# Tracking this many values keeps each count's error below 0.1% of the total row count.
MAX_ITEMS_TRACKED = 4_000
# Minimum share of rows for a value to be reported; leaves an error margin below 1% and above 0.5%.
HEAVY_HITTER_MIN_SHARE = 0.0075


def store_buyer_sketches(extracts: Extracts, store_dir: str) -> DataFrame:
    """Write an order count and an HLL sketch of buyers per month and state, and return the stored table."""
    orders = extracts.current("order", "customer_id", PURCHASED_AT).dropna()
    sketches = (
        lookup(
            orders, people(extracts, "customer_state"), "customer_id", "inner"
        ).groupBy(
            trunc(to_date(PURCHASED_AT), "month").alias("month"), "customer_state"
        )
        # Hash the ids first, because the sketch ignores empty strings.
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(xxhash64(PERSON_ID), HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    tables = TableSet(extracts.spark, store_dir)
    tables.replace(BUYER_SKETCHES, sketches)
    tables.commit()
    return tables[BUYER_SKETCHES]


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and estimated buyers by month, year and all time, per state and overall."""
    periods = "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period"
    scopes = (
        "stack(2, false, customer_state, true, NULL) AS (all_states, customer_state)"
    )
    return (
        sketches.selectExpr("*", periods)
        .selectExpr("period", scopes, "orders", "buyers")
        .groupBy("period", "all_states", "customer_state")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by month, year and all time from stored monthly sketches.

    Returns one row per period ('2024-03', '2024' or 'all') and customer state, plus one per period
    across all states. Distinct counts are not additive, so the sketches stored in ``store_dir`` are
    merged instead: a buyer in several months or states is counted once. Order counts are exact.
    """
    sketch_dir = store_dir or scratch_folder(spark, "sketches")
    return merge_buyer_sketches(
        store_buyer_sketches(Extracts(spark, data_dir), sketch_dir)
    )


def approx_customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each person from 1 (best) to 5 using approximate quintiles of recency, frequency and spend.

    The measures themselves are exact. Unlike exact quintiles, this needs no sort, and ties always
    get the same score, so buckets may be uneven or empty.
    """
    measures = rfm_measures(open_star(spark, data_dir), as_of).drop("last_order_date")
    orderings = {
        score: value.cast("double") for score, value in rfm_orderings().items()
    }
    quintiles = (
        percentile_approx(value, QUINTILE_PROBABILITIES, QUANTILE_ACCURACY)
        for value in orderings.values()
    )
    scores = {
        score: sum(((value > cutoff).cast("int") for cutoff in cutoffs or ()), lit(1))
        for (score, value), cutoffs in zip(
            orderings.items(), measures.agg(*quintiles).first()
        )
    }
    return cast_decimals_to_double(measures.withColumns(scores))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quartiles and 95th percentile, for price bands and outlier thresholds.

    Returns one row per source category of the current items; unknown products have a null category.
    Each quantile is an observed price. The count, minimum and maximum are exact.
    """
    extracts = Extracts(spark, data_dir)
    items = cast_decimals_to_double(
        extracts.current("order_item", "product_id", "price").filter("price >= 0")
    )
    quantiles = percentile_approx(
        "price", [percent / 100 for percent in PRICE_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        lookup(items, extracts.current("product", CATEGORY), "product_id")
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("item_count"),
            F.min("price").alias("min_price"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(PRICE_PERCENTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter seller and product ids in each batch of order items without counting every key.

    Returns one row per ingestion date, key column and value. Values in at least 1% of rows are always
    reported, and those below 0.5% never are. Only sketches are shuffled, so this is a cheap skew check.
    """
    items = Extracts(spark, data_dir).text("order_item")
    # Upper bound on how many values can reach the threshold, even with overestimated counts.
    k = ceil(2 / HEAVY_HITTER_MIN_SHARE)
    top_k = expr(f"approx_top_k(value, {k}, {MAX_ITEMS_TRACKED}) AS leaders")
    return (
        items.unpivot(
            INGESTION_DATE, ["seller_id", "product_id"], "key_column", "value"
        )
        .dropna()
        .groupBy(INGESTION_DATE, "key_column")
        .agg(count("*").alias("total_rows"), top_k)
        .selectExpr("*", "inline(leaders) AS (key_value, approx_rows)")
        .filter(f"approx_rows >= total_rows * {HEAVY_HITTER_MIN_SHARE}")
        .select(INGESTION_DATE, "key_column", "key_value", "total_rows", "approx_rows")
    )
