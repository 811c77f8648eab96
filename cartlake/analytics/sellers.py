"""Seller revenue trends and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, to_date, unix_date

from cartlake.entities import PURCHASED_AT
from cartlake.functions.exact import share, cast_decimals_to_double
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import with_running_total
from cartlake.sources.extracts import Extracts
from cartlake.tables import Star
from cartlake.warehouse.history import open_star


def rank_sellers_by_revenue(star: Star) -> DataFrame:
    """Rank sellers by revenue and assign ABC tiers: A for the first 80%, B for the next 15%, C for the rest."""
    revenue_df = (
        star.fact("seller_key", "price")
        .groupBy("seller_key")
        .agg(F.sum("price").alias("revenue"))
    )
    sellers_df = revenue_df.join(star["dim_seller"], "seller_key").select(
        "seller_id", "revenue"
    )
    # Multiply by integers to keep the 80% (4/5) and 95% (19/20) threshold comparisons exact.
    tier_sql = """CASE WHEN (running_total - revenue) * 5 < grand_total * 4 THEN 'A'
                   WHEN (running_total - revenue) * 20 < grand_total * 19 THEN 'B'
                   ELSE 'C' END AS tier"""
    return with_running_total(
        sellers_df, [desc("revenue"), "seller_id"], "revenue"
    ).select(
        "seller_id",
        "place",
        "revenue",
        col("running_total").alias("cumulative_revenue"),
        share(col("running_total"), col("grand_total")).alias("cumulative_share"),
        expr(tier_sql),
    )


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue with their cumulative share, to measure revenue concentration.

    Returns one row per seller with a sale of any status, ranked by revenue excluding freight, then by ID.
    The tier is 'A' if higher-ranked sellers account for under 80% of revenue, 'B' if under 95%, else 'C'.
    """
    return cast_decimals_to_double(rank_sellers_by_revenue(open_star(spark, data_dir)))


def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily revenue with trailing 7-day, 28-day and lifetime totals.

    Returns one row per seller and purchase date with a sale of any status. Windows cover calendar days
    up to and including that date, so days without sales count toward their length. Freight is excluded.
    """
    extracts = Extracts(spark, data_dir)
    items_df = extracts.current("order_item", "seller_id", "price").filter(
        "seller_id IS NOT NULL AND price >= 0"
    )
    orders_df = extracts.current("order", PURCHASED_AT).dropna()
    # Each order has one purchase date, so distinct order counts are additive and can be pre-aggregated by day.
    daily_df = (
        lookup(items_df, orders_df, "order_id", "inner")
        .groupBy("seller_id", to_date(PURCHASED_AT).alias("purchase_date"))
        .agg(
            F.sum("price").alias("revenue"), count_distinct("order_id").alias("orders")
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day")
    rolling_df = daily_df.withColumn("day", unix_date("purchase_date")).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(seller_window.rangeBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(seller_window.rangeBetween(-27, 0)),
            "revenue_to_date": F.sum("revenue").over(seller_window),
            "orders_28d": F.sum("orders").over(seller_window.rangeBetween(-27, 0)),
        }
    )
    return cast_decimals_to_double(rolling_df.drop("orders", "day"))
