"""The five analytics views. Each is built from a star schema, either stored or computed from an archive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lit,
)

from cartlake.entities import ENGLISH_CATEGORY, IS_DELIVERED, PERSON_ID
from cartlake.functions.dates import (
    date_from_date_key,
    month_from_date_key,
    year_from_date_key,
    month_name,
)
from cartlake.functions.exact import (
    rounded_mean,
    rounded_ratio,
    cast_decimals_to_double,
)
from cartlake.layers.star import UNKNOWN_CATEGORY
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import with_tiles
from cartlake.sources.scratch import materialize
from cartlake.tables import COMPRESSION, Star
from cartlake.warehouse.history import REPORT_DATE, open_star

AMOUNT_COLUMNS = ("price", "freight_value")
LOCATION_COLUMNS = ("state", "city", "avg_lat", "avg_lng")
RFM_COLUMNS = ("order_id", "customer_key", "order_date_key", *AMOUNT_COLUMNS)
RFM_SCORES = ("r_score", "f_score", "m_score")


def gross_revenue() -> Column:
    """Return an aggregate expression for the exact sum of price and freight."""
    return expr("sum(price + freight_value)")


def with_location(
    star: Star, rows: DataFrame, entity: str, how: str = "inner"
) -> DataFrame:
    """Add location columns using the fact row's location key for ``entity`` ('customer' or 'seller')."""
    join_key = f"{entity}_location_key"
    return lookup(
        rows,
        star["dim_location"].selectExpr(
            f"location_key AS {join_key}", *LOCATION_COLUMNS
        ),
        join_key,
        how,
    )


def _get_product_categories(star: Star) -> DataFrame:
    category_expr = f"coalesce({ENGLISH_CATEGORY}, '{UNKNOWN_CATEGORY}') AS category"
    return star["dim_product"].selectExpr("product_key", "product_id", category_expr)


def with_category(star: Star, rows: DataFrame) -> DataFrame:
    """Add the ``product_id`` and the English ``category`` of each row's product."""
    return lookup(rows, _get_product_categories(star), "product_key", "inner")


def revenue_by_month(star: Star) -> DataFrame:
    """Aggregate delivered sales by purchase month, derived from the date key to avoid a date dimension join."""
    items_df = star.fact(
        "order_id", "customer_key", "order_date_key", "order_status", *AMOUNT_COLUMNS
    )
    year = year_from_date_key("order_date_key")
    month = month_from_date_key("order_date_key")
    return (
        items_df.filter(f"{IS_DELIVERED} AND order_date_key IS NOT NULL")
        .groupBy(year.alias("year"), month.alias("month"))
        .agg(
            month_name(month).alias("month_name"),
            count_distinct("order_id").alias("total_orders"),
            count_distinct("customer_key").alias("unique_customers"),
            gross_revenue().alias("gross_revenue"),
            rounded_ratio(gross_revenue(), count("*"), 2).alias("avg_order_value"),
        )
    )


def revenue_by_region(star: Star) -> DataFrame:
    """Aggregate sales by customer location, including all order statuses."""
    items_df = star.fact(
        "order_id", "customer_key", "customer_location_key", *AMOUNT_COLUMNS
    )
    return (
        with_location(star, items_df, "customer")
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            count_distinct("order_id").alias("total_orders"),
            gross_revenue().alias("total_revenue"),
            count_distinct("customer_key").alias("unique_customers"),
        )
    )


def revenue_by_seller(star: Star) -> DataFrame:
    """Aggregate sales excluding freight by seller and seller location. Seller ids are joined after aggregation."""
    key_columns = ("order_id", "customer_key", "seller_key", "seller_location_key")
    totals_df = (
        with_location(star, star.fact(*key_columns, "price", "review_score"), "seller")
        .groupBy(
            "seller_key",
            col("city").alias("seller_city"),
            col("state").alias("seller_state"),
        )
        .agg(
            count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_revenue"),
            rounded_mean("review_score", 2).alias("avg_review_score"),
            count_distinct("customer_key").alias("unique_customers"),
        )
    )
    return (
        star["dim_seller"]
        .select("seller_key", "seller_id")
        .join(totals_df, "seller_key")
        .drop("seller_key")
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Aggregate sales excluding freight by English category, pre-aggregating by product before the join."""
    items_df = star.fact("product_key", "price", "review_score")
    product_totals_df = items_df.groupBy("product_key").agg(
        count("*").alias("items"),
        F.sum("price").alias("revenue"),
        count("review_score").alias("reviews"),
        F.sum("review_score").alias("points"),
    )
    return (
        product_totals_df.join(_get_product_categories(star), "product_key")
        .groupBy("category")
        .agg(
            F.sum("items").alias("total_items_sold"),
            F.sum("revenue").alias("total_revenue"),
            rounded_ratio(F.sum("points"), F.sum("reviews"), 2).alias(
                "avg_review_score"
            ),
            rounded_ratio(F.sum("revenue"), F.sum("items"), 2).alias("avg_price"),
        )
    )


def rfm_measures(star: Star, as_of: date) -> DataFrame:
    """Compute and materialize each person's last order date, recency in days, order count and total spend."""
    items_df = star.fact(*RFM_COLUMNS).dropna(subset="order_date_key")
    purchases_df = lookup(
        items_df,
        star["dim_customer"].select("customer_key", PERSON_ID),
        "customer_key",
        "inner",
    )
    last_order_date = F.max(date_from_date_key("order_date_key"))
    measures_df = purchases_df.groupBy(PERSON_ID).agg(
        last_order_date.alias("last_order_date"),
        datediff(lit(as_of), last_order_date).alias("recency_days"),
        count_distinct("order_id").alias("frequency"),
        gross_revenue().alias("monetary"),
    )
    return materialize(measures_df, "people", compression=COMPRESSION)


def rfm_orderings() -> dict[str, Column]:
    """Return the sort expression for each RFM score, negated where needed so that lower is better."""
    return dict(
        zip(RFM_SCORES, (col("recency_days"), -col("frequency"), -col("monetary")))
    )


def rfm_scores(star: Star, as_of: date) -> DataFrame:
    """Score each person by exact recency, frequency and spend quintiles of the customer base (1 is best)."""
    scored_df = with_tiles(
        rfm_measures(star, as_of), rfm_orderings(), tie_break=PERSON_ID, tiles=5
    )
    return scored_df.withColumn(
        "rfm_segment", concat(*(col(score).cast("string") for score in RFM_SCORES))
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders, customers and revenue per purchase month, oldest first.

    Revenue is price plus freight. Customers are counted by checkout-level customer key, not person id.
    Despite its name, ``avg_order_value`` is the mean per item.
    """
    monthly_df = revenue_by_month(open_star(spark, data_dir))
    # There is only one row per month, so sort in a single partition to avoid another shuffle.
    return cast_decimals_to_double(
        monthly_df.coalesce(1).sortWithinPartitions("year", "month")
    )


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and customers per customer location for plotting on a map, highest revenue first.

    Includes all order statuses and excludes items with no known location. Coordinates are part of the
    grouping key, so a city with several zip prefixes has several rows.
    """
    regions_df = revenue_by_region(open_star(spark, data_dir))
    return cast_decimals_to_double(regions_df.orderBy(desc("total_revenue")))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue excluding freight, review score and customers per seller and location.

    The location is the one each item was sold from, so a seller who moved has several rows.
    The average review score weights each order by its item count.
    """
    return cast_decimals_to_double(revenue_by_seller(open_star(spark, data_dir)))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items sold, revenue excluding freight, review score and mean price per English category.

    Includes all items, with untranslated categories grouped under 'unknown'. Sorted by revenue descending.
    """
    categories_df = revenue_by_category(open_star(spark, data_dir))
    return cast_decimals_to_double(categories_df.orderBy(desc("total_revenue")))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each person's recency, frequency and spend, scored by exact quintiles of the customer base.

    Recency is the number of days from the last order to ``as_of``. Score 1 is the best quintile, and ties
    are broken by person id to keep the quintiles evenly sized. ``rfm_segment`` concatenates the three scores.
    """
    return cast_decimals_to_double(rfm_scores(open_star(spark, data_dir), as_of))
