"""Revenue and payment breakdowns not covered by the five warehouse views."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    lit,
    quarter,
    row_number,
    struct,
    when,
)

from cartlake.entities import IS_DELIVERED
from cartlake.frames import union_all
from cartlake.functions.dates import date_from_date_key, year_from_date_key
from cartlake.functions.exact import share, cast_decimals_to_double
from cartlake.operators.survivors import first_rows_by_key
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize
from cartlake.tables import FACT, Star
from cartlake.warehouse.history import open_star
from cartlake.warehouse.views import (
    AMOUNT_COLUMNS,
    gross_revenue,
    with_category,
    with_location,
)

CUBE_DIMENSIONS = ("year", "state", "category")

# Maximum difference at which paid and billed amounts are considered a match.
TOLERANCE = "0.01"


def _delivered_items(star: Star, *columns: str) -> DataFrame:
    items = star.fact("order_status", "order_date_key", *columns).filter(IS_DELIVERED)
    return items.withColumn("year", year_from_date_key("order_date_key"))


def payments_by_month(star: Star) -> DataFrame:
    """Aggregate payments by month and type, deduplicating by order since each item repeats the payment."""
    payment_cols = [
        "order_date_key",
        "payment_type",
        "payment_installments",
        "payment_value",
    ]
    items = star.fact(*FACT.key, *payment_cols).withColumn(
        "largest_first", -col("payment_value")
    )
    orders = first_rows_by_key(
        items, ["order_id"], ["largest_first", "order_item_id", *payment_cols]
    )
    return orders.groupBy(
        expr("int(order_date_key div 100) AS order_month"), "payment_type"
    ).agg(
        expr("count(*) AS order_count"),
        expr("count(payment_value) AS paid_orders"),
        expr("coalesce(sum(payment_value), 0) AS payment_total"),
        expr("avg(payment_installments) AS avg_installments"),
    )


def _cube_cells() -> dict[str, Column]:
    """Build a struct per grouping level with the row's cube cell; ``is_first`` flags a member's first row in it.

    Every subset of the three dimensions is a prefix of one rotation, so three sorts cover all eight levels.
    """
    cells = {}
    for offset in range(len(CUBE_DIMENSIONS)):
        sort_cols = CUBE_DIMENSIONS[offset:] + CUBE_DIMENSIONS[:offset]
        member_window = Window.partitionBy("member", "is_order").orderBy(*sort_cols)
        for grouping_set in (sort_cols[:size] for size in range(len(sort_cols) + 1)):
            level = sum(
                1 << bit
                for bit, dim in enumerate(reversed(CUBE_DIMENSIONS))
                if dim not in grouping_set
            )
            values = (
                when(lit(dim in grouping_set), col(dim)).alias(dim)
                for dim in CUBE_DIMENSIONS
            )
            is_first = row_number().over(member_window) == 1
            for dim in grouping_set:
                is_first |= ~lag(dim).over(member_window).eqNullSafe(col(dim))
            cell = struct(
                lit(level).alias("level"), *values, is_first.alias("is_first")
            )
            cells.setdefault(f"level_{level}", cell)
    return cells


def build_delivered_sales_cube(star: Star) -> DataFrame:
    """Aggregate delivered sales by year, customer state and category, with all subtotals."""
    items = _delivered_items(
        star,
        "order_id",
        "seller_key",
        "product_key",
        "customer_location_key",
        *AMOUNT_COLUMNS,
    )
    items = with_category(star, with_location(star, items, "customer", "left"))
    # Pre-aggregate each order or seller to the finest grain and count only its first row in each subtotal.
    # Tasks then keep aggregation state per cell instead of tracking each cell's distinct members.
    members = (
        items.selectExpr(
            "*",
            "stack(2, true, order_id, false, string(seller_key)) AS (is_order, member)",
        )
        .groupBy(*CUBE_DIMENSIONS, "is_order", "member")
        .agg(count("*").alias("items"), gross_revenue().alias("revenue"))
    )
    cells = _cube_cells()
    exploded = members.withColumns(cells).select(
        "is_order", "member", "items", "revenue", inline(array(*cells))
    )
    return exploded.groupBy("level", *CUBE_DIMENSIONS).agg(
        expr("sum(items) FILTER (WHERE is_order) AS item_count"),
        expr("count(member) FILTER (WHERE is_first AND is_order) AS order_count"),
        expr("count(member) FILTER (WHERE is_first AND NOT is_order) AS seller_count"),
        expr("sum(revenue) FILTER (WHERE is_order) AS revenue"),
    )


def top_products_by_revenue(star: Star, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by delivered revenue per category and quarter, with their revenue share."""
    products = (
        _delivered_items(star, "product_key", "price")
        .dropna(subset="order_date_key")
        .groupBy(
            "year",
            quarter(date_from_date_key("order_date_key")).alias("quarter"),
            "product_key",
        )
        .agg(count("*").alias("items_sold"), F.sum("price").alias("revenue"))
    )
    sales = materialize(with_category(star, products), "product-sales")
    group_cols = ["year", "quarter", "category"]
    # Spark pushes a row_number limit into each task before the shuffle. A sum over the same window
    # would prevent that, so the totals are aggregated separately.
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("revenue"), "product_id")
    )
    totals = sales.groupBy(*group_cols).agg(F.sum("revenue").alias("total"))
    return (
        sales.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(totals, group_cols)
        .withColumn("revenue_share", share(col("revenue"), col("total")))
        .select(
            *group_cols, "place", "product_id", "items_sold", "revenue", "revenue_share"
        )
    )


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by purchase month and payment type, counting each order once.

    The fact table repeats an order's payment on every item, and items loaded on different dates may
    disagree. Deduplication keeps the item with the largest payment, breaking ties by lowest item id.
    """
    return cast_decimals_to_double(payments_by_month(open_star(spark, data_dir)))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered items, orders, sellers and revenue for every combination of year, state and category.

    All subtotals are included and all counts are exact. ``level`` is a bitmask of the rolled-up
    dimensions (year = 4, customer state = 2, category = 1), which distinguishes subtotals from null values.
    """
    return cast_decimals_to_double(
        build_delivered_sales_cube(open_star(spark, data_dir))
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` best-selling products per English category name and quarter.

    Products are ranked by delivered revenue excluding freight, then by id. ``revenue_share`` is the
    product's fraction of its category's total revenue in that quarter.
    """
    return cast_decimals_to_double(
        top_products_by_revenue(open_star(spark, data_dir), top_n)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's billed amount (items plus freight) with its payments.

    Returns one row per order with a current item or payment; null amounts are treated as 0. The
    outcome is 'matched' (within one cent), 'overpaid', 'underpaid', 'no_items' or 'no_payment'.
    """
    extracts = Extracts(spark, data_dir)
    items = extracts.current("order_item", *AMOUNT_COLUMNS)
    payments = extracts.current("order_payment", "payment_value")
    entries = [
        items.selectExpr(
            "order_id", "coalesce(price, 0) + coalesce(freight_value, 0) AS billed"
        ),
        payments.selectExpr("order_id", "coalesce(payment_value, 0) AS paid"),
    ]
    outcome = f"""CASE WHEN billed IS NULL THEN 'no_items'
                       WHEN paid IS NULL THEN 'no_payment'
                       WHEN abs(paid - billed) <= {TOLERANCE} THEN 'matched'
                       WHEN paid > billed THEN 'overpaid'
                       ELSE 'underpaid' END AS outcome"""
    return cast_decimals_to_double(
        union_all(entries)
        .groupBy("order_id")
        .agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
        .selectExpr("*", "paid - billed AS difference", outcome)
    )
