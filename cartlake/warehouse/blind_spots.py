"""Reports on data that the warehouse load and the views silently exclude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cartlake.entities import INGESTION_DATE, CATEGORY, ENGLISH_CATEGORY, IS_DELIVERED
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.layers.star import ORDER_BATCH_KEY, UNKNOWN_CATEGORY
from cartlake.operators.joins import lookup
from cartlake.tables import FACT, Star
from cartlake.warehouse.history import (
    IS_LOADABLE_ITEM,
    History,
    open_star,
    winning_headers,
)
from cartlake.warehouse.views import AMOUNT_COLUMNS

# The conditions that exclude an item from a view, and which ones apply to each view, in order of precedence.
EXCLUSION_CONDITIONS = {
    "not_delivered": f"({IS_DELIVERED}) IS NOT TRUE",
    "no_purchase_date": "order_date_key IS NULL",
    "no_customer_location": "customer_location_key IS NULL",
    "no_seller_location": "seller_location_key IS NULL",
}
VIEW_EXCLUSIONS = {
    "vw_monthly_revenue": ["not_delivered", "no_purchase_date"],
    "vw_sales_by_region": ["no_customer_location"],
    "vw_seller_performance": ["no_seller_location"],
    "vw_product_performance": [],
    "vw_customer_rfm": ["no_purchase_date"],
}


def compute_view_coverage(star: Star) -> DataFrame:
    """Aggregate item counts and amounts per view and outcome: 'shown', or the first matching exclusion reason."""
    items = star.fact(
        "order_status",
        "order_date_key",
        "customer_location_key",
        "seller_location_key",
        *AMOUNT_COLUMNS,
    )
    # Pre-aggregate to the 16 combinations of exclusion flags before exploding across the five views.
    totals_by_flags = items.groupBy(
        *(
            expr(condition).alias(reason)
            for reason, condition in EXCLUSION_CONDITIONS.items()
        )
    ).agg(
        count("*").alias("item_count"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    outcomes = [
        struct(
            lit(view).alias("view_name"),
            coalesce(
                *(when(col(reason), reason) for reason in reasons), lit("shown")
            ).alias("outcome"),
        )
        for view, reasons in VIEW_EXCLUSIONS.items()
    ]
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("item_count", "price_total", "freight_total")
    )
    return (
        totals_by_flags.select("*", inline(array(*outcomes)))
        .groupBy("view_name", "outcome")
        .agg(*sum_exprs)
    )


def missing_translations(star: Star) -> DataFrame:
    """Return the source categories with products that lack an English category name, and those products' sales."""
    items = star.fact("product_key", "price")
    sales = items.groupBy("product_key").agg(
        count("*").alias("items"), F.sum("price").alias("revenue")
    )
    is_untranslated = f"{ENGLISH_CATEGORY} = '{UNKNOWN_CATEGORY}'"
    return (
        star["dim_product"]
        .dropna(subset=CATEGORY)
        .join(sales, "product_key", "left")
        .groupBy(CATEGORY)
        .agg(
            expr(f"count_if({is_untranslated}) AS products"),
            expr(
                f"coalesce(sum(items) FILTER (WHERE {is_untranslated}), 0) AS items_sold"
            ),
            expr(
                f"coalesce(sum(revenue) FILTER (WHERE {is_untranslated}), 0) AS revenue"
            ),
            expr(
                f"min({ENGLISH_CATEGORY}) FILTER (WHERE NOT {is_untranslated}) AS known_translation"
            ),
        )
        .filter("products > 0")
    )


def view_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each of the five views with the fact table to explain why their totals differ.

    Returns one row per view and outcome: the items included, and those excluded because of their
    status or a missing date or location. Each view's rows sum to the fact table totals.
    """
    return cast_decimals_to_double(compute_view_coverage(open_star(spark, data_dir)))


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source categories that the product view shows as 'unknown', to prioritize translating the largest.

    Returns one row per category with untranslated products: their count, items sold and revenue excluding
    freight. ``known_translation`` is the English name used by the category's other products, if any.
    """
    return cast_decimals_to_double(missing_translations(open_star(spark, data_dir)))


def warehouse_fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with conflicting versions within a batch, where the load keeps only the one that sorts first.

    Returns one row per ingestion date and accepted item whose rows differ in seller, product, price or
    freight: the number of versions, the price that was kept, and the minimum and maximum price.
    """
    history = History.of_archive(spark, data_dir)
    key_cols = [*FACT.key, INGESTION_DATE]
    value_cols = ["seller_id", "product_id", *AMOUNT_COLUMNS]
    versions = (
        history.keyed_items()
        .filter(IS_LOADABLE_ITEM)
        .select(*key_cols, *value_cols)
        .distinct()
    )
    item_stats = versions.groupBy(*key_cols).agg(
        count("*").alias("versions"),
        F.min(struct(*value_cols))["price"].alias("kept_price"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    orders = winning_headers(history.keyed_headers(), wanted=())
    conflicts = lookup(
        item_stats.filter("versions > 1"), orders, ORDER_BATCH_KEY, "left_semi"
    )
    return cast_decimals_to_double(
        conflicts.select(INGESTION_DATE, *item_stats.drop(INGESTION_DATE).columns)
    )
