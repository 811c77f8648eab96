"""Star schema transformations that build five dimensions and the order item fact table from typed rows.

Every transformation includes ``ingestion_date`` in its keys, so batches are independent and the same
code handles both a daily batch and a full backfill. Conflicts are resolved by taking the minimum
row, which makes the result deterministic regardless of row order.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, to_date

from cartlake.entities import (
    APPROVED_AT,
    INGESTION_DATE,
    CATEGORY,
    DELIVERED_AT,
    ENGLISH_CATEGORY,
    HAS_VALID_AMOUNTS,
    PERSON_ID,
    PRODUCT_SIZE_COLUMNS,
    PURCHASED_AT,
    ZIP,
)
from cartlake.functions.dates import calendar_columns, date_key
from cartlake.functions.exact import rounded_mean, rounded_double_mean
from cartlake.operators.joins import lookup
from cartlake.operators.survivors import row_order, first_rows_by_key
from cartlake.tables import FACT

# Takes an entity name and returns its typed rows, including the ingestion date.
TypedSource = Callable[[str], DataFrame]
Rule = Callable[[TypedSource], DataFrame]

UNKNOWN_CATEGORY = "unknown"
ORDER_BATCH_KEY = ["order_id", INGESTION_DATE]
PAYMENT_COLUMNS = ("payment_type", "payment_installments", "payment_value")

# Fact table date keys, mapped to their source timestamp columns.
DATE_KEYS = {
    "order_date_key": PURCHASED_AT,
    "approved_date_key": APPROVED_AT,
    "delivered_date_key": DELIVERED_AT,
}


def dim_location(source: TypedSource) -> DataFrame:
    """Return each zip prefix's minimum (city, state) pair and the mean coordinates of its distinct rows."""
    geolocation_df = source("geolocation").dropna(subset=ZIP).distinct()
    locations_df = geolocation_df.groupBy(ZIP, INGESTION_DATE).agg(
        F.min(row_order(["city", "state"])).alias("place"),
        rounded_double_mean("geolocation_lat", 6).alias("avg_lat"),
        rounded_double_mean("geolocation_lng", 6).alias("avg_lng"),
    )
    return locations_df.select(
        INGESTION_DATE, ZIP, "place.city", "place.state", "avg_lat", "avg_lng"
    )


def customer_rows(source: TypedSource) -> DataFrame:
    """Return customer rows with a non-null ID, renaming the zip prefix column to match the dimension."""
    return (
        source("customer")
        .dropna(subset="customer_id")
        .withColumnRenamed(f"customer_{ZIP}", ZIP)
    )


def dim_customer(source: TypedSource) -> DataFrame:
    """Deduplicate customers by ID, taking the person ID and zip prefix from the same source row."""
    customers_df = first_rows_by_key(
        customer_rows(source), ["customer_id", INGESTION_DATE], [PERSON_ID, ZIP]
    )
    return customers_df.select(INGESTION_DATE, "customer_id", PERSON_ID, ZIP)


def dim_seller(source: TypedSource) -> DataFrame:
    """Deduplicate sellers by ID, keeping the minimum zip prefix."""
    valid_df = source("seller").dropna(subset="seller_id")
    sellers_df = valid_df.groupBy("seller_id", INGESTION_DATE).agg(
        F.min(f"seller_{ZIP}").alias(ZIP)
    )
    return sellers_df.select(INGESTION_DATE, "seller_id", ZIP)


def dim_product(source: TypedSource) -> DataFrame:
    """Return one row per product ID with its category, sizes and English category name from the same batch."""
    valid_df = source("product").dropna(subset="product_id")
    products_df = first_rows_by_key(
        valid_df, ["product_id", INGESTION_DATE], [CATEGORY, *PRODUCT_SIZE_COLUMNS]
    )
    grouped_translations = source("category_translation").groupBy(
        CATEGORY, INGESTION_DATE
    )
    names_df = grouped_translations.agg(F.min(ENGLISH_CATEGORY).alias(ENGLISH_CATEGORY))
    joined_df = lookup(products_df, names_df, [CATEGORY, INGESTION_DATE]).fillna(
        {ENGLISH_CATEGORY: UNKNOWN_CATEGORY}
    )
    return joined_df.select(
        INGESTION_DATE, "product_id", CATEGORY, ENGLISH_CATEGORY, *PRODUCT_SIZE_COLUMNS
    )


def dim_time(source: TypedSource) -> DataFrame:
    """Build the date dimension from order purchase, approval and delivery dates. Gaps are not filled."""
    day = explode(array(*map(to_date, DATE_KEYS.values()))).alias("day")
    return (
        source("order")
        .select(INGESTION_DATE, day)
        .dropna()
        .distinct()
        .select(INGESTION_DATE, *calendar_columns("day"))
    )


def order_payments(source: TypedSource) -> DataFrame:
    """Return each order's most frequent payment type, first payment's installments and total amount."""
    payments_df = source("order_payment").dropna(subset="order_id")
    # Pre-aggregating by type keeps a fixed-size state per group, unlike the built-in mode().
    per_type_df = payments_df.groupBy(*ORDER_BATCH_KEY, "payment_type").agg(
        expr("IF(payment_type IS NULL, NULL, -count(*)) AS rarity"),
        F.min(row_order(["payment_sequential", "payment_installments"])).alias(
            "opening"
        ),
        F.sum("payment_value").alias("paid"),
    )
    per_order_df = per_type_df.groupBy(*ORDER_BATCH_KEY).agg(
        F.min(row_order(["rarity", "payment_type"]))["payment_type"].alias(
            "payment_type"
        ),
        F.min("opening")["payment_installments"].alias("payment_installments"),
        F.sum("paid").cast(FACT.columns["payment_value"]).alias("payment_value"),
    )
    return per_order_df.select(INGESTION_DATE, "order_id", *PAYMENT_COLUMNS)


def order_reviews(source: TypedSource) -> DataFrame:
    """Return each order's mean review score, rounded to one decimal place."""
    mean_score = (
        rounded_mean("review_score", 1)
        .cast(FACT.columns["review_score"])
        .alias("review_score")
    )
    per_order_df = (
        source("order_review")
        .dropna(subset="order_id")
        .groupBy(*ORDER_BATCH_KEY)
        .agg(mean_score)
    )
    return per_order_df.select(INGESTION_DATE, "order_id", "review_score")


def order_headers(source: TypedSource) -> DataFrame:
    """Return orders with non-null order and customer IDs, converting their timestamps to date keys."""
    date_key_columns = (
        date_key(timestamp_column).alias(name)
        for name, timestamp_column in DATE_KEYS.items()
    )
    orders_df = source("order").dropna(subset=["order_id", "customer_id"])
    return orders_df.select(
        *ORDER_BATCH_KEY, "customer_id", *date_key_columns, "order_status"
    )


def filter_valid_items(items_df: DataFrame) -> DataFrame:
    """Keep items with non-null order, product and seller IDs and no negative or null amounts."""
    non_null_keys_df = items_df.dropna(subset=["order_id", "product_id", "seller_id"])
    return non_null_keys_df.filter(HAS_VALID_AMOUNTS).drop("shipping_limit_date")


def with_zip(df: DataFrame, dimension_df: DataFrame, party: str) -> DataFrame:
    """Look up the zip prefix for ``party`` ('customer' or 'seller') in the same batch of its dimension."""
    zips_df = dimension_df.selectExpr(
        f"{party}_id", INGESTION_DATE, f"{ZIP} AS {party}_{ZIP}"
    )
    return lookup(df, zips_df, [f"{party}_id", INGESTION_DATE])


def located_orders(source: TypedSource, customers: Rule = dim_customer) -> DataFrame:
    """Return order headers enriched with the customer's zip prefix."""
    orders_df = with_zip(order_headers(source), customers(source), "customer")
    return orders_df.select(
        INGESTION_DATE,
        "order_id",
        "customer_id",
        f"customer_{ZIP}",
        *DATE_KEYS,
        "order_status",
    )


def fact_order(
    source: TypedSource, customers: Rule = dim_customer, sellers: Rule = dim_seller
) -> DataFrame:
    """Build the fact table, with one row per matching order row and item row within a batch.

    Payment values and the review score are order-level measures repeated on each item, so they must
    not be summed over this table. If the dimensions that supply the zip prefixes are already
    materialized, pass readers as ``customers`` and ``sellers`` to avoid recomputing them.
    """
    # Each order has few rows per batch, so plain joins are safe from skew. All three share one partitioning.
    orders_df = located_orders(source, customers).join(
        order_payments(source), ORDER_BATCH_KEY, "left"
    )
    orders_df = orders_df.join(order_reviews(source), ORDER_BATCH_KEY, "left")
    items_df = with_zip(
        filter_valid_items(source("order_item")), sellers(source), "seller"
    )
    return lookup(items_df, orders_df, ORDER_BATCH_KEY, "inner").select(
        INGESTION_DATE, *FACT.columns
    )


GOLD_TABLES: Mapping[str, Rule] = {
    "dim_location": dim_location,
    "dim_customer": dim_customer,
    "dim_seller": dim_seller,
    "dim_product": dim_product,
    "dim_time": dim_time,
    "fact_order": fact_order,
}
