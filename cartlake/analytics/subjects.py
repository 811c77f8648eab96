"""Base datasets shared by reports and models, built from the current rows of an archive."""

from pyspark.sql import DataFrame

from cartlake.entities import (
    DELIVERED_AT,
    IS_DELIVERED,
    PERSON_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    ZIP,
)
from cartlake.functions.dates import days_between
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts


def people(extracts: Extracts, *columns: str) -> DataFrame:
    """Return the current customers with a non-null person ID."""
    return extracts.current("customer", PERSON_ID, *columns).dropna(subset=PERSON_ID)


def with_customer_address(
    extracts: Extracts, orders_df: DataFrame, *columns: str
) -> DataFrame:
    """Add the zip prefix and other ``columns`` of each order's current customer, or nulls if unmatched."""
    return lookup(
        orders_df,
        extracts.current("customer", f"customer_{ZIP}", *columns),
        "customer_id",
    )


def get_shipments(extracts: Extracts) -> DataFrame:
    """Return the distinct non-null (order_id, seller_id) pairs of the current order items."""
    return (
        extracts.current("order_item", "seller_id")
        .select("order_id", "seller_id")
        .dropna()
        .distinct()
    )


def get_ordered_products(extracts: Extracts) -> DataFrame:
    """Return the order and product IDs of every current order item with a non-null product ID."""
    return (
        extracts.current("order_item", "product_id")
        .select("order_id", "product_id")
        .dropna()
    )


def get_completed_orders(extracts: Extracts) -> DataFrame:
    """Return delivered orders that have purchase, delivery and estimated delivery times, with a ``late`` flag."""
    orders_df = extracts.current(
        "order",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    )
    completed_df = orders_df.filter(IS_DELIVERED).dropna(
        subset=[PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT]
    )
    return completed_df.withColumn(
        "late", days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT) > 0
    )
