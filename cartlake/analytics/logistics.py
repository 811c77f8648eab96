"""Delivery, backlog and freight reports. A shipment is a distinct (order, seller) pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    to_date,
    trunc,
)

from cartlake.analytics.places import with_distance
from cartlake.analytics.subjects import (
    get_completed_orders,
    get_shipments,
    with_customer_address,
)
from cartlake.entities import (
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    HAS_VALID_AMOUNTS,
    IS_TO_BE_SHIPPED,
    PURCHASED_AT,
)
from cartlake.functions.dates import days_between
from cartlake.functions.exact import share
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts

DISTANCE_BAND_KM = 250
UNKNOWN_BAND = -1

# Maps each fulfillment stage to its start and end timestamp columns.
FULFILLMENT_STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, SHIPPED_AT),
    "delivery": (SHIPPED_AT, DELIVERED_AT),
}


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late shipments per route from seller state to customer state.

    Returns one row per route, with null for an unknown state. Each row counts the shipments of
    delivered orders and those that arrived after the estimated delivery date, and has the mean,
    exact median and exact 90th percentile of calendar days from purchase to delivery.
    """
    extracts = Extracts(spark, data_dir)
    orders = get_completed_orders(extracts).filter(f"{DELIVERED_AT} >= {PURCHASED_AT}")
    orders = lookup(
        orders, extracts.current("customer", "customer_state"), "customer_id"
    )
    shipments = lookup(
        get_shipments(extracts), extracts.current("seller", "seller_state"), "seller_id"
    )
    route_cols = ["seller_state", "customer_state"]
    # Compute exact percentiles from a histogram: one row per route and day count, regardless of volume.
    histogram = (
        lookup(shipments, orders, "order_id", "inner")
        .groupBy(*route_cols, days_between(PURCHASED_AT, DELIVERED_AT).alias("days"))
        .agg(count("*").alias("parcels"), count_if("late").alias("late"))
    )
    route_window = Window.partitionBy(*route_cols)
    return (
        histogram.withColumn(
            "so_far", F.sum("parcels").over(route_window.orderBy("days"))
        )
        .withColumn("total", F.sum("parcels").over(route_window))
        .groupBy(*route_cols)
        .agg(
            expr("sum(parcels) AS shipments"),
            expr("sum(late) AS late_shipments"),
            expr("sum(days * parcels) / sum(parcels) AS avg_days"),
            expr("min(IF(so_far * 2 >= total, days, NULL)) AS median_days"),
            expr("min(IF(so_far * 10 >= total * 9, days, NULL)) AS p90_days"),
        )
    )


def order_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order counts and durations for the approval, handover and delivery stages.

    Returns one row per purchase month and stage, with the number of orders of any status, the number
    that completed the stage (``reached``) and the mean duration in hours. Stages with a negative
    duration are counted but excluded from the mean.
    """
    orders = Extracts(spark, data_dir).current(
        "order", PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT
    )
    stages = (
        expr(
            f"struct('{stage}' AS step, {end} AS ended, bigint({end} - {start}) AS seconds)"
        )
        for stage, (start, end) in FULFILLMENT_STAGES.items()
    )
    return (
        orders.dropna(subset=PURCHASED_AT)
        .select(
            trunc(to_date(PURCHASED_AT), "month").alias("purchase_month"),
            inline(array(*stages)),
        )
        .groupBy("purchase_month", "step")
        .agg(
            expr("count(*) AS order_count"),
            expr("count(ended) AS reached"),
            expr("count_if(seconds < 0) AS out_of_sequence"),
            expr("avg(IF(seconds >= 0, seconds, NULL)) / 3600 AS avg_hours"),
        )
    )


def seller_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily backlog of approved orders not yet handed to the carrier.

    A shipment opens on its approval date and closes on its carrier handover date. Canceled and
    unavailable orders are excluded, as are those that close before they open. Returns one row per
    seller and date on which a shipment opens or closes, with the end-of-day ``backlog``.
    """
    extracts = Extracts(spark, data_dir)
    intervals = (
        extracts.current("order", "order_status", APPROVED_AT, SHIPPED_AT)
        .filter(IS_TO_BE_SHIPPED)
        .selectExpr(
            "order_id", f"date({APPROVED_AT}) AS opens", f"date({SHIPPED_AT}) AS closes"
        )
        .filter("opens <= coalesce(closes, opens)")
    )
    daily_counts = (
        lookup(get_shipments(extracts), intervals, "order_id", "inner")
        .selectExpr(
            "seller_id",
            "stack(2, opens, 1, 0, closes, 0, 1) AS (event_date, opened, closed)",
        )
        .dropna()
        .groupBy("seller_id", "event_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # The running sum is over each seller's daily aggregates, not individual shipments.
    seller_window = Window.partitionBy("seller_id").orderBy("event_date")
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(seller_window)
    )


def seller_deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each seller hands items to the carrier by the shipping deadline.

    Returns one row per seller and deadline month, with counts of items due, on time, late and not
    yet handed over, and the mean delay of late items in hours. Canceled and unavailable orders are
    excluded. This separates seller delays from carrier delays.
    """
    extracts = Extracts(spark, data_dir)
    items = extracts.current("order_item", "seller_id", "shipping_limit_date").dropna()
    orders = extracts.current("order", "order_status", SHIPPED_AT).filter(
        IS_TO_BE_SHIPPED
    )
    return (
        lookup(items, orders, "order_id", "inner")
        .withColumn("overrun", expr(f"bigint({SHIPPED_AT} - shipping_limit_date)"))
        .groupBy(
            "seller_id",
            trunc(to_date("shipping_limit_date"), "month").alias("due_month"),
        )
        .agg(
            expr("count(*) AS items_due"),
            expr("count_if(overrun <= 0) AS on_time"),
            expr("count_if(overrun > 0) AS late"),
            expr("count_if(overrun IS NULL) AS not_handed_over"),
            expr("avg(IF(overrun > 0, overrun, NULL)) / 3600 AS avg_hours_late"),
        )
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight charges by 250 km band of great-circle distance between seller and customer.

    Returns one row per band, identified by its lower bound; items of unknown distance are in band -1.
    ``freight_ratio`` is the band's total freight divided by its total price.
    """
    extracts = Extracts(spark, data_dir)
    items = extracts.current(
        "order_item", "seller_id", "price", "freight_value"
    ).filter(HAS_VALID_AMOUNTS)
    orders = with_customer_address(extracts, extracts.current("order", "customer_id"))
    items = with_distance(extracts, lookup(items, orders, "order_id"))
    band = expr(
        f"coalesce(int(km / {DISTANCE_BAND_KM}) * {DISTANCE_BAND_KM}, {UNKNOWN_BAND}) AS band_km"
    )
    return items.groupBy(band).agg(
        count("*").alias("item_count"),
        avg("km").alias("avg_km"),
        share(F.sum("freight_value"), count("*")).alias("avg_freight"),
        share(F.sum("freight_value"), F.sum("price")).alias("freight_ratio"),
    )
