"""Running totals over the order stream. A correction retracts the contribution of the row it replaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import (
    INGESTION_DATE,
    HAS_VALID_AMOUNTS,
    IS_DELIVERED,
    PURCHASED_AT,
)
from cartlake.functions.dates import from_wall_clock_seconds, to_wall_clock_seconds
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.operators.survivors import latest_first_order
from cartlake.sources.extracts import Extracts, distinct_dates, typed
from cartlake.sources.scratch import materialize, scratch_folder
from cartlake.sources.versions import TableSet
from cartlake.streaming.increments import (
    add_to_totals,
    emit_signed_changes,
    run_available_now,
    table_writer,
)

HOUR_SECONDS = 3600
REVENUE_TYPE = "decimal(30,2)"

REVENUE_TABLES = {
    "monthly_revenue": f"""year int, month int, total_orders bigint, item_count bigint,
        gross_revenue {REVENUE_TYPE}""",
}
HOURLY_TABLES = {
    "arrivals": "hour bigint, first_reported date, purchases bigint",
    "hourly_orders": """window_start timestamp_ntz, purchases bigint, purchases_24h bigint,
        late_purchases bigint""",
}


def _monthly_changes(changes: DataFrame, order_totals: DataFrame) -> DataFrame:
    delivered_changes = changes.select("order_id", "sign", "report.*").filter(
        f"{IS_DELIVERED} AND {PURCHASED_AT} IS NOT NULL"
    )
    return delivered_changes.join(order_totals, "order_id").selectExpr(
        f"year({PURCHASED_AT}) AS year",
        f"month({PURCHASED_AT}) AS month",
        "sign AS total_orders",
        "sign * item_count AS item_count",
        "sign * gross_revenue AS gross_revenue",
    )


def _order_values(extracts: Extracts) -> DataFrame:
    items = extracts.current("order_item", "price", "freight_value").filter(
        HAS_VALID_AMOUNTS
    )
    return items.groupBy("order_id").agg(
        expr("count(*) AS item_count"),
        expr(f"CAST(sum(price + freight_value) AS {REVENUE_TYPE}) AS gross_revenue"),
    )


def revenue_writer(
    orders: DataFrame, at_rest: Extracts, folder: str
) -> DataStreamWriter:
    """Build the ``monthly_revenue`` writer. Items are read from ``at_rest`` once, when the writer is created."""
    order_totals = materialize(_order_values(at_rest), "order-values")

    def process_batch(tables: TableSet, batch_df: DataFrame) -> None:
        add_to_totals(
            tables,
            "monthly_revenue",
            ["year", "month"],
            _monthly_changes(batch_df, order_totals),
            "total_orders",
        )

    sort_key = latest_first_order(
        INGESTION_DATE, ["customer_id", "order_status", PURCHASED_AT]
    ).alias("report")
    order_records = (
        typed("order", orders).select("order_id", sort_key).dropna(subset="order_id")
    )
    changes = emit_signed_changes(order_records, ["order_id"], "report")
    return table_writer(
        changes, folder, REVENUE_TABLES, process_batch, totals=REVENUE_TABLES
    )


def _hourly_orders(purchase_counts: DataFrame, batch_dates: Sequence[str]) -> DataFrame:
    """Build the hourly table from counts per hour and first ingestion date. Input size is bounded by the date range."""
    dates = lit(list(batch_dates)).cast("array<date>")
    previous_batch_date = array_max(
        F.filter(dates, lambda batch_date: batch_date < col("first_reported"))
    )
    window_start = from_wall_clock_seconds(col("hour") * HOUR_SECONDS)
    late_purchases = when(
        previous_batch_date > to_date(window_start), col("purchases")
    ).otherwise(0)
    hourly_counts = purchase_counts.groupBy("hour").agg(
        F.sum("purchases").alias("own"), F.sum(late_purchases).alias("late")
    )
    # Explode each hour into itself and the next 23 to get the rolling sum without an unpartitioned window.
    return (
        hourly_counts.selectExpr(
            "own", "late", "posexplode(sequence(hour, hour + 23)) AS (distance, hour)"
        )
        .groupBy(window_start.alias("window_start"))
        .agg(
            expr("sum(IF(distance = 0, own, 0)) AS purchases"),
            expr("sum(own) AS purchases_24h"),
            expr("sum(IF(distance = 0, late, 0)) AS late_purchases"),
        )
        .filter("purchases > 0")
    )


def hourly_writer(orders: DataFrame, folder: str) -> DataStreamWriter:
    """Build the ``hourly_orders`` writer. Late-arriving records update hours that were already written."""

    def process_batch(tables: TableSet, batch_df: DataFrame) -> None:
        new_dates = {
            batch_date.isoformat() for batch_date in distinct_dates([batch_df])
        }
        tables.notes["batch_dates"] = sorted(
            new_dates.union(tables.notes.get("batch_dates", ()))
        )
        hour_expr = f"floor(second / {HOUR_SECONDS}) AS hour"
        purchase_deltas = batch_df.filter("day IS NULL").selectExpr(
            hour_expr, f"{INGESTION_DATE} AS first_reported", "sign AS purchases"
        )
        add_to_totals(
            tables,
            "arrivals",
            ["hour", "first_reported"],
            purchase_deltas,
            count="purchases",
        )
        tables.replace(
            "hourly_orders",
            _hourly_orders(tables["arrivals"], tables.notes["batch_dates"]),
        )

    order_records = typed("order", orders).select(
        "order_id", to_wall_clock_seconds(PURCHASED_AT).alias("second"), INGESTION_DATE
    )
    # Each row also emits a date-only key, so a batch date is recorded even if it has no new purchases.
    keys_expr = f"stack(2, order_id, second, NULL, NULL, NULL, {INGESTION_DATE}) AS (order_id, second, day)"
    keyed_records = order_records.selectExpr(INGESTION_DATE, keys_expr).filter(
        "day IS NOT NULL OR order_id IS NOT NULL AND second IS NOT NULL"
    )
    changes = emit_signed_changes(
        keyed_records, ["order_id", "second", "day"], INGESTION_DATE
    )
    return table_writer(
        changes, folder, HOURLY_TABLES, process_batch, totals=HOURLY_TABLES
    )


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate delivered orders, items and revenue per purchase month from the order stream.

    An order is counted while its latest record has the delivered status. A newer record can therefore add
    it, retract it or move it to another month; an older record has no effect, regardless of arrival order.
    """
    extracts = Extracts(spark, data_dir)
    folder = store_dir or scratch_folder(spark, "revenue")
    run_available_now(revenue_writer(extracts.stream("order"), extracts, folder))
    return cast_decimals_to_double(TableSet(spark, folder)["monthly_revenue"])


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally count purchases per clock hour and per trailing 24 hours from the order stream.

    Purchases are deduplicated on order id and purchase time. A purchase is late if another batch is dated
    between its purchase date and its first ingestion date. Returns one row per hour with a purchase.
    """
    folder = store_dir or scratch_folder(spark, "hours")
    run_available_now(hourly_writer(Extracts(spark, data_dir).stream("order"), folder))
    return TableSet(spark, folder)["hourly_orders"]
