"""Track each order's status history and payment matches from the order stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_distinct, expr, lag, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import INGESTION_DATE, IS_DELIVERED
from cartlake.frames import union_all
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts, typed
from cartlake.sources.scratch import scratch_folder
from cartlake.sources.versions import TableSet
from cartlake.streaming.increments import (
    ChangeLog,
    run_available_now,
    latest_version_reducer,
    table_writer,
)

PAYMENT_WAIT_DAYS = 31

STATUSES = ChangeLog(
    "order_status",
    """order_id string, reports int, first_status string, last_status string, status_changes int,
        delivered_on date, reverted boolean""",
    latest_version_reducer("order_id"),
)
MATCHES = ChangeLog(
    "payment_matches",
    f"order_id string, {INGESTION_DATE} date, payment_count bigint, first_payment_date date, outcome string",
    latest_version_reducer("order_id", INGESTION_DATE),
)


def _order_writer(
    stream: DataFrame,
    folder: str,
    change_log: ChangeLog,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that keeps each order's distinct rows in state and re-aggregates the orders in each micro-batch."""
    row = struct(*stream.drop("order_id").columns)
    order_state = (
        stream.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(collect_set(row).alias("seen"))
    )

    def process_batch(tables: TableSet, updated_orders: DataFrame) -> None:
        change_log.add(
            tables, summarize(updated_orders.selectExpr("order_id", "inline(seen)"))
        )

    return table_writer(order_state, folder, change_log.declaration, process_batch)


def status_paths(rows: DataFrame) -> DataFrame:
    """Summarize each order's status history, deduplicating to the minimum status per ingestion date."""
    daily_statuses = (
        rows.repartition("order_id")
        .groupBy("order_id", INGESTION_DATE)
        .agg(expr("min(order_status) order_status"))
    )
    # The struct makes the comparison null-safe and distinguishes a null status from having no previous row.
    status = struct("order_status")
    has_changed = (
        lag(status).over(Window.partitionBy("order_id").orderBy(INGESTION_DATE))
        != status
    )
    delivered_on = f"min(IF({IS_DELIVERED}, {INGESTION_DATE}, NULL))"
    return (
        daily_statuses.withColumn("changed", has_changed)
        .groupBy("order_id")
        .agg(
            expr("int(count(*)) AS reports"),
            expr(f"min_by(order_status, {INGESTION_DATE}) AS first_status"),
            expr(f"max_by(order_status, {INGESTION_DATE}) AS last_status"),
            expr("int(count_if(changed)) AS status_changes"),
            expr(f"{delivered_on} AS delivered_on"),
            expr(
                f"(max(IF({IS_DELIVERED}, NULL, {INGESTION_DATE})) > {delivered_on}) IS TRUE AS reverted"
            ),
        )
    )


def status_writer(orders: DataFrame, folder: str) -> DataStreamWriter:
    """Build the stream writer that maintains ``STATUSES``."""
    return _order_writer(
        orders.select("order_id", INGESTION_DATE, "order_status"),
        folder,
        STATUSES,
        status_paths,
    )


def match_payments(arrivals: DataFrame) -> DataFrame:
    """Match deduplicated order records to the payments ingested 0 to 31 days after them."""
    orders = arrivals.filter("NOT is_payment").select("order_id", INGESTION_DATE)
    payments = arrivals.filter("is_payment").withColumnRenamed(
        INGESTION_DATE, "paid_on"
    )
    in_payment_window = (
        f"datediff(paid_on, {INGESTION_DATE}) BETWEEN 0 AND {PAYMENT_WAIT_DAYS}"
    )
    matches = lookup(payments, orders, "order_id", "inner").filter(in_payment_window)
    outcome = f"""CASE WHEN min(paid_on) = {INGESTION_DATE} THEN 'same_batch'
                       WHEN min(paid_on) > {INGESTION_DATE} THEN 'late'
                       ELSE 'unmatched' END AS outcome"""
    return (
        union_all([matches, orders])
        .groupBy("order_id", INGESTION_DATE)
        .agg(
            count_distinct("payment_sequential").alias("payment_count"),
            F.min("paid_on").alias("first_payment_date"),
            expr(outcome),
        )
    )


def payment_match_writer(
    orders: DataFrame, payments: DataFrame, folder: str
) -> DataStreamWriter:
    """Build the ``MATCHES`` writer. Unpaid orders are emitted immediately as unmatched and updated on payment."""
    order_events = orders.selectExpr("order_id", INGESTION_DATE, "false AS is_payment")
    payment_events = typed("order_payment", payments).withColumn(
        "is_payment", lit(True)
    )
    events = union_all(
        [
            order_events,
            payment_events.select(*order_events.columns, "payment_sequential"),
        ]
    )
    return _order_writer(events, folder, MATCHES, match_payments)


def stream_order_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize each order's status history from a stream with duplicate and out-of-order records.

    Records are deduplicated to the minimum status per order and ingestion date, then sorted by that
    date rather than by arrival. Returns one row per order: its first and last status, the number of
    status changes, the date it was first reported delivered, and whether that was later ``reverted``.
    """
    folder = store_dir or scratch_folder(spark, "statuses")
    run_available_now(status_writer(Extracts(spark, data_dir).stream("order"), folder))
    return STATUSES.read(TableSet(spark, folder))


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match the order stream to the payment stream, and flag order records with no payment within 31 days.

    Returns one row per order and ingestion date, with the count of distinct payments in that window
    and the first payment date. The outcome is 'same_batch', 'late' or, if there is no match yet, 'unmatched'.
    """
    extracts = Extracts(spark, data_dir)
    folder = store_dir or scratch_folder(spark, "payment-matches")
    run_available_now(
        payment_match_writer(
            extracts.stream("order"), extracts.stream("order_payment"), folder
        )
    )
    return MATCHES.read(TableSet(spark, folder))
