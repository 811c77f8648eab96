"""Write-audit-publish for the warehouse: views only expose data that has passed the quality checks."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import INGESTION_DATE
from cartlake.frames import create_report_df
from cartlake.sources import files
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder
from cartlake.warehouse import quality
from cartlake.warehouse.load import load_warehouse
from cartlake.warehouse.publication import (
    get_publication_date,
    published_as_of,
    refresh_warehouse_views,
    view_totals,
)
from cartlake.warehouse.quality import VOLUME_THRESHOLD, CheckResult
from cartlake.warehouse.replay import temporary_gold
from cartlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = f"""{INGESTION_DATE} date, failed_checks string, published_date date, published_items bigint,
    published_revenue double"""


def check_and_record(
    spark: SparkSession, warehouse_dir: str, day: date, volume_threshold: int
) -> list[CheckResult]:
    """Run quality checks on the whole warehouse and record the results under the date just loaded."""
    results = quality.check_warehouse(spark, warehouse_dir, volume_threshold)
    # One row per check, so one file is enough.
    results_df = quality.results_frame(spark, results).coalesce(1)
    Warehouse(spark, warehouse_dir).check_log.replace_slice(day, results_df)
    return results


def load_and_publish(
    spark: SparkSession,
    gold_dir: str,
    warehouse_dir: str,
    day: date,
    volume_threshold: int = VOLUME_THRESHOLD,
    database: str | None = None,
) -> list[CheckResult]:
    """Load one date and publish it if all quality checks pass. A failed check does not roll back the load."""
    load_warehouse(spark, gold_dir, warehouse_dir, day)
    results = check_and_record(spark, warehouse_dir, day, volume_threshold)
    if failed_checks := quality.get_failed_check_numbers(results):
        log.error(
            "checks %s failed after loading %s; readers keep the earlier views",
            failed_checks,
            day,
        )
    else:
        refresh_warehouse_views(
            spark,
            warehouse_dir,
            get_publication_date(spark, warehouse_dir, day),
            database,
        )
    return results


def _published_totals(
    warehouse: Warehouse,
) -> tuple[date | None, int | None, float | None]:
    as_of = published_as_of(warehouse)
    if as_of is None:
        return None, None, None
    categories_df = warehouse["vw_product_performance"]
    items_sold, revenue = categories_df.selectExpr(
        "sum(total_items_sold)", "double(sum(total_revenue))"
    ).first()
    return as_of, items_sold, revenue


def load_check_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    volume_threshold: int = 0,
) -> DataFrame:
    """Load, check and publish each batch in order, and report the published state after each one.

    Returns one row per ingestion date with the failed check numbers, the latest date that passed,
    and the product view's item and revenue totals as of that date. The last three are null until
    the first publication. The warehouse is stored in ``store_dir``.
    """
    warehouse_dir = store_dir or scratch_folder(spark, "warehouse")
    report_rows = []
    with temporary_gold(Extracts(spark, data_dir)) as (gold_dir, dates):
        for day in dates:
            results = load_and_publish(
                spark, gold_dir, warehouse_dir, day, volume_threshold
            )
            failed_checks = ",".join(
                map(str, quality.get_failed_check_numbers(results))
            )
            report_rows.append(
                (
                    day,
                    failed_checks,
                    *_published_totals(Warehouse(spark, warehouse_dir)),
                )
            )
    return create_report_df(spark, report_rows, REPORT_SCHEMA)


def published_view_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    volume_threshold: int = 0,
    database: str = "",
) -> DataFrame:
    """Publish each batch to the catalog, and report the view totals that a separate session reads afterwards.

    The reader session is created up front and queries the views only by name in ``database``, which
    defaults to a new database. Returns the row count and revenue per ingestion date and view, starting
    from the first publication. ``latest_order_date`` is the current date minus the minimum recency in
    the view, so it does not depend on when the query runs.
    """
    warehouse_dir = store_dir or scratch_folder(spark, "warehouse")
    database = database or files.unique_name("reports").replace("-", "_")
    reader_session = spark.newSession()
    report_rows = []
    with temporary_gold(Extracts(spark, data_dir)) as (gold_dir, dates):
        for day in dates:
            load_and_publish(
                spark, gold_dir, warehouse_dir, day, volume_threshold, database
            )
            if published_date := published_as_of(Warehouse(spark, warehouse_dir)):
                view_metrics = view_totals(reader_session, f"{database}.").collect()
                report_rows += [
                    (day, view_name, published_date, *totals)
                    for view_name, *totals in view_metrics
                ]
    columns_ddl = "view_name string, published_date date, row_count bigint, revenue double, latest_order_date date"
    return create_report_df(spark, report_rows, f"{INGESTION_DATE} date, {columns_ddl}")
