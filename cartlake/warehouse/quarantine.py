"""Recover from failed data quality checks: quarantine invalid fact rows, rerun the checks and publish."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from cartlake.functions.exact import cast_decimals_to_double
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import (
    materialize_measured,
    scratch_folder,
    temporary_scratch,
)
from cartlake.tables import FACT, TABLES
from cartlake.warehouse.history import backfill_warehouse
from cartlake.warehouse.publication import get_publication_date, refresh_warehouse_views
from cartlake.warehouse.quality import (
    VOLUME_THRESHOLD,
    CheckResult,
    check_warehouse,
    get_failed_check_numbers,
    standard_checks,
)
from cartlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

OFFENDERS_TABLE = "fact_order_offenders"


def get_offending_rows(warehouse: Warehouse) -> DataFrame:
    """Return the fact rows that fail any row-level check, with the check numbers in ``failed_checks``."""
    fact_df, failure_exprs = warehouse[FACT.name], []
    for check_no, check in enumerate(standard_checks(), start=1):
        if link := check.orphans:
            key_expr = f"{TABLES[link.dimension].primary_key} AS {link.column}"
            dim_keys_df = (
                warehouse[link.dimension]
                .selectExpr(key_expr, f"true AS has_{link.column}")
                .distinct()
            )
            fact_df = lookup(fact_df, dim_keys_df, link.column)
            failure_exprs.append(
                when(
                    isnotnull(link.column) & isnull(f"has_{link.column}"), str(check_no)
                )
            )
        elif check.more_than is None:
            failure_exprs.append(when(expr(check.where), str(check_no)))
    checked_df = fact_df.select(
        *FACT.stored_columns, concat_ws(",", *failure_exprs).alias("failed_checks")
    )
    return checked_df.filter("failed_checks != ''")


def quarantine_offenders(warehouse: Warehouse) -> int:
    """Move invalid fact rows, with all their columns, to ``fact_order_offenders`` and return the row count.

    Both tables change in one commit, so an interruption cannot lose or duplicate rows.
    """
    with temporary_scratch(warehouse.spark):
        partitions = collect_set(warehouse.part(FACT.name))
        invalid_df, metrics = materialize_measured(
            get_offending_rows(warehouse),
            "offenders",
            rows=count("*"),
            parts=partitions,
        )
        warehouse.create(OFFENDERS_TABLE, invalid_df.schema)
        if metrics["rows"]:
            warehouse.append(OFFENDERS_TABLE, invalid_df)
            warehouse.remove(FACT, invalid_df, metrics["parts"], metrics["rows"])
    warehouse.commit()
    return metrics["rows"]


def recover_and_publish(
    spark: SparkSession, warehouse_dir: str, volume_threshold: int = VOLUME_THRESHOLD
) -> list[CheckResult]:
    """Quarantine the fact rows that fail a check, rerun all checks, and publish if they now pass."""
    log.info(
        "moved %d fact rows to %s",
        quarantine_offenders(Warehouse(spark, warehouse_dir)),
        OFFENDERS_TABLE,
    )
    results = check_warehouse(spark, warehouse_dir, volume_threshold)
    if not get_failed_check_numbers(results):
        refresh_warehouse_views(
            spark, warehouse_dir, get_publication_date(spark, warehouse_dir)
        )
    return results


def quality_failure_recovery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    volume_threshold: int = 0,
) -> DataFrame:
    """Load the archive, quarantine the fact rows that fail a quality check, and publish the rest.

    Returns one row per quarantined item, with its failed checks and stored values. ``published_items``
    is the item count in the refreshed product view, or null if the checks still fail. The warehouse
    is built in ``store_dir``, which must not already contain one.
    """
    folder = backfill_warehouse(
        Extracts(spark, data_dir), store_dir or scratch_folder(spark, "warehouse")
    ).folder
    is_published = not get_failed_check_numbers(
        recover_and_publish(spark, folder, volume_threshold)
    )
    warehouse = Warehouse(spark, folder)
    item_count = None
    if is_published:
        (item_count,) = (
            warehouse["vw_product_performance"]
            .selectExpr("sum(total_items_sold)")
            .first()
        )
    output_columns = (
        *FACT.key,
        "failed_checks",
        "order_date_key",
        "price",
        "freight_value",
        "review_score",
    )
    return cast_decimals_to_double(
        warehouse[OFFENDERS_TABLE].select(
            *output_columns, lit(item_count).cast("bigint").alias("published_items")
        )
    )
