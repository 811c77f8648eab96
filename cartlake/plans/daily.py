"""Daily pipeline: process one date's CSV deliveries through bronze, silver, gold, warehouse, checks and views."""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import INGESTION_DATE, ENTITIES
from cartlake.frames import create_report_df, union_all
from cartlake.layers.bronze import ingest_bronze
from cartlake.layers.gold import build_gold, read_gold
from cartlake.layers.silver import build_silver
from cartlake.parallel import WORKERS, run_together
from cartlake.plans.publish import check_and_record
from cartlake.sources.deliveries import delivered_dates
from cartlake.sources.slices import (
    PROCESSED_AT,
    PARTITION_COLUMN,
    DatedTable,
    as_date,
    read_existing,
)
from cartlake.tables import FACT
from cartlake.warehouse.load import LoadResult, load_warehouse
from cartlake.warehouse.publication import (
    get_publication_date,
    published_as_of,
    refresh_warehouse_views,
)
from cartlake.warehouse.quality import (
    RESULT_SCHEMA,
    VOLUME_THRESHOLD,
    CheckResult,
    get_failed_check_numbers,
)
from cartlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRY_DELAY_SECONDS = 120

SUMMARY_SCHEMA = f"""{INGESTION_DATE} date, bronze_rows bigint, silver_rows bigint, gold_fact_rows bigint,
    warehouse_fact_rows bigint, failed_checks int, views_refreshed boolean, delivered_revenue double"""


@dataclass(frozen=True)
class Folders:
    """Storage paths for each layer."""

    raw: str
    bronze: str
    silver: str
    gold: str
    warehouse: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Build the paths for all five layers as ``<root>/<layer>``."""
        return cls(
            *(
                f"{root}/{layer}"
                for layer in ("raw", "bronze", "silver", "gold", "warehouse")
            )
        )


@dataclass(frozen=True)
class DailyResult:
    """Stage results for a single run."""

    loads: list[LoadResult]
    checks: list[CheckResult]
    views_refreshed: bool


class RunSummary(NamedTuple):
    """Metrics for a run's stored output. ``delivered_revenue`` comes from the views, if they were refreshed."""

    ingestion_date: date
    bronze_rows: int
    silver_rows: int
    gold_fact_rows: int
    warehouse_fact_rows: int
    failed_checks: int
    views_refreshed: bool
    delivered_revenue: float | None


def _run_stage(
    retry_delay: float, stage: Callable[..., Result], *arguments, **options
) -> Result:
    """Run a stage and retry once on failure. Retrying is safe because every stage overwrites its own output."""
    start_time = time.monotonic()
    try:
        result = stage(*arguments, **options)
    except Exception:
        log.exception(
            "%s failed and is tried again in %s seconds", stage.__name__, retry_delay
        )
        time.sleep(retry_delay)
        result = stage(*arguments, **options)
    log.info("%s took %.1f seconds", stage.__name__, time.monotonic() - start_time)
    return result


def _land(
    spark: SparkSession, folders: Folders, day: date, retry_delay: float, workers: int
) -> None:
    """Run bronze and silver, which write only this date's partitions and are independent of other dates."""
    _run_stage(retry_delay, ingest_bronze, spark, folders.raw, folders.bronze, day)
    _run_stage(
        retry_delay,
        build_silver,
        spark,
        folders.bronze,
        folders.silver,
        day,
        workers=workers,
    )


def _load_and_publish(
    spark: SparkSession,
    folders: Folders,
    day: date,
    retry_delay: float,
    workers: int,
    volume_threshold: int = VOLUME_THRESHOLD,
    database: str | None = None,
) -> DailyResult:
    """Run the stages that update gold and the warehouse. These must run for one date at a time."""
    run_stage = partial(_run_stage, retry_delay)
    run_stage(build_gold, spark, folders.silver, folders.gold, day, workers=workers)
    load_results = run_stage(
        load_warehouse, spark, folders.gold, folders.warehouse, day
    )
    check_results = run_stage(
        check_and_record, spark, folders.warehouse, day, volume_threshold
    )
    checks_passed = not get_failed_check_numbers(check_results)
    if checks_passed:
        as_of = get_publication_date(spark, folders.warehouse, day)
        run_stage(refresh_warehouse_views, spark, folders.warehouse, as_of, database)
    return DailyResult(load_results, check_results, views_refreshed=checks_passed)


def run_daily(
    spark: SparkSession,
    folders: Folders,
    day: date | str,
    volume_threshold: int = VOLUME_THRESHOLD,
    retry_delay: float = RETRY_DELAY_SECONDS,
    workers: int = WORKERS,
    database: str | None = None,
) -> DailyResult:
    """Run all stages for one ingestion date, each reading the previous stage's output.

    A stage that fails twice raises, which skips downstream stages. A failed check skips the view
    refresh but does not roll back the load. A date can be rerun at any time, including after a
    crash. ``workers`` is the number of tables that silver and gold build concurrently, and
    ``database`` is the catalog database where the views are registered for other sessions.
    """
    day = as_date(day)
    _land(spark, folders, day, retry_delay, workers)
    return _load_and_publish(
        spark, folders, day, retry_delay, workers, volume_threshold, database
    )


def summarize_run(spark: SparkSession, folders: Folders, day: date | str) -> RunSummary:
    """Summarize the latest run's output in every layer. ``day`` must be the date of that run."""
    day, warehouse = as_date(day), Warehouse(spark, folders.warehouse)

    def read_partitions(layer_dir: str) -> DataFrame:
        partition_dirs = (
            DatedTable(spark, f"{layer_dir}/{entity}").slice_folder(day)
            for entity in ENTITIES
        )
        return read_existing(spark, f"{PROCESSED_AT} timestamp", *partition_dirs)

    dfs_by_metric = {
        "bronze_rows": read_partitions(folders.bronze),
        "silver_rows": read_partitions(folders.silver),
        "gold_fact_rows": read_gold(spark, folders.gold, FACT.name),
        "warehouse_fact_rows": warehouse[FACT.name],
        "failed_checks": warehouse.check_log.read_slice(day, RESULT_SCHEMA).filter(
            "NOT passed"
        ),
    }
    labelled_df = union_all(
        df.selectExpr(f"'{name}' AS name") for name, df in dfs_by_metric.items()
    )
    counts = dict.fromkeys(dfs_by_metric, 0) | dict(
        labelled_df.groupBy("name").count().collect()
    )
    if counts["failed_checks"] or (published_as_of(warehouse) or date.min) < day:
        return RunSummary(day, **counts, views_refreshed=False, delivered_revenue=None)
    (revenue,) = (
        warehouse["vw_monthly_revenue"]
        .selectExpr("double(coalesce(sum(gross_revenue), 0))")
        .first()
    )
    return RunSummary(day, **counts, views_refreshed=True, delivered_revenue=revenue)


def pending_dates(spark: SparkSession, folders: Folders) -> list[date]:
    """Return the delivery dates after the last completed run, i.e. one that refreshed views or failed a check."""
    warehouse = Warehouse(spark, folders.warehouse)
    failed_checks_df = warehouse.check_log.read(RESULT_SCHEMA).filter("NOT passed")
    (last_failed_date,) = failed_checks_df.selectExpr(
        f"max({PARTITION_COLUMN})"
    ).first()
    high_watermark = max(
        last_failed_date or date.min, published_as_of(warehouse) or date.min
    )
    # Views can also be refreshed manually as of any date, so only consider dates in the check log.
    last_run_date = max(
        (day for day in warehouse.check_log.dates() if day <= high_watermark),
        default=date.min,
    )
    return [day for day in delivered_dates(spark, folders.raw) if day > last_run_date]


def run_dates(
    spark: SparkSession,
    folders: Folders,
    days: Iterable[date],
    retry_delay: float = RETRY_DELAY_SECONDS,
    workers: int = WORKERS,
    **options,
) -> DataFrame:
    """Run the daily job for several dates, oldest first, and return one ``RunSummary`` row for each.

    Each date's load runs concurrently with the next date's bronze and silver stages, and completes even
    if those fail. A failed check stops only that date's run. ``options`` are the same as for ``run_daily``.
    """
    summaries = []

    def load_and_summarize(day: date) -> None:
        _load_and_publish(spark, folders, day, retry_delay, workers, **options)
        summaries.append(summarize_run(spark, folders, day))

    pending_loads = []
    for day in sorted(set(map(as_date, days))):
        run_together(
            spark,
            *pending_loads,
            partial(_land, spark, folders, day, retry_delay, workers),
        )
        pending_loads = [partial(load_and_summarize, day)]
    run_together(spark, *pending_loads)
    return create_report_df(spark, summaries, SUMMARY_SCHEMA)
