"""Crash recovery test: abort a load during the fact table write, rerun it and audit each state.

Loads require the storage layer to write the pointer file atomically. This test verifies on the actual
storage that a crash does not lose rows, duplicate rows or change keys.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from cartlake.layers.gold import write_gold_snapshots
from cartlake.operators.merge import LAST_LOADED
from cartlake.parallel import run_together
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder, temporary_scratch
from cartlake.tables import FACT
from cartlake.warehouse.audit import audit_states
from cartlake.warehouse.history import REPORT_DATE, backfill_warehouse
from cartlake.warehouse.load import load_dates, load_warehouse
from cartlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

ABORT_MESSAGE = "load aborted on purpose by the restart drill"


class _AbortingWarehouse(Warehouse):
    """A warehouse that injects a task failure when a fact table write reaches a row loaded on ``day``."""

    def __init__(self, spark: SparkSession, folder: str, day: date):
        super().__init__(spark, folder)
        self.day = day

    def write_version(self, name: str, df: DataFrame) -> list[str]:
        if name == FACT.name:
            last_loaded = col(LAST_LOADED)
            abort_expr = when(last_loaded != self.day, last_loaded).otherwise(
                raise_error(ABORT_MESSAGE)
            )
            df = df.withColumn(LAST_LOADED, abort_expr)
        return super().write_version(name, df)


def abort_load(
    spark: SparkSession, gold_dir: str, warehouse_dir: str, day: date
) -> None:
    """Load a date's dimensions, fail the fact table write, and leave the uncommitted files in place."""
    try:
        load_dates(_AbortingWarehouse(spark, warehouse_dir, day), gold_dir, [day])
    except Exception as error:
        if ABORT_MESSAGE not in str(error):
            raise
        log.info("the load of %s was aborted while it wrote the fact", day)
    else:
        log.info(
            "the load of %s had no fact row to fail on and was abandoned before its commit",
            day,
        )


def warehouse_restart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Abort the latest load mid-write, restart it, repeat it, and audit the warehouse at each stage.

    Returns four rows, each from a fresh read of the warehouse in ``store_dir``: 'before', 'stopped',
    'restarted' and 'repeated'. The first two must match, as must the last two, and none may show
    duplicate keys, orphaned rows or changed surrogate keys. The folder must not already contain a
    warehouse.
    """
    extracts = Extracts(spark, data_dir)
    folder = store_dir or scratch_folder(spark, "warehouse")
    latest_date = max(extracts.dates(), default=REPORT_DATE)
    stage_loaders = {
        "stopped": abort_load,
        "restarted": load_warehouse,
        "repeated": load_warehouse,
    }
    with temporary_scratch(spark):
        _, gold_dir = run_together(
            spark,
            lambda: backfill_warehouse(extracts.before(latest_date), folder),
            lambda: write_gold_snapshots(extracts.of_date(latest_date)),
        )
        snapshots = {"before": Warehouse(spark, folder)}
        for stage, load_fn in stage_loaders.items():
            load_fn(spark, gold_dir, folder, latest_date)
            snapshots[stage] = Warehouse(spark, folder)
    return audit_states(spark, snapshots)
