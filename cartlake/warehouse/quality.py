"""The 17 data quality checks that a warehouse must pass before its views are refreshed."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, struct

from cartlake.frames import create_report_df, union_all
from cartlake.parallel import run_each
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder
from cartlake.tables import FACT, Link, Tables
from cartlake.warehouse.constraints import orphan_counts
from cartlake.warehouse.history import backfill_warehouse
from cartlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# The fact row count of a fully loaded warehouse must exceed this threshold.
VOLUME_THRESHOLD = 90_000

RESULT_SCHEMA = "check_no int, check_name string, observed bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """A check that counts rows matching ``where``, or orphaned fact rows for the ``orphans`` foreign key.

    Passes when the count exceeds ``more_than`` or, if no threshold is set, when the count is 0.
    """

    name: str
    table: str = FACT.name
    where: str = "true"
    orphans: Link | None = None
    more_than: int | None = None

    def passes(self, observed: int | None) -> bool:
        if observed is None:
            return False
        return observed == 0 if self.more_than is None else observed > self.more_than


class CheckResult(NamedTuple):
    """The result of one check. ``observed`` is None if the check could not run."""

    check_no: int
    check_name: str
    observed: int | None
    passed: bool


def standard_checks(volume_threshold: int = VOLUME_THRESHOLD) -> list[Check]:
    """Return the standard checks, ordered by check number."""
    links = {link.column: link for link in FACT.links}

    def build_foreign_key_check(column: str) -> Check:
        return Check(
            f"{column} is found in {links[column].dimension}", orphans=links[column]
        )

    tables = (
        "dim_location",
        "dim_customer",
        "dim_seller",
        "dim_product",
        "dim_time",
        FACT.name,
    )
    required_columns = ("customer_key", "product_key", "seller_key", "order_date_key")
    return [
        *(Check(f"{table} is not empty", table, more_than=0) for table in tables),
        Check("fact_order exceeds the volume threshold", more_than=volume_threshold),
        *(
            Check(f"{column} is filled", where=f"{column} IS NULL")
            for column in required_columns
        ),
        build_foreign_key_check("customer_location_key"),
        build_foreign_key_check("seller_location_key"),
        *(
            Check(f"{column} is not negative", where=f"{column} < 0")
            for column in ("price", "freight_value")
        ),
        Check(
            "review_score lies from 1 to 5",
            where="review_score < 1 OR review_score > 5",
        ),
        build_foreign_key_check("order_date_key"),
    ]


def _row_counts(star: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return the ``name`` and ``observed`` count of each single-table check, scanning each table once."""

    def evaluate_predicates(table: str) -> DataFrame:
        exprs = (
            f"{check.where} AS meets_{index}"
            for index, check in enumerate(checks)
            if check.table == table
        )
        return star[table].selectExpr(*exprs)

    count_exprs = [
        struct(
            lit(check.name).alias("name"), expr(f"count_if(meets_{index}) AS observed")
        )
        for index, check in enumerate(checks)
    ]
    flags_df = union_all(
        map(evaluate_predicates, sorted({check.table for check in checks}))
    )
    return flags_df.agg(array(*count_exprs).alias("counts")).selectExpr(
        "inline(counts)"
    )


def _compute_check_counts(star: Tables, checks: Sequence[Check]) -> list[int]:
    """Compute all check counts in one query: one scan per table for row counts, and one for all orphans."""
    row_checks = [check for check in checks if not check.orphans]
    count_dfs = [_row_counts(star, row_checks)] if row_checks else []
    if links := [check.orphans for check in checks if check.orphans]:
        count_dfs.append(orphan_counts(star, links).toDF("name", "observed"))
    counts = dict(union_all(count_dfs).collect())
    return [
        counts.get(check.orphans.column, 0) if check.orphans else counts[check.name]
        for check in checks
    ]


def run_checks(
    spark: SparkSession, star: Tables, checks: Sequence[Check]
) -> list[CheckResult]:
    """Run all checks and log each result. A check that cannot run fails without stopping the others."""

    def run_single_check(check: Check) -> int | None:
        try:
            return _compute_check_counts(star, [check])[0]
        except Exception as error:
            log.error("cannot check that %s: %s", check.name, error)
            return None

    try:
        counts = _compute_check_counts(star, checks)
    except Exception:
        log.warning(
            "the checks failed to run together, so each is run alone to find those at fault"
        )
        counts = run_each(spark, run_single_check, checks)
    results = [
        CheckResult(check_no, check.name, observed, check.passes(observed))
        for check_no, (check, observed) in enumerate(zip(checks, counts), start=1)
    ]
    for check_no, name, observed, passed in results:
        level, status = (logging.INFO, "pass") if passed else (logging.ERROR, "fail")
        log.log(
            level, "check %d, %s: %s (observed %s)", check_no, name, status, observed
        )
    return results


def check_warehouse(
    spark: SparkSession, warehouse_dir: str, volume_threshold: int = VOLUME_THRESHOLD
) -> list[CheckResult]:
    """Run the standard checks on a stored warehouse."""
    return run_checks(
        spark, Warehouse(spark, warehouse_dir), standard_checks(volume_threshold)
    )


def get_failed_check_numbers(results: Sequence[CheckResult]) -> list[int]:
    """Return the numbers of the failed checks. An empty list means the warehouse passed."""
    return [result.check_no for result in results if not result.passed]


def results_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    return create_report_df(spark, results, RESULT_SCHEMA)


def quality_checks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    volume_threshold: int = VOLUME_THRESHOLD,
) -> DataFrame:
    """Load the archive and run the 17 data quality checks on the stored warehouse.

    Returns one row per check, whether it passed or failed. Checks 1 to 7 require a table's row count
    to exceed 0 or ``volume_threshold``. The others count fact rows with a null key, an orphaned
    foreign key, a negative amount or an out-of-range review score, and require a count of 0. The
    warehouse is built in ``store_dir``, which must not already contain one.
    """
    warehouse = backfill_warehouse(
        Extracts(spark, data_dir), store_dir or scratch_folder(spark, "warehouse")
    )
    return results_frame(
        spark, check_warehouse(spark, warehouse.folder, volume_threshold)
    )
