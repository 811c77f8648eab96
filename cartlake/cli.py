"""Command-line interface: one command per stage, for use with any scheduler, and one for the full daily run."""

import inspect
import logging
import re
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.catalog import all_queries, get_query_parameters
from cartlake.frames import create_report_df
from cartlake.layers.bronze import bronze_sizes, ingest_bronze, profile_bronze
from cartlake.layers.gold import build_gold
from cartlake.layers.silver import build_silver
from cartlake.plans.daily import (
    RETRY_DELAY_SECONDS,
    Folders,
    pending_dates,
    run_daily,
    run_dates,
    summarize_run,
)
from cartlake.plans.erasure import erase_persons, superseded_folders
from cartlake.plans.publish import load_and_publish
from cartlake.session import build_session
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import temporary_scratch
from cartlake.warehouse.constraints import audit_warehouse
from cartlake.warehouse.history import History, backfill_warehouse
from cartlake.warehouse.load import load_warehouse
from cartlake.warehouse.missed import load_missed_date
from cartlake.warehouse.publication import (
    published_as_of,
    refresh_warehouse_views,
    register_views,
)
from cartlake.warehouse.quality import (
    VOLUME_THRESHOLD,
    CheckResult,
    check_warehouse,
    get_failed_check_numbers,
)
from cartlake.warehouse.quarantine import recover_and_publish
from cartlake.warehouse.recovery import load_with_recovery
from cartlake.warehouse.repair import repair_fact
from cartlake.warehouse.store import Warehouse

log = logging.getLogger("cartlake")


class QualityCheckError(Exception):
    """The warehouse did not pass its quality checks."""


def _require_checks_passed(results: Sequence[CheckResult]) -> None:
    if failed_checks := get_failed_check_numbers(results):
        raise QualityCheckError(f"checks {', '.join(map(str, failed_checks))} failed")


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


def _run_checks(spark: SparkSession, **options) -> None:
    """Run the quality checks on a stored warehouse."""
    _require_checks_passed(check_warehouse(spark, **options))


def _publish(spark: SparkSession, **options) -> None:
    """Load one date of gold, check the warehouse, and refresh the views if it passes."""
    _require_checks_passed(load_and_publish(spark, **options))


def _recover(spark: SparkSession, **options) -> None:
    """Quarantine fact rows that fail a check, rerun the checks, and refresh the views if they pass."""
    _require_checks_passed(recover_and_publish(spark, **options))


def _audit(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> None:
    """Report foreign key, uniqueness, not-null and string length violations in a stored warehouse."""
    report_df = audit_warehouse(spark, warehouse_dir)
    violations = sorted(report_df.collect())
    for violation in violations:
        log.error("%s.%s breaks the rule '%s' in %d rows", *violation)
    if output_dir:
        create_report_df(spark, violations, report_df.schema).write.parquet(output_dir)
    if violations:
        raise QualityCheckError(f"{len(violations)} constraints are violated")


def _run_daily(spark: SparkSession, root_dir: str, day: date, **options) -> None:
    """Run all stages for one date, from CSV ingestion to view refresh."""
    folders = Folders.under(root_dir)
    result = run_daily(spark, folders, day, **options)
    log.info("%s", summarize_run(spark, folders, day))
    _require_checks_passed(result.checks)


def _catch_up(spark: SparkSession, root_dir: str, **options) -> None:
    """Run all stages for every ingestion date received since the last completed run, oldest first."""
    folders = Folders.under(root_dir)
    runs = run_dates(spark, folders, pending_dates(spark, folders), **options).collect()
    for run in runs:
        log.info("%s", run)
    if failed_dates := [str(run.ingestion_date) for run in runs if run.failed_checks]:
        raise QualityCheckError(
            f"checks failed after loading {', '.join(failed_dates)}"
        )


def _erase(spark: SparkSession, root_dir: str, persons: str) -> None:
    """Erase persons from all layers, and print the superseded folders that you must still delete."""
    folders = Folders.under(root_dir)
    for result in erase_persons(spark, folders, spark.read.parquet(persons)):
        log.info("%s", result)
    for path in superseded_folders(spark, folders):
        print(path)


def _profile(
    spark: SparkSession,
    bronze_dir: str,
    sizes_only: bool,
    output_dir: str | None = None,
) -> None:
    """Show bronze control totals for reconciliation with the source."""
    _write_or_show(
        (bronze_sizes if sizes_only else profile_bronze)(spark, bronze_dir), output_dir
    )


def _backfill(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Backfill a new warehouse from an archive of extracts in one pass."""
    backfill_warehouse(Extracts(spark, data_dir), warehouse_dir)


def _load_missed(
    spark: SparkSession, data_dir: str, warehouse_dir: str, day: date
) -> None:
    """Load a missed date after newer ones, with the same result as loading all dates in order."""
    for name, changes in load_missed_date(
        Extracts(spark, data_dir), Warehouse(spark, warehouse_dir), day
    ).items():
        log.info("corrected %s: %s", name, changes)


def _repair(spark: SparkSession, data_dir: str, warehouse_dir: str, **options) -> None:
    """Update insert-only fact columns from each item's latest record in an archive."""
    repairs_df = repair_fact(
        Warehouse(spark, warehouse_dir), History.of_archive(spark, data_dir), **options
    )
    log.info("repaired %d items", repairs_df.count())


def _run_sql(
    spark: SparkSession,
    statement: str,
    warehouse_dir: str,
    output_dir: str | None = None,
) -> None:
    """Run SQL on the six tables and the published views of a stored warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.register_tables()
    if published_as_of(warehouse):
        register_views(warehouse)
    _write_or_show(spark.sql(statement), output_dir)


def _print_expired_folders(spark: SparkSession, warehouse_dir: str, **options) -> None:
    """Print the folders that the latest warehouse versions no longer reference."""
    for path in Warehouse(spark, warehouse_dir).expired_folders(**options):
        print(path)


def _run_query(
    spark: SparkSession, name: str, output_dir: str | None = None, **options
) -> None:
    """Run a named query: a report, an audit, a stream or a model."""
    _write_or_show(all_queries()[name](spark, **options), output_dir)


ARGUMENTS = {
    "name": {"help": "a query's name, as the list command shows it"},
    "statement": {"help": "a Spark SQL query"},
    "--raw-dir": {
        "required": True,
        "help": "holds <entity>/ingestion_date=<date>/ with CSV files",
    },
    "--bronze-dir": {"required": True},
    "--silver-dir": {"required": True},
    "--gold-dir": {"required": True},
    "--warehouse-dir": {"required": True},
    "--root-dir": {
        "required": True,
        "help": "holds raw/, and gets bronze/, silver/, gold/ and warehouse/",
    },
    "--data-dir": {
        "required": True,
        "help": "bronze or raw_<entity>.parquet extracts; for reports, a warehouse too",
    },
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the ingestion date, as yyyy-mm-dd",
    },
    "--only-day": {
        "dest": "day",
        "type": date.fromisoformat,
        "help": "load no other date that gold holds",
    },
    "--only": {
        "help": "the entities or tables to build, separated by commas; one entity for bronze"
    },
    "--workers": {"type": int, "help": "how many tables to build at a time"},
    "--overwrite": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the fact columns that a new delivery sets",
    },
    "--columns": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the columns to repair (default: date keys)",
    },
    "--volume-threshold": {
        "type": int,
        "help": f"rows that the fact must exceed ({VOLUME_THRESHOLD})",
    },
    "--retry-delay": {
        "type": float,
        "help": f"seconds before a stage is retried ({RETRY_DELAY_SECONDS})",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day from which recency counts (default: today)",
    },
    "--database": {
        "help": "the catalog database in which other sessions find the views"
    },
    "--persons": {
        "required": True,
        "help": "a Parquet table with the column customer_unique_id",
    },
    "--sizes-only": {
        "action": "store_true",
        "help": "count rows per entity and date, not values per column",
    },
    "--versions-kept": {
        "type": int,
        "help": "how many of the newest versions must stay readable (2)",
    },
    "--store-dir": {
        "help": "where a query that stores tables or a model keeps them (default: nowhere)"
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a setting that the list command shows",
    },
    "--output-dir": {
        "help": "a new folder for the whole result as Parquet (default: print the first rows)"
    },
}

COMMANDS: dict[str, tuple[Callable, str]] = {
    "bronze": (ingest_bronze, "--raw-dir --bronze-dir --day --only"),
    "silver": (build_silver, "--bronze-dir --silver-dir --day --only --workers"),
    "gold": (build_gold, "--silver-dir --gold-dir --day --only --workers"),
    "load": (load_warehouse, "--gold-dir --warehouse-dir --only-day --overwrite"),
    "load-with-recovery": (
        load_with_recovery,
        "--gold-dir --warehouse-dir --only-day --overwrite",
    ),
    "check": (_run_checks, "--warehouse-dir --volume-threshold"),
    "audit": (_audit, "--warehouse-dir --output-dir"),
    "recover": (_recover, "--warehouse-dir --volume-threshold"),
    "views": (refresh_warehouse_views, "--warehouse-dir --as-of --database"),
    "publish": (
        _publish,
        "--gold-dir --warehouse-dir --day --volume-threshold --database",
    ),
    "daily": (
        _run_daily,
        "--root-dir --day --volume-threshold --retry-delay --workers --database",
    ),
    "catch-up": (
        _catch_up,
        "--root-dir --volume-threshold --retry-delay --workers --database",
    ),
    "erase": (_erase, "--root-dir --persons"),
    "profile": (_profile, "--bronze-dir --sizes-only --output-dir"),
    "backfill": (_backfill, "--data-dir --warehouse-dir"),
    "load-missed": (_load_missed, "--data-dir --warehouse-dir --day"),
    "repair": (_repair, "--data-dir --warehouse-dir --columns"),
    "sql": (_run_sql, "statement --warehouse-dir --output-dir"),
    "expired-folders": (_print_expired_folders, "--warehouse-dir --versions-kept"),
    "query": (_run_query, "name --data-dir --store-dir --set --output-dir"),
}


def _format_description(function: Callable, arguments: Sequence[str] = ()) -> str:
    """Format a function's docstring as help text, replacing parameter names with their CLI flags."""
    flags_by_param = {
        ARGUMENTS[flag].get("dest", flag.lstrip("-").replace("-", "_")): flag
        for flag in arguments
    }
    return re.sub(
        "``(.+?)``",
        lambda match: flags_by_param.get(match[1], match[1]),
        inspect.getdoc(function),
    )


def _format_summary(function: Callable, arguments: Sequence[str] = ()) -> str:
    return _format_description(function, arguments).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "cartlake", description="Build and query a marketplace's order warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (function, argument_spec) in COMMANDS.items():
        arguments = argument_spec.split()
        command_parser = subparsers.add_parser(
            name,
            help=_format_summary(function, arguments),
            description=_format_description(function, arguments),
            formatter_class=RawDescriptionHelpFormatter,
        )
        for argument in arguments:
            command_parser.add_argument(argument, **ARGUMENTS[argument])
    list_parser = subparsers.add_parser(
        "list", help="List the named queries, or describe one."
    )
    list_parser.add_argument("name", nargs="?")
    return parser


def _get_query_settings(name: str) -> dict[str, object]:
    defaults = get_query_parameters(all_queries()[name])
    return {
        setting: default
        for setting, default in defaults.items()
        if setting != "store_dir"
    }


def _parse_setting(name: str, assignment: str) -> tuple[str, object]:
    """Parse a NAME=VALUE query setting, converting the value to the type of its default."""
    setting, _, raw_value = assignment.partition("=")
    if setting not in _get_query_settings(name):
        raise ValueError(f"{name} has no setting {setting}")
    value_type = type(_get_query_settings(name)[setting])
    return setting, (
        date.fromisoformat(raw_value) if value_type is date else value_type(raw_value)
    )


def _parse_args(argv: Sequence[str] | None) -> dict:
    """Parse and validate arguments, omitting unset options. Exits on invalid input before Spark starts."""
    parser = _build_parser()
    options = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    if name := options.get("name"):
        if name not in all_queries():
            parser.error(f"there is no query {name}; see the list command")
        if "store_dir" in options and "store_dir" not in get_query_parameters(
            all_queries()[name]
        ):
            parser.error(f"{name} stores nothing, so it takes no --store-dir")
        try:
            options.update(
                _parse_setting(name, assignment)
                for assignment in options.pop("set", ())
            )
        except ValueError as error:
            parser.error(str(error))
    return options


def _print_queries(name: str | None = None) -> None:
    if name:
        print(_format_description(all_queries()[name]))
        for setting, default in _get_query_settings(name).items():
            print(f"  --set {setting}={default}")
    else:
        print(
            *(
                f"{query_name:30} {_format_summary(query)}"
                for query_name, query in all_queries().items()
            ),
            sep="\n",
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 when a quality check or an audit fails."""
    options = _parse_args(argv)
    command = options.pop("command")
    if command == "list":
        _print_queries(**options)
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    function, _ = COMMANDS[command]
    spark = SparkSession.getActiveSession() or build_session(f"cartlake {command}")
    try:
        with temporary_scratch(spark):
            function(spark, **options)
    except QualityCheckError as error:
        log.error("%s", error)
        return 1
    return 0
