"""Load a late-arriving batch as if all batches had been loaded in order.

A regular load of an old date is insert-only. However, the missed batch may contain an item's true initial
values, or a customer, product, seller or zip code that a later batch's items were missing. Rows ingested on
or after the missed date are therefore recomputed from the stored batches and upserted into the warehouse.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cartlake.frames import union_all
from cartlake.operators.merge import LAST_LOADED
from cartlake.parallel import run_each
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, scratch_folder, temporary_scratch
from cartlake.tables import COMPRESSION, DIMENSIONS, FACT, TABLES, Table
from cartlake.warehouse.history import (
    REPORT_DATE,
    History,
    backfill_warehouse,
    keyed_final_items,
)
from cartlake.warehouse.store import UpsertCounts, Warehouse


def load_missed_date(
    extracts: Extracts, warehouse: Warehouse, day: date
) -> dict[str, UpsertCounts]:
    """Correct all six tables in one commit. This is idempotent and preserves keys and ``created_at``.

    Batches newer than anything in the warehouse are left for their regular loads.
    """
    history = History(
        extracts.before(max(day, warehouse.newest_date) + timedelta(days=1))
    )
    is_affected = col(LAST_LOADED) >= day

    def upsert_corrections(table: Table, df: DataFrame) -> UpsertCounts:
        corrected_df = materialize(df, "corrected", compression=COMPRESSION)
        return warehouse.upsert(table, corrected_df, overwrite=list(table.attributes))

    warehouse.create_tables()
    with temporary_scratch(warehouse.spark):
        upsert_counts = run_each(
            warehouse.spark,
            lambda table: upsert_corrections(
                table, history.dimension(table).filter(is_affected)
            ),
            DIMENSIONS,
        )
        upsert_counts.append(
            upsert_corrections(
                FACT, keyed_final_items(history.extracts, warehouse, since=day)
            )
        )
    warehouse.commit()
    return dict(zip(TABLES, upsert_counts))


def _diff_table_states(table: Table, before: Warehouse, after: Warehouse) -> DataFrame:
    """Diff two table states. Surrogate keys are stable, so foreign keys are compared directly and labeled by id."""
    display_names = {fk.column: fk.shown_as for fk in table.resolved_links}
    labeled_columns = sorted(
        (display_names.get(column, column), column) for column in table.attributes
    )
    changed_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{name}')"
        for name, column in labeled_columns
    )
    is_new = f"old.{table.primary_key} IS NULL"
    join_condition = " AND ".join(f"old.{name} = new.{name}" for name in table.key)
    joined_df = (
        after[table.name]
        .alias("new")
        .join(before[table.name].alias("old"), expr(join_condition), "left")
    )
    return joined_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"string(new.{table.key[0]}) AS natural_key",
        f"{'new.order_item_id' if table is FACT else 'bigint(NULL)'} AS order_item_id",
        f"IF({is_new}, 'inserted', 'updated') AS change",
        f"IF({is_new}, NULL, concat_ws(',', {changed_sql})) AS changed_columns",
    ).filter("NOT changed_columns <=> ''")


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    missed_batch: int = 2,
) -> DataFrame:
    """Load all batches but one, then load that one late and report the stored rows it changed.

    ``missed_batch`` is the batch's 1-based position in date order, capped at the latest. Returns one row
    per 'inserted' or 'updated' row across the six tables, with the names of the changed columns. The
    warehouse is built in ``store_dir``, which must not already contain one.
    """
    extracts = Extracts(spark, data_dir)
    warehouse_dir = store_dir or scratch_folder(spark, "warehouse")
    missed_date = max(extracts.dates()[:missed_batch], default=REPORT_DATE)
    before = backfill_warehouse(extracts.without(missed_date), warehouse_dir)
    after = Warehouse(spark, warehouse_dir)
    load_missed_date(extracts, after, missed_date)
    return union_all(
        _diff_table_states(table, before, after) for table in TABLES.values()
    )
