"""Repair stale fact columns that the load sets only on insert.

An order first loaded before delivery is later updated to the status 'delivered', but its delivery
date is never set. The repair updates such columns from the item's latest accepted record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlake.layers.star import DATE_KEYS
from cartlake.operators.merge import LAST_LOADED, apply_updates
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder
from cartlake.tables import FACT
from cartlake.warehouse.history import SALES_ENTITIES, History, backfill_warehouse
from cartlake.warehouse.store import Warehouse

LAST_REPAIR_TABLE = "fact_order_last_repair"


def find_stale_items(
    warehouse: Warehouse, history: History, columns: Sequence[str]
) -> DataFrame:
    """Return items whose stored ``columns`` differ from their latest record, with ``old_`` and ``new_`` values."""
    latest_df = history.final_items(
        [FACT.gold_name(name) for name in columns], updatable=columns
    )
    latest_df = warehouse.resolve_keys(latest_df, as_of=LAST_LOADED)
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in columns)
    return (
        warehouse[FACT.name]
        .alias("old")
        .join(latest_df.alias("new"), list(FACT.key))
        .filter(f"new.{LAST_LOADED} >= old.{LAST_LOADED} AND NOT ({is_unchanged})")
        .selectExpr(
            *FACT.key,
            f"new.{LAST_LOADED} AS source_date",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in columns
                for side in ("old", "new")
            ),
        )
    )


def repair_fact(
    warehouse: Warehouse, history: History, columns: Sequence[str] = tuple(DATE_KEYS)
) -> DataFrame:
    """Update ``columns`` in the fact table as if every load had overwritten them, and commit.

    Other columns, surrogate keys and rows loaded after the history ends are unchanged. Returns the
    repaired items from ``find_stale_items``, which are also stored alongside the fact table.
    """
    if not columns or not set(columns) <= set(FACT.attributes):
        raise ValueError(
            f"choose the columns to repair among {', '.join(FACT.attributes)}"
        )
    warehouse.replace(LAST_REPAIR_TABLE, find_stale_items(warehouse, history, columns))
    repairs_df = warehouse[LAST_REPAIR_TABLE]
    stale_df = warehouse[FACT.name].join(repairs_df, list(FACT.key), "semi")
    partitions = [
        partition
        for (partition,) in stale_df.select(warehouse.part(FACT.name))
        .distinct()
        .collect()
    ]
    struct_fields = ", ".join(f"new_{name} AS {name}" for name in columns)
    updates_df = repairs_df.selectExpr(*FACT.key, f"struct({struct_fields}) AS revised")
    # Repairing an item's purchase date may move it to a different month partition.
    warehouse.append(
        FACT.name,
        apply_updates(
            warehouse.read_parts(FACT.name, partitions), updates_df, FACT.key
        ),
        partitions,
    )
    warehouse.commit()
    return repairs_df


def warehouse_stale_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the archive, repair date keys that went stale after insert, and report the changes.

    Returns one row per repaired item, with the source batch of the new values and each date key before
    and after. The five sales entities are loaded into ``store_dir``, which must not contain a warehouse.
    """
    extracts = Extracts(spark, data_dir, SALES_ENTITIES)
    warehouse = backfill_warehouse(
        extracts, store_dir or scratch_folder(spark, "warehouse")
    )
    return repair_fact(warehouse, History(extracts))
