"""Compare successive warehouse snapshots, for example before and after an interrupted load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cartlake.entities import IS_DELIVERED
from cartlake.frames import create_report_df, union_all
from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize
from cartlake.tables import CREATED_AT, FACT, TABLES
from cartlake.warehouse.store import Warehouse

MEASURES = {
    "fact_rows": "bigint",
    "delivered_rows": "bigint",
    "revenue": "double",
    "duplicate_keys": "bigint",
    "orphan_rows": "bigint",
    "rekeyed_rows": "bigint",
}


def _orphan_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact foreign key ``value`` that is missing from its ``dimension`` at the same ``step``."""
    stack_args = ", ".join(
        f"'{fk.dimension}', bigint({fk.column})" for fk in FACT.links
    )
    foreign_keys = tables[FACT.name].selectExpr(
        "step", f"stack({len(FACT.links)}, {stack_args}) AS (dimension, value)"
    )
    dimension_keys = (
        tables[name].selectExpr(
            "step",
            f"'{name}' AS dimension",
            f"bigint({table.primary_key}) AS value",
            "1 AS found",
        )
        for name, table in TABLES.items()
        if table is not FACT
    )
    grouped_keys = union_all([foreign_keys.dropna(), *dimension_keys]).groupBy(
        "value", "dimension", "step"
    )
    return (
        grouped_keys.agg(F.max("found").alias("found"))
        .filter("found IS NULL")
        .drop("found")
    )


def _fact_audit_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact row's contribution to the audit metrics at each step."""
    # Orphan keys are normally few, so Spark broadcasts them and the fact rows are not shuffled.
    fact = tables[FACT.name]
    orphan_keys = materialize(_orphan_foreign_keys(tables), "dangling")
    orphan_conditions = []
    for column, _, dimension in FACT.links:
        dimension_orphans = orphan_keys.filter(
            col("dimension") == dimension
        ).selectExpr("value", "step", f"true AS lacks_{column}")
        fact = lookup(
            fact.withColumn("value", col(column).cast("bigint")),
            dimension_orphans,
            ["value", "step"],
        )
        orphan_conditions.append(f"lacks_{column} IS NOT NULL")
    return fact.selectExpr(
        "step",
        "1 AS fact_rows",
        f"int({IS_DELIVERED}) AS delivered_rows",
        "price + freight_value AS revenue",
        f"int({' OR '.join(orphan_conditions)}) AS orphan_rows",
    )


def _key_audit_metrics(tables: Mapping[str, DataFrame], num_steps: int) -> DataFrame:
    """For each natural key and step, flag duplicates and changes to the primary key or creation time."""
    key_records = union_all(
        tables[name].selectExpr(
            "step",
            f"'{name}' AS name",
            f"concat_ws('/', {', '.join(table.key)}) AS key",
            f"bigint({table.primary_key}) AS number",
            CREATED_AT,
        )
        for name, table in TABLES.items()
    )
    agg_exprs, stack_args = [], []
    for step in range(num_steps):
        primary_key, created_at = (
            f"max(IF(step = {step}, {name}, NULL))" for name in ("number", CREATED_AT)
        )
        row_count = f"count_if(step = {step})"
        agg_exprs += [
            f"{row_count} AS copies_{step}",
            f"IF({row_count} > 0, struct({primary_key}, {created_at}), NULL) AS id_{step}",
        ]
        is_rekeyed = " OR ".join(
            f"id_{step} != id_{prior_step}" for prior_step in range(step + 1)
        )
        stack_args.append(f"{step}, int(copies_{step} > 1), int({is_rekeyed})")
    key_stats = key_records.groupBy("key", "name").agg(*map(expr, agg_exprs))
    return key_stats.selectExpr(
        f"stack({num_steps}, {', '.join(stack_args)}) AS (step, duplicate_keys, rekeyed_rows)"
    )


def audit_states(spark: SparkSession, snapshots: Mapping[str, Warehouse]) -> DataFrame:
    """Return fact table totals and three violation counts for each named snapshot, passed oldest first.

    All three counts must be 0: duplicate natural keys, fact rows with an orphan foreign key,
    and rows whose surrogate key or creation time differs from an earlier snapshot.
    """
    steps = list(enumerate(snapshots.values()))
    for _, snapshot in steps:
        snapshot.create_tables()
    tables = {
        name: union_all(
            snapshot[name].selectExpr("*", f"{step} AS step")
            for step, snapshot in steps
        )
        for name in TABLES
    }
    sum_exprs = (
        F.sum(name).cast(sql_type).alias(name) for name, sql_type in MEASURES.items()
    )
    totals = (
        union_all([_fact_audit_metrics(tables), _key_audit_metrics(tables, len(steps))])
        .groupBy("step")
        .agg(*sum_exprs)
    )
    stages = create_report_df(spark, enumerate(snapshots), "step int, stage string")
    return stages.join(totals, "step", "left").fillna(0).select("stage", *MEASURES)
