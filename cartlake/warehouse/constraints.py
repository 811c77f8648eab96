"""Constraint validation for the star schema, since Parquet does not enforce constraints.

Both reports include a ``table_name``, ``column_name`` and ``rule`` only if it has violations. The
rules are 'too_long', 'null', 'duplicate' (rows after the first for each key) and 'orphan'.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from cartlake.entities import INGESTION_DATE
from cartlake.frames import union_all
from cartlake.layers.gold import write_gold_snapshots, read_gold
from cartlake.operators.joins import split_by_keys
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import scratch_folder
from cartlake.tables import FACT, MAX_LENGTHS, TABLES, Link, Table, Tables
from cartlake.warehouse.history import backfill_warehouse
from cartlake.warehouse.store import Warehouse


def _with_labels(counts_df: DataFrame, **labels: str) -> DataFrame:
    return counts_df.selectExpr(
        "*", *(f"'{value}' AS {name}" for name, value in labels.items())
    )


def _value_violations(
    table: Table, df: DataFrame, required_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count max-length and not-null violations for all columns in a single scan."""
    max_lengths = {
        name: MAX_LENGTHS[name] for name in df.columns if name in MAX_LENGTHS
    }
    rules = [
        (name, "too_long", f"length({name}) > {limit}")
        for name, limit in max_lengths.items()
    ]
    rules += [
        (name, "null", f"{name} IS NULL") for name in dict.fromkeys(required_columns)
    ]
    counts_sql = ", ".join(
        f"struct('{name}' AS column_name, '{rule}' AS rule, count_if({predicate}) AS violations)"
        for name, rule, predicate in rules
    )
    counts_df = (
        df.groupBy(*by)
        .agg(expr(f"array({counts_sql}) AS counts"))
        .selectExpr(*by, "inline(counts)")
    )
    return _with_labels(counts_df, table_name=table.name)


def _duplicate_key_violations(
    table: Table, df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    keyed_df = df.dropna(subset=list(key))
    if any(table.columns.get(name) == "string" for name in key):
        # String keys are long, so count their hashes first and compare full keys only for duplicate hashes.
        hashed_df = keyed_df.withColumn("_digest", xxhash64(*by, *key))
        keyed_df, _ = split_by_keys(
            hashed_df,
            hashed_df.groupBy("_digest").count().filter("count > 1"),
            ["_digest"],
        )
    if list(key) == [table.surrogate_key]:
        # Surrogate keys are dense, so count distinct values with one bitmap per range of 64 keys.
        key_sql = f"bigint({table.surrogate_key})"
        grouped = keyed_df.groupBy(*by, expr(f"shiftright({key_sql}, 6)"))
        distinct_count_sql = f"bit_count(bit_or(shiftleft(1L, int({key_sql} & 63))))"
    else:
        grouped = keyed_df.groupBy(*by, *key)
        distinct_count_sql = "1"
    duplicate_counts_df = grouped.agg(
        expr(f"count(*) - {distinct_count_sql} AS surplus")
    )
    violations_df = duplicate_counts_df.groupBy(*by).agg(
        F.sum("surplus").alias("violations")
    )
    return _with_labels(
        violations_df, table_name=table.name, column_name=key[-1], rule="duplicate"
    )


def _foreign_key_counts(
    fact_df: DataFrame, fk_targets: dict[str, str], sql_type: str, by: Sequence[str]
) -> DataFrame:
    """Count fact rows per foreign key column and value, so a hot key is joined to its dimension only once."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, '{dimension}' AS dimension, {sql_type}({name}) AS value)"
        for name, dimension in fk_targets.items()
    )
    fk_df = fact_df.selectExpr(*by, f"inline(array({structs_sql}))").dropna(
        subset="value"
    )
    return fk_df.groupBy(*fk_df.columns).count()


def orphan_counts(tables: Tables, foreign_keys: Sequence[Link]) -> DataFrame:
    """Count stored fact rows whose key is missing from its dimension, per ``column_name`` with orphans.

    Primary and foreign keys are matched in one aggregation, so hot keys are pre-aggregated before the shuffle.
    """
    dimensions = list(dict.fromkeys(fk.dimension for fk in foreign_keys))
    fk_targets = {fk.column: dimensions.index(fk.dimension) for fk in foreign_keys}
    stack_args = ", ".join(
        f"'{name}', {index}, bigint({name})" for name, index in fk_targets.items()
    )
    fk_df = tables[FACT.name].selectExpr(
        f"stack({len(fk_targets)}, {stack_args}) AS (column_name, dimension, value)"
    )
    pk_dfs = (
        tables[name].selectExpr(
            f"{index} AS dimension", f"bigint({TABLES[name].primary_key}) AS value"
        )
        for index, name in enumerate(dimensions)
    )
    grouped = union_all([fk_df.dropna(), *pk_dfs]).groupBy("value", "dimension")
    count_exprs = (
        expr(f"count_if(column_name = '{name}') AS {name}") for name in fk_targets
    )
    orphans_df = grouped.agg(
        expr("bool_or(column_name IS NULL) AS is_key"), *count_exprs
    ).filter("NOT is_key")
    totals_df = orphans_df.agg(*(F.sum(name).alias(name) for name in fk_targets))
    return totals_df.unpivot([], list(fk_targets), "column_name", "violations").filter(
        "violations > 0"
    )


def _gold_orphans(gold: Tables) -> DataFrame:
    # Unknown zip codes are allowed: the load stores a null location for them.
    fk_targets = {
        fk.gold_column: fk.dimension
        for fk in FACT.links
        if fk.dimension != "dim_location"
    }
    keys_df = union_all(
        gold[name].selectExpr(
            f"'{name}' AS dimension",
            f"string({TABLES[name].key[0]}) AS value",
            INGESTION_DATE,
        )
        for name in dict.fromkeys(fk_targets.values())
    )
    first_seen_df = keys_df.groupBy("value", "dimension").agg(
        F.min(INGESTION_DATE).alias("known_since")
    )
    return (
        _foreign_key_counts(gold[FACT.name], fk_targets, "string", by=[INGESTION_DATE])
        .join(first_seen_df, ["value", "dimension"], "left")
        .filter(f"known_since IS NULL OR known_since > {INGESTION_DATE}")
        .groupBy(INGESTION_DATE, "column_name")
        .agg(F.sum("count").alias("violations"))
    )


def _build_violation_report(
    violation_dfs: list[DataFrame], orphans_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    report_df = union_all(
        [*violation_dfs, _with_labels(orphans_df, table_name=FACT.name, rule="orphan")]
    )
    return report_df.filter("violations > 0").select(
        *by, "table_name", "column_name", "rule", "violations"
    )


def gold_violations(gold: Tables) -> DataFrame:
    """Validate all gold snapshots before loading, reporting violations per ``ingestion_date``."""
    dfs = [
        _value_violations(table, gold[name], table.key, by=[INGESTION_DATE])
        for name, table in TABLES.items()
    ]
    dfs.append(
        _duplicate_key_violations(FACT, gold[FACT.name], FACT.key, by=[INGESTION_DATE])
    )
    return _build_violation_report(dfs, _gold_orphans(gold), by=[INGESTION_DATE])


def stored_violations(tables: Tables) -> DataFrame:
    """Validate a stored warehouse, including its surrogate keys and all eight foreign keys of the fact table."""
    dfs = []
    for name, table in TABLES.items():
        table_df, unique_keys = tables[name], dict.fromkeys(
            [table.key, (table.primary_key,)]
        )
        dfs.append(
            _value_violations(
                table, table_df, [table.primary_key, *table.key, *table.required], by=[]
            )
        )
        dfs += [
            _duplicate_key_violations(table, table_df, key, by=[])
            for key in unique_keys
        ]
    return _build_violation_report(dfs, orphan_counts(tables, FACT.links), by=[])


def audit_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the ``stored_violations`` of an existing warehouse without loading or modifying any data."""
    return stored_violations(Warehouse(spark, warehouse_dir))


def warehouse_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every gold snapshot against the length, not-null, uniqueness and foreign key constraints.

    Returns one row per ingestion date, table, column and violated rule, with the number of offending rows.
    A fact id or date key is an orphan if no dimension snapshot on or before that date contains it.
    """
    gold_dir = write_gold_snapshots(Extracts(spark, data_dir))
    return gold_violations({name: read_gold(spark, gold_dir, name) for name in TABLES})


def warehouse_integrity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the archive and validate the warehouse against the constraints a database would enforce.

    Returns one row per table, column and violated rule, with the number of offending rows. The
    warehouse is built in ``store_dir``, which must not already contain one.
    """
    warehouse = backfill_warehouse(
        Extracts(spark, data_dir), store_dir or scratch_folder(spark, "warehouse")
    )
    return stored_violations(warehouse)
