"""Null rate drift detection, an early warning of upstream data problems.

The quality checks only catch bad data after it reaches the warehouse, which never deletes rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sqrt, try_divide

from cartlake.entities import INGESTION_DATE, ENTITIES, Entity
from cartlake.frames import union_all
from cartlake.sources.extracts import Extracts


def _count_nulls(entity: Entity, df: DataFrame) -> DataFrame:
    """Count rows and nulls per batch and typed column in a single scan."""
    count_exprs = (
        f"struct('{name}' AS column_name, count(*) AS row_count, count_if({typed_name} IS NULL) AS null_count)"
        for name, typed_name in zip(entity.columns, entity.typed_names)
    )
    counts_df = df.groupBy(INGESTION_DATE).agg(
        expr(f"array({', '.join(count_exprs)}) AS counts")
    )
    return counts_df.selectExpr(
        f"'{entity.name}' AS entity", INGESTION_DATE, "inline(counts)"
    )


def silver_null_drift(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Detect columns whose null rate in a batch is significantly higher than in prior batches.

    Returns one row per entity, ingestion date and column, with the post-cast null rate of that batch and
    of all prior batches combined. ``z_score`` is their difference in standard errors, or null if there
    is no prior batch or no variance. ``is_drift`` is true when it exceeds ``threshold``.
    """
    extracts = Extracts(spark, data_dir)
    counts_df = union_all(
        _count_nulls(entity, extracts.typed(name)) for name, entity in ENTITIES.items()
    )
    cumulative_window = Window.partitionBy("entity", "column_name").orderBy(
        INGESTION_DATE
    )
    baseline_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    pooled_rate = F.sum("null_count").over(cumulative_window) / F.sum("row_count").over(
        cumulative_window
    )
    baseline_row_count = F.sum("row_count").over(baseline_window)
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / col("row_count") + 1 / baseline_row_count)
    )
    return (
        counts_df.withColumn("null_share", col("null_count") / col("row_count"))
        .withColumn(
            "earlier_share",
            F.sum("null_count").over(baseline_window) / baseline_row_count,
        )
        .withColumn(
            "z_score",
            try_divide(col("null_share") - col("earlier_share"), standard_error),
        )
        .withColumn("is_drift", coalesce(col("z_score") > threshold, lit(False)))
    )
