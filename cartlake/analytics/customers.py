"""Customer reports: RFM segment migration, cohort retention and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    months_between,
    to_date,
    trunc,
)

from cartlake.analytics.subjects import people
from cartlake.entities import IS_DELIVERED, PERSON_ID, PURCHASED_AT
from cartlake.frames import union_all
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.operators.components import component_roots
from cartlake.operators.joins import lookup
from cartlake.parallel import run_each
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize
from cartlake.tables import Star
from cartlake.warehouse.history import REPORT_DATE, SALES_ENTITIES, History
from cartlake.warehouse.views import RFM_COLUMNS, rfm_scores


def segment_moves(spark: SparkSession, before: Star, after: Star) -> DataFrame:
    """Count the people in each RFM segment transition between two warehouse snapshots."""
    old_scores, new_scores = run_each(
        spark, lambda star: rfm_scores(star, REPORT_DATE), (before, after)
    )
    snapshots = [
        old_scores.selectExpr(PERSON_ID, "rfm_segment AS old", "-monetary AS change"),
        new_scores.selectExpr(PERSON_ID, "rfm_segment AS new", "monetary AS change"),
    ]
    # Unlike a join, grouping also matches the two rows with a null person id.
    transitions = (
        union_all(snapshots)
        .groupBy(PERSON_ID)
        .agg(
            expr("coalesce(max(old), 'none') AS from_segment"),
            expr("coalesce(max(new), 'none') AS to_segment"),
            expr("sum(change) AS change"),
        )
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("people"), F.sum("change").alias("monetary_change")
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report migration between recency, frequency and monetary (RFM) segments in the latest load.

    Returns one row per pair of segments before and after the load, with the number of people and
    the change in their spend. A person missing from a snapshot has the segment 'none' in it.
    """
    extracts = Extracts(spark, data_dir, SALES_ENTITIES)
    latest_date = max(extracts.dates(), default=REPORT_DATE)
    before, after = History(extracts).states_before(
        [latest_date, latest_date + timedelta(days=1)], RFM_COLUMNS
    )
    return cast_decimals_to_double(segment_moves(spark, before, after))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Only delivered orders are counted, by purchase month. Returns one row per cohort and month offset
    with at least one order; ``retention`` is the fraction of the cohort that ordered in that month.
    """
    extracts = Extracts(spark, data_dir)
    orders = (
        extracts.current("order", "customer_id", "order_status", PURCHASED_AT)
        .filter(IS_DELIVERED)
        .dropna()
    )
    # Both windows run over monthly aggregates, partitioned first by person and then by cohort.
    cohorts = (
        lookup(orders, people(extracts), "customer_id", "inner")
        .groupBy(PERSON_ID, trunc(to_date(PURCHASED_AT), "month").alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID)))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_people"), F.sum("count").alias("order_count"))
    )
    # Every member is active in the first month, so the maximum active count is the cohort size.
    with_size = cohorts.withColumn(
        "cohort_size", F.max("active_people").over(Window.partitionBy("cohort_month"))
    )
    return with_size.withColumn("retention", col("active_people") / col("cohort_size"))


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Build an edge from each person id to the ``anchor`` (minimum person id) of each of its customer ids.

    This connects the person ids that share a customer id without generating all pairs. ``ids`` counts
    the customer ids for which the person is the anchor, so each is counted once per group.
    """
    id_pairs = (
        customers.select("customer_id", PERSON_ID).dropna(subset=PERSON_ID).distinct()
    )
    anchors = (
        id_pairs.dropna().groupBy("customer_id").agg(F.min(PERSON_ID).alias("anchor"))
    )
    edges = lookup(id_pairs, anchors, "customer_id")
    return edges.groupBy(PERSON_ID, "anchor").agg(
        expr(f"count_if({PERSON_ID} = anchor) AS ids")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person ids linked directly or transitively by a shared customer id, such as merged accounts.

    Returns one row per person id across all batches. Each group is identified by its minimum
    person id and includes its counts of person ids and customer ids.
    """
    edges = materialize(
        _build_identity_edges(Extracts(spark, data_dir).text("customer")), "links"
    )
    roots = component_roots(edges, PERSON_ID, "anchor").withColumnRenamed(
        "node", PERSON_ID
    )
    members = (
        edges.groupBy(PERSON_ID)
        .agg(F.sum("ids").alias("ids"))
        .join(roots, PERSON_ID, "left")
        .withColumn("group_id", coalesce("root", PERSON_ID))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("ids").alias("customer_count")
    )
    return lookup(members, groups, "group_id").select(
        PERSON_ID, "group_id", "group_size", "customer_count"
    )
