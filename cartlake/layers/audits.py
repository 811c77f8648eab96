"""Data quality audits for cast failures, key conflicts and late-arriving records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    explode,
    expr,
    lag,
    split,
    when,
)

from cartlake.entities import INGESTION_DATE, ENTITIES, Entity
from cartlake.frames import union_all
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.functions.typed import TEXT
from cartlake.layers.star import ORDER_BATCH_KEY
from cartlake.operators.joins import lookup
from cartlake.operators.survivors import row_order
from cartlake.parallel import run_each
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, scratch_folder
from cartlake.sources.slices import DatedTable


class ForeignKey(NamedTuple):
    """A ``column`` of a ``child`` entity that references a ``parent`` entity."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = {
    "item_order": ForeignKey("order_item", "order_id", "order"),
    "payment_order": ForeignKey("order_payment", "order_id", "order"),
    "review_order": ForeignKey("order_review", "order_id", "order"),
    "order_customer": ForeignKey("order", "customer_id", "customer"),
    "item_product": ForeignKey("order_item", "product_id", "product"),
    "item_seller": ForeignKey("order_item", "seller_id", "seller"),
    "customer_zip": ForeignKey("customer", "customer_zip_code_prefix", "geolocation"),
    "seller_zip": ForeignKey("seller", "seller_zip_code_prefix", "geolocation"),
}
# The column that foreign keys reference in each parent entity.
PARENT_KEY_COLUMNS = {
    "order": "order_id",
    "customer": "customer_id",
    "product": "product_id",
    "seller": "seller_id",
    "geolocation": "geolocation_zip_code_prefix",
}
PARENT_ARRIVAL_STATUSES = ("null_reference", "same_batch", "earlier", "later", "never")


def find_cast_failures(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return rows where a non-null value casts to null, listing the affected columns in ``failed_columns``."""
    failure_exprs = [
        expr(
            f"IF({name} IS NOT NULL AND {column_type.read(name)} IS NULL, '{name}', NULL)"
        )
        for name, column_type in entity.columns.items()
        if column_type is not TEXT
    ]
    failed_columns = concat_ws(",", *failure_exprs)
    return raw_df.filter(failed_columns != "").withColumn(
        "failed_columns", split(failed_columns, ",")
    )


def quarantine_cast_failures(extracts: Extracts, quarantine_dir: str) -> DataFrame:
    """Copy rows with cast failures to a quarantine table per entity, and count each invalid value."""

    def quarantine_entity(entity: Entity) -> DataFrame:
        table = DatedTable(extracts.spark, f"{quarantine_dir}/{entity.name}")
        quarantined_df = table.replace_slices(
            find_cast_failures(entity, extracts.text(entity.name))
        )
        cases = " ".join(f"WHEN '{name}' THEN {name}" for name in entity.columns)
        return quarantined_df.withColumn(
            "column_name", explode("failed_columns")
        ).selectExpr(
            f"'{entity.name}' AS entity",
            INGESTION_DATE,
            "column_name",
            f"CASE column_name {cases} END AS raw_value",
        )

    typed_entities = [
        entity for entity in ENTITIES.values() if set(entity.columns.values()) != {TEXT}
    ]
    failures_df = union_all(run_each(extracts.spark, quarantine_entity, typed_entities))
    return failures_df.groupBy(*failures_df.columns).agg(
        count("*").alias("occurrences")
    )


def silver_cast_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the raw values that fail to cast, so they can be fixed upstream.

    Returns one row per entity, ingestion date, column and raw value. Values that only need trimming,
    rounding or truncation to an integer are not failures. Affected rows are quarantined in ``store_dir``.
    """
    quarantine_dir = store_dir or scratch_folder(spark, "unreadable")
    return quarantine_cast_failures(Extracts(spark, data_dir), quarantine_dir)


def _classify_key_changes(entity: Entity, df: DataFrame) -> DataFrame:
    """Return the row count, conflict flag and change status for each key and batch."""
    attributes_struct = row_order(entity.attributes)
    keys_df = df.groupBy(*entity.key, INGESTION_DATE).agg(
        count("*").alias("copies"),
        F.min(attributes_struct).alias("smallest"),
        (F.min(attributes_struct) != F.max(attributes_struct)).alias("disagree"),
    )
    # The aggregation leaves one row per key and batch, regardless of duplicates.
    previous_attributes = lag("smallest").over(
        Window.partitionBy(*entity.key).orderBy(INGESTION_DATE)
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in entity.key)
    state = f"""CASE WHEN {has_null_key} THEN 'null'
                     WHEN earlier IS NULL THEN 'new'
                     WHEN earlier = smallest THEN 'unchanged'
                     ELSE 'changed' END AS state"""
    with_previous_df = keys_df.withColumn("earlier", previous_attributes)
    return with_previous_df.selectExpr(
        f"'{entity.name}' AS entity", INGESTION_DATE, "copies", "disagree", state
    )


def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate, conflicting, new and changed natural keys in each batch.

    Returns one row per keyed entity and ingestion date. A duplicate key is conflicting when its rows
    have different typed values. Each key's minimum row is compared with its minimum row in the most
    recent earlier batch containing that key, which shows what a load will insert and update.
    """
    extracts = Extracts(spark, data_dir)
    keyed_entities = (entity for entity in ENTITIES.values() if entity.key)
    key_states_df = union_all(
        _classify_key_changes(entity, extracts.typed(entity.name))
        for entity in keyed_entities
    )
    return key_states_df.groupBy("entity", INGESTION_DATE).agg(
        expr("sum(copies) AS row_count"),
        expr("sum(IF(state = 'null', copies, 0)) AS null_key_rows"),
        expr("count_if(state != 'null') AS key_count"),
        expr("count_if(state != 'null' AND copies > 1) AS repeated_keys"),
        expr("count_if(state != 'null' AND disagree) AS conflicting_keys"),
        expr("count_if(state = 'new') AS new_keys"),
        expr("count_if(state = 'changed') AS changed_keys"),
        expr("count_if(state = 'unchanged') AS unchanged_keys"),
    )


def _count_key_references(extracts: Extracts) -> DataFrame:
    """Count rows per parent ``id``, batch and foreign key (``link``). Parent rows have a null ``link``.

    Using a union and aggregation instead of a join reduces each skewed key to a few rows.
    """
    child_dfs = [
        extracts.text(child).selectExpr(
            f"'{parent}' AS parent",
            f"{column} AS id",
            INGESTION_DATE,
            f"'{fk}' AS link",
        )
        for fk, (child, column, parent) in FOREIGN_KEYS.items()
    ]
    parent_dfs = [
        extracts.text(parent).selectExpr(
            f"'{parent}' AS parent", f"{column} AS id", INGESTION_DATE
        )
        for parent, column in PARENT_KEY_COLUMNS.items()
    ]
    references_df = union_all(child_dfs + parent_dfs)
    return references_df.groupBy("id", "parent", INGESTION_DATE, "link").agg(
        count("*").alias("rows")
    )


def raw_reference_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child rows by whether their parent arrives in the same batch, earlier, later or never.

    Returns one row per foreign key, such as 'item_seller', and child ingestion date. Each child row counts
    under the first matching status. ``max_wait_days`` is the maximum lag of a late-arriving parent.
    """
    is_parent = col("link").isNull()
    first_seen = F.min(when(is_parent, col(INGESTION_DATE))).over(
        Window.partitionBy("id", "parent")
    )
    arrival_status = (
        when(col("id").isNull(), "null_reference")
        .when(
            F.max(is_parent).over(Window.partitionBy("id", "parent", INGESTION_DATE)),
            "same_batch",
        )
        .when(col("wait") < 0, "earlier")
        .when(col("wait") > 0, "later")
        .otherwise("never")
    )
    return (
        _count_key_references(Extracts(spark, data_dir))
        .withColumn("wait", datediff(first_seen, INGESTION_DATE))
        .withColumn("arrival", arrival_status)
        .filter(~is_parent)
        .groupBy("link", INGESTION_DATE)
        .agg(
            F.sum("rows").alias("child_rows"),
            *(
                expr(f"sum(IF(arrival = '{status}', rows, 0)) AS {status}")
                for status in PARENT_ARRIVAL_STATUSES
            ),
            expr("max(IF(arrival = 'later', wait, NULL)) AS max_wait_days"),
        )
    )


def classify_item_outcomes(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add each typed item row's gold ``outcome`` and the number of ``fact_rows`` it produces."""
    header_counts_df = orders_df.groupBy(*ORDER_BATCH_KEY).agg(
        count("customer_id").alias("usable_headers")
    )
    outcome = """CASE WHEN order_id IS NULL THEN 'null_order_id'
                      WHEN usable_headers IS NULL THEN 'no_order'
                      WHEN usable_headers = 0 THEN 'null_customer'
                      WHEN product_id IS NULL THEN 'null_product'
                      WHEN seller_id IS NULL THEN 'null_seller'
                      WHEN (price >= 0) IS NOT TRUE THEN 'bad_price'
                      WHEN (freight_value >= 0) IS NOT TRUE THEN 'bad_freight'
                      ELSE 'kept' END"""
    return (
        lookup(items_df, header_counts_df, ORDER_BATCH_KEY)
        .withColumn("outcome", expr(outcome))
        .withColumn("fact_rows", expr("IF(outcome = 'kept', usable_headers, 0)"))
        .drop("usable_headers")
    )


def reconcile_items(extracts: Extracts, quarantine_dir: str) -> DataFrame:
    """Quarantine the item rows rejected from gold, and aggregate all item rows by outcome."""
    outcomes_df = classify_item_outcomes(
        extracts.typed("order"), extracts.typed("order_item")
    )
    outcomes_df = materialize(outcomes_df, "outcomes")
    rejected_df = outcomes_df.filter("outcome != 'kept'").drop("fact_rows")
    DatedTable(extracts.spark, quarantine_dir).replace_slices(rejected_df)
    return outcomes_df.groupBy(INGESTION_DATE, "outcome").agg(
        count("*").alias("item_rows"),
        expr("coalesce(sum(price), 0) AS price_total"),
        F.sum("fact_rows").alias("fact_rows"),
    )


def gold_item_accounting(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile source item rows with the gold fact table, classifying each as kept or rejected.

    Returns one row per ingestion date and outcome, with the item count, total price and resulting fact
    row count. Rejected rows are quarantined in ``store_dir`` with their rejection reason.
    """
    quarantine_dir = store_dir or scratch_folder(spark, "dropped-items")
    return cast_decimals_to_double(
        reconcile_items(Extracts(spark, data_dir), quarantine_dir)
    )
