"""Compute, in a single pass, the warehouse state that loading all batches sequentially would produce.

Each dimension row takes its latest version. An item is accepted on a date if its customer, product
and seller have all appeared by then. It takes its immutable columns from its first accepted version
and its updatable columns from its last. A backfill, or a report on an archive that was never
loaded, therefore needs the same few shuffles regardless of the number of batches.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)

from cartlake.entities import INGESTION_DATE, PERSON_ID, ZIP
from cartlake.layers import star
from cartlake.layers.star import ORDER_BATCH_KEY
from cartlake.operators.joins import lookup, split_by_keys
from cartlake.operators.merge import FIRST_LOADED, LAST_LOADED
from cartlake.operators.survivors import (
    required_sort_columns,
    struct_field_exprs,
    latest_first_order,
    first_rows_by_key,
)
from cartlake.parallel import run_each
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize
from cartlake.tables import (
    COMPRESSION,
    DIM_CUSTOMER,
    DIMENSIONS,
    FACT,
    TABLES,
    Star,
    Table,
)
from cartlake.warehouse.load import get_rejected_rows
from cartlake.warehouse.store import Warehouse

# Default reference date for recency in archive reports.
REPORT_DATE = date(2025, 4, 1)

# Entities that determine which items the fact table contains. The others only add columns.
SALES_ENTITIES = ("order", "order_item", "customer", "seller", "product")

# Tie-breakers for deduplicating item rows and order rows within a batch.
ITEM_SORT_COLUMNS = (
    "seller_id",
    "product_id",
    f"seller_{ZIP}",
    "price",
    "freight_value",
)
HEADER_SORT_COLUMNS = ("customer_id", *star.DATE_KEYS, "order_status")

CUSTOMER_ZIP = f"customer_{ZIP}"
IS_LOADABLE_ITEM = (
    "order_item_id IS NOT NULL AND product_key IS NOT NULL AND seller_key IS NOT NULL"
)


def with_key_if_known(
    df: DataFrame, first_seen_df: DataFrame, entity: str
) -> DataFrame:
    """Add ``<entity>_key``: the entity's id if it had appeared by the row's ingestion date, otherwise null."""
    key_expr = f"IF(known_since <= {INGESTION_DATE}, {entity}_id, NULL) AS {entity}_key"
    return lookup(df, first_seen_df, f"{entity}_id").selectExpr(
        "* EXCEPT (known_since)", key_expr
    )


def winning_headers(
    headers_df: DataFrame, wanted: Collection[str] = HEADER_SORT_COLUMNS
) -> DataFrame:
    """Deduplicate headers per order and batch, keeping the first in sort order with a known customer.

    A load keeps the first of all joined item and order rows in sort order. That row always uses this
    header, so duplicate orders can be removed before they fan out the join to items.
    """
    sort_columns = required_sort_columns(HEADER_SORT_COLUMNS, {"customer_id", *wanted})
    key_columns = {"customer_key", "customer_location_key"}.intersection(wanted)
    extra_columns = [
        name for name in headers_df.columns if name in (CUSTOMER_ZIP, *key_columns)
    ]
    return first_rows_by_key(
        headers_df.dropna(subset="customer_key"),
        ORDER_BATCH_KEY,
        sort_columns,
        extra_columns,
    )


def _join_on_order_and_batch(
    df: DataFrame, orders_df: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to a table that has one row per order and batch.

    The date is excluded from the equi-join keys so that all versions of an order stay in one partition,
    where its headers, payments, reviews and items are aggregated and joined without another shuffle.
    """
    renamed_df = orders_df.withColumnsRenamed(
        {"order_id": "_order_id", INGESTION_DATE: "_order_batch"}
    )
    join_condition = expr(
        f"order_id = _order_id AND datediff({INGESTION_DATE}, _order_batch) = 0"
    )
    return df.join(renamed_df, join_condition, how).drop("_order_id", "_order_batch")


class History:
    """The final star schema of an archive.

    It has the same columns as the stored tables, so reports run on either. It uses natural keys as
    dimension keys, which avoids the joins needed to assign surrogate keys.
    """

    def __init__(self, extracts: Extracts):
        self.extracts = extracts

    @classmethod
    def of_archive(cls, spark: SparkSession, data_dir: str) -> "History":
        return cls(Extracts(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        if table is FACT:
            return self.fact(*FACT.key, *FACT.attributes)
        return self.dimension(table).withColumn(table.primary_key, col(table.key[0]))

    def fact(self, *columns: str) -> DataFrame:
        """Return the given columns of the final fact table, reading only the entities they depend on."""
        gold_columns = [FACT.gold_name(name) for name in columns]
        return self.final_items(gold_columns).selectExpr(*gold_columns).toDF(*columns)

    def dimension(self, table: Table) -> DataFrame:
        """Return the latest gold row for each key, with the key's first and last ingestion dates."""
        if table is DIM_CUSTOMER:
            return self._customers()
        gold_df = star.GOLD_TABLES[table.name](self.extracts.typed).withColumnRenamed(
            INGESTION_DATE, LAST_LOADED
        )
        # Keys are unique within a batch. One aggregate per attribute lets the optimizer prune unused columns.
        return gold_df.groupBy(*table.key).agg(
            *(
                expr(f"max_by({name}, {LAST_LOADED}) AS {name}")
                for name in table.attributes
            ),
            F.min(LAST_LOADED).alias(FIRST_LOADED),
            F.max(LAST_LOADED).alias(LAST_LOADED),
        )

    def _customers(self) -> DataFrame:
        """Build the largest dimension. Gold keeps the minimum row per batch, so one aggregate picks batch and row."""
        customers_df = (
            star.customer_rows(self.extracts.typed)
            .groupBy("customer_id")
            .agg(
                F.min(latest_first_order(INGESTION_DATE, [PERSON_ID, ZIP])).alias(
                    "last"
                ),
                F.min(INGESTION_DATE).alias(FIRST_LOADED),
            )
        )
        latest_exprs = struct_field_exprs("last", [PERSON_ID, ZIP])
        return customers_df.selectExpr(
            "customer_id",
            *latest_exprs,
            FIRST_LOADED,
            f"last.{INGESTION_DATE} AS {LAST_LOADED}",
        )

    def first_seen(self, entity: str, column: str) -> DataFrame:
        """Return the earliest ingestion date of each value in an id column, as ``known_since``."""
        grouped = self.extracts.typed(entity).dropna(subset=column).groupBy(column)
        return grouped.agg(F.min(INGESTION_DATE).alias("known_since"))

    def keyed_headers(self, wanted: Collection[str] = ()) -> DataFrame:
        """Return all order rows, with ``customer_key`` set if the customer was known by the ingestion date."""
        return self._keyed(star.order_headers(self.extracts.typed), "customer", wanted)

    def keyed_items(self, wanted: Collection[str] = ()) -> DataFrame:
        """Return all valid item rows, with ``product_key`` and ``seller_key`` set if known by the ingestion date."""
        items_df = star.filter_valid_items(self.extracts.typed("order_item"))
        return self._keyed(self._keyed(items_df, "product", ()), "seller", wanted)

    def refused_deliveries(self) -> DataFrame:
        """Return the joined order and item rows that their date's load rejects, flagged with the reasons."""
        return get_rejected_rows(
            lookup(self.keyed_items(), self.keyed_headers(), ORDER_BATCH_KEY, "inner")
        )

    def final_items(
        self, columns: Sequence[str], updatable: Sequence[str] = FACT.updatable
    ) -> DataFrame:
        """Return the final row for each loaded item, assuming loads overwrite the ``updatable`` columns.

        The result has the item key, the requested gold ``columns``, ``first_loaded`` and ``last_loaded``.
        """
        return self._settled(
            self._accepted_deliveries(set(columns)), FACT.key, columns, updatable
        )

    def states_before(self, days: Sequence[date], columns: Sequence[str]) -> list[Star]:
        """Return a star schema snapshot before each of the distinct ``days``, with only these fact ``columns``.

        Whether a row is accepted never depends on a later batch, so one pass computes all snapshots.
        """
        gold_columns = [FACT.gold_name(name) for name in columns]
        versions_df = self._accepted_deliveries(set(gold_columns)).withColumn(
            "_until", explode(lit(list(days)))
        )
        items_df = self._settled(
            versions_df.filter(f"{INGESTION_DATE} < _until"),
            [*FACT.key, "_until"],
            gold_columns,
            FACT.updatable,
        )
        fact_df = materialize(
            items_df.select("_until", *gold_columns).toDF("_until", *columns),
            "facts",
            compression=COMPRESSION,
        )
        return [
            _PrecomputedHistory(
                self.extracts.before(day), fact_df.filter(col("_until") == day)
            )
            for day in days
        ]

    @staticmethod
    def _settled(
        versions_df: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        updatable: Sequence[str],
    ) -> DataFrame:
        """Merge versions per ``key``, taking ``updatable`` columns from the last and the others from the first."""
        gold_updatable = set(map(FACT.gold_name, updatable))
        mutable_columns = [
            name for name in columns if FACT.gold_name(name) in gold_updatable
        ]
        immutable_columns = [
            name for name in columns if name not in (*FACT.key, *mutable_columns)
        ]
        tie_breakers = [
            name for name in ITEM_SORT_COLUMNS if name in versions_df.columns
        ]

        def select_version(date_order_sql: str, output_columns: list[str]) -> Column:
            sort_columns = required_sort_columns(
                tie_breakers, set(map(FACT.gold_name, output_columns))
            )
            fields_sql = ", ".join(
                dict.fromkeys([*sort_columns, INGESTION_DATE, *output_columns])
            )
            return expr(f"min(struct({date_order_sql} AS _day, {fields_sql}))")

        items_df = versions_df.groupBy(*key).agg(
            select_version(f"unix_date({INGESTION_DATE})", immutable_columns).alias(
                "first"
            ),
            select_version(f"-unix_date({INGESTION_DATE})", mutable_columns).alias(
                "last"
            ),
        )
        return items_df.selectExpr(
            *key,
            *struct_field_exprs("first", immutable_columns),
            *struct_field_exprs("last", mutable_columns),
            f"first.{INGESTION_DATE} AS {FIRST_LOADED}",
            f"last.{INGESTION_DATE} AS {LAST_LOADED}",
        )

    def _accepted_deliveries(self, wanted: set[str]) -> DataFrame:
        """Return the gold fact rows of all dates that their load accepts and that can survive deduplication."""

        def partition_by_order(entity: str) -> DataFrame:
            return (
                self.extracts.typed(entity)
                .dropna(subset="order_id")
                .repartition("order_id")
            )

        headers_df = (
            self.keyed_headers(wanted)
            .dropna(subset="customer_key")
            .repartition("order_id")
        )
        orders_df = winning_headers(headers_df, wanted)
        if wanted.intersection(star.PAYMENT_COLUMNS):
            orders_df = _join_on_order_and_batch(
                orders_df, star.order_payments(partition_by_order), "left"
            )
        if "review_score" in wanted:
            orders_df = _join_on_order_and_batch(
                orders_df, star.order_reviews(partition_by_order), "left"
            )
        return _join_on_order_and_batch(
            self.keyed_items(wanted).filter(IS_LOADABLE_ITEM), orders_df, "inner"
        )

    def _keyed(self, df: DataFrame, entity: str, wanted: Collection[str]) -> DataFrame:
        """Add the entity's key and, if listed in ``wanted``, its zip code from the row's batch, in one join."""
        if (zip_column := f"{entity}_{ZIP}") not in wanted:
            return with_key_if_known(
                df, self.first_seen(entity, f"{entity}_id"), entity
            )
        gold_df = self._with_known_zip(
            star.GOLD_TABLES[f"dim_{entity}"](self.extracts.typed)
        )
        zip_by_date = map_from_entries(collect_list(struct(INGESTION_DATE, ZIP))).alias(
            "zips"
        )
        lookup_df = gold_df.groupBy(f"{entity}_id").agg(
            F.min(INGESTION_DATE).alias("known_since"), zip_by_date
        )
        return with_key_if_known(df, lookup_df, entity).selectExpr(
            "* EXCEPT (zips)", f"zips[{INGESTION_DATE}] AS {zip_column}"
        )

    def _with_known_zip(self, dim_df: DataFrame) -> DataFrame:
        """Set zip codes to null if they had no location as of the row's ingestion date."""
        joined_df = lookup(dim_df, self.first_seen("geolocation", ZIP), ZIP)
        return joined_df.selectExpr(
            f"* EXCEPT ({ZIP}, known_since)",
            f"IF(known_since <= {INGESTION_DATE}, {ZIP}, NULL) {ZIP}",
        )


class _PrecomputedHistory(History):
    """A history backed by a precomputed subset of the fact columns."""

    def __init__(self, extracts: Extracts, items_df: DataFrame):
        super().__init__(extracts)
        self.items = items_df

    def fact(self, *columns: str) -> DataFrame:
        return self.items.select(*columns)


class _KeyedHistory(History):
    """A history that looks up keys in a warehouse's dimensions, so it can return the stored fact columns.

    The join that checks whether an id was known also fetches its surrogate key, avoiding a second shuffle.
    """

    def __init__(
        self, extracts: Extracts, warehouse: Warehouse, orders_df: DataFrame | None
    ):
        super().__init__(extracts)
        self.warehouse = warehouse
        self.orders = orders_df

    def _keyed(self, df: DataFrame, entity: str, wanted: Collection[str]) -> DataFrame:
        if self.orders is not None:
            df, _ = split_by_keys(df, self.orders, ["order_id"])
        id_column = f"{entity}_id"
        dim_df = self.warehouse[f"dim_{entity}"]
        lookup_df = dim_df.withColumnsRenamed(
            {id_column: "_id", f"{entity}_key": "_number", FIRST_LOADED: "_first"}
        )
        key_exprs = [f"IF(_first <= {INGESTION_DATE}, _number, NULL) AS {entity}_key"]
        if (location_column := f"{entity}_location_key") in wanted:
            is_all_customers = entity == "customer" and self.orders is None
            lookup_df = (
                self._placed_customers(lookup_df)
                if is_all_customers
                else self._placed(lookup_df, entity)
            )
            key_exprs.append(f"_places[{INGESTION_DATE}] AS {location_column}")
        return lookup(
            df, lookup_df.withColumnRenamed("_id", id_column), id_column
        ).selectExpr(*df.columns, *key_exprs)

    def _placed(
        self, dim_df: DataFrame, entity: str, source: star.TypedSource | None = None
    ) -> DataFrame:
        """Return stored dimension keys with ``_places``, a map from ingestion date to location key."""
        gold_df = star.GOLD_TABLES[f"dim_{entity}"](source or self.extracts.typed)
        resolved_df = self.warehouse.resolve_keys(
            gold_df.selectExpr(
                f"{entity}_id _id", INGESTION_DATE, f"{ZIP} {entity}_{ZIP}"
            )
        )
        location_map = map_from_entries(
            collect_list(struct(INGESTION_DATE, f"{entity}_location_key"))
        ).alias("_places")
        return dim_df.select("_id", "_number", "_first").join(
            resolved_df.groupBy("_id").agg(location_map), "_id", "left"
        )

    def _placed_customers(self, customers_df: DataFrame) -> DataFrame:
        """Like ``_placed``, but reuse the stored zip code of single-batch customers and recompute only the rest."""
        is_single_batch = expr(f"_first <=> {LAST_LOADED}")
        single_batch_df = customers_df.filter(is_single_batch)
        multi_batch_df = customers_df.filter(~is_single_batch)
        resolved_df = self.warehouse.resolve_keys(
            single_batch_df.withColumnRenamed(ZIP, CUSTOMER_ZIP), as_of="_first"
        )
        locations_df = resolved_df.selectExpr(
            "_id", "_number", "_first", "map(_first, customer_location_key) AS _places"
        )
        ids_df = multi_batch_df.selectExpr("_id AS customer_id")
        source_df, _ = split_by_keys(
            self.extracts.typed("customer"), ids_df, ["customer_id"]
        )
        return locations_df.unionByName(
            self._placed(multi_batch_df, "customer", lambda _: source_df)
        )


def keyed_final_items(
    extracts: Extracts, warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """An archive's final fact rows with the keys of a ``warehouse`` that already holds its dimensions.

    Given ``since``, only the items with an accepted delivery on or after that date are worked out.
    """
    orders_df = (
        extracts.text("order_item").filter(col(INGESTION_DATE) >= since)
        if since
        else None
    )
    items_df = _KeyedHistory(extracts, warehouse, orders_df).final_items(
        list(FACT.attributes)
    )
    return items_df.filter(col(LAST_LOADED) >= since) if since else items_df


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the warehouse at ``path`` if there is one, otherwise compute the star schema from it as an archive."""
    warehouse = Warehouse(spark, path)
    return warehouse if warehouse.version else History.of_archive(spark, path)


def backfill_warehouse(extracts: Extracts, warehouse_dir: str) -> Warehouse:
    """Backfill a new warehouse from a full archive in one commit. Daily loads can continue from there."""
    history = History(extracts)
    warehouse = Warehouse(extracts.spark, warehouse_dir)
    if warehouse.version:
        raise ValueError(f"{warehouse_dir} already holds a warehouse")
    warehouse.create_tables()
    run_each(
        extracts.spark,
        lambda table: warehouse.insert(table, history.dimension(table)),
        DIMENSIONS,
    )
    warehouse.insert(FACT, keyed_final_items(extracts, warehouse))
    warehouse.commit()
    return warehouse
