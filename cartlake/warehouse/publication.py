"""Publish the five views atomically.

The views are materialized, so readers do not recompute the joins and later loads are not visible
until the next refresh. They are registered as temporary views in the publishing session. If a database
is given, they are also created in the Spark catalog, where any session can query them by name.
"""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.frames import create_report_df, union_all
from cartlake.operators.merge import encode_as_ids
from cartlake.parallel import run_each
from cartlake.sources import files
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, scratch_folder, temporary_scratch
from cartlake.tables import COMPRESSION, Star
from cartlake.warehouse import views
from cartlake.warehouse.history import REPORT_DATE, backfill_warehouse
from cartlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Maps each view to its revenue column.
VIEWS = {
    "vw_monthly_revenue": "gross_revenue",
    "vw_sales_by_region": "total_revenue",
    "vw_seller_performance": "total_revenue",
    "vw_product_performance": "total_revenue",
    "vw_customer_rfm": "monetary",
}
# Stored rows are unordered, so report views are sorted on read.
_ORDER_BY_CLAUSES = {
    "vw_monthly_revenue": "ORDER BY year, month",
    "vw_sales_by_region": "ORDER BY total_revenue DESC",
    "vw_product_performance": "ORDER BY total_revenue DESC",
}

# Fact columns required by the views that count orders.
_SALES_COLUMNS = (
    *views.RFM_COLUMNS,
    "seller_key",
    "customer_location_key",
    "seller_location_key",
    "review_score",
    "order_status",
)


class _EncodedOrderIdStar:
    """A star schema whose fact table has order ids encoded as integers.

    Four views count orders but none outputs their ids, so the long ids are shuffled once for all four.
    """

    def __init__(self, star: Star):
        self.star = star
        encoded_df = encode_as_ids(star.fact(*_SALES_COLUMNS), "order_id")
        self.sales = materialize(encoded_df, "sales", compression=COMPRESSION)

    def __getitem__(self, name: str) -> DataFrame:
        return self.star[name]

    def fact(self, *columns: str) -> DataFrame:
        return (
            self.sales.select(*columns)
            if "order_id" in columns
            else self.star.fact(*columns)
        )


def refresh_warehouse_views(
    spark: SparkSession,
    warehouse_dir: str,
    as_of: date | None = None,
    database: str | None = None,
) -> None:
    """Refresh the five views of a stored warehouse and register them in this session.

    All views are computed from the same warehouse snapshot. If any fails, nothing is committed and readers
    still see all five previous views. Stored recency is relative to ``as_of``, which defaults to today.
    The views are also published to the catalog in ``database``, or in the last database specified.
    """
    warehouse, as_of = Warehouse(spark, warehouse_dir), as_of or date.today()
    view_builders = {
        "vw_monthly_revenue": views.revenue_by_month,
        "vw_sales_by_region": views.revenue_by_region,
        "vw_seller_performance": views.revenue_by_seller,
        "vw_product_performance": views.revenue_by_category,
        "vw_customer_rfm": lambda star: views.rfm_scores(star, as_of),
    }
    with temporary_scratch(spark):
        encoded_star = _EncodedOrderIdStar(warehouse)
        run_each(
            spark,
            lambda name: warehouse.replace(name, view_builders[name](encoded_star)),
            VIEWS,
        )
    warehouse.notes["views.as_of"] = as_of.isoformat()
    commit_views(warehouse, database)
    log.info("published the views as of %s", as_of)


def commit_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Commit the updated views and register them in this session and, if a database is set, in the catalog."""
    if database := database or warehouse.notes.get("views.database"):
        _commit_with_catalog(warehouse, database)
    else:
        warehouse.commit()
    register_views(warehouse)


def published_as_of(warehouse: Warehouse) -> date | None:
    """Return the as-of date of the published views, or None if nothing has been published."""
    as_of = warehouse.notes.get("views.as_of")
    return date.fromisoformat(as_of) if as_of else None


def get_publication_date(
    spark: SparkSession, warehouse_dir: str, day: date = date.min
) -> date:
    """Return the publication date to use after loading ``day``. Rerunning an old date does not move it back."""
    warehouse = Warehouse(spark, warehouse_dir)
    return max([day, warehouse.newest_date, *warehouse.check_log.dates()])


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _view_sql(warehouse: Warehouse, name: str, **overrides: str) -> str:
    """Build the SQL that reads a published view's files. ``overrides`` maps columns to replacement expressions."""
    (folder,) = warehouse.folders(name)
    path = files.literal(
        files.qualify_path(warehouse.spark, f"{warehouse.folder}/{name}/{folder}")
    )
    select_list = ", ".join(
        f"{overrides.get(column, column)} AS {column}"
        for column in warehouse[name].columns
    )
    return f"SELECT {select_list} FROM parquet.{_quote_identifier(path)} {_ORDER_BY_CLAUSES.get(name, '')}"


def _create_catalog_views(warehouse: Warehouse, database: str) -> None:
    """Sync the catalog views with the warehouse's published files. Recency is computed at query time."""
    for name in VIEWS:
        if name in warehouse:
            query = _view_sql(
                warehouse,
                name,
                recency_days="datediff(current_date(), last_order_date)",
            )
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
            )
        else:
            warehouse.spark.sql(
                f"DROP VIEW IF EXISTS {_quote_identifier(database)}.{name}"
            )


def _commit_with_catalog(warehouse: Warehouse, database: str) -> None:
    """Update the catalog and commit. The catalog is not transactional, so restore the previous views on failure."""
    spark, warehouse.notes["views.database"] = warehouse.spark, database
    location = json.dumps(
        files.qualify_path(spark, f"{warehouse.folder}/_catalog"), ensure_ascii=False
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )
    try:
        _create_catalog_views(warehouse, database)
        warehouse.commit()
    except Exception:
        _create_catalog_views(Warehouse(spark, warehouse.folder), database)
        raise


def register_views(warehouse: Warehouse) -> None:
    """Register each published view's stored data as a temporary view of the same name in this session."""
    # Open all five views before replacing any of them.
    view_dfs = {name: warehouse[name] for name in VIEWS}
    for name, df in view_dfs.items():
        warehouse.spark.sql(
            f"SELECT * FROM {{rows}} {_ORDER_BY_CLAUSES.get(name, '')}", rows=df
        ).createOrReplaceTempView(name)


def view_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Query each view by name and return its row count, revenue and latest order date (derived from recency)."""
    recency_exprs = {"vw_customer_rfm": "min(recency_days)"}
    return union_all(
        spark.table(prefix + name).selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS row_count",
            f"double(coalesce(sum({revenue_column}), 0)) AS revenue",
            f"date_sub(current_date(), {recency_exprs.get(name, 'NULL')}) AS latest_order_date",
        )
        for name, revenue_column in VIEWS.items()
    )


def refresh_views(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load the archive, publish the five views and query each by name for its totals.

    Returns one row per view, with its row count and the sum of its revenue column. The warehouse is
    built in ``store_dir``, which must not already contain one.
    """
    warehouse = backfill_warehouse(
        Extracts(spark, data_dir), store_dir or scratch_folder(spark, "warehouse")
    )
    refresh_warehouse_views(spark, warehouse.folder, as_of)
    totals_df = view_totals(spark).drop("latest_order_date")
    # Collect eagerly, before another refresh in this session can replace the views.
    return create_report_df(spark, totals_df.collect(), totals_df.schema)
