"""Definitions of the six star schema tables, with their gold and warehouse schemas."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from cartlake.entities import INGESTION_DATE
from cartlake.operators.merge import FIRST_LOADED, LAST_LOADED

CREATED_AT = "created_at"

# Most of the data is random string ids, which Parquet's default codec cannot compress.
COMPRESSION = "zstd"


class Tables(Protocol):
    """Provides access to the six star schema tables by name."""

    def __getitem__(self, name: str) -> DataFrame: ...


class Star(Tables, Protocol):
    """The star schema that reports query: a stored warehouse, or one computed from an archive's batches."""

    def fact(self, *columns: str) -> DataFrame:
        """Return the given fact table columns. Implementations that compute the table can prune the others."""


class Link(NamedTuple):
    """A foreign key from the fact table to a dimension, and the gold column that it is resolved from."""

    column: str
    gold_column: str
    dimension: str

    @property
    def shown_as(self) -> str:
        """The column name that reports use for the referenced id or zip."""
        return self.gold_column.removesuffix("_code_prefix")


@dataclass(frozen=True)
class Table:
    """A star schema table. ``columns`` maps the gold columns to their types, ``key`` is the natural key.

    An upsert overwrites the ``updatable`` stored columns of an existing key (all of them by default).
    ``required`` columns, like keys, must not be null. The stored table has one partition per
    month of ``partitioned_by``, whose value a load never changes.
    """

    name: str
    surrogate_key: str | None
    key: tuple[str, ...]
    columns: Mapping[str, str]
    links: tuple[Link, ...] = ()
    updatable: tuple[str, ...] | None = None
    required: tuple[str, ...] = ()
    partitioned_by: str = f"year({FIRST_LOADED}) * 100 + month({FIRST_LOADED})"

    @property
    def gold_schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in {INGESTION_DATE: "date", **self.columns}.items()
        )

    @property
    def primary_key(self) -> str:
        return self.surrogate_key or self.key[0]

    @property
    def resolved_links(self) -> list[Link]:
        """The foreign keys that a load resolves from an id or zip to a surrogate key."""
        return [fk for fk in self.links if fk.column != fk.gold_column]

    def gold_name(self, column: str) -> str:
        """Return the name of the gold column that a stored column is derived from."""
        return next(
            (fk.gold_column for fk in self.links if fk.column == column), column
        )

    @property
    def attributes(self) -> dict[str, str]:
        """The stored columns that come from the batch, excluding the natural key."""
        gold_to_stored = {fk.gold_column: fk.column for fk in self.resolved_links}
        return {
            gold_to_stored.get(name, name): (
                "bigint" if name in gold_to_stored else sql_type
            )
            for name, sql_type in self.columns.items()
            if name not in self.key
        }

    @property
    def stored_columns(self) -> dict[str, str]:
        surrogate = {self.surrogate_key: "bigint"} if self.surrogate_key else {}
        lineage = {CREATED_AT: "timestamp", FIRST_LOADED: "date", LAST_LOADED: "date"}
        return (
            surrogate
            | {name: self.columns[name] for name in self.key}
            | self.attributes
            | lineage
        )

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.stored_columns.items()
        )


DIM_LOCATION = Table(
    "dim_location",
    surrogate_key="location_key",
    key=("zip_code_prefix",),
    columns={
        "zip_code_prefix": "string",
        "city": "string",
        "state": "string",
        "avg_lat": "double",
        "avg_lng": "double",
    },
)
DIM_TIME = Table(
    "dim_time",
    surrogate_key=None,
    key=("date_key",),
    columns={
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week_of_year": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    required=("full_date",),
)
DIM_PRODUCT = Table(
    "dim_product",
    surrogate_key="product_key",
    key=("product_id",),
    columns={
        "product_id": "string",
        "product_category_name": "string",
        "product_category_name_english": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
)
DIM_CUSTOMER = Table(
    "dim_customer",
    surrogate_key="customer_key",
    key=("customer_id",),
    columns={
        "customer_id": "string",
        "customer_unique_id": "string",
        "zip_code_prefix": "string",
    },
)
DIM_SELLER = Table(
    "dim_seller",
    surrogate_key="seller_key",
    key=("seller_id",),
    columns={"seller_id": "string", "zip_code_prefix": "string"},
)
FACT = Table(
    "fact_order",
    surrogate_key="order_item_sk",
    key=("order_id", "order_item_id"),
    columns={
        "order_id": "string",
        "order_item_id": "bigint",
        "customer_id": "string",
        "seller_id": "string",
        "product_id": "string",
        "customer_zip_code_prefix": "string",
        "seller_zip_code_prefix": "string",
        "order_date_key": "int",
        "approved_date_key": "int",
        "delivered_date_key": "int",
        "price": "decimal(12,2)",
        "freight_value": "decimal(12,2)",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(22,2)",
        "review_score": "decimal(11,1)",
        "order_status": "string",
    },
    links=(
        Link("customer_key", "customer_id", "dim_customer"),
        Link("product_key", "product_id", "dim_product"),
        Link("seller_key", "seller_id", "dim_seller"),
        Link("customer_location_key", "customer_zip_code_prefix", "dim_location"),
        Link("seller_location_key", "seller_zip_code_prefix", "dim_location"),
        Link("order_date_key", "order_date_key", "dim_time"),
        Link("approved_date_key", "approved_date_key", "dim_time"),
        Link("delivered_date_key", "delivered_date_key", "dim_time"),
    ),
    # Columns updated when an item is re-ingested. All others keep their initial value.
    updatable=(
        "customer_location_key",
        "seller_location_key",
        "price",
        "freight_value",
        "payment_value",
        "review_score",
        "order_status",
    ),
    partitioned_by="order_date_key div 100",
)

DIMENSIONS = (DIM_LOCATION, DIM_TIME, DIM_PRODUCT, DIM_CUSTOMER, DIM_SELLER)
TABLES: Mapping[str, Table] = {table.name: table for table in (*DIMENSIONS, FACT)}

# Maximum string lengths in code points. Loads do not enforce them; the constraint reports show violations.
MAX_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_unique_id": 50,
    "seller_id": 50,
    "product_id": 50,
    "zip_code_prefix": 10,
    "customer_zip_code_prefix": 10,
    "seller_zip_code_prefix": 10,
    "city": 100,
    "state": 5,
    "product_category_name": 100,
    "product_category_name_english": 100,
    "month_name": 20,
    "day_name": 20,
    "payment_type": 50,
    "order_status": 30,
}
