"""Columns, types and natural keys of the marketplace's nine source entities."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from cartlake.functions.typed import (
    BIGINT,
    INT,
    MONEY,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    ColumnType,
)

# Column names and SQL predicates shared across jobs.
INGESTION_DATE = "ingestion_date"
PERSON_ID = "customer_unique_id"
ZIP = "zip_code_prefix"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
PRODUCT_SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
REVIEW_ANSWERED_AT = "review_answer_timestamp"
IS_DELIVERED = "order_status = 'delivered'"
IS_TO_BE_SHIPPED = (
    "order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')"
)
IS_VALID_SCORE = "review_score BETWEEN 1 AND 5"
HAS_VALID_AMOUNTS = "price >= 0 AND freight_value >= 0"

# Review scores at or below this value indicate a dissatisfied customer.
LOW_SCORE_THRESHOLD = 2


class MissingColumnsError(ValueError):
    """The source data is missing columns that its entity requires."""


@dataclass(frozen=True)
class Entity:
    """Schema of a source entity. ``columns`` uses the source column names; ``key`` uses the typed names.

    Duplicate rows in a lookup entity are redundant, so the silver layer drops them.
    """

    name: str
    columns: Mapping[str, ColumnType]
    key: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    is_lookup: bool = False

    @property
    def typed_names(self) -> list[str]:
        return [self.renames.get(name, name) for name in self.columns]

    @property
    def attributes(self) -> list[str]:
        """The typed non-key columns, in tie-breaking order."""
        return [name for name in self.typed_names if name not in self.key]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    @property
    def typing(self) -> dict[str, str]:
        """The SQL expressions that cast the raw string columns, keyed by typed column name."""
        return {
            self.renames.get(name, name): column_type.read(name)
            for name, column_type in self.columns.items()
        }

    def require_columns(self, actual_columns: Iterable[str], source: str) -> None:
        missing_columns = sorted(set(self.columns) - set(actual_columns))
        if missing_columns:
            raise MissingColumnsError(
                f"{source} lacks the {self.name} columns {', '.join(missing_columns)}"
            )


# Column names match the source, including the misspelling "lenght".
_ENTITIES = (
    Entity(
        "order",
        {
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            "order_purchase_timestamp": TIMESTAMP,
            "order_approved_at": TIMESTAMP,
            "order_delivered_carrier_date": TIMESTAMP,
            "order_delivered_customer_date": TIMESTAMP,
            "order_estimated_delivery_date": TIMESTAMP,
        },
        key=("order_id",),
    ),
    Entity(
        "order_item",
        {
            "order_id": TEXT,
            "order_item_id": BIGINT,
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_date": TIMESTAMP,
            "price": MONEY,
            "freight_value": MONEY,
        },
        key=("order_id", "order_item_id"),
    ),
    Entity(
        "order_payment",
        {
            "order_id": TEXT,
            "payment_sequential": INT,
            "payment_type": TEXT,
            "payment_installments": INT,
            "payment_value": MONEY,
        },
        key=("order_id", "payment_sequential"),
    ),
    Entity(
        "order_review",
        {
            "review_id": TEXT,
            "order_id": TEXT,
            "review_score": INT,
            "review_comment_title": TEXT,
            "review_comment_message": TEXT,
            "review_creation_date": TIMESTAMP,
            "review_answer_timestamp": TIMESTAMP,
        },
        key=("review_id", "order_id"),
    ),
    Entity(
        "customer",
        {
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": TEXT,
            "customer_city": TEXT,
            "customer_state": TEXT,
        },
        key=("customer_id",),
    ),
    Entity(
        "seller",
        {
            "seller_id": TEXT,
            "seller_zip_code_prefix": TEXT,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
        key=("seller_id",),
    ),
    Entity(
        "product",
        {
            "product_id": TEXT,
            "product_category_name": TEXT,
            "product_name_lenght": INT,
            "product_description_lenght": INT,
            "product_photos_qty": INT,
            "product_weight_g": DOUBLE,
            "product_length_cm": DOUBLE,
            "product_height_cm": DOUBLE,
            "product_width_cm": DOUBLE,
        },
        key=("product_id",),
        renames={"product_description_lenght": "product_description_length"},
    ),
    Entity(
        "geolocation",
        {
            "geolocation_zip_code_prefix": TEXT,
            "geolocation_lat": DOUBLE,
            "geolocation_lng": DOUBLE,
            "geolocation_city": TEXT,
            "geolocation_state": TEXT,
        },
        renames={
            "geolocation_zip_code_prefix": "zip_code_prefix",
            "geolocation_city": "city",
            "geolocation_state": "state",
        },
        is_lookup=True,
    ),
    Entity(
        "category_translation",
        {"product_category_name": TEXT, "product_category_name_english": TEXT},
        key=("product_category_name",),
        is_lookup=True,
    ),
)

ENTITIES: Mapping[str, Entity] = {entity.name: entity for entity in _ENTITIES}
