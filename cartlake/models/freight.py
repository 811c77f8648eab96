"""Predict an item's freight cost from its weight, dimensions and shipping distance."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, least, lit

from cartlake.analytics.places import with_distance
from cartlake.analytics.subjects import with_customer_address
from cartlake.entities import PRODUCT_SIZE_COLUMNS, PURCHASED_AT
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.models.holdout import HOLDOUT_START, is_before
from cartlake.models.linear import LinearModel, fit_regression
from cartlake.models.store import ModelStore
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, scratch_folder

# Volumetric weight divisor. Carriers bill the greater of actual and volumetric weight.
CM3_PER_KG = 6000
# Measurements (grams or centimetres) at or above this threshold are treated as data entry errors.
IMPLAUSIBLE_SIZE = 10_000_000
# Amounts have at most ten digits, so predictions are capped to match.
MAX_QUOTE = 1e10
# Charges below this threshold count as free shipping.
MIN_FREIGHT = 0.01

_LOG_BILLED_WEIGHT = "log1p(greatest(kg, volume_kg))"
_LOG_DISTANCE = "log1p(km / 1000)"
FEATURES = {
    "weight": "log1p(kg)",
    "volume": "log1p(volume_kg)",
    "billed_weight": _LOG_BILLED_WEIGHT,
    "billed_weight_squared": f"pow({_LOG_BILLED_WEIGHT}, 2)",
    "distance": _LOG_DISTANCE,
    "distance_squared": f"pow({_LOG_DISTANCE}, 2)",
}


def parcel_weights(extracts: Extracts) -> DataFrame:
    """Return ``kg`` and ``volume_kg`` per product, null where a measurement is missing or out of range."""
    grams, *dimensions = (
        f"IF({c} > 0 AND {c} < {IMPLAUSIBLE_SIZE}, {c}, NULL)"
        for c in PRODUCT_SIZE_COLUMNS
    )
    return extracts.current("product", *PRODUCT_SIZE_COLUMNS).selectExpr(
        "product_id",
        f"{grams} / 1000 AS kg",
        f"{' * '.join(dimensions)} / {CM3_PER_KG} AS volume_kg",
    )


def enrich_items(extracts: Extracts, items: DataFrame) -> DataFrame:
    """Add parcel weights and shipping distance to rows with a product, seller and customer zip prefix."""
    return lookup(
        with_distance(extracts, items), parcel_weights(extracts), "product_id"
    )


def train_freight(
    examples: DataFrame, model_dir: str, min_freight: float = MIN_FREIGHT
) -> None:
    """Train the model on enriched items labelled with ``freight_value`` and save it.

    The label is log-transformed to reduce the influence of outliers. Examples below ``min_freight``
    are excluded because free shipping is a promotion and does not reflect cost.
    """
    charged_items = examples.filter(col("freight_value") >= min_freight)
    model = fit_regression(charged_items, FEATURES, "log1p(freight_value)")
    ModelStore(examples.sparkSession, model_dir).save(**asdict(model))


def predict_freight(items: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_freight`` to enriched items using the saved model."""
    model = LinearModel(**ModelStore(items.sparkSession, model_dir).parameters)
    prediction = expm1(model.score(FEATURES))
    return items.withColumn(
        "predicted_freight", least(greatest(prediction, lit(0.0)), lit(MAX_QUOTE))
    )


def freight_cost_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    min_freight: float = MIN_FREIGHT,
) -> DataFrame:
    """Train a freight cost model on item dimensions, weight and distance, and score the holdout set.

    The model is trained on items purchased before ``holdout_start`` and saved to ``store_dir``. Returns
    one row per item purchased on or after that date, with actual and predicted freight. Items with
    missing or out-of-range measurements or distances are retained. Set ``min_freight`` to 0 to include
    free shipping in training.
    """
    extracts = Extracts(spark, data_dir)
    model_dir = store_dir or scratch_folder(spark, "freight-model")
    items = extracts.current("order_item", "product_id", "seller_id", "freight_value")
    orders = extracts.current("order", "customer_id", PURCHASED_AT).dropna(
        subset=PURCHASED_AT
    )
    sales = lookup(
        items.filter("freight_value >= 0"),
        with_customer_address(extracts, orders),
        "order_id",
        "inner",
    )
    enriched = enrich_items(extracts, sales).drop(
        "product_id", "seller_id", "customer_id"
    )
    examples = materialize(enriched, "items")
    is_training = is_before(PURCHASED_AT, holdout_start)
    train_freight(examples.filter(is_training), model_dir, min_freight)
    predictions = cast_decimals_to_double(
        predict_freight(examples.filter(~is_training), model_dir)
    )
    return predictions.select(
        "order_id", "order_item_id", "freight_value", "predicted_freight"
    )
