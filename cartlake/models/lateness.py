"""Predict at purchase time whether an order will miss its estimated delivery date."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct, to_date

from cartlake.analytics.places import with_distance
from cartlake.analytics.subjects import (
    get_completed_orders,
    get_shipments,
    with_customer_address,
)
from cartlake.entities import (
    DELIVERED_AT,
    IS_DELIVERED,
    IS_TO_BE_SHIPPED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from cartlake.models.holdout import HOLDOUT_START, is_before
from cartlake.models.linear import LinearModel, fit_classifier, logistic
from cartlake.models.store import ModelStore
from cartlake.operators.joins import lookup
from cartlake.parallel import run_each
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, scratch_folder

# Columns encoded by historical late rate, smoothed towards the base rate with a prior weight of SMOOTHING_ORDERS.
TARGET_ENCODED_COLUMNS = ("customer_state", "seller_id")
SMOOTHING_ORDERS = 20

FEATURES = {
    "promised_days": f"log1p(greatest(datediff(date({ESTIMATED_DELIVERY_AT}), date({PURCHASED_AT})), 0))",
    "distance": "log1p(km / 100)",
    "sellers": "log1p(sellers)",
    "holiday_season": f"int(month({PURCHASED_AT}) >= 11)",
    **{
        f"{name}_odds": f"log({name}_rate / (1 - {name}_rate))"
        for name in TARGET_ENCODED_COLUMNS
    },
}


def enrich_orders(extracts: Extracts, orders: DataFrame) -> DataFrame:
    """Add attributes known at purchase time: customer state, seller count, and the farthest seller and its distance."""
    orders_with_address = materialize(
        with_customer_address(extracts, orders, "customer_state"), "addressed"
    )
    routes = (
        with_distance(
            extracts,
            lookup(get_shipments(extracts), orders_with_address, "order_id", "inner"),
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("sellers"),
            F.max(struct("km", "seller_id")).alias("farthest"),
        )
        .select("order_id", "sellers", "farthest.*")
    )
    return orders_with_address.join(routes, "order_id", "left")


def _with_late_rates(
    orders: DataFrame, store: ModelStore, base_rate: float, in_training: bool
) -> DataFrame:
    """Add a smoothed late rate per target-encoded column. Training uses leave-one-out to avoid target leakage."""
    excluded_late, excluded_total = ("int(late)", 1) if in_training else (0, 0)
    smoothed_late = f"coalesce(late_orders - {excluded_late}, 0) + {SMOOTHING_ORDERS * base_rate!r}D"
    smoothed_total = f"coalesce(all_orders - {excluded_total}, 0) + {SMOOTHING_ORDERS}"
    for name in TARGET_ENCODED_COLUMNS:
        rate_expr = f"({smoothed_late}) / ({smoothed_total}) AS {name}_rate"
        orders = lookup(orders, store[name], name).selectExpr(
            "* EXCEPT (late_orders, all_orders)", rate_expr
        )
    return orders


def train_lateness(examples: DataFrame, model_dir: str) -> None:
    """Train the model on enriched orders labelled with ``late`` and save it."""
    store = ModelStore(examples.sparkSession, model_dir)
    count_exprs = (
        count_if("late").alias("late_orders"),
        count("*").alias("all_orders"),
    )

    def write_encoding_counts(name: str) -> None:
        store.replace(name, examples.groupBy(name).agg(*count_exprs))

    run_each(store.spark, write_encoding_counts, TARGET_ENCODED_COLUMNS)
    late_count, total_count = examples.agg(*count_exprs).first()
    base_rate = (late_count + 1) / (total_count + 2)
    model = fit_classifier(
        _with_late_rates(examples, store, base_rate, in_training=True),
        FEATURES,
        "int(late)",
    )
    store.save(base_rate=base_rate, model=asdict(model))


def score_lateness(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add ``late_probability`` to enriched orders using the saved model."""
    store = ModelStore(orders.sparkSession, model_dir)
    encoded = _with_late_rates(
        orders, store, store.parameters["base_rate"], in_training=False
    )
    probability = logistic(LinearModel(**store.parameters["model"]).score(FEATURES))
    return encoded.select(*orders.columns, probability.alias("late_probability"))


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a late delivery classifier on purchase-time features and score the holdout set.

    The model is trained on orders delivered before ``holdout_start`` and saved to ``store_dir``.
    Features include estimated lead time, distance, season, and historical late rates by seller and
    customer state. Returns one row per delivered order purchased on or after that date, with its
    label and prediction.
    """
    extracts = Extracts(spark, data_dir)
    model_dir = store_dir or scratch_folder(spark, "lateness-model")
    orders = materialize(
        enrich_orders(extracts, get_completed_orders(extracts)), "orders"
    )
    purchased_before_holdout = is_before(PURCHASED_AT, holdout_start)
    train_lateness(
        orders.filter(
            purchased_before_holdout & is_before(DELIVERED_AT, holdout_start)
        ),
        model_dir,
    )
    scored = score_lateness(orders.filter(~purchased_before_holdout), model_dir)
    return scored.select("order_id", "late", "late_probability")


def open_order_lateness_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the probability of late delivery for open orders, so at-risk orders can be followed up.

    Returns one row per order that has a purchase time and an estimated delivery date and is neither
    delivered nor cancelled. Uses the model in ``store_dir``; if none exists, one is first trained on
    all delivered orders.
    """
    extracts = Extracts(spark, data_dir)
    model_dir = store_dir or scratch_folder(spark, "lateness-model")
    if not ModelStore(spark, model_dir).is_trained:
        train_lateness(
            materialize(
                enrich_orders(extracts, get_completed_orders(extracts)), "orders"
            ),
            model_dir,
        )
    open_orders = (
        extracts.current(
            "order",
            "customer_id",
            "order_status",
            PURCHASED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        )
        .filter(IS_TO_BE_SHIPPED)
        .filter(f"({IS_DELIVERED}) IS NOT TRUE AND {DELIVERED_AT} IS NULL")
        .dropna(subset=[PURCHASED_AT, ESTIMATED_DELIVERY_AT])
    )
    scored = score_lateness(enrich_orders(extracts, open_orders), model_dir)
    return scored.select(
        "order_id",
        to_date(ESTIMATED_DELIVERY_AT).alias("promised_day"),
        "late_probability",
    )
