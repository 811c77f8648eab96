"""Detect orders whose values are individually valid but anomalous in combination.

Normal orders are modelled as a multivariate Gaussian over log-scaled features, and an order's
score is its squared Mahalanobis distance. For example, high freight is normal for a heavy parcel
but anomalous for a light one.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    percentile_approx,
    to_date,
    zip_with,
)

from cartlake.analytics.subjects import people
from cartlake.entities import (
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    PERSON_ID,
    PURCHASED_AT,
)
from cartlake.models.freight import parcel_weights
from cartlake.models.linear import impute_and_clip
from cartlake.models.store import ModelStore
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, scratch_folder

Matrix = list[list[float]]


def _asinh_sql(expr: str) -> str:
    """Build SQL for the inverse hyperbolic sine, a log-like transform that accepts zero and negative values.

    Spark's ``asinh`` returns -inf for large negative inputs due to cancellation, so pass it the absolute value.
    """
    return f"sign({expr}) * asinh(abs(double({expr})))"


FEATURES = {
    "price": _asinh_sql("price"),
    # Treat free shipping as missing: it is a promotion, and including it would mask outliers in other charges.
    "freight": _asinh_sql("nullif(freight, 0)"),
    "item_count": _asinh_sql("items"),
    "weight": _asinh_sql("kg"),
    "payment": f"{_asinh_sql('paid')} - {_asinh_sql('price + freight')}",
    "installments": _asinh_sql("installments"),
    "approval_time": _asinh_sql(f"bigint({APPROVED_AT} - {PURCHASED_AT}) / 3600"),
    "handover_time": _asinh_sql(f"bigint({SHIPPED_AT} - {PURCHASED_AT}) / 86400"),
    "delivery_time": _asinh_sql(f"bigint({DELIVERED_AT} - {PURCHASED_AT}) / 86400"),
    "orders_that_day": _asinh_sql("orders_that_day"),
}
# Winsorize this fraction of each tail during training so the model does not fit outliers as normal.
TAIL_QUANTILE = 0.01
# Added to every variance, so a 10% deviation in a near-constant feature is one standard deviation.
NOISE_VARIANCE = 0.1**2
ANOMALY_FRACTION = 0.01


def _basket_totals(extracts: Extracts) -> DataFrame:
    items = extracts.current("order_item", "product_id", "price", "freight_value")
    return (
        lookup(items, parcel_weights(extracts), "product_id")
        .groupBy("order_id")
        .agg(
            F.expr("sum(price) AS price"),
            F.expr("sum(freight_value) AS freight"),
            F.expr("count(*) AS items"),
            F.expr("avg(greatest(kg, volume_kg)) * count(*) AS kg"),
        )
    )


def _payment_totals(extracts: Extracts) -> DataFrame:
    payments = extracts.current(
        "order_payment", "payment_installments", "payment_value"
    )
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"),
        F.max("payment_installments").alias("installments"),
    )


def order_features(extracts: Extracts) -> DataFrame:
    """Return one row per current order and one column per feature. Features with missing inputs are null."""
    orders = extracts.current(
        "order", "customer_id", PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT
    )
    orders = lookup(orders, people(extracts), "customer_id").withColumn(
        "day", to_date(PURCHASED_AT)
    )
    daily_order_counts = orders.groupBy(PERSON_ID, "day").agg(
        count("*").alias("orders_that_day")
    )
    return (
        lookup(orders, daily_order_counts, [PERSON_ID, "day"])
        .join(_basket_totals(extracts), "order_id", "left")
        .join(_payment_totals(extracts), "order_id", "left")
        .selectExpr("order_id", *(f"{sql} AS {name}" for name, sql in FEATURES.items()))
    )


def _second_moments(deviations: DataFrame) -> np.ndarray:
    """Compute the mean product of every pair of columns in a single pass."""
    names = deviations.columns
    rows, columns = np.triu_indices(len(names))
    products = (
        f"coalesce(avg({names[row]} * {names[column]}), 0)"
        for row, column in zip(rows, columns)
    )
    moments = np.zeros((len(names), len(names)))
    moments[rows, columns] = moments[columns, rows] = list(
        deviations.selectExpr(*products).first()
    )
    return moments


def _score_mahalanobis(
    features: DataFrame, centre: list[float], precision: Matrix
) -> DataFrame:
    """Return each order's squared Mahalanobis distance and the feature whose removal would reduce it most."""
    deviations = {
        f"off_{name}": F.expr(f"coalesce({name} - {median!r}D, 0)")
        for name, median in zip(FEATURES, centre)
    }
    # Each pull_* column is a feature's residual given the other features, divided by its conditional variance.
    variances = {name: 1 / precision[i][i] for i, name in enumerate(FEATURES)}
    scaled_residuals = {
        f"pull_{name}": F.expr(
            " + ".join(f"{coef!r}D * off_{other}" for other, coef in zip(FEATURES, row))
        )
        for name, row in zip(FEATURES, precision)
    }
    # Impute missing values from the other features so that a null is not anomalous in itself.
    imputed = {
        f"off_{name}": F.expr(
            f"IF({name} IS NULL, pull_{name} * {-variance!r}D, off_{name})"
        )
        for name, variance in variances.items()
    }
    contributions = zip_with(
        array(*scaled_residuals), lit([*variances.values()]), lambda r, var: r**2 * var
    )
    names = ", ".join(map(repr, FEATURES))
    return (
        features.withColumns(deviations)
        .withColumns(scaled_residuals)
        .withColumns(imputed)
        .withColumns(scaled_residuals)
        .withColumn("shares", contributions)
        .selectExpr(
            "order_id",
            " + ".join(f"off_{name} * pull_{name}" for name in FEATURES)
            + " AS anomaly_score",
            f"element_at(array({names}), int(array_position(shares, array_max(shares)))) AS main_reason",
        )
    )


def train_anomalies(features: DataFrame, model_dir: str) -> None:
    """Fit the anomaly model on ``order_features`` output and save it to ``model_dir``."""
    quantiles = (
        percentile_approx(name, [TAIL_QUANTILE, 0.5, 1 - TAIL_QUANTILE])
        for name in FEATURES
    )
    bounds = {
        name: values or [0.0] * 3
        for name, values in zip(FEATURES, features.agg(*quantiles).first())
    }
    centre = [median for _, median, _ in bounds.values()]
    clipped = (
        f"{impute_and_clip(name, bounds[name])} - {median!r}D AS {name}"
        for name, median in zip(FEATURES, centre)
    )
    covariance = _second_moments(
        features.selectExpr(*clipped)
    ) + NOISE_VARIANCE * np.eye(len(FEATURES))
    precision = np.linalg.inv(covariance).tolist()
    scores = _score_mahalanobis(features, centre, precision)
    (threshold,) = scores.agg(
        percentile_approx("anomaly_score", 1 - ANOMALY_FRACTION)
    ).first()
    store = ModelStore(features.sparkSession, model_dir)
    store.save(centre=centre, precision=precision, threshold=threshold or 0.0)


def score_anomalies(features: DataFrame, model_dir: str) -> DataFrame:
    """Score ``order_features`` output with the saved model."""
    model = ModelStore(features.sparkSession, model_dir).parameters
    scores = _score_mahalanobis(features, model["centre"], model["precision"])
    return scores.withColumn("is_anomaly", col("anomaly_score") > model["threshold"])


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag anomalous combinations of price, freight, payment and timing that rule-based checks miss.

    Returns one row per current order with its ``anomaly_score``, the top contributing feature as
    ``main_reason``, and ``is_anomaly`` set for the highest-scoring 1%. The model is saved to ``store_dir``.
    """
    features = materialize(order_features(Extracts(spark, data_dir)), "order-features")
    model_dir = store_dir or scratch_folder(spark, "anomaly-model")
    train_anomalies(features, model_dir)
    return score_anomalies(features, model_dir)
