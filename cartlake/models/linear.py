"""Linear and logistic models that are fitted with MLlib and scored as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, exp, expr

from cartlake.sources.scratch import materialize_measured

# Maps feature names to SQL expressions.
Features = Mapping[str, str]

REGULARIZATION = 0.001


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def impute_and_clip(feature: str, stats: Sequence[float]) -> str:
    """Build SQL that fills nulls with the mean and clips to the range, given ``stats`` as (min, mean, max)."""
    low, mean, high = stats
    return f"least(greatest(coalesce({feature}, {mean!r}D), {low!r}D), {high!r}D)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept, feature weights, and each feature's (min, mean, max) in the training data.

    Features are imputed and clipped with these statistics, so every row gets a finite score. Features
    that were constant in training have no weight.
    """

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    ranges: dict[str, list[float]] = field(default_factory=dict)

    def score(self, features: Features) -> Column:
        terms = [f"{self.intercept!r}D"]
        for name, weight in self.weights.items():
            terms.append(
                f"{weight!r}D * {impute_and_clip(features[name], self.ranges[name])}"
            )
        return expr(" + ".join(terms))


class _TrainingSet(NamedTuple):
    """Materialized features and ``label``, with the ranges of the non-constant features."""

    rows: DataFrame
    ranges: dict[str, list[float]]
    size: int
    mean_label: float


def _build_training_set(
    examples: DataFrame, features: Features, label: str
) -> _TrainingSet:
    columns = (
        f"double({sql}) AS {name}" for name, sql in {**features, "label": label}.items()
    )
    range_exprs = {
        name: expr(f"array(min({name}), avg({name}), max({name}))") for name in features
    }
    df, metrics = materialize_measured(
        examples.selectExpr(*columns),
        "training",
        examples=count("*"),
        label=avg("label"),
        **range_exprs,
    )
    ranges = {
        name: list(metrics[name])
        for name in features
        if metrics[name][0] != metrics[name][-1]
    }
    return _TrainingSet(df, ranges, metrics["examples"], metrics["label"] or 0.0)


def _fit(estimator: Estimator, training: _TrainingSet) -> LinearModel:
    values = array(
        *(expr(impute_and_clip(name, stats)) for name, stats in training.ranges.items())
    )
    model = estimator.fit(
        training.rows.select("label", array_to_vector(values).alias("features"))
    )
    weights = dict(zip(training.ranges, model.coefficients.toArray().tolist()))
    return LinearModel(model.intercept, weights, training.ranges)


def fit_regression(examples: DataFrame, features: Features, label: str) -> LinearModel:
    """Fit a ridge regression. Falls back to the mean label if no feature varies, or to 0 on empty input."""
    training = _build_training_set(examples, features, label)
    if not training.ranges:
        return LinearModel(training.mean_label)
    return _fit(LinearRegression(regParam=REGULARIZATION, solver="normal"), training)


def fit_classifier(examples: DataFrame, features: Features, label: str) -> LinearModel:
    """Fit a logistic regression whose score is the log odds.

    Falls back to the smoothed base rate if no feature varies or only one class is present.
    """
    training = _build_training_set(examples, features, label)
    if not training.ranges or training.mean_label in (0, 1):
        positives = training.mean_label * training.size
        return LinearModel(log((positives + 1) / (training.size - positives + 1)))
    return _fit(
        LogisticRegression(regParam=REGULARIZATION, maxIter=30, tol=1e-4), training
    )
