"""Threshold rules over text statistics, and sampling of the labelled data used to train them."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from cartlake.llm.corpus import bounded_sample, deduplicate_by_id
from cartlake.llm.text_statistics import FEATURES, feature, with_counts

# Default maximum number of labelled documents used for training.
SAMPLE_SIZE = 20_000

_NAMES = list(FEATURES)


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, _NAMES.index(self.feature)] > self.threshold) == self.above

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def negated(self) -> "Condition":
        return self._replace(above=not self.above)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A conjunction of conditions. An empty rule matches every example."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> "Rule":
        return Rule((*self.conditions, condition))

    def covers(self, features: np.ndarray) -> np.ndarray:
        all_true = np.ones(len(features), bool)
        return reduce(
            np.logical_and,
            (condition.holds(features) for condition in self.conditions),
            all_true,
        )

    def column(self) -> Column:
        return reduce(
            lambda acc, condition: acc & condition.column(), self.conditions, lit(True)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def find_best_condition(
    features: np.ndarray,
    stats: np.ndarray,
    gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Condition | None:
    """Return the condition with the highest positive gain, or None if there is none.

    ``stats`` has one column per example. ``gain_fn`` scores conditions from the sums of those columns over
    matching and non-matching examples. Thresholds are midpoints between adjacent feature values. Ties are
    broken by the widest relative gap, which is the most likely to generalize to unseen documents.
    """
    best_condition, best_score = None, (1e-9, 0.0)
    for name, values in zip(_NAMES, features.T):
        order = np.argsort(values)
        sorted_values = values[order]
        splits = np.flatnonzero(np.diff(sorted_values))
        if not len(splits):
            continue
        left = np.cumsum(stats[:, order], axis=1)[:, splits]
        right = stats.sum(axis=1, keepdims=True) - left
        gaps = (sorted_values[splits + 1] - sorted_values[splits]) / sorted_values[
            splits + 1
        ]
        for above, gains in (
            (True, gain_fn(right, left).round(9)),
            (False, gain_fn(left, right).round(9)),
        ):
            best_idx = np.argmax(np.where(gains == gains.max(), gaps, -1))
            if (score := (gains[best_idx], gaps[best_idx])) > best_score:
                threshold = float(
                    sorted_values[splits[best_idx] : splits[best_idx] + 2].mean()
                )
                best_condition = Condition(name, above, threshold)
                best_score = score
    return best_condition


def labelled_features(
    docs: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and boolean labels for at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad. Other values, labels for unknown
    documents and documents with conflicting labels are ignored. Sampling depends only on the ids and ``seed``.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter("lowest = highest")
        .selectExpr("doc_id", "lowest = 1 AS is_good")
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = bounded_sample(matched_labels, "doc_id", sample_size, seed)
    doc_stats = with_counts(docs.join(broadcast(sampled_labels), "doc_id"))
    feature_cols = (feature(name).alias(name) for name in _NAMES)
    sample = (
        doc_stats.select("document.doc_id", "document.is_good", *feature_cols)
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([sample[name].to_numpy() for name in _NAMES])
    return features, sample["is_good"].to_numpy().astype(bool)
