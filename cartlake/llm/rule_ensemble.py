"""A sparse rule ensemble for quality classification, based on RuleFit (Friedman and Popescu, 2008).

Candidate rules are the paths to the nodes of shallow boosted trees. L1-regularized (lasso) logistic
regression then fits the rule weights, shrinking most to zero. The remaining rules compile into one
column expression, so scoring a corpus is a single pass without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from cartlake.llm.corpus import unpack_document
from cartlake.llm.rules import SAMPLE_SIZE, Rule, find_best_condition, labelled_features
from cartlake.llm.text_statistics import with_counts

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_NEWTON_STEPS = 30
_NUM_SWEEPS = 40


class RuleEnsemble(NamedTuple):
    """A model whose log odds of good quality are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        terms = [lit(self.intercept)]
        terms += [
            when(rule.column(), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow, even with many rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _loss_reduction(inside: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """Compute the gain of a split from the summed residuals and Hessians on each side."""

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    return score_node(inside) + score_node(outside) - score_node(inside + outside)


def _grow_tree_leaves(
    path: Rule, features: np.ndarray, grad_stats: np.ndarray, depth: int
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree below ``path`` and yield each leaf's path and Newton step."""
    condition = (
        find_best_condition(features, grad_stats, _loss_reduction) if depth else None
    )
    if condition is None:
        residual, hessian = grad_stats.sum(axis=1)
        yield path, residual / (hessian + _L2_PENALTY)
        return
    for branch in (condition, condition.negated()):
        mask = branch.holds(features)
        yield from _grow_tree_leaves(
            path.narrowed(branch), features[mask], grad_stats[:, mask], depth - 1
        )


def propose_rules(
    features: np.ndarray, is_good: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Extract candidate rules from boosted tree paths, keeping the shortest among rules with identical coverage."""
    rng = np.random.default_rng(seed)
    log_odds = np.zeros(len(is_good))
    paths = []
    for _ in range(trees):
        probs = _sigmoid(log_odds)
        grad_stats = np.array([is_good - probs, probs * (1 - probs)])
        sample_mask = rng.random(len(is_good)) < 0.7
        for leaf, step in _grow_tree_leaves(
            Rule(), features[sample_mask], grad_stats[:, sample_mask], depth
        ):
            log_odds[leaf.covers(features)] += _LEARNING_RATE * step
            paths += [
                Rule(leaf.conditions[: end + 1]) for end in range(len(leaf.conditions))
            ]
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(dict.fromkeys(paths), key=lambda path: len(path.conditions)):
        by_coverage.setdefault(np.packbits(rule.covers(features)).tobytes(), rule)
    return list(by_coverage.values())


def fit_lasso_logistic(
    coverage: np.ndarray, is_good: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the total log loss plus ``penalty`` times the L1 norm of the weights.

    The first column of ``coverage`` is all true; its weight, the intercept, is not penalized. Each Newton
    step is solved by coordinate descent. Examples matching the same rules are aggregated into one weighted row.
    """
    packed = np.ascontiguousarray(np.packbits(coverage, axis=1)).view(
        f"V{-(-coverage.shape[1] // 8)}"
    )
    _, first_rows, pattern_ids = np.unique(
        packed.ravel(), return_index=True, return_inverse=True
    )
    design = coverage[first_rows].astype(float)
    counts = np.bincount(pattern_ids)
    positives = np.bincount(pattern_ids, is_good)
    penalties = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            counts @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        hessian = design.T @ (
            design * (counts * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        neg_gradient = design.T @ (positives - counts * probs)
        proposed = weights.copy()
        for index in list(range(len(weights))) * _NUM_SWEEPS:
            unpenalized = proposed[index] * hessian[index, index] + neg_gradient[index]
            soft_thresholded = max(unpenalized - penalties[index], 0) + min(
                unpenalized + penalties[index], 0
            )
            if (weight := soft_thresholded / hessian[index, index]) != proposed[index]:
                neg_gradient -= (weight - proposed[index]) * hessian[index]
                proposed[index] = weight
        prev_loss = loss(weights)
        weights = min(
            (
                weights + (proposed - weights) * step_size
                for step_size in (1, 0.5, 0.1, 0)
            ),
            key=loss,
        )
        if prev_loss - loss(weights) < 1e-4 * (1 + prev_loss):
            break
    return weights


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    trees: int = 25,
    depth: int = 3,
    penalty: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the text of at most ``sample_size`` documents with a ``quality`` label of 0 or 1.

    If the sample is empty or contains a single class, return an intercept-only model that predicts the
    smoothed positive rate.
    """
    features, is_good = labelled_features(docs, labels, sample_size, seed)
    if is_good.all() or not is_good.any():
        return RuleEnsemble(
            float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))), {}
        )
    rules = propose_rules(features, is_good, trees, depth, seed)
    coverage = np.column_stack([rule.covers(features) for rule in [Rule(), *rules]])
    intercept, *weights = fit_lasso_logistic(coverage, is_good, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights) if abs(weight) > 1e-9},
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the text is of good quality.

    Each row is scored independently on its full text, including rows with null or duplicate ids. Null
    text is scored as empty text, whose features are all zero.
    """
    return unpack_document(with_counts(docs), score=model.probability())
