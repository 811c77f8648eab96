"""Quality filtering with a decision list: ordered, human-readable rules for rejecting a document.

Two fixed rules come first. The rest are learned by sequential covering with incremental
reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995): grow a conjunction on two thirds of
the examples, prune it on the rest, remove the covered examples and repeat. The list compiles to one
``CASE`` expression, so applying it to a corpus takes a single pass without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cartlake.llm.corpus import unpack_document
from cartlake.llm.rules import (
    SAMPLE_SIZE,
    Condition,
    Rule,
    find_best_condition,
    labelled_features,
)
from cartlake.llm.text_statistics import TextCounts, with_counts

# Reject documents with fewer than 50 words, or with more than half of their words in repeated trigrams.
BASE_RULES = (
    Rule((Condition("n_words", False, 49),)),
    Rule((Condition("repeat_word_share", True, 0.5),)),
)

# A random split can miss a rare type of low-quality document, so try several before stopping.
_MAX_ATTEMPTS = 3


def _information_gain(inside: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """Compute FOIL information gain from the counts of bad and good examples on each side of a condition."""
    (bad_inside, good_inside), (bad_outside, good_outside) = inside, outside
    base_rate = (bad_inside + bad_outside) / (
        bad_inside + good_inside + bad_outside + good_outside
    )
    return bad_inside * np.log(
        np.maximum(bad_inside, 1) / (bad_inside + good_inside) / base_rate
    )


def _grow_rule(features: np.ndarray, is_bad: np.ndarray, max_conditions: int) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions and is_bad.any() and not is_bad.all():
        condition = find_best_condition(
            features, np.array([is_bad, ~is_bad], float), _information_gain
        )
        if condition is None:
            break
        rule = rule.narrowed(condition)
        is_covered = condition.holds(features)
        features = features[is_covered]
        is_bad = is_bad[is_covered]
    return rule


def _net_coverage(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> int:
    """Return the number of bad examples a rule rejects minus the number of good ones."""
    covered_labels = is_bad[rule.covers(features)]
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule | None:
    """Return the shortest rule prefix with the best held-out net coverage, or None if that coverage is negative."""
    prefixes = (Rule(rule.conditions[: end + 1]) for end in range(len(rule.conditions)))
    best_prefix = max(
        prefixes,
        key=lambda prefix: _net_coverage(prefix, features, is_bad),
        default=None,
    )
    return (
        best_prefix
        if best_prefix is not None and _net_coverage(best_prefix, features, is_bad) >= 0
        else None
    )


def learn_covering_rules(
    features: np.ndarray,
    is_bad: np.ndarray,
    max_conditions: int,
    min_share: float,
    seed: int,
) -> list[Rule]:
    """Learn rules for the bad examples that ``BASE_RULES`` do not cover.

    Each rule must have a net coverage of at least ``min_share`` of all examples.
    """
    rng = np.random.default_rng(seed)
    min_net_coverage = max(2, min_share * len(is_bad))
    uncovered_mask = ~np.logical_or.reduce(
        [rule.covers(features) for rule in BASE_RULES]
    )
    rules, failures = [], 0
    while failures < _MAX_ATTEMPTS and is_bad[uncovered_mask].any():
        grow_mask = uncovered_mask & (rng.random(len(is_bad)) < 2 / 3)
        prune_mask = uncovered_mask & ~grow_mask
        unpruned_rule = _grow_rule(
            features[grow_mask], is_bad[grow_mask], max_conditions
        )
        rule = _prune_rule(unpruned_rule, features[prune_mask], is_bad[prune_mask])
        if (
            rule is None
            or _net_coverage(rule, features[uncovered_mask], is_bad[uncovered_mask])
            < min_net_coverage
        ):
            failures += 1
        else:
            rules.append(rule)
            uncovered_mask &= ~rule.covers(features)
            failures = 0
    return rules


def learn_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    max_conditions: int = 4,
    min_share: float = 0.0005,
    seed: int = 0,
) -> list[Rule]:
    """Learn rejection rules from at most ``sample_size`` documents with a ``quality`` label of 0 or 1.

    Without usable labels, no rules are learned and only ``BASE_RULES`` will apply.
    """
    features, is_good = labelled_features(docs, labels, sample_size, seed)
    return learn_covering_rules(features, ~is_good, max_conditions, min_share, seed)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the description of the first rule that matches a document's text statistics, or null."""
    case_expr = when(rules[0].column(), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.column(), str(rule))
    return case_expr


def apply_quality_rules(
    docs: DataFrame, learned_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add the ``TextCounts`` columns, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

    Every row is evaluated on its own full text, including rows with a null or duplicate id. Null or
    empty text has no words and so fails the first base rule.
    """
    rejection_reason = first_matching_rule([*BASE_RULES, *learned_rules])
    return unpack_document(
        with_counts(docs),
        **{name: col("counts")[name] for name in TextCounts._fields},
        base_failed=first_matching_rule(BASE_RULES).isNotNull(),
        kept=rejection_reason.isNull(),
        rejected_by=rejection_reason,
    )


def drop_rejected(docs: DataFrame, learned_rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, unchanged."""
    return unpack_document(
        with_counts(docs).filter(
            first_matching_rule([*BASE_RULES, *learned_rules]).isNull()
        )
    )
