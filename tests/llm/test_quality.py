"""Tests for text statistics against a reference implementation, and for both rule learners on held-out documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.frames import create_report_df
from cartlake.llm.corpus import WORD_PATTERN
from cartlake.llm.decision_list import (
    learn_covering_rules,
    drop_rejected,
    apply_quality_rules,
    learn_decision_list,
)
from cartlake.llm.rule_ensemble import (
    fit_rule_ensemble,
    fit_lasso_logistic,
    score_quality,
)
from cartlake.llm.rules import labelled_features
from cartlake.llm.text_statistics import FEATURES, measure
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    make_docs_with_edge_case_ids,
)

LABELS_SCHEMA = "doc_id long, quality int"


def defined_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return 600 documents, every fourth corrupted in one of three ways, and labels for the first 400."""
    rng = Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: re.sub("[aeo]", "7", text),
    ]
    texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(600)]
    texts[::4] = [rng.choice(corruptions)(text) for text in texts[::4]]
    return corpus(spark, texts), create_report_df(
        spark, [(n, int(n % 4 > 0)) for n in range(400)], LABELS_SCHEMA
    )


@settings(deadline=None, max_examples=300)
@given(st.text("ab \n\r\x0b\x1c\u00a0#é漢", max_size=80) | st.text())
def test_counts_match_reference(text):
    assert measure(text.encode())[:5] == defined_counts(text)


def test_counts_match_reference_for_long_text():
    text = generate_text(Random(2), 120_000)
    assert measure(text.encode())[:5] == defined_counts(text)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    results_df = apply_quality_rules(
        corpus(
            spark,
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(30, 30),
                make_text(30, 31),
                None,
                "",
            ],
        )
    )
    too_short = (True, False, "n_words <= 49")
    repetitive = (True, False, "repeat_word_share > 0.5")
    expected = [
        too_short,
        (False, True, None),
        (False, True, None),
        repetitive,
        too_short,
        too_short,
    ]
    assert collect_by_doc_id(results_df, "base_failed", "kept", "rejected_by") == dict(
        enumerate(expected)
    )


def test_sequential_covering_learns_conjunctions_and_prunes_overfit_rules():
    rng = np.random.default_rng(3)
    features = rng.random((8000, len(FEATURES))) / 2
    features[:, 0] += 100
    is_bad = (features[:, 2] > 0.3) & (features[:, 5] <= 0.2) | (features[:, 9] > 0.45)
    noisy_labels = is_bad ^ (rng.random(len(is_bad)) < 0.03)
    rules = learn_covering_rules(
        features[:4000], noisy_labels[:4000], max_conditions=4, min_share=0.002, seed=0
    )
    is_rejected = np.logical_or.reduce([rule.covers(features[4000:]) for rule in rules])
    assert (is_rejected == is_bad[4000:]).mean() > 0.99
    assert len(rules) <= 3


def test_decision_list_rejects_only_corrupted_documents_including_held_out(labelled):
    docs, labels = labelled
    rules = learn_decision_list(docs, labels)
    assert len(rules) <= 3
    assert collect_by_doc_id(apply_quality_rules(docs, rules), "kept") == {
        n: n % 4 > 0 for n in range(600)
    }
    assert collect_by_doc_id(drop_rejected(docs, rules), "text") == collect_by_doc_id(
        docs.filter("doc_id % 4 > 0"), "text"
    )


def test_lasso_weights_are_sparse_and_optimal():
    rng = np.random.default_rng(4)
    design_matrix = np.column_stack([np.ones(3000, bool), rng.random((3000, 12)) < 0.3])
    is_good = rng.random(3000) < 1 / (
        1 + np.exp(-(1 + 2 * design_matrix[:, 1] - 3 * design_matrix[:, 2]))
    )
    weights = fit_lasso_logistic(design_matrix, is_good, penalty=30)
    gradient = design_matrix.T @ (
        is_good - 1 / (1 + np.exp(-(design_matrix @ weights)))
    )
    assert np.flatnonzero(np.abs(weights) > 1e-9).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, 30, -30], abs=0.5)
        and np.abs(gradient[3:]).max() <= 30
    )


def test_rule_ensemble_classifies_held_out_documents_and_matches_numpy_scores(
    spark, labelled
):
    docs, labels = labelled
    model = fit_rule_ensemble(docs, labels)
    scores = collect_by_doc_id(score_quality(docs, model), "score")
    assert 0 < len(model.weights) <= 12
    assert np.mean([(scores[n] >= 0.3) == (n % 4 > 0) for n in range(400, 600)]) >= 0.99
    features, _ = labelled_features(docs, labels, 400, seed=0)
    log_odds = model.intercept + sum(
        weight * rule.covers(features) for rule, weight in model.weights.items()
    )
    assert [scores[n] for n in range(400)] == pytest.approx(1 / (1 + np.exp(-log_odds)))
    edge_case_scores = collect_by_doc_id(
        score_quality(corpus(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 < score < 1 for score in edge_case_scores.values()
    )


def test_training_uses_bounded_sample_of_valid_labels(spark, labelled):
    docs, labels = labelled
    assert len(labelled_features(docs, labels, 25, seed=0)[1]) == 25
    edge_case_labels = [
        (0, 0),
        (0, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (9999, 1),
    ]
    assert labelled_features(
        docs, create_report_df(spark, edge_case_labels, LABELS_SCHEMA), 25, seed=0
    )[1].tolist() == [False, True]


def test_empty_training_data_yields_no_rules_and_all_rows_are_still_evaluated(spark):
    empty_docs = corpus(spark, [])
    empty_labels = create_report_df(spark, [], LABELS_SCHEMA)
    docs = make_docs_with_edge_case_ids(spark, "a b")
    assert (
        learn_decision_list(empty_docs, empty_labels) == []
        and apply_quality_rules(empty_docs).collect() == []
    )
    scored_df = score_quality(docs, fit_rule_ensemble(empty_docs, empty_labels))
    assert scored_df.select("score", "counts").collect() == [(0.5, "extra")] * 5
    assert scored_df.columns == docs.columns
    assert (
        apply_quality_rules(docs).select("n_words", "kept", "document").collect()
        == [(2, False, "extra")] * 5
    )
