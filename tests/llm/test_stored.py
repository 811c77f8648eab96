"""Test save/load round trips for models and indexes."""

import pytest

from cartlake.frames import create_report_df
from cartlake.llm import stored
from cartlake.llm.neighbours import build_index, search
from cartlake.llm.rule_ensemble import RuleEnsemble
from cartlake.llm.rules import Condition, Rule
from tests.llm.test_neighbours import VECTORS_SCHEMA

RULES = [
    Rule((Condition("digit_share", True, 1 / 3), Condition("n_words", False, 120.5))),
    Rule((Condition("symbols_per_word", True, 1e-7),)),
]


@pytest.mark.parametrize("rules", [RULES, []])
def test_model_round_trip_preserves_rule_order_and_precision(spark, tmp_path, rules):
    ensemble = RuleEnsemble(0.1, dict(zip(rules, (-2 / 7, 3.0))))
    stored.save_decision_list(spark, f"{tmp_path}/list.json", rules)
    stored.save_rule_ensemble(spark, f"{tmp_path}/ensemble.json", ensemble)
    assert stored.load_decision_list(spark, f"{tmp_path}/list.json") == rules
    assert stored.load_rule_ensemble(spark, f"{tmp_path}/ensemble.json") == ensemble


def test_rejects_model_overwrite_and_type_mismatch(spark, tmp_path):
    path = f"{tmp_path}/list.json"
    stored.save_decision_list(spark, path, RULES)
    with pytest.raises(FileExistsError):
        stored.save_decision_list(spark, path, [])
    with pytest.raises(ValueError, match="no rule ensemble"):
        stored.load_rule_ensemble(spark, path)
    assert stored.load_decision_list(spark, path) == RULES


def test_loaded_index_remains_readable_after_replacement_with_empty_index(
    spark, tmp_path
):
    index_dir = str(tmp_path)
    vectors = create_report_df(
        spark, [(1, [1.0, 0.0]), (2, [2.0, 5.0])], VECTORS_SCHEMA
    )
    assert not stored.index_exists(spark, index_dir)
    stored.save_index(spark, index_dir, build_index(vectors))
    previous_index = stored.load_index(spark, index_dir)
    stored.save_index(spark, index_dir, build_index(vectors.limit(0)))
    assert sorted(search(previous_index, vectors).collect()) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
    assert search(stored.load_index(spark, index_dir), vectors).collect() == []
