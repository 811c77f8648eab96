"""Persist quality models and vector indexes for reuse across later batches and queries.

A model is a small JSON file that can be reviewed and edited, and is never overwritten. An index is a
directory of tables; saving to it again makes the new index visible to readers immediately.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cartlake.llm.centroids import CentroidGraph
from cartlake.llm.neighbours import IvfIndex, Router
from cartlake.llm.rule_ensemble import RuleEnsemble
from cartlake.llm.rules import Condition, Rule
from cartlake.sources import files
from cartlake.sources.versions import TableSet


def _serialize_rule(rule: Rule) -> list[dict]:
    return [condition._asdict() for condition in rule.conditions]


def _deserialize_rule(conditions: list[dict]) -> Rule:
    return Rule(tuple(Condition(**condition) for condition in conditions))


def _save(spark: SparkSession, path: str, kind: str, **payload) -> None:
    files.create_text(
        spark,
        files.qualify_path(spark, path),
        json.dumps({"kind": kind, **payload}, indent=2),
    )


def _load(spark: SparkSession, path: str, kind: str) -> dict:
    with files.open_lines(spark, path) as lines:
        payload = json.loads("".join(lines))
    if payload.get("kind") != kind:
        raise ValueError(f"{path} holds no {kind}")
    return payload


def save_decision_list(spark: SparkSession, path: str, learned: Sequence[Rule]) -> None:
    _save(spark, path, "decision list", rules=list(map(_serialize_rule, learned)))


def load_decision_list(spark: SparkSession, path: str) -> list[Rule]:
    return list(map(_deserialize_rule, _load(spark, path, "decision list")["rules"]))


def save_rule_ensemble(spark: SparkSession, path: str, model: RuleEnsemble) -> None:
    rules = [
        {"weight": weight, "conditions": _serialize_rule(rule)}
        for rule, weight in model.weights.items()
    ]
    _save(spark, path, "rule ensemble", intercept=model.intercept, rules=rules)


def load_rule_ensemble(spark: SparkSession, path: str) -> RuleEnsemble:
    payload = _load(spark, path, "rule ensemble")
    return RuleEnsemble(
        payload["intercept"],
        {
            _deserialize_rule(rule["conditions"]): rule["weight"]
            for rule in payload["rules"]
        },
    )


def save_index(spark: SparkSession, index_dir: str, index: IvfIndex) -> None:
    tables = TableSet(spark, index_dir)
    tables.replace("postings", index.postings)
    if index.router is not None:
        (centroids, links), list_sizes = index.router.value
        columns = [np.arange(len(list_sizes)), list(centroids), list(links), list_sizes]
        tables.replace(
            "lists",
            spark.createDataFrame(
                pa.table(columns, ["list_id", "centroid", "links", "residents"])
            ),
        )
    tables.notes["dimensions"] = index.dimensions
    tables.commit()


def index_exists(spark: SparkSession, index_dir: str) -> bool:
    return "postings" in TableSet(spark, index_dir)


def load_index(spark: SparkSession, index_dir: str) -> IvfIndex:
    """Load an IVF index. Only the centroids (one row per inverted list) are collected; postings are read lazily."""
    tables = TableSet(spark, index_dir)
    postings = tables["postings"]
    dimensions = tables.notes["dimensions"]
    if not dimensions:
        return IvfIndex(postings, None, 0)
    lists = tables["lists"].toArrow().sort_by("list_id")
    graph = CentroidGraph(
        np.stack(lists["centroid"].to_numpy()), np.stack(lists["links"].to_numpy())
    )
    return IvfIndex(
        postings,
        spark.sparkContext.broadcast(Router(graph, lists["residents"].to_numpy())),
        dimensions,
    )
