"""Tests for approximate nearest neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from cartlake.frames import create_report_df
from cartlake.llm import neighbours
from cartlake.llm.centroids import CentroidGraph, balanced_centroids, nearest_centroids
from cartlake.llm.neighbours import build_index, search
from tests.llm.corpora import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(
    seed: int, n_vectors: int, dimensions: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, dimensions))[rng.zipf(1.5, n_vectors) % 12]
    return (centres + 0.6 * rng.standard_normal((n_vectors, dimensions))).astype(
        np.float32
    )


def compute_recall(results: list, matrix: np.ndarray, query_ids, k: int) -> float:
    """Assert that each query's results are correctly ranked and exactly scored, and return recall@k."""
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert list(results_by_query) == list(query_ids)
    for query_id, rows in results_by_query.items():
        scores = np.cumsum(
            matrix.astype(float) * matrix[query_id].astype(float), axis=1
        )[:, -1]
        ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert ids == [vec_id for vec_id in ranking if vec_id in ids]
        assert [row.score for row in rows] == scores[ids].tolist()
        hits += len(set(ids) & set(ranking[:k]))
    return hits / (k * len(results_by_query))


def test_posting_lists_are_balanced_for_skewed_clusters():
    points = make_clustered_vectors(1, 6000)
    sizes = np.bincount(
        nearest_centroids(points, balanced_centroids(points, 100, seed=0), 1)[0].ravel()
    )
    assert sizes.min() > 0 and sizes.max() < 2.5 * 60


def test_graph_search_finds_nearest_centroids():
    points, centroids = np.split(make_clustered_vectors(2, 2100), [100])
    approx_ids, distances = CentroidGraph.over(centroids).search(points, beam=32)
    exact_ids, _ = nearest_centroids(points, centroids, 10)
    assert (
        np.mean(
            [
                len(set(approx) & set(exact))
                for approx, exact in zip(approx_ids[:, :10], exact_ids)
            ]
        )
        > 9.5
    )
    assert (np.diff(distances) >= 0).all() and all(
        len(set(row)) == 32 for row in approx_ids
    )


@pytest.mark.parametrize(
    "shape", ["clusters", "no structure", "unequal lengths", "one hot vector"]
)
def test_recall_is_at_least_90_percent(spark, monkeypatch, shape):
    rng = np.random.default_rng(3)
    matrix = make_clustered_vectors(3, 4000)
    if shape == "no structure":
        matrix = rng.standard_normal((4000, 48), np.float32)
    if shape == "unequal lengths":
        matrix *= rng.lognormal(size=(4000, 1)).astype(np.float32)
    if shape == "one hot vector":
        matrix[::3] = 2 * matrix[0]
        monkeypatch.setattr(neighbours, "TILE_VECTORS", 200)
        monkeypatch.setattr(neighbours, "TILE_QUERIES", 16)
    vectors = create_report_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors)
    results = search(
        index, vectors.filter("vec_id % 10 = 0"), k=20, calibration_queries=100
    ).collect()
    assert compute_recall(results, matrix, range(0, 4000, 10), k=20) >= 0.9
    assert index.postings.filter("is_resident").count() == 4000 < index.postings.count()


def test_tile_assignment_uses_broadcast_join_on_list_id(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vectors = create_report_df(
        spark, enumerate(make_clustered_vectors(4, 20).tolist()), VECTORS_SCHEMA
    )
    search(build_index(vectors), vectors).explain()
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "list_id" in line
    ]
    assert "BroadcastHashJoin" in joins[0]


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -5.0]),
        (4, [-1.0, -0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, start=5), (None, [9.0, 9.0])]
    vectors = with_clashing_columns(create_report_df(spark, rows, VECTORS_SCHEMA))
    results_df = search(build_index(vectors), vectors.filter("vec_id NOT IN (2, 3)"))
    assert sorted(results_df.collect()) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_results_with_fewer_than_two_vectors(spark, rows):
    vectors = create_report_df(spark, rows, VECTORS_SCHEMA)
    assert search(build_index(vectors), vectors).collect() == []
