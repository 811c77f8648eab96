"""Approximate nearest neighbour search by inner product, using a balanced IVF index (after Chen et al., 2021).

Only centroids are held in memory. Each vector is assigned to the posting list of its nearest centroid, and
boundary vectors are replicated to lists that are almost as close. A query searches the centroid graph and
probes the lists within a threshold ratio of the nearest centroid's distance. The threshold is calibrated
against brute-force search on a sample of queries, so recall holds regardless of the data distribution.

To handle skew, posting lists are scored against their queries in tiles of bounded size. Heavily duplicated
vectors are spread across many tiles, and duplicate queries are searched only once.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, size

from cartlake.frames import create_empty_df
from cartlake.llm.batches import Batches, map_batches, map_groups, runs, spread
from cartlake.llm.centroids import CentroidGraph, balanced_centroids, nearest_centroids
from cartlake.llm.corpus import bounded_sample, deduplicate_by_id
from cartlake.llm.top_scores import (
    TOP_K_SCHEMA,
    Hits,
    as_matrix,
    find_top_k_hits,
    merge_top_k,
    reduce_to_top_k,
)
from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize

# Approximate maximum number of vectors and queries per tile.
TILE_VECTORS, TILE_QUERIES = 2048, 512

# Always probe this many lists, because a query that coincides with a centroid inflates the other distance ratios.
_MIN_LISTS = 8
_L2_NORM_SQL = "sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


class Router(NamedTuple):
    """Selects posting lists to probe. ``residents`` holds the vector count of each list, excluding replicas."""

    graph: CentroidGraph
    residents: np.ndarray

    def ratios(
        self, queries: np.ndarray, beam: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's candidate lists and their squared distances relative to the nearest one.

        Lists that must be probed, such as those needed to find ``k`` distinct vectors, get a ratio of zero.
        """
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        list_ids, distances = self.graph.search(
            np.pad(unit_queries, ((0, 0), (0, 1))).astype(np.float32), beam
        )
        ratios = distances / np.maximum(distances[:, :1], 1e-12)
        ratios[:, :_MIN_LISTS] = 0
        ratios[
            np.cumsum(self.residents[list_ids], axis=1) - self.residents[list_ids] < k
        ] = 0
        return list_ids, ratios


class IvfIndex(NamedTuple):
    """Inverted file (IVF) index.

    ``postings`` has columns ``vec_id``, ``embedding``, ``list_id`` and ``is_resident``.
    ``router`` is ``None`` if the index is empty.
    """

    postings: DataFrame
    router: Broadcast | None
    dimensions: int


class SearchParams(NamedTuple):
    """Beam width for the centroid graph search and the maximum distance ratio to probe."""

    beam: int
    ratio: float


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    # The norm is null, NaN or infinite if any component is, and NaN sorts above infinity.
    vectors = deduplicate_by_id(rows, "vec_id").select("vec_id", "embedding")
    return vectors.filter(f"nullif({_L2_NORM_SQL}, 0) < double('infinity')")


def _augment_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale vectors and append a component for unit norm, so maximum inner product becomes minimum distance."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)


def _split_batches(batches: Batches, rows: int) -> Batches:
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def build_index(
    vectors: DataFrame,
    list_size: int = 64,
    replicas: int = 8,
    boundary_ratio: float = 1.3,
    sample_size: int = 65_536,
    seed: int = 0,
) -> IvfIndex:
    """Build an IVF index over ``vec_id`` and ``embedding``, training centroids on at most ``sample_size`` vectors.

    Creates one posting list per ``list_size`` vectors, capped at one per eight sampled vectors. Each vector
    is assigned to up to ``replicas`` lists within ``boundary_ratio`` times its minimum squared distance.

    Vectors are excluded if they are null or zero, contain null or non-finite components, or differ from the
    most common dimensionality. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    valid_df = materialize(_filter_valid_vectors(vectors), "vectors")
    dimension_stats = valid_df.groupBy(size("embedding").alias("dimensions")).agg(
        F.count("*").alias("rows"), F.max(expr(_L2_NORM_SQL)).alias("max_norm")
    )
    if (
        most_common := dimension_stats.orderBy(desc("rows"), "dimensions").first()
    ) is None:
        return IvfIndex(
            valid_df.selectExpr("*", "0L AS list_id", "true AS is_resident"), None, 0
        )
    dimensions, num_vectors, max_norm = most_common
    valid_df = valid_df.filter(size("embedding") == dimensions)

    sample = as_matrix(
        bounded_sample(valid_df, "vec_id", sample_size, seed)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    num_lists = ceil(min(num_vectors / list_size, len(sample) / 8))
    sc = vectors.sparkSession.sparkContext
    centroids = sc.broadcast(
        balanced_centroids(_augment_to_unit_sphere(sample, max_norm), num_lists, seed)
    )

    def assign_to_lists(batches: Batches) -> Batches:
        for batch in _split_batches(batches, TILE_VECTORS):
            points = _augment_to_unit_sphere(as_matrix(batch["embedding"]), max_norm)
            list_ids, distances = nearest_centroids(points, centroids.value, replicas)
            vector_idx, centroid_rank = np.nonzero(
                distances <= boundary_ratio * distances[:, :1]
            )
            assigned = batch.take(vector_idx).append_column(
                "list_id", pa.array(list_ids[vector_idx, centroid_rank])
            )
            yield assigned.append_column("is_resident", pa.array(centroid_rank == 0))

    schema = f"{valid_df.schema.toDDL()}, list_id long, is_resident boolean"
    postings = materialize(map_batches(valid_df, assign_to_lists, schema), "postings")
    resident_counts = np.zeros(len(centroids.value), np.int64)
    for list_id, count in (
        postings.filter("is_resident").groupBy("list_id").count().collect()
    ):
        resident_counts[list_id] = count
    return IvfIndex(
        postings,
        sc.broadcast(Router(CentroidGraph.over(centroids.value), resident_counts)),
        dimensions,
    )


def _exact_neighbours(index: IvfIndex, queries: np.ndarray, k: int) -> DataFrame:
    """Find the top ``k`` neighbours of a small query set by brute force, using the row index as ``query_id``."""

    def score_batches(batches: Batches) -> Iterator[Hits]:
        for batch in _split_batches(batches, TILE_VECTORS):
            vectors = as_matrix(batch["embedding"])
            yield find_top_k_hits(
                np.arange(len(queries)), queries, batch["vec_id"].to_numpy(), vectors, k
            )

    vectors = index.postings.filter("is_resident").select("vec_id", "embedding")
    partial_hits = map_batches(
        vectors,
        lambda batches: reduce_to_top_k(score_batches(batches), k),
        TOP_K_SCHEMA,
    )
    return merge_top_k(partial_hits, k).select(
        "query_id", explode("vec_ids").alias("vec_id")
    )


def calibrate(
    index: IvfIndex, queries: np.ndarray, k: int, recall: float
) -> SearchParams:
    """Return the smallest search parameters that achieve the target ``recall`` on a small set of ``queries``."""
    router = index.router.value
    ground_truth = index.postings.join(
        broadcast(_exact_neighbours(index, queries, k)), "vec_id"
    )
    query_ids, vec_ids, list_ids = np.array(
        ground_truth.select("query_id", "vec_id", "list_id").collect()
    ).T
    pairs, pair_idx = np.unique([query_ids, vec_ids], axis=1, return_inverse=True)
    beam = max(4 * _MIN_LISTS, k)
    while True:
        ratios = np.full((len(queries), len(router.residents)), np.inf)
        np.put_along_axis(ratios, *router.ratios(queries, beam, k), axis=1)
        required_ratios = np.full(pairs.shape[1], np.inf)
        np.minimum.at(required_ratios, pair_idx.ravel(), ratios[query_ids, list_ids])
        ratio = np.sort(required_ratios)[ceil(recall * len(required_ratios)) - 1]
        if ratio < np.inf or beam >= len(router.residents):
            return SearchParams(beam, float(ratio))
        beam *= 2


def _select_probes(
    index: IvfIndex, queries: DataFrame, params: SearchParams, k: int
) -> DataFrame:
    """Return one row per query and ``list_id`` to probe."""
    router = index.router

    def route_queries(batches: Batches) -> Batches:
        for batch in _split_batches(batches, max(1, (1 << 16) // params.beam)):
            list_ids, ratios = router.value.ratios(
                as_matrix(batch["embedding"]), params.beam, k
            )
            query_idx, centroid_rank = np.nonzero(ratios <= params.ratio)
            yield batch.take(query_idx).append_column(
                "list_id", pa.array(list_ids[query_idx, centroid_rank])
            )

    return map_batches(
        spread(queries, "vec_id"),
        route_queries,
        f"{queries.schema.toDDL()}, list_id long",
    )


def _assign_tiles(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Hash each list's vectors and queries into buckets and assign a ``tile`` to each vector/query bucket pair."""
    vector_buckets = postings.groupBy("list_id").agg(
        F.ceil(F.count("*") / TILE_VECTORS).alias("pages")
    )
    query_buckets = probes.groupBy("list_id").agg(
        F.ceil(F.count("*") / TILE_QUERIES).alias("lanes")
    )
    combined_df = postings.selectExpr(
        "vec_id", "embedding", "list_id", "false AS is_query"
    ).unionByName(probes.selectExpr("*", "true AS is_query"))
    # Safe to broadcast: there is at most one row per centroid, and the centroids already fit in task memory.
    bucketed_df = combined_df.join(
        broadcast(vector_buckets.join(query_buckets, "list_id")), "list_id"
    ).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), IF(is_query, lanes, pages)) AS own",
        "explode(sequence(0L, IF(is_query, pages, lanes) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(list_id, IF(is_query, other, own), IF(is_query, own, other)) AS tile"
    )
    return bucketed_df.selectExpr("vec_id", "embedding", "is_query", tile_expr)


def _score_tiles(batches: Batches, k: int) -> Iterator[Hits]:
    for batch in batches:
        all_ids = batch["vec_id"].to_numpy()
        embeddings = as_matrix(batch["embedding"])
        query_mask = batch["is_query"].to_numpy(zero_copy_only=False)
        for tile in runs(batch["tile"].to_numpy()):
            ids = all_ids[tile]
            vectors = embeddings[tile]
            is_query = query_mask[tile]
            if is_query.any() and not is_query.all():
                yield find_top_k_hits(
                    ids[is_query],
                    vectors[is_query],
                    ids[~is_query],
                    vectors[~is_query],
                    k,
                )


def search(
    index: IvfIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, ranked by inner product.

    ``queries`` has columns ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Scores are computed in double precision, and ties go to the smaller id.

    A query never matches the vector with its own id, and queries that would be invalid for indexing return
    no rows. The search is calibrated to the target ``recall`` on a sample of up to ``calibration_queries``.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    queries = _filter_valid_vectors(queries).filter(
        size("embedding") == index.dimensions
    )
    distinct_df = (
        queries.groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"))
        .select("vec_id", "embedding")
    )
    distinct_df = materialize(distinct_df, "queries")
    sample = bounded_sample(
        distinct_df, "vec_id", calibration_queries, seed=1
    ).toArrow()["embedding"]
    if not len(sample):
        return create_empty_df(queries.sparkSession, _NEIGHBOURS_SCHEMA)

    # Fetch one extra neighbour in case the results include a self-match.
    fetch_k = k + 1
    params = calibrate(index, as_matrix(sample.combine_chunks()), fetch_k, recall)
    tiles = _assign_tiles(
        index.postings,
        materialize(_select_probes(index, distinct_df, params, fetch_k), "probes"),
    )
    partial_hits = map_groups(
        tiles,
        "tile",
        lambda it: reduce_to_top_k(_score_tiles(it, fetch_k), fetch_k),
        TOP_K_SCHEMA,
    )
    hits = merge_top_k(partial_hits, fetch_k).join(
        distinct_df.withColumnRenamed("vec_id", "query_id"), "query_id"
    )
    neighbours_expr = f"slice(filter(arrays_zip(vec_ids, scores), hit -> hit.vec_ids != vec_id), 1, {k})"
    return (
        lookup(queries, hits.drop("query_id"), "embedding", "inner")
        .selectExpr(
            "vec_id AS query_id", f"posexplode({neighbours_expr}) AS (place, hit)"
        )
        .selectExpr(
            "query_id",
            "place + 1 AS rank",
            "hit.vec_ids AS vec_id",
            "hit.scores AS score",
        )
    )
