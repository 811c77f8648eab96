"""Exact inner-product scoring between blocks of queries and vectors, with top-k selection per query."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.llm.batches import Batches, map_groups, run_starts

TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

_MAX_BUFFERED_HITS = 1 << 19
_DOT_PRODUCTS_PER_BLOCK = 1 << 20


class Hits(NamedTuple):
    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def find_top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Hits:
    """Return the top ``k`` of ``vectors`` for each query, including ties.

    Rounding in a matrix product depends on a vector's position, so the product only selects candidates.
    These are rescored by summing in component order, which makes each pair's score deterministic.
    """
    approx_scores = queries @ vectors.T
    kth = max(len(vectors) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        approx_scores >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
    )
    blocks = np.array_split(
        np.arange(len(rows)),
        len(rows) * vectors.shape[1] // _DOT_PRODUCTS_PER_BLOCK + 1,
    )
    scores = [
        np.cumsum(queries[rows[block]] * vectors[columns[block]], axis=1)[:, -1].copy()
        for block in blocks
    ]
    return Hits(query_ids[rows], vec_ids[columns], np.concatenate(scores))


def _build_top_k_batch(hits: list[Hits], k: int) -> pa.RecordBatch:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*hits))
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[run_starts(query_ids[order], vec_ids[order])]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    starts = run_starts(query_ids[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.record_batch(
        {
            "query_id": query_ids[order[starts]],
            "vec_ids": pa.ListArray.from_arrays(offsets, vec_ids[order]),
            "scores": pa.ListArray.from_arrays(offsets, scores[order]),
        }
    )


def reduce_to_top_k(hits: Iterable[Hits], k: int) -> Batches:
    """Buffer a task's hits up to a size limit, yielding the top ``k`` distinct hits per query on each flush."""
    buffer, num_buffered = [], 0
    for hit_batch in hits:
        buffer.append(hit_batch)
        if (num_buffered := num_buffered + len(hit_batch.scores)) >= _MAX_BUFFERED_HITS:
            yield _build_top_k_batch(buffer, k)
            buffer, num_buffered = [], 0
    if buffer:
        yield _build_top_k_batch(buffer, k)


def merge_top_k(partials: DataFrame, k: int) -> DataFrame:
    """Merge partial results into one top-k list per query, ordered by descending score, then ascending id."""

    def to_hits(batch: pa.RecordBatch) -> Hits:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["scores"].value_lengths()
        )
        return Hits(
            query_ids,
            batch["vec_ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )

    return map_groups(
        partials,
        "query_id",
        lambda batches: reduce_to_top_k(map(to_hits, batches), k),
        TOP_K_SCHEMA,
    )
