"""Group near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

Identical fingerprints are first collapsed into one node, so exact duplicates add no work. Nodes are
bucketed by their Golay keys (see ``golay``) and distances are verified within each bucket. Oversized
buckets are split repeatedly using the pigeonhole principle, without losing matches. Each task emits a
spanning forest instead of all matching pairs, and a connected components pass merges the forests.
"""

from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bool_or,
    col,
    explode,
    expr,
    lit,
    when,
)
from xxhash import xxh64_intdigest

from cartlake.frames import union_all
from cartlake.llm.batches import Batches, map_batches, map_groups, spread
from cartlake.llm.corpus import (
    deduplicate_by_id,
    text_bytes,
    unpack_document,
    join_annotations,
)
from cartlake.llm.disk import sparing_disk
from cartlake.llm.golay import MAX_HAMMING_DISTANCE, fuzzy_keys
from cartlake.llm.text_statistics import iter_word_batches
from cartlake.operators.components import component_roots
from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize, materialize_measured

_SEED = 42

# Maximum number of fingerprints in a bucket for pairwise comparison.
BUCKET_LIMIT = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer: the bitwise strict majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. Text shorter than a shingle counts as one; text with no words gives zero.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []

    def add_shingles(shingles) -> int:
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts[:] += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return len(hashes)

    for word_batch in iter_word_batches(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + word_batch
        num_shingles += add_shingles(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        )
    if words and not num_shingles:
        num_shingles = add_shingles([b" ".join(words)])
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of every row."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            simhashes = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(simhashes, pa.int64())
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_batches(texts, hash_batches, "doc_id long, fingerprint long")


def _assign_bucket_keys(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        for rows, keys, is_home in fuzzy_keys(batch["fingerprint"].to_numpy()):
            yield batch.take(rows).append_column("key", pa.array(keys)).append_column(
                "is_home", pa.array(is_home)
            )


def _filter_shared_buckets(entries: DataFrame, bucket_limit: int) -> DataFrame:
    """Keep entries in buckets with candidate pairs, adding a mask of the ``varying`` bits for oversized buckets."""
    bucket_stats = entries.groupBy("key").agg(
        F.count("*").alias("members"),
        bool_or("is_home").alias("has_home"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
    )
    shared = bucket_stats.filter("members > 1 AND has_home")
    bucket_masks = shared.select(
        "key", when(col("members") > bucket_limit, col("varying")).alias("varying")
    )
    # Force a sort-merge join: Spark estimates the entries' size from the smaller input nodes and would broadcast them.
    return lookup(entries, bucket_masks.hint("merge"), "key", "inner")


def _split_oversized_buckets(oversized: DataFrame, num_parts: int) -> DataFrame:
    """Split the varying bits into more parts than the maximum distance, so near-duplicates match on at least one.

    Each new bucket has fewer varying bits and its members are distinct, so repeated splitting terminates.
    """
    bits = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (varying & bit) != 0)"
    mask = f"aggregate(filter(bits, (bit, place) -> place % {num_parts} = part), 0L, (mask, bit) -> mask | bit)"
    exploded = oversized.withColumn("bits", expr(bits)).withColumn(
        "part", explode(lit(list(range(num_parts))))
    )
    key = f"xxhash64(key, part, fingerprint & {mask}) AS key"
    return exploded.selectExpr("fingerprint", "node", key, "is_home")


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Compare each ``is_home`` entry with all later ones in its bucket and yield a spanning forest of the matches."""
    for batch in batches:
        batch = batch.sort_by([("key", "ascending"), ("is_home", "descending")])
        keys = batch["key"].to_numpy()
        simhashes = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        bucket_ends = np.searchsorted(keys, keys, "right")
        rows = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        edges = []
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            matches = rows[
                np.bitwise_count(simhashes[rows] ^ simhashes[rows + offset])
                <= max_distance
            ]
            edges.append(node_indices[np.array([matches, matches + offset])])
            if not len(rows):
                break
        roots = nodes[_find_component_roots(len(nodes), *np.hstack(edges))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def _build_spanning_forest(
    nodes: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return ``node`` to ``root`` edges with the same connected components as the full near-duplicate graph."""
    schema = "fingerprint long, node long, key long, is_home boolean"
    entries = map_batches(spread(nodes, "node"), _assign_bucket_keys, schema)
    candidates = []
    while True:
        shared = _filter_shared_buckets(entries, bucket_limit)
        shared, metrics = materialize_measured(
            shared, "buckets", crowded=F.count("varying")
        )
        candidates.append(shared.filter("varying IS NULL").drop("varying"))
        if not metrics["crowded"]:
            break
        entries = _split_oversized_buckets(
            shared.filter("varying IS NOT NULL"), max_distance + 1
        )
    return map_groups(
        union_all(candidates),
        "key",
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, root long",
    )


def group_fingerprints(
    simhashes: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add ``component_id``, the smallest id in each connected component. Expects one ``fingerprint`` per ``doc_id``."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE or bucket_limit < 2**max_distance:
        raise ValueError(
            f"need a distance from 0 to {MAX_HAMMING_DISTANCE}, and buckets of 2 ** distance or more"
        )
    with sparing_disk(simhashes.sparkSession):
        simhashes = materialize(
            simhashes.select("doc_id", "fingerprint"), "fingerprints"
        )
        nodes = simhashes.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        roots = component_roots(
            _build_spanning_forest(nodes, max_distance, bucket_limit), "node", "root"
        )
    nodes_with_roots = nodes.join(roots.hint("merge"), "node", "left")
    groups = nodes_with_roots.selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return lookup(simhashes, groups.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each ``doc_id`` with its signed ``fingerprint`` and ``component_id``, the smallest id in its group.

    Null, empty and blank texts all have fingerprint zero and so form one group. Rows with a null id are
    dropped and the rest are deduplicated by id (see ``deduplicate_by_id``).
    """
    return group_fingerprints(
        fingerprints(deduplicate_by_id(docs), shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return the document with the smallest id in each group, unchanged (see ``near_duplicate_groups``)."""
    docs = deduplicate_by_id(docs)
    groups = group_fingerprints(fingerprints(docs, shingle_words), max_distance)
    return unpack_document(
        join_annotations(
            docs, groups.filter("doc_id != component_id").select("doc_id"), "anti"
        )
    )
