"""Test SimHash fingerprints against a reference implementation and groups against an all-pairs comparison."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from cartlake.frames import create_report_df
from cartlake.llm.golay import fuzzy_keys, near_codewords
from cartlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    make_docs_with_edge_case_ids,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def defined_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_groups(fingerprints: list[int], max_distance: int = 3) -> dict:
    bits = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return dict(enumerate(labels.tolist()))


def flip_random_bits(rng: Random, bits: int, count: int, among: int = 64) -> int:
    return bits ^ sum(
        1 << bit * (64 // among) for bit in rng.sample(range(among), count)
    )


def test_fingerprint_matches_reference_across_chunk_boundaries():
    gap = " " * 300_000
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(Random(1), 45_000),
        f"a{gap}b",
        f"a{gap}b{gap}c{gap}d",
    ]:
        assert fingerprint((text or "").encode(), 3) == defined_fingerprint(text)


def test_near_codewords_include_nearest_codeword_of_each_one_bit_neighbour():
    segments = np.random.default_rng(1).integers(1 << 23, size=3000)
    codewords = near_codewords(segments)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for bit in range(23):
        assert (
            (codewords == near_codewords(segments ^ 1 << bit)[:, :1]).any(axis=1).all()
        )


@pytest.mark.parametrize(
    "centre", [0, -1, *(signed(Random(seed).getrandbits(64)) for seed in range(6))]
)
def test_fingerprints_within_hamming_distance_three_collide_on_home_key(centre):
    error_masks = (
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    )
    fingerprints = centre ^ np.array(list(map(signed, error_masks)))
    has_collision = np.zeros(len(fingerprints), bool)
    for rows, keys, is_home in fuzzy_keys(fingerprints):
        has_collision[
            rows[(keys == keys[0]) | is_home & np.isin(keys, keys[rows == 0])]
        ] = True
    assert has_collision.all()


def test_unrelated_fingerprints_rarely_collide():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, size=20_000)
    keys, is_home = (
        np.concatenate(part) for part in list(zip(*fuzzy_keys(fingerprints)))[1:]
    )
    assert np.isin(keys[~is_home], keys[is_home]).sum() < 20


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(3, 512), (3, 24), (1, 24)])
def test_groups_match_brute_force(spark, max_distance, bucket_limit):
    rng = Random(3)
    chain = [rng.getrandbits(64)]
    while len(chain) < 150:
        chain.append(
            flip_random_bits(rng, chain[-1], rng.choice([1, 2, 3, 3, 3, 3, 4]))
        )
    centre = rng.getrandbits(64)
    dense_cluster = [
        flip_random_bits(rng, centre, rng.randint(1, 6), among=32) for _ in range(700)
    ]
    fingerprints = list(
        map(signed, [*chain, *dense_cluster, *[centre] * 300, 0, 0, 7, 2**64 - 1])
    )
    rng.shuffle(fingerprints)
    fingerprints_df = create_report_df(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    groups = group_fingerprints(fingerprints_df, max_distance, bucket_limit)
    assert collect_by_doc_id(groups, "component_id") == brute_force_groups(
        fingerprints, max_distance
    )


def test_groups_exact_and_near_duplicates(spark):
    rng = Random(4)
    article = generate_text(rng, 3000)
    texts = [
        article,
        generate_text(rng, 3000),
        article.replace("ka", "KA"),
        article + " one more",
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = list(map(defined_fingerprint, texts))
    expected = brute_force_groups(fingerprints)
    groups = collect_by_doc_id(
        near_duplicate_groups(corpus(spark, texts)), "fingerprint", "component_id"
    )
    assert groups == {
        doc_id: (fingerprints[doc_id], group) for doc_id, group in expected.items()
    }
    members = defaultdict(list)
    for doc_id, group in expected.items():
        members[group].append(doc_id)
    assert [group for group in members.values() if len(group) > 1] == [
        [0, 2, 3],
        [4, 5, 6, 7, 8],
    ]


def test_keeps_one_full_row_per_group_with_edge_case_ids(spark):
    docs = make_docs_with_edge_case_ids(spark, "some words that repeat")
    assert drop_near_duplicates(docs).collect() == docs.filter("doc_id = 1").take(1)
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError):
        near_duplicate_groups(corpus(spark, ["text"]), max_distance=4)


def test_bucket_entries_are_never_broadcast(spark, written_plans):
    group_fingerprints(
        spark.range(50).selectExpr("id AS doc_id", "xxhash64(id) AS fingerprint")
    )
    (plan,) = written_plans("/buckets-")
    assert "Broadcast" not in plan


def test_edges_and_groups_are_never_broadcast(spark, written_plans):
    groups = group_fingerprints(
        spark.range(6).selectExpr("id AS doc_id", "id AS fingerprint")
    )
    plans = [
        *written_plans("/edges-"),
        groups._jdf.queryExecution().executedPlan().toString(),
    ]
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
