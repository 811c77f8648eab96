"""Tests for mixing targets against hand-computed values, and for the splitting tree's distribution."""

from collections import Counter, defaultdict
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from cartlake.frames import create_report_df
from cartlake.llm.mixing import document_sizes, apply_mix_plan, plan_mix
from cartlake.llm.recipe import plan_training_mix
from cartlake.llm.splitting_tree import allocate_quotas, hypergeometric
from tests.llm.corpora import (
    collect_by_doc_id,
    plan_uses_python,
    make_docs_with_edge_case_ids,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    ("pool", "marked", "drawn"),
    [(10, 4, 5), (9, 8, 6), (5, 5, 0), (40_000, 15_000, 20_000)],
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, drawn):
    size_cols = (lit(size).cast("long") for size in (pool, marked, drawn))
    samples = spark.range(2000).select(
        hypergeometric(*size_cols, col("id"), lambda count: count)
    )
    samples = np.array(samples.collect()).ravel()
    success_rate = marked / pool
    variance = drawn * success_rate * (1 - success_rate) * (pool - drawn) / (pool - 1)
    assert samples.mean() == pytest.approx(
        drawn * success_rate, abs=4 * (variance / 2000) ** 0.5
    )
    assert samples.var() == pytest.approx(variance, rel=0.12)
    for count in range(drawn + 1 if pool < 100 else 0):
        probability = (
            comb(marked, count) * comb(pool - marked, drawn - count) / comb(pool, drawn)
        )
        assert (samples == count).mean() == pytest.approx(
            probability, abs=0.04 if probability else 0
        )


@pytest.mark.parametrize(
    ("sizes", "shards", "spread"),
    [([900, 300, 7, 1, 0], 21, 1), ([3] * 600, 5, 3), ([4], 1, 0)],
)
def test_allocate_quotas_assigns_each_slot_once_and_balances_shards(
    spark, sizes, shards, spread
):
    quotas = {str(i): size for i, size in enumerate(sizes)}
    leaves = allocate_quotas(
        create_report_df(spark, quotas.items(), "source_key string, blocks long"),
        shards,
        seed=0,
    )
    slots, shard_sizes = defaultdict(list), Counter()
    for leaf in leaves.collect():
        slots[leaf.source_key] += range(leaf.slot, leaf.slot + leaf.blocks)
        shard_sizes[leaf.shard] += leaf.blocks
    assert all(
        sorted(slots[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert (
        set(shard_sizes) == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= spread
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The weights are 1, 2, 3, 1. Of 1,000 words, "b" is capped at 30; "a" exceeds its cap only after redistribution.
    word_counts = {"Z": 500, "a": 100, "b": 10, None: 390}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(word_counts.items())
    ]
    plan = plan_training_mix(
        create_report_df(spark, [*rows, (4, None, "b"), (5, " \n", None)], DOCS_SCHEMA)
    )
    assert collect_by_doc_id(
        plan.documents, "size", "source_size", "target", "taken"
    ) == {
        0: (500, 500, 335.0, 500),
        1: (100, 100, 300.0, 300),
        2: (10, 10, 30.0, 30),
        3: (390, 390, 335.0, 390),
        4: (0, 10, 30.0, 0),
        5: (0, 390, 335.0, 0),
    }


def test_mix_meets_targets_and_shuffles_shards_regardless_of_partitioning(
    spark, capsys
):
    rng = Random(1)
    sources = rng.choices(["hot", "small", "unweighted", None], [12, 1, 2, 5], k=1500)
    docs = create_report_df(
        spark,
        [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    weights = create_report_df(
        spark,
        [("hot", 1.0), ("small", 1.0), (None, 2.0)],
        "source string, weight double",
    )

    def build_plan(n_partitions: int):
        return plan_mix(
            document_sizes(docs.repartition(n_partitions)),
            weights,
            shards=5,
            block_words=100,
        )

    def collect_mixed_rows(plan) -> list:
        return (
            apply_mix_plan(docs, plan)
            .withColumn("shard", spark_partition_id())
            .collect()
        )

    plan = build_plan(2)
    source_stats_df = plan.documents.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    stats_by_source = {source: stats for source, *stats in source_stats_df.collect()}
    assert all(
        abs(sampled_words - target) <= 20
        for target, sampled_words, _, _ in stats_by_source.values()
    )
    expected_copy_ranges = {
        "hot": [0, 1],
        "small": [3, 3],
        "unweighted": [0, 0],
        None: [2, 3],
    }
    assert {
        source: stats[2:] for source, stats in stats_by_source.items()
    } == expected_copy_ranges

    rows = collect_mixed_rows(plan)
    assert Counter(row.doc_id for row in rows) == +Counter(
        collect_by_doc_id(plan.documents, "copies")
    )
    for shard in range(5):
        shard_sources = [row.source for row in rows if row.shard == shard]
        assert len(shard_sources) == pytest.approx(len(rows) / 5, rel=0.15)
        assert sum(
            prev != curr for prev, curr in zip(shard_sources, shard_sources[1:])
        ) > 0.4 * len(shard_sources)
    assert rows == collect_mixed_rows(build_plan(7))
    assert not plan_uses_python(apply_mix_plan(docs, plan), capsys)


def test_short_documents_fill_target_when_long_document_crosses_cutoff(spark):
    sizes = [1000] * 3 + [10] * 600
    rows = [
        (1000 * source + n, str(source), size)
        for source in range(24)
        for n, size in enumerate(sizes)
    ]
    weights = create_report_df(
        spark,
        [(str(source), 1.0) for source in range(24)],
        "source string, weight double",
    )
    plan = plan_mix(
        create_report_df(spark, rows, "doc_id long, source string, size long"),
        weights,
        1.5,
        block_words=100,
    )
    source_stats_df = plan.documents.groupBy("source").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert {tuple(row[1:]) for row in source_stats_df.collect()} == {(13_500, 1, 2)}


def test_handles_edge_case_ids_column_collisions_and_empty_input(spark):
    docs = make_docs_with_edge_case_ids(spark, "two words").withColumn(
        "source", lit("only")
    )
    mixed_df = apply_mix_plan(docs, plan_training_mix(docs))
    assert collect_by_doc_id(mixed_df, "text", "shard") == dict.fromkeys(
        [1, 2], ("two words", "extra")
    )
    assert mixed_df.columns == docs.columns
    empty_docs = create_report_df(spark, [], DOCS_SCHEMA)
    assert apply_mix_plan(empty_docs, plan_training_mix(empty_docs)).collect() == []
