"""Allocate exact block quotas to shards, simulating a global shuffle using only counts.

Each tree node is a range of shards with a block count per source. If those blocks were shuffled and
split in two, the left half's counts would follow the multivariate hypergeometric distribution. We
sample from that distribution one source at a time, then split both halves recursively.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

# Approximate number of sources per tree. Additional sources use separate trees over the same shards.
_SOURCES_PER_TREE = 256
_LEVELS_PER_STAGE = 4


def hypergeometric(
    population: Column,
    successes: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample a hypergeometric count using ``seed`` and return ``finish`` applied to it.

    The count is the number of ``successes`` among ``draws`` items taken from ``population``. Uses the
    Gumbel-max trick: iterate over the possible counts, updating the log probability, and take the argmax
    after adding Gumbel noise. Counts over ten standard deviations from the mean could never be selected.
    """
    mean = successes / population * draws
    radius = 10 * sqrt(mean) + 20
    lower = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper = least(successes, draws, ceil(mean + radius))

    def make_candidate(score: Column, count: Column) -> Column:
        return struct(score.alias("score"), count.alias("marked"))

    def update_best(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        best = greatest(
            acc.best, make_candidate(acc.log_chance - ln(-ln(uniform)), count)
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        return struct(
            (acc.log_chance + ln(pmf_ratio)).alias("log_chance"), best.alias("best")
        )

    initial = struct(
        lit(0.0).alias("log_chance"),
        make_candidate(lit(float("-inf")), lower).alias("best"),
    )
    return aggregate(
        sequence(lower, upper),
        initial,
        update_best,
        lambda acc: finish(acc.best.marked),
    )


def _left_counts(seed: Column) -> Column:
    """Sample how many of a node's ``left_blocks`` come from each source."""

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return struct(
            population.alias("pool"), draws.alias("wanted"), counts.alias("counts")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            return make_state(
                acc.pool - quota.blocks,
                acc.wanted - count,
                array_append(acc.counts, count),
            )

        return hypergeometric(
            acc.pool,
            quota.blocks,
            acc.wanted,
            xxhash64(seed, quota.source_key),
            update_state,
        )

    initial = make_state(col("blocks"), col("left_blocks"), array().cast("array<long>"))
    return aggregate("quotas", initial, sample_source, lambda acc: acc.counts)


_HALVES = """inline(array(
    struct(shard, left_shards AS shards, zip_with(quotas, left_counts, (quota, left) ->
        named_struct('source_key', quota.source_key, 'slot', quota.slot, 'blocks', left)) AS quotas),
    struct(shard + left_shards AS shard, shards - left_shards AS shards, zip_with(quotas, left_counts,
        (quota, left) -> named_struct(
            'source_key', quota.source_key, 'slot', quota.slot + left, 'blocks', quota.blocks - left)) AS quotas)
))"""


def allocate_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute each ``source_key``'s ``blocks`` count across ``num_shards`` evenly sized shards.

    A source's blocks occupy consecutive slots starting at 0. Each output row assigns ``blocks`` slots,
    starting at ``slot``, to a ``shard``, so every slot belongs to exactly one shard.
    """
    quotas = quotas.filter("blocks > 0")
    tree_id = pmod(
        xxhash64("source_key"), quotas.count() // _SOURCES_PER_TREE + 1
    ).alias("tree")
    quota = struct("source_key", lit(0).cast("long").alias("slot"), "blocks")
    roots = quotas.groupBy(tree_id).agg(array_sort(collect_list(quota)).alias("quotas"))
    nodes = roots.selectExpr(
        "tree", "0L AS shard", f"{num_shards}L AS shards", "quotas"
    )

    node_seed_sql = f"xxhash64(tree, shard, shards, {seed})"
    left_counts = _left_counts(expr(node_seed_sql))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.selectExpr(
                "*", "aggregate(quotas.blocks, 0L, (sum, more) -> sum + more) AS blocks"
            )
            .selectExpr("*", "shards div 2 AS left_shards")
            .selectExpr(
                "*",
                f"(blocks * left_shards + pmod({node_seed_sql}, shards)) div shards AS left_blocks",
            )
            .withColumn("left_counts", left_counts)
            .selectExpr("tree", _HALVES)
            .withColumn("quotas", expr("filter(quotas, quota -> quota.blocks > 0)"))
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, nodes.sparkSession.sparkContext.defaultParallelism)
            )
    return nodes.selectExpr("shard", "inline(quotas)")
