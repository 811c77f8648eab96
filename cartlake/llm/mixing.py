"""Mixing sources to target weights, into shuffled shards, with built-in DataFrame operations only.

Each source's documents are put in a seeded random order and read round and round until the source has
its target of words. That stream is cut into blocks of whole documents. A splitting tree decides how many
blocks of each source every shard gets, a permutation decides which, and each shard is then shuffled on
its own. Until that last step only ids and sizes move, and a large source simply spans many tasks.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from cartlake.llm.corpus import (
    deduplicate_by_id,
    unpack_document,
    join_annotations,
    word_count,
)
from cartlake.llm.splitting_tree import allocate_quotas
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import with_running_total
from cartlake.sources.scratch import materialize, materialize_measured

_SHARD_WORDS = 1 << 23
_MIN_SHARDS = 32
# A prime above any number of blocks, so that multiplying by it permutes them.
_PRIME = 10**18 + 3
# How many documents beside a source's cut are tried for the words by which the cut misses the target.
_CORRECTION_STEPS = 1024


class MixPlan(NamedTuple):
    """A plan for mixing.

    ``documents`` has a row for every ``doc_id``: its ``source`` and ``size``, its source's ``source_size``
    and ``target``, its number of ``copies`` and the words ``taken`` with them. ``copies`` has a row for
    each ``doc_id`` and ``epoch`` that is taken, with its ``shard``, which is below ``shards``.
    """

    documents: DataFrame
    copies: DataFrame
    shards: int
    seed: int


def _source_key() -> Column:
    """A key that, unlike ``source``, also matches where that is null."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """The ``doc_id``, ``source`` and ``size`` in words of each document, stored for ``plan_mix``.

    A null text has no words. Rows without an id are left out, and rows that share one are one document
    (see ``one_row_per_id``).
    """
    sizes = deduplicate_by_id(docs).select(
        "doc_id", col("source").cast("string"), word_count().alias("size")
    )
    return materialize(sizes, "sizes")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Share a budget by weight. What a source cannot supply is shared again among the others."""
    supply = col("source_size") * float(max_epochs)
    weight = col("weight")
    is_spent = lit(False)
    target = lit(0.0)
    level = -1.0
    while True:
        given, open_weight = sources.agg(
            F.sum(when(is_spent, supply)), F.sum(when(~is_spent, weight))
        ).first()
        if not open_weight or (budget - (given or 0)) / open_weight <= level:
            return sources.withColumn("target", target)
        level = (budget - (given or 0)) / open_weight
        is_spent = weight * level > supply
        target = least(supply, weight * level)


def _order_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Each document's ``place`` in line, its source's words ``before`` it, and its number of ``epochs``.

    Those are the times that the stream passes the document's middle before it reaches the target.
    """
    order = ["source_key", xxhash64("doc_id", lit(seed)), "doc_id"]
    in_order = with_running_total(
        sizes.filter("size > 0").drop("source"), order, "size"
    ).selectExpr(
        "source_key",
        "doc_id",
        "size",
        "place",
        "bigint(running_total) - size AS before",
    )
    beginnings = (
        in_order.groupBy("source_key")
        .agg(F.min("before").alias("beginning"))
        .join(sources, "source_key")
    )
    line = lookup(in_order, beginnings, "source_key", "inner").withColumn(
        "before", expr("before - beginning")
    )
    return materialize(
        line.withColumn(
            "epochs", expr("ceil((target - before - size / 2) / source_size)")
        ),
        "line",
    )


def _compute_copy_corrections(line: DataFrame) -> DataFrame:
    """The documents whose ``change`` of one copy makes up for a long document at a source's cut.

    A source that is short walks on from its cut and takes each document that fits the gap. One that is
    over walks back, and returns each that fits the excess.
    """
    cuts = line.groupBy("source_key").agg(
        expr("max(target) - sum(epochs * size) AS gap"),
        expr("min(place) + count_if(epochs > floor(target / source_size)) AS cut"),
    )
    nearby = (
        lookup(line, cuts, "source_key", "inner")
        .withColumn("steps", expr("IF(gap > 0, place - cut, cut - 1 - place)"))
        .filter(col("steps").between(0, _CORRECTION_STEPS))
        .groupBy("source_key", "gap")
        .agg(expr("array_sort(collect_list(struct(steps, size, doc_id))) AS walk"))
    )
    fitting = """aggregate(walk, named_struct('room', abs(gap), 'ids', CAST(array() AS array<long>)),
        (so_far, doc) -> IF(doc.size > so_far.room, so_far,
            named_struct('room', so_far.room - doc.size, 'ids', array_append(so_far.ids, doc.doc_id)))).ids"""
    return nearby.selectExpr(
        f"explode({fitting}) AS doc_id", "IF(gap > 0, 1, -1) AS change"
    )


def _explode_copies(line: DataFrame, block_words: int) -> DataFrame:
    """Each copy that is taken, and the block it starts in. Copies that fill a gap join the last block."""
    return (
        line.join(_compute_copy_corrections(line), "doc_id", "left")
        .withColumn("epochs", expr("epochs + coalesce(change, 0)"))
        .filter("epochs > 0")
        .selectExpr("*", "explode(sequence(0L, epochs - 1)) AS epoch")
        .selectExpr(
            "*",
            f"least((epoch * source_size + before) div {block_words}, blocks - 1) AS block",
        )
        .select("source_key", "block", "doc_id", "epoch")
    )


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    quotas = sources.select("source_key", "blocks")
    leaves = lookup(
        allocate_quotas(quotas, shards, seed),
        quotas.withColumnRenamed("blocks", "quota"),
        "source_key",
    )
    slots = leaves.selectExpr(
        "source_key",
        "shard",
        "quota",
        "explode(sequence(slot, slot + blocks - 1)) AS slot",
    )
    permuted = f"pmod(CAST(slot AS decimal(18)) * {_PRIME}BD + xxhash64(source_key, {seed}), quota)"
    return slots.selectExpr("source_key", f"bigint({permuted}) AS block", "shard")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times all words in ``document_sizes``, by a ``weight`` per ``source``.

    No document is taken more than ``max_epochs`` times, the numbers of copies within a source differ by
    at most one, and a source usually misses its target by less than one of its short documents, at worst
    by half a long one. Null is a source like any other. Nothing is taken of documents without words, or of
    sources without a positive weight; several weights of one source add up. The plan depends on the rows
    and ``seed``, not on their partitioning.
    """
    sizes = sizes.select("doc_id", "source", "size", _source_key())
    weighed = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weighed, "source_key", "left")
    )
    totals, seen = materialize_measured(
        totals.withColumn("weight", greatest("weight", lit(0.0))),
        "sources",
        words=F.sum("source_size"),
    )
    budget = share * (seen["words"] or 0)
    shards = shards or max(_MIN_SHARDS, ceil(budget / _SHARD_WORDS))
    sources = _allocate_budget(totals, budget, max_epochs).withColumn(
        "blocks", F.ceil(col("target") / block_words)
    )

    blocks = materialize(_assign_blocks_to_shards(sources, shards, seed), "blocks")
    placed = _explode_copies(_order_documents(sizes, sources, seed), block_words).join(
        blocks, ["source_key", "block"]
    )
    copies = placed.select("doc_id", "epoch", "shard")
    counted = sizes.join(copies.groupBy("doc_id").count(), "doc_id", "left")
    documents = lookup(counted, sources, "source_key").selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "nvl(count, 0) copies",
        "nvl(count, 0) * size taken",
    )
    return MixPlan(documents, copies, shards, seed)


def apply_mix_plan(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """The rows that a plan takes, unchanged and as often as it takes them. Each partition is one shard."""
    copies = join_annotations(deduplicate_by_id(docs), mix.copies, "inner")
    sharded = copies.repartitionById(mix.shards, col("shard").cast("int"))
    return unpack_document(
        sharded.sortWithinPartitions(
            xxhash64("doc_id", "epoch", lit(mix.seed)), "doc_id"
        )
    )
