"""Exact product co-occurrence counts that avoid self-joining the largest baskets.

Generating all product pairs is quadratic in basket size. As in prefix filtering for set-similarity
joins, each product's largest basket is therefore excluded from pair generation and only probed for
candidate pairs found in other baskets. A basket larger than all others generates no pairs, and the
remaining baskets are split into tiles to spread the join across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, xxhash64

from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize

# Approximate number of products per tile. One task joins a tile to the rest of its basket.
TILE_WIDTH = 256


def with_basket_stats(items: DataFrame) -> DataFrame:
    """Add the statistics this module needs to distinct (``order_id``, ``product_id``) rows.

    Adds ``basket_size`` per order and, per product, the number of ``baskets``, the ``link_weight``
    (total co-occurrences), and the size and id of its largest basket (``largest_size``, ``largest_order``).
    """
    basket_sizes = items.groupBy("order_id").agg(count("*").alias("basket_size"))
    items_with_size = lookup(items, basket_sizes, "order_id", "inner")
    product_stats = items_with_size.groupBy("product_id").agg(
        expr("count(*) AS baskets"),
        expr("sum(basket_size - 1) AS link_weight"),
        expr("max(basket_size) AS largest_size"),
        expr("max(struct(basket_size, order_id)).order_id AS largest_order"),
    )
    return lookup(items_with_size, product_stats, "product_id", "inner")


def _exclude_largest_baskets(items: DataFrame) -> DataFrame:
    return items.filter("order_id != largest_order AND basket_size > 1")


def _alias_pair_side(items: DataFrame, name: str, *more: str) -> DataFrame:
    return items.selectExpr(
        "order_id",
        f"product_id AS product_{name}",
        f"baskets AS baskets_{name}",
        f"largest_order AS largest_{name}",
        *more,
    )


def _join_within_baskets(left: DataFrame, right: DataFrame, *carried: str) -> DataFrame:
    """Join ``left`` (side ``a``) to ``right`` (side ``b``) by order, keeping the ``carried`` columns of ``right``.

    ``left`` is hashed into tiles, and ``right`` is replicated only to non-empty tiles.
    """
    tile_expr = f"pmod(xxhash64(product_id), ceil(basket_size / {TILE_WIDTH})) AS tile"
    tiled = _alias_pair_side(left, "a", tile_expr)
    replicated = lookup(
        _alias_pair_side(right, "b", *carried),
        tiled.select("order_id", "tile").distinct(),
        "order_id",
        "inner",
    )
    return tiled.join(replicated, ["order_id", "tile"])


def repeated_pairs(items: DataFrame) -> DataFrame:
    """Return pairs (``product_a`` < ``product_b``) whose co-occurrence count, ``together``, is at least 2.

    No pair is missed, because its smallest shared basket cannot be the largest basket of either product.
    """
    pruned = _exclude_largest_baskets(items)
    pair_columns = [
        f"{name}_{side}" for name in ("product", "baskets", "largest") for side in "ab"
    ]
    pairs = (
        _join_within_baskets(pruned, pruned)
        .filter("product_a < product_b")
        .groupBy(*pair_columns)
        .count()
    )
    for basket_side, product_side in ("ab", "ba"):
        keys = [f"largest_{basket_side}", f"product_{product_side}"]
        membership = items.selectExpr(
            f"order_id AS {keys[0]}",
            f"product_id AS {keys[1]}",
            f"1 AS in_{basket_side}",
        )
        pairs = lookup(pairs, membership, keys)
    # Avoid double counting when both products have the same largest basket.
    count_expr = "count + coalesce(in_a, 0) + coalesce(in_b, 0) - int(largest_a = largest_b) AS together"
    pair_counts = pairs.selectExpr(
        "product_a", "product_b", count_expr, "baskets_a", "baskets_b"
    )
    return pair_counts.filter("together >= 2")


def _group_equivalent_products(items: DataFrame) -> DataFrame:
    """Group products that appear in exactly the same baskets.

    Returns each product with its group's representative (``leader``, the lowest id) and size (``twins``).
    """
    hash_sums = (
        F.sum(xxhash64(lit(salt), "order_id").cast("decimal(28)")) for salt in range(2)
    )
    signatures = items.groupBy("product_id").agg(struct(*hash_sums).alias("signature"))
    groups = signatures.groupBy("signature").agg(
        F.min("product_id").alias("leader"), count("*").alias("twins")
    )
    return lookup(signatures, groups, "signature", "inner").drop("signature")


def neighbour_counts(items: DataFrame) -> DataFrame:
    """Count each product's distinct ``neighbours``: those in its largest basket plus those only in its others.

    Products with identical basket sets have the same count and always co-occur, so only one
    representative per group is joined, weighted by the group size.
    """
    product_groups = materialize(_group_equivalent_products(items), "twins")
    representatives = lookup(
        items, product_groups.filter("product_id = leader"), "product_id", "inner"
    )
    pairs = _join_within_baskets(
        _exclude_largest_baskets(representatives), representatives, "twins"
    )
    pairs = pairs.select("product_a", "largest_a", "product_b", "twins").distinct()
    membership = representatives.selectExpr(
        "order_id AS largest_a", "product_id AS product_b"
    )
    outside_largest = lookup(pairs, membership, membership.columns, "left_anti").select(
        "product_a", "twins"
    )
    in_largest = representatives.filter("order_id = largest_order").selectExpr(
        "leader", "largest_size - 1 AS found"
    )
    counts = (
        in_largest.union(outside_largest)
        .groupBy("leader")
        .agg(F.sum("found").alias("neighbours"))
    )
    return lookup(product_groups, counts, "leader", "inner").select(
        "product_id", "neighbours"
    )
