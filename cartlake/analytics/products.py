"""Market basket analysis: product pairs, co-purchase PageRank and frequent category itemsets.

A basket is the set of distinct products among an order's current items, regardless of quantity.
"""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, expr, lit

from cartlake.analytics.subjects import get_ordered_products
from cartlake.entities import CATEGORY
from cartlake.frames import create_empty_df
from cartlake.operators.baskets import (
    with_basket_stats,
    neighbour_counts,
    repeated_pairs,
)
from cartlake.operators.joins import lookup
from cartlake.operators.merge import with_surrogate_keys
from cartlake.parallel import run_together
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, materialize_measured

DAMPING_FACTOR = 0.85
# Checkpoint scores at this interval to limit query plan size and recomputation after a failure.
ITERATIONS_PER_CHECKPOINT = 4


def _get_basket_items(extracts: Extracts) -> DataFrame:
    return materialize(get_ordered_products(extracts).distinct(), "members")


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("order_id").distinct().count()


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift for cross-selling.

    Returns one row per pair, with the lower id first. Baskets of all sizes are included. Confidence is
    the fraction of one product's baskets that contain the other; a lift above 1 means the pair
    co-occurs more often than expected by chance.
    """
    items = _get_basket_items(Extracts(spark, data_dir))
    items_with_stats, total_baskets = run_together(
        spark,
        lambda: materialize(with_basket_stats(items), "described"),
        lambda: _count_baskets(items),
    )
    return repeated_pairs(items_with_stats).selectExpr(
        "*",
        "together / baskets_a AS confidence_ab",
        "together / baskets_b AS confidence_ba",
        f"double(together) * {total_baskets} / (double(baskets_a) * baskets_b) AS lift",
    )


def _build_hub_edges(basket_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build the edges of a bipartite product-hub graph that represents the co-purchase graph.

    Each order is a hub. Products send their rank contribution to their hubs and receive each hub's
    total, so product pairs are never enumerated and an iteration is linear in the number of items.
    An extra hub per product, with a negative id and weight, cancels the product's self-contribution.
    """
    keyed_items = lookup(
        basket_items, products.select("product_id", "product"), "product_id", "inner"
    )
    order_edges = keyed_items.selectExpr(
        "product", "link_weight", "order_id AS hub", "1L AS weight"
    )
    return order_edges.union(
        products.selectExpr("product", "link_weight", "-product", "-baskets")
    )


def _page_rank(basket_items: DataFrame, iterations: int) -> DataFrame:
    """Compute each product's PageRank ``score``. Requires basket stats and positive integer order ids."""
    unique_products = basket_items.filter("order_id = largest_order").select(
        "product_id", "baskets", "link_weight"
    )
    keyed_products = with_surrogate_keys(
        unique_products, "product", ["product_id"], above=0
    )
    products, metrics = materialize_measured(
        keyed_products, "products", count=count("*")
    )
    # Apply the joins' implicit null filters up front so all iterations have identical scans and reuse shuffles.
    edges = materialize(_build_hub_edges(basket_items, products), "spokes").filter(
        "product IS NOT NULL AND hub IS NOT NULL"
    )
    uniform_score = 1 / max(metrics["count"], 1)
    hub_total = expr("sum(score / link_weight) AS poured")
    score = (
        (1 - DAMPING_FACTOR) * uniform_score
        + DAMPING_FACTOR * expr("sum(weight * poured)")
    ).alias("score")
    scores = products.select("product", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        hubs = lookup(edges, scores, "product", "inner").groupBy("hub").agg(hub_total)
        # A hub has at most one edge per product, so its total stays in the partition where it was aggregated.
        scores = edges.join(hubs, "hub").groupBy("product").agg(score)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return scores.join(products, "product").select("product_id", "score")


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph.

    An edge's weight is the number of orders containing both products. Returns one row per connected
    product, with its number of distinct ``neighbours`` and its weighted PageRank; the scores sum to 1.
    """
    items = _get_basket_items(Extracts(spark, data_dir))
    # Replace string ids with integer surrogate keys, since the default iterations shuffle each id 40 times.
    multi_item_orders = items.groupBy("order_id").count().filter("count > 1")
    keyed_items = lookup(
        items,
        with_surrogate_keys(multi_item_orders, "number", ["order_id"], above=0),
        "order_id",
        "inner",
    )
    keyed_items = materialize(
        keyed_items.selectExpr("number AS order_id", "product_id"), "numbered"
    )
    items_with_stats = materialize(with_basket_stats(keyed_items), "linked")
    return neighbour_counts(items_with_stats).join(
        _page_rank(items_with_stats, iterations), "product_id"
    )


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Mine frequent category itemsets of any size from orders using FP-Growth.

    Returns one row per itemset that occurs in at least ``min_baskets`` orders and at least
    ``min_support`` of all orders with a known category, with its sorted categories, count and support.
    """
    extracts = Extracts(spark, data_dir)
    categories = extracts.current("product", CATEGORY).dropna()
    items = lookup(get_ordered_products(extracts), categories, "product_id", "inner")
    order_categories = materialize(
        items.select("order_id", CATEGORY).distinct(), "members"
    )
    total_baskets = _count_baskets(order_categories)
    min_count = max(min_baskets, ceil(min_support * total_baskets))
    # An infrequent category cannot be in a frequent itemset, so prune it before collecting baskets.
    frequent_categories = (
        order_categories.groupBy(CATEGORY).count().filter(col("count") >= min_count)
    )
    orders = lookup(
        order_categories, frequent_categories, CATEGORY, "left_semi"
    ).groupBy("order_id")
    category_lists = orders.agg(collect_list(CATEGORY).alias("items")).drop("order_id")
    baskets, metrics = materialize_measured(category_lists, "baskets", count=count("*"))
    if metrics["count"]:
        # FPGrowth rounds the support threshold up to a whole count; subtracting 0.5 keeps that count exact.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / metrics["count"])
            .fit(baskets)
            .freqItemsets
        )
    else:
        itemsets = create_empty_df(spark, "items array<string>, freq bigint")
    return itemsets.selectExpr(
        "sort_array(items) AS categories",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {total_baskets} AS support",
    )
