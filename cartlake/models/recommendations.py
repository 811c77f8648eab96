"""Recommend products using item-to-item collaborative filtering on purchase history.

A candidate's score is its share of all purchases plus its highest affinity to any product the person
has purchased. Each product has a ranked list of related products, and a global bestseller list applies
to everyone. Only already purchased products are excluded, so reading each list to a depth of N plus
the person's product count gives their exact top N without scoring the full catalog.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from cartlake.analytics.subjects import get_ordered_products, people
from cartlake.entities import PERSON_ID, PURCHASED_AT
from cartlake.frames import union_all
from cartlake.models.holdout import HOLDOUT_START, is_before
from cartlake.operators.baskets import with_basket_stats, repeated_pairs
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import with_group_row_numbers
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize_measured

# Added to the buyer count to shrink the affinities of rarely purchased products.
SMOOTHING = 5

# Every person joins to the first bestseller page, so this hot key is salted across this many buckets.
BESTSELLER_SALT_BUCKETS = 1024

# Approximate number of candidates aggregated per task.
CANDIDATES_PER_TASK = 250_000

# Columns that identify a ranked list. The bestseller list has no source product.
LIST_KEY = ["source", "is_bestsellers"]
_BESTSELLER_KEY_EXPRS = ("'' AS source", "true AS is_bestsellers")


def _affinities(basket_items: DataFrame) -> DataFrame:
    """Compute the smoothed share of each ``source`` product's buyers who also bought each other product.

    A person's full purchase history is one basket. A pair needs at least two buyers, so a single very
    large history creates no affinities on its own and is never expanded into pairs.
    """
    both_directions = (
        "stack(2, product_a, baskets_a, product_b, product_b, baskets_b, product_a)"
    )
    pairs = repeated_pairs(basket_items).selectExpr(
        "together", f"{both_directions} AS (source, buyers, product_id)"
    )
    return pairs.selectExpr(
        "source", "product_id", f"together / (buyers + {SMOOTHING}) AS affinity"
    )


def _ranked_lists(basket_items: DataFrame, purchase_count: int) -> DataFrame:
    """Build the related-product and bestseller lists, with each entry's ``score`` and rank (``place``)."""
    popularity = basket_items.groupBy("product_id").agg(
        expr(f"count(*) / {purchase_count} AS share")
    )
    related = lookup(_affinities(basket_items), popularity, "product_id", "inner")
    entries = [
        related.selectExpr(
            "source",
            "false AS is_bestsellers",
            "product_id",
            "share + affinity AS score",
        ),
        popularity.selectExpr(*_BESTSELLER_KEY_EXPRS, "product_id", "share AS score"),
    ]
    return with_group_row_numbers(
        union_all(entries), LIST_KEY, [desc("score"), "product_id"]
    )


def _page_sql(rank_column: str) -> str:
    """Build SQL that maps a rank to a page number. Pages end at ranks 16, 32, 64 and so on."""
    return f"length(bin(({rank_column} - 1) div 8))"


def _generate_candidates(
    purchased: DataFrame, ranked_lists: DataFrame, count: int
) -> DataFrame:
    """Return each person's list entries down to the ``depth`` guaranteed to contain their top ``count``."""
    depths = purchased.groupBy(PERSON_ID).agg((F.count("*") + count).alias("depth"))
    products = lookup(purchased, depths, PERSON_ID, "inner")
    person_lists = [
        products.selectExpr(
            PERSON_ID, "depth", "product_id AS source", "false AS is_bestsellers"
        ),
        depths.selectExpr(PERSON_ID, "depth", *_BESTSELLER_KEY_EXPRS),
    ]
    # Joining on page limits fan-out: a person is not matched against a popular product's entire list.
    pages = union_all(person_lists).selectExpr(
        "*", f"explode(sequence(1, {_page_sql('depth')})) AS page"
    )
    entries = ranked_lists.selectExpr("*", f"{_page_sql('place')} AS page")
    # Later pages are longer and match fewer people, so the number of salt buckets halves with each page.
    salt_buckets = f"IF(is_bestsellers, greatest(shiftright({BESTSELLER_SALT_BUCKETS}L, page - 1), 1), 1)"
    salted = pages.selectExpr(
        "*", f"pmod(xxhash64({PERSON_ID}), {salt_buckets}) AS copy"
    )
    replicated = entries.selectExpr(
        "*", f"explode(sequence(0, {salt_buckets} - 1)) AS copy"
    )
    return lookup(salted, replicated, [*LIST_KEY, "page", "copy"], "inner").filter(
        "place <= depth"
    )


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return each person's top ``count`` products from ``purchases``, excluding those they already bought."""
    baskets = purchases.selectExpr(f"{PERSON_ID} AS order_id", "product_id").distinct()
    items, metrics = materialize_measured(
        with_basket_stats(baskets), "owned", rows=F.count("*")
    )
    purchased = items.selectExpr(f"order_id AS {PERSON_ID}", "product_id")
    candidates = _generate_candidates(
        purchased, _ranked_lists(items, metrics["rows"]), count
    ).select(PERSON_ID, "product_id", "score")
    # The join fans out, so repartition before aggregating to limit memory use per task.
    shuffle_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, metrics["rows"] * count // CANDIDATES_PER_TASK
    )
    # Purchased products are unioned in with a null score, which flags them for exclusion.
    unpurchased = (
        union_all([candidates, purchased.select(PERSON_ID, "product_id")])
        .repartition(num_partitions, PERSON_ID, "product_id")
        .groupBy(PERSON_ID, "product_id")
        .agg(F.max("score").alias("score"), expr("every(score IS NOT NULL) AS is_new"))
        .filter("is_new")
    )
    # Spark applies the window group limit in each task before the shuffle, so large groups stay distributed.
    rank = row_number().over(
        Window.partitionBy(PERSON_ID).orderBy(desc("score"), "product_id")
    )
    return unpurchased.select(
        PERSON_ID, rank.alias("place"), "product_id", "score"
    ).filter(col("place") <= count)


def product_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten products per buyer based on purchases made before ``holdout_start``.

    Returns one row per buyer in that period and rank (``place``), where 1 is best. Products the buyer
    had already purchased are excluded.
    """
    extracts = Extracts(spark, data_dir)
    orders = extracts.current("order", "customer_id", PURCHASED_AT).filter(
        is_before(PURCHASED_AT, holdout_start)
    )
    orders = lookup(orders, people(extracts), "customer_id", "inner")
    return recommend(
        lookup(get_ordered_products(extracts), orders, "order_id", "inner")
    )
