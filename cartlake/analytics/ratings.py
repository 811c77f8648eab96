"""Review score reports for sellers and deliveries, using only current reviews scored from 1 to 5."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    to_date,
)

from cartlake.analytics.subjects import get_completed_orders, get_shipments
from cartlake.entities import (
    REVIEW_ANSWERED_AT,
    DELIVERED_AT,
    IS_VALID_SCORE,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    LOW_SCORE_THRESHOLD,
)
from cartlake.frames import union_all
from cartlake.functions.dates import days_between
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, materialize_measured

# Checkpoint effects at this interval to limit query plan size and recomputation after a failure.
REFITS_PER_CHECKPOINT = 5


def mean_order_scores(extracts: Extracts) -> DataFrame:
    """Return the mean ``score`` of each reviewed order."""
    reviews = extracts.current("order_review", "review_score").filter(IS_VALID_SCORE)
    return reviews.groupBy("order_id").agg(avg("review_score").alias("score"))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the review scores of delivered orders by delivery delay.

    Returns one row per number of weeks past the estimated delivery date, rounded up; 0 or less is
    on time. Each row has the mean score and the fraction of reviewed orders that scored 2 or less.
    """
    extracts = Extracts(spark, data_dir)
    weeks_late = (
        ceil(days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT) / 7)
        .cast("int")
        .alias("weeks_late")
    )
    return (
        get_completed_orders(extracts)
        .join(mean_order_scores(extracts), "order_id", "left")
        .groupBy(weeks_late)
        .agg(
            expr("count(*) AS order_count"),
            expr("count(score) AS reviewed_orders"),
            expr("avg(score) AS avg_score"),
            expr(f"avg(int(score <= {LOW_SCORE_THRESHOLD})) AS unhappy_share"),
        )
    )


def _build_seller_timeline(ratings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate ratings into one row per seller and rating or purchase timestamp (``moment``)."""
    events = union_all([ratings, purchases.select("seller_id", "moment")])
    return events.groupBy("seller_id", to_date("moment").alias("day"), "moment").agg(
        count("review_score").alias("reviews"),
        F.sum("review_score").alias("points"),
        F.min("review_score").alias("score"),
    )


def _prior_running_totals(
    totals: DataFrame, partition_cols: list[str], order_col: str, suffix: str
) -> DataFrame:
    """Compute the review count, score sum and last score over the preceding rows of each partition."""
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.select(
        *partition_cols,
        order_col,
        coalesce(F.sum("reviews").over(prior_window), lit(0)).alias(
            f"reviews_{suffix}"
        ),
        coalesce(F.sum("points").over(prior_window), lit(0)).alias(f"points_{suffix}"),
        last("score", ignorenulls=True).over(prior_window).alias(f"score_{suffix}"),
    )


def with_prior_rating(purchases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the seller's rating statistics from strictly before each purchase's ``moment``.

    This as-of join uses two running sums per seller, one across days and one within each day. Window
    partitions are therefore bounded by the number of days or the seconds in a day, regardless of skew.
    """
    timeline = materialize(_build_seller_timeline(ratings, purchases), "moments")
    daily_totals = timeline.groupBy("seller_id", "day").agg(
        expr("sum(reviews) AS reviews"),
        expr("sum(points) AS points"),
        expr("max_by(score, IF(reviews > 0, moment, NULL)) AS score"),
    )
    intraday = _prior_running_totals(timeline, ["seller_id", "day"], "moment", "today")
    prior_days = _prior_running_totals(daily_totals, ["seller_id"], "day", "earlier")
    prior_ratings = intraday.join(prior_days, ["seller_id", "day"]).selectExpr(
        "seller_id",
        "moment",
        "reviews_today + reviews_earlier AS prior_reviews",
        "try_divide(points_today + points_earlier, reviews_today + reviews_earlier) AS prior_avg_score",
        "coalesce(score_today, score_earlier) AS last_score",
    )
    return lookup(purchases, prior_ratings, ["seller_id", "moment"])


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's point-in-time rating at purchase, excluding later reviews.

    Returns one row per order and seller, with the count and mean score of the seller's reviews
    answered before the purchase, and the latest score (the lowest on timestamp ties). A review is
    attributed to every seller in its order.
    """
    extracts = Extracts(spark, data_dir)
    purchases = extracts.current("order", PURCHASED_AT).withColumnRenamed(
        PURCHASED_AT, "moment"
    )
    shipments = materialize(
        lookup(get_shipments(extracts), purchases, "order_id"), "parcels"
    )
    reviews = (
        extracts.current("order_review", "review_score", REVIEW_ANSWERED_AT)
        .filter(IS_VALID_SCORE)
        .dropna()
    )
    reviewed_shipments = lookup(shipments, reviews, "order_id", "inner")
    ratings = reviewed_shipments.selectExpr(
        "seller_id", f"{REVIEW_ANSWERED_AT} AS moment", "review_score"
    )
    return with_prior_rating(shipments.dropna(), ratings).selectExpr(
        "order_id",
        "seller_id",
        "moment AS purchased_at",
        "prior_reviews",
        "prior_avg_score",
        "last_score",
    )


def seller_adjusted_rating(
    spark: SparkSession, data_dir: str, iterations: int = 10, shrinkage: int = 5
) -> DataFrame:
    """Compute seller ratings adjusted for product effects.

    An order's score is modelled as the global mean plus a product effect plus a seller effect. The
    effects are fitted alternately, each regularized towards 0 by ``shrinkage`` pseudo-observations.
    Returns one row per reviewed seller, with its raw mean score and the global mean plus its effect.
    """
    extracts = Extracts(spark, data_dir)
    items = (
        extracts.current("order_item", "product_id", "seller_id")
        .drop("order_item_id")
        .dropna()
        .distinct()
    )
    # Pre-aggregate, since fitting needs only a count and a sum per (seller, product) pair.
    pair_stats, metrics = materialize_measured(
        lookup(items, mean_order_scores(extracts), "order_id", "inner")
        .groupBy("seller_id", "product_id")
        .agg(count("*").alias("seen"), F.sum("score").alias("points")),
        "offers",
        mean=expr("sum(points) / sum(seen)"),
    )
    global_mean = metrics["mean"] or 0.0
    residual_sum = F.sum(col("points") - col("seen") * (global_mean + col("effect")))
    updated_effect = (residual_sum / (F.sum("seen") + shrinkage)).alias("effect")
    # ``fitted`` holds the most recently fitted effect, which is the seller effect after the loop.
    fitted = pair_stats.withColumn("effect", lit(0.0))
    for step, key_col in enumerate(["product_id", "seller_id"] * iterations, start=1):
        effects = fitted.groupBy(key_col).agg(updated_effect)
        if step % REFITS_PER_CHECKPOINT == 0:
            effects = materialize(effects, "effects")
        fitted = lookup(pair_stats, effects, key_col, "inner")
    return fitted.groupBy("seller_id").agg(
        expr("sum(seen) AS observations"),
        expr("sum(points) / sum(seen) AS raw_score"),
        (global_mean + F.max("effect")).alias("adjusted_score"),
    )
