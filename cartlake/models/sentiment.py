"""Detect negative reviews from their text with a naive Bayes classifier.

The model is a table of per-word weights, trained with an aggregation and applied with a join, so the
vocabulary needs no size limit and never has to fit on a single machine.
"""

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from cartlake.entities import REVIEW_ANSWERED_AT, IS_VALID_SCORE, LOW_SCORE_THRESHOLD
from cartlake.models.holdout import HOLDOUT_START, is_before
from cartlake.models.linear import logistic
from cartlake.models.store import ModelStore
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize, materialize_measured, scratch_folder

TITLE = "review_comment_title"
MESSAGE = "review_comment_message"


def _tokenize_review() -> Column:
    """Extract the distinct lowercase words and emoji from a review's full title and message."""
    text = lower(concat_ws(" ", TITLE, MESSAGE))
    return array_distinct(
        regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
    )


def train_sentiment(examples: DataFrame, model_dir: str) -> None:
    """Train the model on review titles and messages labelled with ``unhappy`` and save it."""
    count_exprs = (
        count_if("unhappy").alias("sad"),
        count_if(~col("unhappy")).alias("glad"),
    )
    word_counts, metrics = materialize_measured(
        examples.select("unhappy", explode(_tokenize_review()).alias("word"))
        .groupBy("word")
        .agg(*count_exprs),
        "word-counts",
        balance=expr("log(sum(glad + 1) / sum(sad + 1))"),
    )
    # Decimal sums are order-independent, so identical texts get exactly the same score.
    weight = (expr("log((sad + 1) / (glad + 1))") + (metrics["balance"] or 0.0)).cast(
        "decimal(8,5)"
    )
    store = ModelStore(examples.sparkSession, model_dir)
    store.replace("word_weights", word_counts.select("word", weight.alias("weight")))
    unhappy_count, happy_count = examples.agg(*count_exprs).first()
    store.save(prior_log_odds=log((unhappy_count + 1) / (happy_count + 1)))


def score_sentiment(reviews: DataFrame, model_dir: str, keys: list[str]) -> DataFrame:
    """Return ``unhappy_probability`` for each review, identified by ``keys``, using the saved model."""
    store = ModelStore(reviews.sparkSession, model_dir)
    words = reviews.select(*keys, explode_outer(_tokenize_review()).alias("word"))
    log_odds = (
        expr("double(coalesce(sum(weight), 0))") + store.parameters["prior_log_odds"]
    )
    weighted_words = lookup(words, store["word_weights"], "word")
    return weighted_words.groupBy(*keys).agg(
        logistic(log_odds).alias("unhappy_probability")
    )


def review_text_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a text classifier for negative reviews (rated 1 or 2) and score the holdout set.

    The model is trained on reviews answered before ``holdout_start`` and saved to ``store_dir``. Returns
    one row per holdout review with a message, with its label and a probability based only on its text.
    """
    reviews = Extracts(spark, data_dir).current(
        "order_review", "review_score", TITLE, MESSAGE, REVIEW_ANSWERED_AT
    )
    reviews = reviews.filter(IS_VALID_SCORE).dropna(
        subset=[MESSAGE, REVIEW_ANSWERED_AT]
    )
    examples = materialize(
        reviews.withColumn("unhappy", col("review_score") <= LOW_SCORE_THRESHOLD),
        "reviews",
    )
    model_dir = store_dir or scratch_folder(spark, "sentiment-model")
    is_training = is_before(REVIEW_ANSWERED_AT, holdout_start)
    train_sentiment(examples.filter(is_training), model_dir)
    return score_sentiment(
        examples.filter(~is_training), model_dir, ["review_id", "order_id", "unhappy"]
    )
