"""Forecast weekly demand from a smoothed level per category and a marketplace-wide growth rate.

A single category's weekly sales are too noisy to estimate a trend, so the growth rate is fitted across
all categories and only the level is estimated per category.
"""

from datetime import date
from math import exp

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    to_date,
)

from cartlake.analytics.subjects import get_ordered_products
from cartlake.entities import CATEGORY, PURCHASED_AT
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize

# Default forecast start date (a Monday).
FIRST_WEEK = date(2025, 1, 6)
# Weekly exponential decay factors for weighting the marketplace trend and the category level.
TREND_DECAY = 0.9
LEVEL_DECAY = 0.98
# Weekly counts are right-skewed, so the median is about this many units below the mean.
MEAN_ABOVE_MEDIAN = 0.5


def _fit_growth_rate(ages: np.ndarray, rates: np.ndarray) -> float:
    """Fit the weekly growth of ``rates`` by weighted log-linear least squares. A single week gives zero."""
    weights = TREND_DECAY**ages
    centred = ages - np.average(ages, weights=weights)
    return float(
        -(weights * centred) @ np.log(rates) / ((weights * centred) @ centred + 1e-6)
    )


def forecast_units(
    weekly_units: DataFrame, horizon: int, max_growth: float
) -> DataFrame:
    """Forecast weeks 0 to ``horizon - 1`` from each category's historical ``units`` (negative ``week`` values).

    All weeks are used, with weights that decay with age regardless of trend direction, so a purchase dated
    in another century has no effect. A week's sales are averaged over it and any empty weeks that follow it.
    """
    totals = sorted(weekly_units.groupBy("week").agg(F.sum("units")).collect()) or [
        (-1, 1)
    ]
    weeks, units = np.array(totals).T
    ages = weeks[-1] - weeks
    spans = np.diff(weeks, append=0)
    growth = max(-max_growth, min(max_growth, _fit_growth_rate(ages, units / spans)))
    # The level is a weighted mean of weekly units, each growth-adjusted to the latest week.
    decay = LEVEL_DECAY * exp(-max(growth, 0))
    weighted_units = col("units") * F.pow(
        lit(decay * exp(growth)), int(weeks[-1]) - col("week")
    )
    level = F.sum(weighted_units) / float(spans @ decay**ages)
    median_units = greatest(
        col("level") * F.exp(growth * (col("week") + 1)) - MEAN_ABOVE_MEDIAN, lit(0.0)
    )
    return (
        weekly_units.groupBy(CATEGORY)
        .agg(level.alias("level"))
        .withColumn("week", explode(sequence(lit(0), lit(horizon - 1))))
        .select(CATEGORY, "week", median_units.alias("forecast_units"))
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_WEEK,
    horizon: int = 8,
    max_growth: float = 0.05,
) -> DataFrame:
    """Forecast median weekly unit sales per category and return them alongside the actuals.

    Trains only on purchases before ``first_week``, regardless of order status. Each source category with
    such a purchase gets one row for each of the ``horizon`` weeks starting on that date. The weekly
    rate of growth or decline is capped at ``max_growth``.
    """
    extracts = Extracts(spark, data_dir)
    week = (
        floor(datediff(to_date(PURCHASED_AT), lit(first_week)) / 7)
        .cast("int")
        .alias("week")
    )
    orders = (
        extracts.current("order", PURCHASED_AT)
        .select("order_id", week)
        .filter(col("week") < horizon)
    )
    units = lookup(get_ordered_products(extracts), orders, "order_id", "inner")
    units = lookup(
        units, extracts.current("product", CATEGORY).dropna(), "product_id", "inner"
    )
    weekly_units = materialize(
        units.groupBy(CATEGORY, "week").agg(count("*").alias("units")), "weekly-units"
    )
    return (
        forecast_units(weekly_units.filter("week < 0"), horizon, max_growth)
        .join(weekly_units, [CATEGORY, "week"], "left")
        .select(
            CATEGORY,
            date_add(lit(first_week), col("week") * 7).alias("week_start"),
            coalesce("units", lit(0)).alias("actual_units"),
            "forecast_units",
        )
    )
