"""K-means customer segmentation, as an alternative to fixed RFM quintiles."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, count, expr, lit

from cartlake.functions.exact import cast_decimals_to_double
from cartlake.parallel import run_each
from cartlake.sources.scratch import materialize_measured
from cartlake.warehouse.history import REPORT_DATE, open_star
from cartlake.warehouse.views import rfm_measures

Point = list[float]

MEASURES = ("double(recency_days)", "log(frequency)", "log1p(monetary)")
# Grid cell width in standard deviations. Customers in the same cell are clustered as one weighted point.
CELL_WIDTH = 0.05
# k-means can converge to a poor local optimum, so run it with several seeds and keep the best result.
NUM_INITIALIZATIONS = 3


def _standardize_measures(customers: DataFrame) -> list[str]:
    """Build SQL that scales each measure to zero mean and unit variance. Constant measures become 0."""
    stats = customers.selectExpr(
        *(f"struct(avg({sql}), stddev_pop({sql}))" for sql in MEASURES)
    ).first()
    return [
        f"({sql} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for sql, (mean, stddev) in zip(MEASURES, stats)
    ]


def _fit_centroids(
    customers: DataFrame, features: list[str], k: int, cell_width: float
) -> list[Point]:
    """Fit up to ``k`` centroids. Customers are pre-aggregated into grid cells, so k-means only iterates over cells."""
    grid = (
        expr(f"floor({feature} / {cell_width}) AS cell_{i}")
        for i, feature in enumerate(features)
    )
    cell_centroid = array(*(expr(f"avg({feature})") for feature in features))
    cells = customers.groupBy(*grid).agg(
        cell_centroid.alias("features"), count("*").alias("people")
    )
    points, metrics = materialize_measured(cells, "cells", cells=count("*"))
    if metrics["cells"] <= k:
        return sorted(row.features for row in points.collect())
    points = points.withColumn("features", array_to_vector("features"))

    def fit(seed: int) -> KMeansModel:
        # MLlib fails if initialization finds fewer than k points; each init step finds at least one more.
        return KMeans(k=k, initSteps=k, seed=seed, weightCol="people", tol=0.01).fit(
            points
        )

    models = run_each(customers.sparkSession, fit, range(NUM_INITIALIZATIONS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(features: list[str], centroids: list[Point]) -> Column:
    """Return the index of the nearest centroid as a column expression."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({feature} - {coord!r}D, 2)"
            for feature, coord in zip(features, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster_id} AS cluster)")
    return expr(f"array_min(array({', '.join(candidates)})).cluster")


def with_segments(
    customers: DataFrame, num_segments: int = 5, cell_width: float = CELL_WIDTH
) -> DataFrame:
    """Cluster customers on their RFM measures and add a ``segment``, numbered by descending mean spend."""
    features = _standardize_measures(customers)
    centroids = _fit_centroids(customers, features, num_segments, cell_width)
    if len(centroids) <= 1:
        return customers.withColumn("segment", lit(1))
    cluster = _nearest_centroid(features, centroids)
    mean_spend = dict(customers.groupBy(cluster).agg(avg("monetary")).collect())
    clusters_by_spend = lit(
        sorted(mean_spend, key=lambda cluster_id: (-mean_spend[cluster_id], cluster_id))
    )
    return customers.withColumn(
        "segment", array_position(clusters_by_spend, cluster).cast("int")
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    cell_width: float = CELL_WIDTH,
) -> DataFrame:
    """Assign each customer to one of five segments by clustering on recency, frequency and spend.

    Frequency and spend are log-transformed, and all three measures are standardized. Segment 1 has the
    highest mean spend, and customers with identical measures share a segment. Training uses all
    customers; those in the same grid cell, ``cell_width`` standard deviations wide, form one weighted point.
    """
    customers = rfm_measures(open_star(spark, data_dir), as_of).drop("last_order_date")
    return cast_decimals_to_double(with_segments(customers, cell_width=cell_width))
