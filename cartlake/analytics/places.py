"""Coordinates, distances and normalized city names for zip prefixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from cartlake.entities import ZIP
from cartlake.functions.geo import normalize_place_name, great_circle_km
from cartlake.operators.joins import lookup
from cartlake.operators.nearest import nearest_sites
from cartlake.operators.ranking import exact_medians
from cartlake.sources.extracts import Extracts
from cartlake.sources.scratch import materialize

PARTY_TYPES = ("customer", "seller")

# A point is an outlier if either coordinate differs from its zip's median by more than this.
OUTLIER_THRESHOLD_DEGREES = 1


def filter_valid_coordinates(geolocation: DataFrame) -> DataFrame:
    """Filter typed geolocation rows to those with a zip prefix and an in-range ``lat`` and ``lng``."""
    points = geolocation.selectExpr(
        ZIP, "geolocation_lat AS lat", "geolocation_lng AS lng"
    )
    return points.filter(f"{ZIP} IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")


def compute_zip_centroids(extracts: Extracts) -> DataFrame:
    """Compute each zip prefix's centroid as the mean of its distinct points across all batches."""
    points_by_zip = (
        filter_valid_coordinates(extracts.typed("geolocation")).distinct().groupBy(ZIP)
    )
    return points_by_zip.agg(avg("lat").alias("lat"), avg("lng").alias("lng"))


def with_distance(extracts: Extracts, df: DataFrame) -> DataFrame:
    """Add ``km``, the distance between the seller and customer zip prefixes, or null if either is unknown.

    Callers must supply the customer zip prefix, since joining it per order is cheaper than per item.
    """
    centroids = materialize(compute_zip_centroids(extracts), "positions")

    def with_coordinates(party_df: DataFrame, party: str) -> DataFrame:
        zip_col = f"{party}_{ZIP}"
        return lookup(
            party_df, centroids.toDF(zip_col, f"{party}_lat", f"{party}_lng"), zip_col
        )

    sellers = with_coordinates(extracts.current("seller", f"seller_{ZIP}"), "seller")
    km = great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return lookup(with_coordinates(df, "customer"), sellers, "seller_id").select(
        *df.columns, km.alias("km")
    )


def nearest_seller_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest seller zip for each customer zip. Long distances indicate underserved areas.

    Returns one row per customer zip with known coordinates, with its current customer count and the
    nearest seller zip's current seller count. Uses great-circle distance with no maximum radius;
    ties are broken by the lowest zip.
    """
    extracts = Extracts(spark, data_dir)
    zips = compute_zip_centroids(extracts)
    for party in PARTY_TYPES:
        parties_by_zip = extracts.current(party, f"{party}_{ZIP}").groupBy(
            col(f"{party}_{ZIP}").alias(ZIP)
        )
        zips = zips.join(
            parties_by_zip.agg(count("*").alias(f"{party}_count")), ZIP, "left"
        )
    zips = materialize(zips, "zips")
    customer_zips = zips.filter("customer_count > 0").selectExpr(
        f"{ZIP} AS point", "lat", "lng", "customer_count"
    )
    seller_zips = zips.filter("seller_count > 0").selectExpr(
        f"{ZIP} AS site", "lat", "lng", "seller_count"
    )
    return lookup(
        nearest_sites(customer_zips, seller_zips).join(customer_zips, "point"),
        seller_zips,
        "site",
    ).selectExpr(
        "point AS customer_zip",
        "site AS seller_zip",
        "distance_km",
        "customer_count",
        "seller_count",
    )


def _most_common_cities(geolocation: DataFrame) -> DataFrame:
    # Aggregate first so that each spelling is normalized only once per zip.
    spelling_counts = geolocation.dropna(subset=ZIP).groupBy(ZIP, "city").count()
    normalized = spelling_counts.withColumn("city", normalize_place_name("city"))
    city_counts = normalized.groupBy(ZIP, "city").agg(F.sum("count").alias("votes"))
    return city_counts.groupBy(ZIP).agg(
        expr("min(struct(city IS NULL, -votes, city)).city AS city")
    )


def _compute_median_centres(points: DataFrame) -> DataFrame:
    # Unpivot so that both axes share one sort. The other coordinate breaks ties within a zip.
    axes = "stack(2, 'lat', lat, lng, 'lng', lng, lat) AS (axis, degrees, across)"
    medians = exact_medians(
        points.selectExpr(ZIP, axes), [ZIP, "axis"], "degrees", tie_break="across"
    )
    centres = medians.groupBy(ZIP).agg(
        expr("max(IF(axis = 'lat', median, NULL)) AS median_lat"),
        expr("max(IF(axis = 'lng', median, NULL)) AS median_lng"),
    )
    is_outlier = f"greatest(abs(lat - median_lat), abs(lng - median_lng)) > {OUTLIER_THRESHOLD_DEGREES}"
    return (
        lookup(points, centres, ZIP)
        .groupBy(ZIP, "median_lat", "median_lng")
        .agg(
            count("*").alias("valid_points"),
            expr(f"count_if({is_outlier}) AS stray_points"),
        )
    )


def location_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip's most common city name and a median centre that is robust to outliers.

    Returns one row per zip prefix across all batches. City names are compared ignoring case, accents
    and hyphens. The centre is the exact median of the zip's distinct valid points, and ``stray_points``
    counts the outliers more than one degree from it on either axis.
    """
    geolocation = Extracts(spark, data_dir).typed("geolocation")
    centres = _compute_median_centres(
        materialize(filter_valid_coordinates(geolocation).distinct(), "points")
    )
    return (
        _most_common_cities(geolocation)
        .join(centres, ZIP, "left")
        .fillna(0, ["valid_points", "stray_points"])
        .select(ZIP, "city", "valid_points", "median_lat", "median_lng", "stray_points")
    )
