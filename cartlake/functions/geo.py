"""Geospatial distances and place name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    sqrt,
    trim,
    when,
)

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    haversine = expr(
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to ``x``, ``y`` and ``z`` on the unit sphere, avoiding pole and antimeridian edge cases."""
    return {
        "x": expr(f"cos(radians({lat})) * cos(radians({lng}))"),
        "y": expr(f"cos(radians({lat})) * sin(radians({lng}))"),
        "z": expr(f"sin(radians({lat}))"),
    }


def normalize_place_name(name_col: str) -> Column:
    """Strip accents, lowercase, collapse hyphens and spaces to one space, and trim. Return null if empty."""
    # Spark SQL has no Unicode normalization; the ICU library that ships with Spark does it in the JVM.
    normalizer = "com.ibm.icu.text.Normalizer"
    decomposed = expr(
        f"java_method('{normalizer}', 'decompose', coalesce({name_col}, ''), false)"
    )
    unaccented = lower(regexp_replace(decomposed, r"\p{M}+", ""))
    return nullif(trim(regexp_replace(unaccented, "[ -]+", " ")), lit(""))
