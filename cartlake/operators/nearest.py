"""Exact nearest-neighbour search on the globe, using equi-joins on a hierarchical grid index.

Sites are aggregated into progressively finer cubic cells around the unit sphere. All points traverse
the levels together, pruning cells whose bounding box is farther away than a known site. Each point
therefore joins to only a few cells per level, regardless of the distance to its nearest site.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, struct

from cartlake.functions.geo import great_circle_km, unit_vector
from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize, materialize_measured

# Each level splits a cell into four along every axis. The finest cells are about 12 metres wide.
LEVELS = 10
# The search stops at the first level where no cell contains more than this many sites.
LEAF_SITES = 32
# Floating-point tolerance, in sphere radii, so that ties are never pruned.
TOLERANCE = 1e-9

# Squared distances from a point to a cell's bounding box and to the cell's sample site.
_SQUARED_DISTANCE_TO_BOX = " + ".join(
    f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)" for axis in "xyz"
)
_SQUARED_DISTANCE_TO_SAMPLE = " + ".join(
    f"pow(sample.{axis} - {axis}, 2)" for axis in "xyz"
)


def _cell_id_sql(level: str | int) -> str:
    """Return SQL for a position's cell ID, which packs its three grid indices into one bigint."""
    indices = [f"bigint(({axis} + 1) / 2 * pow(4, {level}))" for axis in "xyz"]
    return f"shiftleft({indices[0]}, 42) + shiftleft({indices[1]}, 21) + {indices[2]}"


def _cell_summaries(sites_df: DataFrame) -> DataFrame:
    """Return the parent, site count, sample site and bounding box of each non-empty cell at every level."""
    site_levels_df = sites_df.selectExpr(
        *"xyz", f"explode(sequence(1, {LEVELS})) AS level"
    )
    site_cells_df = site_levels_df.selectExpr(
        "*",
        f"{_cell_id_sql('level - 1')} AS parent",
        f"{_cell_id_sql('level')} AS cell",
    )
    return site_cells_df.groupBy("level", "parent", "cell").agg(
        count("*").alias("sites"),
        F.min(struct(*"xyz")).alias("sample"),
        *(F.min(axis).alias(f"low_{axis}") for axis in "xyz"),
        *(F.max(axis).alias(f"high_{axis}") for axis in "xyz"),
    )


def _prune_candidate_cells(candidates_df: DataFrame) -> DataFrame:
    """For each point, keep the cells that could contain a site at least as close as the nearest sample."""
    search_radius = F.min(expr(f"sqrt({_SQUARED_DISTANCE_TO_SAMPLE})")).over(
        Window.partitionBy("point")
    )
    in_radius_df = candidates_df.withColumn("reach", search_radius).filter(
        f"sqrt({_SQUARED_DISTANCE_TO_BOX}) <= reach + {TOLERANCE}"
    )
    return in_radius_df.select("point", "lat", "lng", *"xyz", "cell")


def nearest_sites(points_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return the nearest ``site`` and its ``distance_km`` for each ``point``, breaking ties by smallest ID.

    Each input needs its ID column (``point`` or ``site``), plus ``lat`` and ``lng`` in degrees.
    The result is empty if there are no sites.
    """
    deduplicated_df = sites_df.groupBy("lat", "lng").agg(F.min("site").alias("site"))
    sites_df = materialize(
        deduplicated_df.withColumns(unit_vector("lat", "lng")), "sites"
    )
    cells_df, metrics = materialize_measured(
        _cell_summaries(sites_df),
        "cells",
        top_cells=expr("collect_set(IF(level = 1, cell, NULL))"),
        last_crowded=expr(f"max(IF(sites > {LEAF_SITES}, level, NULL))"),
    )
    depth = min((metrics["last_crowded"] or 0) + 1, LEVELS)

    # The first level has at most five cells along each axis, regardless of the number of sites.
    top_cells = explode(lit(list(metrics["top_cells"])).cast("array<bigint>")).alias(
        "cell"
    )
    candidates_df = points_df.select("point", "lat", "lng", top_cells).withColumns(
        unit_vector("lat", "lng")
    )
    frontier_df = _prune_candidate_cells(
        candidates_df.join(broadcast(cells_df.filter("level = 1")), "cell")
    )
    for level in range(2, depth + 1):
        parents_df = frontier_df.withColumnRenamed("cell", "parent")
        frontier_df = _prune_candidate_cells(
            lookup(parents_df, cells_df.filter(f"level = {level}"), "parent", "inner")
        )

    leaf_sites_df = sites_df.selectExpr(
        f"{_cell_id_sql(depth)} AS cell", "site", "lat AS site_lat", "lng AS site_lng"
    )
    distance = great_circle_km("lat", "lng", "site_lat", "site_lng").alias(
        "distance_km"
    )
    return (
        lookup(frontier_df, leaf_sites_df, "cell", "inner")
        .groupBy("point")
        .agg(F.min(struct(distance, "site")).alias("best"))
        .select("point", "best.site", "best.distance_km")
    )
