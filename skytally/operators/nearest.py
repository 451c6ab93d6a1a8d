"""An exact nearest-neighbour join on the sphere."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import Vector, distance_km, haversine
from skytally.sources.storage import materialize

# Each grid is 4 x 4 times finer than the one before. All sizes are exact in binary, so cells nest exactly.
_HEMISPHERE_DEGREES = 180.0
_SPLIT_FACTOR = 4
_CELL_KEYS = ["_row", "_column"]
_EPSILON = 1e-12


def with_nearest_site(
    points: DataFrame, sites: DataFrame, name_col: str, refinements: int = 3
) -> DataFrame:
    """Add the nearest site's `name_col` and distance `km`, with no distance limit. Ties go to the smallest name.

    Points and sites must have a valid `latitude` and `longitude`. A grid index stores the candidate nearest sites
    for each cell, so a point needs one equi-join and a few comparisons. Three `refinements` give 8,192 cells,
    which suits the world's airports; this setting only affects performance.
    """
    cell_size = _HEMISPHERE_DEGREES / _SPLIT_FACTOR**refinements
    indexed = points.withColumns(
        {
            "_row": _cell("latitude", 90, cell_size),
            "_column": _cell("longitude", 180, cell_size),
        }
    )

    def key_by_distance(site: Column) -> Column:
        return F.struct(
            haversine("latitude", "longitude", site["latitude"], site["longitude"]),
            site.alias("site"),
        )

    km = distance_km("latitude", "longitude", "_nearest.latitude", "_nearest.longitude")
    return (
        indexed.join(
            materialize(_find_candidates_by_cell(sites, name_col, refinements)),
            _CELL_KEYS,
            "left",
        )
        .withColumn(
            "_nearest", F.array_min(F.transform("_sites", key_by_distance))["site"]
        )
        .select(*points.columns, f"_nearest.{name_col}", km.alias("km"))
    )


def _cell(coordinate: str, max_degrees: int, cell_size: float) -> Column:
    return F.least(
        F.floor((F.col(coordinate) + max_degrees) / cell_size),
        F.lit(int(2 * max_degrees / cell_size) - 1),
    ).cast("int")


def _find_candidates_by_cell(
    sites: DataFrame, name_col: str, refinements: int
) -> DataFrame:
    """Build the grid index: assign all sites to both hemispheres, then repeatedly subdivide cells and prune."""
    unique_sites = sites.groupBy("latitude", "longitude").agg(
        F.min(name_col).alias(name_col)
    )
    candidates = unique_sites.select(
        F.struct(name_col, "latitude", "longitude").alias("site"),
        Vector.at("latitude", "longitude").pack().alias("direction"),
        F.lit(0).alias("_row"),
        F.explode(F.lit([0, 1])).alias("_column"),
    )
    child_indices = {
        axis: F.expr(
            f"explode(sequence({axis} * {_SPLIT_FACTOR}, ({axis} + 1) * {_SPLIT_FACTOR} - 1))"
        )
        for axis in _CELL_KEYS
    }
    prune_candidates = _make_pruning_step()
    for depth in range(1, refinements + 1):
        for axis, child_index in child_indices.items():
            candidates = candidates.withColumn(axis, child_index)
        candidates = prune_candidates(
            candidates, _HEMISPHERE_DEGREES / _SPLIT_FACTOR**depth
        )
    return candidates.groupBy(*_CELL_KEYS).agg(F.collect_list("site").alias("_sites"))


def _make_pruning_step() -> Callable[[DataFrame, float], DataFrame]:
    """Return a function that prunes sites that cannot be the nearest to any point in their cell.

    Each site is compared with a reference site, the one nearest the cell's centre. A site is closer than the
    reference on the hemisphere whose pole lies along site - reference. That hemisphere intersects a spherical
    cap of radius r around the cell's centre only if the centre is at most 90 degrees + r from the pole.
    """
    latitude = F.expr("(_row + 0.5D) * size - 90")
    longitude = F.expr("(_column + 0.5D) * size - 180")
    half_size = F.col("size") / 2
    max_longitude_scale = F.cos(F.radians(F.abs(latitude) - half_size))
    radius = F.radians(F.hypot(F.lit(1.0), max_longitude_scale) * half_size)
    cap_cols = {"centre": Vector.at(latitude, longitude).pack(), "reach": F.sin(radius)}

    centre = Vector.unpack("centre")
    site = Vector.unpack("direction")
    reference_site = F.max_by("direction", centre.dot(site)).over(
        Window.partitionBy(*_CELL_KEYS)
    )
    pole = site.minus(Vector.unpack("favourite"))
    may_be_nearest = centre.dot(pole) + pole.length() * F.col("reach") >= -_EPSILON

    def prune_candidates(candidates: DataFrame, cell_size: float) -> DataFrame:
        with_cap = candidates.withColumn("size", F.lit(cell_size)).withColumns(cap_cols)
        return (
            with_cap.withColumn("favourite", reference_site)
            .where(may_be_nearest)
            .drop("size", "favourite", *cap_cols)
        )

    return prune_candidates
