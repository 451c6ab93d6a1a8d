"""Airspace analyses: zone and sector traffic, density grids, snapshots and close encounters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, ceil_to, floor_to
from skytally.functions.geo import EARTH_RADIUS_KM, Vector, cell_edge, distance_km
from skytally.functions.values import is_airborne, to_finite_double
from skytally.operators.boxes import join_containing_boxes
from skytally.operators.proximity import find_candidate_pairs
from skytally.operators.ranking import first_per_group
from skytally.plans.dimensions import Continents, with_numeric_coordinates
from skytally.plans.observations import (
    located,
    latest_first_order,
    timed_observations,
    nullify_markers,
)
from skytally.schemas import BOX


def _hourly_airborne_positions(flights: DataFrame) -> DataFrame:
    airborne = with_numeric_coordinates(
        timed_observations(flights).where(is_airborne())
    )
    return airborne.select(
        "id",
        floor_to("time", SECONDS_PER_HOUR).alias("hour_start"),
        "latitude",
        "longitude",
    )


def _traffic_aggregates() -> list[Column]:
    return [F.count("*").alias("observations"), F.count_distinct("id").alias("flights")]


def zone_traffic_rollup(flights: DataFrame, continents: Continents) -> DataFrame:
    """Count hourly airborne observations and flights at the "subzone", "zone" and "all" levels."""
    counts_per_flight = (
        continents.label_with_subzone(_hourly_airborne_positions(flights))
        .groupBy("hour_start", "zone", "subzone", "id")
        .agg(F.count("*").alias("rows"))
    )
    keys = ["hour_start", "zone", "subzone"]
    level = (
        F.when(F.grouping("zone") == 1, "all")
        .when(F.grouping("subzone") == 1, "zone")
        .otherwise("subzone")
    )
    return (
        counts_per_flight.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("observations"),
            F.count_distinct("id").alias("flights"),
        )
        .select("level", *keys, "observations", "flights")
    )


def sector_hourly_load(flights: DataFrame, sectors: DataFrame) -> DataFrame:
    """Count hourly airborne observations and flights per sector. A position counts in every sector containing it."""
    boxes = sectors.select("sector_id", *BOX.names)
    sector_positions = join_containing_boxes(
        _hourly_airborne_positions(flights), boxes, "longitude", "latitude"
    )
    return sector_positions.groupBy("sector_id", "hour_start").agg(
        *_traffic_aggregates()
    )


def traffic_density_grid(
    flights: DataFrame, cell_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate airborne observations, flights and mean altitude per grid cell, for each cell size in degrees."""
    cell_size = F.col("cell_degrees")
    return (
        located(nullify_markers(flights, "on_ground").where(is_airborne()))
        .select(
            "id",
            "latitude",
            "longitude",
            to_finite_double("altitude").alias("altitude"),
        )
        .withColumn("cell_degrees", F.explode(F.lit(list(cell_sizes))))
        .groupBy(
            cell_size,
            cell_edge("latitude", cell_size).alias("south"),
            cell_edge("longitude", cell_size).alias("west"),
        )
        .agg(*_traffic_aggregates(), F.avg("altitude").alias("mean_altitude"))
    )


def airspace_snapshots(
    flights: DataFrame, interval_seconds: int = 900, max_age_seconds: int = 300
) -> DataFrame:
    """Return each flight's latest observation as of every multiple of the interval, excluding stale observations.

    Instead of an as-of join, each observation is exploded to the snapshot times within `max_age_seconds` after it.
    """
    first_snapshot = ceil_to("time", interval_seconds)
    expires_at = F.col("time") + max_age_seconds
    candidates = (
        timed_observations(flights)
        .where(first_snapshot <= expires_at)
        .withColumn(
            "as_of",
            F.explode(F.sequence(first_snapshot, expires_at, F.lit(interval_seconds))),
        )
    )
    numeric_cols = ("latitude", "longitude", "altitude")
    return first_per_group(
        candidates, ["as_of", "id"], latest_first_order([*numeric_cols, "on_ground"])
    ).select(
        "as_of",
        "id",
        "time",
        *(to_finite_double(name).alias(name) for name in numeric_cols),
        is_airborne().alias("airborne"),
    )


def close_encounters(
    flights: DataFrame,
    km: float = 9.26,
    feet: float = 1000,
    seconds: int = 15,
    min_altitude: float = 10_000,
) -> DataFrame:
    """Find pairs of flights observed less than `km` and `feet` apart, within `seconds` of each other.

    The defaults are the usual en-route separation of 5 nautical miles and 1000 feet. Traffic below `min_altitude`
    is excluded, because aircraft near airports are close by design.
    """
    observations = (
        located(timed_observations(flights).where(is_airborne()))
        .select(
            "id",
            "time",
            "latitude",
            "longitude",
            to_finite_double("altitude").alias("altitude"),
        )
        .where(F.col("altitude") >= min_altitude)
    )
    spatial_axes = [
        (axis * EARTH_RADIUS_KM, km) for axis in Vector.at("latitude", "longitude")
    ]
    candidates = find_candidate_pairs(
        observations,
        "id",
        [*spatial_axes, (F.col("time"), max(seconds, 1)), (F.col("altitude"), feet)],
    )
    return (
        candidates.where(F.abs(F.col("a.time") - F.col("b.time")) <= seconds)
        .where(F.abs(F.col("a.altitude") - F.col("b.altitude")) < feet)
        .withColumn(
            "km", distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
        )
        .where(F.col("km") < km)
        .groupBy(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .agg(
            F.min(F.least("a.time", "b.time")).alias("first_time"),
            F.max(F.greatest("a.time", "b.time")).alias("last_time"),
            F.min("km").alias("min_km"),
        )
    )
