"""Find common corridors between airports by running k-means on the track shapes of each route.

Each track is summarized by its typical offset from the great circle at each station (a tenth of the route). Most
flights have partial coverage, so tracks are compared with corridors only at observed stations. Corridors are
initialized by binning tracks on bow, the amplitude of the best-fitting arch, and nearby corridors are merged. There
are no pairwise track comparisons, so the cost per track does not depend on route traffic.
"""

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM
from skytally.functions.values import is_airborne
from skytally.models.common import trimmed_mean
from skytally.models.route_frame import (
    NUM_STATIONS,
    position_at,
    build_route_frames,
    with_route_position,
)
from skytally.operators.ranking import first_per_group
from skytally.plans.observations import ROUTE_COLUMNS, located, timed_observations
from skytally.sources.storage import materialize, materialize_and_measure

_TRACK_KEY = [*ROUTE_COLUMNS, "id"]
_CORRIDOR_KEY = [*ROUTE_COLUMNS, "band"]
# Maximum corridor offset, as a fraction of route length. Each track's bow is clamped to the same limit.
_MAX_BOW = 0.5
# The midpoint of each station, and the offset at that point for a track with a bow of 1.
_STATION_PROGRESS = [(station + 0.5) / NUM_STATIONS for station in range(NUM_STATIONS)]
_BOW_BASIS = [math.sin(math.pi * progress) for progress in _STATION_PROGRESS]


def find_route_corridors(
    flights: DataFrame,
    airports: DataFrame,
    band_width: float = 0.08,
    min_flights: int = 3,
    min_stations: int = 6,
) -> DataFrame:
    """Return one row per corridor, ranked by traffic within its route, plus an unranked row for unassigned tracks.

    Columns include `flights`, their `share` of the route, `bow_km` (lateral deviation, positive to the left and
    negative to the right), `spread_km` (RMS distance of flights from the centre line), and `path` (the line as WKT).
    A corridor requires `min_flights` flights that together cover `min_stations` stations. `band_width`, a fraction of
    route length, is both the initial corridor spacing and the maximum distance from a track to its corridor.
    """
    airborne = timed_observations(flights, *ROUTE_COLUMNS).where(is_airborne())
    frames = materialize(build_route_frames(airborne, airports))
    clamped_bow = F.least(F.greatest("bow", F.lit(-_MAX_BOW)), F.lit(_MAX_BOW))
    profiles = _compute_track_profiles(airborne, frames).withColumn("bow", clamped_bow)
    tracks = materialize(
        profiles.withColumn("band", F.floor(F.col("bow") / band_width + 0.5))
    )

    station_count = F.expr(
        " + ".join(
            f"sign(count(profile[{station}]))" for station in range(NUM_STATIONS)
        )
    ).alias("stations")
    corridor_aggs = [
        _centre_line(),
        F.avg("bow").alias("bow"),
        F.count("*").alias("flights"),
        station_count,
    ]
    mse = _mean_squared_error()
    is_near_route = F.forall("line", lambda offset: F.abs(offset) <= _MAX_BOW)
    is_valid_corridor = (
        (F.col("flights") >= min_flights)
        & (F.col("stations") >= min_stations)
        & is_near_route
    )
    assignments = []
    # Each iteration reduces the total error or removes a corridor, so the loop terminates.
    for iteration in itertools.count():
        corridors = _deduplicate_corridors(
            tracks.dropna(subset="band").groupBy(*_CORRIDOR_KEY).agg(*corridor_aggs),
            band_width / 2,
        )
        # Skip validation on the first iteration so that corridors split across bands can collect their tracks.
        assigned = _assign_to_corridors(
            tracks,
            corridors.where(is_valid_corridor) if iteration else corridors,
            band_width,
        )
        tracks, metrics = materialize_and_measure(assigned, moved=F.count_if("moved"))
        if iteration:
            assignments.append(tracks.withColumn("pass", F.lit(iteration)))
            if not metrics["moved"]:
                break
            tracks = _filter_unconverged_routes(tracks)

    tracks = materialize(
        first_per_group(
            functools.reduce(DataFrame.union, assignments), _TRACK_KEY, [F.desc("pass")]
        )
    )
    corridors = tracks.groupBy(*_CORRIDOR_KEY).agg(*corridor_aggs)
    spreads = (
        tracks.join(corridors, _CORRIDOR_KEY)
        .groupBy(*_CORRIDOR_KEY)
        .agg(F.sqrt(F.avg(mse)).alias("spread"))
    )
    # Ranking shuffles the corridors by route anyway, so broadcasting these tables would save little.
    return _summarize_corridors(
        corridors.join(spreads.hint("merge"), _CORRIDOR_KEY, "left").join(
            frames.hint("merge"), ROUTE_COLUMNS
        )
    )


def _filter_unconverged_routes(tracks: DataFrame) -> DataFrame:
    """Keep all tracks of routes where at least one track `moved`. The other routes have converged.

    A few busy routes need many iterations, so avoid recomputing and redistributing the other corridors each time.
    """
    return tracks.join(
        tracks.where("moved").select(*ROUTE_COLUMNS).distinct(),
        ROUTE_COLUMNS,
        "left_semi",
    )


def _assign_to_corridors(
    tracks: DataFrame, corridors: DataFrame, max_distance: float
) -> DataFrame:
    """Assign each track the `band` of its nearest corridor (null if none is in range) and flag changes in `moved`."""
    centre_lines = corridors.select(
        *ROUTE_COLUMNS, F.col("band").alias("choice"), "line"
    )
    # Cast to float to drop the low-order digits of the error, which depend on the summation order of the means.
    candidates = tracks.join(centre_lines, ROUTE_COLUMNS, "left").withColumn(
        "misfit", _mean_squared_error().cast("float")
    )
    nearest = first_per_group(
        candidates,
        _TRACK_KEY,
        [F.asc("misfit"), F.expr("NOT (choice <=> band)"), F.asc("choice")],
    )
    band = F.when(F.col("misfit") <= max_distance**2, F.col("choice"))
    is_reassigned = ~band.eqNullSafe(F.col("band"))
    return nearest.select(
        *_TRACK_KEY, "profile", "bow", band.alias("band"), is_reassigned.alias("moved")
    )


def _compute_track_profiles(airborne: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute each track's `profile` (an offset or null per station) and its least-squares `bow`."""
    profile = F.array(
        *(
            F.expr(f"max(CASE station WHEN {station} THEN offset END)")
            for station in range(NUM_STATIONS)
        )
    )
    basis = F.get(F.lit(_BOW_BASIS), "station")
    return (
        with_route_position(located(airborne).join(frames, ROUTE_COLUMNS))
        .where(F.col("progress").between(0, 1))
        .groupBy(*_TRACK_KEY, "station")
        .agg(trimmed_mean("offset").alias("offset"))
        .groupBy(*_TRACK_KEY)
        .agg(
            profile.alias("profile"),
            (F.sum(F.col("offset") * basis) / F.sum(basis * basis)).alias("bow"),
        )
    )


def _deduplicate_corridors(corridors: DataFrame, min_distance: float) -> DataFrame:
    """Drop corridors that are too close to a busier neighbour, as happens when a band boundary splits a corridor."""
    bow_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("bow")
    current = F.struct("flights", "bow")
    neighbours = F.array(
        F.lag(current).over(bow_window), F.lead(current).over(bow_window)
    )
    is_duplicate = F.exists(
        "neighbours",
        lambda other: (F.abs(other["bow"] - F.col("bow")) < min_distance)
        & (other > current),
    )
    return (
        corridors.withColumn("neighbours", F.array_compact(neighbours))
        .where(~is_duplicate)
        .drop("neighbours")
    )


def _centre_line() -> Column:
    """Aggregate tracks into `line`, the mean offset per station. Unobserved stations are imputed from the mean bow."""
    offsets = (
        f"coalesce(avg(profile[{station}]), avg(bow) * {basis}D)"
        for station, basis in enumerate(_BOW_BASIS)
    )
    return F.array(*map(F.expr, offsets)).alias("line")


def _mean_squared_error() -> Column:
    """Return the mean squared error between a track's `profile` and a corridor's `line` over the observed stations."""
    squared_error_sql = " + ".join(
        f"nvl(pow(profile[{station}] - line[{station}], 2), 0)"
        for station in range(NUM_STATIONS)
    )
    station_count_sql = " + ".join(
        f"nvl2(profile[{station}], 1, 0)" for station in range(NUM_STATIONS)
    )
    return F.expr(f"({squared_error_sql}) / ({station_count_sql})")


def _summarize_corridors(corridors: DataFrame) -> DataFrame:
    def format_waypoint(progress: Column, offset: Column) -> Column:
        point = position_at(progress, offset)
        return F.format_string("%.4f %.4f", point.longitude(), point.latitude())

    endpoint_offset = F.lit([0.0])
    waypoints = F.zip_with(
        F.lit([0.0, *_STATION_PROGRESS, 1.0]),
        F.concat(endpoint_offset, "line", endpoint_offset),
        format_waypoint,
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    route_km = F.col("arc") * EARTH_RADIUS_KM
    is_assigned = F.col("band").isNotNull()
    return corridors.select(
        *ROUTE_COLUMNS,
        F.when(
            is_assigned,
            F.row_number().over(
                route_window.orderBy(~is_assigned, F.desc("flights"), "band")
            ),
        ).alias("corridor"),
        "flights",
        (F.col("flights") / F.sum("flights").over(route_window)).alias("share"),
        route_km.alias("route_km"),
        F.when(is_assigned, F.col("bow") * route_km).alias("bow_km"),
        (F.col("spread") * route_km).alias("spread_km"),
        F.when(
            is_assigned,
            F.format_string("LINESTRING (%s)", F.array_join(waypoints, ", ")),
        ).alias("path"),
    )
