"""Per-flight track analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, ceil_to
from skytally.functions.geo import (
    cell_edge,
    distance_km,
    is_valid_position,
    wrap_longitude,
)
from skytally.functions.values import is_airborne, to_integer, to_finite_double
from skytally.operators.days import repartition_by_key_and_day
from skytally.operators.nearest import with_nearest_site
from skytally.operators.sequences import with_previous_row, with_run_numbers
from skytally.operators.simplify import simplify
from skytally.plans.dimensions import Continents, current_airports
from skytally.plans.observations import time_bounds, timed_observations, track_points


def _step_seconds() -> Column:
    return F.col("time") - F.col("previous.time")


def _step_km() -> Column:
    return distance_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )


def flight_summaries(flights: DataFrame) -> DataFrame:
    """Return each flight's observation counts, time span, longest coverage gap and maximum altitude."""
    per_timestamp = (
        timed_observations(flights)
        .groupBy("id", "time")
        .agg(
            F.count("*").alias("rows"),
            F.max(to_finite_double("altitude")).alias("altitude"),
        )
    )
    return (
        with_previous_row(per_timestamp, ["id"])
        .groupBy("id")
        .agg(
            F.sum("rows").alias("observations"),
            F.count("*").alias("moments"),
            *time_bounds(),
            (F.max("time") - F.min("time")).alias("span_seconds"),
            F.max(_step_seconds()).alias("longest_gap_seconds"),
            F.max("altitude").alias("max_altitude"),
        )
    )


def position_jumps(flights: DataFrame, max_kmh: float = 2000) -> DataFrame:
    """Return track points whose implied speed exceeds `max_kmh`. A single outlier usually produces two rows."""
    return (
        with_previous_row(track_points(flights), ["id"])
        .select(
            "id",
            "time",
            F.col("previous.time").alias("previous_time"),
            _step_km().alias("km"),
        )
        .withColumn(
            "kmh",
            F.col("km") * SECONDS_PER_HOUR / (F.col("time") - F.col("previous_time")),
        )
        .where(F.col("kmh") > max_kmh)
    )


def coverage_gaps(
    flights: DataFrame, cell_degrees: int = 4, max_gap_seconds: int = 300
) -> DataFrame:
    """Measure receiver coverage loss per grid cell: how often a position report is followed by a long gap."""
    gap_seconds = F.when(_step_seconds() > max_gap_seconds, _step_seconds())
    south, west = (
        cell_edge(f"previous.{axis}", cell_degrees)
        for axis in ("latitude", "longitude")
    )
    return (
        with_previous_row(track_points(flights), ["id"])
        .where(F.col("previous").isNotNull())
        .groupBy(south.alias("south"), west.alias("west"))
        .agg(
            F.count("*").alias("steps"),
            F.count(gap_seconds).alias("losses"),
            F.avg(gap_seconds).alias("avg_silence_seconds"),
        )
        .withColumn("loss_share", F.col("losses") / F.col("steps"))
    )


def flown_distance(flights: DataFrame) -> DataFrame:
    """Return the flown distance, direct distance and their ratio for each track with at least two points."""
    endpoint_coords = (
        agg_func(axis, "time")
        for agg_func in (F.min_by, F.max_by)
        for axis in ("latitude", "longitude")
    )
    return (
        with_previous_row(track_points(flights), ["id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("points"),
            F.sum(_step_km()).alias("flown_km"),
            distance_km(*endpoint_coords).alias("direct_km"),
        )
        .where(F.col("points") >= 2)
        .withColumn(
            "detour",
            F.when(F.col("direct_km") >= 1, F.col("flown_km") / F.col("direct_km")),
        )
    )


def resampled_tracks(
    flights: DataFrame, step_seconds: int = 60, max_gap_seconds: int = 600
) -> DataFrame:
    """Resample tracks at multiples of `step_seconds`, interpolating linearly over gaps up to `max_gap_seconds`."""
    time, tick = F.col("time"), F.col("tick")
    # Each point generates the ticks since the previous point. After a long gap, only its own timestamp is eligible.
    range_start = F.when(
        _step_seconds() <= max_gap_seconds, F.col("previous.time") + 1
    ).otherwise(time)
    first_tick = ceil_to(range_start, step_seconds)
    ticks = F.when(
        first_tick <= time, F.sequence(first_tick, time, F.lit(step_seconds))
    )

    fraction = (tick - F.col("previous.time")) / _step_seconds()
    latitude = F.col("previous.latitude") + fraction * (
        F.col("latitude") - F.col("previous.latitude")
    )
    longitude_delta = wrap_longitude(F.col("longitude") - F.col("previous.longitude"))
    longitude = wrap_longitude(F.col("previous.longitude") + fraction * longitude_delta)
    return (
        with_previous_row(
            track_points(flights, by_day=True), ["id"], slices=[F.col("day_number")]
        )
        .withColumn("tick", F.explode(ticks))
        .select(
            "id",
            tick.alias("time"),
            F.when(tick == time, F.col("latitude"))
            .otherwise(latitude)
            .alias("latitude"),
            F.when(tick == time, F.col("longitude"))
            .otherwise(longitude)
            .alias("longitude"),
            (tick != time).alias("interpolated"),
        )
    )


def simplified_tracks(flights: DataFrame, tolerance_degrees: float = 0.02) -> DataFrame:
    """Simplify each track while preserving its shape, treating longitude and latitude as planar coordinates."""
    return simplify(track_points(flights), tolerance_degrees)


def nearest_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each track point's nearest airport and distance. Both are null only if no airport has a position."""
    candidates = current_airports(airports).where(is_valid_position())
    nearest = with_nearest_site(track_points(flights), candidates, "iata")
    return nearest.select("id", "time", "iata", "km")


def zone_visits(flights: DataFrame, continents: Continents) -> DataFrame:
    """Split each track into continent visits, numbered from 1. Time outside every continent also counts as a visit."""

    def is_same_continent(previous: Column, current: Column) -> Column:
        return previous["continent"].eqNullSafe(current["continent"])

    points = track_points(flights, by_day=True, label=continents.label)
    # Run numbering reads its input twice, so give it a shuffle of the daily visits rather than of the raw points.
    daily_visits = repartition_by_key_and_day(_daily_stays(points), ["id"]).drop(
        "day_number"
    )
    return (
        with_run_numbers(daily_visits, ["id"], is_same_continent)
        .groupBy("id", F.col("run").cast("int").alias("visit"), "continent")
        .agg(*time_bounds(until="last_time"), F.sum("points").alias("points"))
    )


def _daily_stays(points: DataFrame) -> DataFrame:
    """Return continent visits split at midnight, each with its start `time`, `last_time` and `points` count."""
    day_window = Window.partitionBy("id", "day_number").orderBy("time")
    last_points = points.select(
        "*",
        F.row_number().over(day_window).alias("place"),
        F.first("time").over(day_window).alias("day_start"),
        F.lead("time").over(day_window).alias("next_time"),
        F.lead("continent").over(day_window).alias("next_continent"),
    ).where("next_time IS NULL OR next_continent IS DISTINCT FROM continent")
    return last_points.select(
        "id",
        "continent",
        F.col("time").alias("last_time"),
        (F.col("place") - F.lag("place", 1, 0).over(day_window)).alias("points"),
        F.coalesce(F.lag("next_time").over(day_window), "day_start").alias("time"),
    )


def holding_patterns(
    flights: DataFrame, min_turn_degrees: int = 20, max_step_seconds: int = 180
) -> DataFrame:
    """Detect track segments where a flight turns continuously in one direction for at least 360 degrees."""

    def is_same_turn(previous: Column, current: Column) -> Column:
        return (previous["time"] == current["start"]) & (
            previous["turn"] * current["turn"] > 0
        )

    heading = to_integer("heading")
    headings = (
        timed_observations(flights)
        .where(is_airborne() & heading.between(0, 360))
        .groupBy("id", "time")
        .agg(F.min(heading).alias("heading"))
    )
    turn = F.pmod(F.col("heading") - F.col("previous.heading") + 180, F.lit(360)) - 180
    turning_steps = (
        with_previous_row(headings, ["id"])
        .where(
            (_step_seconds() <= max_step_seconds) & (F.abs(turn) >= min_turn_degrees)
        )
        .select("id", "time", F.col("previous.time").alias("start"), turn.alias("turn"))
    )
    return (
        with_run_numbers(turning_steps, ["id"], is_same_turn)
        .groupBy("id", "run")
        .agg(
            F.min("start").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("turn").alias("turn_degrees"),
        )
        .where(F.abs("turn_degrees") >= 360)
        .drop("run")
    )
