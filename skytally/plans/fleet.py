"""Airline fleet composition and utilisation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY, floor_to
from skytally.functions.values import is_airborne
from skytally.operators.sequences import (
    bucket_index,
    with_previous_row,
    with_running_total,
)
from skytally.plans.dimensions import airline_names
from skytally.plans.observations import (
    DESTINATION,
    ORIGIN,
    last_non_null,
    time_bounds,
    timed_observations,
    nullify_markers,
)


def airline_fleet_mix(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the aircraft count, flight count and fleet share per airline and aircraft type."""
    group_keys = ["airline_icao", "aircraft_code"]
    return (
        nullify_markers(flights, *group_keys, "registration")
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("registration").alias("aircraft"),
            F.count_distinct("id").alias("flights"),
        )
        .withColumn(
            "share",
            F.col("aircraft")
            / F.sum("aircraft").over(Window.partitionBy("airline_icao")),
        )
        .join(airline_names(airlines), "airline_icao", "left")
        .select(*group_keys, "airline_name", "aircraft", "flights", "share")
    )


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """Return the gap in seconds between each aircraft's consecutive legs, and whether they connect at one airport."""
    legs = (
        timed_observations(flights, "icao_24bit")
        .groupBy("icao_24bit", "id")
        .agg(
            *time_bounds(),
            last_non_null(ORIGIN).alias("origin"),
            last_non_null(DESTINATION).alias("destination")
        )
    )
    # Any number of transponders can share an address, so bucket by second as well as by day to limit skew.
    time_buckets = [bucket_index("first_time"), F.col("first_time")]
    return (
        with_previous_row(legs, ["icao_24bit"], ["first_time", "id"], time_buckets)
        .where(F.col("previous").isNotNull())
        .select(
            "icao_24bit",
            F.col("previous.id").alias("id"),
            F.col("id").alias("next_id"),
            (F.col("first_time") - F.col("previous.last_time")).alias("gap_seconds"),
            F.col("previous.destination").alias("iata"),
            (F.col("previous.destination") == F.col("origin")).alias("connected"),
        )
    )


def aircraft_daily_utilisation(flights: DataFrame) -> DataFrame:
    """Return airborne seconds and the flight count per aircraft and UTC day, counting overlapping time once."""
    first_time = F.col("first_time")
    last_time = F.col("last_time")
    day_start = F.col("day_start")
    days = F.when(
        first_time < last_time,
        F.sequence(
            floor_to(first_time, SECONDS_PER_DAY), last_time - 1, F.lit(SECONDS_PER_DAY)
        ),
    )
    daily_intervals = _airborne_intervals(flights, "icao_24bit").withColumn(
        "day_start", F.explode(days)
    )

    keys = ["icao_24bit", "day_start"]
    # Boundaries are aggregated to at most one row per second, which bounds the window partition size.
    day_window = (
        Window.partitionBy(*keys)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    active_after = F.sum("change").over(day_window)
    active_before = active_after - F.col("change")
    # Each merged interval contributes its end time minus its start time.
    contribution = F.col("time") * (
        (active_before > 0).cast("int") - (active_after > 0).cast("int")
    )
    return (
        _interval_boundaries(
            daily_intervals,
            keys,
            F.greatest(first_time, day_start),
            F.least(last_time, day_start + SECONDS_PER_DAY),
        )
        .withColumn("contribution", contribution)
        .groupBy(*keys)
        .agg(
            F.sum("contribution").alias("airborne_seconds"),
            F.sum("starts").alias("flights"),
        )
    )


def airline_peak_concurrency(flights: DataFrame) -> DataFrame:
    """Return each airline's peak number of concurrent airborne flights and the first second it was reached."""
    intervals = _airborne_intervals(flights, "airline_icao")
    boundaries = _interval_boundaries(
        intervals, ["airline_icao"], F.col("first_time"), F.col("last_time") + 1
    )
    return (
        with_running_total(boundaries, ["airline_icao"], "change", "aloft")
        .groupBy("airline_icao")
        .agg(
            F.sum("starts").alias("flights"),
            F.max("aloft").alias("peak"),
            F.max_by("time", F.struct("aloft", -F.col("time"))).alias("peak_time"),
        )
    )


def _airborne_intervals(flights: DataFrame, group_key: str) -> DataFrame:
    return (
        timed_observations(flights, group_key)
        .where(is_airborne())
        .groupBy(group_key, "id")
        .agg(*time_bounds())
    )


def _interval_boundaries(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return the number of interval `starts` and the net `change` in active intervals per key and `time`."""
    events = F.array(
        *(
            F.struct(time.alias("time"), F.lit(step).alias("step"))
            for time, step in ((start, 1), (end, -1))
        )
    )
    return (
        intervals.select(*keys, F.inline(events))
        .groupBy(*keys, "time")
        .agg(
            F.count_if(F.col("step") > 0).alias("starts"), F.sum("step").alias("change")
        )
    )
