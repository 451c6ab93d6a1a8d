"""Shared views of the flight observation history.

The raw `flights` table has one row per flight and poll, as strings, with missing-value markers, duplicates and
conflicting values. These functions define flight state, tracks and takeoffs consistently for all analyses.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import is_valid_position
from skytally.functions.values import (
    MISSING_MARKERS,
    is_airborne,
    to_double,
    to_integer,
    to_finite_double,
)
from skytally.operators.copies import deduplicate_with_counts
from skytally.operators.days import repartition_by_key_and_day, split_skewed_days
from skytally.operators.ranking import asc_nulls_last, first_per_group, min_struct_by
from skytally.operators.sequences import with_previous_row
from skytally.schemas import FLIGHT_FIELDS

ORIGIN = "origin_airport_iata"
DESTINATION = "destination_airport_iata"
ROUTE_COLUMNS = [ORIGIN, DESTINATION]


def nullify_markers(df: DataFrame, *required: str) -> DataFrame:
    """Replace missing-value markers in string columns with null, and drop rows missing any `required` column.

    The filter is applied to the raw values so that it can be pushed down to the Parquet scan.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    predicates = [
        (
            f"{name} NOT IN {MISSING_MARKERS}"
            if name in string_columns
            else f"{name} IS NOT NULL"
        )
        for name in required
    ]
    optional = [name for name in string_columns if name not in required]
    return df.where(" AND ".join(predicates) or "true").replace(
        list(MISSING_MARKERS), None, optional
    )


def typed_observations(flights: DataFrame) -> DataFrame:
    """Cast observation fields to their proper types. Missing-value markers and unparseable values become null."""
    return nullify_markers(flights).withColumns(
        {name: to_finite_double(name) for name in ("latitude", "longitude")}
        | {
            name: to_integer(name)
            for name in ("heading", "altitude", "ground_speed", "vertical_speed")
        }
        | {"time": F.col("time").cast("long"), "on_ground": ~is_airborne()}
    )


def distinct_observations(flights: DataFrame) -> DataFrame:
    """Deduplicate observations across ingestion hours, recording the number of occurrences in `copies`."""
    return deduplicate_with_counts(
        nullify_markers(flights).select(*FLIGHT_FIELDS), ["id"]
    )


def timed_observations(flights: DataFrame, *required: str) -> DataFrame:
    """Return rows with an id, a time and the `required` fields, with markers nullified and `time` cast to bigint."""
    return nullify_markers(flights, "id", "time", *required).withColumn(
        "time", F.col("time").cast("long")
    )


def latest_first_order(fields: Sequence[str] = FLIGHT_FIELDS) -> list[Column]:
    """Return sort expressions for time descending, breaking ties on the other fields as strings.

    Schema fields after the last of `fields` cannot affect the selected values, so they are neither read nor compared.
    """
    return [F.desc("time"), *asc_nulls_last(*_tie_break_columns(fields))]


def _tie_break_columns(fields: Sequence[str]) -> list[str]:
    leading_fields = FLIGHT_FIELDS[: max(map(FLIGHT_FIELDS.index, fields)) + 1]
    return [name for name in leading_fields if name not in ("id", "time")]


def latest_flight_state(
    flights: DataFrame, fields: Sequence[str] = FLIGHT_FIELDS
) -> DataFrame:
    """Return `fields` from the latest observation of each flight. Nulls are not forward-filled."""
    return first_per_group(
        nullify_markers(flights, "id", "time"), ["id"], latest_first_order(fields)
    ).select(*fields)


def latest_state_with_aggregates(
    flights: DataFrame, fields: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each flight's `id`, latest `fields` and `aggregates` over all its observations in a single scan."""
    latest = min_struct_by(fields, [-F.col("time"), *_tie_break_columns(fields)]).alias(
        "latest"
    )
    return (
        timed_observations(flights)
        .groupBy("id")
        .agg(latest, *aggregates)
        .select("*", "latest.*")
        .drop("latest")
    )


def observed_spans(flights: DataFrame, *fields: str) -> DataFrame:
    """Return each flight's first and last observation times, the seconds between them, and its latest `fields`."""
    spans = latest_state_with_aggregates(flights, fields, *time_bounds())
    return spans.withColumn("span_seconds", F.col("last_time") - F.col("first_time"))


def time_bounds(until: str = "time") -> list[Column]:
    """Return the `first_time` and `last_time` aggregates for rows that each span `time` to `until`."""
    return [F.min("time").alias("first_time"), F.max(until).alias("last_time")]


def last_non_null(column: str) -> Column:
    """Aggregate `column` to its latest non-null value (the smallest on ties), as codes are reported intermittently."""
    return F.expr(f"min(struct(-time, {column})) FILTER (WHERE {column} IS NOT NULL)")[
        column
    ]


def located(observations: DataFrame) -> DataFrame:
    """Cast `latitude` and `longitude` to double and keep only rows with a valid position."""
    coordinates = {name: to_double(name) for name in ("latitude", "longitude")}
    return observations.withColumns(coordinates).where(is_valid_position())


def track_points(
    flights: DataFrame,
    by_day: bool = False,
    label: Callable[[DataFrame], DataFrame] = lambda positions: positions,
) -> DataFrame:
    """Return one valid position per flight and time, breaking ties by southernmost, then westernmost.

    With `by_day`, points get a `day_number` and are partitioned and sorted by flight and day, so per-day operations
    need no further shuffle or sort. `label` adds columns derived from the position while preserving that order.
    """
    observations = timed_observations(flights).select(
        "id", "time", "latitude", "longitude"
    )
    if not by_day:
        return label(_deduplicate_positions(located(observations), "id", "time"))
    non_skewed, skewed = map(located, split_skewed_days(observations, ["id"]))
    positions = label(
        non_skewed.unionByName(_deduplicate_positions(skewed, "id", "time"))
    )
    return _deduplicate_positions(
        repartition_by_key_and_day(positions, ["id"]), "id", "day_number", "time"
    )


def _deduplicate_positions(positions: DataFrame, *keys: str) -> DataFrame:
    label_columns = positions.drop(*keys, "latitude", "longitude").columns
    position = F.min(F.struct("latitude", "longitude", *label_columns)).alias(
        "position"
    )
    return positions.groupBy(*keys).agg(position).select(*keys, "position.*")


def ground_states(observations: DataFrame) -> DataFrame:
    """Return whether any observation is `airborne` per flight and time, ignoring rows without a valid ground flag."""
    valid_observations = observations.where(is_airborne().isNotNull())
    return valid_observations.groupBy("id", "time").agg(
        F.max(is_airborne()).alias("airborne")
    )


def movement_type(airborne: Column, was_airborne: Column) -> Column:
    """Return "takeoff" or "landing" when the ground state changes, otherwise null."""
    return F.when(airborne & ~was_airborne, "takeoff").when(
        was_airborne & ~airborne, "landing"
    )


def takeoffs_and_landings(observations: DataFrame) -> DataFrame:
    """Return ground state transitions, timestamped at the first observation in the new state regardless of the gap."""
    event = movement_type(F.col("airborne"), F.col("previous.airborne"))
    return (
        with_previous_row(ground_states(observations), ["id"])
        .select(
            "id",
            "time",
            event.alias("event"),
            F.col("previous.time").alias("previous_time"),
        )
        .where(F.col("event").isNotNull())
    )
