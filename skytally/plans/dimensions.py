"""Deduplication and join helpers for the airport, airline and zone dimensions.

The publisher resends the full lists on every restart, so landed dimensions contain duplicate keys. No join here has
a broadcast hint: Spark broadcasts a dimension while its size is under the session's threshold, and otherwise
shuffles it and handles skewed keys with adaptive query execution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import truncated_distance_km
from skytally.functions.values import to_finite_double
from skytally.operators.boxes import BoxLookup
from skytally.operators.ranking import first_per_group
from skytally.plans.observations import nullify_markers

ROLES = ("origin", "destination")


def with_numeric_coordinates(df: DataFrame) -> DataFrame:
    """Cast `latitude` and `longitude` to doubles. Unparseable and non-finite values become null."""
    return df.withColumns(
        {name: to_finite_double(name) for name in ("latitude", "longitude")}
    )


def latest_dimension_rows(dimension: DataFrame, key: str) -> DataFrame:
    """Return the latest published row for each non-null key, with missing-value markers replaced by null."""
    return first_per_group(
        nullify_markers(dimension, key), [key], [F.desc("ord")]
    ).drop("ord")


def current_airports(airports: DataFrame) -> DataFrame:
    """Return the latest airport record per IATA code, with numeric coordinates."""
    return with_numeric_coordinates(latest_dimension_rows(airports, "iata"))


def airline_names(airlines: DataFrame) -> DataFrame:
    """Return the latest `airline_name` for each `airline_icao`."""
    return (
        latest_dimension_rows(airlines, "icao")
        .select("icao", "name")
        .toDF("airline_icao", "airline_name")
    )


def prefix_airport_columns(airports: DataFrame, role: str, *columns: str) -> DataFrame:
    """Select `iata` as the join key `<role>_airport_iata`, and each of `columns` as `<role>_<column>`."""
    return airports.selectExpr(
        f"iata AS {role}_airport_iata",
        *(f"{name} AS {role}_{name}" for name in columns),
    )


def with_route_airports(
    df: DataFrame, airports: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join `columns` from the origin and destination airports, prefixed with `origin_` and `destination_`."""
    for role in ROLES:
        df = df.join(
            prefix_airport_columns(airports, role, *columns),
            f"{role}_airport_iata",
            how,
        )
    return df


def route_km() -> Column:
    """Return the route distance, truncated to whole kilometres, from coordinates added by `with_route_airports`."""
    return truncated_distance_km(
        *(f"{role}_{axis}" for role in ROLES for axis in ("latitude", "longitude"))
    )


class Continents:
    """A bounding-box lookup from latitude and longitude to zone (continent)."""

    def __init__(self, boxes: DataFrame):
        self._lookup = BoxLookup(boxes, ["zone", "subzone"])

    @classmethod
    def legacy(cls, zones: DataFrame) -> "Continents":
        """Build the classic report's lookup, retained so that its figures stay comparable over time.

        It is geographically incorrect in two ways. Each zone uses only its last published box, with the priority of
        its first. The axes are also swapped: latitude is tested against a box's x range, longitude against its y range.
        """
        swapped_cols = {
            "tl_y": "br_x",
            "tl_x": "br_y",
            "br_y": "tl_x",
            "br_x": "tl_y",
            "subzone": "subzone",
        }
        latest_box_aggs = (
            F.expr(f"max_by({source}, ord) AS {target}")
            for target, source in swapped_cols.items()
        )
        return cls(
            zones.groupBy("zone").agg(*latest_box_aggs, F.min("ord").alias("ord"))
        )

    def label(self, df: DataFrame, output_col: str = "continent") -> DataFrame:
        """Add the zone of the first box containing each row's numeric `latitude` and `longitude`, or null if none."""
        return self._lookup.attach(df, "longitude", "latitude", **{output_col: "zone"})

    def label_with_subzone(self, df: DataFrame) -> DataFrame:
        """Like `label`, but add both `zone` and `subzone` of the matching box."""
        return self._lookup.attach(
            df, "longitude", "latitude", zone="zone", subzone="subzone"
        )

    def register(self, function_name: str) -> None:
        """Register the SQL function `<function_name>(latitude, longitude)`, which returns the zone."""
        self._lookup.register(function_name, "zone")
