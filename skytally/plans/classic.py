"""The eight queries of the classic report.

They count observations over the whole history, so a flight seen in 60 polls counts 60 times. They use the legacy
continent lookup and do not deduplicate republished airports. Those are the report's established definitions;
`skytally.plans.current` implements the same queries per flight and with the correct continent lookup.

Where duplicate keys would cause join fan-out, both sides are pre-aggregated and their counts are multiplied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import truncated_distance_km
from skytally.functions.values import is_airborne, is_present, to_finite_double
from skytally.operators.ranking import (
    asc_nulls_last,
    first_per_group,
    min_struct_by,
    top_rows_with_ties,
    top_n_per_group,
    top_row,
)
from skytally.plans.dimensions import (
    ROLES,
    Continents,
    prefix_airport_columns,
    route_km,
    with_numeric_coordinates,
    with_route_airports,
)
from skytally.plans.observations import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    nullify_markers,
)
from skytally.schemas import FLIGHT_FIELDS
from skytally.sources.storage import materialize

_AIRPORT_FIELDS = [
    f"{role}_{name}" for role in ROLES for name in ("iata", "latitude", "longitude")
]
_TIE_BREAK_COLUMNS = [name for name in FLIGHT_FIELDS if name not in ("id", "time")]


def preaggregate_observations(flights: DataFrame) -> DataFrame:
    """Count observations by airline, aircraft type, route and ground flag.

    The airline and aircraft queries accept this result in place of `flights`, so they can share one scan.
    """
    grouped = _ensure_observation_counts(flights).groupBy(
        "airline_icao", "airline_iata", "aircraft_code", *ROUTE_COLUMNS, "on_ground"
    )
    return grouped.agg(
        F.sum("observations").alias("observations"), F.sum("with_id").alias("with_id")
    )


def _ensure_observation_counts(flights: DataFrame) -> DataFrame:
    """Add per-row `observations` and `with_id` counts, unless the input is already pre-aggregated."""
    if "with_id" in flights.columns:
        return flights
    return flights.withColumns(
        {"observations": F.lit(1), "with_id": F.when(is_present("id"), 1).otherwise(0)}
    )


def busiest_airline(flights: DataFrame) -> DataFrame:
    """Return all airlines tied for the most airborne observations that have an id."""
    airborne = nullify_markers(
        _ensure_observation_counts(flights), "airline_icao", "on_ground"
    ).where(is_airborne())
    return top_rows_with_ties(
        airborne.groupBy("airline_icao").agg(F.sum("with_id").alias("count")), "count"
    )


def busiest_aircraft(flights: DataFrame) -> DataFrame:
    """Return the aircraft type with the most airborne observations that have an id. The type may be null."""
    airborne = nullify_markers(_ensure_observation_counts(flights), "on_ground").where(
        is_airborne()
    )
    counts = airborne.groupBy("aircraft_code").agg(F.sum("with_id").alias("count"))
    return top_row(counts, "count", "aircraft_code")


def top_aircraft_by_airline(flights: DataFrame, n: int = 3) -> DataFrame:
    """Return each airline's `n` most observed aircraft types, including null airlines and types."""
    grouped = nullify_markers(_ensure_observation_counts(flights)).groupBy(
        "airline_iata", "aircraft_code"
    )
    counts = grouped.agg(F.sum("with_id").alias("count"))
    return top_n_per_group(
        counts, ["airline_iata"], [F.desc("count"), *asc_nulls_last("aircraft_code")], n
    ).drop("place")


def top_known_aircraft_by_airline(flights: DataFrame, n: int = 3) -> DataFrame:
    """Like `top_aircraft_by_airline`, but exclude null airlines and types, and sort by airline descending."""
    identified = nullify_markers(flights, "airline_iata", "aircraft_code")
    return top_aircraft_by_airline(identified, n).orderBy(
        F.desc("airline_iata"), F.desc("count"), "aircraft_code"
    )


def top_regional_airline(
    flights: DataFrame, airports: DataFrame, continents: Continents
) -> DataFrame:
    """Return each continent's airline with the most observations on intra-continental routes, airborne or not."""
    with_route = nullify_markers(_ensure_observation_counts(flights), *ROUTE_COLUMNS)
    route_counts = with_route.groupBy(*ROUTE_COLUMNS, "airline_iata").agg(
        F.sum("observations").alias("observations")
    )
    combinations = (
        F.col("observations") * F.col("origin_copies") * F.col("destination_copies")
    )
    counts = (
        with_route_airports(
            route_counts,
            _count_airport_rows_by_continent(airports, continents),
            "continent",
            "copies",
            how="inner",
        )
        .where(F.col("origin_continent") == F.col("destination_continent"))
        .groupBy("origin_continent", "airline_iata")
        .agg(F.sum(combinations).alias("flight_count"))
    )
    top_airlines = top_n_per_group(
        counts,
        ["origin_continent"],
        [F.desc("flight_count"), *asc_nulls_last("airline_iata")],
        1,
    )
    return top_airlines.withColumnRenamed("place", "max_count")


def longest_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the on-ground observation with the longest route, with its airports and `distance`."""
    return _select_top_grounded(
        flights, airports, [F.desc("distance")], asc_nulls_last("id", "time")
    )


def latest_grounded_flight(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the latest on-ground observation whose route length is known, with its airports and `distance`."""
    return _select_top_grounded(
        flights, airports, [], [F.desc_nulls_last("time"), *asc_nulls_last("id")]
    )


def select_grounded_candidates(flights: DataFrame) -> DataFrame:
    """Select two candidate observations per route, one each for `longest_route` and `latest_grounded_flight`.

    Both queries accept this result in place of `flights`.
    """
    sort_orders = ["id", "time", *_TIE_BREAK_COLUMNS], [
        -F.col("time").cast("long"),
        "id",
        *_TIE_BREAK_COLUMNS,
    ]
    candidates = F.array(
        *(min_struct_by(FLIGHT_FIELDS, order) for order in sort_orders)
    )
    return (
        _filter_grounded(flights)
        .groupBy(*ROUTE_COLUMNS)
        .agg(candidates.alias("best"))
        .select(F.inline("best"))
    )


def _filter_grounded(flights: DataFrame) -> DataFrame:
    return nullify_markers(
        flights.where(F.col("on_ground") != "0"), "on_ground", *ROUTE_COLUMNS
    )


def _select_top_grounded(
    flights: DataFrame,
    airports: DataFrame,
    route_order: list[Column],
    row_order: list[Column],
) -> DataFrame:
    """Return the first on-ground observation by `route_order`, then `row_order`.

    Only a route's first row can qualify, so the rest are dropped before joining to the duplicated airport rows.
    """
    row_order = [*row_order, *asc_nulls_last(*_TIE_BREAK_COLUMNS)]
    candidates = first_per_group(_filter_grounded(flights), ROUTE_COLUMNS, row_order)

    airport_locations = (
        nullify_markers(airports, "iata")
        .select("iata", "latitude", "longitude")
        .distinct()
        .withColumns(
            {
                "north": to_finite_double("latitude"),
                "east": to_finite_double("longitude"),
            }
        )
        .dropna()
    )
    distance = truncated_distance_km(
        "origin_north", "origin_east", "destination_north", "destination_east"
    )
    return (
        with_route_airports(
            candidates, airport_locations, *airport_locations.columns, how="inner"
        )
        .select(*FLIGHT_FIELDS, *_AIRPORT_FIELDS, distance.alias("distance"))
        .orderBy(*route_order, *row_order, *asc_nulls_last(*_AIRPORT_FIELDS))
        .limit(1)
    )


def avg_distance_by_continent(
    flights: DataFrame, airports: DataFrame, continents: Continents
) -> DataFrame:
    """Compute the mean route length by origin continent, sorted by continent with nulls first.

    The mean is defined over a self-join on flight id: each distinct observation with a known route length is paired
    with every observation of that flight, which supplies the origin continent. A flight's weight is therefore
    quadratic in its observation count. To avoid building the pairs, each side is aggregated per flight, in doubles
    because the weights overflow 64-bit integers. `flights` is scanned once and reduced to a row per flight and route.
    """
    # Two 64-bit hashes distinguish the remaining fields within one flight and second, and are far cheaper to shuffle.
    hash_input = F.array(
        *(
            F.expr(f"nvl({name}, '')")
            for name in _TIE_BREAK_COLUMNS
            if name not in ROUTE_COLUMNS
        )
    )
    flight_routes = materialize(
        nullify_markers(flights, "id")
        .groupBy(
            "id",
            *ROUTE_COLUMNS,
            "time",
            F.xxhash64(hash_input),
            F.xxhash64("id", hash_input),
        )
        .count()
        .groupBy("id", *ROUTE_COLUMNS)
        .agg(F.count("*").alias("different"), F.sum("count").alias("count"))
    )
    distance_totals = (
        flight_routes.join(_route_lengths(flight_routes, airports), ROUTE_COLUMNS)
        .groupBy("id")
        .agg(
            *(
                F.sum(F.col(name).cast("double") * F.col("different")).alias(name)
                for name in ("km", "routes")
            )
        )
    )

    airport_counts = _count_airport_rows_by_continent(airports, continents)
    destination_counts = airport_counts.groupBy("iata").agg(
        F.sum("copies").alias("copies")
    )
    weight = (
        F.col("count")
        * F.nvl("origin_copies", F.lit(1))
        * F.nvl("destination_copies", F.lit(1))
    )
    continent_weights = (
        flight_routes.join(
            prefix_airport_columns(airport_counts, "origin", "continent", "copies"),
            ORIGIN,
            "left",
        )
        .join(
            prefix_airport_columns(destination_counts, "destination", "copies"),
            DESTINATION,
            "left",
        )
        .select("id", "origin_continent", weight.alias("weight"))
    )
    weighted_mean = F.sum(F.col("weight") * F.col("km")) / F.sum(
        F.col("weight") * F.col("routes")
    )
    means = (
        continent_weights.join(distance_totals, "id")
        .groupBy("origin_continent")
        .agg(weighted_mean.alias("avg_distance_km"))
    )
    return means.orderBy(F.asc_nulls_first("origin_continent"))


def _route_lengths(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each route's number of airport row pairs with coordinates (`routes`) and their total distance (`km`)."""
    airport_locations = (
        with_numeric_coordinates(nullify_markers(airports, "iata"))
        .groupBy("iata", "latitude", "longitude")
        .agg(F.count("*").alias("copies"))
        .dropna()
    )
    routes = nullify_markers(flights, *ROUTE_COLUMNS).select(*ROUTE_COLUMNS).distinct()
    combinations = F.col("origin_copies") * F.col("destination_copies")
    return (
        with_route_airports(
            routes, airport_locations, "latitude", "longitude", "copies", how="inner"
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum(combinations).alias("routes"),
            F.sum(combinations * route_km()).alias("km"),
        )
    )


def _count_airport_rows_by_continent(
    airports: DataFrame, continents: Continents
) -> DataFrame:
    """Count airport rows, including duplicates, by IATA code and continent."""
    labelled = continents.label(
        with_numeric_coordinates(nullify_markers(airports, "iata"))
    )
    return labelled.groupBy("iata", "continent").agg(F.count("*").alias("copies"))


def avg_time_by_continent(flights: DataFrame, continents: Continents) -> DataFrame:
    """Compute the mean observation time, in epoch seconds, by the continent of the aircraft's position."""
    labelled = continents.label(with_numeric_coordinates(nullify_markers(flights)))
    return labelled.groupBy("continent").agg(F.avg("time").alias("average_time"))
