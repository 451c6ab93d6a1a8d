"""The report queries, computed per flight instead of per observation.

Each flight is represented by its latest observation, and is in progress if that observation is airborne. Airports
are deduplicated to the latest record per code, and continents use the geographically correct lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.values import is_airborne
from skytally.operators.ranking import (
    first_per_group,
    top_rows_with_ties,
    top_n_per_group,
    top_row,
)
from skytally.plans.dimensions import (
    Continents,
    current_airports,
    route_km,
    with_numeric_coordinates,
    with_route_airports,
)
from skytally.plans.observations import (
    ROUTE_COLUMNS,
    latest_flight_state,
    observed_spans,
    nullify_markers,
)


def flights_in_progress(flights: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` for each flight whose latest observation is airborne, regardless of its age."""
    return (
        latest_flight_state(flights, [*columns, "on_ground"])
        .where(is_airborne())
        .select(*columns)
    )


def _count_flights_by(flights: DataFrame, *keys: str) -> DataFrame:
    return (
        flights.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("flights"))
    )


def busiest_airline(flights: DataFrame) -> DataFrame:
    """Return all airlines tied for the most flights in progress."""
    return top_rows_with_ties(
        _count_flights_by(flights_in_progress(flights, "airline_icao"), "airline_icao"),
        "flights",
    )


def top_regional_airline(
    flights: DataFrame, airports: DataFrame, continents: Continents
) -> DataFrame:
    """Return each continent's non-null airline with the most intra-continental flights in progress."""
    labelled_airports = continents.label(current_airports(airports))
    regional = (
        with_route_airports(
            flights_in_progress(flights, *ROUTE_COLUMNS, "airline_iata"),
            labelled_airports,
            "continent",
        )
        .where(F.col("origin_continent") == F.col("destination_continent"))
        .withColumnRenamed("origin_continent", "continent")
    )
    counts = _count_flights_by(regional, "continent", "airline_iata")
    return first_per_group(
        counts, ["continent"], [F.desc("flights"), F.asc("airline_iata")]
    )


def longest_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the flight in progress with the greatest distance between origin and destination."""
    airborne = flights_in_progress(flights, "id", "time", "callsign", *ROUTE_COLUMNS)
    with_distance = with_route_airports(
        airborne, current_airports(airports), "latitude", "longitude"
    ).select(
        "id",
        F.col("time").cast("long"),
        "callsign",
        *ROUTE_COLUMNS,
        route_km().alias("distance")
    )
    return top_row(with_distance, "distance", "id").where(F.col("distance").isNotNull())


def longest_observed_flight(flights: DataFrame) -> DataFrame:
    """Return the flight in progress with the longest time between its first and last observation."""
    airborne = observed_spans(flights, "callsign", "on_ground").where(is_airborne())
    return top_row(
        airborne.select("id", "callsign", "first_time", "last_time", "span_seconds"),
        "span_seconds",
        "id",
    )


def mean_route_km_by_continent(
    flights: DataFrame, airports: DataFrame, continents: Continents
) -> DataFrame:
    """Compute the flight count and mean route length by origin continent, excluding routes of unknown length."""
    labelled_airports = continents.label(
        current_airports(airports).dropna(subset=["latitude", "longitude"])
    )
    routes = latest_flight_state(flights, ROUTE_COLUMNS)
    return (
        with_route_airports(
            routes, labelled_airports, "latitude", "longitude", "continent", how="inner"
        )
        .groupBy("origin_continent")
        .agg(F.count("*").alias("flights"), F.avg(route_km()).alias("avg_distance_km"))
    )


def mean_observed_span_by_continent(
    flights: DataFrame, continents: Continents
) -> DataFrame:
    """Compute the flight count and mean observed span by the continent of each flight's latest observation."""
    return (
        continents.label(
            with_numeric_coordinates(observed_spans(flights, "latitude", "longitude"))
        )
        .groupBy("continent")
        .agg(
            F.count("*").alias("flights"),
            F.avg("span_seconds").alias("avg_span_seconds"),
        )
    )


def busiest_manufacturer(flights: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Return the manufacturer with the most flights in progress, using the user-supplied aircraft type lookup."""
    counts_by_type = _count_flights_by(
        flights_in_progress(flights, "aircraft_code"), "aircraft_code"
    )
    with_manufacturer = counts_by_type.join(
        nullify_markers(aircraft_types, "manufacturer"), "aircraft_code"
    )
    return top_row(
        with_manufacturer.groupBy("manufacturer").agg(
            F.sum("flights").alias("flights")
        ),
        "flights",
        "manufacturer",
    )


def top_models_by_airline_country(
    flights: DataFrame, airline_countries: DataFrame, n: int = 3
) -> DataFrame:
    """Return the `n` most flown aircraft types per airline country, using the user-supplied country lookup."""
    group_cols = ["airline_icao", "aircraft_code"]
    counts = (
        _count_flights_by(latest_flight_state(flights, group_cols), *group_cols)
        .join(nullify_markers(airline_countries, "country"), "airline_icao")
        .groupBy("country", "aircraft_code")
        .agg(F.sum("flights").alias("flights"))
    )
    ranked = top_n_per_group(
        counts, ["country"], [F.desc("flights"), F.asc("aircraft_code")], n
    )
    return ranked.select("country", "place", "aircraft_code", "flights")
