"""Route and airport traffic analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, floor_to
from skytally.functions.geo import distance_km, truncated_distance_km
from skytally.functions.values import is_airborne
from skytally.operators.sequences import with_previous_row
from skytally.plans.dimensions import (
    ROLES,
    Continents,
    airline_names,
    current_airports,
    prefix_airport_columns,
    route_km,
    with_route_airports,
)
from skytally.plans.observations import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    last_non_null,
    latest_flight_state,
    latest_state_with_aggregates,
    located,
    takeoffs_and_landings,
    timed_observations,
    track_points,
    nullify_markers,
)
from skytally.sources.storage import materialize


def enriched_observations(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame, continents: Continents
) -> DataFrame:
    """Return one row per observation, enriched with its airline, airports, continents and route length where known."""
    airport_columns = "name", "continent", "latitude", "longitude"
    # Materialize the lookup, or Spark overestimates its size and shuffles the flights before the actual size is known.
    airport_lookup = materialize(
        continents.label(current_airports(airports)).select("iata", *airport_columns)
    )
    return (
        with_route_airports(nullify_markers(flights), airport_lookup, *airport_columns)
        .join(airline_names(airlines), "airline_icao", "left")
        .select(
            "id",
            F.col("time").cast("long"),
            "airline_name",
            "origin_name",
            "destination_name",
            "origin_continent",
            "destination_continent",
            route_km().alias("route_km"),
            (F.col("origin_continent") == F.col("destination_continent")).alias(
                "regional"
            ),
        )
    )


def continent_flows(
    flights: DataFrame, airports: DataFrame, continents: Continents
) -> DataFrame:
    """Count flights and airlines per continent pair, with the pair's share of the flights from its origin."""
    latest = latest_flight_state(flights, [*ROUTE_COLUMNS, "airline_icao"])
    return (
        with_route_airports(
            latest, continents.label(current_airports(airports)), "continent"
        )
        .groupBy("origin_continent", "destination_continent")
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("airline_icao").alias("airlines"),
        )
        .withColumn(
            "share",
            F.col("flights")
            / F.sum("flights").over(Window.partitionBy("origin_continent")),
        )
    )


def route_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each route's flight count, airline count, top airline by flights, and length."""
    airline = F.col("airline_icao")
    top_airline = F.min(
        F.when(airline.isNotNull(), F.struct(-F.col("count"), airline))
    )["airline_icao"]
    routes = (
        latest_flight_state(flights, [*ROUTE_COLUMNS, "airline_icao"])
        .dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS, airline)
        .count()
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("count").alias("flights"),
            F.count(airline).alias("airlines"),
            top_airline.alias("top_airline"),
        )
    )
    routes_with_coordinates = with_route_airports(
        routes, current_airports(airports), "latitude", "longitude"
    )
    return routes_with_coordinates.select(*routes.columns, route_km().alias("route_km"))


def diverted_flights(
    flights: DataFrame, airports: DataFrame, min_km: int = 50
) -> DataFrame:
    """Return previously airborne flights last seen on the ground at least `min_km` from their filed destination."""
    first_airborne = F.min(F.when(is_airborne(), F.col("time"))).alias("first_airborne")
    latest = latest_state_with_aggregates(
        flights,
        ["time", "latitude", "longitude", DESTINATION, "on_ground"],
        first_airborne,
    )
    km_to_destination = truncated_distance_km(
        "latitude", "longitude", "destination_latitude", "destination_longitude"
    )
    return (
        located(
            latest.where(~is_airborne() & (F.col("first_airborne") < F.col("time")))
        )
        .join(
            prefix_airport_columns(
                current_airports(airports), "destination", "latitude", "longitude"
            ),
            DESTINATION,
        )
        .select("id", "time", DESTINATION, km_to_destination.alias("km_off"))
        .where(F.col("km_off") >= min_km)
    )


def _movements_with_routes(flights: DataFrame) -> DataFrame:
    """Return each takeoff and landing with its flight's latest non-null origin and destination."""
    observations = timed_observations(flights).where(is_airborne().isNotNull())
    routes = observations.groupBy("id").agg(
        *(last_non_null(column).alias(column) for column in ROUTE_COLUMNS)
    )
    return takeoffs_and_landings(observations).join(routes, "id")


def airport_hourly_movements(flights: DataFrame) -> DataFrame:
    """Count movements per airport and hour, attributing takeoffs to the origin and landings to the destination."""
    is_takeoff = F.col("event") == "takeoff"
    return (
        _movements_with_routes(flights)
        .withColumn(
            "iata", F.when(is_takeoff, F.col(ORIGIN)).otherwise(F.col(DESTINATION))
        )
        .where(F.col("iata").isNotNull())
        .groupBy("iata", floor_to("time", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count_if(is_takeoff).alias("takeoffs"),
            F.count_if(~is_takeoff).alias("landings"),
        )
    )


def route_air_times(
    flights: DataFrame,
    airports: DataFrame,
    max_uncertainty_seconds: int = 300,
    max_airport_km: int = 50,
) -> DataFrame:
    """Return air time statistics (takeoff to next landing) and the implied average speed per route.

    A takeoff or landing occurs between two observations, and is used only if they are at most
    `max_uncertainty_seconds` apart. A leg matches its filed route if it starts within `max_airport_km` of the origin
    and ends within that distance of the destination, in each case closer to that airport than to the other. Diversions,
    returns and legs with missing coordinates are counted in `flights_elsewhere` and excluded from the time statistics.
    """
    position_columns = ("latitude", "longitude")
    is_takeoff = F.col("event") == "takeoff"
    movements = (
        _movements_with_routes(flights)
        .dropna(subset=ROUTE_COLUMNS)
        .join(track_points(flights), ["id", "time"], "left")
    )
    km_to_origin, km_to_destination = (
        distance_km(*position_columns, f"{role}_latitude", f"{role}_longitude")
        for role in ROLES
    )
    is_expected_airport_closer = F.when(
        is_takeoff, km_to_origin < km_to_destination
    ).otherwise(km_to_destination < km_to_origin)
    flagged_movements = with_route_airports(
        movements, current_airports(airports), *position_columns
    ).select(
        "id",
        "time",
        "event",
        *ROUTE_COLUMNS,
        route_km().alias("route_km"),
        (F.col("time") - F.col("previous_time") <= max_uncertainty_seconds).alias(
            "timed"
        ),
        (
            is_expected_airport_closer
            & (F.least(km_to_origin, km_to_destination) <= max_airport_km)
        ).alias("as_filed"),
    )
    airborne_seconds = F.expr(
        "CASE WHEN as_filed AND previous.as_filed THEN time - previous.time END"
    )
    return (
        with_previous_row(materialize(flagged_movements), ["id"])
        .where(~is_takeoff & F.col("timed") & F.col("previous.timed"))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count(airborne_seconds).alias("flights"),
            F.count_if(airborne_seconds.isNull()).alias("flights_elsewhere"),
            F.min(airborne_seconds).alias("min_seconds"),
            F.avg(airborne_seconds).alias("avg_seconds"),
            F.max(airborne_seconds).alias("max_seconds"),
            F.max("route_km").alias("route_km"),
        )
        .withColumn(
            "avg_kmh", F.col("route_km") * SECONDS_PER_HOUR / F.col("avg_seconds")
        )
    )
