"""Report queries, in their classic (observation-level) and flight-level variants."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import classic, current, observations
from skytally.plans.dimensions import Continents
from skytally.sources.tables import read_table, read_tables


def busiest_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airlines with the most airborne observations."""
    return classic.busiest_airline(read_table(spark, data_dir, "flights"))


def top_regional_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most regional observations per continent, using the legacy continent lookup."""
    flights, airports, zones = read_tables(
        spark, data_dir, "flights", "airports", "zones"
    )
    return classic.top_regional_airline(flights, airports, Continents.legacy(zones))


def longest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-ground observation with the longest airport-to-airport route."""
    return classic.longest_route(*read_tables(spark, data_dir, "flights", "airports"))


def latest_grounded_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest on-ground observation whose route distance can be computed."""
    return classic.latest_grounded_flight(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def avg_distance_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation-weighted mean route distance by origin continent, using the legacy continent lookup."""
    flights, airports, zones = read_tables(
        spark, data_dir, "flights", "airports", "zones"
    )
    return classic.avg_distance_by_continent(
        flights, airports, Continents.legacy(zones)
    )


def avg_time_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean observation time by continent of the aircraft's position, using the legacy continent lookup."""
    flights, zones = read_tables(spark, data_dir, "flights", "zones")
    return classic.avg_time_by_continent(flights, Continents.legacy(zones))


def busiest_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft type with the most airborne observations."""
    return classic.busiest_aircraft(read_table(spark, data_dir, "flights"))


def top_three_aircraft_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's three most observed aircraft types, including unknown airlines and types."""
    return classic.top_aircraft_by_airline(read_table(spark, data_dir, "flights"))


def top_three_known_aircraft_by_airline(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each known airline's three most observed known aircraft types, sorted by airline descending."""
    return classic.top_known_aircraft_by_airline(read_table(spark, data_dir, "flights"))


def latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each flight."""
    return observations.latest_flight_state(read_table(spark, data_dir, "flights"))


def current_busiest_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airlines with the most active flights."""
    return current.busiest_airline(read_table(spark, data_dir, "flights"))


def current_top_regional_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most active regional flights per continent."""
    flights, airports, zones = read_tables(
        spark, data_dir, "flights", "airports", "zones"
    )
    return current.top_regional_airline(flights, airports, Continents(zones))


def current_longest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active flight with the longest airport-to-airport route."""
    return current.longest_route(*read_tables(spark, data_dir, "flights", "airports"))


def current_longest_observed_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active flight with the longest observed duration."""
    return current.longest_observed_flight(read_table(spark, data_dir, "flights"))


def mean_route_km_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean route distance by origin continent, counting each flight once."""
    flights, airports, zones = read_tables(
        spark, data_dir, "flights", "airports", "zones"
    )
    return current.mean_route_km_by_continent(flights, airports, Continents(zones))


def mean_observed_span_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean observed duration of flights, grouped by the continent where each was last seen."""
    flights, zones = read_tables(spark, data_dir, "flights", "zones")
    return current.mean_observed_span_by_continent(flights, Continents(zones))


def current_busiest_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft manufacturer with the most active flights."""
    return current.busiest_manufacturer(
        *read_tables(spark, data_dir, "flights", "aircraft_types")
    )


def top_three_models_by_airline_country(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the three most flown aircraft types per airline country."""
    return current.top_models_by_airline_country(
        *read_tables(spark, data_dir, "flights", "airline_countries")
    )
