"""Analyses of airspace, tracks, routes, fleets and the route network."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import airspace, fleet, network, routes, sql_functions, tracks
from skytally.plans.dimensions import Continents
from skytally.sources.tables import read_table, read_tables


def sql_geo_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the continent lookup and distance SQL functions and apply them to every observation."""
    return sql_functions.locate_observations(
        *read_tables(spark, data_dir, "flights", "airports", "zones")
    )


def zone_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly airborne traffic by subzone, by zone and overall."""
    flights, zones = read_tables(spark, data_dir, "flights", "zones")
    return airspace.zone_traffic_rollup(flights, Continents(zones))


def sector_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly airborne traffic for each of thousands of overlapping sectors."""
    return airspace.sector_hourly_load(
        *read_tables(spark, data_dir, "flights", "sectors")
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density grid of airborne traffic at three zoom levels."""
    return airspace.traffic_density_grid(read_table(spark, data_dir, "flights"))


def airspace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time airspace snapshots at 15-minute intervals, excluding stale flights."""
    return airspace.airspace_snapshots(read_table(spark, data_dir, "flights"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of flights observed close together in space and time."""
    return airspace.close_encounters(read_table(spark, data_dir, "flights"))


def flight_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's observation counts, time span and longest coverage gap."""
    return tracks.flight_summaries(read_table(spark, data_dir, "flights"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position reports that imply an impossible speed."""
    return tracks.position_jumps(read_table(spark, data_dir, "flights"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean duration of coverage gaps per grid cell."""
    return tracks.coverage_gaps(read_table(spark, data_dir, "flights"))


def flown_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight's observed track length with the direct distance between its endpoints."""
    return tracks.flown_distance(read_table(spark, data_dir, "flights"))


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track at one-minute intervals, interpolating over short coverage gaps."""
    return tracks.resampled_tracks(read_table(spark, data_dir, "flights"))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to preserve its shape."""
    return tracks.simplified_tracks(read_table(spark, data_dir, "flights"))


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest airport to each reported position."""
    return tracks.nearest_airport(*read_tables(spark, data_dir, "flights", "airports"))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each flight's track into consecutive continent visits."""
    flights, zones = read_tables(spark, data_dir, "flights", "zones")
    return tracks.zone_visits(flights, Continents(zones))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect track segments where flights circled, typically while waiting to land."""
    return tracks.holding_patterns(read_table(spark, data_dir, "flights"))


def enriched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with its airline, airports, continents and route distance."""
    flights, airports, airlines, zones = read_tables(
        spark, data_dir, "flights", "airports", "airlines", "zones"
    )
    return routes.enriched_observations(flights, airports, airlines, Continents(zones))


def continent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights between and within continents."""
    flights, airports, zones = read_tables(
        spark, data_dir, "flights", "airports", "zones"
    )
    return routes.continent_flows(flights, airports, Continents(zones))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's flight count, distance, competing airlines and top airline."""
    return routes.route_traffic(*read_tables(spark, data_dir, "flights", "airports"))


def diverted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that ended on the ground far from their filed destination."""
    return routes.diverted_flights(*read_tables(spark, data_dir, "flights", "airports"))


def airport_hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count takeoffs and landings per airport and hour."""
    return routes.airport_hourly_movements(read_table(spark, data_dir, "flights"))


def route_air_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the takeoff-to-landing time and implied speed for each route."""
    return routes.route_air_times(*read_tables(spark, data_dir, "flights", "airports"))


def airline_fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft per airline and aircraft type."""
    return fleet.airline_fleet_mix(*read_tables(spark, data_dir, "flights", "airlines"))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's consecutive flights and the turnaround time between them."""
    return fleet.aircraft_turnarounds(read_table(spark, data_dir, "flights"))


def aircraft_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed flight time per aircraft and day."""
    return fleet.aircraft_daily_utilisation(read_table(spark, data_dir, "flights"))


def airline_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's peak number of concurrent airborne flights and when it occurred."""
    return fleet.airline_peak_concurrency(read_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the graph of flown routes."""
    return network.airport_pagerank(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into the connected components of the graph of flown routes."""
    return network.route_network_components(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def shortest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path and minimum number of legs from the busiest airport to each reachable airport."""
    return network.shortest_routes_from_hub(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def ground_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify airfields by clustering on-ground positions."""
    return network.ground_site_clusters(read_table(spark, data_dir, "flights"))
