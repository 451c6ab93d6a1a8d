"""Graph analyses of flight traffic: the airport route network and grid-based airfield clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.values import is_airborne
from skytally.operators.graph import connected_components, pagerank, shortest_paths
from skytally.operators.ranking import top_row
from skytally.plans.dimensions import current_airports, route_km, with_route_airports
from skytally.plans.observations import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    located,
    nullify_markers,
)
from skytally.sources.storage import materialize

# Offsets of a cell and its four forward neighbours. Adjacency is symmetric, so the other four are redundant.
_FORWARD_NEIGHBOURS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def _flown_legs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the id and route of observations whose origin and destination differ and are both in `airports`."""
    legs = (
        nullify_markers(flights, "id", *ROUTE_COLUMNS)
        .where(F.col(ORIGIN) != F.col(DESTINATION))
        .select("id", *ROUTE_COLUMNS)
    )
    return with_route_airports(legs, airports, how="left_semi")


def airport_pagerank(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the route graph, with edges weighted by flight count."""
    edges = (
        _flown_legs(flights, airports)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count_distinct("id"))
    )
    return pagerank(edges.toDF("src", "dst", "weight")).toDF("iata", "score")


def route_network_components(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the id (smallest IATA code) and size of each airport's connected component in the route graph."""
    edges = _flown_legs(flights, airports).select(*ROUTE_COLUMNS).distinct()
    return connected_components(edges.toDF("src", "dst")).toDF(
        "iata", "component", "airports"
    )


def shortest_routes_from_hub(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the minimum distance in km and minimum leg count to each airport from the one with the most departures."""
    located_airports = current_airports(airports).dropna(
        subset=["latitude", "longitude"]
    )
    legs = materialize(_flown_legs(flights, located_airports).distinct())
    departures = legs.groupBy(F.col(ORIGIN).alias("node")).agg(
        F.count_distinct("id").alias("flights")
    )
    hub = materialize(top_row(departures, "flights", "node").select("node"))

    routes = with_route_airports(
        legs.select(*ROUTE_COLUMNS).distinct(),
        located_airports,
        "latitude",
        "longitude",
    )
    paths = shortest_paths(
        routes.select(*ROUTE_COLUMNS, route_km()).toDF("src", "dst", "length"), hub
    )
    return paths.select("node", hub.scalar(), "length", "hops").toDF(
        "iata", "hub", "min_km", "min_legs"
    )


def ground_site_clusters(
    flights: DataFrame, cells_per_degree: int = 64, min_flights: int = 2
) -> DataFrame:
    """Detect airfields by clustering adjacent grid cells that each had at least `min_flights` flights on the ground.

    The airport dimension is not used. A cluster is identified by its southernmost, then westernmost cell.
    """
    ground_observations = located(
        nullify_markers(flights, "id", "on_ground").where(~is_airborne())
    )
    cell_y, cell_x = (
        F.floor(F.col(axis) * cells_per_degree).cast("int")
        for axis in ("latitude", "longitude")
    )
    cell = F.struct(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
    cell_flights = materialize(
        ground_observations.select(cell.alias("node"), "id").distinct()
    )
    dense_cells = (
        cell_flights.groupBy("node")
        .count()
        .where(F.col("count") >= min_flights)
        .select("node")
    )

    neighbours = [
        F.struct(
            (F.col("node.cell_y") + dy).alias("cell_y"),
            (F.col("node.cell_x") + dx).alias("cell_x"),
        )
        for dy, dx in _FORWARD_NEIGHBOURS
    ]
    candidate_edges = dense_cells.select(
        F.col("node").alias("src"), F.explode(F.array(*neighbours)).alias("dst")
    )
    clusters = connected_components(
        candidate_edges.join(dense_cells.toDF("dst"), "dst", "left_semi")
    )
    return (
        cell_flights.join(clusters, "node")
        .groupBy("component.cell_y", "component.cell_x", F.col("size").alias("cells"))
        .agg(F.count_distinct("id").alias("flights"))
    )
