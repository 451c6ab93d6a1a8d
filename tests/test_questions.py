"""Hand-computed cases showing where the classic report and the per-flight queries differ."""

import pytest

from skytally.plans import classic, current
from skytally.plans.dimensions import Continents
from skytally.plans.observations import latest_flight_state
from skytally.plans.sql_functions import register_geo_functions
from tests.support import (
    make_airports,
    make_flight,
    create_df,
    collect_sorted_rows,
    make_zones,
)

WORLD_ZONES = (
    ("europe", "west", 72, -15, 35, 15),
    ("europe", "east", 72, 15, 35, 50),
    ("africa", None, 38, -20, -38, 55),
    ("asia", None, 78, 40, 0, 180),
)
# On the equator, one degree of longitude is 111.19 km.
EQUATOR_AIRPORTS = make_airports(
    ("ZER", 0, 0), ("ONE", 0, 0.9), ("SIX", 0, 5.4), ("FAR", 0, 90)
)


@pytest.fixture(scope="module")
def world(spark):
    return create_df(spark, "zones", make_zones(*WORLD_ZONES))


@pytest.fixture(scope="module")
def equator(spark):
    return create_df(spark, "airports", EQUATOR_AIRPORTS)


def flights(spark, *rows):
    return create_df(spark, "flights", list(rows))


@pytest.mark.parametrize("islands", [0, 50_000])
def test_sql_geo_functions_return_continents_and_distance(spark, islands):
    island_zones = [(f"island {i}", None, -80, i, -81, i + 1) for i in range(islands)]
    register_geo_functions(
        create_df(spark, "zones", make_zones(*WORLD_ZONES, *island_zones))
    )
    expected_by_expr = {
        "continent_of(48, 2)": "europe",
        "legacy_continent_of(48, 2)": "africa",
        "continent_of(36, 45)": "europe",
        "continent_of(72, -15)": "europe",
        "legacy_continent_of(0, 50)": None,
        "continent_of(NULL, 2)": None,
        "distance_km(0, 0, 0, 180)": 20_015,
        "distance_km(0, NULL, 0, 180)": None,
    }
    assert (
        dict(
            zip(
                expected_by_expr,
                spark.sql(f"SELECT {', '.join(expected_by_expr)}").first(),
            )
        )
        == expected_by_expr
    )


def test_busiest_airline_differs_between_observation_and_flight_counts(spark):
    one_long_flight = [
        make_flight("long", time, airline_icao="AAA") for time in range(3)
    ]
    landed = [
        make_flight("landed", 1, airline_icao="BBB"),
        make_flight("landed", 2, airline_icao="BBB", on_ground=1),
    ]
    history = flights(
        spark,
        *one_long_flight,
        *landed,
        *(make_flight(id_, airline_icao="BBB") for id_ in ("b1", "b2")),
    )
    assert collect_sorted_rows(classic.busiest_airline(history)) == [
        ("AAA", 3),
        ("BBB", 3),
    ]
    assert collect_sorted_rows(current.busiest_airline(history)) == [("BBB", 2)]


def test_classic_longest_route_selects_grounded_flight(spark, equator):
    history = flights(
        spark,
        make_flight("flying", route="ZER-FAR"),
        make_flight("parked", route="ZER-ONE", on_ground=1),
    )
    assert collect_sorted_rows(
        classic.longest_route(history, equator), "id", "distance"
    ) == [("parked", 100)]
    assert collect_sorted_rows(
        current.longest_route(history, equator), "id", "distance"
    ) == [("flying", 10_007)]


def test_classic_avg_distance_weights_flights_by_squared_observation_count(
    spark, equator, world
):
    short_flight = [make_flight("short", time, route="ZER-ONE") for time in (1, 2)]
    history = flights(spark, *short_flight, make_flight("long", route="ZER-SIX"))
    assert collect_sorted_rows(
        classic.avg_distance_by_continent(history, equator, Continents.legacy(world))
    ) == [("africa", 200.0)]
    assert collect_sorted_rows(
        current.mean_route_km_by_continent(history, equator, Continents(world))
    ) == [("africa", 2, 350.0)]


def test_duplicate_airports_inflate_only_classic_count(spark, world):
    duplicate_airports = create_df(
        spark, "airports", make_airports(*[("ZER", 0, 0)] * 2, *[("ONE", 0, 1)] * 3)
    )
    history = flights(spark, make_flight(route="ZER-ONE", airline_iata="A1"))
    assert (
        collect_sorted_rows(
            classic.top_regional_airline(
                history, duplicate_airports, Continents.legacy(world)
            )
        )[0][2]
        == 6
    )
    assert collect_sorted_rows(
        current.top_regional_airline(history, duplicate_airports, Continents(world))
    ) == [("africa", "A1", 1)]


def test_top_aircraft_breaks_ties_by_code_and_top_known_aircraft_is_sorted(spark):
    observations = [
        ("A1", code) for code in ("T9", "T9", "T9", None, None, "T2", "T1")
    ] + [("B1", "T1"), (None, "T1")]
    history = flights(
        spark,
        *(
            make_flight(airline_iata=airline, aircraft_code=code)
            for airline, code in observations
        ),
    )
    expected_with_nulls = [
        (None, "T1", 1),
        ("A1", None, 2),
        ("A1", "T1", 1),
        ("A1", "T9", 3),
        ("B1", "T1", 1),
    ]
    assert (
        collect_sorted_rows(classic.top_aircraft_by_airline(history))
        == expected_with_nulls
    )
    ordered_rows = [
        tuple(row) for row in classic.top_known_aircraft_by_airline(history).collect()
    ]
    assert ordered_rows == [
        ("B1", "T1", 1),
        ("A1", "T9", 3),
        ("A1", "T1", 1),
        ("A1", "T2", 1),
    ]


def test_avg_distance_sorts_null_continent_first(spark, equator, world):
    history = flights(
        spark, make_flight("a", route="ZER-ONE"), make_flight("b", route="FAR-ZER")
    )
    avg_distances = classic.avg_distance_by_continent(
        history, equator, Continents.legacy(world)
    )
    assert [row.origin_continent for row in avg_distances.collect()] == [None, "africa"]


def test_latest_flight_state_takes_all_columns_from_one_row(spark):
    history = flights(
        spark,
        make_flight(time=1, latitude=1, callsign="EARLY"),
        make_flight(time=2, latitude=9, callsign="NINE"),
        make_flight(time=2, latitude=10, callsign="N/A"),
        make_flight(time=2, latitude="NaN", callsign="NOWHERE"),
        make_flight(time=None, latitude=0),
    )
    assert collect_sorted_rows(
        latest_flight_state(history), "time", "latitude", "callsign"
    ) == [(2, "10", None)]
