"""Edge-case tests for queries, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import datetime, timedelta

import pytest

from skytally.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from skytally.queries import health, traffic
from tests.support import (
    BASE_EPOCH_SECONDS,
    BASE_DATETIME,
    make_airports,
    assert_same_rows,
    encode_envelope,
    make_flight,
    make_messages,
    collect_sorted_rows,
    write_tables,
)

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *columns, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables)), *columns
    )


def at(flight_id, time, longitude, **fields):
    """Build a flight report on the equator at the given time and longitude."""
    return make_flight(flight_id, time, latitude=0, longitude=longitude, **fields)


def test_route_air_times_exclude_diversions_and_returns_to_origin(run):
    def make_leg(flight_id, start, duration, landing_longitude, takeoff_gap=60):
        ground_fields = {"route": "AAA-BBB", "on_ground": 1}
        airborne_fields = {"route": "AAA-BBB"}
        rows = [
            at(flight_id, start - takeoff_gap, 0, **ground_fields),
            at(flight_id, start, 0.1, **airborne_fields),
        ]
        return rows + [
            at(flight_id, start + duration - 60, 5, **airborne_fields),
            at(flight_id, start + duration, landing_longitude, **ground_fields),
        ]

    rows = make_leg("direct", 1_000, 3_000, 10, takeoff_gap=300) + make_leg(
        "vague", 1_000, 900, 10, takeoff_gap=301
    )
    rows += (
        make_leg("diverted", 1_000, 500, 9.5)
        + make_leg("twice", 1_000, 400, 0)
        + make_leg("twice", 9_000, 4_200, 10)
    )
    air_times = run(
        traffic.route_air_times,
        flights=rows,
        airports=make_airports(("AAA", 0, 0), ("BBB", 0, 10)),
    )
    assert air_times == [("AAA", "BBB", 2, 2, 3_000, 3_600.0, 4_200, 1_111, 1_111.0)]


def test_dimension_publications_flag_only_truncated_snapshots(run):
    # Snapshots in order: initial, expanded, missing middle, malformed tail, complete, truncated, complete, permanently smaller.
    snapshots = [
        "ABC",
        "ABCDEF",
        "AF",
        "ABCD??",
        "ABCDEF",
        "ABC",
        "ABCDEF",
        "ABCD",
        "ABCD",
    ]
    payloads = [
        b"{" if code == "?" else encode_envelope(f"2025-01-01T0{hour}:00:00", icao=code)
        for hour, codes in enumerate(snapshots)
        for code in codes
    ]
    rows = [message | {"topic": "airlines"} for message in make_messages(*payloads)]
    publications = run(
        health.dimension_publications,
        "published_at",
        "missing_tail",
        "cut_short",
        reference_messages=rows,
    )
    assert [
        (published_at.hour, missing_tail, is_truncated)
        for published_at, missing_tail, is_truncated in publications
        if missing_tail or is_truncated
    ] == [(3, 1, False), (5, 3, True)]


def test_sample_data_has_one_truncated_snapshot(spark, sample_dir):
    truncated_df = health.dimension_publications(spark, sample_dir).where("cut_short")
    assert collect_sorted_rows(truncated_df, "topic", "published_at") == [
        ("airports", datetime(2025, 1, 2, 0, 55, 15, 215_397))
    ]


def test_schema_drift_infers_types_from_json_syntax(run):
    payloads = [
        rb'{"data": {"name": 1, "name": "7", "code": 123456789012345678901234567890123456789012, "#": 1e2}}',
        b'{"data": {"name": "", "code": 2.0, "icao": null, "#": {"a": 1, "a": 2}, "Name": [true], "": false}}',
        b'{"data": {}}',
        b'{"data": []}',
        b'{"data": "{}"}',
        b'{"data": {"name": "cut"}',
    ]
    rows = [message | {"topic": "airlines"} for message in make_messages(*payloads)]
    assert [
        row[1:] for row in run(health.message_schema_drift, reference_messages=rows)
    ] == [
        ("", "boolean", False, 1, 1, 1),
        ("#", "decimal", False, 1, 0, 0),
        ("#", "object", False, 1, 1, 1),
        ("Name", "array", False, 1, 1, 1),
        ("code", "absent", True, 1, 2, 2),
        ("code", "decimal", True, 1, 1, 1),
        ("code", "integer", True, 1, 0, 0),
        ("icao", "absent", True, 2, 0, 2),
        ("icao", "null", True, 1, 1, 1),
        ("name", "absent", True, 1, 2, 2),
        ("name", "string", True, 2, 0, 1),
    ]


def test_coverage_gap_is_attributed_to_its_starting_cell(run):
    rows = [at("f", 0, 3), at("f", 300, 3.9), at("f", 601, 4), at("f", 602, 9)]
    assert run(traffic.coverage_gaps, flights=rows) == [
        (0, 0, 2, 1, 301.0, 0.5),
        (0, 4, 1, 0, None, 0.0),
    ]


def test_shared_transponder_addresses_count_only_known_registrations(run):
    address_registrations = [
        ("a", "Y"),
        ("a", "Y"),
        ("a", "X"),
        ("a", "X"),
        ("a", "Z"),
        ("b", "X"),
        ("b", "N/A"),
        ("", "X"),
        ("", "Y"),
    ]
    rows = [
        make_flight(icao_24bit=address, registration=registration)
        for address, registration in address_registrations
    ]
    assert run(health.shared_transponder_addresses, flights=rows) == [
        ("a", 3, 5, "X", 0.4)
    ]


def test_holding_pattern_requires_full_circle_of_sustained_turns_within_gap_limit(run):
    cases = {
        "right": (180, [0, 90, 180, 270, 360]),
        "slow": (181, [0, 90, 180, 270, 0]),
        "flips": (9, [0, 180, 0]),
    }
    cases |= {
        "short": (9, [0, 90, 180, 270, 359]),
        "hesitant": (9, [0, 170, 189, 340, 100]),
    }
    rows = [
        make_flight(flight_id, gap * step, heading=heading)
        for flight_id, (gap, headings) in cases.items()
        for step, heading in enumerate(headings)
    ]
    assert run(traffic.holding_patterns, flights=rows) == [
        ("flips", 0, 18, -360),
        ("right", 0, 720, 360),
    ]


def test_resampling_interpolates_across_antimeridian_but_not_long_gaps(run):
    rows = [at("f", 30, 179), at("f", 150, -179), at("f", 780, 0), at("f", 780, 1)]
    expected = [
        ("f", 60, 0.0, 179.5, True),
        ("f", 120, 0.0, -179.5, True),
        ("f", 780, 0.0, 0.0, False),
    ]
    assert_same_rows(run(traffic.resampled_tracks, flights=rows), expected)


def test_flown_distance_compares_track_length_to_direct_distance(run):
    rows = [
        at("out", 0, 0),
        at("out", 9 * SECONDS_PER_DAY, 3),
        at("out", 10 * SECONDS_PER_DAY, 2),
        at("single", 0, 0),
        at("single", 1, 181),
    ]
    rows += [at("home", 0, 0), at("home", 1, 1), at("home", 2, 0)]
    expected = [
        ("home", 3, 2 * KM_PER_DEGREE, 0.0, None),
        ("out", 3, 4 * KM_PER_DEGREE, 2 * KM_PER_DEGREE, 2.0),
    ]
    assert_same_rows(run(traffic.flown_distance, flights=rows), expected)


def test_diversion_requires_50_km_from_destination_and_prior_airborne_report(run):
    landing_longitudes = {"far": 0.45, "near": 0.449, "never flew": 5}
    rows = [
        at(flight_id, 9, longitude, route="AAA-BBB", on_ground=1)
        for flight_id, longitude in landing_longitudes.items()
    ]
    rows += [make_flight("far", 8), make_flight("near", 8)]
    assert run(
        traffic.diverted_flights, flights=rows, airports=make_airports(("BBB", 0, 0))
    ) == [("far", 9, "BBB", 50)]


def test_close_encounters_apply_time_altitude_and_distance_thresholds(run):
    other_flights = {
        "b": (15, -179.96, 10_999),
        "late": (16, 179.96, 10_000),
        "high": (0, 179.96, 11_000),
    }
    other_flights |= {"far": (0, -179.956, 10_000), "low": (0, 179.96, 9_999)}
    rows = []
    for hour, (flight_id, (delay, longitude, altitude)) in enumerate(
        other_flights.items()
    ):
        rows += [at("a", hour * SECONDS_PER_HOUR, 179.96, altitude=10_000)]
        rows += [
            at(flight_id, hour * SECONDS_PER_HOUR + delay, longitude, altitude=altitude)
        ]
    assert_same_rows(
        run(traffic.close_encounters, flights=rows * 2),
        [("a", "b", 0, 15, 0.08 * KM_PER_DEGREE)],
    )


def test_turnarounds_allow_overlapping_legs_and_mismatched_airports(run):
    legs = [("1", 0, 100, "AAA-BBB"), ("2", 160, 300, "BBB-CCC")]
    legs += [("3", 290, 400, "DDD-N/A"), ("4", 400, 400, "EEE-AAA")]
    rows = [
        make_flight(flight_id, time, icao_24bit="x", route=route)
        for flight_id, *times, route in legs
        for time in times
    ]
    assert run(traffic.aircraft_turnarounds, flights=rows) == [
        ("x", "1", "2", 60, "BBB", True),
        ("x", "2", "3", -10, "CCC", False),
        ("x", "3", "4", 0, None, None),
    ]


def test_utilisation_counts_overlaps_once_and_splits_at_midnight(run):
    legs = {
        "1": (SECONDS_PER_DAY - 100, SECONDS_PER_DAY + 50),
        "2": (SECONDS_PER_DAY + 20, SECONDS_PER_DAY + 80),
        "3": (SECONDS_PER_DAY - 10, SECONDS_PER_DAY),
        "empty": (5 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY),
    }
    rows = [
        make_flight(flight_id, time, icao_24bit="x")
        for flight_id, times in legs.items()
        for time in times
    ]
    assert run(traffic.aircraft_daily_utilisation, flights=rows) == [
        ("x", 0, 100, 2),
        ("x", SECONDS_PER_DAY, 80, 2),
    ]


def test_peak_concurrency_treats_interval_bounds_as_inclusive(run):
    legs = {
        "1": (0, 10),
        "2": (10, 20),
        "3": (21, 3 * SECONDS_PER_DAY),
        "4": (2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY),
    }
    rows = [
        make_flight(flight_id, time, airline_icao="AAA")
        for flight_id, times in legs.items()
        for time in times
    ]
    assert run(traffic.airline_peak_concurrency, flights=rows) == [("AAA", 4, 2, 10)]


def test_lag_quantiles_are_order_statistics(run):
    payloads = (
        encode_envelope(time=BASE_EPOCH_SECONDS + 90 - lag) for lag in range(-1, 100)
    )
    rows = make_messages(
        *payloads,
        encode_envelope(time="7"),
        received_at=BASE_DATETIME + timedelta(seconds=90.9),
    )
    assert run(health.arrival_lag_by_hour, flight_messages=rows) == [
        (BASE_EPOCH_SECONDS, 101, 49, 98, 99, 9)
    ]


def test_ground_site_clusters_connect_dense_cells_diagonally_but_not_through_sparse_cells(
    run,
):
    flight_ids_by_cell = {(-1, -1): "ab", (0, 0): "bc", (0, 1): "dd", (0, 2): "ab"}
    flight_cells = [
        (flight_id, *cell)
        for cell, flight_ids in flight_ids_by_cell.items()
        for flight_id in flight_ids
    ]
    rows = [
        make_flight(flight_id, on_ground=1, latitude=y / 64, longitude=x / 64)
        for flight_id, y, x in flight_cells
    ]
    assert run(traffic.ground_site_clusters, flights=rows) == [
        (-1, -1, 2, 3),
        (0, 2, 1, 2),
    ]
