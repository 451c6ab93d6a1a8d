"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from skytally.plans import estimates
from skytally.queries import health
from tests.support import make_flight, create_df, collect_sorted_rows, query_view


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_aircraft_are_within_five_percent(spark, data_dir):
    expected = query_view(data_dir, "exact_distinct_aircraft")
    estimated = collect_sorted_rows(health.approx_distinct_aircraft(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(estimated, expected):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    aircraft_df = spark.range(600_000).selectExpr(
        "'AAA' AS airline_icao",
        "hex(id % 300001) AS icao_24bit",
        "2025 year",
        "1 month",
        "1 day",
        "id % 2 AS hour",
    )
    sketches_df = estimates.hourly_aircraft_sketches(aircraft_df)
    assert all(
        len(sketch) < 20_000 for (sketch,) in collect_sorted_rows(sketches_df, "sketch")
    )
    assert all(
        abs(row[-1] / 300_001 - 1) < 0.05
        for row in collect_sorted_rows(estimates.distinct_aircraft(sketches_df))
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    expected = query_view(data_dir, "sorted_speeds_and_altitudes")
    estimated = collect_sorted_rows(health.approx_speed_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (code, measure, len(values)) for code, measure, values in expected
    ]
    for row, (_, _, values) in zip(estimated, expected):
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            low_rank = bisect_left(values, estimate)
            high_rank = bisect_right(values, estimate)
            assert (
                low_rank < high_rank
                and low_rank / len(values) <= quantile + 0.01
                and high_rank / len(values) >= quantile - 0.01
            )


def assert_heavy_routes(estimated, exact_counts):
    total = sum(exact_counts.values())
    detected = {row[:2] for row in estimated}
    assert {
        route for route, count in exact_counts.items() if count >= 0.003 * total
    } <= detected
    assert detected and detected <= {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    }
    assert all(
        row[3] == total and abs(row[2] - exact_counts[row[:2]]) <= 0.001 * total
        for row in estimated
    )


def test_heavy_routes_include_frequent_and_exclude_rare_routes(spark, data_dir):
    exact_counts = {
        row[:2]: row[2] for row in query_view(data_dir, "exact_route_observations")
    }
    assert_heavy_routes(
        collect_sorted_rows(health.approx_heavy_routes(spark, data_dir)), exact_counts
    )


def test_heavy_routes_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    routes_df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "hex(floor(exp(rand(1) * 20))) AS origin_airport_iata",
        "'HUB' AS destination_airport_iata",
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(routes_df.groupBy(*routes_df.columns).count())
    }
    assert len(exact_counts) > 50_000
    assert_heavy_routes(
        collect_sorted_rows(estimates.heavy_routes(routes_df)), exact_counts
    )


def test_route_keys_with_special_characters_do_not_collide(spark):
    routes = ["1:A-B", "1-:AB", "é😀-2:"]
    result_df = estimates.heavy_routes(
        create_df(spark, "flights", [make_flight(route=route) for route in routes])
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*route.split("-"), 1, 3) for route in routes
    )
