"""Tests for track analyses that group points by day: shuffle volume, edge cases and data skew."""

import pytest
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY
from skytally.plans.dimensions import Continents
from skytally.plans.observations import track_points
from skytally.plans.tracks import resampled_tracks, zone_visits
from skytally.sources.tables import read_table
from tests.support import (
    make_flight,
    create_df,
    collect_sorted_rows,
    measure_shuffle_rows,
    make_zones,
)


@pytest.fixture
def flights(spark, sample_dir):
    return read_table(spark, sample_dir, "flights")


def at(flight_id, time, longitude, latitude=0):
    return make_flight(flight_id, time, latitude=latitude, longitude=longitude)


INVALID_POSITIONS = [
    at(None, 0, 1),
    at("N/A", 0, 1),
    at("f", None, 1),
    at("f", SECONDS_PER_DAY, None),
    at("f", SECONDS_PER_DAY, 181),
]


def test_resampling_shuffles_points_once(flights):
    rows_written, rows_read = measure_shuffle_rows(resampled_tracks(flights))
    assert 0 < rows_written < 1.25 * flights.count()
    assert rows_read < 2.25 * flights.count()


def test_resampling_interpolates_across_midnight_and_skips_duplicate_and_invalid_rows(
    spark,
):
    rows = [
        at("f", SECONDS_PER_DAY - 30, 1),
        at("f", SECONDS_PER_DAY - 30, 1),
        at("f", SECONDS_PER_DAY + 30, 3),
        at("f", SECONDS_PER_DAY + 30, 0, latitude=1),
    ]
    rows += [
        at("f", 3 * SECONDS_PER_DAY, 9),
        at("early", -60, 4),
        at("early", 60, 6),
        *INVALID_POSITIONS,
    ]
    assert collect_sorted_rows(
        resampled_tracks(create_df(spark, "flights", rows)),
        "id",
        "time",
        "longitude",
        "interpolated",
    ) == [
        ("early", -60, 4, False),
        ("early", 0, 5, True),
        ("early", 60, 6, False),
        ("f", SECONDS_PER_DAY, 2, True),
        ("f", 3 * SECONDS_PER_DAY, 9, False),
    ]


def test_skewed_day_is_deduplicated_before_shuffle(spark):
    row_index = F.col("place")
    flight_id = F.when(row_index < 2 * SECONDS_PER_DAY, "hot").otherwise(
        (row_index % 1_000).cast("string")
    )
    event_time = (
        F.when(row_index < 2 * SECONDS_PER_DAY, row_index % 10)
        .otherwise(row_index)
        .cast("int")
    )
    reports_df = create_df(spark, "flights", [at("f", 0, 0)]).crossJoin(
        spark.range(10 * SECONDS_PER_DAY).toDF("place")
    )
    reports_df = reports_df.withColumns(
        {
            "id": flight_id,
            "time": event_time,
            "latitude": (row_index % 7 - 3).cast("string"),
        }
    )
    points_df = track_points(reports_df, by_day=True)
    assert collect_sorted_rows(points_df.where("id = 'hot'"), "time", "latitude") == [
        (time, -3) for time in range(10)
    ]
    assert (
        8 * SECONDS_PER_DAY
        < measure_shuffle_rows(points_df)[0]
        < 8 * SECONDS_PER_DAY + 1_000
    )


def test_zone_visits_shuffle_points_once_then_only_aggregates(
    spark, sample_dir, flights
):
    visits_df = zone_visits(flights, Continents(read_table(spark, sample_dir, "zones")))
    rows_written, rows_read = measure_shuffle_rows(visits_df)
    assert 0 < rows_written <= rows_read < 1.5 * flights.count()


@pytest.mark.parametrize("copies", [1, 3])
def test_zone_visits_span_days_and_skip_duplicate_and_invalid_rows(spark, copies):
    zones = make_zones(("west", None, 10, -20, -10, -1), ("east", None, 10, 1, -10, 20))
    longitude_by_time = {
        -5: -9,
        5: -8,
        10: 50,
        SECONDS_PER_DAY - 1: 60,
        SECONDS_PER_DAY: 70,
        SECONDS_PER_DAY + 1: 5,
        9 * SECONDS_PER_DAY: 6,
        9 * SECONDS_PER_DAY + 1: -5,
        9 * SECONDS_PER_DAY + 2: 5,
    }
    rows = [
        at("f", time, longitude) for time, longitude in longitude_by_time.items()
    ] + [at("g", time, 50) for time in range(50)]
    rows += [
        at("f", 5, -8),
        at("f", 5, 8),
        at("f", 10, 5, latitude=1),
        *INVALID_POSITIONS,
    ]
    assert collect_sorted_rows(
        zone_visits(
            create_df(spark, "flights", rows * copies),
            Continents(create_df(spark, "zones", zones)),
        )
    ) == [
        ("f", 1, "west", -5, 5, 2),
        ("f", 2, None, 10, SECONDS_PER_DAY, 3),
        ("f", 3, "east", SECONDS_PER_DAY + 1, 9 * SECONDS_PER_DAY, 2),
        ("f", 4, "west", 9 * SECONDS_PER_DAY + 1, 9 * SECONDS_PER_DAY + 1, 1),
        ("f", 5, "east", 9 * SECONDS_PER_DAY + 2, 9 * SECONDS_PER_DAY + 2, 1),
        ("g", 1, None, 0, 49, 50),
    ]
