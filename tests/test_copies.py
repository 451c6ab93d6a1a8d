"""Compare observation deduplication with a baseline groupBy over all fields."""

import pytest
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY
from skytally.plans.observations import distinct_observations, nullify_markers
from skytally.schemas import FLIGHT_FIELDS
from skytally.sources.tables import read_table
from tests.support import (
    make_flight,
    create_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def count_copies_with_group_by(flights_df):
    return (
        nullify_markers(flights_df)
        .groupBy(*FLIGHT_FIELDS)
        .agg(F.count("*").alias("copies"))
    )


def test_deduplication_shuffles_under_half_the_bytes_of_group_by(spark, sample_dir):
    flights_df = read_table(spark, sample_dir, "flights")
    assert (
        sum(measure_shuffle_bytes(distinct_observations(flights_df)))
        < sum(measure_shuffle_bytes(count_copies_with_group_by(flights_df))) / 2
    )


@pytest.mark.parametrize("replays", [0, 3])
def test_deduplication_handles_nulls_null_markers_and_separators(spark, replays):
    # These edge-case strings are synthetic test data.
    pairs = [
        ("a\tb", "c"),
        ("a", "b\tc"),
        ("\t", None),
        (None, "\t"),
        ("a", None),
        (None, "a"),
        (" ", "é\n\0"),
    ]
    rows = [make_flight(number=number, airline_iata=code) for number, code in pairs]
    rows += [
        make_flight(latitude=text) for text in ("1.5", "1.50", "N/A", "NaN", "", None)
    ]
    rows += [
        make_flight(None),
        make_flight("N/A"),
        make_flight(time=None),
        make_flight(time=0),
        make_flight(None, None, on_ground=None),
    ]
    rows += [row | {"hour": 7} for row in rows[::2]] + [
        make_flight("f2", time) for time in range(100)
    ]
    flights_df = create_df(spark, "flights", rows * (1 + replays))
    actual = collect_sorted_rows(distinct_observations(flights_df))
    assert actual == collect_sorted_rows(count_copies_with_group_by(flights_df))
    assert len(actual) == 14 + 100


def test_deduplication_preserves_invalid_utf8_bytes(spark):
    # These invalid byte sequences are synthetic test data.
    flights_df = create_df(
        spark,
        "flights",
        [
            make_flight(callsign=hex_value)
            for hex_value in ("FF", "FF", "FE", "41C3", "EFBFBD")
        ],
    )
    deduplicated_df = distinct_observations(
        flights_df.withColumn("callsign", F.unhex("callsign").cast("string"))
    )
    assert collect_sorted_rows(deduplicated_df.select(F.hex("callsign"), "copies")) == [
        ("41C3", 1),
        ("EFBFBD", 1),
        ("FE", 1),
        ("FF", 2),
    ]


def test_deduplication_spreads_skewed_day_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_index = F.col("place")
    flight_id = F.when(row_index >= SECONDS_PER_DAY + 100, row_index.cast("string"))
    flights_df = create_df(session, "flights", [make_flight()]).crossJoin(
        session.range(2 * SECONDS_PER_DAY).toDF("place")
    )
    deduplicated_df = distinct_observations(
        flights_df.withColumns(
            {"id": flight_id, "time": (row_index % SECONDS_PER_DAY).cast("int")}
        )
    )
    assert collect_sorted_rows(deduplicated_df.groupBy("copies").count()) == [
        (1, 2 * SECONDS_PER_DAY - 200),
        (2, 100),
    ]
    assert max(
        collect_sorted_rows(
            deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) < (SECONDS_PER_DAY / 2,)
