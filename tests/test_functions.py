import json
import math
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.functions.clock import (
    ceil_to,
    floor_to,
    hour_partition_columns,
    format_iso,
    parse_iso,
)
from skytally.functions.envelope import decode_envelopes, encode_envelope
from skytally.functions.geo import (
    bearing,
    distance_km,
    destination_point,
    truncated_distance_km,
)
from skytally.functions.values import (
    is_airborne,
    null_if_missing,
    to_integer,
    to_finite_double,
)
from skytally.schemas import AIRLINE, FLIGHT, ZONE
from tests.support import (
    assert_same_rows,
    create_df,
    haversine_km,
    make_messages,
    collect_sorted_rows,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, schema, inputs, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    df = spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{schema}>>'))",
        {"rows": _as_json(schema, rows)},
    )
    return [row[0] for row in df.select(expression).collect()]


def _as_json(schema, rows):
    column_names = [column.split()[0] for column in schema.split(",")]
    return json.dumps([dict(zip(column_names, row)) for row in rows])


def test_null_if_missing_matches_only_exact_markers(spark):
    inputs = ["N/A", "NaN", "", None, "n/a", " ", " N/A"]
    assert evaluate(spark, "text string", inputs, null_if_missing("text")) == [
        None,
        None,
        None,
        None,
        "n/a",
        " ",
        " N/A",
    ]


def test_to_finite_double_accepts_only_finite_numbers(spark):
    inputs = ["1.50", "-2", "1e3", "NaN", "inf", "-Infinity", "1e999", "north", None]
    assert (
        evaluate(spark, "text string", inputs, to_finite_double("text"))
        == [1.5, -2.0, 1000.0] + [None] * 6
    )


def test_to_integer_accepts_only_int32_literals(spark):
    inputs = ["7", "-2147483648", "2147483648", "7.0", "1e3", "N/A"]
    assert (
        evaluate(spark, "text string", inputs, to_integer("text"))
        == [7, -(2**31)] + [None] * 4
    )


def test_is_airborne_is_false_for_any_nonzero_integer(spark):
    flags = ["0", "00", "1", "-1", "0.0", "n/a", None]
    assert evaluate(spark, "on_ground string", flags, is_airborne()) == [
        True,
        True,
        False,
        False,
        None,
        None,
        None,
    ]


def test_time_rounding_handles_int32_bounds(spark):
    times = [-(2**31), -1, 0, 59, 60, 2**31 - 1]
    assert evaluate(spark, "time int", times, floor_to("time", 60)) == [
        time // 60 * 60 for time in times
    ]
    assert evaluate(spark, "time int", times, ceil_to("time", 60)) == [
        -(-time // 60) * 60 for time in times
    ]


def test_partition_hours_are_utc(spark):
    hours = evaluate(
        spark,
        "time int",
        [-1, 1_735_689_599, 1_735_689_600],
        F.array(*hour_partition_columns("time").values()),
    )
    assert hours == [[1969, 12, 31, 23], [2024, 12, 31, 23], [2025, 1, 1, 0]]


def test_iso_timestamps_round_trip_even_in_local_dst_gap(spark):
    inputs = [
        "2025-01-02T04:00:03.050000",
        "2025-01-02T04:00:03",
        "2025-03-09T02:30:00.000001",
    ]
    assert (
        evaluate(spark, "text string", inputs, format_iso(parse_iso("text"))) == inputs
    )


def test_parse_iso_returns_null_for_invalid_input(spark):
    inputs = ["N/A", "", "2025", "now", "2025-13-01T00:00:00", "1735689600", None]
    assert evaluate(spark, "text string", inputs, parse_iso("text")) == [None] * len(
        inputs
    )


def test_truncated_distance_km_matches_known_distances(spark):
    cases = {
        (0, 0, 0, 0): 0,
        (0, 0, 0, 1): 111,
        (0, 0, 0, 90): 10_007,
        (0, 0, 0, 180): 20_015,
        (0, 179, 0, -179): 222,
        (12, -94, -12, 86): 20_015,
        (None, 0, 0, 0): None,
        (0, 0, 0, "NaN"): None,
    }
    distances = evaluate(
        spark,
        "a double, b double, c double, d double",
        list(cases),
        truncated_distance_km("a", "b", "c", "d"),
    )
    assert distances == list(cases.values())


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(*[st.floats(-90, 90), st.floats(-180, 180)] * 2), min_size=30)
)
def test_distance_is_symmetric_and_at_most_half_earth_circumference(spark, pairs):
    both_directions = F.array(
        distance_km("a", "b", "c", "d"), distance_km("c", "d", "a", "b")
    )
    for pair, (forward_km, reverse_km) in zip(
        pairs,
        evaluate(
            spark, "a double, b double, c double, d double", pairs, both_directions
        ),
    ):
        assert (
            forward_km
            == pytest.approx(reverse_km)
            == pytest.approx(haversine_km(*pair), abs=1e-3)
        )
        assert 0 <= forward_km <= math.pi * 6371


def test_destination_point_inverts_bearing_and_distance(spark):
    trips = [
        (48.0, 2.0, 40.0, -74.0),
        (-10.0, 179.0, 5.0, -170.0),
        (85.0, 0.0, 80.0, 170.0),
    ]
    coord_cols = ("a", "b", "c", "d")
    destination = F.array(
        *destination_point(
            "a", "b", bearing(*coord_cols), distance_km(*coord_cols)
        ).values()
    )
    actual = evaluate(
        spark, "a double, b double, c double, d double", trips, destination
    )
    assert_same_rows([tuple(point) for point in actual], [trip[2:] for trip in trips])


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(st.characters(codec="utf-8"))] * 3), min_size=10
    )
)
def test_envelope_encoding_round_trips(spark, records):
    airlines_df = create_df(
        spark, "airlines", [dict(zip(AIRLINE.names, record)) for record in records]
    )
    encoded_df = airlines_df.select(
        encode_envelope(F.lit("t"), F.struct(*AIRLINE.names)).alias("value")
    )
    assert_same_rows(
        collect_sorted_rows(decode_envelopes(encoded_df, AIRLINE), "envelope.data.*"),
        records,
    )


def decode_messages(spark, record_schema, payloads, *fields):
    decoded_df = decode_envelopes(
        create_df(spark, "flight_messages", make_messages(*payloads)), record_schema
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            decoded_df, "msg_offset", *(f"envelope.data.{name}" for name in fields)
        )
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    # Synthetic messages with deliberate type mismatches.
    times = ["5", '"5"', "5.0", "2147483648", '{"id": "inner"}']
    payloads = [
        f'{{"data": {{"time": {time}, "id": "f1"}}}}'.encode() for time in times
    ]
    assert (
        decode_messages(spark, FLIGHT, payloads, "id", "time")
        == [("f1", 5)] + [("f1", None)] * 4
    )
    zone_payload = b'{"data": {"tl_y": "3", "tl_x": "NaN", "br_y": 2}}'
    assert decode_messages(spark, ZONE, [zone_payload], "tl_y", "tl_x", "br_y") == [
        (None, None, 2.0)
    ]


def test_non_string_values_in_string_fields_decode_as_compact_json(spark):
    payloads = [
        f'{{"data": {{"id": {value}}}}}'.encode()
        for value in ("7", "1.50", "2.0", "true", "[1, 2]", '{"a": 1}')
    ]
    assert decode_messages(spark, FLIGHT, payloads, "id") == [
        ("7",),
        ("1.5",),
        ("2.0",),
        ("true",),
        ("[1,2]",),
        ('{"a":1}',),
    ]


def test_decoding_requires_exactly_one_complete_json_object(spark):
    # A synthetic message, deliberately corrupted in several ways.
    valid = b'{"data": {"id": "f1"}}'
    malformed = [
        valid[:-1],
        valid + b" x",
        valid + b"}",
        valid * 2,
        b"[%s]" % valid,
        valid.replace(b"f1", b"\xff"),
    ]
    assert decode_messages(spark, FLIGHT, [valid + b"\n", *malformed], "id") == [
        ("f1",)
    ] + [(None,)] * len(malformed)


def test_fuzzed_messages_decode_iff_they_are_json_objects(spark):
    # Synthetic messages corrupted for the test. The first few attempt JSON injection into any enclosing wrapper.
    valid = (
        '{"timestamp": "t", "data": {"id": "a", "time": 1, "more": [1.5, {"x": null}]}}'
    )
    payloads = [
        f'{valid},"timestamp":"x"',
        f'null,"content":{valid}',
        f'{valid},"complete":true}} junk',
        f"{valid}]",
    ]
    rng = random.Random(3)
    fuzz_tokens = ["", *"{}[],:\"' \n\\0e-", "null", "NaN", '"a":', valid]
    for _ in range(5_000):
        payload = valid
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice(fuzz_tokens)
                + payload[index + rng.randrange(3) :]
            )
        payloads.append(payload)

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    decoded_df = decode_envelopes(
        create_df(spark, "flight_messages", make_messages(*map(str.encode, payloads))),
        FLIGHT,
    )
    results = collect_sorted_rows(
        decoded_df.selectExpr("value", "envelope IS NOT NULL")
    )
    assert [
        payload
        for payload, is_decoded in results
        if is_decoded != is_json_object(payload)
    ] == []


def test_to_finite_double_accepts_only_decimal_notation(spark):
    inputs = ["12f", "45D", "0x1p3", " 1.5e2 ", "-.5"]
    assert evaluate(spark, "text string", inputs, to_finite_double("text")) == [
        None,
        None,
        None,
        150.0,
        -0.5,
    ]


def test_parsed_timestamps_are_utc(spark):
    timestamps_df = spark.range(1).select(parse_iso(F.lit("2025-01-02T04:00:03.5")))
    assert collect_sorted_rows(timestamps_df) == [
        (datetime(2025, 1, 2, 4, 0, 3, 500_000),)
    ]
