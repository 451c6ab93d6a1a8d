"""Synthetic tables sampled from small pools of edge-case values, so that ties and conflicts are common.

The malformed JSON in this module is intentional.
"""

import json
import math
import random
from datetime import timedelta

from skytally.schemas import FLIGHT_FIELDS
from tests.support import (
    BASE_EPOCH_SECONDS,
    BASE_DATETIME,
    make_airports,
    make_flight,
    make_zones,
)

MISSING_VALUES = [None, "N/A", "NaN", ""]
CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "POL", "é:1"]
FIELD_VALUES = {
    "id": [f"f{number:x}" for number in range(14)] + ["F1", "f1 ", "ü", "😀", "￮"],
    "icao_24bit": ["A0", "A1", "B7", "B8"],
    "heading": ["0", "90", "180", "270", "360", "361", "-1", "12.5"],
    "altitude": [
        "0",
        "9999",
        "10000",
        "10999",
        "11000",
        "1e4",
        "2147483648",
        "Infinity",
        "n/a",
    ],
    "ground_speed": ["0", "250", "480", "-3"],
    "aircraft_code": ["T1", "T2", "T3", "T4", "t1"],
    "registration": ["R1", "R2", "R3"],
    "origin_airport_iata": [*CODES, "aaa", "ZZZ"],
    "destination_airport_iata": [*CODES, " BBB", "NOP"],
    "number": ["1", "2"],
    "airline_iata": ["X1", "X2", "x1"],
    "on_ground": ["0", "0", "0", "1", "1", "00", "2", "-1", "0.0", "n/a"],
    "vertical_speed": ["0", "1500", "-1500", "-2147483648"],
    "callsign": ["CALL", 'say "hi" \\', "😀 é", " "],
    "airline_icao": ["XXA", "XXB", "XXC", "xxa"],
}
POSITIONS = [
    *[
        (10, 10),
        (10.01, 10.02),
        (10.02, 10.0),
        (10.016, 10.031),
        (10, -10),
        (-0.0, 0.0),
        (0, 0),
        (-0.01, -0.01),
    ],
    *[
        (0, 179.99),
        (0, -179.99),
        (5, 180),
        (5, -180),
        (89.99, 0),
        (89.99, 180),
        (-90, 33),
        (40, 20),
        (20, 40),
    ],
    *[(91, 0), (0, 181), (1e300, 5), ("-inf", 5), ("north", 5), ("1.50", "1.5")],
]
# Offsets from midnight, in seconds, at or near minute, window, gap, hour and day boundaries.
OFFSET_SECONDS = [
    -86_400,
    -3_600,
    -900,
    -601,
    -301,
    -300,
    -60,
    -15,
    -1,
    0,
    0,
    1,
    15,
    16,
    60,
    300,
    600,
    601,
    900,
    90_000,
]
MALFORMED_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b"[]",
        b'"text"',
        b"{}",
        b"{'data': {}}",
        b'{"data": {"id": "f1"',
    ],
    *[
        b'{"data": null}',
        b'{"data": []}',
        b'{"data": "N/A"}',
        b'{"data": {}}',
        b'[{"data": {"id": "f1"}}]',
    ],
    *[
        b'{"data": {"id": "f1", "time": 5}} trailing',
        b'{"data": {"id": "\xff"}}',
        b'{"DATA": {"id": "f1"}}',
    ],
    *[
        b'{"data": {"id": 7, "time": -1, "callsign": [1, true], "number": {"a": "b"}, "latitude": 1.50}}'
    ],
]
TIMESTAMPS = [
    "2024-12-31T23:58:00",
    "2025-01-01T00:00:00",
    "2025-01-01T00:00:00.000001",
    "2025-01-01T00:02:00.5",
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    observations = [_random_observation(rng) for _ in range(900)]
    null_flight = make_flight(None, None, on_ground=None)
    return {
        "flights": [
            *observations,
            *rng.sample(observations, 90),
            *_make_circling_flights(),
            *_make_tied_regional_flights(),
            null_flight,
        ],
        "flight_messages": _topic(
            rng, [_random_flight_record(rng, observations) for _ in range(500)]
        ),
        "flight_polls": [_random_poll(rng, poll_id) for poll_id in range(-2, 10)],
        "airports": _random_airports(rng),
        "airlines": [{"ord": ordinal, **_random_airline(rng)} for ordinal in range(9)],
        "zones": make_zones(*_BOXES),
        "sectors": [
            {"sector_id": box.pop("ord"), **box} for box in make_zones(*_BOXES)
        ],
        "aircraft_types": [
            {"aircraft_code": f"T{n}", "manufacturer": m}
            for n, m in enumerate(["M", "M", "K", "N/A"])
        ],
        "airline_countries": [
            {"airline_icao": f"XX{a}", "country": c}
            for a, c in zip("ABC", ["Ur", "Ur", None])
        ],
        "reference_messages": _random_dimension_messages(rng),
        "reference_responses": _random_responses(rng),
    }


_BOXES = [
    ("west", "north", 90.0, -180.0, 5.0, -10.0),
    ("it's \\ ${x}", None, 10.0, 0.0, 0.0, 10.0),
    ("broken", None, 50.0, None, 0.0, 50.0),
    (None, "nameless", 40.0, 20.0, 40.0, 20.0),
    ("N/A", "", 45.0, 10.0, 10.0, 45.0),
    ("upside down", None, -50.0, -50.0, 50.0, 50.0),
    ("endless", None, math.inf, -math.inf, math.nan, math.inf),
    ("west", "south", 5.0, -180.0, -90.0, -0.01),
    ("beyond", None, 1e301, -1.0, 89.0, 1e9),
]


def _random_value_or_missing(rng: random.Random, values: list):
    return rng.choice(MISSING_VALUES if rng.random() < 0.08 else values)


def _random_observation(rng: random.Random) -> dict:
    latitude, longitude = (
        _random_value_or_missing(rng, [value]) for value in rng.choice(POSITIONS)
    )
    time = rng.choice(
        [None, -1, 2**31 - 1]
        if rng.random() < 0.01
        else [BASE_EPOCH_SECONDS + rng.choice(OFFSET_SECONDS)]
    )
    partition = rng.choice(
        [
            (2024, 12, 31, 21),
            (2024, 12, 31, 22),
            (2025, 1, 1, 0),
            (2025, 1, 1, 1),
            (2025, 1, 1, 2),
        ]
    )
    fields = {
        name: _random_value_or_missing(rng, values)
        for name, values in FIELD_VALUES.items()
    }
    fields |= dict(zip(("year", "month", "day", "hour"), partition))
    return make_flight(time=time, latitude=latitude, longitude=longitude, **fields)


def _make_circling_flights() -> list[dict]:
    """Build flights that turn across midnight: right, left, right then left, and with a gap that interrupts the turn."""
    heading_deltas = {
        "right": [60] * 9,
        "left": [-90] * 9,
        "both": [90] * 4 + [-179] * 5,
        "paused": [60] * 9,
    }
    return [
        make_flight(
            flight_id,
            BASE_EPOCH_SECONDS
            + 180 * (step - 4)
            + (flight_id == "paused" and step > 4),
            heading=sum(deltas[:step]) % 360,
        )
        for flight_id, deltas in heading_deltas.items()
        for step in range(len(deltas) + 1)
    ]


def _make_tied_regional_flights() -> list[dict]:
    """Build airborne flights that produce a tie between two airlines and two manufacturers."""
    return [
        make_flight(
            f"regional{number}",
            route="AAA-DDD",
            airline_iata=f"X{number}",
            aircraft_code=f"T{number}",
        )
        for number in (1, 2)
    ]


def _random_flight_record(rng: random.Random, observations: list[dict]) -> dict:
    source = (
        rng.choice(observations) if rng.random() < 0.2 else _random_observation(rng)
    )
    record = {name: source[name] for name in FLIGHT_FIELDS if rng.random() > 0.02}
    edge_case_times = [
        "5",
        5.5,
        2**31,
        True,
        None,
        {},
        BASE_EPOCH_SECONDS + 100_000,
        BASE_EPOCH_SECONDS + 7,
    ]
    return record | (
        {"time": rng.choice(edge_case_times)} if rng.random() < 0.1 else {}
    )


def _topic(rng: random.Random, records: list[dict]) -> list[dict]:
    payloads = [
        json.dumps(
            {"timestamp": _random_value_or_missing(rng, TIMESTAMPS), "data": record}
        ).encode()
        for record in records
    ]
    payloads += [*MALFORMED_PAYLOADS, *rng.sample(payloads, len(payloads) // 10)]
    rng.shuffle(payloads)
    delays = [-0.5, 0, 599.9, 600.9, 601, 3_600]
    return [
        {
            "msg_offset": 3 * index,
            "received_at": BASE_DATETIME + timedelta(seconds=rng.choice(delays)),
            "value": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def _random_poll(rng: random.Random, poll_id: int) -> dict:
    def random_record() -> dict | None:
        string_fields = {
            name: _random_value_or_missing(rng, FIELD_VALUES[name])
            for name in ("id", "callsign", "airline_icao")
        }
        numeric_fields = {
            "latitude": rng.choice([None, 1e-7, -33.25, math.inf]),
            "time": BASE_EPOCH_SECONDS,
        }
        numeric_fields["on_ground"] = rng.randrange(2)
        return None if rng.random() < 0.1 else string_fields | numeric_fields

    records = (
        None if poll_id == 0 else [random_record() for _ in range(abs(poll_id - 1))]
    )
    return {
        "poll_id": poll_id,
        "fetched_at": BASE_DATETIME + timedelta(seconds=poll_id / 4),
        "records": records,
    }


def _random_airports(rng: random.Random) -> list[dict]:
    earlier = [
        (_random_value_or_missing(rng, CODES), *rng.choice(POSITIONS[:17]))
        for _ in range(12)
    ]
    current = [
        ("AAA", 10, 10),
        ("BBB", 10, 10),
        ("CCC", 0, -179.5),
        ("DDD", 3, 7),
        ("EEE", 20, 40),
        ("POL", 89.5, 90),
    ]
    return make_airports(*earlier, *current, ("é:1", 95, 5), ("NOP", "N/A", 3))


def _random_airline(rng: random.Random) -> dict:
    field_values = {
        "name": ["One Air", "Ünö"],
        "code": ["X1", "X2"],
        "icao": ["XXA", "XXB"],
    }
    return {
        name: _random_value_or_missing(rng, values)
        for name, values in field_values.items()
    }


def _random_dimension_messages(rng: random.Random) -> list[dict]:
    def random_airport() -> dict:
        return {
            "iata": _random_value_or_missing(rng, [*CODES[:4], "NEW"]),
            "name": None,
            "latitude": _random_value_or_missing(rng, [7, 1.5, 2.0]),
        }

    def random_zone() -> dict:
        return {
            "zone": _random_value_or_missing(rng, ["a", "b"]),
            "tl_y": _random_value_or_missing(rng, [1, 2.5, "3", "Infinity", [1]]),
            "br_x": 4,
        }

    unchanged_airport = {
        "iata": "EEE",
        "name": "EEE Field",
        "latitude": 20,
        "longitude": 40,
        "icao": "N/A",
    }
    records_by_topic = {
        "airlines": [_random_airline(rng) for _ in range(40)],
        "airports": [unchanged_airport, *(random_airport() for _ in range(30))],
        "zones": [random_zone() for _ in range(20)],
        "Zones": [random_zone()],
    }
    return [
        {"topic": topic, **message}
        for topic, records in records_by_topic.items()
        for message in _topic(rng, records)
    ]


def _random_responses(rng: random.Random) -> list[dict]:
    invalid_records = [None, 7, "text", '{"Name": "quoted"}', [{"Name": "nested"}], {}]
    box = {"tl_y": 1, "tl_x": 2.5, "br_y": "3"}
    zone_tree = {
        "z": box | {"subzones": {"y": box, "x": {"subzones": {"deep": box}}, "w": 7}},
        "empty": {"subzones": {}},
    }
    zone_tree |= {
        "b": box,
        "unset": box | {"subzones": None},
        "mistyped": {"subzones": [box]} | box,
        "a": None,
        "": 7,
    }
    bodies = [
        (
            "airlines",
            json.dumps(
                [
                    {"Name": 'Air "é"', "Code": 7, "ICAO": None},
                    {"name": "wrong case"},
                    *invalid_records,
                ]
            ),
        ),
        (
            "airports",
            json.dumps(
                [
                    {"iata": "AAA", "altitude": 7, "latitude": 2.0, "longitude": "N/A"},
                    *invalid_records,
                ]
                * 2
            ),
        ),
        ("zones", json.dumps(zone_tree)),
        ("weather", "[{}]"),
        *(
            (topic, body)
            for topic in ("airlines", "zones")
            for body in (None, "", "[]", "{}", "[{}, {", '{"a": {}} x')
        ),
    ]
    fetch_times = [BASE_DATETIME + timedelta(seconds=rng.random()) for _ in bodies]
    return [
        {
            "response_id": index,
            "topic": topic,
            "fetched_at": fetch_times[index],
            "body": body,
        }
        for index, (topic, body) in enumerate(bodies)
    ]
