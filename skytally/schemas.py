"""Schema definitions for feed records and the tables that store them."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, preserving their order in `schema`."""
    return StructType([field for field in schema if field.name in names])


# Raw ingested records. Most numeric fields stay strings because the source mixes in markers such as "N/A".
FLIGHT = _struct(
    id=_TEXT,
    icao_24bit=_TEXT,
    latitude=_TEXT,
    longitude=_TEXT,
    heading=_TEXT,
    altitude=_TEXT,
    ground_speed=_TEXT,
    aircraft_code=_TEXT,
    registration=_TEXT,
    time=_INT,
    origin_airport_iata=_TEXT,
    destination_airport_iata=_TEXT,
    number=_TEXT,
    airline_iata=_TEXT,
    on_ground=_TEXT,
    vertical_speed=_TEXT,
    callsign=_TEXT,
    airline_icao=_TEXT,
)
AIRLINE = _struct(name=_TEXT, code=_TEXT, icao=_TEXT)
AIRPORT = _struct(
    name=_TEXT, iata=_TEXT, icao=_TEXT, altitude=_TEXT, latitude=_TEXT, longitude=_TEXT
)
BOX = _struct(tl_y=_DOUBLE, tl_x=_DOUBLE, br_y=_DOUBLE, br_x=_DOUBLE)
ZONE = _struct(zone=_TEXT, subzone=_TEXT, **_field_types(BOX))

FLIGHT_FIELDS = tuple(FLIGHT.names)
DIMENSION_SCHEMAS = {"airlines": AIRLINE, "zones": ZONE, "airports": AIRPORT}

# A flight record as polled from the source and published, with numeric types.
POLLED_FLIGHT = _struct(
    **_field_types(FLIGHT)
    | dict.fromkeys(("latitude", "longitude"), _DOUBLE)
    | dict.fromkeys(
        ("heading", "altitude", "ground_speed", "on_ground", "vertical_speed"), _INT
    )
)

HOUR_COLUMNS = ("year", "month", "day", "hour")
LANDED_FLIGHT = _struct(**_field_types(FLIGHT), **dict.fromkeys(HOUR_COLUMNS, _INT))

MESSAGE = _struct(msg_offset=_LONG, received_at=_INSTANT, value=BinaryType())
# The publisher also records each message's source poll or response and its position within that source.
PROVENANCE = _struct(source_id=_LONG, position=_LONG)
PUBLISHED_MESSAGE = _struct(**_field_types(MESSAGE), **_field_types(PROVENANCE))

TABLE_SCHEMAS = {
    "flights": LANDED_FLIGHT,
    # `ord` is the publish sequence number: the row with the highest `ord` for a key is the latest.
    **{
        name: _struct(ord=_LONG, **_field_types(schema))
        for name, schema in DIMENSION_SCHEMAS.items()
    },
    "flight_messages": MESSAGE,
    "reference_messages": _struct(topic=_TEXT, **_field_types(MESSAGE)),
    "flight_polls": _struct(
        poll_id=_LONG, fetched_at=_INSTANT, records=ArrayType(POLLED_FLIGHT)
    ),
    "reference_responses": _struct(
        response_id=_LONG, topic=_TEXT, fetched_at=_INSTANT, body=_TEXT
    ),
    "aircraft_types": _struct(aircraft_code=_TEXT, manufacturer=_TEXT),
    "airline_countries": _struct(airline_icao=_TEXT, country=_TEXT),
    "sectors": _struct(sector_id=_LONG, name=_TEXT, **_field_types(BOX)),
}
