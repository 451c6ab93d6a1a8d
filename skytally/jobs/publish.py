"""Publish stored responses from the flight data source as messages on the four topics.

Each record extractor returns one row per poll or response, with `source_id`, `fetched_at` and a `records` array.
Airline and airport records are JSON strings, so that each value preserves its source type.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from skytally.functions.clock import format_iso
from skytally.functions.envelope import (
    STRING_MARKER,
    json_type,
    mark_strings,
    decode_message_value,
    decode_envelopes,
    parse_json,
    encode_envelope,
    encode_json_envelope,
    unmark_json,
)
from skytally.functions.values import null_if_missing
from skytally.schemas import AIRPORT, BOX, DIMENSION_SCHEMAS, POLLED_FLIGHT, PROVENANCE
from skytally.session import run_concurrently
from skytally.sources.storage import list_names, touch
from skytally.sources.topics import MessageTarget, TopicNames
from skytally.streaming.runner import await_any_termination, foreach_batch_writer, start

log = logging.getLogger(__name__)

RECORD_SCHEMAS = {**DIMENSION_SCHEMAS, "flights": POLLED_FLIGHT}

# Mappings from published field name to source JSON key.
_AIRLINE_KEYS = {"name": "Name", "code": "Code", "icao": "ICAO"}
_AIRPORT_KEYS = {name: name for name in AIRPORT.names}

_JSON_OBJECT_TYPE = MapType(StringType(), StringType())
_ZONE_NODE_SCHEMA = StructType(list(BOX)).add("subzones", _JSON_OBJECT_TYPE)


def extract_flight_records(polls: DataFrame) -> DataFrame:
    """Extract the non-null records from each poll. A failed poll has no records."""
    return polls.select(
        F.col("poll_id").alias("source_id"),
        "fetched_at",
        F.array_compact("records").alias("records"),
    )


def shape_airlines(responses: DataFrame) -> DataFrame:
    """Extract airline records from each response whose body is a JSON array."""
    return _select_records(responses, "airlines", _parse_record_array(_AIRLINE_KEYS))


def shape_airports(responses: DataFrame) -> DataFrame:
    """Extract airport records from each response whose body is a JSON array."""
    return _select_records(responses, "airports", _parse_record_array(_AIRPORT_KEYS))


def shape_zones(responses: DataFrame) -> DataFrame:
    """Extract bounding boxes, in document order, from each response whose body is a zone tree.

    A subdivided zone yields its direct subzones instead of its own box. Missing corners are not inherited.
    """

    def parse_box(zone: Column, subzone: Column, node: Column) -> Column:
        corners = F.coalesce(parse_json(node, BOX), parse_json(F.lit("{}"), BOX))
        return corners.withField("zone", zone).withField("subzone", subzone)

    def extract_boxes(zone: Column) -> Column:
        subzones = F.map_entries(
            parse_json(zone["value"], _ZONE_NODE_SCHEMA)["subzones"]
        )
        subzone_boxes = F.transform(
            subzones,
            lambda subzone: parse_box(zone["key"], subzone["key"], subzone["value"]),
        )
        return F.coalesce(
            subzone_boxes,
            F.array(parse_box(zone["key"], F.lit(None).cast("string"), zone["value"])),
        )

    return _select_records(
        responses,
        "zones",
        F.flatten(
            F.transform(
                F.map_entries(parse_json("body", _JSON_OBJECT_TYPE)), extract_boxes
            )
        ),
    )


def _select_records(responses: DataFrame, kind: str, records: Column) -> DataFrame:
    filtered_df = responses.where(F.col("topic") == kind)
    return filtered_df.select(
        F.col("response_id").alias("source_id"), "fetched_at", records.alias("records")
    )


def _parse_record_array(field_mapping: dict[str, str]) -> Column:
    """Parse each object in the JSON array `body` separately, so an invalid element does not affect the others."""
    source_schema = StructType(
        [
            StructField(STRING_MARKER + key, StringType())
            for key in field_mapping.values()
        ]
    )
    template = "{" + ",".join(f'"{field}":%s' for field in field_mapping) + "}"
    elements = parse_json(mark_strings("body"), ArrayType(StringType()))
    objects = F.array_compact(
        F.transform(elements, lambda element: parse_json(element, source_schema))
    )
    return F.transform(
        objects,
        lambda row: F.format_string(
            template, *(unmark_json(row[f.name]) for f in source_schema)
        ),
    )


_RECORD_EXTRACTORS = {
    "zones": shape_zones,
    "airlines": shape_airlines,
    "airports": shape_airports,
}


def publish_topic(
    publications: DataFrame,
    kind: str,
    target: MessageTarget,
    topic: str,
    batch_name: str | None = None,
) -> None:
    """Publish one message per record, timestamped with the fetch time of its poll or response.

    Dimensions are published in order, because lookups use the first matching zone and the last airport for a code.
    Flights are keyed by id to preserve per-flight message order.
    """
    # With an inner explode, Catalyst would add a filter that evaluates the record extraction a second time.
    records = publications.withColumn("timestamp", format_iso("fetched_at")).select(
        "source_id",
        "fetched_at",
        "timestamp",
        F.posexplode_outer("records").alias("position", "record"),
    )
    if records.schema["record"].dataType == StringType():
        value = encode_json_envelope("timestamp", "record")
    else:
        value = encode_envelope(
            "timestamp",
            F.struct(*(f"record.{name}" for name in RECORD_SCHEMAS[kind].names)),
        )
    key_columns = (
        [] if kind in DIMENSION_SCHEMAS else [null_if_missing("record.id").alias("key")]
    )
    messages = records.where(F.col("position").isNotNull()).select(
        "fetched_at",
        "source_id",
        F.col("position").cast("long"),
        value.alias("value"),
        *key_columns,
    )
    target.publish(messages, topic, ordered=kind in DIMENSION_SCHEMAS, batch=batch_name)
    log.info("published %s to topic %s", kind, topic)


def publish_all(
    polls: DataFrame,
    responses: DataFrame,
    target: MessageTarget,
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Publish the dimensions, then the flights, and return the message count for each poll and response."""
    records_by_kind = {
        kind: extract(responses) for kind, extract in _RECORD_EXTRACTORS.items()
    } | {"flights": extract_flight_records(polls)}

    def publish(kind: str) -> None:
        publish_topic(records_by_kind[kind], kind, target, topics.of(kind))

    run_concurrently(polls.sparkSession, publish, DIMENSION_SCHEMAS)
    publish("flights")

    message_count = (
        F.coalesce(F.array_size("records"), F.lit(0)).cast("long").alias("messages")
    )
    summaries = (
        publications.select(
            F.lit(topics.of(kind)).alias("topic"),
            "source_id",
            "fetched_at",
            message_count,
        )
        for kind, publications in records_by_kind.items()
    )
    envelope_timestamp = format_iso("fetched_at").alias("envelope_timestamp")
    return reduce(DataFrame.union, summaries).select(
        "topic", "source_id", envelope_timestamp, "messages"
    )


@contextmanager
def publishing(
    polls: DataFrame,
    responses: DataFrame,
    target: MessageTarget,
    checkpoint: str,
    topics: TopicNames = TopicNames(),
    interval: str | None = None,
) -> Iterator[list[StreamingQuery]]:
    """Publish both streams for the duration of the `with` block, resuming from the `checkpoint` directory.

    Pending responses are published before the block is entered and before any poll. Each micro-batch is named by
    publisher id and batch id, so writes to a topic folder are idempotent no matter when the job is interrupted.
    """
    spark = polls.sparkSession
    if not list_names(spark, f"{checkpoint}/name"):
        touch(spark, f"{checkpoint}/name/{uuid.uuid4().hex}")
    publisher_id = list_names(spark, f"{checkpoint}/name")[0]

    def publish_responses(batch_df: DataFrame, batch_id: int) -> None:
        for kind, extract in _RECORD_EXTRACTORS.items():
            publish_topic(
                extract(batch_df),
                kind,
                target,
                topics.of(kind),
                f"{publisher_id}-{batch_id}",
            )

    def publish_polls(batch_df: DataFrame, batch_id: int) -> None:
        publish_topic(
            extract_flight_records(batch_df),
            "flights",
            target,
            topics.flights,
            f"{publisher_id}-{batch_id}",
        )

    start(
        foreach_batch_writer(responses, publish_responses),
        f"{checkpoint}/responses",
        None,
    ).awaitTermination()
    queries = [
        start(
            foreach_batch_writer(polls, publish_polls), f"{checkpoint}/polls", interval
        )
    ]
    try:
        if interval:
            queries.append(
                start(
                    foreach_batch_writer(responses, publish_responses),
                    f"{checkpoint}/responses",
                    interval,
                )
            )
        yield queries
    finally:
        for query in queries:
            query.stop()


def publish_new(
    polls: DataFrame,
    responses: DataFrame,
    target: MessageTarget,
    checkpoint: str,
    topics: TopicNames = TopicNames(),
    interval: str | None = None,
) -> None:
    """Publish both streams incrementally from the checkpoint. With an `interval`, run until either query fails."""
    with publishing(polls, responses, target, checkpoint, topics, interval) as queries:
        await_any_termination(*queries)


def summarize_publications(messages: DataFrame) -> DataFrame:
    """Count a topic's `messages` and their numeric JSON values (`numbers`) per `envelope_timestamp`."""
    schema = (
        StructType()
        .add(f"{STRING_MARKER}timestamp", "string")
        .add(f"{STRING_MARKER}data", _JSON_OBJECT_TYPE)
    )
    decoded_df = messages.select(
        F.inline(F.array(parse_json(mark_strings(decode_message_value()), schema)))
    )
    numeric_values = F.filter(
        F.map_values("data"), lambda value: json_type(value).isin("integer", "decimal")
    )
    aggregations = F.count("*").alias("messages"), F.sum(
        F.array_size(numeric_values)
    ).alias("numbers")
    envelope_timestamp = F.substr("timestamp", F.lit(2)).alias("envelope_timestamp")
    return (
        decoded_df.toDF("timestamp", "data")
        .groupBy(envelope_timestamp)
        .agg(*aggregations)
    )


def decode_published_records(messages: DataFrame, kind: str) -> DataFrame:
    """Decode published messages into provenance columns, `envelope_timestamp` and the record's fields."""
    return decode_envelopes(messages, RECORD_SCHEMAS[kind], non_finite=True).select(
        *PROVENANCE.names,
        F.col("envelope.timestamp").alias("envelope_timestamp"),
        "envelope.data.*",
    )
