"""Schema drift detection: compare topic payloads with the schemas used to ingest them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from skytally.functions.envelope import (
    STRING_MARKER,
    json_type,
    mark_strings,
    decode_message_value,
    parse_json,
)
from skytally.schemas import DIMENSION_SCHEMAS, FLIGHT

_DECLARED_SCHEMAS = {"flights": FLIGHT, **DIMENSION_SCHEMAS}
_DATA_KEY = f"{STRING_MARKER}data"


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the count and offset range of messages with a data object, per `topic`, field and JSON type.

    This reveals new fields, which ingestion drops, and type changes, which it turns into nulls. A declared field
    missing from a message has the type "absent". For duplicate JSON keys, the last value is used. Messages are
    pre-aggregated by shape (field names and types), so only the few distinct shapes are exploded into fields.
    """
    data = parse_json(
        mark_strings(decode_message_value()),
        StructType().add(_DATA_KEY, MapType(StringType(), StringType())),
    )[_DATA_KEY]
    shape = F.transform(
        F.map_entries(data),
        lambda entry: F.struct(
            F.substr(entry.key, F.lit(2)).alias("field"),
            json_type(entry.value).alias("type"),
        ),
    )
    declared_fields = F.coalesce(
        *(
            F.when(F.col("topic") == topic, F.lit(schema.names))
            for topic, schema in _DECLARED_SCHEMAS.items()
        )
    )
    last_type = F.expr(
        "coalesce(try_element_at(filter(shape, member -> member.field = field), -1).type, 'absent')"
    )
    return (
        messages.where(F.col("topic").isin(*_DECLARED_SCHEMAS))
        .groupBy("topic", shape.alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        )
        .withColumn("field", F.explode(F.array_union("shape.field", declared_fields)))
        .groupBy("topic", "field", last_type.alias("json_type"))
        .agg(
            F.array_contains(declared_fields, F.col("field")).alias("declared"),
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
        )
    )
