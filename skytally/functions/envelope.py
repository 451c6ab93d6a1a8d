"""Encode and decode message envelopes: UTF-8 JSON of the form {"timestamp": ISO 8601 string, "data": record}."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from skytally.functions.values import ColumnOrName, as_column, evaluate_once

STRING_MARKER = "#"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'


def parse_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse exactly one JSON value, or return null. A type mismatch in an object nulls only the affected field."""
    return F.transform(F.array(_parse_wrapped_json(text, schema)), _unwrap_json)[0]


def _parse_wrapped_json(
    text: ColumnOrName, schema: DataType, non_finite: bool = False
) -> Column:
    """Parse JSON inside a wrapper object to detect trailing content, which `from_json` ignores.

    The text must be valid inside both an array and an object, and only whitespace can follow a value in both.
    In the object, other trailing content prevents `complete` from being parsed.
    """
    wrapper_schema = StructType().add("content", schema).add("complete", "boolean")
    # Spark accepts single quotes and NaN by default. Neither is valid JSON.
    options = {"allowSingleQuotes": False, "allowNonNumericNumbers": non_finite}
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped_json = F.concat(F.lit('{"content":'), text, F.lit(',"complete":true}'))
    return F.from_json(F.when(is_single_value, wrapped_json), wrapper_schema, options)


def _unwrap_json(frame: Column) -> Column:
    return F.when(frame["complete"], frame["content"])


def mark_strings(json: ColumnOrName) -> Column:
    """Prefix every JSON string and key with `STRING_MARKER`, so 7 and "7" stay distinct when parsed as strings."""
    return F.regexp_replace(json, _JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')


def json_type(marked: Column) -> Column:
    """Return the JSON type of a marked value that was parsed as a string. Numbers are "integer" or "decimal"."""
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(STRING_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )


def unmark_json(marked: Column) -> Column:
    """Convert a marked value back to JSON, removing the string markers and preserving its original type."""
    quoted = F.btrim(F.to_json(F.array(F.substr(marked, F.lit(2)))), F.lit("[]"))
    unmarked = F.regexp_replace(
        marked, f'"{STRING_MARKER}{_JSON_STRING_PATTERN[1:]}', '"$1'
    )
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(STRING_MARKER), quoted)
        .otherwise(unmarked)
    )


def decode_message_value() -> Column:
    """Decode a message's `value` as a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("value").cast("string"))


def encode_json_envelope(timestamp: ColumnOrName, record: ColumnOrName) -> Column:
    """Return the envelope bytes for a record that is already serialized as JSON."""
    return F.format_string('{"timestamp":"%s","data":%s}', timestamp, record).cast(
        "binary"
    )


def encode_envelope(timestamp: ColumnOrName, record: ColumnOrName) -> Column:
    """Serialize a record to envelope bytes, writing null fields explicitly."""
    envelope = F.struct(
        as_column(timestamp).alias("timestamp"), as_column(record).alias("data")
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"}).cast("binary")


def decode_envelopes(
    messages: DataFrame, record_schema: StructType, non_finite: bool = False
) -> DataFrame:
    """Add an `envelope` struct (timestamp, data), decoded from `value`, to a batch or stream of messages.

    `envelope` is null unless the value is a UTF-8 JSON object, and `envelope.data` is null unless it is also an
    object. Only the fields in `record_schema` are decoded, so include just those needed. With `non_finite`,
    double fields also accept the strings that `encode_envelope` writes for NaN and infinite values.
    """
    schema = StructType().add("timestamp", "string").add("data", record_schema)
    wrapper = _parse_wrapped_json(decode_message_value(), schema, non_finite)
    return messages.withColumn("envelope", evaluate_once(wrapper)).withColumn(
        "envelope", _unwrap_json(F.col("envelope"))
    )
