"""Merges and upserts of topic messages into stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import parse_iso
from skytally.functions.envelope import decode_envelopes
from skytally.functions.values import is_present
from skytally.jobs.ingest import to_flight_rows
from skytally.maintenance.layout import merged_rows_path
from skytally.operators.ranking import first_per_group
from skytally.plans.dimensions import latest_dimension_rows
from skytally.plans.observations import latest_flight_state, nullify_markers
from skytally.schemas import AIRPORT, FLIGHT, FLIGHT_FIELDS, HOUR_COLUMNS, LANDED_FLIGHT
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.storage import exists, materialize, materialize_and_measure
from skytally.sources.tables import append_rows, read_if_present
from skytally.streaming.runner import parse_flight_reports

_OBSERVATION_KEY = ["id", "time"]


def merge_new_observations(messages: DataFrame, path: str) -> DataFrame:
    """Insert observations with a new (id, time) key into the flights table at `path`, and return them as stored.

    The first message per key is written unchanged to its arrival hour's partition. The merge is append-only, so other
    partitions are untouched and a repeated or resumed run inserts only the rows still missing. Rows are first copied
    to `merged_rows_path` so that they survive recompaction of their partition.
    """
    spark = messages.sparkSession
    if exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"a stream owns {path}, so readers would not see merged rows; merge into a compacted copy"
        )

    decoded = decode_envelopes(messages, FLIGHT).select(
        "*", "envelope.data.id", "envelope.data.time"
    )
    deduplicated = first_per_group(
        decoded.where(is_present("id") & F.col("time").isNotNull()),
        _OBSERVATION_KEY,
        [F.asc("msg_offset")],
    )
    candidates, bounds = materialize_and_measure(
        to_flight_rows(deduplicated), first=F.min("time"), last=F.max("time")
    )

    def read_time_range() -> DataFrame:
        """Read stored rows in the messages' time range. Parquet statistics let the scan skip the other history."""
        return read_if_present(spark, path, LANDED_FLIGHT).where(
            F.col("time").between(bounds["first"], bounds["last"])
        )

    existing_keys = read_time_range().select(*_OBSERVATION_KEY).distinct()
    new_rows = materialize(
        candidates.join(existing_keys, _OBSERVATION_KEY, "left_anti").select(
            *LANDED_FLIGHT.names
        )
    )
    append_rows(new_rows, merged_rows_path(path), HOUR_COLUMNS)
    append_rows(new_rows, path, HOUR_COLUMNS)
    return (
        read_time_range()
        .join(new_rows, _OBSERVATION_KEY, "left_semi")
        .select(*LANDED_FLIGHT.names)
    )


def flight_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each flight's last known state."""
    return KeyedTable(spark, path, FLIGHT, ["id"])


def seed_flight_state(table: KeyedTable, flights: DataFrame) -> None:
    """Populate the state table from the observation history."""
    table.replace(latest_flight_state(flights), table.next_version())


def upsert_flight_state(table: KeyedTable, messages: DataFrame) -> DataFrame:
    """Upsert each flight's latest message if newer than its stored state. Returns the table with a `change` column."""
    latest = first_per_group(
        parse_flight_reports(messages, *FLIGHT_FIELDS),
        ["id"],
        [F.desc("time"), F.desc("msg_offset")],
    )
    return _upsert(table, latest, ["time"], F.col("time") > F.col("stored.time"))


def airport_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current airports, unique by IATA code so that joins cannot fan out."""
    return KeyedTable(spark, path, AIRPORT, ["iata"])


def seed_airports(table: KeyedTable, airports: DataFrame) -> None:
    """Populate the airport table from the landed dimension."""
    table.replace(latest_dimension_rows(airports, "iata"), table.next_version())


def upsert_airports(table: KeyedTable, messages: DataFrame) -> DataFrame:
    """Upsert the latest published message per IATA code, including nulls. Returns the table with a `change` column.

    Messages without a parseable timestamp are treated as the oldest.
    """
    decoded = decode_envelopes(messages, AIRPORT).select(
        "msg_offset",
        parse_iso("envelope.timestamp").alias("published_at"),
        "envelope.data.*",
    )
    latest_first = [F.desc_nulls_last("published_at"), F.desc("msg_offset")]
    latest = first_per_group(nullify_markers(decoded, "iata"), ["iata"], latest_first)
    return _upsert(
        table, latest, AIRPORT.names, F.struct(*AIRPORT.names) != F.col("stored")
    )


def _upsert(
    table: KeyedTable,
    candidates: DataFrame,
    compare_columns: Sequence[str],
    update_condition: Column,
) -> DataFrame:
    """Upsert candidates and return the table with each row's `change`: "inserted", "updated" or "kept".

    New keys are inserted. Existing keys are updated where `update_condition` holds, which can reference `stored`, a
    struct of the existing row's `compare_columns`. The same join labels the change, avoiding a full table diff.
    """
    keys = list(table.keys)
    stored = table.read().select(*keys, F.struct(*compare_columns).alias("stored"))
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(update_condition, "updated")
        .alias("change")
    )
    changes = candidates.join(stored, keys, "left").select(
        *table.schema.names, change_type
    )
    changes = materialize(changes.dropna(subset="change"))
    table.upsert(changes, table.next_version())
    return (
        table.read()
        .join(changes.select(*keys, "change"), keys, "left")
        .fillna({"change": "kept"})
    )
