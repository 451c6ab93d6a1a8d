"""A Type 2 slowly changing dimension (SCD) of airlines, built from repeatedly published snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import parse_iso
from skytally.functions.envelope import decode_envelopes
from skytally.operators.sequences import bucket_index, with_run_numbers
from skytally.plans.observations import nullify_markers
from skytally.schemas import AIRLINE
from skytally.sources.tables import overwrite_table


def build_airline_versions(messages: DataFrame) -> DataFrame:
    """Return one row per validity period of an airline's name and code. The current version has a null `valid_to`.

    Reverting to earlier values creates a new version. Absence from a snapshot does not close the current version.
    """

    def is_unchanged(previous: Column, current: Column) -> Column:
        return previous["name"].eqNullSafe(current["name"]) & previous[
            "code"
        ].eqNullSafe(current["code"])

    decoded = decode_envelopes(messages, AIRLINE).select(
        "msg_offset",
        parse_iso("envelope.timestamp").alias("published_at"),
        "envelope.data.*",
    )
    snapshots = nullify_markers(decoded, "icao", "published_at")
    day_bucket = bucket_index(F.unix_seconds("published_at"))
    versions = (
        with_run_numbers(
            snapshots,
            ["icao"],
            is_unchanged,
            ["published_at", "msg_offset"],
            day_bucket,
        )
        .groupBy("icao", F.col("run").cast("int").alias("version"), "name", "code")
        .agg(F.min("published_at").alias("valid_from"))
    )
    end_times = versions.select(
        "icao",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["icao", "version"], "left")


def write_airline_history(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table with the versions built from the airlines topic, and return the table."""
    history = build_airline_versions(messages)
    overwrite_table(history, path)
    return messages.sparkSession.read.schema(history.schema).parquet(path)
