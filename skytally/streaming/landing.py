"""Stricter ingestion of the flights topic: quarantine malformed messages or deduplicate observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.clock import SECONDS_PER_HOUR, floor_to
from skytally.functions.envelope import decode_envelopes, parse_json
from skytally.jobs.ingest import to_flight_rows
from skytally.schemas import FLIGHT, FLIGHT_FIELDS, HOUR_COLUMNS, LANDED_FLIGHT
from skytally.sources.tables import (
    overwrite_partitions,
    overwrite_table,
    read_if_present,
    read_partitions,
)
from skytally.streaming.runner import LiveTable, parse_flight_reports

_STRING_TIME_SCHEMA = StructType().add("data", StructType().add("time", "string"))


def rejection_reason() -> Column:
    """Return the reason a decoded flight message is malformed, or null if it is valid.

    Missing-value markers and absent fields are considered valid.
    """
    # Only the few messages without a usable time are re-parsed, to distinguish a missing time from a type mismatch.
    has_time = parse_json(F.col("value").cast("string"), _STRING_TIME_SCHEMA)["data"][
        "time"
    ].isNotNull()
    return (
        F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "empty")
        .when(F.col("envelope").isNull(), "not_json")
        .when(F.col("envelope.data").isNull(), "no_data")
        .when(F.col("envelope.data.time").isNull() & has_time, "bad_time")
    )


class Quarantine(LiveTable):
    """Writes valid messages to `<folder>/flights` and malformed ones, with a reason, to `<folder>/rejected`.

    Both tables use the batch id as their last partition column, so a replayed batch overwrites its own files.
    """

    def changes(self, messages_df: DataFrame) -> DataFrame:
        validated_df = decode_envelopes(messages_df, FLIGHT).withColumn(
            "reason", rejection_reason()
        )
        return validated_df.withColumn(
            "value", F.when(F.col("reason").isNotNull(), F.col("value"))
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = to_flight_rows(batch.where(F.col("reason").isNull())).withColumn(
            "batch", F.lit(batch_id)
        )
        overwrite_partitions(
            valid_df, f"{self.folder}/flights", [*HOUR_COLUMNS, "batch"], gather=False
        )
        rejected_df = batch.where(F.col("reason").isNotNull()).select(
            "msg_offset", "received_at", "reason", "value"
        )
        overwrite_table(rejected_df, f"{self.folder}/rejected/batch={batch_id}")

    def read(self) -> DataFrame:
        """Return the rejected messages with their rejection reason and raw payload."""
        schema = "msg_offset long, received_at timestamp, reason string, value binary"
        return read_if_present(self.spark, f"{self.folder}/rejected", schema).drop(
            "batch"
        )

    def landed(self) -> DataFrame:
        """Return the valid messages as rows of the flights table."""
        return read_if_present(
            self.spark, f"{self.folder}/flights", LANDED_FLIGHT
        ).drop("batch")


class DistinctObservations(LiveTable):
    """Deduplicates observations on write, no matter how late a duplicate arrives.

    Batches are deduplicated against the output table, which avoids unbounded streaming state. Duplicates share the
    same event time, so each batch is compared only with the hourly partitions it covers.
    """

    _STORED = StructType(list(FLIGHT)).add("hour_start", "long").add("batch", "long")

    def changes(self, messages_df: DataFrame) -> DataFrame:
        reports_df = parse_flight_reports(messages_df, *FLIGHT_FIELDS)
        return reports_df.select(
            *FLIGHT_FIELDS, floor_to("time", SECONDS_PER_HOUR).alias("hour_start")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/observations"
        hours = batch.agg(F.collect_set("hour_start")).first()[0]
        existing_df = read_partitions(
            self.spark, path, self._STORED, "hour_start", hours
        )
        new_df = batch.distinct().subtract(
            existing_df.where(F.col("batch") != batch_id).select(*batch.columns)
        )
        overwrite_partitions(
            new_df.withColumn("batch", F.lit(batch_id)), path, ["hour_start", "batch"]
        )

    def read(self) -> DataFrame:
        return read_if_present(
            self.spark, f"{self.folder}/observations", self._STORED
        ).select(*FLIGHT_FIELDS)
