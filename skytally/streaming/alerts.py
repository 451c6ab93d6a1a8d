"""Alerts derived from the flights topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.values import is_airborne, to_finite_double
from skytally.streaming.events import to_intervals, merge_intervals
from skytally.streaming.revised import IncrementalHourlyTable
from skytally.streaming.runner import parse_flight_reports

_POSITION_FIELDS = ("latitude", "longitude", "altitude")
_FIELDS = ("on_ground", "callsign", *_POSITION_FIELDS)


class LostContacts(IncrementalHourlyTable):
    """Airborne flights with no messages for more than `silence_seconds`, with their last known position.

    The table stores each flight's contact intervals by arrival time, and uses the latest arrival across all flights
    as the current time. A backfilled message that falls within a gap retracts or moves the corresponding alert.
    """

    def __init__(self, spark: SparkSession, folder: str, silence_seconds: int = 600):
        report_type = f"struct<time: int, msg_offset: long, {', '.join(f'{name}: string' for name in _FIELDS)}>"
        columns = f"id string, first_time long, last_time long, last_heard_at timestamp, newest {report_type}"
        super().__init__(spark, folder, "contacts", columns)
        self.silence_seconds = silence_seconds

    def reports(self, messages_df: DataFrame) -> DataFrame:
        cols = F.col("received_at").alias("last_heard_at"), F.struct(
            "time", "msg_offset", *_FIELDS
        ).alias("newest")
        return to_intervals(
            parse_flight_reports(messages_df, *_FIELDS),
            F.unix_seconds("received_at"),
            *cols,
        )

    def revise(
        self, reports_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> DataFrame:
        aggregates = (F.max(name).alias(name) for name in ("last_heard_at", "newest"))
        return merge_intervals(
            reports_df.unionByName(existing_df), self.silence_seconds, *aggregates
        )

    def read(self) -> DataFrame:
        contacts_df = self.table.read()
        seconds_since_contact = contacts_df.agg(F.max("last_time")).scalar() - F.col(
            "last_time"
        )
        return contacts_df.where(
            is_airborne("newest.on_ground")
            & (seconds_since_contact > self.silence_seconds)
        ).select(
            "id",
            "last_heard_at",
            F.col("newest.time").cast("long").alias("time"),
            "newest.callsign",
            *(
                to_finite_double(f"newest.{name}").alias(name)
                for name in _POSITION_FIELDS
            ),
        )
