"""Incremental live tables where a new message can update previously written rows for its flight."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.hourly_table import FLIGHT_HOUR_KEYS, HourlyTable
from skytally.streaming.runner import LiveTable


class IncrementalHourlyTable(LiveTable):
    """Stores rows by flight and hour, and recomputes only those a batch can affect.

    Spark's state store tracks the hours in which each flight has reports. For each flight in a batch, those hours are
    recomputed starting from the last one before the flight's earliest message in the batch. On-time data therefore
    touches two hours however long the flight has been parked, a very late message touches only the few hours of its
    own flight, and the cost is independent of the length of the table's history.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, columns: str):
        super().__init__(spark, folder)
        self.table = HourlyTable(spark, f"{folder}/{name}", columns)

    @abstractmethod
    def reports(self, messages_df: DataFrame) -> DataFrame:
        """Extract the columns the table needs from each message, including `id` and `hour_start`."""

    @abstractmethod
    def revise(
        self, reports_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Apply the new reports and return the rows that replace `existing_df`."""

    def changes(self, messages_df: DataFrame) -> DataFrame:
        reports_df = self.reports(messages_df)
        flight_hours_df = reports_df.groupBy("id").agg(
            F.collect_set("hour_start").alias("hours")
        )
        return reports_df.unionByName(flight_hours_df, allowMissingColumns=True)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        affected_df = (
            batch.groupBy("id")
            .agg(
                F.min("hour_start").alias("oldest"),
                F.flatten(F.collect_list("hours")).alias("hours"),
            )
            .withColumn(
                "since",
                F.expr(
                    "coalesce(array_max(filter(hours, hour -> hour < oldest)), oldest)"
                ),
            )
            .selectExpr(
                "id", "explode(filter(hours, hour -> hour >= since)) AS hour_start"
            )
        )
        hours = (
            affected_df.agg(F.collect_set("hour_start")).first()[0] if batch_id else []
        )
        existing_df = self.table.read_hours(hours, before=batch_id).join(
            affected_df, FLIGHT_HOUR_KEYS, "left_semi"
        )
        updated_df = self.revise(
            batch.where("hours IS NULL").drop("hours"), existing_df, batch_id
        )
        self.table.revise(updated_df, batch_id, retract=existing_df)
