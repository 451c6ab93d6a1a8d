"""Incremental event-time rollups that accept arbitrarily late data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, floor_to
from skytally.plans.estimates import hourly_aircraft_sketches
from skytally.plans.observations import nullify_markers
from skytally.sources.storage import list_names, touch
from skytally.sources.tables import (
    landed_from,
    overwrite_partitions,
    read_if_present,
    read_partitions,
)


@dataclass(frozen=True)
class HourlyRollup:
    """A summary table in `<path>/summary`, partitioned by `hour_start` and built from partial aggregates.

    Partial aggregates are stored in `<path>/parts`, partitioned by hour and batch (`delivery`). Reprocessing a batch
    therefore overwrites only its own partitions, distinct counts stay exact across batches, and the cost of an update
    depends on the affected hours rather than the length of the history.
    """

    spark: SparkSession
    path: str
    summary_schema: str
    summarise: Callable[[DataFrame], DataFrame]

    def take_in(self, parts: DataFrame, batch_id: int) -> None:
        """Write one batch's partial aggregates and recompute the affected hours of the summary."""
        metrics = Observation()
        parts = parts.withColumn("delivery", F.lit(batch_id).cast("long"))
        observed = parts.observe(metrics, F.collect_set("hour_start").alias("hours"))
        overwrite_partitions(observed, f"{self.path}/parts", ["hour_start", "delivery"])

        hours = metrics.get.get("hours")
        if hours:
            affected_parts = read_partitions(
                self.spark, f"{self.path}/parts", parts.schema, "hour_start", hours
            )
            overwrite_partitions(
                self.summarise(affected_parts), f"{self.path}/summary", ["hour_start"]
            )

    def read(self) -> DataFrame:
        """Read the current summary."""
        return read_if_present(self.spark, f"{self.path}/summary", self.summary_schema)


def refresh_hourly_airline_counts(flights: DataFrame, path: str) -> DataFrame:
    """Incrementally refresh observation and flight counts per hour and airline, one landing day at a time.

    A rerun resumes from the last processed day, since more rows may have landed in it. Returns the summary.
    """
    spark = flights.sparkSession
    summary_schema = (
        "airline_icao string, observations long, flights long, hour_start long"
    )
    rollup = HourlyRollup(spark, path, summary_schema, _count_airline_hours)

    finished_days = list_names(spark, f"{path}/finished_days")
    pending = (
        flights.where(landed_from(datetime.strptime(finished_days[-1], "%Y%m%d")))
        if finished_days
        else flights
    )
    for year, month, day in sorted(
        pending.select("year", "month", "day").distinct().collect()
    ):
        landed = nullify_markers(
            flights.where(f"year = {year} AND month = {month} AND day = {day}"), "time"
        )
        partial_counts = landed.groupBy(
            floor_to("time", SECONDS_PER_HOUR).alias("hour_start"), "airline_icao", "id"
        ).count()
        batch_id = f"{year:04}{month:02}{day:02}"
        rollup.take_in(partial_counts, int(batch_id))
        touch(spark, f"{path}/finished_days/{batch_id}")
    return rollup.read().select("hour_start", "airline_icao", "observations", "flights")


def _count_airline_hours(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour_start", "airline_icao").agg(
        F.sum("count").alias("observations"), F.count_distinct("id").alias("flights")
    )


def store_aircraft_sketches(flights: DataFrame, path: str) -> DataFrame:
    """Write the hourly aircraft sketches of the landing days in `flights`, and return all sketches stored so far."""
    sketches = hourly_aircraft_sketches(flights)
    overwrite_partitions(sketches, path, ["year", "month", "day"])
    return read_if_present(flights.sparkSession, path, sketches.schema)
