"""Traffic counts over event-time windows. A late message updates the windows that it belongs to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, floor_to
from skytally.functions.values import is_airborne
from skytally.maintenance.rollup import HourlyRollup
from skytally.plans.dimensions import Continents, with_numeric_coordinates
from skytally.schemas import MESSAGE
from skytally.sources.tables import overwrite_table, read_if_present
from skytally.streaming.runner import LiveTable, parse_flight_reports


def _explode_to_windows(
    reports: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Return one row per report and containing window, adding `window_start` and the window's `hour_start`."""
    window = F.window(
        F.timestamp_seconds("time"),
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
    )
    return (
        reports.withColumn("window", window)
        .withColumn("window_start", F.unix_seconds("window.start"))
        .withColumn("hour_start", floor_to("window_start", SECONDS_PER_HOUR))
    )


class AirlineWindows(LiveTable):
    """Observation counts per airline and tumbling window. Messages exceeding the maximum delay go to a side table.

    Lateness is measured per message, from event time to arrival time, so it does not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        window_seconds: int = 300,
        max_delay_seconds: int = 600,
    ):
        super().__init__(spark, base_dir)
        self.window_seconds = window_seconds
        self.max_delay_seconds = max_delay_seconds
        schema_ddl = "window_start long, airline_icao string, observations long, airborne long, hour_start long"
        self._counts = HourlyRollup(spark, base_dir, schema_ddl, self._add_up)

    def changes(self, messages: DataFrame) -> DataFrame:
        is_late = F.unix_seconds("received_at") - F.col("time") > self.max_delay_seconds
        reports = parse_flight_reports(messages, "airline_icao", "on_ground")
        return reports.withColumns(
            {"late": is_late, "value": F.when(is_late, F.col("value"))}
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_table(
            batch.where("late").select(*MESSAGE.names),
            f"{self.folder}/late/batch={batch_id}",
        )
        on_time = _explode_to_windows(
            batch.where(~F.col("late")), self.window_seconds, self.window_seconds
        )
        increments = on_time.withColumns(
            {
                "observations": F.lit(1),
                "airborne": F.when(is_airborne(), 1).otherwise(0),
            }
        )
        self._counts.take_in(self._add_up(increments), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read().drop("hour_start")

    def late_messages(self) -> DataFrame:
        """Return the late messages written to the side table."""
        return read_if_present(self.spark, f"{self.folder}/late", MESSAGE).drop("batch")

    @staticmethod
    def _add_up(partial_counts: DataFrame) -> DataFrame:
        grouped = partial_counts.groupBy("hour_start", "window_start", "airline_icao")
        return grouped.agg(
            F.sum("observations").alias("observations"),
            F.sum("airborne").alias("airborne"),
        )


class ZoneSlidingTraffic(LiveTable):
    """Counts of airborne observations and distinct flights per continent and sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        continents: Continents,
        window_seconds: int = 900,
        slide_seconds: int = 300,
    ):
        super().__init__(spark, base_dir)
        self.continents = continents
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        schema_ddl = "window_start long, continent string, observations long, flights long, hour_start long"
        self._counts = HourlyRollup(spark, base_dir, schema_ddl, self._add_up)

    def changes(self, messages: DataFrame) -> DataFrame:
        airborne = parse_flight_reports(
            messages, "latitude", "longitude", "on_ground"
        ).where(is_airborne())
        return with_numeric_coordinates(airborne).select(
            "id", "time", "latitude", "longitude"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        windowed = _explode_to_windows(
            self.continents.label(batch), self.window_seconds, self.slide_seconds
        )
        self._counts.take_in(
            windowed.groupBy("hour_start", "window_start", "continent", "id").count(),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._counts.read().drop("hour_start")

    @staticmethod
    def _add_up(partial_counts: DataFrame) -> DataFrame:
        grouped = partial_counts.groupBy("hour_start", "window_start", "continent")
        return grouped.agg(
            F.sum("count").alias("observations"),
            F.count_distinct("id").alias("flights"),
        )
