"""The latest state of each flight, and the airline ranking derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.clock import SECONDS_PER_HOUR, floor_to
from skytally.functions.values import is_airborne, to_finite_double
from skytally.operators.ranking import with_rank
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming.revised import IncrementalHourlyTable
from skytally.streaming.runner import LiveTable, parse_flight_reports


def _latest_message(*columns: Column) -> Column:
    """Aggregate to a struct of the latest message's `time`, `msg_offset` and `columns`, breaking ties by offset."""
    return F.max(
        F.struct(F.col("time").cast("long").alias("time"), "msg_offset", *columns)
    )


class LatestFlightState(LiveTable):
    """Each flight's last known position. An older observation never replaces a newer one, and state never expires.

    Spark's state store holds one fixed-size row per flight. Spark partially aggregates each batch before the shuffle
    and emits only the flights that appear in that batch.
    """

    _COLUMNS = "id string, time long, msg_offset long, latitude double, longitude double, altitude double"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = StructType.fromDDL(f"{self._COLUMNS}, airborne boolean")
        self._flights = KeyedTable(spark, f"{base_dir}/flights", schema, ["id"])

    def changes(self, messages: DataFrame) -> DataFrame:
        numeric_columns = ("latitude", "longitude", "altitude")
        return (
            parse_flight_reports(messages, *numeric_columns, "on_ground")
            .groupBy("id")
            .agg(
                _latest_message(
                    *map(F.col, numeric_columns), is_airborne().alias("airborne")
                ).alias("newest")
            )
            .select("id", "newest.*")
            .withColumns({name: to_finite_double(name) for name in numeric_columns})
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._flights.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self._flights.read()


class AirlineLeaderboard(IncrementalHourlyTable):
    """Airlines ranked by airborne flight count. Ties share a rank, and airlines with no airborne flights are omitted.

    Each batch updates the previous ranking incrementally: for each of its flights, the previous airline's count is
    decremented and, if the flight is still airborne, the current airline's count is incremented.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(
            spark,
            base_dir,
            "flights",
            "id string, time long, msg_offset long, counts_for string",
        )
        ranking_schema = StructType.fromDDL(
            "airline_icao string, flights long, place int"
        )
        self._ranking = KeyedTable(
            spark, f"{base_dir}/ranking", ranking_schema, ["airline_icao"]
        )

    def reports(self, messages: DataFrame) -> DataFrame:
        airline_if_airborne = F.when(is_airborne(), F.col("airline_icao")).alias(
            "counts_for"
        )
        reports = parse_flight_reports(messages, "on_ground", "airline_icao")
        return reports.select(
            "id",
            "time",
            "msg_offset",
            airline_if_airborne,
            floor_to("time", SECONDS_PER_HOUR).alias("hour_start"),
        )

    def revise(
        self, reports: DataFrame, previous_state: DataFrame, batch_id: int
    ) -> DataFrame:
        latest = _latest_message(F.col("counts_for"), F.col("hour_start")).alias(
            "newest"
        )
        flights = (
            reports.unionByName(previous_state)
            .groupBy("id")
            .agg(latest)
            .select("id", "newest.*")
        )
        counts = (
            self._ranking.read(before=batch_id)
            .select("airline_icao", "flights")
            .union(previous_state.select("counts_for", F.lit(-1)))
            .union(flights.select("counts_for", F.lit(1)))
            .groupBy("airline_icao")
            .agg(F.sum("flights").alias("flights"))
            .where(F.col("airline_icao").isNotNull() & (F.col("flights") > 0))
        )
        self._ranking.replace(with_rank(counts, "flights"), batch_id)
        return flights

    def read(self) -> DataFrame:
        return self._ranking.read()
