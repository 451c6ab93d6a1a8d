"""Flight sessionization and takeoff/landing detection that stay correct when reports arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, floor_to
from skytally.functions.values import is_airborne
from skytally.plans.observations import movement_type
from skytally.streaming.revised import IncrementalHourlyTable
from skytally.streaming.runner import parse_flight_reports


class TrackingSessions(IncrementalHourlyTable):
    """Sessions of continuous coverage per flight, including open sessions. A late message can merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str, max_gap_seconds: int = 300):
        super().__init__(
            spark,
            folder,
            "sessions",
            "id string, first_time long, last_time long, observations long",
        )
        self.max_gap_seconds = max_gap_seconds

    def reports(self, df: DataFrame) -> DataFrame:
        return to_intervals(
            parse_flight_reports(df),
            F.col("time"),
            F.lit(1).cast("long").alias("observations"),
        )

    def revise(
        self, reports_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> DataFrame:
        observation_count = F.sum("observations").alias("observations")
        return merge_intervals(
            reports_df.unionByName(existing_df), self.max_gap_seconds, observation_count
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("hour_start")


def to_intervals(
    reports_df: DataFrame, epoch_seconds: Column, *extra_cols: Column
) -> DataFrame:
    """Convert each report to a zero-length interval at `epoch_seconds`."""
    bounds = (
        epoch_seconds.cast("long").alias(name) for name in ("first_time", "last_time")
    )
    return reports_df.select(
        "id",
        *bounds,
        floor_to(epoch_seconds, SECONDS_PER_HOUR).alias("hour_start"),
        *extra_cols,
    )


def merge_intervals(
    intervals_df: DataFrame, max_gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge each flight's intervals at most `max_gap_seconds` apart, assigning each result to the hour it ends in."""
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *aggregates,
    ]
    # Intervals starting in the same gap-sized bucket always merge. Pre-aggregating them limits the window's
    # input to one row per bucket, regardless of how many messages a flight sends.
    buckets_df = intervals_df.groupBy(
        "id", floor_to("first_time", max_gap_seconds + 1)
    ).agg(*agg_exprs)
    flight_window = Window.partitionBy("id").orderBy("first_time")
    max_prev_end = F.max("last_time").over(
        flight_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "breaks", F.col("first_time") - max_prev_end > max_gap_seconds
        )
        .withColumn("session", F.count_if("breaks").over(flight_window))
        .groupBy("id", "session")
        .agg(*agg_exprs)
        .withColumn("hour_start", floor_to("last_time", SECONDS_PER_HOUR))
    )


class TakeoffsAndLandings(IncrementalHourlyTable):
    """Ground state transitions per flight. A late message can add, move or retract events.

    Each row holds one flight's events for one hour, along with the ground states they were derived from: at most
    one per second, plus the last state before that hour.
    """

    def __init__(self, spark: SparkSession, folder: str):
        state = "struct<time: long, airborne: boolean>"
        event = "struct<time: long, event: string, previous_time: long>"
        columns = (
            f"id string, events array<{event}>, states array<{state}>, before {state}"
        )
        super().__init__(spark, folder, "events", columns)

    def reports(self, df: DataFrame) -> DataFrame:
        state = F.struct(
            F.col("time").cast("long").alias("time"), is_airborne().alias("airborne")
        )
        valid_df = parse_flight_reports(df, "on_ground").where(
            is_airborne().isNotNull()
        )
        return valid_df.select(
            "id",
            floor_to("time", SECONDS_PER_HOUR).alias("hour_start"),
            state.alias("state"),
        )

    def revise(
        self, reports_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> DataFrame:
        existing_states_df = existing_df.select(
            "id", "hour_start", "before", F.explode("states").alias("state")
        )
        # Deduplicate by timestamp. On a conflict, the airborne state sorts last and is kept.
        states = F.filter(
            "reported",
            lambda state, i: ~state["time"].eqNullSafe(
                F.get("reported", i + 1)["time"]
            ),
        )
        prev_state = F.lag(F.element_at("states", -1)).over(
            Window.partitionBy("id").orderBy("hour_start")
        )
        events = F.transform(
            "states",
            lambda state, i: _transition_event(
                F.coalesce(F.get("states", i - 1), "before"), state
            ),
        )
        return (
            reports_df.unionByName(existing_states_df, allowMissingColumns=True)
            .groupBy("id", "hour_start")
            .agg(
                F.sort_array(F.collect_set("state")).alias("reported"),
                F.max("before").alias("before"),
            )
            .withColumn("states", states)
            .withColumn("before", F.coalesce(prev_state, "before"))
            .withColumn("events", F.array_compact(events))
        )

    def read(self) -> DataFrame:
        return self.table.read().select("id", F.inline("events"))


def _transition_event(prev_state: Column, state: Column) -> Column:
    """Return the event between two consecutive ground states, or null if there is no transition."""
    event_type = movement_type(state["airborne"], prev_state["airborne"])
    event = F.struct(
        state["time"].alias("time"),
        event_type.alias("event"),
        prev_state["time"].alias("previous_time"),
    )
    return F.when(event_type.isNotNull(), event)
