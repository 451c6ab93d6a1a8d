"""Table maintenance entry points: cleaning, rewriting and updating stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.values import to_finite_double
from skytally.maintenance import history, layout, merges, retention, rollup
from skytally.plans import observations
from skytally.schemas import FLIGHT_FIELDS
from skytally.sources.storage import scratch_path
from skytally.sources.tables import landed_between, read_table
from skytally.sources.topics import TopicArchive


def clean_typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observations with typed columns and nulls in place of missing-value markers, and return the table."""
    return layout.write_typed_flights(
        read_table(spark, data_dir, "flights"), scratch_path(spark, "typed")
    )


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the observation history and count the occurrences of each observation."""
    return observations.distinct_observations(read_table(spark, data_dir, "flights"))


def scan_landed_hours(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 31, 22),
    end: datetime = datetime(2025, 1, 1, 2),
) -> DataFrame:
    """Write flights partitioned by ingestion hour, then read only the partitions in `[start, end)`."""
    table = layout.write_by_hour(
        read_table(spark, data_dir, "flights"), scratch_path(spark, "flights")
    )
    return observations.nullify_markers(table.where(landed_between(start, end)))


def expire_landed_hours(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[datetime] = (
        datetime(2024, 12, 31, 12),
        datetime(2025, 1, 1, 6),
    ),
) -> DataFrame:
    """Write flights by ingestion hour, downsample and archive expired partitions per cutoff, and return both tiers."""
    root = scratch_path(spark, "tiers")
    layout.write_by_hour(read_table(spark, data_dir, "flights"), f"{root}/live")
    tiers = retention.TieredHistory(spark, f"{root}/live", f"{root}/archive")
    for cut_off in cut_offs:
        tiers.expire(cut_off)
    live = observations.nullify_markers(tiers.live()).selectExpr(
        "'live' AS tier", *FLIGHT_FIELDS, "1L AS observations"
    )
    return live.unionByName(tiers.archive().withColumn("tier", F.lit("archive")))


def repartition_by_observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history partitioned by event hour, and return each partition's total and moved-in row counts."""
    flights = read_table(spark, data_dir, "flights")
    return layout.repartition_by_observation_time(
        flights, scratch_path(spark, "observed")
    )


def merge_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flights topic into a copy of the history and return the newly inserted observations."""
    path = scratch_path(spark, "flights")
    layout.write_by_hour(read_table(spark, data_dir, "flights"), path)
    return merges.merge_new_observations(
        TopicArchive(data_dir).read(spark, "flights"), path
    )


def upsert_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each flight's latest state, upsert the flights topic, and return each state with its change type."""
    table = merges.flight_state_table(spark, scratch_path(spark, "flight-state"))
    merges.seed_flight_state(table, read_table(spark, data_dir, "flights"))
    states = merges.upsert_flight_state(
        table, TopicArchive(data_dir).read(spark, "flights")
    )
    position_cols = (
        to_finite_double(name).alias(name)
        for name in ("latitude", "longitude", "altitude")
    )
    return states.select(
        "id", F.col("time").cast("long"), *position_cols, "callsign", "change"
    )


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one airport per code, upsert the airports topic, and return each airport with its change type."""
    table = merges.airport_table(spark, scratch_path(spark, "airports"))
    merges.seed_airports(table, read_table(spark, data_dir, "airports"))
    return merges.upsert_airports(table, TopicArchive(data_dir).read(spark, "airports"))


def airline_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of each airline's name and code changes and return the table."""
    return history.write_airline_history(
        TopicArchive(data_dir).read(spark, "airlines"), scratch_path(spark, "history")
    )


def refresh_hourly_airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly airline rollup incrementally, one ingestion day at a time, and return it."""
    return rollup.refresh_hourly_airline_counts(
        read_table(spark, data_dir, "flights"), scratch_path(spark, "hourly")
    )
