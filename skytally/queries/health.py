"""Data quality checks for the feed and tables, and sketch-based approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.maintenance.rollup import store_aircraft_sketches
from skytally.plans import drift, estimates, quality
from skytally.sources.storage import scratch_path
from skytally.sources.tables import read_table, read_tables


def flight_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ingested field for missing values, cardinality and unparseable numbers."""
    return quality.flight_field_profile(read_table(spark, data_dir, "flights"))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed airport, airline and aircraft codes that have no match in the dimension tables."""
    return quality.unmatched_codes(
        *read_tables(
            spark, data_dir, "flights", "airports", "airlines", "aircraft_types"
        )
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys duplicated by republishing, and count the observations each would fan out in a join."""
    return quality.dimension_key_conflicts(
        *read_tables(spark, data_dir, "flights", "airports", "airlines")
    )


def shared_transponder_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transponder addresses used by more than one registration."""
    return quality.shared_transponder_addresses(read_table(spark, data_dir, "flights"))


def dimension_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each published airline, airport and zone snapshot, flagging truncated ones."""
    return quality.dimension_publications(
        read_table(spark, data_dir, "reference_messages")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed fields and JSON types per topic, along with declared fields missing from messages."""
    flights, references = read_tables(
        spark, data_dir, "flight_messages", "reference_messages"
    )
    dimensions = references.where("topic != 'flights'")
    return drift.message_schema_drift(
        dimensions.unionByName(flights.withColumn("topic", F.lit("flights")))
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each poll and any feed outages."""
    return quality.poll_health(read_table(spark, data_dir, "flight_messages"))


def arrival_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of observations whose partition hour differs from their event hour."""
    return quality.arrival_lag_by_hour(read_table(spark, data_dir, "flight_messages"))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate each airline's distinct aircraft count, daily and overall."""
    sketches = store_aircraft_sketches(
        read_table(spark, data_dir, "flights"), scratch_path(spark, "sketches")
    )
    return estimates.distinct_aircraft(sketches)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of airborne speed and altitude per aircraft type."""
    return estimates.speed_quantiles(read_table(spark, data_dir, "flights"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes by share of observations, with approximate counts."""
    return estimates.heavy_routes(read_table(spark, data_dir, "flights"))
