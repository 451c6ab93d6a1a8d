"""Ingest the four topics into Parquet tables under a storage root.

No rows are filtered or cleaned. Every message becomes one row, duplicates and missing-value markers are preserved,
and a malformed message becomes a row of nulls.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import hour_partition_columns
from skytally.functions.envelope import decode_envelopes
from skytally.functions.values import ColumnOrName
from skytally.schemas import DIMENSION_SCHEMAS, FLIGHT, HOUR_COLUMNS, TABLE_SCHEMAS
from skytally.session import run_concurrently
from skytally.sources.tables import overwrite_table, read_if_present, read_table
from skytally.sources.topics import MessageSource, TopicNames
from skytally.streaming.runner import start

log = logging.getLogger(__name__)

TABLE_KEYS = {"flights": "id", "airlines": "icao", "airports": "iata", "zones": "zone"}


class EmptyLoadError(RuntimeError):
    """Raised when loading an empty topic would overwrite a non-empty table."""


def to_flight_rows(
    decoded_df: DataFrame, clock: ColumnOrName = "received_at"
) -> DataFrame:
    """Convert decoded messages to flights table rows, with partition columns for the UTC hour of `clock`."""
    return decoded_df.withColumns(hour_partition_columns(F.unix_seconds(clock))).select(
        "envelope.data.*", *HOUR_COLUMNS
    )


def start_flight_ingest(
    messages: DataFrame,
    root: str,
    interval: str | None = None,
    clock: ColumnOrName = "received_at",
) -> StreamingQuery:
    """Append a stream of flight messages to `<root>/flights`, exactly once and without a shuffle.

    The checkpoint is stored in `<root>/flights_checkpoint`. `clock` defaults to arrival time, so a replay writes to
    the same hourly partitions; pass `F.current_timestamp()` to partition by processing time.
    """
    flights_df = to_flight_rows(decode_envelopes(messages, FLIGHT), clock)
    writer = (
        flights_df.writeStream.format("parquet")
        .partitionBy(*HOUR_COLUMNS)
        .option("path", f"{root}/flights")
    )
    return start(writer, f"{root}/flights_checkpoint", interval)


def load_dimension(messages: DataFrame, dimension: str, root: str) -> None:
    """Overwrite `<root>/<dimension>` with a topic's full history, storing the offset as `ord` for lookup ordering.

    Raises `EmptyLoadError` if the topic is empty and the existing table is not.
    """
    path = f"{root}/{dimension}"
    if (
        not read_if_present(
            messages.sparkSession, path, TABLE_SCHEMAS[dimension]
        ).isEmpty()
        and messages.isEmpty()
    ):
        raise EmptyLoadError(
            f"there are no {dimension} messages; {path} is left as it is"
        )
    df = decode_envelopes(messages, DIMENSION_SCHEMAS[dimension]).select(
        F.col("msg_offset").alias("ord"), "envelope.data.*"
    )
    overwrite_table(df, path)


def load_dimensions(
    spark: SparkSession,
    source: MessageSource,
    root: str,
    topics: TopicNames = TopicNames(),
) -> None:
    """Load the three dimension tables concurrently. An existing table is left unchanged if its topic is empty."""

    def load(dimension: str) -> None:
        try:
            load_dimension(source.read(spark, topics.of(dimension)), dimension, root)
        except EmptyLoadError as error:
            log.warning("%s", error)

    run_concurrently(spark, load, DIMENSION_SCHEMAS)


def ingest_all(
    spark: SparkSession,
    source: MessageSource,
    root: str,
    topics: TopicNames = TopicNames(),
    interval: str | None = None,
    clock: ColumnOrName = "received_at",
) -> None:
    """Start the flight stream, load the three dimensions while it runs, and wait for it to finish or fail."""
    ingest_query = start_flight_ingest(
        source.stream(spark, topics.flights), root, interval, clock
    )
    try:
        load_dimensions(spark, source, root, topics)
        ingest_query.awaitTermination()
    finally:
        ingest_query.stop()


def summarize_landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Return the row, null key and distinct key counts for each landed table."""
    summaries = (
        read_table(spark, root, name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, key in TABLE_KEYS.items()
    )
    return reduce(DataFrame.union, summaries)
