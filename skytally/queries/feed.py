"""Entry points for the publish, ingest and report jobs, and for the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs import ingest, publish, report
from skytally.jobs.chain import run_chain
from skytally.schemas import PROVENANCE
from skytally.sources.storage import scratch_path
from skytally.sources.tables import read_table, read_tables
from skytally.sources.topics import TopicArchive, TopicFolder


def _publish_and_read(
    spark: SparkSession, publications: DataFrame, kind: str
) -> DataFrame:
    topics = TopicFolder(scratch_path(spark, "topics"))
    publish.publish_topic(publications, kind, topics, kind)
    return publish.decode_published_records(topics.read(spark, kind), kind)


def publish_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each polled flight record as a JSON message and return the decoded messages."""
    polls = publish.extract_flight_records(read_table(spark, data_dir, "flight_polls"))
    return _publish_and_read(spark, polls, "flights").drop(*PROVENANCE.names)


def publish_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airline in the source responses and return the decoded messages."""
    airlines = publish.shape_airlines(
        read_table(spark, data_dir, "reference_responses")
    )
    return _publish_and_read(spark, airlines, "airlines").drop(*PROVENANCE.names)


def publish_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airport in the source responses and return the decoded messages."""
    airports = publish.shape_airports(
        read_table(spark, data_dir, "reference_responses")
    )
    return _publish_and_read(spark, airports, "airports").drop(*PROVENANCE.names)


def publish_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source's zone hierarchies as ordered bounding boxes and return the decoded messages."""
    zones = publish.shape_zones(read_table(spark, data_dir, "reference_responses"))
    return _publish_and_read(spark, zones, "zones").withColumnsRenamed(
        {"source_id": "response_id", "position": "ord"}
    )


def publish_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four topics and return the message count per poll or response."""
    polls, responses = read_tables(
        spark, data_dir, "flight_polls", "reference_responses"
    )
    return publish.publish_all(
        polls, responses, TopicFolder(scratch_path(spark, "topics"))
    )


def ingest_flight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flight stream into a table partitioned by ingestion hour and return the table."""
    root = scratch_path(spark, "landed")
    ingest.start_flight_ingest(
        TopicArchive(data_dir).stream(spark, "flights"), root
    ).awaitTermination()
    return read_table(spark, root, "flights")


def _load_and_read(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    root = scratch_path(spark, "landed")
    ingest.load_dimension(TopicArchive(data_dir).read(spark, kind), kind, root)
    return read_table(spark, root, kind)


def load_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the airlines topic and return the table."""
    return _load_and_read(spark, data_dir, "airlines")


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the airports topic and return the table."""
    return _load_and_read(spark, data_dir, "airports")


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the zones topic, preserving message order, and return the table."""
    return _load_and_read(spark, data_dir, "zones")


def ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flight stream and the three dimensions, and return row and key counts for each table."""
    root = scratch_path(spark, "landed")
    ingest.ingest_all(spark, TopicArchive(data_dir), root)
    return ingest.summarize_landed_tables(spark, root)


def flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and display the eight results of the classic report, and return them as one DataFrame."""
    return report.digest(
        report.run_report(spark, data_dir, scratch_path(spark, "report"))
    )


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest and report on stored source responses. Return the busiest airline and ingested row count."""
    polls, responses = read_tables(
        spark, data_dir, "flight_polls", "reference_responses"
    )
    root = scratch_path(spark, "chain")
    results = run_chain(polls, responses, TopicFolder(f"{root}/topics"), root)
    row_count = read_table(spark, root, "flights").groupBy().count()
    return results["busiest_airline"].withColumn("landed_rows", row_count.scalar())
