"""Orchestrate the jobs: sequentially from stored responses to the report, or concurrently as in production."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.jobs.ingest import ingest_all, load_dimensions, start_flight_ingest
from skytally.jobs.publish import publish_all, publishing
from skytally.jobs.report import run_report
from skytally.sources.topics import TopicNames, Transport
from skytally.streaming.runner import await_any_termination

_CATCH_UP_INTERVAL = "200 milliseconds"


def run_chain(
    polls: DataFrame,
    responses: DataFrame,
    transport: Transport,
    root: str,
    topics: TopicNames = TopicNames(),
) -> dict[str, DataFrame]:
    """Publish, ingest the topics under `root`, write the report to `<root>/report` and return its results."""
    spark = polls.sparkSession
    publish_all(polls, responses, transport, topics)
    ingest_all(spark, transport, root, topics)
    return run_report(spark, root, f"{root}/report")


def run_live(
    polls: DataFrame,
    responses: DataFrame,
    transport: Transport,
    root: str,
    topics: TopicNames = TopicNames(),
    interval: str | None = None,
    clock: Column | None = None,
) -> None:
    """Publish and ingest streams of polls and responses concurrently.

    Flights are partitioned by the hour of `clock`, which defaults to processing time. The two jobs share only the
    topics. Each resumes from its own checkpoint under `root`; if either fails, both stop and the error is raised.
    Dimensions are loaded once per run, after the pending responses have been published.
    Without an `interval`, the job exits once the backlog has been ingested.
    """
    spark = polls.sparkSession
    clock = F.current_timestamp() if clock is None else clock
    ingest_query = start_flight_ingest(
        transport.stream(spark, topics.flights),
        root,
        interval or _CATCH_UP_INTERVAL,
        clock,
    )
    try:
        with publishing(
            polls,
            responses,
            transport,
            f"{root}/publisher_checkpoint",
            topics,
            interval,
        ) as publish_queries:
            load_dimensions(spark, transport, root, topics)
            await_any_termination(*publish_queries, ingest_query)
        ingest_query.processAllAvailable()
    finally:
        ingest_query.stop()
