"""Command-line interface to publish, ingest, report, maintain tables and run queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs.chain import run_chain, run_live
from skytally.jobs.ingest import ingest_all, summarize_landed_tables
from skytally.jobs.publish import publish_all, publish_new
from skytally.jobs.report import run_report
from skytally.maintenance import layout, merges, retention, rollup
from skytally.plans.dimensions import Continents
from skytally.queries.catalog import catalog
from skytally.session import build_session
from skytally.sources.tables import (
    landed_between,
    read_table,
    read_tables,
    stream_table,
)
from skytally.sources.topics import KafkaBroker, TopicArchive, TopicFolder, TopicNames
from skytally.streaming.alerts import LostContacts
from skytally.streaming.events import TakeoffsAndLandings, TrackingSessions
from skytally.streaming.landing import DistinctObservations, Quarantine
from skytally.streaming.state import AirlineLeaderboard, LatestFlightState
from skytally.streaming.windows import AirlineWindows, ZoneSlidingTraffic

_LIVE_TABLES = {
    "quarantine": Quarantine,
    "distinct-observations": DistinctObservations,
    "latest-state": LatestFlightState,
    "leaderboard": AirlineLeaderboard,
    "airline-windows": AirlineWindows,
    "zone-traffic": ZoneSlidingTraffic,
    "sessions": TrackingSessions,
    "takeoffs-landings": TakeoffsAndLandings,
    "lost-contacts": LostContacts,
}
_KEYED_TABLES = {
    "flights": (
        merges.flight_state_table,
        merges.seed_flight_state,
        merges.upsert_flight_state,
    ),
    "airports": (merges.airport_table, merges.seed_airports, merges.upsert_airports),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name:38}{inspect.getdoc(query)}")
    else:
        options.run(build_session(options.master), options)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish stored source responses to the four topics. With --checkpoint, publish only new responses."""
    if options.checkpoint:
        polls, responses = _read_source_streams(spark, options)
        publish_new(
            polls,
            responses,
            options.transport,
            options.checkpoint,
            _get_topic_names(options),
            options.interval,
        )
        return
    if options.interval:
        raise SystemExit(
            "--interval needs --checkpoint, to keep the publisher's progress"
        )
    polls, responses = read_tables(
        spark, options.data, "flight_polls", "reference_responses"
    )
    publish_all(polls, responses, options.transport, _get_topic_names(options)).groupBy(
        "topic"
    ).sum("messages").show()


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the flight stream and load the three dimension tables."""
    clock = F.current_timestamp() if options.clock == "processing" else "received_at"
    ingest_all(
        spark,
        options.transport,
        options.root,
        _get_topic_names(options),
        options.interval,
        clock,
    )
    summarize_landed_tables(spark, options.root).show()


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish and ingest new polls concurrently."""
    run_live(
        *_read_source_streams(spark, options),
        options.transport,
        options.root,
        _get_topic_names(options),
        options.interval,
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the eight queries of the classic report."""
    run_report(spark, options.root, options.output)


def _run_chain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the publish, ingest and report jobs sequentially."""
    polls, responses = read_tables(
        spark, options.data, "flight_polls", "reference_responses"
    )
    run_chain(
        polls, responses, options.transport, options.root, _get_topic_names(options)
    )


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a live table up to date from the flights topic."""
    table_cls = _LIVE_TABLES[options.table]
    extra_args = []
    if table_cls is ZoneSlidingTraffic:
        if not options.root:
            raise SystemExit("zone-traffic needs --root, to find the zones table")
        extra_args.append(Continents(read_table(spark, options.root, "zones")))
    messages = options.transport.stream(spark, options.flights_topic)
    table_cls(spark, options.output, *extra_args).follow(
        messages, options.interval
    ).awaitTermination()


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files of the landed flights table into a separate table."""
    partition_filter = landed_between(*options.hours) if options.hours else None
    layout.compact(
        spark,
        f"{options.root}/flights",
        options.output,
        options.file_megabytes * 2**20,
        partition_filter,
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay the flights topic into a compacted table, inserting missing observations."""
    inserted_df = merges.merge_new_observations(
        options.transport.read(spark, options.flights_topic), options.output
    )
    print(f"added {inserted_df.count()} observations")


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Downsample and archive the hourly partitions before a cutoff time."""
    retention.TieredHistory(spark, f"{options.root}/flights", options.output).expire(
        options.before
    )


def _run_upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a topic into a table keyed by flight or airport. A new table is seeded from the landed table."""
    open_table, seed, upsert = _KEYED_TABLES[options.table]
    table = open_table(spark, options.output)
    if table.next_version() == 0:
        seed(table, read_table(spark, options.root, options.table))
    upsert(
        table,
        options.transport.read(spark, _get_topic_names(options).of(options.table)),
    ).groupBy("change").count().show()


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the hourly rollup per airline."""
    rollup.refresh_hourly_airline_counts(
        read_table(spark, options.root, "flights"), options.output
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query and show its first rows, or write the full result to --output."""
    result = catalog()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _read_source_streams(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    return [
        stream_table(spark, options.data, name)
        for name in ("flight_polls", "reference_responses")
    ]


def _get_topic_names(options: argparse.Namespace) -> TopicNames:
    return TopicNames(
        **{
            field.name: getattr(options, f"{field.name}_topic")
            for field in fields(TopicNames)
        }
    )


_FOLDER_OPTIONS = {
    "data": "the folder that holds the input tables",
    "root": "the storage root of the landed tables",
    "output": "the folder to write to",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skytally", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_OPTIONS[option]
            )
        return subparser

    publish = add_command("publish", _run_publish, "data")
    publish.add_argument(
        "--checkpoint", help="the folder in which to keep what has been sent"
    )
    _add_transport_arguments(publish, writes=True, streams=True)

    ingest = add_command("ingest", _run_ingest, "root")
    ingest.add_argument(
        "--clock",
        choices=["arrival", "processing"],
        default="arrival",
        help="what picks the hour",
    )
    _add_transport_arguments(ingest, streams=True)

    _add_transport_arguments(
        add_command("live", _run_live, "data", "root"), writes=True, streams=True
    )
    add_command("report", _run_report, "root", "output")
    _add_transport_arguments(
        add_command("chain", _run_chain, "data", "root"), writes=True
    )

    follow = add_command("follow", _run_follow, "output")
    follow.add_argument("table", choices=_LIVE_TABLES)
    follow.add_argument("--root", help=_FOLDER_OPTIONS["root"])
    _add_transport_arguments(follow, streams=True)

    compact = add_command("compact", _run_compact, "root", "output")
    compact.add_argument(
        "--hours",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help="in UTC",
    )
    compact.add_argument(
        "--file-megabytes", type=int, default=layout.TARGET_FILE_BYTES // 2**20
    )
    _add_transport_arguments(add_command("merge", _merge, "output"))
    add_command("refresh", _run_refresh, "root", "output")
    add_command("expire", _run_expire, "root", "output").add_argument(
        "before", type=datetime.fromisoformat, help="in UTC"
    )

    upsert = add_command("upsert", _run_upsert, "root", "output")
    upsert.add_argument("table", choices=_KEYED_TABLES)
    _add_transport_arguments(upsert)

    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="one of those that `list` shows"
    )
    query.add_argument("--output", help=_FOLDER_OPTIONS["output"])
    commands.add_parser("list", help="List the queries.")
    return parser


def _add_transport_arguments(
    parser: argparse.ArgumentParser, writes: bool = False, streams: bool = False
) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--broker",
        dest="transport",
        type=KafkaBroker,
        metavar="HOST:PORT",
        help="Kafka servers",
    )
    group.add_argument(
        "--topic-folder",
        dest="transport",
        type=TopicFolder,
        metavar="PATH",
        help="topics as files",
    )
    if not writes:
        group.add_argument(
            "--archive",
            dest="transport",
            type=TopicArchive,
            metavar="PATH",
            help="captured topics",
        )
    if streams:
        parser.add_argument(
            "--interval",
            help='keep running, with a batch this often, such as "1 minute"',
        )
    for field in fields(TopicNames):
        parser.add_argument(
            f"--{field.name}-topic", default=field.default, metavar="NAME"
        )
