"""Tests for streaming tables with out-of-order messages, restarts and micro-batch replay."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from skytally.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from skytally.plans.dimensions import Continents
from skytally.queries.sql import render_statement
from skytally.sources.tables import read_table
from skytally.sources.topics import TopicFolder
from skytally.streaming.alerts import LostContacts
from skytally.streaming.events import TakeoffsAndLandings, TrackingSessions
from skytally.streaming.landing import DistinctObservations, Quarantine
from skytally.streaming.state import AirlineLeaderboard, LatestFlightState
from skytally.streaming.windows import AirlineWindows, ZoneSlidingTraffic
from tests import awkward
from tests.support import (
    BASE_EPOCH_SECONDS,
    BASE_DATETIME,
    assert_same_rows,
    encode_envelope,
    make_messages,
    collect_sorted_rows,
    run_sql,
    write_parquet_file,
)

LIVE_TABLES = {
    "quarantine_flight_messages": Quarantine,
    "stream_distinct_observations": DistinctObservations,
    "stream_latest_flight_state": LatestFlightState,
    "stream_airline_leaderboard": AirlineLeaderboard,
    "stream_airline_windows": AirlineWindows,
    "stream_zone_sliding_traffic": ZoneSlidingTraffic,
    "stream_tracking_sessions": TrackingSessions,
    "stream_takeoffs_landings": TakeoffsAndLandings,
    "stream_lost_contacts": LostContacts,
}


class FlightStreamHarness:
    """Append one file per delivery to a flights topic and restart a streaming table to process it."""

    def __init__(self, spark, base_dir, table_factory):
        self.folder, self.deliveries = base_dir, 0
        self.open = partial(table_factory, spark, str(base_dir / "table"))
        self.stream = partial(TopicFolder(str(base_dir)).stream, spark, "flights")

    def deliver(self, rows):
        self.deliveries += 1
        write_parquet_file(
            self.folder / "flights" / str(self.deliveries) / "part.parquet",
            "flight_messages",
            rows,
        )

    def catch_up(self):
        return self.open().catch_up(self.stream())

    def send(self, *reports, **options):
        self.deliver(
            make_messages(
                *(encode_envelope(**data) for data in reports),
                first_offset=100 * self.deliveries,
                **options,
            )
        )
        return collect_sorted_rows(self.catch_up())

    def stop_before_the_batch_is_acknowledged(self):
        table = self.open()
        original_write = table.write

        def write_then_fail(batch_df, batch_id):
            original_write(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        table.write = write_then_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            table.catch_up(self.stream())


@pytest.fixture(scope="module")
def topic():
    messages = awkward.generate_tables()["flight_messages"]
    random.Random(13).shuffle(messages)
    return messages


@pytest.fixture(scope="module")
def disturbed(spark, awkward_dir, tmp_path_factory, topic):
    """Build all streaming tables concurrently from three deliveries, replaying the second after a failure."""
    continents = Continents(read_table(spark, awkward_dir, "zones"))

    def run_with_replay(table_cls, base_dir):
        harness = FlightStreamHarness(
            spark,
            base_dir,
            (
                partial(table_cls, continents=continents)
                if table_cls is ZoneSlidingTraffic
                else table_cls
            ),
        )
        harness.deliver(topic[:100])
        harness.catch_up()
        harness.deliver(topic[100:-40])
        harness.stop_before_the_batch_is_acknowledged()
        harness.deliver(topic[-40:])
        harness.catch_up()
        return harness.open()

    with ThreadPoolExecutor(max_workers=len(LIVE_TABLES)) as pool:
        return {
            query: pool.submit(
                run_with_replay, table_cls, tmp_path_factory.mktemp(query)
            )
            for query, table_cls in LIVE_TABLES.items()
        }


def test_leaderboard_removes_airline_when_last_flight_lands(spark, tmp_path):
    def make_report(flight_id, time, on_ground):
        return {
            "id": flight_id,
            "time": time,
            "on_ground": on_ground,
            "airline_icao": flight_id[0],
        }

    harness = FlightStreamHarness(spark, tmp_path, AirlineLeaderboard)
    assert harness.send(
        make_report("A1", 5, 0), make_report("A2", 5, 0), make_report("B1", 5, 0)
    ) == [("A", 2, 1), ("B", 1, 2)]
    assert harness.send({"id": "no time"}) == [("A", 2, 1), ("B", 1, 2)]
    assert harness.send(
        make_report("A1", 9, 1), make_report("A2", 1, 1), make_report("B1", 9, 1)
    ) == [("A", 1, 1)]


def test_late_message_merges_two_sessions(spark, tmp_path):
    harness = FlightStreamHarness(spark, tmp_path, TrackingSessions)
    assert harness.send({"id": "f", "time": 0}, {"id": "f", "time": 600}) == [
        ("f", 0, 0, 1),
        ("f", 600, 600, 1),
    ]
    assert harness.send({"id": "f", "time": 300}) == [("f", 0, 600, 3)]


def test_late_messages_update_and_retract_landing(spark, tmp_path):
    def make_report(time, on_ground):
        return {"id": "f", "time": time, "on_ground": on_ground}

    harness = FlightStreamHarness(spark, tmp_path, TakeoffsAndLandings)
    assert harness.send(make_report(0, 0), make_report(9 * SECONDS_PER_DAY, 1)) == [
        ("f", 9 * SECONDS_PER_DAY, "landing", 0)
    ]
    assert harness.send(make_report(SECONDS_PER_DAY, 1)) == [
        ("f", SECONDS_PER_DAY, "landing", 0)
    ]
    assert (
        harness.send(
            make_report(SECONDS_PER_DAY, 0), make_report(9 * SECONDS_PER_DAY, 0)
        )
        == []
    )


def test_messages_over_ten_minutes_late_go_to_the_side_table(spark, tmp_path):
    harness = FlightStreamHarness(spark, tmp_path, AirlineWindows)
    reports = [
        {"id": "f", "time": time, "on_ground": 0}
        for time in (BASE_EPOCH_SECONDS, BASE_EPOCH_SECONDS - 1)
    ]
    assert harness.send(
        *reports, received_at=BASE_DATETIME + timedelta(seconds=600.9)
    ) == [(BASE_EPOCH_SECONDS, None, 1, 1)]
    assert collect_sorted_rows(
        harness.open().late_messages(), "msg_offset", "value"
    ) == [(1, encode_envelope(**reports[1]))]


def test_lost_contact_alert_fires_once_and_only_for_timed_out_airborne_flights(
    spark, tmp_path
):
    harness = FlightStreamHarness(spark, tmp_path, LostContacts)

    def send_reports(minute, **on_ground_by_flight):
        reports = (
            {"id": flight_id, "time": minute, "on_ground": on_ground}
            for flight_id, on_ground in on_ground_by_flight.items()
        )
        return [
            alert[:2]
            for alert in harness.send(
                *reports, received_at=BASE_DATETIME + timedelta(minutes=minute)
            )
        ]

    assert send_reports(0, lost=0, landed=1, talking=0) == []
    assert send_reports(9, talking=0) == []
    assert send_reports(18, talking=0) == [("lost", BASE_DATETIME)]
    assert send_reports(27, talking=0) == [("lost", BASE_DATETIME)]


def test_alerts_are_independent_of_file_order_and_batch_size(
    spark, awkward_dir, tmp_path, topic
):
    harness = FlightStreamHarness(spark, tmp_path, LostContacts)
    harness.stream = partial(
        TopicFolder(str(tmp_path), max_files_per_batch=1).stream, spark, "flights"
    )
    newest_first = sorted(
        topic, key=lambda message: message["received_at"], reverse=True
    )
    for chunk in (newest_first[:50], newest_first[-50:], newest_first[50:-50]):
        harness.deliver(chunk)
    assert_same_rows(
        collect_sorted_rows(harness.catch_up()),
        run_sql(awkward_dir, render_statement("stream_lost_contacts"))[1],
    )


@pytest.mark.parametrize(
    "kind", [TakeoffsAndLandings, TrackingSessions, AirlineLeaderboard]
)
def test_batch_reads_only_hourly_partitions_for_its_flights(spark, tmp_path, kind):
    def make_report(flight_id, hour, on_ground):
        return {
            "id": flight_id,
            "time": int(hour * SECONDS_PER_HOUR),
            "on_ground": on_ground,
            "airline_icao": "AAA",
        }

    history = [
        make_report(flight_id, hour, int(flight_id == "parked"))
        for hour in range(40)
        for flight_id in ("parked", f"f{hour}")
    ]
    new_reports = [make_report("parked", 40, 0), make_report("f3", 3.05, 1)]
    harness = FlightStreamHarness(spark, tmp_path / "in two batches", kind)
    harness.send(*history)

    # Temporarily corrupt all other hourly partitions so the batch fails unless they are pruned.
    required_partitions = {f"hour_start={hour * SECONDS_PER_HOUR}" for hour in (3, 39)}
    files = harness.folder.glob("table/*/hour_start=*/*/*.parquet")
    file_backups = {
        path: path.read_bytes()
        for path in files
        if path.parents[1].name not in required_partitions
    }
    assert len(file_backups) >= 38
    for path in file_backups:
        path.write_bytes(b"spoilt")
    harness.deliver(
        make_messages(
            *(encode_envelope(**data) for data in new_reports), first_offset=100
        )
    )
    harness.open().follow(harness.stream()).awaitTermination()
    for path, content in file_backups.items():
        path.write_bytes(content)
    assert collect_sorted_rows(harness.open().read()) == FlightStreamHarness(
        spark, tmp_path / "at once", kind
    ).send(*history, *new_reports)
