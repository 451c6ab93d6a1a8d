"""Tests for publishing, ingestion and reporting: outputs, failure recovery and idempotency."""

import json
import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from skytally.jobs.chain import run_live
from skytally.jobs.ingest import (
    EmptyLoadError,
    ingest_all,
    summarize_landed_tables,
    load_dimension,
    start_flight_ingest,
)
from skytally.jobs.publish import (
    summarize_publications,
    publish_all,
    publish_new,
    shape_zones,
)
from skytally.schemas import FLIGHT_FIELDS
from skytally.sources.tables import read_table, read_tables, stream_table
from skytally.sources.topics import TopicArchive, TopicFolder, TopicNames
from tests.support import (
    BASE_DATETIME,
    get_parquet_mtimes,
    encode_envelope,
    make_flight,
    create_df,
    make_messages,
    collect_sorted_rows,
    write_parquet_file,
)


def test_zone_tree_flattens_to_direct_subzones(spark):
    corner = {"tl_x": 1}
    tree = {
        "z": corner
        | {"subzones": {"s2": corner, "s1": {"subzones": {"deep": corner}}}},
        "empty": corner | {"subzones": {}},
        "a": corner,
    }
    response = {
        "response_id": 1,
        "topic": "zones",
        "fetched_at": BASE_DATETIME,
        "body": json.dumps(tree),
    }
    boxes = (
        shape_zones(create_df(spark, "reference_responses", [response])).first().records
    )
    assert [(box.zone, box.subzone, box.tl_x) for box in boxes] == [
        ("z", "s2", 1),
        ("z", "s1", None),
        ("a", None, 1),
    ]


class TestPublishing:
    NAMES = TopicNames(flights="positions", zones="regions")

    @pytest.fixture(scope="class")
    @classmethod
    def published(cls, spark, awkward_dir, tmp_path_factory):
        topics = TopicFolder(str(tmp_path_factory.mktemp("topics")))
        polls_df, responses_df = read_tables(
            spark, awkward_dir, "flight_polls", "reference_responses"
        )
        return topics, publish_all(polls_df, responses_df, topics, cls.NAMES)

    def test_topic_message_counts_match_reported_counts(self, spark, published):
        topics, summary_df = published
        actual_counts = [
            (topic, *row)
            for topic in sorted(vars(self.NAMES).values())
            for row in collect_sorted_rows(
                topics.read(spark, topic).groupBy("source_id").count()
            )
        ]
        assert actual_counts == collect_sorted_rows(
            summary_df.where("messages > 0"), "topic", "source_id", "messages"
        )

    def test_flight_messages_include_all_fields_with_json_numbers(
        self, spark, published
    ):
        for (value,) in collect_sorted_rows(
            published[0].read(spark, "positions"), "value"
        ):
            message = json.loads(value)
            assert list(message) == ["timestamp", "data"]
            assert tuple(message["data"]) == FLIGHT_FIELDS
            assert isinstance(message["data"]["on_ground"], int)

    def test_dimensions_are_published_before_flights(self, spark, published):
        def get_arrival_times(topic):
            return collect_sorted_rows(published[0].read(spark, topic), "received_at")

        assert max(
            max(get_arrival_times(topic))
            for topic in ("regions", "airlines", "airports")
        ) < min(get_arrival_times("positions"))

    def test_zone_order_is_preserved_through_ingestion(
        self, spark, published, tmp_path
    ):
        load_dimension(published[0].read(spark, "regions"), "zones", str(tmp_path))
        loaded_zones = [
            zone
            for _, zone in collect_sorted_rows(
                read_table(spark, str(tmp_path), "zones"), "ord", "zone"
            )
        ]
        assert loaded_zones == ["z", "z", "z", "b", "unset", "mistyped", "a", ""]


class TestRunningPublisher:
    AIRPORT = {
        "name": '#["é\\',
        "iata": "N/A",
        "icao": {"a": ["#"]},
        "altitude": 7,
        "latitude": 2.0,
        "longitude": "-1",
    }

    @pytest.fixture(autouse=True)
    def places(self, spark, tmp_path):
        self.spark, self.folder, self.topics = (
            spark,
            tmp_path,
            TopicFolder(str(tmp_path / "topics")),
        )
        body = json.dumps([self.AIRPORT, json.dumps(self.AIRPORT), {"size_rank": 1}])
        response = {
            "response_id": 1,
            "topic": "airports",
            "fetched_at": BASE_DATETIME,
            "body": body,
        }
        write_parquet_file(
            tmp_path / "reference_responses" / "part.parquet",
            "reference_responses",
            [response],
        )

    def poll(self, minute, *flight_ids):
        poll = {
            "poll_id": minute,
            "fetched_at": BASE_DATETIME + timedelta(minutes=minute),
        }
        poll["records"] = [
            {"id": flight_id, "time": minute} for flight_id in flight_ids
        ]
        write_parquet_file(
            self.folder / "flight_polls" / f"{minute}.parquet", "flight_polls", [poll]
        )

    def streams(self):
        return [
            stream_table(self.spark, str(self.folder), name)
            for name in ("flight_polls", "reference_responses")
        ]

    def test_publishes_polls_and_responses_exactly_once_with_source_types(self):
        class FailingTopicFolder(TopicFolder):
            def publish(self, *args, **kwargs):
                super().publish(*args, **kwargs)
                raise InterruptedError("stopped on purpose")

        self.poll(5, "a", "a")
        publish_new(*self.streams(), self.topics, f"{self.folder}/progress")
        self.poll(6, "b")
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            publish_new(
                *self.streams(),
                FailingTopicFolder(self.topics.root),
                f"{self.folder}/progress",
            )
        self.poll(1, "late")
        for _ in range(2):
            publish_new(*self.streams(), self.topics, f"{self.folder}/progress")

        summary = collect_sorted_rows(
            summarize_publications(self.topics.read(self.spark, "flights"))
        )
        assert summary == [
            ("2025-01-01T00:01:00", 1, 1),
            ("2025-01-01T00:05:00", 2, 2),
            ("2025-01-01T00:06:00", 1, 1),
        ]
        messages = collect_sorted_rows(
            self.topics.read(self.spark, "airports"), "position", "value"
        )
        records = [json.loads(value)["data"] for _, value in messages]
        assert repr(records) == repr([self.AIRPORT, dict.fromkeys(self.AIRPORT)])

    def test_run_live_partitions_new_polls_by_clock_hour(self):
        root = f"{self.folder}/landed"
        for hour, flight_ids in enumerate([("a", "a"), ("b",)]):
            self.poll(hour, *flight_ids)
            run_live(
                *self.streams(),
                self.topics,
                root,
                clock=F.timestamp_seconds(F.lit(hour * SECONDS_PER_HOUR)),
            )
        assert collect_sorted_rows(
            read_table(self.spark, root, "flights"), "id", "hour"
        ) == [("a", 0), ("a", 0), ("b", 1)]
        assert collect_sorted_rows(
            read_table(self.spark, root, "airports"), "altitude", "latitude"
        ) == [(None, None), ("7", "2.0")]

    def test_run_live_stops_publisher_when_ingest_fails(self):
        self.poll(0, "a")
        failing_clock = F.when(
            F.col("msg_offset") >= 0, F.raise_error("lost")
        ).otherwise(F.col("received_at"))
        with pytest.raises(StreamingQueryException, match="lost"):
            run_live(
                *self.streams(),
                self.topics,
                f"{self.folder}/landed",
                interval="1 second",
                clock=failing_clock,
            )
        assert not self.spark.streams.active


class TestFlightIngest:
    @pytest.fixture(autouse=True)
    def places(self, spark, tmp_path):
        self.spark, self.folder, self.root = spark, tmp_path, str(tmp_path / "landed")

    def deliver(self, *flight_ids, hour=0):
        rows = make_messages(
            *(encode_envelope(id=flight_id) for flight_id in flight_ids),
            received_at=datetime(2025, 1, 1, hour),
        )
        write_parquet_file(
            self.folder / "topics" / "flights" / flight_ids[0] / "part.parquet",
            "flight_messages",
            rows,
        )

    def start(self, **options):
        stream_df = TopicFolder(str(self.folder / "topics")).stream(
            self.spark, "flights"
        )
        return start_flight_ingest(stream_df, self.root, **options)

    def landed(self):
        return collect_sorted_rows(
            read_table(self.spark, self.root, "flights"), "id", "hour"
        )

    def test_ingests_each_message_exactly_once_across_restarts(self):
        self.start().awaitTermination()
        self.deliver("a", "a")
        self.start().awaitTermination()
        mtimes_before = get_parquet_mtimes(self.folder / "landed")
        self.start().awaitTermination()
        assert get_parquet_mtimes(self.folder / "landed") == mtimes_before

        self.deliver("b", hour=5)
        self.start().awaitTermination()
        assert self.landed() == [("a", 0), ("a", 0), ("b", 5)]

    def test_ingests_file_with_month_old_mtime(self):
        self.deliver("a")
        self.start().awaitTermination()
        self.deliver("restored")
        os.utime(
            self.folder / "topics/flights/restored/part.parquet",
            (time.time() - 30 * SECONDS_PER_DAY,) * 2,
        )
        topics = TopicFolder(str(self.folder / "topics"))
        clock = F.timestamp_seconds(F.lit(4 * SECONDS_PER_HOUR))
        ingest_all(self.spark, topics, self.root, clock=clock)
        assert self.landed() == [("a", 0), ("restored", 4)]

    def test_failed_batch_is_not_visible_and_is_retried_on_restart(self):
        self.deliver("a")
        self.start().awaitTermination()
        self.deliver("b", "c")
        failing_clock = F.when(
            F.col("msg_offset") == 1, F.raise_error("lost")
        ).otherwise(F.col("received_at"))
        with pytest.raises(StreamingQueryException):
            self.start(clock=failing_clock).awaitTermination()
        # Simulate an orphan file: a killed executor cannot clean up its uncommitted output.
        orphan_file = (
            self.folder
            / "landed/flights/year=2025/month=1/day=1/hour=0/part-orphan.parquet"
        )
        write_parquet_file(orphan_file, "flights", [make_flight("b")])

        assert self.landed() == [("a", 0)]
        self.start().awaitTermination()
        assert self.landed() == [("a", 0), ("b", 0), ("c", 0)]

    def test_running_stream_partitions_new_messages_by_given_clock(self):
        query = self.start(
            interval="100 milliseconds", clock=F.timestamp_seconds(F.lit(7 * 3_600))
        )
        try:
            for flight_id in ("a", "b"):
                self.deliver(flight_id)
                query.processAllAvailable()
        finally:
            query.stop()
        assert self.landed() == [("a", 7), ("b", 7)]


def test_empty_topic_does_not_overwrite_dimension(spark, tmp_path):
    load_dimension(
        create_df(spark, "flight_messages", make_messages(encode_envelope(icao="AAA"))),
        "airlines",
        str(tmp_path),
    )
    with pytest.raises(EmptyLoadError):
        load_dimension(
            create_df(spark, "flight_messages", []), "airlines", str(tmp_path)
        )
    ingest_all(spark, TopicFolder(str(tmp_path / "no topics")), str(tmp_path))
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "airlines"), "ord", "icao"
    ) == [(0, "AAA")]


def test_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    summaries = []
    for _ in range(2):
        ingest_all(spark, TopicArchive(awkward_dir), str(tmp_path))
        summaries.append(
            collect_sorted_rows(summarize_landed_tables(spark, str(tmp_path)))
        )
    assert summaries[0] == summaries[1]


def test_ingest_propagates_stream_failure(spark, tmp_path):
    # A synthetic topic file that is deliberately not valid Parquet.
    (tmp_path / "flights" / "0").mkdir(parents=True)
    (tmp_path / "flights" / "0" / "part.parquet").write_text(
        "not a Parquet file at all"
    )
    with pytest.raises(StreamingQueryException):
        ingest_all(spark, TopicFolder(str(tmp_path)), str(tmp_path / "landed"))
    assert not spark.streams.active
