from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.sources.keyed_table import KeyedTable
from skytally.sources.storage import materialize, get_checkpoint_dir
from skytally.sources.tables import landed_between, overwrite_table, read_table
from skytally.sources.topics import (
    KafkaBroker,
    TopicArchive,
    TopicFolder,
    from_kafka_records,
    to_kafka_records,
)
from skytally.streaming.runner import start
from tests.support import (
    BASE_DATETIME,
    get_parquet_mtimes,
    make_flight,
    create_df,
    make_messages,
    collect_sorted_rows,
    write_parquet_file,
)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overwrite_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_dimension_derives_missing_ord_column_from_row_order(spark, tmp_path):
    (tmp_path / "airlines").mkdir()
    pq.write_table(
        pa.table({"name": ["Old", "New"], "icao": ["AAA", "AAA"]}),
        tmp_path / "airlines" / "part.parquet",
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "airlines"), "ord", "name"
    ) == [(0, "Old"), (1, "New")]


@pytest.mark.parametrize(
    ("start_", "end", "expected"),
    [
        (datetime(2024, 12, 31, 22), datetime(2025, 1, 1, 2), [-2, -1, 0, 1]),
        (datetime(2024, 12, 31, 22, 30), datetime(2025, 1, 1, 0, 0, 1), [-1, 0]),
        (
            datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))),
            datetime(2025, 1, 1, 1),
            [0],
        ),
        (datetime(2025, 1, 1, 2), datetime(2025, 1, 1, 2), []),
    ],
)
def test_landed_between_handles_day_and_year_boundaries(spark, start_, end, expected):
    hours_by_offset = {
        offset: BASE_DATETIME + timedelta(hours=offset)
        for offset in (*range(-30, 30), -745, 8_760)
    }
    rows = [
        make_flight(time=offset, year=dt.year, month=dt.month, day=dt.day, hour=dt.hour)
        for offset, dt in hours_by_offset.items()
    ]
    filtered = create_df(spark, "flights", rows).where(landed_between(start_, end))
    assert [time for (time,) in collect_sorted_rows(filtered, "time")] == expected


def create_outgoing_df(spark, source_id, count):
    return (
        spark.range(count)
        .repartition(4)
        .selectExpr(
            "TIMESTAMP '2025-01-01' AS fetched_at",
            f"{source_id}L AS source_id",
            "id AS position",
            "CAST(CAST(id AS STRING) AS BINARY) AS value",
        )
    )


def test_topic_folder_offsets_increase_in_publish_order(spark, tmp_path):
    topics = TopicFolder(str(tmp_path))
    assert topics.read(spark, "zones").isEmpty()
    for source_id, count in ((5, 40), (6, 0), (1, 3)):
        topics.publish(
            create_outgoing_df(spark, source_id, count), "zones", ordered=True
        )
    stored = collect_sorted_rows(
        topics.read(spark, "zones"), "msg_offset", "source_id", "position"
    )
    assert [row[1:] for row in stored] == [(5, position) for position in range(40)] + [
        (1, 0),
        (1, 1),
        (1, 2),
    ]
    assert len({row[0] for row in stored}) == 43


def test_kafka_round_trip_preserves_order_and_source_metadata(spark):
    sent = to_kafka_records(create_outgoing_df(spark, 5, 40), "zones", ordered=True)
    assert {(row.topic, bytes(row.key)) for row in sent.collect()} == {
        ("zones", b"zones")
    }
    broker_records = sent.withColumns(
        {"offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp()}
    )
    broker_records = broker_records.withColumn("partition", F.lit(3))
    received = collect_sorted_rows(
        from_kafka_records(broker_records),
        "msg_offset",
        "source_id",
        "position",
        "value",
    )
    assert [row[1:] for row in received] == [
        (5, position, str(position).encode()) for position in range(40)
    ]
    assert collect_sorted_rows(
        to_kafka_records(create_outgoing_df(spark, 5, 2), "flights", ordered=False),
        "key",
    ) == [(None,), (None,)]


def test_kafka_keys_are_preserved_and_msg_offsets_are_unique_across_partitions(spark):
    sent = to_kafka_records(
        create_outgoing_df(spark, 5, 4).withColumn("key", F.lit("f1")),
        "flights",
        ordered=False,
    )
    assert set(collect_sorted_rows(sent, "key")) == {(b"f1",)}
    metadata_exprs = (
        "int(string(value)) % 2 AS partition",
        "int(string(value)) div 2 AS offset",
        "now() AS timestamp",
    )
    received = collect_sorted_rows(
        from_kafka_records(sent.selectExpr("*", *metadata_exprs)), "msg_offset", "value"
    )
    assert received == [(0, b"0"), (1, b"1"), (100_000, b"2"), (100_001, b"3")]


def test_kafka_reads_from_earliest_offset():
    options = KafkaBroker(
        "broker.invalid:9092", options={"failOnDataLoss": "false"}
    ).read_options("flights")
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert [options[name] for name in ("subscribe", "startingOffsets")] == [
        "flights",
        "earliest",
    ]
    assert options["failOnDataLoss"] == "false"


def test_topic_archive_streams_multi_file_table_in_micro_batches(spark, tmp_path):
    for part in range(3):
        path = tmp_path / "flight_messages.parquet" / f"part-{part}.parquet"
        write_parquet_file(
            path, "flight_messages", make_messages(b"{}", first_offset=part)
        )
    batches = []
    stream = TopicArchive(str(tmp_path), max_files_per_batch=2).stream(spark, "flights")
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(collect_sorted_rows(batch, "received_at"))
    )
    start(writer, str(tmp_path / "checkpoint"), None).awaitTermination()
    assert batches == [[(BASE_DATETIME,)] * 2, [(BASE_DATETIME,)]]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL("key string, value int"),
            ["key"],
            snapshot_every=3,
        )

    @staticmethod
    def rows(table, **values):
        return table.spark.sql(
            f"FROM VALUES {', '.join(map(repr, values.items()))} AS rows(key, value)"
        )

    def test_upserts_and_retractions_are_applied_across_snapshots(
        self, table, tmp_path
    ):
        assert table.read().isEmpty()
        table.upsert(self.rows(table, a=1, b=1), 0)
        table.upsert(self.rows(table, b=2, c=2), 1, retract=self.rows(table, a=0, b=0))
        assert dict(collect_sorted_rows(table.read())) == {"b": 2, "c": 2}
        mtimes_before = get_parquet_mtimes(tmp_path)

        table.upsert(self.rows(table, a=3), 2)
        table.upsert(self.rows(table, d=4), 3, retract=self.rows(table, c=0))
        assert table.superseded_folders() == []
        table.upsert(self.rows(table, d=5), 4)

        assert dict(collect_sorted_rows(table.read())) == {"a": 3, "b": 2, "d": 5}
        assert dict(collect_sorted_rows(table.read(before=3))) == {
            "a": 3,
            "b": 2,
            "c": 2,
        }
        assert len(table.superseded_folders()) == 3
        assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()

    def test_uncommitted_write_is_ignored_and_retry_is_idempotent(
        self, table, tmp_path
    ):
        table.upsert(self.rows(table, a=1), 0)
        uncommitted_dir = tmp_path / "000000000001.changes"
        uncommitted_dir.mkdir()
        pq.write_table(
            pa.table({"key": ["half"]}), uncommitted_dir / "part-00000.parquet"
        )
        assert (collect_sorted_rows(table.read()), table.next_version()) == (
            [("a", 1)],
            1,
        )
        for _ in range(2):
            table.upsert(self.rows(table, b=2), 1)
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]

    def test_upsert_rejects_stale_version_after_checkpoint_loss(self, table):
        for version in range(2):
            table.upsert(self.rows(table, a=version), version)
        with pytest.raises(ValueError, match="past version 0"):
            table.upsert(self.rows(table, a=9), 0)
