"""Message transports: a Kafka broker, a file-based substitute, and a read-only archive of captured topics.

Every transport gives readers the columns `msg_offset`, `received_at` and `value`. Publishers supply `value` and
its provenance: `fetched_at`, `source_id` (the poll or response) and `position` within that source.
Order is preserved among messages with the same optional `key`.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schemas import MESSAGE, PROVENANCE, PUBLISHED_MESSAGE
from skytally.sources.storage import list_names, rename
from skytally.sources.tables import (
    empty_dataframe,
    read_table,
    stream_files,
    stream_table,
)

_PUBLICATION_ORDER = ("fetched_at", "source_id", "position")
_MAX_KAFKA_PARTITIONS = 100_000


@dataclass(frozen=True)
class TopicNames:
    """Topic names for the four record types."""

    flights: str = "flights"
    airlines: str = "airlines"
    airports: str = "airports"
    zones: str = "zones"

    def of(self, record_type: str) -> str:
        """Return the topic name for a record type."""
        return getattr(self, record_type)


class MessageSource(Protocol):
    """Interface for reading messages from topics."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all retained messages in the topic."""

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream the topic from its earliest offset."""


class MessageTarget(Protocol):
    """Interface for publishing messages to topics."""

    def publish(
        self,
        messages_df: DataFrame,
        topic: str,
        ordered: bool = False,
        batch: str | None = None,
    ) -> None:
        """Append messages to a topic. If `ordered`, their offsets follow publication order.

        Targets that support idempotent writes skip a `batch` with the same name as the last one accepted.
        """


class Transport(MessageSource, MessageTarget, Protocol):
    """Interface for both reading from and publishing to topics."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka transport. Requires the `spark-sql-kafka-0-10` package.

    Kafka guarantees order only within a partition, so ordered messages share a single key, which is fine for small
    dimension tables. Flights are partitioned by id. Spark's Kafka sink is at-least-once, so a batch replayed after
    a restart produces duplicates with the same provenance.
    """

    bootstrap_servers: str
    max_messages_per_batch: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options(topic)).load()
        )

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.max_messages_per_batch
        )
        return from_kafka_records(reader.options(**self.read_options(topic)).load())

    def publish(
        self,
        messages_df: DataFrame,
        topic: str,
        ordered: bool = False,
        batch: str | None = None,
    ) -> None:
        records_df = to_kafka_records(messages_df, topic, ordered)
        records_df.write.format("kafka").options(**self.connection_options()).mode(
            "append"
        ).save()

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read_options(self, topic: str) -> dict[str, str]:
        """Return the connector options for reading a topic from its earliest offsets."""
        subscribe_options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return subscribe_options | self.connection_options()


def to_kafka_records(messages_df: DataFrame, topic: str, ordered: bool) -> DataFrame:
    """Convert messages to the Kafka sink schema, with provenance stored in headers."""
    message_key = F.col("key") if "key" in messages_df.columns else F.lit(None)
    keyed_df = messages_df.withColumn(
        "key", (F.lit(topic) if ordered else message_key).cast("binary")
    )
    if ordered:
        keyed_df = keyed_df.repartition("key").sortWithinPartitions(*_PUBLICATION_ORDER)
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in PROVENANCE.names
    ]
    return keyed_df.select(
        F.lit(topic).alias("topic"), "key", "value", F.array(*headers).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. Provenance is null for records from other producers.

    `msg_offset` is the Kafka offset followed by a five-digit partition number, making it unique within the topic.
    """

    def parse_header(name: str) -> Column:
        entry = F.get(F.filter("headers", lambda header: header["key"] == name), 0)
        return entry["value"].cast("string").try_cast("long").alias(name)

    return records_df.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("received_at"),
        "value",
        *map(parse_header, PROVENANCE.names),
    )


@dataclass(frozen=True)
class TopicFolder:
    """Parquet-backed transport for running without a broker. Supports one publisher per topic at a time.

    Each batch is written to a staging directory, then atomically renamed to `<root>/<topic>/<first offset>-<batch>`.
    Offsets increase monotonically but are not consecutive.
    """

    root: str
    max_files_per_batch: int = 1_000

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        if not list_names(spark, f"{self.root}/{topic}"):
            return empty_dataframe(spark, PUBLISHED_MESSAGE)
        return spark.read.schema(PUBLISHED_MESSAGE).parquet(
            f"{self.root}/{topic}", recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return stream_files(
            spark, f"{self.root}/{topic}/*", PUBLISHED_MESSAGE, self.max_files_per_batch
        )

    def publish(
        self,
        messages_df: DataFrame,
        topic: str,
        ordered: bool = False,
        batch: str | None = None,
    ) -> None:
        spark = messages_df.sparkSession
        write_id = uuid.uuid4().hex
        latest_batch_dir = max(list_names(spark, f"{self.root}/{topic}"), default=None)
        if latest_batch_dir and latest_batch_dir.partition("-")[2] == batch:
            return
        first_offset = (
            self._offset_after(spark, topic, latest_batch_dir)
            if latest_batch_dir
            else 0
        )
        if ordered:
            messages_df = messages_df.orderBy(*_PUBLICATION_ORDER)
        messages_df.select(
            (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
            F.current_timestamp().alias("received_at"),
            "value",
            *PROVENANCE.names,
        ).write.parquet(f"{self.root}/_unsent/{write_id}")
        rename(
            spark,
            f"{self.root}/_unsent/{write_id}",
            f"{self.root}/{topic}/{first_offset:019d}-{batch or write_id}",
        )

    def _offset_after(self, spark: SparkSession, topic: str, batch_dir: str) -> int:
        messages_df = spark.read.schema(MESSAGE).parquet(
            f"{self.root}/{topic}/{batch_dir}"
        )
        return (
            messages_df.agg(F.max("msg_offset")).first()[0]
            or int(batch_dir.partition("-")[0])
        ) + 1


@dataclass(frozen=True)
class TopicArchive:
    """Captured topics under a storage root: flights in `flight_messages`, all others in `reference_messages`."""

    root: str
    max_files_per_batch: int = 1_000

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._messages(read_table(spark, self.root, self._table(topic)), topic)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._messages(
            stream_table(
                spark, self.root, self._table(topic), self.max_files_per_batch
            ),
            topic,
        )

    @staticmethod
    def _table(topic: str) -> str:
        return "flight_messages" if topic == "flights" else "reference_messages"

    @staticmethod
    def _messages(df: DataFrame, topic: str) -> DataFrame:
        return (
            df.where(F.col("topic") == topic).drop("topic")
            if "topic" in df.columns
            else df
        )
