"""Shared helpers for running streaming queries and parsing flight messages."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.functions.envelope import decode_envelopes
from skytally.plans.observations import nullify_markers
from skytally.schemas import FLIGHT, MESSAGE, select_fields

# The first `foreachBatch` call in a process initializes PySpark's callback server, which is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()
_POLL_INTERVAL_SECONDS = 0.1


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Otherwise it processes all
    available messages and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def foreach_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that passes each micro-batch and its id to `write_batch`."""
    with _CALLBACK_SETUP_LOCK:
        return df.writeStream.outputMode("update").foreachBatch(write_batch)


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any of the queries terminates, raising its exception if it failed."""
    while not any(query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries):
        continue


def parse_flight_reports(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Decode `id`, `time` and `fields`, nullify missing-value markers, and drop messages missing an id or time."""
    decoded_df = decode_envelopes(
        messages_df, select_fields(FLIGHT, "id", "time", *fields)
    )
    return nullify_markers(
        decoded_df.select(*MESSAGE.names, "envelope.data.*"), "id", "time"
    )


class LiveTable(ABC):
    """Base class for a table maintained from a stream of flight messages and stored alongside its checkpoint.

    Live tables do not use watermarks. Which rows a watermark drops depends on batch boundaries, and these results
    must be identical regardless of batching and arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, messages_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows to pass to `write`."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as the last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current contents."""

    def follow(
        self, messages_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return start(
            foreach_batch_writer(self.changes(messages_df), self._write_cached),
            f"{self.folder}/checkpoint",
            interval,
        )

    def catch_up(self, messages_df: DataFrame) -> DataFrame:
        """Process all available messages and return the updated table."""
        self.follow(messages_df).awaitTermination()
        return self.read()

    def _write_cached(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.write(batch, batch_id)
        finally:
            batch.unpersist()
