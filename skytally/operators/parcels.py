"""Repartitioning that shuffles rows as compressed Parquet payloads.

A row of many short strings is several times larger in Spark's shuffle format than in Parquet. This matters when all
rows of an output file must be shuffled to the task that writes it.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def repartition_by_task(df: DataFrame, num_partitions: int) -> DataFrame:
    """Move each row to the partition given by its integer `task` column, and drop that column.

    Rows are serialized into one payload per batch and task. Each payload adds a few kilobytes of overhead, so the
    input should be clustered by task.
    """
    packed = df.mapInArrow(_pack_batches, "task int, parcel binary").repartitionById(
        num_partitions, "task"
    )
    return packed.mapInArrow(_unpack_batches, df.drop("task").schema)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        task_ids, table = batch["task"].unique(), pa.table(batch.drop_columns("task"))
        payloads = [
            _to_parquet_bytes(table.filter(pc.equal(batch["task"], task_id)))
            for task_id in task_ids
        ]
        yield pa.record_batch(
            {"task": task_ids, "parcel": pa.array(payloads, pa.binary())}
        )


def _to_parquet_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pq.ParquetFile(payload.as_buffer()).iter_batches(
                use_threads=False
            )
