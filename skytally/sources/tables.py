"""Read named tables under a storage root and write partitioned tables."""

import re
import secrets
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.schemas import DIMENSION_SCHEMAS, TABLE_SCHEMAS
from skytally.sources.storage import exists, list_names

_TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Return `<root>/<name>.parquet` if it exists, otherwise the directory `<root>/<name>`."""
    export_path = f"{root}/{name}.parquet"
    return export_path if exists(spark, export_path) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Reading from the table's base path preserves partition columns, enables partition pruning, and excludes
    files that a stream has not committed. For a dimension table written by another tool as a single file
    without `ord`, that column is filled from the row index.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(spark, root, name))
    return (
        df.withColumn("ord", F.expr("coalesce(ord, _metadata.row_index)"))
        if name in DIMENSION_SCHEMAS
        else df
    )


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables under the same root."""
    return [read_table(spark, root, name) for name in names]


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    max_files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files as they arrive, processing each file once.

    By default Spark skips files more than a week older than the newest one. Restored or copied files can have
    such timestamps, so `maxFileAge` is raised to include them.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="100000d"
    )
    return reader.schema(schema).parquet(pattern)


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Read an append-only table as a file stream."""
    path = table_path(spark, root, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"no table {name} under {root}")
    # The file source requires a directory or a glob. Convert the path to a glob so single files work too.
    return stream_files(
        spark, f"{path[:-1]}[{path[-1]}]", TABLE_SCHEMAS[name], max_files_per_batch
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable
) -> DataFrame:
    """Read the given top-level partitions without listing files in other partitions."""
    partition_names = {f"{column}={value}" for value in values}
    partition_paths = [
        f"{path}/{name}" for name in list_names(spark, path) if name in partition_names
    ]
    if not partition_paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a whole table and write its `_SUCCESS` marker. Fail if the directory contains non-table entries."""
    unexpected = [
        name
        for name in list_names(rows.sparkSession, path)
        if not _TABLE_ENTRY_PATTERN.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of a table; it will not be overwritten"
        )
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.options(**options).parquet(path, "overwrite", list(partition_by))


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True
) -> None:
    """Overwrite only the partitions present in `rows`.

    Pass `gather=False` to skip the rebalance when rows are already clustered by the partition columns.
    """
    rows = _rebalance_for_write(rows, partition_by) if gather else rows
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows to a table, writing few files per partition.

    Appends normally share a staging directory, so files left by a killed job would be committed along with
    the next job's output. A random attempt id gives this job its own staging directory.
    """
    options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    _rebalance_for_write(rows, partition_by).write.options(**options).parquet(
        path, "append", list(partition_by)
    )


def _rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files and split skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def landed_between(start: datetime, end: datetime) -> Column:
    """Build a partition filter for ingestion hours that begin in the range [`start`, `end`).

    Naive datetimes are treated as UTC. The filter only compares individual partition columns, so any
    catalog can use it for partition pruning.
    """
    return landed_from(start) & ~landed_from(end)


def landed_from(start: datetime) -> Column:
    """Build a partition filter for ingestion hours that begin at or after `start`. See `landed_between`."""
    if start.tzinfo is not None:
        start = start.astimezone(timezone.utc)
    first_hour = start + (timedelta(hours=1) - timedelta.resolution)
    condition = F.col("hour") >= first_hour.hour
    for name in ("day", "month", "year"):
        lower_bound = getattr(first_hour, name)
        condition = (F.col(name) > lower_bound) | (
            (F.col(name) == lower_bound) & condition
        )
    return condition
