"""Jobs that rewrite the flights table with a new layout or new column types, without adding or dropping rows.

Each job writes to a path separate from its source, so an interruption is harmless and a rerun overwrites its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import hour_partition_columns
from skytally.operators.parcels import repartition_by_task
from skytally.plans.observations import typed_observations
from skytally.schemas import HOUR_COLUMNS, LANDED_FLIGHT, select_fields
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.storage import list_names, materialize_and_measure, is_same_path
from skytally.sources.tables import (
    empty_dataframe,
    overwrite_partitions,
    overwrite_table,
    read_if_present,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Rows are assigned to files of that size in runs long enough to compress well and short enough to balance file sizes.
_ROWS_PER_RUN = 8_192


def write_by_hour(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a table partitioned by year, month, day and hour, and return that table.

    Landed rows are already clustered by hour, so each task writes few files without a shuffle.
    """
    overwrite_table(rows, path, HOUR_COLUMNS)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_typed_flights(flights: DataFrame, path: str) -> DataFrame:
    """Write observations with typed columns and real nulls, so numeric filters are pushed down to the Parquet scan."""
    return write_by_hour(typed_observations(flights), path)


def repartition_by_observation_time(flights: DataFrame, path: str) -> DataFrame:
    """Rewrite the table partitioned by event-time hour. Rows with a null time keep their landing hour.

    Only rows that change partition are shuffled, to avoid small files. Returns per-hour counts for the new table:
    all `observations`, rows from another hour (`moved_in`), and rows with a null time (`untimed`).
    """
    event_hour_columns = hour_partition_columns("time")
    needs_move = F.col("time").isNotNull() & (
        F.array(*event_hour_columns.values()) != F.array(*HOUR_COLUMNS)
    )
    moved_rows = flights.where(needs_move).withColumns(event_hour_columns)
    table = write_by_hour(
        flights.where(~needs_move).union(moved_rows.hint("rebalance", *HOUR_COLUMNS)),
        path,
    )

    moved_counts = moved_rows.groupBy(*HOUR_COLUMNS).agg(F.count("*").alias("moved_in"))
    return (
        table.groupBy(*HOUR_COLUMNS)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("time").isNull()).alias("untimed"),
        )
        .join(moved_counts, list(HOUR_COLUMNS), "left")
        .fillna({"moved_in": 0})
        .select(*HOUR_COLUMNS, "observations", "moved_in", "untimed")
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the hour partition, `name` and size in `bytes` of each committed data file, without opening any."""
    if not list_names(spark, path):
        return empty_dataframe(
            spark,
            select_fields(LANDED_FLIGHT, *HOUR_COLUMNS)
            .add("name", "string")
            .add("bytes", "long"),
        )
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        *HOUR_COLUMNS, "substring_index(path, '/', -1) AS name", "length AS bytes"
    )


def merged_rows_path(table: str) -> str:
    """Return the path, hidden from the table's readers, that holds a copy of the rows merged into it."""
    return f"{table}/_upkeep/merged"


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    hours: Column | None = None,
) -> None:
    """Compact the small files in each hour partition of `source` into files of about the target size under `target`.

    Only partitions whose files changed since their last compaction are rewritten, in one job with a task per output
    file. Rows previously merged into them are preserved. `hours` is a partition filter such as `landed_between(...)`.
    """
    if is_same_path(spark, source, target):
        raise ValueError(
            "compaction needs a target apart from its source, or a stop could lose rows"
        )
    hour_keys = list(HOUR_COLUMNS)
    state_table = KeyedTable(
        spark,
        f"{target}/_upkeep/compacted",
        select_fields(LANDED_FLIGHT, *hour_keys).add("listing", "long"),
        hour_keys,
    )
    source_files = (
        list_data_files(spark, source)
        if hours is None
        else list_data_files(spark, source).where(hours)
    )
    output_file_count = F.least(
        F.ceil(F.sum("bytes") / target_file_bytes), F.count("*")
    )
    plan, metrics = materialize_and_measure(
        source_files.groupBy(*hour_keys)
        .agg(
            output_file_count.alias("files"),
            F.bit_xor(F.xxhash64("name", "bytes")).alias("listing"),
        )
        .join(state_table.read(), [*hour_keys, "listing"], "left_anti")
        .withColumn(
            "first_task",
            F.sum("files").over(Window.orderBy(*hour_keys)) - F.col("files"),
        ),
        files=F.sum("files"),
    )
    if not metrics["files"]:
        return

    # A filter on the plan enables dynamic partition pruning of the other hours.
    plan = plan.where("files > 0")
    # Broadcast the plan (one row per hour). A shuffle join would send each hour to one task, however large the hour.
    broadcast_plan = F.broadcast(plan)
    rows_per_run = max(1, _ROWS_PER_RUN * target_file_bytes // TARGET_FILE_BYTES)
    salt = F.hash("_metadata.file_name") + F.floor(
        F.col("_metadata.row_index") / rows_per_run
    )
    landed = (
        spark.read.schema(LANDED_FLIGHT)
        .parquet(source)
        .withColumn("lot", salt)
        .join(broadcast_plan, hour_keys)
    )
    merged = read_if_present(spark, merged_rows_path(target), LANDED_FLIGHT)
    landed_since_merge = landed.join(
        merged, [*hour_keys, "id", "time"], "left_semi"
    ).select(merged.columns)
    merged_only = (
        merged.subtract(landed_since_merge)
        .withColumn("lot", F.hash("id", "time"))
        .join(broadcast_plan, hour_keys)
    )
    task_id = (F.col("first_task") + F.pmod("lot", "files")).cast("int")
    # Merged rows are unordered after their shuffle, so sort them into contiguous runs per task.
    rows = landed.unionByName(merged_only.sortWithinPartitions(task_id)).select(
        *LANDED_FLIGHT.names, task_id.alias("task")
    )
    overwrite_partitions(
        repartition_by_task(rows, metrics["files"]), target, hour_keys, gather=False
    )
    state_table.upsert(plan, state_table.next_version())


def compaction_summary(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Return the row count, sum of `time`, and file counts before and after compaction for each compacted hour."""
    summary = hourly_checksums(read_if_present(spark, target, LANDED_FLIGHT)).drop(
        "timed"
    )
    for name, path in {"files_before": source, "files_after": target}.items():
        file_counts = (
            list_data_files(spark, path)
            .groupBy(*HOUR_COLUMNS)
            .agg(F.count("*").alias(name))
        )
        summary = summary.join(file_counts, list(HOUR_COLUMNS))
    return summary


def hourly_checksums(flights: DataFrame) -> DataFrame:
    """Return each hour partition's row count and the count and sum of `time`, to detect lost or duplicated rows."""
    return flights.groupBy(*HOUR_COLUMNS).agg(
        F.count("*").alias("observations"),
        F.count("time").alias("timed"),
        F.sum(F.coalesce("time", F.lit(0))).alias("time_sum"),
    )
