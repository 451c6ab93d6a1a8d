"""Utilities for Hadoop-compatible file systems and for scratch storage that survives executor loss."""

import contextlib
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    fs_path_pairs = (_get_fs_and_path(spark, path), _get_fs_and_path(spark, other_path))
    return (
        len(
            {
                fs.makeQualified(hadoop_path).toString()
                for fs, hadoop_path in fs_path_pairs
            }
        )
        == 1
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
        raise OSError(f"could not rename {path} to {new_path}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/skytally/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics for deciding whether to broadcast the result.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_join_keys(
    keys_df: DataFrame, max_broadcast_rows: int = 500_000
) -> DataFrame:
    """Materialize a DataFrame of a few fixed-width columns before joining it to a much wider table.

    Up to `max_broadcast_rows` (about 50 MB by default), it is broadcast to avoid shuffling the wide table.
    Larger inputs use a shuffle join.
    """
    materialized_df, metrics = materialize_and_measure(keys_df, count=F.count("*"))
    return (
        F.broadcast(materialized_df)
        if metrics["count"] <= max_broadcast_rows
        else materialized_df
    )
