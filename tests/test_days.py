"""Test repartitioning by key and day, and the split that excludes skewed days from that shuffle."""

import pytest
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY
from skytally.operators.days import repartition_by_key_and_day, split_skewed_days
from tests.support import collect_sorted_rows


def test_splits_skewed_days_without_losing_rows(spark):
    skewed_rows = [(None, None)] * 4 + [("hot", time) for time in range(-6, 0)]
    normal_rows = [
        (None, SECONDS_PER_DAY),
        ("full", 0),
        ("full", 1),
        ("full", 2),
        ("hot", None),
        ("hot", SECONDS_PER_DAY),
    ]
    df = spark.createDataFrame(skewed_rows + normal_rows, "key string, time int")
    normal_df, skewed_df = split_skewed_days(df, ["key"], max_rows=3)
    assert (collect_sorted_rows(normal_df), collect_sorted_rows(skewed_df)) == (
        normal_rows,
        skewed_rows,
    )


@pytest.mark.parametrize("copies, sizes", [(0, [0, 0]), (1, [500, 0]), (2, [0, 1_000])])
def test_heavily_duplicated_table_is_treated_as_entirely_skewed(spark, copies, sizes):
    df = spark.range(500 * copies).select(
        (F.col("id") % 50).alias("key"), (F.col("id") % 500).alias("time")
    )
    assert [split_df.count() for split_df in split_skewed_days(df, ["key"])] == sizes


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_repartition_colocates_each_key_day_and_uses_all_configured_partitions(
    spark, setting
):
    session = spark.newSession()
    session.conf.set(f"spark.sql.{setting}", 11)
    df = session.range(0, 200 * SECONDS_PER_DAY, SECONDS_PER_DAY // 4).select(
        F.lit("one").alias("key"), F.col("id").alias("time")
    )
    day_partitions = set(
        collect_sorted_rows(
            repartition_by_key_and_day(df, ["key"]).select(
                "day_number", F.spark_partition_id()
            )
        )
    )
    assert len(day_partitions) == 200
    assert {partition for _, partition in day_partitions} == set(range(11))
