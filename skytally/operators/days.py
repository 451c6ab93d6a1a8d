"""Co-locate rows by key and day in a single shuffle that all downstream steps reuse.

Unlike a `groupBy`, this shuffle has no map-side aggregation to shrink hot keys. Skewed days are therefore split off
first, for the caller to aggregate with a `groupBy`. The day is derived from `time`. Keys and times may be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY
from skytally.operators.sequences import bucket_index

# Caps the number of counts collected to the driver, regardless of table size. Buckets do not affect partitioning.
_NUM_BUCKETS = 4_096


def split_skewed_days(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int = SECONDS_PER_DAY,
    max_rows_per_time: float = 1.5,
) -> tuple[DataFrame, DataFrame]:
    """Split the input into regular rows and skewed rows that should be aggregated before the shuffle.

    A single scan of the keys and times counts rows per hash bucket of (key, day). A bucket is skewed if it exceeds
    twice the mean bucket size by more than `max_rows`. If the average row count per (key, time) exceeds
    `max_rows_per_time`, all rows are treated as skewed, because pre-aggregation then pays off everywhere.
    """
    bucket = F.pmod(F.xxhash64(*keys, bucket_index("time")), F.lit(_NUM_BUCKETS))
    distinct_key_times = F.approx_count_distinct(F.xxhash64(*keys, "time"), rsd=0.3)
    bucket_stats = (
        df.groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("rows"), distinct_key_times.alias("times"))
        .collect()
    )
    total_rows = sum(stats.rows for stats in bucket_stats)
    if total_rows > max_rows_per_time * sum(stats.times for stats in bucket_stats):
        return df.limit(0), df
    is_skewed = bucket.isin(
        [
            stats.bucket
            for stats in bucket_stats
            if stats.rows > 2 * total_rows / _NUM_BUCKETS + max_rows
        ]
    )
    return df.where(~is_skewed), df.where(is_skewed)


def repartition_by_key_and_day(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key and day and add `day_number`, so that aggregations and windows within them need no shuffle.

    The partition count is pinned to the session setting. AQE would coalesce partitions by compressed size, and these
    rows compress so well that each task would end up with more rows to sort.
    """
    conf = df.sparkSession.conf
    day = bucket_index("time")
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys, day).withColumn("day_number", day)
