"""Count exact duplicates among rows with many short string columns.

Grouping by all columns scatters a key's rows across partitions even though they share most values, so the shuffle
compresses poorly. This module keeps those rows adjacent during the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.days import repartition_by_key_and_day, split_skewed_days

_SEPARATOR = "\t"


def deduplicate_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct rows with their occurrence count in `copies`. Nulls compare as equal.

    All columns except `keys` and `time` must be strings, which may be null but not empty.
    """
    regular_df, skewed_df = split_skewed_days(df, keys)
    string_columns = df.drop(*keys, "time").columns
    packed_df = repartition_by_key_and_day(
        _pack_string_columns(regular_df, string_columns).sortWithinPartitions(
            *keys, "time"
        ),
        keys,
    )

    # After the shuffle, a `groupBy` would buffer each row twice: in the partial and in the final aggregation.
    duplicate_window = Window.partitionBy(*packed_df.columns).orderBy("time")
    occurrence_count = F.count("*").over(
        duplicate_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    regular_counts = packed_df.withColumns(
        {"copies": occurrence_count, "_copy": F.row_number().over(duplicate_window)}
    ).where("_copy = 1")
    skewed_counts = skewed_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        _unpack_string_columns(regular_counts, string_columns)
        .select(*skewed_counts.columns)
        .unionByName(skewed_counts)
    )


def _pack_string_columns(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Concatenate string columns into `_line`. This halves the data to sort, as each column takes at least 16 bytes.

    Rows that would not round-trip through a split also keep their original values in `_texts`.
    """
    packed = F.concat_ws(
        _SEPARATOR, *(F.coalesce(name, F.lit("")) for name in string_columns)
    )
    can_round_trip = F.is_valid_utf8(packed) & ~F.concat_ws(
        "", *string_columns
    ).contains(_SEPARATOR)
    return df.withColumns(
        {"_line": packed, "_texts": F.when(~can_round_trip, F.array(*string_columns))}
    ).drop(*string_columns)


def _unpack_string_columns(
    packed_df: DataFrame, string_columns: Sequence[str]
) -> DataFrame:
    columns = {
        name: F.nullif(F.col("_texts")[index], F.lit(""))
        for index, name in enumerate(string_columns)
    }
    return packed_df.withColumn(
        "_texts", F.coalesce("_texts", F.split("_line", _SEPARATOR))
    ).withColumns(columns)
