"""Ranking and top-N selection, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column. This is the standard tie-break order."""
    return [F.asc_nulls_last(name) for name in columns]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the column `place`.

    Spark plans this as a window group limit on both sides of the shuffle. Each task emits at most `n` rows
    per group, so even very large groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group. Groups are reduced before the shuffle, as in `top_n_per_group`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", row_number).where("_rank = 1").drop("_rank")


def min_struct_by(columns: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Aggregate a group to a struct of `columns` from its first row, sorted by `order` ascending with nulls last."""
    sort_keys = [expr for key in order for expr in (F.isnull(key), key)]
    return F.min_by(F.struct(*columns), F.struct(*sort_keys))


def top_row(df: DataFrame, metric_col: str, *tie_break_cols: str) -> DataFrame:
    """Return the row with the highest `metric_col`, nulls last. Ties are broken by `tie_break_cols` ascending."""
    return df.orderBy(
        F.desc_nulls_last(metric_col), *asc_nulls_last(*tie_break_cols)
    ).limit(1)


def top_rows_with_ties(df: DataFrame, metric_col: str) -> DataFrame:
    """Return all rows tied for the highest `metric_col`."""
    return df.where(F.col(metric_col) == df.agg(F.max(metric_col)).scalar())


def with_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add `place`, the rank by `count_col` descending. Ties share a rank and leave gaps, as with SQL RANK.

    Only distinct counts are sorted, and counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    higher_counts_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.coalesce(F.sum("_rows").over(higher_counts_window), F.lit(0)) + 1).cast(
        "int"
    )
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("_rows"))
        .select(count_col, rank.alias("place"))
    )
    return df.join(ranks, count_col).select(*df.columns, "place")
