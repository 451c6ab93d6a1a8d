"""Skew-resistant window operations that avoid sorting all rows of a key in one task.

A window partitioned by flight sorts all of a flight's rows in a single task. These operators split each key's rows
into slices, process the slices in parallel, and then combine the results using one summary row per slice.

By default rows are ordered by `time` and sliced by day. With one row per key and second, a slice then has at most
86,400 rows, and a key has fewer than 50,000 slices over the whole range of a 32-bit timestamp.

Keys must be non-null, and the ordering must be unique within a key. A slice can be defined by any expression that
is monotonically non-decreasing in that ordering.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY
from skytally.functions.values import ColumnOrName, as_column


def bucket_index(column: ColumnOrName, width: int = SECONDS_PER_DAY) -> Column:
    """Return the index of the fixed-width bucket that contains each value."""
    # Keep the index non-nullable, or Catalyst adds null checks to only some uses of the input and scans it twice.
    return F.coalesce(F.floor(as_column(column) / width), F.lit(0))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("time",),
    slices: Sequence[Column] = (),
) -> DataFrame:
    """Add the struct `previous`: the non-key columns of the key's preceding row, or null for its first row.

    `slices` are ordered from coarse to fine. Pass several if a single level would leave a slice too large.
    """
    value_cols = [name for name in df.columns if name not in keys]
    slice_cols = {
        f"_slice{depth}": slice_expr
        for depth, slice_expr in enumerate(slices or [bucket_index(order[0])])
    }
    group_cols = [*keys, *slice_cols]
    remaining = df.withColumns(slice_cols | {"_unlinked": F.lit(True)})
    results = []

    # Each coarser level sees only the boundary rows, and links a slice's first row to the previous slice's last row.
    # The lagged values and boundary flags use the same window so that they share one shuffle.
    for depth in reversed(range(len(keys), len(group_cols) + 1)):
        window = Window.partitionBy(*group_cols[:depth]).orderBy(
            *group_cols[depth:], *order
        )
        is_first, is_last = (
            offset_fn(F.lit(False), 1, True).over(window)
            for offset_fn in (F.lag, F.lead)
        )
        previous_row = F.struct(
            *(F.lag(name).over(window).alias(name) for name in value_cols)
        )
        remaining = remaining.withColumns(
            {"_first": is_first, "_last": is_last, "_before": previous_row}
        )
        resolved = remaining.where(
            "_unlinked AND NOT _first" if depth > len(keys) else "_unlinked"
        )
        results.append(
            resolved.select(
                *keys,
                *value_cols,
                F.when(~F.col("_first"), F.col("_before")).alias("previous"),
            )
        )
        remaining = remaining.where("_first OR _last").select(
            *group_cols, *value_cols, F.col("_first").alias("_unlinked")
        )
    return reduce(DataFrame.unionByName, results)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    order: str = "time",
) -> DataFrame:
    """Add `output_col`: the cumulative sum of the non-null `value_col` per key, including the current row."""
    group_cols = [*keys, "_slice"]
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    sliced = df.withColumn("_slice", bucket_index(order))
    subtotals = sliced.groupBy(*group_cols).agg(F.sum(value_col).alias("subtotal"))
    offsets = subtotals.select(
        *group_cols,
        F.coalesce(F.sum("subtotal").over(prior_slices_window), F.lit(0)).alias(
            "_carried"
        ),
    )
    total = F.col("_carried") + F.sum(value_col).over(running_window)
    return sliced.join(offsets, group_cols).select(*df.columns, total.alias(output_col))


def with_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    order: Sequence[str] = ("time",),
    slice_expr: Column | None = None,
) -> DataFrame:
    """Add `run`, which numbers each key's runs of consecutive rows from 1 (gaps and islands).

    `is_same_run(previous, current)` takes two adjacent rows as structs and returns whether they are in the same run.
    `slice_expr` overrides the default slicing.
    """
    group_cols = [*keys, "_slice"]
    slice_window = Window.partitionBy(*group_cols).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    row = F.struct(*(name for name in df.columns if name not in keys))

    def flag_continuation(previous: Column, current: Column) -> Column:
        return F.coalesce(
            previous.isNotNull() & is_same_run(previous, current), F.lit(False)
        ).cast("int")

    local_runs = (
        df.withColumn(
            "_slice", bucket_index(order[0]) if slice_expr is None else slice_expr
        )
        .withColumns(
            {
                "_previous": F.lag(row).over(slice_window),
                "_last": F.lead(F.lit(False), 1, True).over(slice_window),
            }
        )
        .withColumn(
            "run",
            F.sum(1 - flag_continuation(F.col("_previous"), row)).over(slice_window),
        )
    )
    is_first = F.col("_previous").isNull()
    offsets = (
        local_runs.where(is_first | F.col("_last"))
        .groupBy(*group_cols)
        .agg(
            F.first(F.when(is_first, row), ignorenulls=True).alias("head"),
            F.first(F.when(F.col("_last"), row), ignorenulls=True).alias("tail"),
            F.max("run").alias("runs"),
        )
        .withColumn("_previous", F.lag("tail").over(key_window))
        .withColumn(
            "new_runs",
            F.col("runs") - flag_continuation(F.col("_previous"), F.col("head")),
        )
        .select(
            *group_cols,
            (F.sum("new_runs").over(key_window) - F.col("runs")).alias("_offset"),
        )
    )
    return local_runs.join(offsets, group_cols).select(
        *df.columns, (F.col("run") + F.col("_offset")).alias("run")
    )
