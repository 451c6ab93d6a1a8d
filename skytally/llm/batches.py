"""Helpers for running NumPy and Python code over DataFrame rows in bounded-size batches."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from skytally.shipping import ship_package
from skytally.sources.storage import materialize

BATCH_BYTES = 1 << 20
_ROWS_PER_BATCH = 256


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def map_text_batches(
    df: DataFrame,
    func: Callable[..., pa.Array | list],
    result_type: pa.DataType,
    *extra_cols: Column,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Build a column for `df` by calling `func` with an Arrow array of texts and one array for each of `extra_cols`.

    Each call receives about `batch_bytes` of whole, non-null texts and returns one value per text. Memory use scales
    with the batch or the longest text, regardless of the session's Arrow settings. Other columns stay in the JVM.
    """
    ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch.field(0)).to_numpy()
            for start, end in _batch_bounds(sizes, batch_bytes):
                result = func(*batch[start:end].flatten())
                yield (
                    result
                    if isinstance(result, pa.Array)
                    else pa.array(result, result_type)
                )
            # Workers are reused across tasks, and Arrow's allocator would otherwise retain their peak memory.
            del batch
            pa.default_memory_pool().release_unused()

    arguments = (
        column.alias(f"argument{i}")
        for i, column in enumerate((text_or_empty(text), *extra_cols))
    )
    return F.arrow_udf(process_batches, from_arrow_type(result_type))(
        F.struct(*arguments)
    )


def _batch_bounds(sizes: np.ndarray, batch_bytes: int) -> Iterable[tuple[int, int]]:
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // batch_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return itertools.pairwise([*starts.tolist(), len(sizes)])


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's row iterator, holding only a small batch of rows as Python objects at a time.

    Numeric and boolean arrays must not be null, and are passed as NumPy arrays.
    """
    ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = iter(func(row for chunk in chunks for row in _iter_rows(chunk)))
        while output_rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    def column_to_list(column: pa.Array) -> list:
        if pa.types.is_list(column.type) and pa.types.is_primitive(
            column.type.value_type
        ):
            return [cell.values.to_numpy(zero_copy_only=False) for cell in column]
        return column.to_pylist()

    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*map(column_to_list, batch.columns)))


def fold_broadcast_blocks(
    df: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[DataFrame, pa.Table], DataFrame],
    block_bytes: int,
) -> DataFrame:
    """Pass `df` through `func` once per block of a string lookup table, so that `func` can broadcast each block.

    The table is sized first, then its distinct rows are hash-partitioned into blocks of about `block_bytes` (usually
    just one). `df` is materialized between blocks so that no task needs two blocks at once.
    """
    row_bytes = sum(
        F.coalesce(F.octet_length(name), F.lit(0)) + 4 for name in lookup_df.columns
    )
    n_blocks = max(
        1, math.ceil((lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes)
    )
    for block_id in range(n_blocks):
        block_df = lookup_df.where(
            F.pmod(F.xxhash64(*lookup_df.columns), F.lit(n_blocks)) == block_id
        ).distinct()
        df = func(materialize(df) if block_id else df, block_df.toArrow())
    return df


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key` for a join back to `df`.

    The key is emitted as an aggregate. This forces a separate shuffle on this side, which Spark needs to split a skewed key.
    """
    group_col = unique_column_name(df, "group")
    return (
        df.groupBy(F.col(key).alias(group_col))
        .agg(F.max(key).alias(key), *aggregates)
        .drop(group_col)
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_original_row(df: DataFrame) -> DataFrame:
    """Copy each row into an `original` struct column so it can be restored after an operator overwrites columns."""
    return df.withColumn("original", F.struct("*"))
