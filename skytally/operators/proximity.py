"""A band self-join: find the rows that lie close to each other along several axes at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.storage import materialize

# Cell width as a multiple of the axis tolerance. Wider cells mean less row replication and more comparisons.
_CELL_SIZE_FACTOR = 4
_ROWS_PER_BLOCK = 2_000


def find_candidate_pairs(
    df: DataFrame,
    id_col: str,
    axes: Sequence[tuple[Column, float]],
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Return candidate row pairs as the structs `a` and `b`, where `a` has the smaller `id_col`.

    `axes` lists (coordinate, tolerance). Every pair within tolerance on all axes is returned at least once, along
    with some nearby false positives, so the caller must apply the exact predicate and handle duplicates.

    Each row is replicated to the grid cells within half a tolerance of it, so matching rows always share a cell.
    Cells with a single id are skipped, and dense cells are split into blocks to spread their comparisons across
    tasks. `df` is scanned twice. Only rows in cells with multiple ids are shuffled, deduplicated and materialized.
    """
    cell_rows = _explode_to_cells(df, axes)
    id_hash = F.xxhash64(f"row.{id_col}")
    block_counts = (
        cell_rows.groupBy("cell")
        .agg(
            F.count("*").alias("rows"),
            (F.min(id_hash) < F.max(id_hash)).alias("shared"),
        )
        .where("shared")
        .select("cell", F.ceil(F.col("rows") / rows_per_block).alias("blocks"))
    )
    candidates = materialize(
        cell_rows.join(materialize(block_counts), "cell").distinct()
    )

    block_id = F.pmod(F.xxhash64("row"), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = candidates.select(
        "cell",
        block_id.alias("a_block"),
        all_block_ids.alias("b_block"),
        F.col("row").alias("a"),
    )
    right = candidates.select(
        "cell",
        all_block_ids.alias("a_block"),
        block_id.alias("b_block"),
        F.col("row").alias("b"),
    )
    # Force a sort-merge join even for small inputs: the shuffle is what distributes the blocks across tasks.
    pairs = left.join(right.hint("merge"), ["cell", "a_block", "b_block"])
    return pairs.where(F.col(f"a.{id_col}") < F.col(f"b.{id_col}")).select("a", "b")


def _explode_to_cells(df: DataFrame, axes: Sequence[tuple[Column, float]]) -> DataFrame:
    """Replicate each row to every cell within half a tolerance. Cell hash collisions only add false positives."""
    scaled_axes = {
        f"_axis{i}": value / (tolerance * _CELL_SIZE_FACTOR)
        for i, (value, tolerance) in enumerate(axes)
    }
    margin = 0.5001 / _CELL_SIZE_FACTOR
    cell_rows = df.withColumns(scaled_axes)
    for axis in scaled_axes:
        cell_indices = F.sequence(
            F.floor(F.col(axis) - margin), F.floor(F.col(axis) + margin)
        )
        cell_rows = cell_rows.withColumn(axis, F.explode(cell_indices))
    return cell_rows.select(
        F.xxhash64(*scaled_axes).alias("cell"), F.struct(*df.columns).alias("row")
    )
