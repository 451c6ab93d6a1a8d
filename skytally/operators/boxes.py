"""Point-in-box joins that avoid a nested loop join.

A box is a row with the corners `tl_y`, `tl_x` (top left) and `br_y`, `br_x` (bottom right). Bounds are
inclusive. A box with inverted bounds or a null or non-finite coordinate is empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.values import finite_or_null, evaluate_once
from skytally.operators.ranking import first_per_group
from skytally.schemas import BOX
from skytally.sources.storage import materialize

# Grid cell sizes, in degrees. Each box is indexed in the finest grid on which it is at most _MAX_CELLS wide.
_CELL_SIZES = ("0.5D", "8D", "128D")
_MAX_CELLS = 16
# Coordinates beyond this are clamped to the outermost cells, which bounds the cell count of oversized boxes.
_GRID_EXTENT = "512D"


def filter_non_empty_boxes(boxes: DataFrame) -> DataFrame:
    """Keep non-empty boxes: those with finite, correctly ordered bounds."""
    return boxes.where(
        (finite_or_null("tl_x") <= finite_or_null("br_x"))
        & (finite_or_null("br_y") <= finite_or_null("tl_y"))
    )


def join_containing_boxes(
    points: DataFrame, boxes: DataFrame, x: str, y: str
) -> DataFrame:
    """Join each point to every box that contains it, using an equi-join on grid cells.

    Each box is replicated to at most 17 x 17 cells of one grid, regardless of size, and each point probes one cell
    per grid. This yields no duplicate pairs, and a point is tested only against boxes nearby relative to their size.
    """
    probes = points.dropna(subset=[x, y]).withColumn(
        "_cell", F.explode(F.array(*map(F.expr, _point_cell_ids_sql(x, y))))
    )
    box_cells = materialize(_explode_boxes_to_cells(filter_non_empty_boxes(boxes)))
    return (
        probes.join(box_cells, "_cell")
        .where(_contains_sql("", x, y))
        .drop("_cell", *BOX.names)
    )


class BoxLookup:
    """Spatial index that looks up the labels of the box with the lowest `ord` containing a point.

    The index has one row per grid cell, holding a sorted array of boxes. Each point is joined to its cell in each grid
    and matched within the row, so points are read once and never exploded or regrouped. The index is materialized so
    that Spark decides whether to broadcast it based on its actual size.
    """

    def __init__(self, boxes: DataFrame, labels: Sequence[str]):
        box_cells = _explode_boxes_to_cells(filter_non_empty_boxes(boxes)).repartition(
            "_cell"
        )
        deduplicated = first_per_group(box_cells, ["_cell", *BOX.names], [F.asc("ord")])
        sorted_boxes = F.sort_array(
            F.collect_list(F.struct("ord", *BOX.names, *labels))
        )
        self._index = materialize(
            deduplicated.groupBy("_cell").agg(sorted_boxes.alias("_boxes"))
        )

    def attach(self, points: DataFrame, x: str, y: str, **columns: str) -> DataFrame:
        """Add a column for each `new_name=label`, null where no box matches. Every row is kept exactly once."""
        array_names = [f"_boxes{level}" for level in range(len(_CELL_SIZES))]
        for name, cell_id in zip(array_names, _point_cell_ids_sql(x, y)):
            points = points.join(
                self._index.toDF("_cell", name), F.expr(f"_cell = {cell_id}"), "left"
            ).drop("_cell")
        labels = {name: F.col(f"_box.{label}") for name, label in columns.items()}
        return (
            points.withColumn(
                "_box",
                evaluate_once(F.expr(_first_matching_box_sql(array_names, x, y))),
            )
            .withColumns(labels)
            .drop("_box", *array_names)
        )

    def register(self, function_name: str, label: str) -> None:
        """Register the SQL function `<function_name>(y, x)`, backed by a view of the index. Spark plans it as joins."""
        spark = self._index.sparkSession
        array_names = [f"boxes{level}" for level in range(len(_CELL_SIZES))]
        self._index.createOrReplaceTempView(f"{function_name}_index")
        parameters = ", ".join(
            f"{name} {self._index.schema['_boxes'].dataType.simpleString()}"
            for name in array_names
        )
        lookups = ", ".join(
            f"(SELECT _boxes FROM {function_name}_index WHERE _cell = {cell_id})"
            for cell_id in _point_cell_ids_sql("x", "y")
        )
        ddl_prefix = f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}"
        spark.sql(
            f"{ddl_prefix}_among(y DOUBLE, x DOUBLE, {parameters}) RETURN {_first_matching_box_sql(array_names, 'x', 'y')}.{label}"
        )
        spark.sql(
            f"{ddl_prefix}(y DOUBLE, x DOUBLE) RETURN {function_name}_among(y, x, {lookups})"
        )


def _explode_boxes_to_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per `_cell` that it intersects in its grid."""
    extent = f"greatest({_clamp_sql('br_x')} - {_clamp_sql('tl_x')}, {_clamp_sql('tl_y')} - {_clamp_sql('br_y')})"
    when_clauses = " ".join(
        f"WHEN {extent} <= {cell_size} * {_MAX_CELLS} THEN {cell_size}"
        for cell_size in _CELL_SIZES
    )
    return (
        boxes.selectExpr("*", f"CASE {when_clauses} END AS _size")
        .selectExpr(
            "*",
            f"explode(sequence({_grid_index_sql('tl_x', '_size')}, {_grid_index_sql('br_x', '_size')})) AS _column",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_index_sql('br_y', '_size')}, {_grid_index_sql('tl_y', '_size')})) AS _row",
        )
        .selectExpr(*boxes.columns, f"{_cell('_size', '_column', '_row')} AS _cell")
    )


def _point_cell_ids_sql(x: str, y: str) -> list[str]:
    return [
        _cell(cell_size, _grid_index_sql(x, cell_size), _grid_index_sql(y, cell_size))
        for cell_size in _CELL_SIZES
    ]


def _cell(cell_size: str, column: str, row: str) -> str:
    """Return SQL that encodes a grid, column and row as one cell ID. No grid has more than 2,049 columns or rows."""
    return f"(floor({cell_size}) * 4096 + {column}) * 4096 + {row}"


def _grid_index_sql(coordinate: str, cell_size: str) -> str:
    return f"floor({_clamp_sql(coordinate)} / {cell_size})"


def _clamp_sql(coordinate: str) -> str:
    return f"least(greatest({coordinate}, -{_GRID_EXTENT}), {_GRID_EXTENT})"


def _first_matching_box_sql(array_names: Sequence[str], x: str, y: str) -> str:
    first_matches = (
        f"get(filter({name}, box -> {_contains_sql('box.', x, y)}), 0)"
        for name in array_names
    )
    return f"least({', '.join(first_matches)})"


def _contains_sql(prefix: str, x: str, y: str) -> str:
    return f"{x} >= {prefix}tl_x AND {x} <= {prefix}br_x AND {y} >= {prefix}br_y AND {y} <= {prefix}tl_y"
