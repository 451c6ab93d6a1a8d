"""Douglas-Peucker line simplification for many tracks of any length."""

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.storage import materialize, materialize_and_measure

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_POINTS_PER_TASK = 500_000
# Distances this close to the maximum are treated as ties, and the earliest point is chosen.
_TIE_TOLERANCE = 1e-9
# A segment's id is the time of the split point that starts it. This sentinel identifies a track's first segment.
_INITIAL_SEGMENT_ID = -(2**62)
_SEGMENT_KEYS = ["id", "piece"]


def simplify(
    points: DataFrame, tolerance: float, max_points: int = MAX_POINTS_PER_TASK
) -> DataFrame:
    """Simplify each track of points (`id`, `time`, `latitude`, `longitude`) to within `tolerance` degrees.

    Tracks longer than `max_points` are first split at their farthest points using joins and aggregations, exactly
    as the recursive algorithm would. The segments are then simplified with NumPy, thousands at a time.
    """
    segments = points.withColumn("piece", F.lit(_INITIAL_SEGMENT_ID))
    small_segments = []
    may_be_oversized = _has_span_longer_than(points, max_points)
    while may_be_oversized:
        oversized, metrics = materialize_and_measure(
            _find_oversized_segments(segments, max_points), pieces=F.count("*")
        )
        if not metrics["pieces"]:
            break
        small_segments.append(segments.join(oversized, _SEGMENT_KEYS, "left_anti"))
        segments = materialize(
            _split_segments_once(
                segments.join(oversized, _SEGMENT_KEYS), tolerance
            ).select(*segments.columns)
        )

    partitioned = (
        reduce(DataFrame.unionByName, small_segments, segments)
        .repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions(*_SEGMENT_KEYS, "time")
    )
    simplified = partitioned.mapInArrow(
        partial(_simplify_partition, tolerance=tolerance), partitioned.schema
    )
    return simplified.where(F.col("time") != F.col("piece")).select(*points.columns)


def _has_span_longer_than(points: DataFrame, seconds: int) -> bool:
    """Return whether any track spans more than `seconds`.

    A track has at most one point per second, so its span bounds its point count and is far cheaper to compute.
    """
    spans = points.groupBy("id").agg(
        (F.max("time") - F.min("time") + 1).alias("seconds")
    )
    return not spans.where(F.col("seconds") > seconds).isEmpty()


def _find_oversized_segments(segments: DataFrame, max_points: int) -> DataFrame:
    """Return the segments that exceed the point limit, with their endpoints."""
    start_point, end_point = (
        F.struct(
            *(
                agg_fn(name, "time").alias(name)
                for name in ("time", "latitude", "longitude")
            )
        )
        for agg_fn in (F.min_by, F.max_by)
    )
    sizes = segments.groupBy(*_SEGMENT_KEYS).agg(
        F.count("*").alias("points"), start_point.alias("head"), end_point.alias("tail")
    )
    return sizes.where(F.col("points") > max(max_points, 2))


def _split_segments_once(points: DataFrame, tolerance: float) -> DataFrame:
    """Split each segment at its farthest point, or keep only its endpoints if it is within `tolerance`.

    The split point is included in both new segments.
    """
    time = F.col("time")
    is_endpoint = (time == F.col("head.time")) | (time == F.col("tail.time"))
    interior = points.where(~is_endpoint).withColumn("distance", _distance_to_chord())
    split_points = (
        interior.join(
            interior.groupBy(*_SEGMENT_KEYS).agg(F.max("distance").alias("greatest")),
            _SEGMENT_KEYS,
        )
        .where(F.col("distance") >= F.col("greatest") - _TIE_TOLERANCE)
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.when(F.min_by("distance", time) > tolerance, F.min(time)).alias("cut"))
    )
    split_time = F.col("cut")
    segment_ids = (
        F.when(time == split_time, F.array("piece", split_time))
        .when(time > split_time, F.array(split_time))
        .otherwise(F.array("piece"))
    )
    return (
        points.join(split_points, _SEGMENT_KEYS)
        .where(split_time.isNotNull() | is_endpoint)
        .withColumn("piece", F.explode(segment_ids))
    )


def _distance_to_chord() -> Column:
    chord_x, chord_y = (
        F.col(f"tail.{axis}") - F.col(f"head.{axis}")
        for axis in ("longitude", "latitude")
    )
    dx, dy = (F.col(axis) - F.col(f"head.{axis}") for axis in ("longitude", "latitude"))
    projection = F.try_divide(
        dx * chord_x + dy * chord_y, chord_x * chord_x + chord_y * chord_y
    )
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(dx - projection * chord_x, dy - projection * chord_y)


def _simplify_partition(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for table in _align_batches_to_segments(batches):
        starts = _find_segment_starts(table)
        ends = np.append(starts[1:], len(table)) - 1
        keep_mask = _douglas_peucker_mask(
            table["longitude"].to_numpy(),
            table["latitude"].to_numpy(),
            starts,
            ends,
            tolerance,
        )
        yield from table.filter(keep_mask).to_batches()


def _align_batches_to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that contain only complete segments."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        last_start = _find_segment_starts(table)[-1]
        pending = table.slice(last_start)
        if last_start:
            yield table.slice(0, last_start)
    if pending is not None:
        yield pending


def _find_segment_starts(table: pa.Table) -> np.ndarray:
    key_changed = pc.or_(
        *(pc.not_equal(table[name][1:], table[name][:-1]) for name in _SEGMENT_KEYS)
    )
    return np.append(0, np.flatnonzero(key_changed.to_numpy()) + 1)


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep. Each iteration is one recursion level, vectorized over all segments."""
    keep_mask = np.zeros(len(x), dtype=bool)
    while len(starts):
        keep_mask[starts] = keep_mask[ends] = True
        has_interior = ends - starts > 1
        starts, ends = starts[has_interior], ends[has_interior]
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        flat_indices = np.arange(sizes.sum())
        interior_indices = flat_indices + np.repeat(starts + 1 - offsets, sizes)

        chord_x, chord_y = (
            np.repeat(axis[ends] - axis[starts], sizes) for axis in (x, y)
        )
        dx, dy = (
            axis[interior_indices] - np.repeat(axis[starts], sizes) for axis in (x, y)
        )
        squared_length = chord_x * chord_x + chord_y * chord_y
        projection = np.clip(
            (dx * chord_x + dy * chord_y)
            / np.where(squared_length > 0, squared_length, 1.0),
            0.0,
            1.0,
        )
        distance = np.hypot(dx - projection * chord_x, dy - projection * chord_y)

        is_farthest = (
            distance
            >= np.repeat(np.maximum.reduceat(distance, offsets), sizes) - _TIE_TOLERANCE
        )
        farthest_indices = np.minimum.reduceat(
            np.where(is_farthest, flat_indices, len(flat_indices)), offsets
        )
        needs_split = distance[farthest_indices] > tolerance
        split_indices = interior_indices[farthest_indices[needs_split]]
        starts, ends = np.concatenate(
            [starts[needs_split], split_indices]
        ), np.concatenate([split_indices, ends[needs_split]])
    return keep_mask
