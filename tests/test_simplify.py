"""Compare track simplification with a recursive Douglas-Peucker reference implementation."""

import itertools
import math
import random

import pandas as pd
import pytest

from skytally.operators.simplify import simplify
from skytally.plans.observations import track_points
from skytally.queries.traffic import simplified_tracks
from skytally.sources.tables import read_table
from tests.support import collect_sorted_rows


def distance_to_segment(point, start, end):
    offset, segment = (
        complex(other[3] - start[3], other[2] - start[2]) for other in (point, end)
    )
    projection_fraction = min(max((offset / segment).real, 0), 1) if segment else 0
    return abs(offset - projection_fraction * segment)


def douglas_peucker(track, tolerance):
    if len(track) <= 2:
        return track
    distances = [
        distance_to_segment(point, track[0], track[-1]) for point in track[1:-1]
    ]
    max_distance = max(distances)
    split_index = next(
        index
        for index, distance in enumerate(distances, start=1)
        if distance >= max_distance - 1e-9
    )
    if distances[split_index - 1] <= tolerance:
        return [track[0], track[-1]]
    return douglas_peucker(track[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        track[split_index:], tolerance
    )


def reference_simplify_tracks(points, tolerance):
    tracks = itertools.groupby(sorted(points), key=lambda point: point[0])
    return [
        point
        for _, track in tracks
        for point in douglas_peucker(list(track), tolerance)
    ]


@pytest.fixture(scope="module")
def points():
    rng = random.Random(9)
    shapes = {
        "single": [(1, 1)],
        "pair": [(1, 1), (2, 2)],
        "parked": [(5, 5)] * 30,
        "straight": [(step, 2 * step) for step in range(40)],
        "loop": [
            (math.sin(step * math.pi / 12), math.cos(step * math.pi / 12))
            for step in range(24)
        ]
        + [(0, 1)],
        "there and back": [(0, min(step, 26 - step)) for step in range(25)],
        "equal teeth": [(step % 2, step) for step in range(23)],
        "wandering": [
            (rng.gauss(0, 0.2) + 5 * math.sin(step / 9), step / 2) for step in range(60)
        ],
    }
    return [
        (name, time - 3, float(y), float(x))
        for name in shapes
        for time, (y, x) in enumerate(shapes[name])
    ]


@pytest.mark.parametrize(
    "max_points", [1_000, 20], ids=["within tasks", "cut across tasks first"]
)
def test_edge_case_shapes_match_reference(spark, points, max_points):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    points_df = session.createDataFrame(
        pd.DataFrame(points, columns=["id", "time", "latitude", "longitude"])
    )
    assert collect_sorted_rows(
        simplify(points_df, 0.25, max_points)
    ) == reference_simplify_tracks(points, 0.25)


def test_stored_tracks_match_reference(spark, data_dir):
    tracks = collect_sorted_rows(track_points(read_table(spark, data_dir, "flights")))
    assert collect_sorted_rows(
        simplified_tracks(spark, data_dir)
    ) == reference_simplify_tracks(tracks, 0.02)
