"""Compare the grid-based spatial operators with brute-force, all-pairs implementations."""

import itertools
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skytally.operators.boxes import BoxLookup, join_containing_boxes
from skytally.operators.nearest import with_nearest_site
from skytally.operators.proximity import find_candidate_pairs
from tests.support import (
    assert_same_rows,
    create_df,
    haversine_km,
    collect_sorted_rows,
    make_zones,
)


def table(spark, rows, *columns):
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns))


@pytest.fixture(scope="module")
def boxes():
    """Return bounding boxes of varied sizes on a quarter-degree grid, so that many points lie exactly on edges."""
    rng = random.Random(5)

    def make_box(index):
        left = rng.randrange(-80, 80) / 4
        bottom = rng.randrange(-80, 80) / 4
        width, height = (rng.choice([-1, 0, 0.25, 3, 8, 8.25, 130]) for _ in range(2))
        return f"zone'{index}", None, bottom + height, left, bottom, left + width

    random_boxes = [make_box(i) for i in range(40)]
    return make_zones(
        *random_boxes,
        ("copy", *random_boxes[3][1:]),
        ("vast", None, 1e9, 600.0, -1e9, 1e9),
    )


@pytest.fixture(scope="module")
def points():
    rng = random.Random(6)
    grid_points = [
        (rng.randrange(-100, 100) / 4, rng.randrange(-100, 100) / 4) for _ in range(600)
    ]
    return [
        (point_id, x, y)
        for point_id, (x, y) in enumerate(
            [*grid_points, grid_points[0], (1e8, 0.0), (550.0, 0.0)]
        )
    ]


def find_containing_zones(boxes, x, y):
    return [
        box["zone"]
        for box in boxes
        if box["tl_x"] <= x <= box["br_x"] and box["br_y"] <= y <= box["tl_y"]
    ]


def test_grid_join_matches_each_containing_box_once(spark, boxes, points):
    joined = join_containing_boxes(
        table(spark, points, "point", "x", "y"),
        create_df(spark, "zones", boxes),
        "x",
        "y",
    )
    expected = [
        (point_id, zone)
        for point_id, x, y in points
        for zone in find_containing_zones(boxes, x, y)
    ]
    assert_same_rows(collect_sorted_rows(joined, "point", "zone"), expected)


@pytest.mark.parametrize("n_more", [0, 50_000])
def test_box_lookup_returns_first_match_in_dataframe_and_sql_apis(
    spark, boxes, points, n_more
):
    corners = ((i // 250 / 4 - 25, i % 250 / 4 - 25) for i in range(n_more))
    extra_boxes = make_zones(
        *((f"small {x} {y}", None, y + 0.1, x, y, x + 0.1) for x, y in corners)
    )
    boxes = [
        box | {"ord": ordinal}
        for ordinal, box in enumerate([*extra_boxes[::2], *boxes, *extra_boxes[1::2]])
    ]
    lookup = BoxLookup(create_df(spark, "zones", boxes), ["zone"])
    points_df = table(spark, points, "point", "x", "y").union(
        spark.sql("SELECT -1, NULL, 0D")
    )
    expected = [
        (-1, None),
        *(
            (point_id, next(iter(find_containing_zones(boxes, x, y)), None))
            for point_id, x, y in points
        ),
    ]

    assert (
        collect_sorted_rows(
            lookup.attach(points_df, "x", "y", found="zone"), "point", "found"
        )
        == expected
    )
    lookup.register("zone_at", "zone")
    assert (
        collect_sorted_rows(points_df.selectExpr("point", "zone_at(y, x)")) == expected
    )


def random_coordinates(rng, count):
    return [
        (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        for _ in range(count)
    ]


@pytest.mark.parametrize("refinements", [3, 4], ids=["coarse grid", "fine grid"])
@pytest.mark.parametrize("layout", ["worldwide", "one cluster"])
def test_nearest_site_matches_brute_force(spark, layout, refinements):
    rng = random.Random(7)
    cluster = [(rng.uniform(59, 61), rng.uniform(178, 180)) for _ in range(60)]
    site_coords = (
        cluster
        if layout == "one cluster"
        else [*cluster, *random_coordinates(rng, 150), (89.9, -10.0), (0.0, -180.0)]
    )
    sites = [
        (f"S{i:03}", *coords)
        for i, coords in enumerate([*site_coords, *site_coords[:5]])
    ]
    edge_cases = [
        (90.0, 0.0),
        (-90.0, 180.0),
        (89.9, 170.0),
        (0.0, 180.0),
        (60.0, -179.9),
        (45.0, 45.0),
        *cluster[:5],
    ]
    query_points = [
        *random_coordinates(rng, 1_500),
        *edge_cases,
        *((lat + 0.01, lon - 0.02) for lat, lon in cluster),
    ]

    sites_df = table(spark, sites, "site", "latitude", "longitude")
    result = with_nearest_site(
        table(spark, query_points, "latitude", "longitude"),
        sites_df,
        "site",
        refinements,
    )
    nearest = [
        min((haversine_km(*point, lat, lon), name) for name, lat, lon in sites)
        for point in query_points
    ]
    assert_same_rows(
        collect_sorted_rows(result),
        [(*point, name, km) for point, (km, name) in zip(query_points, nearest)],
    )


@pytest.mark.parametrize(
    "rows_per_block", [2_000, 7], ids=["whole cells", "split cells"]
)
def test_candidates_include_all_pairs_within_distance_threshold(spark, rows_per_block):
    rng = random.Random(8)
    rows = [
        (key, f"owner{key % 30}", rng.randrange(-60, 60), rng.randrange(-9, 9) / 2)
        for key in range(300)
    ]
    axes = [(F.col("x"), 3), (F.col("y"), 0.5)]
    pairs = find_candidate_pairs(
        table(spark, rows, "key", "owner", "x", "y"), "owner", axes, rows_per_block
    )

    def find_pairs_within(max_dx, max_dy):
        return {
            (a[0], b[0])
            for a, b in itertools.product(rows, rows)
            if a[1] < b[1] and abs(a[2] - b[2]) <= max_dx and abs(a[3] - b[3]) <= max_dy
        }

    assert (
        find_pairs_within(3, 0.5)
        <= set(collect_sorted_rows(pairs, "a.key", "b.key"))
        <= find_pairs_within(18, 3)
    )
