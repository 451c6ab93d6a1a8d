"""Route-relative coordinates, which allow tracks to be compared without a pairwise join.

`progress` runs along the great circle from 0 at the origin to 1 at the destination. `offset` is the cross-track
distance as a fraction of route length, positive to the left.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM, Vector, is_valid_position
from skytally.functions.values import finite_or_null, evaluate_once
from skytally.plans.dimensions import current_airports, with_route_airports
from skytally.plans.observations import ROUTE_COLUMNS

NUM_STATIONS = 10
# The route direction is undefined for airports within this distance of coinciding or being antipodal.
_MIN_KM = 1.0


def build_route_frames(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Build a coordinate frame for each distinct, well-defined route: its `arc` in radians and three unit vectors.

    `start` points to the origin, `ahead` is tangent to the route there, and `left` is orthogonal to both.
    """
    airport_points = (
        current_airports(airports)
        .where(is_valid_position())
        .withColumn("point", Vector.at("latitude", "longitude").pack())
    )
    start = Vector.unpack("origin_point")
    end = Vector.unpack("destination_point")
    normal = Vector.unpack("normal")
    sine = F.col("sine")
    return (
        with_route_airports(
            routes.select(*ROUTE_COLUMNS).distinct(),
            airport_points,
            "point",
            how="inner",
        )
        .withColumn("normal", start.cross(end).pack())
        .withColumn("sine", normal.length())
        .where(sine * EARTH_RADIUS_KM >= _MIN_KM)
        .withColumn("left", normal.times(F.try_divide(F.lit(1.0), sine)).pack())
        .select(
            *ROUTE_COLUMNS,
            F.atan2(sine, start.dot(end)).alias("arc"),
            F.col("origin_point").alias("start"),
            Vector.unpack("left").cross(start).pack().alias("ahead"),
            "left",
        )
    )


def with_route_position(points: DataFrame) -> DataFrame:
    """Add `progress`, `offset` and `station` (which tenth of the route) to points joined with their route frame."""
    point, arc = Vector.unpack("point"), F.col("arc")
    start, ahead, left = (
        point.dot(Vector.unpack(axis)) for axis in ("start", "ahead", "left")
    )
    station = F.least(
        F.greatest(F.floor(F.col("progress") * NUM_STATIONS), F.lit(0)),
        F.lit(NUM_STATIONS - 1),
    )
    position = F.struct(
        (F.atan2(ahead, start) / arc).alias("progress"),
        (F.asin(left) / arc).alias("offset"),
    )
    return (
        points.withColumn("point", Vector.at("latitude", "longitude").pack())
        .withColumn("position", evaluate_once(position))
        .select(
            *points.columns,
            "position.progress",
            finite_or_null("position.offset").alias("offset"),
        )
        .withColumn(
            "station", F.when(F.col("progress").isNotNull(), station).cast("int")
        )
    )


def position_at(progress: Column, offset: Column) -> Vector:
    """Invert `with_route_position` to get a position vector. The row must be joined with its route frame."""
    along_track = progress * F.col("arc")
    cross_track = offset * F.col("arc")
    route_point = (
        Vector.unpack("start")
        .times(F.cos(along_track))
        .plus(Vector.unpack("ahead").times(F.sin(along_track)))
    )
    return route_point.times(F.cos(cross_track)).plus(
        Vector.unpack("left").times(F.sin(cross_track))
    )
