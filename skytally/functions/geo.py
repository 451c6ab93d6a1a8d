"""Geometry on a spherical Earth. Coordinates are in degrees, and null coordinates produce null results."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.values import ColumnOrName, as_column

# Mean Earth radius, used for all reported distances.
EARTH_RADIUS_KM = 6371
KM_PER_NAUTICAL_MILE = 1.852


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true if the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def cell_edge(coordinate: ColumnOrName, cell_degrees: Column | int) -> Column:
    """Return the southern or western edge of a latitude's or longitude's grid cell. Cell size is in whole degrees."""
    return (F.floor(as_column(coordinate) / cell_degrees) * cell_degrees).cast("int")


def haversine(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine of the central angle between two points, a cheaper, monotonic proxy for distance."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    hav_lat, hav_lon = (
        F.pow(F.sin(F.radians(delta) / 2), 2) for delta in (lat2 - lat1, lon2 - lon1)
    )
    return hav_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * hav_lon


def distance_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points, or null if a coordinate is null, NaN or infinite."""
    hav = haversine(lat1, lon1, lat2, lon2)
    # Floating-point error can push the haversine just outside [0, 1] for identical or antipodal points.
    half_angle = F.atan2(F.sqrt(F.abs(hav)), F.sqrt(F.greatest(1 - hav, F.lit(0.0))))
    return F.nanvl(half_angle * (2 * EARTH_RADIUS_KM), F.lit(None))


def truncated_distance_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance, truncated to whole kilometres."""
    return F.floor(distance_km(lat1, lon1, lat2, lon2)).cast("int")


def bearing(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the initial great-circle bearing from the first point to the second, in [-180, 180]."""
    start_lat = F.radians(lat1)
    end_lat = F.radians(lat2)
    delta_lon = F.radians(lon2) - F.radians(lon1)
    north_component = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(delta_lon)
    return F.degrees(F.atan2(F.sin(delta_lon) * F.cos(end_lat), north_component))


def destination_point(
    latitude: ColumnOrName, longitude: ColumnOrName, heading: ColumnOrName, km: Column
) -> dict[str, Column]:
    """Return the `latitude` and `longitude` reached after `km` along a great circle with initial bearing `heading`."""
    start_lat = F.radians(latitude)
    heading_rad = F.radians(heading)
    angular_distance = km / EARTH_RADIUS_KM
    north_component = F.sin(angular_distance) * F.cos(heading_rad)
    # Compute the destination in a rotated frame that puts the start point on the prime meridian.
    destination = Vector(
        F.cos(start_lat) * F.cos(angular_distance) - F.sin(start_lat) * north_component,
        F.sin(angular_distance) * F.sin(heading_rad),
        F.sin(start_lat) * F.cos(angular_distance) + F.cos(start_lat) * north_component,
    )
    return {
        "latitude": destination.latitude(),
        "longitude": wrap_longitude(as_column(longitude) + destination.longitude()),
    }


def wrap_longitude(degrees: Column) -> Column:
    """Wrap an angle at most 360 degrees out of range into [-180, 180]. In-range angles are unchanged."""
    return (
        F.when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


class Vector(NamedTuple):
    """A 3D Cartesian vector of columns, which avoids special cases at the poles and the antimeridian."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def at(cls, latitude: ColumnOrName, longitude: ColumnOrName) -> "Vector":
        """Return the unit vector from the Earth's centre to a point."""
        lat_rad = F.radians(latitude)
        lon_rad = F.radians(longitude)
        return cls(
            F.cos(lat_rad) * F.cos(lon_rad),
            F.cos(lat_rad) * F.sin(lon_rad),
            F.sin(lat_rad),
        )

    @classmethod
    def unpack(cls, column_name: str) -> "Vector":
        """Read a vector from a struct column created by `pack`."""
        return cls(*(F.col(f"{column_name}.{axis}") for axis in cls._fields))

    def pack(self) -> Column:
        """Return the vector as a single struct column."""
        return F.struct(*(value.alias(axis) for axis, value in self._asdict().items()))

    def plus(self, other: "Vector") -> "Vector":
        return Vector(*(left + right for left, right in zip(self, other)))

    def minus(self, other: "Vector") -> "Vector":
        return Vector(*(left - right for left, right in zip(self, other)))

    def times(self, factor: Column) -> "Vector":
        return Vector(*(value * factor for value in self))

    def dot(self, other: "Vector") -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: "Vector") -> "Vector":
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return F.sqrt(self.dot(self))

    def latitude(self) -> Column:
        return F.degrees(F.atan2(self.z, F.hypot(self.x, self.y)))

    def longitude(self) -> Column:
        return F.degrees(F.atan2(self.y, self.x))
