"""SQL UDFs for continent lookups and haversine distance."""

from pyspark.sql import DataFrame

from skytally.functions.geo import EARTH_RADIUS_KM, is_valid_position
from skytally.plans.dimensions import (
    Continents,
    current_airports,
    with_numeric_coordinates,
)
from skytally.plans.observations import nullify_markers

_HAVERSINE_SQL = """(
    pow(sin(radians(lat2 - lat1) / 2), 2)
    + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)
)"""
_HALF_ANGLE_SQL = (
    f"atan2(sqrt(abs({_HAVERSINE_SQL})), sqrt(greatest(1 - {_HAVERSINE_SQL}, 0D)))"
)
_DISTANCE_KM_SQL = (
    f"CAST(floor(nanvl({_HALF_ANGLE_SQL} * {2 * EARTH_RADIUS_KM}, NULL)) AS INT)"
)

_LOCATE_OBSERVATIONS_SQL = """
    SELECT f.id,
           CAST(f.time AS BIGINT) AS time,
           continent_of(f.latitude, f.longitude) AS continent,
           legacy_continent_of(f.latitude, f.longitude) AS legacy_continent,
           IF(abs(f.latitude) <= 90 AND abs(f.longitude) <= 180,
              distance_km(f.latitude, f.longitude, a.latitude, a.longitude),
              NULL) AS km_to_destination
    FROM {observations} AS f
    LEFT JOIN {airports} AS a ON a.iata = f.destination_airport_iata
"""


def register_geo_functions(zones: DataFrame) -> None:
    """Register three temporary functions in the Spark session that `zones` belongs to.

    - `continent_of(latitude, longitude)`
    - `legacy_continent_of(latitude, longitude)`, the lookup used by the classic report
    - `distance_km(lat1, lon1, lat2, lon2)`, in whole kilometres

    These are SQL UDFs, which Spark inlines into the query plan, so there is no Python UDF overhead.
    """
    Continents(zones).register("continent_of")
    Continents.legacy(zones).register("legacy_continent_of")
    parameters_ddl = "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE"
    zones.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION distance_km({parameters_ddl}) RETURN {_DISTANCE_KM_SQL}"
    )


def locate_observations(
    flights: DataFrame, airports: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute each observation's continent (current and legacy lookups) and distance to its destination in SQL."""
    register_geo_functions(zones)
    return flights.sparkSession.sql(
        _LOCATE_OBSERVATIONS_SQL,
        observations=with_numeric_coordinates(nullify_markers(flights)),
        airports=current_airports(airports).where(is_valid_position()),
    )
