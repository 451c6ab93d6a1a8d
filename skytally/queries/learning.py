"""Machine learning entry points. Those that fit a model print its metrics, such as test error against a baseline."""

from pyspark.sql import DataFrame, SparkSession

from skytally.models import (
    aircraft_type,
    anomalies,
    corridors,
    destination,
    phases,
    time_to_landing,
)
from skytally.models.common import ModelResult
from skytally.sources.tables import read_table, read_tables


def _report_and_get_result(model_result: ModelResult) -> DataFrame:
    model_result.report.show()
    return model_result.result


def time_to_landing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted seconds to landing at each airborne timestamp of flights with an observed landing."""
    return _report_and_get_result(
        time_to_landing.predict_time_to_landing(
            *read_tables(spark, data_dir, "flights", "airports")
        )
    )


def aircraft_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's reported and predicted aircraft type, for imputing missing type codes."""
    return _report_and_get_result(
        aircraft_type.predict_aircraft_types(read_table(spark, data_dir, "flights"))
    )


def destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's filed and predicted destination, for imputing missing destinations."""
    return _report_and_get_result(
        destination.predict_destinations(
            *read_tables(spark, data_dir, "flights", "airports")
        )
    )


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the observed combinations of altitude, ground speed and vertical speed into four flight phases."""
    return _report_and_get_result(
        phases.cluster_flight_phases(read_table(spark, data_dir, "flights"))
    )


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's common corridors, with their traffic volume and representative path."""
    return corridors.find_route_corridors(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight's path, speed and altitude for anomalies relative to its route and aircraft type."""
    return anomalies.score_track_anomalies(
        *read_tables(spark, data_dir, "flights", "airports")
    )
