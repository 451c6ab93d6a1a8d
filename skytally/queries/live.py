"""Streaming entry points. Each job runs until the archived flights topic is fully consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.dimensions import Continents
from skytally.sources.storage import scratch_path
from skytally.sources.tables import read_table
from skytally.sources.topics import TopicArchive
from skytally.streaming.alerts import LostContacts
from skytally.streaming.events import TakeoffsAndLandings, TrackingSessions
from skytally.streaming.landing import DistinctObservations, Quarantine
from skytally.streaming.runner import LiveTable
from skytally.streaming.state import AirlineLeaderboard, LatestFlightState
from skytally.streaming.windows import AirlineWindows, ZoneSlidingTraffic


def _catch_up_from_archive(table: LiveTable, data_dir: str) -> DataFrame:
    return table.catch_up(TopicArchive(data_dir).stream(table.spark, "flights"))


def quarantine_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid flight messages and return the rejection reason and size of each quarantined message."""
    rejected = _catch_up_from_archive(
        Quarantine(spark, scratch_path(spark, "quarantine")), data_dir
    )
    return rejected.select(
        "msg_offset",
        "reason",
        F.coalesce(F.length("value"), F.lit(0)).alias("value_bytes"),
    )


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flight stream, dropping redelivered and stale duplicates."""
    return _catch_up_from_archive(
        DistinctObservations(spark, scratch_path(spark, "distinct")), data_dir
    )


def stream_latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last known position of each flight."""
    return _catch_up_from_archive(
        LatestFlightState(spark, scratch_path(spark, "latest")), data_dir
    )


def stream_airline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of airlines by active flights, decrementing counts as flights land."""
    return _catch_up_from_archive(
        AirlineLeaderboard(spark, scratch_path(spark, "leaderboard")), data_dir
    )


def stream_airline_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per airline in five-minute windows, excluding messages more than ten minutes late."""
    return _catch_up_from_archive(
        AirlineWindows(spark, scratch_path(spark, "airline-windows")), data_dir
    )


def stream_zone_sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flights per continent in 15-minute windows that slide every five minutes."""
    continents = Continents(read_table(spark, data_dir, "zones"))
    return _catch_up_from_archive(
        ZoneSlidingTraffic(spark, scratch_path(spark, "zone-traffic"), continents),
        data_dir,
    )


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each flight's observations into sessions of continuous coverage."""
    return _catch_up_from_archive(
        TrackingSessions(spark, scratch_path(spark, "sessions")), data_dir
    )


def stream_takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings, correcting them when observations arrive out of order."""
    return _catch_up_from_archive(
        TakeoffsAndLandings(spark, scratch_path(spark, "movements")), data_dir
    )


def stream_lost_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each airborne flight with no messages received for ten minutes."""
    return _catch_up_from_archive(
        LostContacts(spark, scratch_path(spark, "lost-contacts")), data_dir
    )
