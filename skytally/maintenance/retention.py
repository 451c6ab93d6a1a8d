"""Tiered retention: keep recent landing hours at full resolution and downsample older ones into an archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, floor_to
from skytally.operators.ranking import min_struct_by
from skytally.plans.observations import nullify_markers
from skytally.schemas import FLIGHT, FLIGHT_FIELDS, LANDED_FLIGHT
from skytally.sources.hourly_table import FLIGHT_HOUR_KEYS, HourlyTable
from skytally.sources.storage import list_names, materialize_and_measure, touch
from skytally.sources.tables import landed_from, read_if_present

_DETAILS = [name for name in FLIGHT_FIELDS if name not in ("id", "time")]


class TieredHistory:
    """A flights table whose hour partitions before a cutoff are replaced by a downsampled archive.

    The archive keeps each flight's latest observation per `bucket_seconds`, with the number of `observations` it
    represents. Rows missing an id or a time are counted in one row of nulls. The cutoff is the archive's version, so a
    single marker atomically commits the new archive rows and excludes their hours from the live table: readers see each
    row in exactly one tier. Files are never deleted here. A retention job may remove partitions before `cut_off()`.
    """

    def __init__(
        self,
        spark: SparkSession,
        live_path: str,
        archive_path: str,
        bucket_seconds: int = 600,
    ):
        self._spark = spark
        self._live_path = live_path
        self._slot_seconds = bucket_seconds
        self._archive = HourlyTable(
            spark, archive_path, f"{FLIGHT.toDDL()}, observations long"
        )

    def cut_off(self) -> datetime | None:
        """Return the time before which landing hours have expired, or None if none have."""
        cutoff_seconds = self._archive.last_version()
        return (
            None
            if cutoff_seconds is None
            else datetime.fromtimestamp(cutoff_seconds, timezone.utc)
        )

    def live(self) -> DataFrame:
        """Return the landed rows in unexpired hour partitions."""
        landed = read_if_present(self._spark, self._live_path, LANDED_FLIGHT)
        cutoff = self.cut_off()
        return landed.where(landed_from(cutoff)) if cutoff else landed

    def archive(self) -> DataFrame:
        """Return the downsampled rows, with missing-value markers replaced by null."""
        return nullify_markers(self._archive.read().drop("hour_start"))

    def expire(self, before: datetime) -> None:
        """Archive the hours that start before the given time (UTC if naive). They must not receive further rows.

        An interrupted run is completed first. An earlier or repeated cutoff is a no-op.
        """
        requests_path = f"{self._archive.path}/_requested"
        touch(
            self._spark,
            f"{requests_path}/{int(before.replace(tzinfo=before.tzinfo or timezone.utc).timestamp())}",
        )
        committed_cutoff = self._archive.last_version()
        for cutoff_seconds in sorted(map(int, list_names(self._spark, requests_path))):
            if committed_cutoff is None or cutoff_seconds > committed_cutoff:
                self._archive_until(cutoff_seconds)

    def _archive_until(self, cutoff_seconds: int) -> None:
        expired = nullify_markers(
            self.live().where(
                ~landed_from(datetime.fromtimestamp(cutoff_seconds, timezone.utc))
            )
        )
        has_key = F.col("id").isNotNull() & F.col("time").isNotNull()
        # Group rows missing an id or a time under the empty id, a missing-value marker that reads back as null.
        rows = expired.select(
            *(F.when(has_key, F.col(name)).alias(name) for name in FLIGHT_FIELDS)
        ).fillna({"id": ""})
        downsampled = self._thin(rows.withColumn("observations", F.lit(1)))
        downsampled, metrics = materialize_and_measure(
            downsampled, hours=F.collect_set("hour_start")
        )
        existing = self._archive.read_hours(
            metrics["hours"], before=cutoff_seconds
        ).join(downsampled, FLIGHT_HOUR_KEYS, "left_semi")
        self._archive.revise(
            self._thin(downsampled.unionByName(existing)), cutoff_seconds
        )

    def _thin(self, rows: DataFrame) -> DataFrame:
        latest_observation = min_struct_by(
            FLIGHT_FIELDS, [-F.col("time").cast("long"), *_DETAILS]
        )
        return (
            rows.groupBy(
                "id",
                floor_to(F.coalesce("time", F.lit(0)), self._slot_seconds).alias(
                    "slot"
                ),
            )
            .agg(
                latest_observation.alias("last"),
                F.sum("observations").alias("observations"),
            )
            .select(
                "last.*",
                "observations",
                floor_to("slot", SECONDS_PER_HOUR).alias("hour_start"),
            )
        )
