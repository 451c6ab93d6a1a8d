"""A versioned table keyed by flight and hour, where updates touch only the affected hourly partitions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.sources.storage import exists, list_names, touch
from skytally.sources.tables import (
    overwrite_partitions,
    read_if_present,
    read_partitions,
)

FLIGHT_HOUR_KEYS = ["id", "hour_start"]


@dataclass(frozen=True)
class HourlyTable:
    """A single-writer Parquet table partitioned as `<path>/hour_start=<hour>/version=<version>`.

    The rows for each `id` and hour come from the latest version containing that key. A version adds files only to
    the partitions it changes and is committed once its `_finished` marker exists. Rewriting it is idempotent.
    """

    spark: SparkSession
    path: str
    columns: str

    def read(self) -> DataFrame:
        """Return all rows as of the latest committed version."""
        versioned_df = read_if_present(self.spark, self.path, self._stored_schema())
        return self._current(
            versioned_df.where(F.col("version") <= self.last_version())
        )

    def read_hours(self, hours: Iterable[int], before: int) -> DataFrame:
        """Read `hours` as they were prior to version `before`, without listing or opening other partitions' files."""
        versioned_df = read_partitions(
            self.spark, self.path, self._stored_schema(), "hour_start", hours
        )
        return self._current(versioned_df.where(F.col("version") < before))

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return max(
            map(int, list_names(self.spark, f"{self.path}/_finished")), default=None
        )

    def revise(
        self, rows: DataFrame, version: int, retract: DataFrame | None = None
    ) -> None:
        """Replace all rows for each (id, hour) key in `rows`, and delete keys that appear only in `retract`."""
        if exists(self.spark, f"{self.path}/_finished/{version + 1}"):
            raise ValueError(
                f"{self.path} is past version {version}; was the stream's checkpoint lost?"
            )
        changes_df = rows.withColumn("retracted", F.lit(False))
        if retract is not None:
            tombstones_df = retract.select(
                *FLIGHT_HOUR_KEYS, F.lit(True).alias("retracted")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("version", F.lit(version)).to(
            self._stored_schema()
        )
        overwrite_partitions(changes_df, self.path, ["hour_start", "version"])
        touch(self.spark, f"{self.path}/_finished/{version}")

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, retracted boolean, hour_start long, version long"
        )

    @staticmethod
    def _current(df: DataFrame) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(*FLIGHT_HOUR_KEYS).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("age", rank)
            .where("age = 1")
            .where("NOT retracted")
            .drop("age", "retracted", "version")
        )
