"""Merge-on-read upserts on plain Parquet, stored as a snapshot plus subsequent changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.operators.ranking import first_per_group
from skytally.sources.storage import exists, list_names
from skytally.sources.tables import empty_dataframe, overwrite_table

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per non-null key.

    Each write creates a numbered version directory, committed by Spark's `_SUCCESS` marker. Readers never see
    partial writes, and write cost scales with the changes rather than the table size. Streams use the batch id
    as the version and pass it as `before` when reading, which makes batch replay idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 100

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to version `before`."""
        return self._read(self._live_folders(before))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        version_dirs = self._live_folders()
        return _parse_version(version_dirs[-1]) + 1 if version_dirs else 0

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table's contents by writing `rows` as a snapshot."""
        self._write(rows.select(*self.schema.names), version, _SNAPSHOT)

    def upsert(
        self, rows: DataFrame, version: int, retract: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, and delete keys that appear only in `retract`."""
        version_dirs = self._live_folders(before=version)
        if not version_dirs:
            self.replace(rows, version)
            return
        changes_df = rows.select(*self.schema.names, F.lit(False).alias("_retracted"))
        if retract is not None:
            tombstones_df = retract.select(*self.keys, F.lit(True).alias("_retracted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", F.lit(version).cast("long"))
        if len(version_dirs) >= self.snapshot_every:
            self.replace(self._apply(changes_df, self._read(version_dirs)), version)
        else:
            self._write(changes_df.hint("rebalance"), version, _CHANGES)

    def superseded_folders(self) -> list[str]:
        """List directories no longer needed to read the table or replay its latest version, for retention jobs."""
        needed = self._live_folders(before=self.next_version() - 1)
        return [
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if needed and name < needed[0]
        ]

    def _read(self, version_dirs: Sequence[str]) -> DataFrame:
        if not version_dirs:
            return empty_dataframe(self.spark, self.schema)
        snapshot_path, *change_paths = (f"{self.path}/{name}" for name in version_dirs)
        snapshot_df = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not change_paths:
            return snapshot_df
        change_schema = (
            StructType(list(self.schema))
            .add("_retracted", "boolean")
            .add("_version", "long")
        )
        return self._apply(
            self.spark.read.schema(change_schema).parquet(*change_paths), snapshot_df
        )

    def _apply(self, changes_df: DataFrame, base_df: DataFrame) -> DataFrame:
        latest_df = first_per_group(
            changes_df, self.keys, [F.desc("_version"), F.asc("_retracted")]
        )
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti")
        return (
            latest_df.where(~F.col("_retracted"))
            .select(*self.schema.names)
            .unionByName(unchanged_df)
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        if version < self.next_version() - 1:
            raise ValueError(
                f"{self.path} is past version {version}; was the stream's checkpoint lost?"
            )
        overwrite_table(rows, f"{self.path}/{version:012d}.{kind}")

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the directories of the latest committed snapshot and subsequent committed changes, oldest first."""
        version_dirs = []
        for name in reversed(list_names(self.spark, self.path)):
            if (before is None or _parse_version(name) < before) and exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                version_dirs.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return version_dirs


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition(".")[0])
