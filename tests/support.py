"""Helpers for building test tables and comparing results. All flights, airports and messages are synthetic."""

import json
import math
import re
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.queries.sql import render_shared_view
from skytally.schemas import TABLE_SCHEMAS

BASE_EPOCH_SECONDS = 1_735_689_600
BASE_DATETIME = datetime(2025, 1, 1)


def make_flight(
    id: str | None = "f1", time: int | None = BASE_EPOCH_SECONDS, **fields
) -> dict:
    """Build a raw flight row, airborne by default. Numeric data fields are cast to strings, as in ingestion."""
    partition_values = {
        name: fields.pop(name, value)
        for name, value in {"year": 2025, "month": 1, "day": 1, "hour": 0}.items()
    }
    if "route" in fields:
        fields["origin_airport_iata"], fields["destination_airport_iata"] = fields.pop(
            "route"
        ).split("-")
    string_fields = {
        name: None if value is None else str(value)
        for name, value in ({"on_ground": 0} | fields).items()
    }
    return {"id": id, "time": time, **string_fields, **partition_values}


def make_airports(*airports: tuple) -> list[dict]:
    """Build airport rows from (iata, latitude, longitude) tuples, given in publication order."""
    return [
        {
            "ord": ord_,
            "iata": iata,
            "name": f"{iata} Field",
            "latitude": str(latitude),
            "longitude": str(longitude),
        }
        for ord_, (iata, latitude, longitude) in enumerate(airports)
    ]


def make_zones(*zones: tuple) -> list[dict]:
    """Build zone rows from (zone, subzone, top, left, bottom, right) tuples, given in publication order."""
    return [
        dict(zip(TABLE_SCHEMAS["zones"].names, (ord_, *zone)))
        for ord_, zone in enumerate(zones)
    ]


def encode_envelope(timestamp: str | None = "2025-01-01T00:00:00", **data) -> bytes:
    return json.dumps({"timestamp": timestamp, "data": data}).encode()


def make_messages(
    *values: bytes | None, first_offset: int = 0, received_at: datetime = BASE_DATETIME
) -> list[dict]:
    return [
        {"msg_offset": offset, "received_at": received_at, "value": value}
        for offset, value in enumerate(values, first_offset)
    ]


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given table's schema. Missing columns are null and timestamps are UTC."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    )


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(TABLE_SCHEMAS[table_name], timestamp_utc=False)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to a data directory and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps converted to naive UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(map(_to_naive_utc, row)) for row in rows), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), sorted(result.fetchall(), key=_sort_key)


def query_view(data_dir: str, view_name: str) -> list[tuple]:
    """Query a shared SQL view against a data directory and return the sorted rows."""
    return run_sql(data_dir, render_shared_view(view_name))[1]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), (got, wanted)


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    half_chord = math.sqrt(
        hav_lat + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * hav_lon
    )
    return 2 * 6371 * math.asin(min(half_chord, 1.0))


def get_parquet_mtimes(data_dir: Path) -> dict[Path, int]:
    """Return Parquet file modification times by relative path, skipping paths hidden from readers by a leading `_`."""
    mtimes = {
        path.relative_to(data_dir): path.stat().st_mtime_ns
        for path in data_dir.rglob("*.parquet")
    }
    return {
        path: mtime
        for path, mtime in mtimes.items()
        if not path.parts[0].startswith("_")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_shuffles(monkeypatch) -> dict[str, int]:
    """Patch Parquet writes to record their planned shuffle counts in the returned dict, keyed by output path."""
    shuffle_counts = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        shuffle_counts[path] = len(
            re.findall(r"\bExchange ", get_physical_plan(writer._df))
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_counts


def measure_shuffle_bytes(df: DataFrame) -> list[int]:
    """Run a query and return the size in bytes of each partition of its last shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    last_shuffle = execution.executedPlan().executedPlan().plan().collectLeaves().head()
    return list(last_shuffle.mapStats().get().bytesByPartitionId())


def measure_shuffle_rows(df: DataFrame) -> tuple[int, int]:
    """Run a query and return the total numbers of shuffle records written and read."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    shuffle_metrics = {}
    nodes = [execution.executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            shuffle_metrics[node.shuffle().id()] = node.shuffle().metrics()
        if node.nodeName().endswith("QueryStage"):
            leaves = node.plan().collectLeaves()
            nodes += [leaves.apply(i) for i in range(leaves.size())]
    metric_names = ("shuffleRecordsWritten", "recordsRead")
    written, read = (
        sum(metrics.apply(name).value() for metrics in shuffle_metrics.values())
        for name in metric_names
    )
    return written, read


def _to_naive_utc(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
