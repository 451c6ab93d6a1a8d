"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from skytally.jobs.report import answer_questions, digest
from skytally.plans.classic import avg_distance_by_continent
from skytally.plans.dimensions import Continents
from skytally.queries.catalog import catalog
from skytally.sources.tables import read_tables
from tests.support import get_physical_plan

ANALYSIS_QUERY_NAMES = [
    name
    for name, query in catalog().items()
    if query.__module__.endswith((".questions", ".health"))
]
ANALYSIS_QUERY_NAMES += [
    "sql_geo_functions",
    "sector_hourly_load",
    "enriched_observations",
    "zone_visits",
    "airspace_snapshots",
]


@pytest.fixture
def plan(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return lambda query: get_physical_plan(catalog()[query](session, sample_dir))


@pytest.mark.parametrize("query", ANALYSIS_QUERY_NAMES)
def test_plan_has_no_nested_loop_joins_or_python_udfs(plan, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan(query)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("busiest_airline")
    assert "Not(In(airline_icao" in plan_text
    assert set(re.findall(r"ReadSchema: (\S+)", plan_text)) == {
        "struct<id:string,on_ground:string,airline_icao:string>"
    }


def test_latest_flight_state_applies_window_group_limit_before_shuffle(plan):
    before_shuffle = plan("latest_flight_state").split("Exchange hashpartitioning")[1]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_message_json_is_parsed_once_per_scan(plan):
    plan_text = plan("poll_health")
    assert plan_text.count("from_json") == plan_text.count("FileScan")


def test_track_points_are_scanned_once_and_partitioned_by_flight_and_day(
    spark, sample_dir
):
    result = catalog()["position_jumps"](spark, sample_dir)
    result.collect()
    final_plan = get_physical_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert re.search(r"hashpartitioning\(id#\d+, _slice0", final_plan)


def test_hour_range_scan_uses_partition_pruning(spark, sample_dir):
    result = catalog()["scan_landed_hours"](spark, sample_dir)
    assert re.search(r"PartitionFilters: \[[^\]]*year", get_physical_plan(result))


def test_joins_respect_session_broadcast_threshold(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    for query in (
        "enriched_observations",
        "sector_hourly_load",
        "avg_distance_by_continent",
    ):
        assert "Broadcast" not in get_physical_plan(
            catalog()[query](session, sample_dir)
        )


def test_continent_lookup_scans_flights_once_and_joins_on_grid_cells(plan):
    for query in ("avg_time_by_continent", "sql_geo_functions"):
        plan_text = plan(query)
        assert plan_text.count("flights.parquet") == 1
        assert all(
            "_cell" in join or "iata" in join
            for join in re.findall(r"HashJoin .*|MergeJoin .*", plan_text)
        )


@pytest.mark.parametrize(
    "query", ["enriched_observations", "sql_geo_functions", "avg_time_by_continent"]
)
def test_small_dimensions_avoid_sort_merge_join(plan, query):
    assert "SortMergeJoin" not in plan(query)


def test_avg_distance_scans_flights_once_and_full_report_four_times(spark, sample_dir):
    flights, airports, zones = read_tables(
        spark, sample_dir, "flights", "airports", "zones"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_flights = flights.mapInArrow(count_rows, flights.schema)
    avg_distance_by_continent(
        instrumented_flights, airports, Continents.legacy(zones)
    ).collect()
    assert rows_read.value == flights.count()
    digest(answer_questions(instrumented_flights, airports, zones)).collect()
    assert rows_read.value == (1 + 4) * flights.count()
