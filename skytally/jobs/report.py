"""Run the classic report's eight queries on the landed tables, then write and display the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans import classic
from skytally.plans.dimensions import Continents
from skytally.plans.observations import nullify_markers
from skytally.session import run_concurrently
from skytally.sources.storage import materialize
from skytally.sources.tables import overwrite_table, read_tables

PREVIEW_ROWS = 20
_MAX_TABLE_COLUMNS = 8

# The result columns of each query that map to subject, detail and value in the digest.
_DIGEST_COLUMNS = {
    "busiest_airline": ("airline_icao", None, "count"),
    "top_regional_airline": ("origin_continent", "airline_iata", "flight_count"),
    "longest_route": ("id", None, "distance"),
    "latest_grounded_flight": ("id", None, "time"),
    "avg_distance_by_continent": ("origin_continent", None, "avg_distance_km"),
    "avg_time_by_continent": ("continent", None, "average_time"),
    "busiest_aircraft": ("aircraft_code", None, "count"),
    "top_three_aircraft_by_airline": ("airline_iata", "aircraft_code", "count"),
}


def answer_questions(
    flights: DataFrame, airports: DataFrame, zones: DataFrame
) -> dict[str, DataFrame]:
    """Return the eight query results by name. They need four scans of `flights`; three run here concurrently."""
    continents = Continents.legacy(zones)
    scans = (
        lambda: materialize(classic.preaggregate_observations(flights)),
        lambda: materialize(classic.select_grounded_candidates(flights)),
        lambda: classic.avg_distance_by_continent(flights, airports, continents),
    )
    counts_df, grounded_df, distances_df = run_concurrently(
        flights.sparkSession, lambda scan: scan(), scans
    )
    return {
        "busiest_airline": classic.busiest_airline(counts_df),
        "top_regional_airline": classic.top_regional_airline(
            counts_df, airports, continents
        ),
        "longest_route": classic.longest_route(grounded_df, airports),
        "latest_grounded_flight": classic.latest_grounded_flight(grounded_df, airports),
        "avg_distance_by_continent": distances_df,
        "avg_time_by_continent": classic.avg_time_by_continent(flights, continents),
        "busiest_aircraft": classic.busiest_aircraft(counts_df),
        "top_three_aircraft_by_airline": classic.top_aircraft_by_airline(counts_df),
    }


def run_report(spark: SparkSession, root: str, output_dir: str) -> dict[str, DataFrame]:
    """Write each result to `<output_dir>/<query_name>`, print a sample flight and previews, and return the results."""
    flights, airports, zones = read_tables(spark, root, "flights", "airports", "zones")
    results = answer_questions(flights, airports, zones)

    def write_result(query_name: str) -> DataFrame:
        overwrite_table(results[query_name], f"{output_dir}/{query_name}")
        return spark.read.schema(results[query_name].schema).parquet(
            f"{output_dir}/{query_name}"
        )

    saved_results = dict(zip(results, run_concurrently(spark, write_result, results)))
    nullify_markers(flights).show(1, vertical=True)
    for query_name, df in saved_results.items():
        subject_col, _, value_col = _DIGEST_COLUMNS[query_name]
        print(query_name)
        df.orderBy(subject_col, F.desc(value_col)).show(
            PREVIEW_ROWS, vertical=len(df.columns) > _MAX_TABLE_COLUMNS
        )
    return saved_results


def digest(results: dict[str, DataFrame]) -> DataFrame:
    """Union all query results into one DataFrame with columns `question`, `subject`, `detail` and `value`."""
    summaries = [
        results[query_name].select(
            F.lit(query_name).alias("question"),
            F.col(subject_col).alias("subject"),
            (F.col(detail_col) if detail_col else F.lit(None).cast("string")).alias(
                "detail"
            ),
            F.col(value_col).cast("double").alias("value"),
        )
        for query_name, (subject_col, detail_col, value_col) in _DIGEST_COLUMNS.items()
    ]
    return reduce(DataFrame.union, summaries)
