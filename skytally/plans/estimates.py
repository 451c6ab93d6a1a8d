"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.values import is_airborne, to_finite_double
from skytally.plans.observations import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    nullify_markers,
)
from skytally.schemas import HOUR_COLUMNS

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Pre-merge the per-partition sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def hourly_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Return the observation count and a HyperLogLog `sketch` of aircraft addresses per airline and ingestion hour."""
    return (
        nullify_markers(flights, "airline_icao", "icao_24bit")
        .groupBy("airline_icao", *HOUR_COLUMNS)
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg("icao_24bit", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate each airline's distinct aircraft per day and overall (period "all")."""
    day = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    return (
        sketches.withColumn("period", F.explode(F.array(day, F.lit("all"))))
        .groupBy("airline_icao", "period")
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
        )
    )


def speed_quantiles(flights: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of in-flight ground speed and altitude per aircraft type."""
    measures = ["ground_speed", "altitude"]
    values = (
        nullify_markers(flights, "aircraft_code", "on_ground")
        .where(is_airborne())
        .select(
            "aircraft_code", *(to_finite_double(name).alias(name) for name in measures)
        )
        .unpivot("aircraft_code", measures, "measure", "value")
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        values.groupBy("aircraft_code", "measure")
        .agg(F.count("value").alias("observations"), quantiles.alias("quantiles"))
        .where(F.col("observations") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def heavy_routes(
    flights: DataFrame, min_share: float = 0.0025, share_error: float = 0.0004
) -> DataFrame:
    """Return routes estimated to account for at least `min_share` of the observations that have a route.

    Counts come from a frequent-items sketch and are off by at most `share_error` times the exact `total`.
    """
    max_items_tracked = math.ceil(3.5 / share_error)
    top_k = math.ceil(1 / (min_share - share_error))
    # Encode the route as a string for the sketch. The length prefix makes it unambiguous whatever the codes contain.
    route_key = F.concat(F.length(ORIGIN), F.lit(":"), ORIGIN, DESTINATION)
    partial_sketches = (
        nullify_markers(flights, *ROUTE_COLUMNS)
        .select(
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
            route_key.alias("route"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Merging sketches fails on an empty partition. A constant grouping key makes those tasks skip the merge.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    prefix = F.substring_index("item", ":", 1)
    codes = F.substr("item", F.length(prefix) + 2)
    origin_length = prefix.cast("int")
    return (
        merged_sketch.select(
            "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .where(F.col("count") >= F.col("total") * min_share)
        .select(
            F.left(codes, origin_length).alias(ORIGIN),
            F.substr(codes, origin_length + 1).alias(DESTINATION),
            F.col("count").alias("observations"),
            "total",
        )
    )
