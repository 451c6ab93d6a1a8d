"""Predict a flight's destination from its origin, airline and last position.

Candidate airports come from several sources: the actual or projected touchdown point, the airline's routes from the
origin, the airline's home base, and the most frequent destination overall. Each candidate is binned into a context,
such as "a route with a quarter of the flights and a 5 degree heading error". The model is the hit rate of each context
on the training flights, and the candidate with the highest rate is selected. Candidates are aggregated as they are
generated, once for the hit rates and once for the predictions, and are never materialized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import (
    KM_PER_NAUTICAL_MILE,
    bearing,
    is_valid_position,
    destination_point,
)
from skytally.functions.values import (
    finite_or_null,
    is_airborne,
    to_double,
    to_finite_double,
)
from skytally.models.common import (
    ModelResult,
    accuracy_report,
    is_holdout,
    vertical_phase,
)
from skytally.operators.nearest import with_nearest_site
from skytally.operators.ranking import asc_nulls_last, first_per_group, top_row
from skytally.plans.dimensions import current_airports
from skytally.plans.observations import (
    DESTINATION,
    ORIGIN,
    last_non_null,
    timed_observations,
)
from skytally.sources.storage import materialize

# Pseudo-count of misses added to each context, so that small samples do not produce overconfident hit rates.
_PRIOR_MISSES = 2
_CANDIDATES_PER_PARTITION = 100_000
# The `rarity` bin for routes with less than 1/16 of the flights.
_RARE_THRESHOLD = 4
_FLIGHT_COLUMNS = ["id", "is_test", "destination"]
_CONTEXT_KEY = ["source", "first_bin", "second_bin"]


def predict_destinations(flights: DataFrame, airports: DataFrame) -> ModelResult:
    """Compute a `predicted_destination` for every flight. The filed destination is a label, never a feature."""
    flight_features = materialize(_build_flight_features(flights))
    airport_locations = current_airports(airports).select(
        "iata", "latitude", "longitude"
    )
    candidate_dfs = [
        _touchdown_candidates(flight_features, airport_locations),
        _route_history_candidates(flight_features, airport_locations),
        _popularity_candidates(flight_features),
    ]
    candidates = reduce(DataFrame.unionByName, candidate_dfs)

    hit_rate = F.count_if(F.col("iata") == F.col("destination")) / (
        F.count("*") + _PRIOR_MISSES
    )
    hit_rates = materialize(
        candidates.where(_is_training_row())
        .groupBy(*_CONTEXT_KEY)
        .agg(hit_rate.alias("hit_rate"))
    )
    scored = candidates.join(hit_rates, _CONTEXT_KEY, "left")
    sort_order = [
        F.isnull("iata"),
        F.desc_nulls_last("hit_rate"),
        *asc_nulls_last("miss", "iata"),
    ]
    top_candidates = first_per_group(scored, ["id"], sort_order)
    predictions = materialize(
        top_candidates.select(
            *_FLIGHT_COLUMNS, F.col("iata").alias("predicted_destination")
        )
    )
    return ModelResult(
        predictions,
        accuracy_report(predictions, "destination", "predicted_destination"),
    )


def _is_training_row() -> Column:
    return ~F.col("is_test") & F.col("destination").isNotNull()


def _build_flight_features(flights: DataFrame) -> DataFrame:
    """Return one row per flight with its label, origin, airline and latest observation with a valid position."""
    motion_columns = (
        "latitude",
        "longitude",
        "heading",
        "altitude",
        "ground_speed",
        "vertical_speed",
    )
    has_position = is_valid_position(to_double("latitude"), to_double("longitude"))
    return (
        timed_observations(flights)
        .groupBy("id")
        .agg(
            last_non_null(DESTINATION).alias("destination"),
            last_non_null(ORIGIN).alias("origin"),
            last_non_null("airline_icao").alias("airline"),
            F.max(
                F.when(has_position, F.struct("time", "on_ground", *motion_columns))
            ).alias("last"),
        )
        .withColumns(
            {name: to_finite_double(f"last.{name}") for name in motion_columns}
        )
        .withColumns(
            {"is_test": is_holdout("id"), "airborne": is_airborne("last.on_ground")}
        )
        .drop("last")
    )


def _build_candidates(
    df: DataFrame, error: Column, source: Column, first_bin: Column, second_bin: Column
) -> DataFrame:
    """Build candidate rows for the airport in `iata`. Ties on hit rate go to the smallest `error` (column `miss`)."""
    bins = (
        F.coalesce(value.cast("int"), F.lit(-1)) for value in (first_bin, second_bin)
    )
    return df.select(*_FLIGHT_COLUMNS, "iata", error.cast("float"), source, *bins).toDF(
        *_FLIGHT_COLUMNS, "iata", "miss", *_CONTEXT_KEY
    )


def _log2_bin(value: Column) -> Column:
    """Return a logarithmic bin index: 0 for [0, 1), 1 for [1, 3), 2 for [3, 7), and so on."""
    return F.floor(F.log2(1 + value))


def _touchdown_candidates(
    flight_features: DataFrame, airport_locations: DataFrame
) -> DataFrame:
    """Return the airport nearest to each flight's ground position or, if descending, its projected touchdown point."""
    is_descending = F.col("airborne") & (vertical_phase("vertical_speed") == "descent")
    hours_to_touchdown = F.try_divide("altitude", -60 * F.col("vertical_speed"))
    glide_km = F.when(
        is_descending, hours_to_touchdown * F.col("ground_speed") * KM_PER_NAUTICAL_MILE
    ).when(~F.col("airborne"), 0.0)
    touchdown_points = materialize(
        flight_features.withColumn("glide_km", finite_or_null(glide_km))
        .where(is_valid_position() & F.col("glide_km").isNotNull())
        .withColumns(
            destination_point(
                "latitude",
                "longitude",
                F.coalesce("heading", F.lit(0.0)),
                F.col("glide_km"),
            )
        )
    )
    nearest = with_nearest_site(
        touchdown_points, airport_locations.where(is_valid_position()), "iata"
    )
    source = F.when(F.col("iata") == F.col("origin"), "still at origin").otherwise(
        "touchdown"
    )
    return _build_candidates(
        nearest,
        F.col("km"),
        source,
        _log2_bin(F.col("glide_km") / 25),
        _log2_bin(F.col("km") / 10),
    )


def _route_history_candidates(
    flight_features: DataFrame, airport_locations: DataFrame
) -> DataFrame:
    """Return the airports a flight's airline connects to its origin, in either direction, plus the airline's base."""
    training = flight_features.where(
        _is_training_row() & (F.col("origin") != F.col("destination"))
    )
    outbound = training.select("airline", "origin", F.col("destination").alias("iata"))
    route_counts = (
        outbound.union(outbound.select("airline", "iata", "origin"))
        .groupBy(*outbound.columns)
        .count()
    )
    hub_key = ["airline", "origin"]
    destinations = airport_locations.toDF(
        "iata", "airport_latitude", "airport_longitude"
    )
    # Salt each hub's flights by id and replicate its routes for every salt, to limit the candidates per join key.
    hub_stats = materialize(
        route_counts.groupBy(*hub_key)
        .agg(F.sum("count").alias("total"), F.count("*").alias("routes"))
        .join(flight_features.groupBy(*hub_key).count(), hub_key)
        .selectExpr(
            *hub_key,
            "total",
            f"ceil(count * routes / {_CANDIDATES_PER_PARTITION}) AS parts",
        )
    )
    salted_flights = flight_features.join(hub_stats, hub_key).withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts")
    )
    salted_routes = route_counts.join(hub_stats, hub_key).selectExpr(
        *route_counts.columns, "explode(sequence(0, parts - 1)) AS part"
    )

    # Use leave-one-out counts to prevent target leakage, which would inflate hit rates relative to unseen flights.
    self_count = F.coalesce(
        (_is_training_row() & (F.col("origin") != F.col("destination"))).cast("int"),
        F.lit(0),
    )
    leave_one_out_count = F.col("count") - F.when(
        F.col("iata") == F.col("destination"), self_count
    ).otherwise(0)
    odds_against = F.try_divide(
        F.col("total") - self_count - leave_one_out_count, leave_one_out_count
    )
    route_candidates = (
        salted_flights.join(
            materialize(salted_routes.join(destinations, "iata")), [*hub_key, "part"]
        )
        .where(leave_one_out_count > 0)
        .withColumns(
            {
                "source": F.lit("route"),
                "rarity": F.least(_log2_bin(odds_against), F.lit(_RARE_THRESHOLD)),
            }
        )
    )
    departure_counts = training.groupBy(
        "airline", F.col("origin").alias("iata")
    ).count()
    bases = first_per_group(
        departure_counts, ["airline"], [F.desc("count"), F.asc("iata")]
    ).join(destinations, "iata")
    base_candidates = flight_features.join(bases, "airline").where(
        ~F.col("iata").eqNullSafe(F.col("origin"))
    )
    candidates = route_candidates.unionByName(
        base_candidates.withColumn("source", F.lit("base")), allowMissingColumns=True
    )

    airport_bearing = bearing(
        "latitude", "longitude", "airport_latitude", "airport_longitude"
    )
    heading_error = F.when(
        F.col("airborne"),
        F.abs(F.pmod(airport_bearing - F.col("heading") + 180, F.lit(360)) - 180),
    )
    return _build_candidates(
        candidates,
        heading_error,
        F.col("source"),
        F.col("rarity"),
        _log2_bin(heading_error / 10),
    )


def _popularity_candidates(flight_features: DataFrame) -> DataFrame:
    """Return the most frequent training destination as a fallback, so that every flight has a candidate."""
    counts = flight_features.where(_is_training_row()).groupBy("destination").count()
    top_destination = top_row(counts, "count", "destination").select("destination")
    null_value = F.lit(None)
    return _build_candidates(
        flight_features.withColumn("iata", top_destination.scalar()),
        null_value,
        F.lit("popularity"),
        null_value,
        null_value,
    )
