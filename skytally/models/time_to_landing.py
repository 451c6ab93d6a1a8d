"""Predict the time to landing from a single airborne observation.

A heuristic, distance to the destination divided by speed, gives an initial estimate. A regression tree learns a
multiplicative correction from the features, including for rows with missing inputs.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR
from skytally.functions.geo import KM_PER_NAUTICAL_MILE, distance_km, is_valid_position
from skytally.functions.values import is_airborne, to_finite_double
from skytally.models.common import ModelResult, is_holdout
from skytally.operators.ranking import asc_nulls_last, first_per_group
from skytally.plans.dimensions import ROLES, current_airports, with_route_airports
from skytally.plans.observations import DESTINATION, ORIGIN, timed_observations
from skytally.sources.storage import materialize_and_measure

_MOTION_COLUMNS = (
    "latitude",
    "longitude",
    "altitude",
    "ground_speed",
    "vertical_speed",
)
_FEATURES = (
    "rule_of_thumb",
    "origin_km",
    "destination_km",
    "altitude",
    "ground_speed",
    "vertical_speed",
)
# Lower than any real value, so that a single tree split isolates missing values.
_MISSING_SENTINEL = -1e9
# Speed floor for the heuristic. Slower aircraft are departing or arriving and will not stay at that speed.
_MIN_KNOTS = 200
_APPROACH_SECONDS = 120


def predict_time_to_landing(
    flights: DataFrame, airports: DataFrame, max_depth: int = 6
) -> ModelResult:
    """Compute `actual_seconds` and `predicted_seconds` per airborne timestamp of flights with an observed landing."""
    examples, metrics = materialize_and_measure(
        _build_examples(flights, airports), training=F.count_if(~F.col("is_test"))
    )
    features = array_to_vector(
        F.array(*(F.coalesce(name, F.lit(_MISSING_SENTINEL)) for name in _FEATURES))
    )
    prepared = examples.withColumns(
        {
            "features": features,
            "label": F.log("actual_seconds") - F.log("rule_of_thumb"),
        }
    )

    if metrics["training"]:
        tree = DecisionTreeRegressor(maxDepth=max_depth, minInstancesPerNode=50, seed=0)
        scored = tree.fit(prepared.where(~F.col("is_test"))).transform(prepared)
    else:
        scored = prepared.withColumn("prediction", F.lit(0.0))
    predicted_seconds = F.col("rule_of_thumb") * F.exp("prediction")
    predictions = scored.select(
        "id",
        "time",
        "is_test",
        "actual_seconds",
        predicted_seconds.alias("predicted_seconds"),
    )
    return ModelResult(predictions, _error_report(predictions))


def _build_examples(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one labelled row per airborne timestamp of each landed flight, with features from that timestamp only."""
    observations = timed_observations(flights)
    airborne = observations.where(is_airborne())
    last_airborne = airborne.groupBy("id").agg(F.max("time").alias("last_airborne"))
    landings = (
        observations.where(~is_airborne())
        .select("id", "time")
        .distinct()
        .join(last_airborne, "id")
        .where(F.col("time") > F.col("last_airborne"))
        .groupBy("id")
        .agg(F.min("time").alias("landing"))
    )
    airborne_with_landing = (
        first_per_group(
            airborne,
            ["id", "time"],
            asc_nulls_last(DESTINATION, *_MOTION_COLUMNS, ORIGIN),
        )
        .join(landings, "id")
        .withColumns({name: to_finite_double(name) for name in _MOTION_COLUMNS})
    )

    distances = {
        f"{role}_km": F.when(
            is_valid_position(),
            distance_km(
                "latitude", "longitude", f"{role}_latitude", f"{role}_longitude"
            ),
        )
        for role in ROLES
    }
    speed_kmh = F.greatest("ground_speed", F.lit(_MIN_KNOTS)) * KM_PER_NAUTICAL_MILE
    return (
        with_route_airports(
            airborne_with_landing, current_airports(airports), "latitude", "longitude"
        )
        .withColumns(distances)
        .withColumn(
            "rule_of_thumb",
            F.coalesce(F.col("destination_km") / speed_kmh, F.lit(1.0))
            * SECONDS_PER_HOUR
            + _APPROACH_SECONDS,
        )
        .withColumns(
            {
                "is_test": is_holdout("id"),
                "actual_seconds": F.col("landing") - F.col("time"),
            }
        )
        .select("id", "time", "is_test", "actual_seconds", *_FEATURES)
    )


def _error_report(predictions: DataFrame) -> DataFrame:
    """Report the test-set mean absolute error of the model and of a baseline that predicts the training median."""
    actual = F.col("actual_seconds")
    median = predictions.where(~F.col("is_test")).agg(F.percentile_approx(actual, 0.5))
    return (
        predictions.where("is_test")
        .withColumn("baseline", median.scalar())
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(F.col("predicted_seconds") - actual)).alias(
                "test_error_seconds"
            ),
            F.avg(F.abs(F.col("baseline") - actual)).alias("baseline_error_seconds"),
        )
    )
