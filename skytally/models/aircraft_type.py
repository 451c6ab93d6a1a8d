"""Aircraft type classification from a flight's airline, speed and altitude.

The model is naive Bayes over a few categorical features per flight. It is held as a table of counts, so neither the
number of types nor the number of airlines is limited by one machine's memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.values import is_airborne, to_finite_double
from skytally.models.common import (
    ModelResult,
    accuracy_report,
    is_holdout,
    vertical_phase,
)
from skytally.operators.ranking import first_per_group, top_row
from skytally.plans.observations import last_non_null, timed_observations
from skytally.sources.storage import materialize

# Speeds are binned in 4% steps on two grids offset by half a step, so that similar speeds share a feature.
_SPEED_STEP = 0.04
# Below this altitude, speed depends more on the stage of the flight than on the aircraft type.
_FULL_SPEED_FEET = 20_000
_ALTITUDE_BAND_FEET = 2_500
# Interpolation weight of a feature's probability across all types. It avoids zero probabilities for unseen pairs.
_SMOOTHING = 0.1
_BIAS_FEATURE = "any flight"


def predict_aircraft_types(flights: DataFrame) -> ModelResult:
    """Predict each flight's type as `predicted_code`. The train/test split is by airframe to prevent leakage."""
    features = materialize(_build_flight_features(flights))
    weights = materialize(
        _fit_feature_weights(
            features.where(~F.col("is_test") & F.col("aircraft_code").isNotNull())
        )
    )

    # Flights with the same features get the same prediction, so score each distinct feature set once.
    scores = (
        features.select("clues")
        .distinct()
        .withColumn("clue", F.explode("clues"))
        .join(weights, "clue")
        .groupBy("clues", "predicted_code")
        .agg((F.max("prior") + F.sum("weight")).alias("score"))
    )
    top_scores = first_per_group(
        scores, ["clues"], [F.desc("score"), F.asc("predicted_code")]
    )
    predictions = materialize(
        features.join(top_scores, "clues", "left").select(
            "id", "is_test", "aircraft_code", "predicted_code"
        )
    )
    return ModelResult(
        predictions, accuracy_report(predictions, "aircraft_code", "predicted_code")
    )


def _build_flight_features(flights: DataFrame) -> DataFrame:
    """Return one row per flight with its label, `is_test` flag and feature array (`clues`)."""
    motion_columns = ("altitude", "ground_speed", "vertical_speed")
    is_valid_report = (
        is_airborne() & F.col("altitude").isNotNull() & (F.col("ground_speed") > 0)
    )
    return (
        timed_observations(flights)
        .withColumns({name: to_finite_double(name) for name in motion_columns})
        .groupBy("id")
        .agg(
            is_holdout(F.min("icao_24bit")).alias("is_test"),
            last_non_null("aircraft_code").alias("aircraft_code"),
            last_non_null("airline_icao").alias("airline"),
            F.max(F.when(is_valid_report, F.struct(*motion_columns))).alias("highest"),
        )
        .select(
            "id",
            "is_test",
            "aircraft_code",
            _extract_features(F.col("airline"), F.col("highest")).alias("clues"),
        )
    )


def _extract_features(airline: Column, highest_report: Column) -> Column:
    """Build string features from the airline and the highest-altitude report, omitting those with a null input."""
    altitude = highest_report["altitude"]
    phase = vertical_phase(highest_report["vertical_speed"])
    stage = F.when(altitude >= _FULL_SPEED_FEET, "high").otherwise(
        F.concat(phase, F.floor(altitude / _ALTITUDE_BAND_FEET))
    )
    speed_steps = F.log(highest_report["ground_speed"]) / _SPEED_STEP
    speed_bins = [
        F.concat(
            F.lit(f"speed {shift} "), stage, F.lit(" "), F.floor(speed_steps + shift)
        )
        for shift in (0, 0.5)
    ]
    level_bin = F.when(
        phase == "level", F.concat(F.lit("level "), F.floor(altitude / 1_000))
    )
    return F.array_compact(
        F.array(
            F.lit(_BIAS_FEATURE),
            F.concat(F.lit("airline "), airline),
            level_bin,
            *speed_bins,
        )
    )


def _fit_feature_weights(training: DataFrame) -> DataFrame:
    """Compute the log `prior` of each aircraft type and the `weight` that each feature adds to it.

    Unseen (type, feature) pairs have zero weight, so only observed pairs need a row. Among types with no matching
    feature, only the majority class can score highest, so the bias feature shared by all flights maps to that class.
    """
    type_counts = training.groupBy("aircraft_code").agg(F.count("*").alias("of_type"))
    total_flights = training.groupBy().count().scalar()
    pair_counts = (
        training.select(
            "aircraft_code",
            F.explode(F.array_remove("clues", _BIAS_FEATURE)).alias("clue"),
        )
        .groupBy("aircraft_code", "clue")
        .agg(F.count("*").alias("together"))
    )
    feature_counts = pair_counts.groupBy("clue").agg(
        F.sum("together").alias("with_clue")
    )
    lift = (F.col("together") / F.col("of_type")) / (F.col("with_clue") / total_flights)
    # The two speed features encode the same measurement, so each gets half weight.
    weight = F.log1p(lift * (1 - _SMOOTHING) / _SMOOTHING) * F.when(
        F.col("clue").startswith("speed"), 0.5
    ).otherwise(1)
    pair_weights = (
        pair_counts.join(type_counts, "aircraft_code")
        .join(feature_counts, "clue")
        .select("aircraft_code", "of_type", "clue", weight)
    )
    fallback = top_row(type_counts, "of_type", "aircraft_code").select(
        "*", F.lit(_BIAS_FEATURE), F.lit(0.0)
    )
    weights = pair_weights.union(fallback).toDF(
        "predicted_code", "of_type", "clue", "weight"
    )
    # Decimal sums are order-independent, so predictions do not depend on the partitioning.
    score_type = "decimal(8, 5)"
    return weights.withColumns(
        {
            "prior": F.log("of_type").cast(score_type),
            "weight": F.col("weight").cast(score_type),
        }
    )
