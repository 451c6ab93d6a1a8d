"""Shared model utilities: the result type, the train/test split, and flight phases."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.values import ColumnOrName, as_column

# Vertical speeds within this many feet per minute are treated as noise in level flight.
_LEVEL_FEET_PER_MINUTE = 300


class ModelResult(NamedTuple):
    """A model's per-row output and a small table of evaluation metrics."""

    result: DataFrame
    report: DataFrame


def is_holdout(key: ColumnOrName) -> Column:
    """Return true for the 3 in 16 hexadecimal keys held out for testing. The split is stable as the data grows."""
    return F.coalesce(F.right(key, F.lit(1)).isin("0", "1", "2"), F.lit(False))


def vertical_phase(vertical_speed: ColumnOrName) -> Column:
    """Classify a numeric vertical speed as "climb", "level" or "descent". Returns null for null input."""
    rate = as_column(vertical_speed)
    return (
        F.when(rate > _LEVEL_FEET_PER_MINUTE, "climb")
        .when(rate < -_LEVEL_FEET_PER_MINUTE, "descent")
        .when(rate.isNotNull(), "level")
    )


def trimmed_mean(value: ColumnOrName) -> Column:
    """Aggregate to the mean, excluding the minimum and maximum of three or more values to reject a single outlier."""
    count = F.count(value)
    return F.when(
        count > 2, (F.sum(value) - F.min(value) - F.max(value)) / (count - 2)
    ).otherwise(F.avg(value))


def accuracy_report(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Report accuracy on labelled test flights, against a baseline that always predicts the majority training class."""
    labelled = predictions.where(F.col(label_column).isNotNull())
    label_counts = labelled.groupBy(label_column).agg(
        F.count_if(~F.col("is_test")).alias("training"),
        F.count_if("is_test").alias("test"),
        F.count_if(
            F.col("is_test") & (F.col(label_column) == F.col(prediction_column))
        ).alias("right"),
    )
    frequency_order = F.when(
        F.col("training") > 0, F.struct(-F.col("training"), label_column)
    )
    return label_counts.agg(
        F.sum("training").alias("training_flights"),
        F.sum("test").alias("test_flights"),
        F.try_divide(F.sum("right"), F.sum("test")).alias("test_accuracy"),
        F.try_divide(F.min_by("test", frequency_order), F.sum("test")).alias(
            "baseline_accuracy"
        ),
    )
