"""Anomaly scores for each flight's path, speed and altitude, relative to its peer group.

Each aspect is measured at several stages of the flight and compared with its peers at the same stage:

- path: the cross-track offset in each tenth of the route, against the same route;
- speed: the ground speed in each phase and altitude band, against the same aircraft type;
- altitude: the altitude at each distance from the nearer end of the route, against the same aircraft type.

Flights with too few peers or an unknown type fall back to all flights at that stage. The baseline is a median and an
interquantile spread over one value per flight, so neither outliers nor frequently reporting flights skew it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM, is_valid_position
from skytally.functions.values import is_airborne, to_finite_double
from skytally.models.common import trimmed_mean, vertical_phase
from skytally.models.route_frame import build_route_frames, with_route_position
from skytally.plans.observations import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    last_non_null,
    timed_observations,
)
from skytally.sources.storage import materialize

# Noise floors for the spread, applied even when peers agree exactly. Units: route lengths, knots, feet.
_MIN_SPREAD = {"path": 0.01, "speed": 10.0, "altitude": 1_000.0}
# Deviations beyond about this many spreads grow logarithmically, so one corrupt reading cannot dominate a track.
_DAMPING = 10.0
_ALTITUDE_BAND_FEET = 4_000
_FULL_SPEED_FEET = 20_000
_DISTANCE_BAND_KM, _EN_ROUTE_KM = 50, 500


def score_track_anomalies(
    flights: DataFrame, airports: DataFrame, min_peers: int = 10
) -> DataFrame:
    """Return each flight's `path_score`, `speed_score` and `altitude_score`, their maximum `score` and its `reason`.

    A score is the root mean square of robust z-scores against the baseline, so about 1 is typical. It is null if the
    aspect could not be measured, e.g. for a flight never observed airborne. Real tracks have much heavier tails than
    a normal distribution, so set thresholds on `top_share`: the fraction of scored flights that score at least as high.
    """
    observations = timed_observations(flights)
    flight_attributes = materialize(
        observations.groupBy("id").agg(
            *(
                last_non_null(name).alias(name)
                for name in (*ROUTE_COLUMNS, "aircraft_code")
            )
        )
    )
    readings = materialize(
        _aggregate_readings(observations, flight_attributes, airports)
    )

    stage_keys = ["aspect", "stage"]
    peer_stats = _compute_baseline_stats(
        readings, [*stage_keys, "peers"], "among_peers"
    ).where(F.col("among_peers.flights") >= min_peers)
    baseline = F.coalesce("among_peers", "among_all")
    min_spread = F.coalesce(
        *(
            F.when(F.col("aspect") == name, minimum)
            for name, minimum in _MIN_SPREAD.items()
        )
    )
    deviation = F.abs(F.col("value") - baseline["median"]) / F.greatest(
        baseline["spread"], min_spread
    )
    scores = (
        readings.join(peer_stats, [*stage_keys, "peers"], "left")
        .join(_compute_baseline_stats(readings, stage_keys, "among_all"), stage_keys)
        .withColumn("squared", F.pow(_DAMPING * F.asinh(deviation / _DAMPING), 2))
        .groupBy("id")
        .agg(
            *(
                _root_mean_square(aspect).alias(f"{aspect}_score")
                for aspect in _MIN_SPREAD
            )
        )
    )
    reason = F.coalesce(
        *(
            F.when(F.col(f"{aspect}_score") == F.col("score"), aspect)
            for aspect in _MIN_SPREAD
        )
    )
    return _with_top_share(
        flight_attributes.join(scores, "id", "left")
        .withColumn("score", F.greatest(*(f"{aspect}_score" for aspect in _MIN_SPREAD)))
        .withColumn("reason", reason)
    )


def _with_top_share(scored: DataFrame) -> DataFrame:
    """Add `top_share`. Only distinct two-decimal scores are sorted, and damping limits those to a few thousand."""
    scored = materialize(scored.withColumn("level", F.round("score", 2)))
    running_count, total = (
        F.sum("count").over(window)
        for window in (Window.orderBy(F.desc("level")), Window.partitionBy())
    )
    shares = (
        scored.groupBy("level")
        .count()
        .dropna()
        .select("level", (running_count / total).alias("top_share"))
    )
    return scored.join(shares, "level", "left").drop("level")


def _root_mean_square(aspect: str) -> Column:
    return F.sqrt(F.avg(F.when(F.col("aspect") == aspect, F.col("squared"))))


def _aggregate_readings(
    observations: DataFrame, flight_attributes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each flight's trimmed mean `value` per `aspect` and `stage`, with its peer group key (`peers`)."""
    motion_columns = (
        "latitude",
        "longitude",
        "altitude",
        "ground_speed",
        "vertical_speed",
    )
    points = with_route_position(
        observations.where(is_airborne())
        .select("id", *(to_finite_double(name).alias(name) for name in motion_columns))
        .withColumn("latitude", F.when(is_valid_position(), F.col("latitude")))
        .join(flight_attributes, "id")
        .join(
            materialize(build_route_frames(flight_attributes, airports)),
            ROUTE_COLUMNS,
            "left",
        )
    )

    altitude = F.col("altitude")
    progress = F.col("progress")
    speed_stage = F.when(altitude >= _FULL_SPEED_FEET, "high").otherwise(
        F.concat(
            vertical_phase("vertical_speed"), F.floor(altitude / _ALTITUDE_BAND_FEET)
        )
    )
    km_from_end = (0.5 - F.abs(progress - 0.5)) * F.col("arc") * EARTH_RADIUS_KM
    route_half = F.when(progress < 0.5, "leaving").otherwise("arriving")
    altitude_stage = F.when(km_from_end >= _EN_ROUTE_KM, "en route").when(
        km_from_end >= 0, F.concat(route_half, F.floor(km_from_end / _DISTANCE_BAND_KM))
    )

    def build_reading(
        aspect: str, stage: Column, peer_key: Column, value_column: str
    ) -> Column:
        fields = {
            "aspect": F.lit(aspect),
            "stage": stage,
            "peers": peer_key,
            "value": F.col(value_column),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    aspect_readings = F.array(
        build_reading(
            "path",
            F.col("station").cast("string"),
            F.concat(ORIGIN, F.lit(">"), DESTINATION),
            "offset",
        ),
        build_reading("speed", speed_stage, F.col("aircraft_code"), "ground_speed"),
        build_reading("altitude", altitude_stage, F.col("aircraft_code"), "altitude"),
    )
    return (
        points.select("id", F.inline(aspect_readings))
        .dropna(subset=["stage", "value"])
        .groupBy("id", "aspect", "stage", "peers")
        .agg(trimmed_mean("value").alias("value"))
    )


def _compute_baseline_stats(
    readings: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Return a struct per group of the `flights` count, `median` and `spread` (a robust standard deviation estimate)."""
    p16, median, p84 = (
        F.percentile_approx("value", [0.16, 0.5, 0.84])[index] for index in range(3)
    )
    stats = F.struct(
        F.count("*").alias("flights"),
        median.alias("median"),
        ((p84 - p16) / 2).alias("spread"),
    )
    return readings.groupBy(*keys).agg(stats.alias(output_column))
