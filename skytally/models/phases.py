"""Identify flight phases such as taxi, climb, cruise and descent with unsupervised k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.values import to_integer
from skytally.models.common import ModelResult
from skytally.plans.observations import nullify_markers
from skytally.session import run_concurrently
from skytally.sources.storage import materialize_and_measure

MOTION_COLUMNS = ("altitude", "ground_speed", "vertical_speed")
# k-means|| initialization favours outliers, while random initialization favours dense regions. The best fit is kept.
_KMEANS_INITS = (("k-means||", 1), ("k-means||", 2), ("random", 3))


def cluster_flight_phases(flights: DataFrame, clusters: int = 4) -> ModelResult:
    """Count the `observations` of each distinct (altitude, ground speed, vertical speed) and assign it a `cluster`.

    The model is fitted on distinct triples weighted by count, as there are far fewer of them than input rows.
    Features are scaled to unit variance. The report contains each cluster's size and means in the original units.
    """
    readings = nullify_markers(flights, *MOTION_COLUMNS).select(
        *(to_integer(name).alias(name) for name in MOTION_COLUMNS)
    )
    reading_counts, metrics = materialize_and_measure(
        readings.dropna()
        .groupBy(*MOTION_COLUMNS)
        .agg(F.count("*").alias("observations")),
        triples=F.count("*"),
        means=F.array(*(_weighted_mean(F.col(name)) for name in MOTION_COLUMNS)),
    )
    if metrics["triples"] < 2:
        assigned = reading_counts.withColumn("cluster", F.lit(0))
    else:
        points = reading_counts.withColumn(
            "features", _scale_features(reading_counts, metrics["means"])
        )
        assigned = _fit_best_model(points, clusters).transform(points).drop("features")

    report = assigned.groupBy("cluster").agg(
        F.sum("observations").alias("size"),
        *(_weighted_mean(F.col(name)).alias(f"mean_{name}") for name in MOTION_COLUMNS),
    )
    return ModelResult(assigned, report.orderBy("cluster"))


def _weighted_mean(value: Column) -> Column:
    return F.sum(value.cast("double") * F.col("observations")) / F.sum("observations")


def _scale_features(reading_counts: DataFrame, means: list[float]) -> Column:
    deviations = [F.col(name) - mean for name, mean in zip(MOTION_COLUMNS, means)]
    stddevs = reading_counts.agg(
        *(F.sqrt(_weighted_mean(deviation * deviation)) for deviation in deviations)
    ).first()
    return array_to_vector(
        F.array(
            *(
                deviation / (stddev or 1.0)
                for deviation, stddev in zip(deviations, stddevs)
            )
        )
    )


def _fit_best_model(points: DataFrame, clusters: int) -> KMeansModel:
    def fit(init_config: tuple[str, int]) -> KMeansModel:
        init_mode, seed = init_config
        params = {
            "weightCol": "observations",
            "predictionCol": "cluster",
            "maxIter": 300,
            "tol": 1e-3,
        }
        return KMeans(k=clusters, initMode=init_mode, seed=seed, **params).fit(points)

    def model_sort_key(model: KMeansModel) -> tuple[int, float]:
        empty_clusters = clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return empty_clusters, model.summary.trainingCost

    return min(
        run_concurrently(points.sparkSession, fit, _KMEANS_INITS), key=model_sort_key
    )
