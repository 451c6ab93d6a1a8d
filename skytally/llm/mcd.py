"""Per-group minimum covariance determinant (MCD) estimation in Spark SQL.

A group's estimate is the mean and covariance of the fixed-size subset of its points with the smallest covariance
determinant. It is found with concentration steps (Rousseeuw and Van Driessen, 1999): select the points closest to
the current estimate, then refit. A step never increases the determinant.

A group's points are never sorted or collected. Each step sums their moments into narrow distance bins (`shell`),
which allows map-side partial aggregation, and then adds up the closest bins. A group of any size therefore shuffles
only a few hundred rows.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.sources.storage import materialize_and_measure

_SHELLS_PER_DOUBLING = 16


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit each `group` of `point` vectors and return its `size`, `centre`, flattened `precision` and `log_determinant`.

    Each coordinate's variance is regularized by adding its squared floor, so the estimate stays defined when most
    points are identical or a group is tiny. Each group is initialized from both its mean and its median, and each
    fit iterates until its log-determinant decreases by less than `tolerance`. The fit with the lower one is returned.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ValueError(
            "the support must be at least 0.5 and below 1, and every floor positive"
        )
    fits, metrics = materialize_and_measure(
        compute_initial_fits(points, floors), moving=F.count_if("moving")
    )
    while metrics["moving"]:
        updated = run_concentration_step(points, fits.where("moving"), floors, support)
        updated = updated.withColumn(
            "moving", F.col("log_determinant") < F.col("previous") - tolerance
        )
        fits = fits.where("NOT moving").unionByName(updated.select(fits.columns))
        fits, metrics = materialize_and_measure(
            fits.hint("rebalance", "group"), moving=F.count_if("moving")
        )
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_determinant", 9), "start")
    )
    best_fits = fits.withColumn("place", rank).where("place = 1")
    return best_fits.select("group", "size", "centre", "precision", "log_determinant")


def squared_distance(
    point: str, centre: str, precision: str, dimensions: int
) -> Column:
    """Return the squared Mahalanobis distance, given SQL expressions for the three arrays."""
    offsets = [f"({point}[{i}] - {centre}[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 + (i < j)} * {precision}[{i * dimensions + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _pairs(dimensions)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def compute_initial_fits(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Return two initial fits per group: the mean with the empirical covariance, and the medians with floors only."""
    dimensions = len(floors)
    means = [
        F.expr(f"avg({term}) AS {name}") for name, term in _moments(dimensions).items()
    ]
    groups = (
        points.groupBy("group")
        .agg(F.count("*").alias("size"), *means)
        .join(_medians(points, floors), "group")
    )
    mean, covariance = _mean_and_covariance(dimensions)
    mean_init = f"struct(0 AS start, {mean} AS centre, {covariance} AS scatter)"
    median_init = f"struct(1 AS start, medians AS centre, array_repeat(0D, {dimensions**2}) AS scatter)"
    initial_fits = groups.selectExpr(
        "group", "size", "true AS moving", f"inline(array({mean_init}, {median_init}))"
    )
    return _invert_scatter(initial_fits, floors)


def _medians(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Estimate coordinate medians from histograms of bin width floor / 4, which unlike sketches ignore row order."""
    bin_width = F.lit([floor / 4 for floor in floors])[F.col("pos")]
    window = Window.partitionBy("group", "pos")
    return (
        points.select("group", F.posexplode("point"))
        .groupBy(
            "group",
            "pos",
            (F.rint(F.col("col") / bin_width) * bin_width).alias("value"),
        )
        .count()
        .withColumn(
            "past_half",
            2 * F.sum("count").over(window.orderBy("value"))
            >= F.sum("count").over(window),
        )
        .where("past_half")
        .groupBy("group")
        .agg(
            F.array(
                *(
                    F.expr(f"min(value) FILTER (WHERE pos = {i})")
                    for i in range(len(floors))
                )
            ).alias("medians")
        )
    )


def run_concentration_step(
    points: DataFrame, fits: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Run one concentration step, weighting the last included bin by the fraction needed to reach `support`."""
    dimensions = len(floors)
    moments = _moments(len(floors))
    distance = squared_distance("point", "centre", "precision", dimensions)
    # Grouping directly by the join key would reuse the join's partitioning and stop Spark splitting skewed partitions.
    fit_key = F.struct("group", "start").alias("fit")
    bins = (
        points.join(fits, "group")
        .groupBy(
            fit_key,
            F.floor(_SHELLS_PER_DOUBLING * F.log2(distance + 0.25)).alias("shell"),
        )
        .agg(
            F.count("*").alias("members"),
            F.max("size").alias("size"),
            F.max("log_determinant").alias("previous"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
        .select("fit.*", "*")
    )
    n_closer = F.sum("members").over(
        Window.partitionBy("group", "start").orderBy("shell")
    ) - F.col("members")
    n_selected = F.least("members", F.ceil(support * F.col("size")) - n_closer)
    subsets = (
        bins.withColumn("taken", n_selected)
        .where("taken > 0")
        .groupBy("group", "start", "size", "previous")
        .agg(
            *(
                F.expr(f"sum({name} * taken / members) / sum(taken) AS {name}")
                for name in moments
            )
        )
    )
    mean, covariance = _mean_and_covariance(
        dimensions, consistency_factor(support, dimensions)
    )
    return _invert_scatter(
        subsets.selectExpr("*", f"{mean} AS centre", f"{covariance} AS scatter"), floors
    )


def _pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(dimensions), 2))


def _moments(dimensions: int) -> dict[str, str]:
    first_moments = {f"m{i}": f"point[{i}]" for i in range(dimensions)}
    return first_moments | {
        f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in _pairs(dimensions)
    }


def _mean_and_covariance(dimensions: int, factor: float = 1.0) -> tuple[str, str]:
    axes = range(dimensions)
    cells = (
        f"{factor!r}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        for i in axes
        for j in axes
    )
    return f"array({', '.join(f'm{i}' for i in axes)})", f"array({', '.join(cells)})"


def _invert_scatter(estimates: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Regularize `scatter` with the floors and invert it. Sweeping on every pivot yields the negated inverse."""
    size = len(floors)
    ridge = ", ".join(
        f"{floors[i] ** 2 * (i == j)!r}D" for i in range(size) for j in range(size)
    )
    pivot = f"s.cells[k * {size + 1}]"
    in_row = f"at div {size} = k"
    in_column = f"at % {size} = k"
    sweep_expr = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', zip_with(scatter, array({ridge}), (cell, added) -> cell + added), 'log', 0D),
        (s, k) -> named_struct(
            'cells', transform(s.cells, (cell, at) -> CASE
                WHEN {in_row} AND {in_column} THEN -1 / {pivot}
                WHEN {in_row} OR {in_column} THEN cell / {pivot}
                ELSE cell - s.cells[at - at % {size} + k] * s.cells[k * {size} + at % {size}] / {pivot} END),
            'log', s.log + ln({pivot})),
        s -> named_struct('precision', transform(s.cells, cell -> -cell), 'log_determinant', s.log))"""
    return estimates.selectExpr("* EXCEPT (scatter)", f"inline(array({sweep_expr}))")


def consistency_factor(support: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central `support` fraction."""
    low, high = 0.0, 50.0 + 10 * dimensions
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dimensions) < support
            else (low, middle)
        )
    return support / _chi_squared_cdf(high, dimensions + 2)


def _chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    powers = (degrees_of_freedom / 2 + step for step in range(200 + int(value)))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )
