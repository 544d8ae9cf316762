"""Per-group minimum covariance determinant (MCD) estimation using Spark aggregations.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant. A concentration step (Rousseeuw and Van Driessen, 1999) refits a model to the nearest
half of the rows, which lowers the determinant. To avoid sorting the group, moments are summed in
narrow distance bins (the ``ring`` column). Bins are included in order of distance, with a fractional
weight for the last one. Each step thus shuffles a few hundred rows per group, regardless of its size.

A model is a row with ``mean_i`` and the Cholesky factor ``factor_i_j`` of its covariance.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    least,
    lit,
    log,
    log2,
    median,
    min_by,
    sqrt,
    stddev_pop,
    struct,
)

from basketlake.llm.documents import (
    alias_columns,
    materialize,
    materialize_with_cleanup,
)
from basketlake.operators.joins import lookup_join

_RINGS_PER_DOUBLING = 8
_INNERMOST_RING = 1e-3


def _lower_triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _factor_column(i: int, j: int) -> Column:
    return col(f"factor_{i}_{j}")


def squared_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance between a row and its joined model."""
    whitened = []
    for i, feature in enumerate(features):
        partial_sum = sum(_factor_column(i, j) * whitened[j] for j in range(i))
        whitened.append(
            (col(feature) - col(f"mean_{i}") - partial_sum) / _factor_column(i, i)
        )
    return sum(F.pow(component, 2) for component in whitened)


def consistency_factor(dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central half."""
    half_median = dimensions * (1 - 2 / (9 * dimensions)) ** 3 / 2
    cdf_delta = (
        half_median ** (dimensions / 2)
        * math.exp(-half_median)
        / math.gamma(dimensions / 2 + 1)
    )
    return 0.5 / (0.5 - cdf_delta)


def _initialize_models(
    points: DataFrame, keys: Sequence[str], min_stddevs: Mapping[str, float]
) -> DataFrame:
    """Build two diagonal models per group: a narrow one at the median and a wide one at the mean."""

    def build_model(
        init_method: str, centres: list[Column], scales: list[Column]
    ) -> Column:
        fields = {f"mean_{i}": centre for i, centre in enumerate(centres)}
        for i, j in _lower_triangle(len(min_stddevs)):
            fields[f"factor_{i}_{j}"] = scales[i] if i == j else lit(0.0)
        return struct(
            *alias_columns(
                {"start": lit(init_method), "log_det": lit(math.inf), **fields}
            )
        )

    # Round to limit the number of distinct values the exact median keeps in memory.
    medians = [
        median(F.round(col(name) / floor, 1)) * floor
        for name, floor in min_stddevs.items()
    ]
    stddevs = [stddev_pop(name) + floor for name, floor in min_stddevs.items()]
    median_model = build_model(
        "median", medians, [lit(floor) for floor in min_stddevs.values()]
    )
    mean_model = build_model("mean", [avg(name) for name in min_stddevs], stddevs)
    initial_models = points.groupBy(*keys).agg(
        array(median_model, mean_model).alias("models")
    )
    return initial_models.select(*keys, inline("models"))


def _nearest_half_moments(
    joined: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute the moments ``mean_i`` and ``product_i_j`` over the half of the rows nearest each model."""
    moments = {f"mean_{i}": col(name) for i, name in enumerate(features)}
    for i, j in _lower_triangle(len(features)):
        moments[f"product_{i}_{j}"] = col(features[i]) * col(features[j])
    distance_bin = F.floor(
        log2(squared_distance(features) + _INNERMOST_RING) * _RINGS_PER_DOUBLING
    )
    sums = [F.sum(moment).alias(name) for name, moment in moments.items()]
    bins = joined.groupBy(*keys, distance_bin.alias("ring")).agg(
        count("*").alias("n"), *sums
    )
    group_window = Window.partitionBy(*keys)
    # Just over half is enough even for small groups: the minimum stddevs keep models non-singular.
    support_size = F.floor(F.sum("n").over(group_window) / 2) + 1
    n_closer = F.sum("n").over(group_window.orderBy("ring")) - col("n")
    weighted_bins = bins.withColumn(
        "share", least(lit(1.0), (support_size - n_closer) / col("n"))
    )
    weight = col("share")
    means = {
        name: F.sum(weight * col(name)) / F.sum(weight * col("n")) for name in moments
    }
    return weighted_bins.filter(weight > 0).groupBy(*keys).agg(*alias_columns(means))


def _run_concentration_step(
    points: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    min_stddevs: Mapping[str, float],
) -> DataFrame:
    """Refit the models once and report the decrease in ``log_det`` as ``gain``."""
    n_features = len(min_stddevs)
    floors = list(min_stddevs.values())
    fitted = _nearest_half_moments(
        lookup_join(points, models, keys),
        [*keys, "start", "log_det"],
        list(min_stddevs),
    )
    for i, j in _lower_triangle(n_features):
        covariance = col(f"product_{i}_{j}") - col(f"mean_{i}") * col(f"mean_{j}")
        partial_sum = sum(_factor_column(i, k) * _factor_column(j, k) for k in range(j))
        residual = covariance * consistency_factor(n_features) - partial_sum
        entry = (
            sqrt(residual + floors[i] ** 2)
            if i == j
            else residual / _factor_column(j, j)
        )
        fitted = fitted.withColumn(f"factor_{i}_{j}", entry)
    log_det = 2 * sum(log(_factor_column(i, i)) for i in range(n_features))
    refitted = fitted.withColumns(
        {"gain": col("log_det") - log_det, "log_det": log_det}
    )
    return refitted.select(*models.columns, "gain")


def fit_robust_models(
    points: DataFrame,
    keys: Sequence[str],
    min_stddevs: Mapping[str, float],
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit one MCD model per group of ``keys``, without sampling.

    ``min_stddevs`` maps each feature column to a positive standard deviation whose square is added
    to the covariance diagonal. Concentration steps run until the log determinant decreases by at
    most ``tolerance``. The regularization bounds the determinant from below, which guarantees
    termination. Each group is fitted from two initializations, and the model with the smaller
    determinant is returned.
    """

    def fit() -> DataFrame:
        unconverged, iterations = (
            materialize(_initialize_models(points, keys, min_stddevs), "starts"),
            [],
        )
        while not iterations or not unconverged.isEmpty():
            iterations.append(
                materialize(
                    _run_concentration_step(points, unconverged, keys, min_stddevs),
                    "models",
                )
            )
            unconverged = iterations[-1].filter(col("gain") > tolerance).drop("gain")
        model_columns = [
            name
            for name in unconverged.columns
            if name.startswith(("mean_", "factor_"))
        ]
        best_model = min_by(struct(*model_columns), struct("log_det", "start")).alias(
            "best"
        )
        return (
            reduce(DataFrame.union, iterations)
            .groupBy(*keys)
            .agg(best_model)
            .select(*keys, "best.*")
        )

    return materialize_with_cleanup(points.sparkSession, "robust", fit)
