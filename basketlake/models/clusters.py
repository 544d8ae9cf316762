"""K-means clustering of stocks by mean weight, weight volatility and quantity.

Centres are initialized from equal-sized buckets by mean weight, and iterating can only improve on
them. MLlib's k-means does not accept initial centres, and its random ones depend on partitioning.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    ln,
    struct,
    transform,
    when,
)

from basketlake.functions.aggregates import exact_mean, sample_deviation
from basketlake.operators.ordered_groups import OrderedGroups, row_count
from basketlake.schemas import NAME, QUANTITY, WEIGHT
from basketlake.session import materialize, create_small_dataframe
from basketlake.sources.folders import write_report

FEATURES = ("mean_weight", "weight_deviation", "log_quantity")

Centres = list[list[float]]

_SCALED = tuple(f"scaled_{feature}" for feature in FEATURES)
# Partial sums are merged in arbitrary order. Rounding keeps the clusters reproducible across runs.
_DIGITS = 9
_SETTLED_SHARE = 0.99


def cluster_stocks(
    refined_history: DataFrame, model_dir: str, clusters: int = 4
) -> DataFrame:
    """Compute the features for each stock name and assign it a ``cluster_id``.

    Writes the feature ``scaling`` and the ``centres`` (in scaled units) to ``model_dir``.
    """
    spark = refined_history.sparkSession
    features_df = materialize(_build_stock_features(refined_history), "profiles")
    moments = features_df.agg(
        *(array(avg(f), sample_deviation(f)) for f in FEATURES)
    ).first()
    scaled_df = features_df.withColumns(
        {
            name: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for name, feature, (mean, stddev) in zip(_SCALED, FEATURES, moments)
        }
    )
    initial_centres = _initialize_centres(scaled_df, clusters)
    centres = (
        _run_kmeans(scaled_df, initial_centres, clusters) if initial_centres else []
    )

    scaling = [(feature, *stats) for feature, stats in zip(FEATURES, moments)]
    for name, rows, schema in (
        ("scaling", scaling, "feature string, mean double, deviation double"),
        ("centres", enumerate(centres), "cluster_id int, centre array<double>"),
    ):
        write_report(
            create_small_dataframe(spark, rows, schema).coalesce(1), model_dir, name
        )
    cluster_id = _nearest_centre(centres)["cluster"] if centres else lit(0)
    return scaled_df.select(NAME, *FEATURES, cluster_id.alias("cluster_id"))


def _build_stock_features(history: DataFrame) -> DataFrame:
    positive_quantity = when(col(QUANTITY) > 0, col(QUANTITY))
    aggregates = (
        exact_mean(WEIGHT),
        sample_deviation(WEIGHT),
        ln(exact_mean(positive_quantity)),
    )
    features = [expr.alias(name) for expr, name in zip(aggregates, FEATURES)]
    return history.groupBy(NAME).agg(*features).dropna()


def _centroid() -> Column:
    return array(*(F.round(avg(name), _DIGITS) for name in _SCALED)).alias("centre")


def _initialize_centres(scaled_df: DataFrame, clusters: int) -> Centres:
    ranked = (
        OrderedGroups.of(
            scaled_df.withColumn("all", lit(True)), ["all"], ["mean_weight", NAME]
        )
        .running(place=row_count())
        .totals(stocks=row_count())
        .rows()
    )
    bucket = floor((col("place") - 1) * clusters / col("stocks"))
    return [
        centre
        for _, centre in sorted(ranked.groupBy(bucket).agg(_centroid()).collect())
    ]


def _nearest_centre(centres: Centres) -> Column:
    """Return the nearest centre's squared ``distance`` and ``cluster``; the lowest id wins ties."""

    def build_candidate(centre: Column, cluster_id: Column) -> Column:
        distance = sum(
            (col(name) - centre[axis]) ** 2 for axis, name in enumerate(_SCALED)
        )
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    return array_min(transform(lit(centres), build_candidate))


def _groups(
    scaled_df: DataFrame, centres: Centres, prev_centres: Centres | None
) -> list[Row]:
    """Assign stocks to their nearest centre and summarize each non-empty cluster."""
    prev_cluster_id = (
        _nearest_centre(prev_centres)["cluster"] if prev_centres else lit(None)
    )
    point = array(*_SCALED)
    summary = (
        scaled_df.withColumns(
            {"nearest": _nearest_centre(centres), "former": prev_cluster_id}
        )
        .groupBy("nearest.cluster")
        .agg(
            _centroid(),
            count("*").alias("stocks"),
            count_if(col("nearest.cluster") == col("former")).alias("stayed"),
            F.max(struct("nearest.distance", point.alias("point"))).alias("farthest"),
            (F.min(point) != F.max(point)).alias("divisible"),
        )
    )
    return sorted(summary.collect())


def _run_kmeans(scaled_df: DataFrame, centres: Centres, clusters: int) -> Centres:
    """Run Lloyd's algorithm until nearly all cluster assignments are stable.

    Each iteration lowers the inertia, so the loop converges unless rounding causes a cycle.
    """
    prev_centres, visited = None, []
    while (prev_centres, centres) not in visited:
        visited.append((prev_centres, centres))
        summaries = _groups(scaled_df, centres, prev_centres)
        stable_share = sum(row.stayed for row in summaries) / sum(
            row.stocks for row in summaries
        )
        if stable_share >= _SETTLED_SHARE:
            return prev_centres
        prev_centres = centres
        centres = [row.centre for row in summaries]
        outliers = [row.farthest for row in summaries if row.divisible]
        if len(centres) < clusters and outliers:
            # Reseed an empty cluster with the stock farthest from its assigned centre.
            centres.append(max(outliers).point)
            prev_centres = None
    raise ArithmeticError("The cluster centres go round in circles instead of settling")
