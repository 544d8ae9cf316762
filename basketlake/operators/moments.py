"""Daily partial aggregates per stock that can be merged into statistics for any set of days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, struct, var_pop, when

from basketlake.functions.aggregates import ratio
from basketlake.schemas import DATE, NAME, QUANTITY, WEIGHT

_MEASURES = (WEIGHT, QUANTITY)


def daily_moments(history: DataFrame) -> DataFrame:
    """Compute each measure's count, sum, min, max and sum of squared deviations per date and name.

    Null names are kept so that every date produces a row to overwrite its existing rows.
    """

    def build_moments(column: str) -> Column:
        return struct(
            F.count(column).alias("count"),
            F.sum(column).alias("sum"),
            F.min(column).alias("min"),
            F.max(column).alias("max"),
            (var_pop(column) * F.count(column)).alias("squares"),
        ).alias(column)

    row_count = F.count("*").alias("row_count")
    return history.groupBy(DATE, NAME).agg(row_count, *map(build_moments, _MEASURES))


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge daily moments into the same result as ``stock_stats`` on the source rows.

    Variance is computed from within-day plus between-day squared deviations, which, unlike a sum
    of raw squares, is numerically stable for large quantities.
    """
    stock_window = Window.partitionBy(NAME)
    daily_stats = moments.filter(col(NAME).isNotNull())
    agg_exprs = []
    for measure in _MEASURES:
        stats = col(measure)
        count = F.sum(stats["count"])
        total = F.sum(stats["sum"])
        mean_delta = ratio(stats["sum"], stats["count"]) - ratio(
            total.over(stock_window), count.over(stock_window)
        )
        daily_stats = daily_stats.withColumn(
            f"squares_{measure}", stats["squares"] + stats["count"] * mean_delta**2
        )
        stddev = (
            when(count < 2, None)
            .when(F.min(stats["min"]) == F.max(stats["max"]), 0.0)
            .otherwise(sqrt(ratio(F.sum(f"squares_{measure}"), count - 1)))
        )
        agg_exprs.append(ratio(total, count).alias(f"media_{measure}"))
        agg_exprs.append(stddev.alias(f"desvio_{measure}"))
    return daily_stats.groupBy(NAME).agg(
        F.sum("row_count").alias("row_count"), *agg_exprs
    )
