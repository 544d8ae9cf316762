"""Time series analysis of each index member's weight and quantity, computed from positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    lag,
    max_by,
    min_by,
    regr_slope,
    stddev_samp,
    trunc,
    unix_date,
    when,
)

from basketlake.functions.aggregates import ratio
from basketlake.functions.bands import size_band
from basketlake.operators.positions import (
    repartition_by_series,
    series_window,
    positions,
    weighted_positions,
)
from basketlake.operators.ranking import get_top_n_per_group
from basketlake.schemas import DATE, SERIES_KEYS, TICKER


def compute_weight_changes(history: DataFrame) -> DataFrame:
    """Compute ``weight_change`` for each weighted position, dropping the first of each series."""
    changes = weighted_positions(repartition_by_series(history)).select(
        "*",
        lag(DATE).over(series_window()).alias("previous_date"),
        (col("weight") - lag("weight").over(series_window())).alias("weight_change"),
    )
    return changes.filter(col("weight_change").isNotNull())


def top_weight_movers(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest weight increases and decreases per date across all indexes."""
    change = col("weight_change")
    direction = when(change > 0, "up").otherwise("down")
    movers = (
        compute_weight_changes(history)
        .filter(change != 0)
        .withColumn("direction", direction)
    )
    top_movers = get_top_n_per_group(
        movers, [DATE, "direction"], [F.abs(change).desc(), *SERIES_KEYS], count
    )
    return top_movers.select(
        DATE, "direction", "ranking", *SERIES_KEYS, "previous_date", "weight", change
    )


def calendar_moving_average(
    history: DataFrame, spans: Sequence[int] = (3, 30)
) -> DataFrame:
    """Compute the moving average of quantity for each window length in ``spans``.

    Windows are measured in calendar days, so missing dates reduce the number of observations.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    rolling_cols = []
    for days in spans:
        frame = window.rangeBetween(1 - days, 0)
        total = F.sum("quantity").over(frame)
        count = F.count("quantity").over(frame)
        rolling_cols.append(ratio(total, count).alias(f"mean_{days}_days"))
        rolling_cols.append(count.alias(f"values_{days}_days"))
    daily_positions = positions(repartition_by_series(history)).withColumn(
        "day", unix_date(DATE)
    )
    return daily_positions.select(*SERIES_KEYS, DATE, "quantity", *rolling_cols)


def weight_anomalies(
    history: DataFrame,
    baseline: int = 20,
    min_baseline: int = 10,
    deviations: float = 4.0,
) -> DataFrame:
    """Find weights whose absolute rolling z-score exceeds ``deviations``.

    The z-score uses up to ``baseline`` preceding observations and requires at least ``min_baseline``.
    """
    baseline_window = series_window().rowsBetween(-baseline, -1)
    value = col("value")
    baseline_stats = (
        weighted_positions(repartition_by_series(history))
        .withColumn("value", col("weight").cast("double"))
        .select(
            *SERIES_KEYS,
            DATE,
            "weight",
            F.count("*").over(baseline_window).alias("baseline_count"),
            avg(value).over(baseline_window).alias("baseline_mean"),
            stddev_samp(value).over(baseline_window).alias("baseline_deviation"),
        )
    )
    z_score = ratio(col("weight") - col("baseline_mean"), col("baseline_deviation"))
    return baseline_stats.withColumn("z_score", z_score).filter(
        (col("baseline_count") >= min_baseline) & (F.abs("z_score") > deviations)
    )


def weight_trend(history: DataFrame) -> DataFrame:
    """Compute the net change, least-squares slope and maximum drawdown of weight per series."""
    running_max = F.max("weight").over(
        series_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    epoch_day = unix_date(DATE)
    return (
        weighted_positions(repartition_by_series(history))
        .withColumn("fall", running_max - col("weight"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("observation_count"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            (max_by("weight", epoch_day) - min_by("weight", epoch_day)).alias(
                "net_change"
            ),
            regr_slope("weight", epoch_day).alias("slope_per_day"),
            F.max("fall").alias("deepest_fall"),
        )
    )


def band_transitions(history: DataFrame) -> DataFrame:
    """Count members' transitions between size bands per month, including self-transitions."""
    transitions = (
        positions(repartition_by_series(history))
        .withColumn("to_band", size_band(col("quantity")))
        .withColumn("from_band", lag("to_band").over(series_window()))
        .dropna(subset="from_band")
        .groupBy(trunc(DATE, "month").alias("month_start"), "from_band", "to_band")
        .agg(
            F.count("*").alias("step_count"),
            count_distinct(TICKER).alias("ticker_count"),
        )
    )
    from_band_total = F.sum("step_count").over(
        Window.partitionBy("month_start", "from_band")
    )
    return transitions.withColumn("step_share", col("step_count") / from_band_total)
