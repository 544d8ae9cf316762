"""Time series plans for each ticker's weight and quantity within an index."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import correlation, series, trends
from basketlake.plans.shared_sql import (
    CHANGE_COLUMNS,
    GAP_COLUMN,
    SERIES_WINDOW_SPEC,
    MOVING_MEAN_COLUMN,
    POSITIONS,
    PREVIOUS_COLUMNS,
    ROW_WINDOW,
    quantity_band_sql,
)
from basketlake.plans.workspace import Workspace
from basketlake.sources.inputs import load, load_stream
from basketlake.streaming.changes import track_daily_changes

_WEIGHT_CHANGES = f"""(
    SELECT *, lag(data_pregao) OVER ({SERIES_WINDOW_SPEC}) AS previous_date,
           (weight::DECIMAL(19, 3) - lag(weight) OVER ({SERIES_WINDOW_SPEC}))::DECIMAL(19, 3)
               AS weight_change
    FROM {POSITIONS} WHERE weight IS NOT NULL QUALIFY weight_change IS NOT NULL)"""


def previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published row with the previous quantity and weight in its series."""
    return series.with_window_features(
        load(spark, data_dir, "refined_history"), series.previous_values()
    )


PREVIOUS_VALUES_SQL = f"SELECT *, {PREVIOUS_COLUMNS} FROM refined_history {ROW_WINDOW}"


def observation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published row with the days since the previous observation in its series."""
    return series.with_window_features(
        load(spark, data_dir, "refined_history"), series.observation_gap()
    )


OBSERVATION_GAP_SQL = f"SELECT *, {GAP_COLUMN} FROM refined_history {ROW_WINDOW}"


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published row with its lagged values, deltas and observation gap in days."""
    return series.with_window_features(
        load(spark, data_dir, "refined_history"), *series.DAILY_CHANGES
    )


DAILY_CHANGES_SQL = f"SELECT *, {CHANGE_COLUMNS} FROM refined_history {ROW_WINDOW}"


def moving_average(spark: SparkSession, data_dir: str, period: int = 3) -> DataFrame:
    """Add the moving average of quantity over the last ``period`` published rows of each series."""
    return series.with_window_features(
        load(spark, data_dir, "refined_history"), series.moving_mean(period)
    )


MOVING_AVERAGE_SQL = f"SELECT *, {MOVING_MEAN_COLUMN} FROM refined_history {ROW_WINDOW}"


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the published rows and return the resulting table of changes per position."""
    lake = Workspace(spark)
    stream_df = load_stream(spark, data_dir, "refined_history")
    track_daily_changes(stream_df, lake.output, lake.work_dir).awaitTermination()
    return lake.read_output(
        "index_code string, codigo_acao string, data_pregao date, weight decimal(18,3), "
        "quantity decimal(18,0), weight_change decimal(19,3), quantity_change decimal(19,0), "
        "gap_days int"
    )


STREAM_DAILY_CHANGES_SQL = f"""
SELECT index_code, codigo_acao, data_pregao, weight, quantity,
       (weight::DECIMAL(19, 3) - lag(weight) OVER series)::DECIMAL(19, 3) AS weight_change,
       (quantity::DECIMAL(19, 0) - lag(quantity) OVER series)::DECIMAL(19, 0) AS quantity_change,
       (data_pregao - lag(data_pregao) OVER series)::INT AS gap_days
FROM {POSITIONS} WINDOW series AS ({SERIES_WINDOW_SPEC})"""


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's mean quantity over the trailing 3 and 30 calendar days."""
    return trends.calendar_moving_average(load(spark, data_dir, "refined_history"))


CALENDAR_MOVING_AVERAGE_SQL = f"""
SELECT index_code, codigo_acao, data_pregao, quantity,
       avg(quantity) OVER days_3 AS mean_3_days, count(quantity) OVER days_3 AS values_3_days,
       avg(quantity) OVER days_30 AS mean_30_days, count(quantity) OVER days_30 AS values_30_days
FROM {POSITIONS}
WINDOW days_3 AS ({SERIES_WINDOW_SPEC} RANGE INTERVAL 2 DAY PRECEDING),
       days_30 AS ({SERIES_WINDOW_SPEC} RANGE INTERVAL 29 DAY PRECEDING)"""


def top_weight_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest weight increases and ten largest decreases per date."""
    return trends.top_weight_movers(load(spark, data_dir, "refined_history"))


TOP_WEIGHT_MOVERS_SQL = f"""
SELECT data_pregao, if(weight_change > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY data_pregao, weight_change > 0
                           ORDER BY abs(weight_change) DESC, index_code, codigo_acao))::INT
           AS ranking,
       index_code, codigo_acao, previous_date, weight, weight_change
FROM {_WEIGHT_CHANGES} WHERE weight_change <> 0 QUALIFY ranking <= 10"""


def weight_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights with an absolute z-score above 4 against their series' rolling baseline."""
    return trends.weight_anomalies(load(spark, data_dir, "refined_history"))


WEIGHT_ANOMALIES_SQL = f"""
SELECT index_code, codigo_acao, data_pregao, weight, count(*) OVER earlier AS baseline_count,
       avg(weight) OVER earlier AS baseline_mean,
       stddev_samp(weight) OVER earlier AS baseline_deviation,
       (weight - baseline_mean) / baseline_deviation AS z_score
FROM {POSITIONS} WHERE weight IS NOT NULL
WINDOW earlier AS ({SERIES_WINDOW_SPEC} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 10 AND min(weight) OVER earlier < max(weight) OVER earlier
    AND abs(z_score) > 4"""


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net change, regression slope and maximum drawdown of each member's weight."""
    return trends.weight_trend(load(spark, data_dir, "refined_history"))


WEIGHT_TREND_SQL = f"""
SELECT index_code, codigo_acao, count(*) AS observation_count,
       min(data_pregao) AS first_date, max(data_pregao) AS last_date,
       (arg_max(weight, data_pregao)::DECIMAL(19, 3)
           - arg_min(weight, data_pregao))::DECIMAL(19, 3) AS net_change,
       if(count(*) > 1, regr_slope(weight, data_pregao - DATE '2025-01-01'), NULL) AS slope_per_day,
       max(peak::DECIMAL(19, 3) - weight)::DECIMAL(19, 3) AS deepest_fall
FROM (SELECT *, max(weight) OVER ({SERIES_WINDOW_SPEC}) AS peak FROM {POSITIONS} WHERE weight IS NOT NULL)
GROUP BY ALL"""


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transitions for each pair of size bands, per month."""
    return trends.band_transitions(load(spark, data_dir, "refined_history"))


BAND_TRANSITIONS_SQL = f"""
SELECT month_start, from_band, to_band, count(*) AS step_count,
       count(DISTINCT codigo_acao) AS ticker_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_band) AS step_share
FROM (SELECT codigo_acao, date_trunc('month', data_pregao)::DATE AS month_start,
             {quantity_band_sql("quantity")} AS to_band, lag(to_band) OVER ({SERIES_WINDOW_SPEC}) AS from_band
      FROM {POSITIONS})
WHERE from_band IS NOT NULL GROUP BY month_start, from_band, to_band"""


def member_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of weight changes between members of each index."""
    return correlation.member_correlation(load(spark, data_dir, "refined_history"))


MEMBER_CORRELATION_SQL = f"""
WITH changes AS {_WEIGHT_CHANGES}
SELECT index_code, a.codigo_acao AS ticker_a, b.codigo_acao AS ticker_b, count(*) AS common_days,
       if(min(a.weight_change) < max(a.weight_change)
              AND min(b.weight_change) < max(b.weight_change),
          corr(a.weight_change, b.weight_change), NULL) AS correlation
FROM changes AS a JOIN changes AS b USING (index_code, data_pregao)
WHERE a.codigo_acao < b.codigo_acao GROUP BY ALL HAVING count(*) >= 20"""
