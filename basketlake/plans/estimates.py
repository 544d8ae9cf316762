"""Plans for sketch estimates and ML models. Their tests check bounds rather than exact rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from basketlake.jobs.analysis import update_member_estimates
from basketlake.models.clusters import cluster_stocks
from basketlake.models.exit_risk import predict_exits
from basketlake.models.factors import comovement_factors
from basketlake.models.forecast import forecast_weights
from basketlake.operators import sketches
from basketlake.operators.substitutes import find_nearest_indexes
from basketlake.plans.workspace import Workspace
from basketlake.sources.inputs import load

FIRST_FORECAST_DAY = datetime.date(2025, 1, 15)
EXIT_RISK_DAY = datetime.date(2025, 1, 3)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight and quantity quantiles per share class."""
    return sketches.estimate_weight_and_quantity_quantiles(
        load(spark, data_dir, "refined_history")
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and membership counts per sector from stored daily sketches."""
    history = load(spark, data_dir, "refined_history")
    return update_member_estimates(history, Workspace(spark).work_dir)


def approx_widely_held_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that account for at least 0.5 percent of all index memberships."""
    return sketches.find_widely_held_stocks(load(spark, data_dir, "refined_history"))


def approx_nearest_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each index's approximate nearest neighbor by weights, if a close match exists."""
    return find_nearest_indexes(load(spark, data_dir, "refined_history"))


def stock_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into four clusters by weight, volatility and size."""
    return cluster_stocks(
        load(spark, data_dir, "refined_history"), Workspace(spark).output
    )


def weight_forecast(
    spark: SparkSession,
    data_dir: str,
    first_test_day: datetime.date = FIRST_FORECAST_DAY,
) -> DataFrame:
    """Forecast weights from ``first_test_day`` on, with actuals and a three-row moving average."""
    history = load(spark, data_dir, "refined_history")
    return forecast_weights(history, first_test_day, Workspace(spark).output)


def member_exit_risk(
    spark: SparkSession, data_dir: str, as_of: datetime.date = EXIT_RISK_DAY
) -> DataFrame:
    """Return each member's risk of exit within four weeks of ``as_of`` and the actual outcome."""
    return predict_exits(
        load(spark, data_dir, "refined_history"), as_of, Workspace(spark).output
    )


def weight_comovement_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily factors that explain the most variance in relative weight changes."""
    return comovement_factors(load(spark, data_dir, "refined_history"))
