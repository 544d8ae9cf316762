"""Forecast each member's next weight as its three-row moving average plus a learned correction.

The features are the deviations of the last three weights from their median. Small deviations are
market moves, of which the latest is the most predictive. Large ones are mostly feed errors, which
distort the moving average and which the model learns to cancel out.
"""

import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, when

from basketlake.models.linear import LinearModel, fit_least_absolute
from basketlake.operators.positions import (
    repartition_by_series,
    series_window,
    weighted_positions,
)
from basketlake.schemas import DATE, SERIES_KEYS
from basketlake.session import cached, materialize, create_small_dataframe
from basketlake.sources.folders import write_report

_LAGS = (1, 2, 3)
_FEATURES = tuple(f"{kind}_{lag}" for kind in ("move", "jump") for lag in _LAGS)
_MAX_MOVE = 0.15
_ONE_DAY = datetime.timedelta(days=1)
_VALIDATION_PERIOD = 14 * _ONE_DAY


def forecast_weights(
    refined_history: DataFrame, first_test_day: datetime.date, model_dir: str
) -> DataFrame:
    """Train on the dates before ``first_test_day`` and predict every weight from that day on.

    The last third of the training period, at most two weeks, is held out for validation. If the
    correction beats the baseline there, it is refitted on all training dates; otherwise it is unused.
    Writes ``coefficients``, ``choice`` (with validation metrics) and test ``errors`` to ``model_dir``.
    """
    spark = refined_history.sparkSession
    examples = materialize(_build_examples(refined_history), "examples")
    train_df = examples.filter(col(DATE) < first_test_day)
    metrics = _validate(train_df, first_test_day)
    beats_baseline = (
        metrics.row_count > 0 and metrics.model_error < metrics.baseline_error
    )
    model = _fit(train_df) if beats_baseline else LinearModel({})
    model.save(spark, model_dir)
    choice_rows = [
        ("corrected_average" if beats_baseline else "plain_average", *metrics)
    ]
    schema = (
        "chosen string, held_out_rows long, model_error double, baseline_error double"
    )
    write_report(
        create_small_dataframe(spark, choice_rows, schema), model_dir, "choice"
    )
    predictions = _predict(examples.filter(col(DATE) >= first_test_day), model)
    write_report(_compute_error_metrics(predictions), model_dir, "errors")
    return predictions


def _build_examples(history: DataFrame) -> DataFrame:
    lags = [
        F.lag("weight", lag).over(series_window()).alias(f"weight_{lag}")
        for lag in _LAGS
    ]
    series = weighted_positions(repartition_by_series(history))
    return series.select("*", *lags).dropna(subset=f"weight_{_LAGS[-1]}")


def _with_features(examples: DataFrame) -> DataFrame:
    lagged_weights = [col(f"weight_{lag}") for lag in _LAGS]
    median = sum(lagged_weights) - greatest(*lagged_weights) - least(*lagged_weights)
    features = {
        "baseline_weight": sum(lagged_weights).cast("double") / len(lagged_weights)
    }
    for lag, weight in zip(_LAGS, lagged_weights):
        deviation = (weight - median).cast("double")
        is_market_move = F.abs(deviation) <= _MAX_MOVE * F.abs(median)
        features[f"move_{lag}"] = when(is_market_move, deviation).otherwise(0.0)
        features[f"jump_{lag}"] = when(is_market_move, 0.0).otherwise(deviation)
    return examples.withColumns(features)


def _fit(examples: DataFrame) -> LinearModel:
    residual = (col("weight") - col("baseline_weight")).alias("miss")
    with cached(_with_features(examples).select(*_FEATURES, residual)) as train_df:
        if not train_df.agg(F.min("miss") < F.max("miss")).first()[0]:
            return LinearModel({})
        return fit_least_absolute(train_df, _FEATURES, col("miss"))


def _validate(examples: DataFrame, first_test_day: datetime.date) -> Row:
    """Fit on the earlier training dates and return error metrics for the held-out later ones."""
    start, end = (
        date or first_test_day
        for date in examples.agg(F.min(DATE), F.max(DATE)).first()
    )
    is_held_out = col(DATE) > end - min(
        _VALIDATION_PERIOD, max(_ONE_DAY, (end - start) / 3)
    )
    return _compute_error_metrics(
        _predict(examples.filter(is_held_out), _fit(examples.filter(~is_held_out)))
    ).first()


def _predict(examples: DataFrame, model: LinearModel) -> DataFrame:
    predicted = (col("baseline_weight") + model.score()).alias("predicted_weight")
    return _with_features(examples).select(
        *SERIES_KEYS, DATE, "weight", "baseline_weight", predicted
    )


def _compute_error_metrics(predictions: DataFrame) -> DataFrame:
    def mean_absolute_error(column: str) -> Column:
        return avg(F.abs(col(column) - col("weight")))

    return predictions.agg(
        count("*").alias("row_count"),
        mean_absolute_error("predicted_weight").alias("model_error"),
        mean_absolute_error("baseline_weight").alias("baseline_error"),
    )
