"""Predict the probability that a member leaves its index within four weeks.

Low-weight members exit most often, but what counts as low depends on the index. The logistic
regression therefore uses a member's rank and relative weight in the index alongside its raw weight.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    asinh,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    inline,
    lit,
    posexplode,
    stack,
    struct,
    when,
    zeroifnull,
)

from basketlake.functions.aggregates import ratio
from basketlake.models.linear import LinearModel, fit_logistic
from basketlake.operators.ordered_groups import OrderedGroups, row_count, sum_of
from basketlake.operators.positions import positions, join_snapshots
from basketlake.schemas import DATE, INDEX, SERIES_KEYS, TICKER
from basketlake.session import cached, materialize, create_small_dataframe
from basketlake.sources.folders import write_report

HORIZON = datetime.timedelta(weeks=4)

_FEATURES = (
    "log_weight",
    "log_relative_weight",
    "rank_share",
    "is_lightest",
    "lacks_weight",
)
_BASELINE_COEFFICIENTS = dict.fromkeys(_FEATURES, 0.0) | {"log_weight": -1.0}
_PRIOR_PRECISION = 4.0


def predict_exits(
    refined_history: DataFrame, as_of: datetime.date, model_dir: str
) -> DataFrame:
    """Score each index's members as of a date, without look-ahead, and add the actual outcome.

    The labels are the exits in all four-week periods that end by ``as_of``. The fit is regularized
    toward a prior under which the lowest-weight members are the most likely to exit.
    Writes the ``coefficients`` and the model and baseline ``area_under_curve`` to ``model_dir``.
    """
    spark = refined_history.sparkSession
    first_date = min(as_of, refined_history.agg(F.min(DATE)).first()[0] or as_of)
    start_dates = [
        as_of - period * HORIZON
        for period in range((as_of - first_date) // HORIZON + 1)
    ]
    examples = materialize(_build_examples(refined_history, start_dates), "examples")
    with cached(examples.filter(col("start") < as_of)) as train_df:
        model = fit_logistic(
            train_df, col("has_left"), _BASELINE_COEFFICIENTS, _PRIOR_PRECISION
        )
    model.save(spark, model_dir)

    test_df = examples.filter(col("start") == as_of)
    auc_df = create_small_dataframe(
        spark, [_compute_roc_aucs(test_df, model)], "model double, baseline double"
    )
    write_report(auc_df, model_dir, "area_under_curve")
    risk = 1 / (1 + exp(-model.score()))
    return test_df.select(*SERIES_KEYS, "weight", "has_left", risk.alias("exit_risk"))


def _build_examples(
    history: DataFrame, start_dates: Sequence[datetime.date]
) -> DataFrame:
    """Build the features and exit label for each member at the start of each period."""

    def latest_date(condition: Column) -> Column:
        return F.max(when(condition, col(DATE)))

    date = col(DATE)
    period_bounds = [
        struct(
            lit(start).alias("start"),
            latest_date(date <= start).alias("base"),
            latest_date((date > start) & (date <= start + HORIZON)).alias("outcome"),
        )
        for start in start_dates
    ]
    unpivoted_dates = stack(lit(2), "base", lit(True), "outcome", lit(False))
    snapshots = (
        history.filter(col(TICKER).isNotNull())
        .groupBy(INDEX)
        .agg(inline(array(*period_bounds)))
        .dropna()
        .select(INDEX, "start", unpivoted_dates.alias(DATE, "is_base"))
    )
    members = materialize(
        join_snapshots(positions(history), snapshots)
        .groupBy(*SERIES_KEYS, "start")
        .agg(
            F.max(when(col("is_base"), col("weight"))).alias("weight"),
            bool_or("is_base").alias("was_member"),
            bool_and("is_base").alias("has_left"),
        )
        .filter("was_member"),
        "members",
    )
    return _with_features(members)


def _with_features(members: DataFrame) -> DataFrame:
    has_weight = col("weight").isNotNull()
    ranked = (
        OrderedGroups.of(members, [INDEX, "start"], [asc_nulls_last("weight"), TICKER])
        .running(place=row_count())
        .totals(peers=sum_of(has_weight.cast("int")), total=sum_of(F.abs("weight")))
        .rows()
    )
    relative_weight = coalesce(
        ratio(col("weight") * col("peers"), col("total")), lit(1.0)
    )
    # asinh acts as a log transform that is also defined for zero and negative weights.
    return ranked.select(
        *members.columns,
        asinh(zeroifnull("weight")).alias("log_weight"),
        asinh(10 * relative_weight).alias("log_relative_weight"),
        when(has_weight, (col("place") - 0.5) / col("peers"))
        .otherwise(0.5)
        .alias("rank_share"),
        (has_weight & (col("place") == 1)).cast("double").alias("is_lightest"),
        (~has_weight).cast("double").alias("lacks_weight"),
    )


def _compute_roc_aucs(
    examples: DataFrame, model: LinearModel
) -> tuple[float | None, float | None]:
    """Compute the exact ROC AUC of the model and of a baseline that ranks by lowest weight.

    The AUC is the fraction of positive (exited) and negative (retained) pairs in which the positive
    scores higher, with ties counting half. It is null unless both classes are present.
    """
    scores = posexplode(array(model.score(), -zeroifnull("weight"))).alias(
        "ranking", "score"
    )
    positives = col("leavers")
    negatives = col("stayers")
    counts_by_score = (
        examples.select("has_left", scores)
        .groupBy("ranking", "score")
        .agg(
            count_if("has_left").cast("double").alias("leavers"),
            count_if(~col("has_left")).cast("double").alias("stayers"),
        )
    )
    u_statistic = F.sum(positives * (col("stayers_so_far") - negatives / 2))
    ordered_counts = OrderedGroups.of(counts_by_score, ["ranking"], ["score"])
    aucs = dict(
        ordered_counts.running(stayers_so_far=sum_of(negatives))
        .rows()
        .groupBy("ranking")
        .agg(ratio(u_statistic, F.sum(positives) * F.sum(negatives)))
        .collect()
    )
    return aucs.get(0), aucs.get(1)
