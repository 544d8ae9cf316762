"""Compare sketches with exact counts, and models with their baselines on held-out dates."""

import datetime
from bisect import bisect_left, bisect_right
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, when

from basketlake.models import clusters
from basketlake.models.clusters import FEATURES, cluster_stocks
from basketlake.models.exit_risk import predict_exits
from basketlake.models.forecast import forecast_weights
from basketlake.models.linear import LinearModel
from basketlake.operators import sketches
from basketlake.plans import estimates
from basketlake.plans.estimates import EXIT_RISK_DAY, FIRST_FORECAST_DAY
from basketlake.plans.shared_sql import SERIES_WINDOW_SPEC, POSITIONS
from basketlake.schemas import DATE, TICKER, WEIGHT
from basketlake.sources.inputs import load
from tests.builders import july_date, refined_row, table
from tests.support import assert_matches_sql, assert_same_rows, connect, collect_rows


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    groups = connect(data_dir).sql(
        """SELECT nome_tipo_acao, measure, list(amount ORDER BY amount)
        FROM (UNPIVOT (SELECT nome_tipo_acao, percentual_participacao_acao AS weight,
                              quantidade_teorica AS quantity FROM refined_history)
              ON weight, quantity INTO NAME measure VALUE amount) GROUP BY ALL"""
    )
    values_by_group = {
        (name, measure): amounts for name, measure, amounts in groups.fetchall()
    }
    rows = collect_rows(estimates.approx_weight_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(values_by_group)
    for name, measure, percentile, count, estimate in rows:
        values = values_by_group[name, measure]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 1) * count
            and 100 * upper_rank >= (percentile - 1) * count
        )


def test_approx_quantiles_preserve_decimal_precision(spark):
    history_df = table(
        spark, "refined_history", [refined_row("A", 1, None, 10**18 - 1)]
    )
    actual_df = sketches.estimate_weight_and_quantity_quantiles(history_df).select(
        "measure", "estimate"
    )
    assert set(collect_rows(actual_df)) == {("quantity", 10**18 - 1)}


def test_approx_distinct_member_counts_are_within_three_percent(spark, data_dir):
    exact_counts = connect(data_dir).sql(
        """SELECT segmento, date_trunc('month', data_pregao)::DATE AS month, count(*),
                  count(DISTINCT codigo_acao), count(DISTINCT (index_code, codigo_acao))
        FROM refined_history WHERE codigo_acao IS NOT NULL GROUP BY segmento, ROLLUP (month)"""
    )
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact_counts.fetchall()
    }
    actual = collect_rows(estimates.approx_distinct_members(spark, data_dir))
    assert {row[:3]: row[3:] for row in actual} == expected


def test_finds_heavy_hitters_when_ticker_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 1_000_000, col("id")
    ticker = (
        when(row_id % 1000 < 330, "HOT")
        .when(row_id % 1000 < 335, "")
        .when(row_id % 1000 < 339, "JUST TOO RARE")
        .otherwise(row_id.cast("string"))
    )
    tickers_df = spark.range(total).select(ticker.alias(TICKER))
    actual = collect_rows(
        sketches.find_widely_held_stocks(tickers_df.union(spark.sql("SELECT NULL")))
    )
    assert {name: (estimate, n_rows) for name, estimate, n_rows in actual} == {
        "HOT": (pytest.approx(330_000, abs=500), total),
        "": (pytest.approx(5_000, abs=500), total),
    }


def test_kmeans_converges_and_is_no_worse_than_equal_frequency_bins(
    spark, lake, data_dir
):
    history_df = load(spark, data_dir, "refined_history")
    clustered_df = cluster_stocks(history_df, lake.output)
    assert_matches_sql(
        clustered_df.drop("cluster_id"),
        connect(data_dir),
        """SELECT nome_acao, avg(percentual_participacao_acao) AS mean_weight,
                  stddev_samp(percentual_participacao_acao) AS weight_deviation,
                  ln(avg(quantidade_teorica) FILTER (quantidade_teorica > 0)) AS log_quantity
        FROM refined_history WHERE nome_acao IS NOT NULL GROUP BY ALL
        HAVING weight_deviation + log_quantity IS NOT NULL""",
    )
    stocks_pdf = clustered_df.toPandas().sort_values("mean_weight")
    points = (stocks_pdf[list(FEATURES)] / stocks_pdf[list(FEATURES)].std()).to_numpy()
    groups = [points[stocks_pdf.cluster_id == cluster_id] for cluster_id in range(4)]

    def compute_inertia(point_groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in point_groups)

    nearest_cluster_ids = np.argmin(
        [((points - group.mean(axis=0)) ** 2).sum(axis=1) for group in groups], 0
    )
    assert (nearest_cluster_ids == stocks_pdf.cluster_id).mean() >= 0.95
    assert compute_inertia(groups) <= compute_inertia(np.array_split(points, 4))
    assert spark.read.parquet(f"{lake.output}/centres").count() == 4
    assert_same_rows(
        cluster_stocks(history_df.repartition(5), lake.reports), clustered_df
    )


def test_four_distinct_profiles_produce_four_clusters_despite_skew(spark, lake):
    weights = [1] * 30 + [2, 3, 50]
    rows = [
        refined_row("T", 1, weight, name=f"N{n}") for n, weight in enumerate(weights)
    ] * 2
    clustered_df = cluster_stocks(table(spark, "refined_history", rows), lake.output)
    pairs = set(collect_rows(clustered_df.select("cluster_id", "mean_weight")))
    assert sorted(cluster_id for cluster_id, _ in pairs) == [0, 1, 2, 3]


FORECAST_ROWS = f"""
SELECT index_code, codigo_acao, data_pregao, weight, avg(weight) OVER last_three AS baseline_weight
FROM {POSITIONS} WHERE weight IS NOT NULL
WINDOW last_three AS ({SERIES_WINDOW_SPEC} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER last_three = 3 AND data_pregao >= '{FIRST_FORECAST_DAY}'"""


def test_forecast_mae_is_no_worse_than_moving_average(spark, lake, data_dir):
    history_df = load(spark, data_dir, "refined_history")
    forecast_df = forecast_weights(history_df, FIRST_FORECAST_DAY, lake.output)
    assert_matches_sql(
        forecast_df.drop("predicted_weight"), connect(data_dir), FORECAST_ROWS
    )
    forecast_pdf = forecast_df.toPandas()
    model_mae, baseline_mae = (
        (forecast_pdf[column] - forecast_pdf.weight.astype(float)).abs().mean()
        for column in ("predicted_weight", "baseline_weight")
    )
    assert model_mae <= baseline_mae
    reported_metrics = spark.read.parquet(f"{lake.output}/errors").first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(forecast_pdf), model_mae, baseline_mae)
    )


def triple_weights_from(history_df, start_date: datetime.date):
    weight = col(WEIGHT)
    scaled_weight = when(col(DATE) >= start_date, weight * 3).otherwise(weight)
    return history_df.withColumn(
        WEIGHT, scaled_weight.cast("decimal(18,3)")
    ).repartition(5)


def test_forecast_has_no_target_leakage(spark, lake, sample_dir):
    def forecast_first_day(history_df):
        forecast_df = forecast_weights(history_df, FIRST_FORECAST_DAY, lake.output)
        return collect_rows(
            forecast_df.where(col(DATE) == FIRST_FORECAST_DAY).drop("weight")
        )

    history_df = load(spark, sample_dir, "refined_history")
    assert_same_rows(
        forecast_first_day(triple_weights_from(history_df, FIRST_FORECAST_DAY)),
        forecast_first_day(history_df),
    )
    assert LinearModel.load(spark, lake.output).coefficients["move_1"] > 0.3


EXIT_ROWS = f"""
WITH members AS {POSITIONS}, ends AS (
    SELECT index_code, max(data_pregao) FILTER (data_pregao <= '{EXIT_RISK_DAY}') AS data_pregao,
           max(data_pregao) FILTER (data_pregao - DATE '{EXIT_RISK_DAY}' BETWEEN 1 AND 28) AS later
    FROM members GROUP BY index_code
)
SELECT index_code, codigo_acao, weight,
       (index_code, codigo_acao, later) NOT IN
           (SELECT (index_code, codigo_acao, data_pregao) FROM members) AS has_left
FROM members JOIN ends USING (index_code, data_pregao) WHERE later IS NOT NULL"""


def compute_auc(scores, labels) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return float((np.sign(differences) + 1).mean() / 2)


def test_exit_risk_returns_one_probability_per_member(spark, data_dir):
    risks_df = estimates.member_exit_risk(spark, data_dir)
    assert_matches_sql(risks_df.drop("exit_risk"), connect(data_dir), EXIT_ROWS)
    assert all(0 <= row.exit_risk <= 1 for row in risks_df.collect())


def test_exit_risk_outperforms_weight_baseline_without_data_leakage(
    spark, lake, sample_dir
):
    history_df = load(spark, sample_dir, "refined_history")
    risks_df = predict_exits(history_df, EXIT_RISK_DAY, lake.output)
    risks_pdf = risks_df.toPandas()
    model_auc = compute_auc(risks_pdf.exit_risk, risks_pdf.has_left)
    baseline_auc = compute_auc(
        -risks_pdf.weight.astype(float).fillna(0), risks_pdf.has_left
    )
    assert model_auc > baseline_auc + 0.05
    reported_metrics = spark.read.parquet(f"{lake.output}/area_under_curve").first()
    assert tuple(reported_metrics) == pytest.approx((model_auc, baseline_auc))

    keep_condition = (col(DATE) <= EXIT_RISK_DAY) | (col(TICKER) < "M")
    perturbed_history_df = triple_weights_from(
        history_df, EXIT_RISK_DAY + datetime.timedelta(1)
    ).where(keep_condition)
    perturbed_risks_df = predict_exits(
        perturbed_history_df, EXIT_RISK_DAY, lake.reports
    ).drop("has_left")
    assert set(collect_rows(perturbed_risks_df)) <= set(
        collect_rows(risks_df.drop("has_left"))
    )
    assert perturbed_risks_df.count() > len(risks_pdf) / 2


def test_exit_model_fits_with_few_positive_labels(spark, lake, data_root):
    history_df = load(spark, str(data_root / "sf0.001"), "refined_history")
    predict_exits(history_df, EXIT_RISK_DAY, lake.output)
    model = LinearModel.load(spark, lake.output)
    assert model.intercept != 0 and model.coefficients["rank_share"] != 0
    assert -1 != model.coefficients["log_weight"] < 0


def test_exit_model_training_includes_old_exits(spark, lake):
    def make_snapshot_rows(periods_ago: int, tickers: str) -> list[tuple]:
        date = EXIT_RISK_DAY - datetime.timedelta(weeks=4 * periods_ago)
        weights = {"H": 90, "L": 10}
        return [
            refined_row(t, date, weights[t], index=f"I{n}")
            for t in tickers
            for n in range(60)
        ]

    rows = (
        make_snapshot_rows(10, "HL")
        + make_snapshot_rows(9, "L")
        + make_snapshot_rows(0, "HL")
        + make_snapshot_rows(-1, "HL")
    )
    risks_df = predict_exits(
        table(spark, "refined_history", rows), EXIT_RISK_DAY, lake.output
    )
    risk_by_ticker = dict(collect_rows(risks_df.select(TICKER, "exit_risk")))
    assert risk_by_ticker["H"] > 0.5 > risk_by_ticker["L"]


def test_forecast_fits_short_history_and_reports_selected_model(spark, lake):
    rows = [
        refined_row(f"T{n}", day, 100 + n * day)
        for n in (1, 2, 3)
        for day in range(1, 12)
    ]
    forecast_df = forecast_weights(
        table(spark, "refined_history", rows), july_date(10), lake.output
    )
    assert all(
        abs(row.predicted_weight - float(row.weight)) < 0.1
        for row in forecast_df.collect()
    )
    model_selection = spark.read.parquet(f"{lake.output}/choice").first()
    assert (model_selection.chosen, model_selection.held_out_rows) == (
        "corrected_average",
        3,
    )


def test_kmeans_raises_when_centroids_do_not_converge(spark):
    unconverged_clusters = [Row(centre=[0.0], stocks=10, stayed=0, divisible=False)]
    with mock.patch.object(clusters, "_groups", return_value=unconverged_clusters):
        with pytest.raises(ArithmeticError, match="circles"):
            clusters._run_kmeans(spark.range(0), [[1.0]], 1)


def test_factors_are_the_leading_singular_vectors(spark, data_dir):
    log_changes = connect(data_dir).sql(f"""SELECT index_code, codigo_acao, data_pregao,
                   coalesce(ln(weight / lag(weight) OVER ({SERIES_WINDOW_SPEC})), 0) AS move
        FROM {POSITIONS} WHERE weight > 0""")
    wide_pdf = log_changes.df().pivot(
        index=["index_code", TICKER], columns=DATE, values="move"
    )
    matrix = wide_pdf.fillna(0).clip(-0.1, 0.1).to_numpy()
    expected_shares = (
        np.linalg.svd(matrix, compute_uv=False)[:3] ** 2 / (matrix**2).sum()
    )

    factors_pdf = estimates.weight_comovement_factors(spark, data_dir).toPandas()
    loadings = factors_pdf.pivot(
        index=DATE, columns="factor_no", values="loading"
    ).to_numpy()
    assert loadings.T @ loadings == pytest.approx(np.eye(3), abs=1e-9)
    assert ((matrix @ loadings) ** 2).sum(axis=0) / (
        matrix**2
    ).sum() == pytest.approx(expected_shares)
    assert list(
        factors_pdf.groupby("factor_no").explained_share.max()
    ) == pytest.approx(expected_shares)
