"""Task count scales with input size, keeping tasks small and results unchanged. All data is synthetic."""

import datetime
import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from basketlake.models import factors, forecast
from basketlake.operators import composition, correlation, tickers, trends
from basketlake.operators.hot_groups import HOT_GROUP_SETTING, TASK_ROWS_SETTING
from basketlake.operators.ordered_groups import OrderedGroups, row_count
from basketlake.operators.positions import repartition_by_series
from basketlake.session import materialize
from tests.builders import july_date, refined_row, table
from tests.support import assert_same_rows, get_executed_plan, collect_rows

ROWS, TASK_ROWS = 3_000, 150


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        refined_row(
            f"T{n // 25 % 7}",
            july_date(1) + datetime.timedelta(n % 25),
            weight=90 if n % 200 == 24 else 1 + n * n % 11,
            quantity=(1 + n * n % 5) * 10**9,
            index=f"IX{n // 100}",
            name=f"N{n // 25 % 7 // 2}",
        )
        for n in range(ROWS)
    ]
    return materialize(table(spark, "refined_history", rows), "history")


@pytest.fixture
def use_small_tasks(configure):
    """The hot-group threshold exceeds every group's size but is low enough for dense sampling."""
    return lambda: configure({TASK_ROWS_SETTING: TASK_ROWS, HOT_GROUP_SETTING: 200})


def assert_min_shuffle_partitions(df, *shuffle_keys: str) -> None:
    plan = re.sub(r"#\d+L?", "", get_executed_plan(df))
    for keys in shuffle_keys:
        partition_counts = re.findall(
            rf"hashpartitioning\({keys}, (\d+)\), REPARTITION_BY_NUM", plan
        )
        assert partition_counts, plan
        assert min(map(int, partition_counts)) >= ROWS / TASK_ROWS


@pytest.fixture
def assert_scales(history, use_small_tasks):
    def check_scaling(operator, *shuffle_keys: str) -> None:
        expected = collect_rows(operator(history))
        assert expected
        use_small_tasks()
        result_df = operator(history)
        assert_min_shuffle_partitions(result_df, *shuffle_keys)
        assert_same_rows(result_df, expected)

    return check_scaling


@pytest.mark.parametrize("copies", [0, 5_000])
def test_repartition_by_series_limits_partition_size(
    spark, history, use_small_tasks, copies
):
    use_small_tasks()
    duplicates_df = table(spark, "refined_history", [refined_row("HOT", 1)] * copies)
    partition_ids_df = repartition_by_series(history.union(duplicates_df)).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == ROWS + bool(copies)
    assert max(partition_sizes) <= 2 * TASK_ROWS


def test_top_weight_movers_scales_partition_count(assert_scales):
    assert_scales(trends.top_weight_movers, "index_code, codigo_acao")


def test_weight_anomalies_scales_partition_count(assert_scales):
    assert_scales(trends.weight_anomalies, "index_code, codigo_acao")


def test_calendar_moving_average_scales_partition_count(assert_scales):
    assert_scales(trends.calendar_moving_average, "index_code, codigo_acao")


def test_quantity_events_scales_partition_count_for_ratios_and_medians(assert_scales):
    shuffle_keys = ("index_code, codigo_acao", "codigo_acao, data_pregao")
    assert_scales(composition.quantity_events, *shuffle_keys)


def test_hot_group_slice_count_scales_with_row_count(spark, use_small_tasks):
    use_small_tasks()
    df = spark.range(ROWS).withColumn("key", col("id") % 2)
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert groups.sliced.select("_slice").distinct().count() >= ROWS / TASK_ROWS
    expected = [(n, n % 2, n // 2 + 1) for n in range(ROWS)]
    assert_same_rows(groups.running(place=row_count()).rows(), expected)


def test_forecast_build_examples_scales_partition_count(assert_scales):
    assert_scales(forecast._build_examples, "index_code, codigo_acao")


def test_band_transitions_scales_partition_count(assert_scales):
    assert_scales(trends.band_transitions, "index_code, codigo_acao")


def test_member_correlation_scales_partition_count(assert_scales):
    assert_scales(correlation.member_correlation, "index_code, row_block, column_block")


def test_comovement_factors_scales_partition_count_for_moves(history, use_small_tasks):
    expected = collect_rows(
        factors.comovement_factors(history).select("factor_no", "explained_share")
    )
    use_small_tasks()
    with mock.patch.object(factors, "_moves", wraps=factors._moves) as moves_spy:
        result_df = factors.comovement_factors(history)
    assert_min_shuffle_partitions(
        moves_spy.call_args.args[0], "index_code, codigo_acao"
    )
    assert_same_rows(result_df.select("factor_no", "explained_share"), expected)


def test_weight_trend_scales_partition_count(assert_scales):
    assert_scales(trends.weight_trend, "index_code, codigo_acao")


def test_issuer_weights_scales_partition_count(assert_scales):
    assert_scales(tickers.issuer_weights, "index_code")


def test_skew_handling_preserves_issuer_weights(history, configure):
    expected = collect_rows(tickers.issuer_weights(history))
    configure({HOT_GROUP_SETTING: 2})
    assert_same_rows(tickers.issuer_weights(history), expected)


def test_sector_weights_scales_partition_count_with_single_shuffle(
    history, assert_scales
):
    assert_scales(composition.sector_weights, "index_code, segmento")
    assert (
        get_executed_plan(composition.sector_weights(history)).count("Exchange ") == 1
    )


def test_skew_handling_preserves_sector_weights(history, configure):
    expected = collect_rows(composition.sector_weights(history))
    configure({HOT_GROUP_SETTING: 2})
    assert_same_rows(composition.sector_weights(history.union(history)), expected)
