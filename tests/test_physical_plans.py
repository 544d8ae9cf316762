"""Tests for physical plan properties that drive cost at scale: shuffles, sorts, scans and pruning."""

import re

import pytest

from basketlake.operators import series
from basketlake.plans.registry import PLANS
from basketlake.sources.inputs import load
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, odd_dir, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.debug.maxToStringFields": 200,
        }
    )
    return lambda name: get_executed_plan(PLANS[name](spark, odd_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "refine_snapshot",
        "payload_triage",
        "payload_flatten",
        "parse_price",
        "export_csv_scan",
    ],
)
def test_parsing_uses_no_shuffle_or_python_udf(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_price_filter_does_not_duplicate_regex_extraction(plan_of):
    assert plan_of("quote_daily_changes").count("regexp_extract_all(html") == 1


def test_window_features_share_one_shuffle_and_one_sort(spark, odd_dir):
    history_df = load(spark, odd_dir, "refined_history")
    plan = get_executed_plan(
        series.with_window_features(
            history_df, *series.DAILY_CHANGES, series.moving_mean()
        )
    )
    assert (count_shuffles(plan), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    "name", ["weight_trend", "weight_anomalies", "calendar_moving_average"]
)
def test_positions_and_time_series_share_one_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


def test_skewed_series_uses_two_stage_aggregation(plan_of, every_large_group_is_hot):
    assert count_shuffles(plan_of("weight_trend")) == 2


def test_correction_diff_scans_each_large_table_once(plan_of):
    plan = plan_of("correction_diff")
    assert (plan.count("raw_snapshot.parquet"), plan.count("raw_files.parquet")) == (
        1,
        1,
    )
    assert count_shuffles(plan) == 1


def test_top_stocks_prune_columns_and_avoid_global_sort(plan_of):
    plan = plan_of("top_stocks")
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 1
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 3


@pytest.mark.parametrize("name", ["top_stocks_per_index", "top_weight_movers"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_date_parameters_prune_partitions(plan_of):
    plan = plan_of("sql_over_refined")
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-01-01[^]]*<= 2025-01-31", plan)


def test_range_scan_lists_only_partitions_in_range(spark, odd_dir):
    files = PLANS["raw_range_scan"](spark, odd_dir).inputFiles()
    assert {int(re.search(r"dia=(\d+)", path)[1]) for path in files} == {5, 6, 12}
