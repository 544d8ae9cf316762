"""Test that a hot key with a third of the rows is split across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    row_number,
    spark_partition_id,
    when,
)

from basketlake.operators.hot_groups import (
    HOT_GROUP_SETTING,
    find_hot_groups,
    repartition_with_salting,
)
from basketlake.operators.joins import lookup_join
from basketlake.operators.ordered_groups import (
    OrderedGroups,
    max_of,
    min_of,
    row_count,
    sum_of,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have a null key, half of them identical."""
    row_id = col("id")
    return spark.range(num_rows, numPartitions=7).select(
        when(row_id % 3 > 0, row_id % 101).alias("key"),
        when(row_id % 6 == 0, 5).when(row_id % 5 > 0, row_id % 997).alias("value"),
    )


def test_only_groups_above_threshold_are_hot(spark, configure):
    df = make_skewed_df(spark, 30_000)
    assert find_hot_groups(df, ["key"]) is None
    configure({HOT_GROUP_SETTING: 2_000})
    assert collect_rows(find_hot_groups(df, ["key"])) == [(None,)]


def test_group_larger_than_a_partition_is_hot_by_default(spark):
    df = make_skewed_df(spark, 6_000_000)
    assert df.filter("key = 1").count() > 30_000
    assert collect_rows(find_hot_groups(df, ["key"])) == [(None,)]


def test_hot_group_count_is_capped_at_partition_count(spark, every_large_group_is_hot):
    assert find_hot_groups(make_skewed_df(spark, 3_000), ["key"]).count() == 8


def test_only_hot_groups_are_salted(spark):
    salted_df = repartition_with_salting(
        make_skewed_df(spark, 300_000), ["key"]
    ).withColumn("task", spark_partition_id())
    tasks_per_key = dict(salted_df.groupBy("key").agg(count_distinct("task")).collect())
    assert tasks_per_key.pop(None) == 8
    assert set(tasks_per_key.values()) == {1}


def test_hot_group_is_split_evenly_despite_duplicates(spark, configure):
    configure(
        {
            HOT_GROUP_SETTING: 2_000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sliced_df = OrderedGroups.of(
        make_skewed_df(spark, 30_000), ["key"], ["value"]
    ).sliced
    slice_sizes = [size for _, size in sliced_df.groupBy("_slice").count().collect()]
    assert sum(slice_sizes) == 10_000
    assert max(slice_sizes) < 2_500


@pytest.mark.parametrize("size", [0, 20, 3_000])
def test_sliced_windows_match_native_windows(spark, every_large_group_is_hot, size):
    def build_lookback_columns(window):
        return {
            "third_last": lag("value", 3).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-4, 0)),
        }

    df = make_skewed_df(spark, size)
    value = col("value")
    groups = OrderedGroups.of(df, ["key"], [value.desc()])
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy(value.desc())
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)

    assert_same_rows(
        groups.look_back(4, build_lookback_columns).rows(),
        df.withColumns(build_lookback_columns(ordered_window)),
    )
    assert_same_rows(
        groups.running(place=row_count(), sum=sum_of(value), low=min_of(value))
        .totals(high=max_of(value))
        .rows(),
        df.select(
            "*",
            row_number().over(ordered_window),
            F.sum(value).over(cumulative_window),
            F.min(value).over(cumulative_window),
            F.max(value).over(group_window),
        ),
    )


def test_join_with_own_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    df = make_skewed_df(spark, 100_000)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.count() == 100_000
