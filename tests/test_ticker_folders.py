"""Task count for ticker folders scales with data size, not folder count. All data is synthetic."""

import uuid

import pytest
from pyspark.sql.functions import col, sha2, spark_partition_id

from basketlake.schemas import NAME
from basketlake.session import get_shuffle_partitions
from basketlake.sources.ticker_folders import read_by_ticker, write_by_ticker
from tests.builders import refined_row, table
from tests.support import assert_same_rows

DATES = [("2025-07-10",)]
ROWS = [refined_row(f"T{number}", 10) for number in range(80)]
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.minPartitionNum": 1,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tickers"))
    write_by_ticker(table(spark, "refined_history", ROWS), path, DATES)
    return path


def test_read_packs_small_files_into_few_partitions(spark, root, configure):
    configure(SMALL_PARTITION_CONF)
    stored_df = read_by_ticker(spark, root)
    assert stored_df.rdd.getNumPartitions() <= len(ROWS) / 10
    assert_same_rows(stored_df, ROWS)


def test_partition_discovery_limits_task_count(spark, root, configure):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": 32})
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        read_by_ticker(spark, root)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(job_group_id)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    max_tasks = max(get_shuffle_partitions(spark), sc.defaultParallelism)
    assert tracker.getStageInfo(stage_id).numTasks <= max_tasks


def test_read_splits_large_ticker_across_partitions(spark, lake, configure):
    configure({**SMALL_PARTITION_CONF, "spark.sql.files.maxPartitionBytes": "1m"})
    hot_df = spark.range(60_000).crossJoin(
        table(spark, "refined_history", [refined_row("HOT", 10)])
    )
    hot_df = hot_df.withColumn(NAME, sha2(col("id").cast("string"), 512)).drop("id")
    write_by_ticker(
        hot_df.union(table(spark, "refined_history", ROWS[:20])), lake.output, DATES
    )
    partition_ids_df = read_by_ticker(spark, lake.output).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 60_020
    assert max(partition_sizes) < 20_000


def test_read_respects_and_preserves_session_config(spark, root, configure):
    configure({**SMALL_PARTITION_CONF, "spark.sql.files.openCostInBytes": "4m"})
    original_conf = spark.conf.getAll
    stored_df = read_by_ticker(spark, root)
    assert stored_df.rdd.getNumPartitions() == len(ROWS)
    assert stored_df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_edge_case_tickers_and_duplicate_rows_round_trip(spark, lake):
    assert read_by_ticker(spark, lake.output).isEmpty()
    tickers = [
        None,
        "",
        "A",
        "A",
        "a",
        "A ",
        "007",
        "x/y=%41",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = table(
        spark, "refined_history", [refined_row(ticker, 10) for ticker in tickers]
    )
    write_by_ticker(df, lake.output, DATES)
    expected = [refined_row(ticker or None, 10) for ticker in tickers]
    assert_same_rows(read_by_ticker(spark, lake.output), expected)
