"""Partition groups into bounded-size tasks and detect hot (skewed) groups too large for one task.

Group sizes are estimated from a sample. The estimates only affect partitioning and never change
the results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from basketlake.operators.joins import lookup_join
from basketlake.session import get_shuffle_partitions, create_small_dataframe

HOT_GROUP_SETTING = "spark.basketlake.hotGroupRows"
TASK_ROWS_SETTING = "spark.basketlake.taskRows"

_MIN_HOT_GROUP_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_GROUP = 100
_DEFAULT_TASK_ROWS = 500_000


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``row_count`` rows in memory.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by
    compressed size, which for narrow rows is a small fraction of their in-memory size.
    """
    min_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS)
    )
    if min_tasks <= 1:
        return 1
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return math.ceil(min_tasks / parallelism) * parallelism


@dataclass(frozen=True)
class GroupSizes:
    """The number of ``tasks`` a DataFrame needs and the keys of its ``hot`` groups, if any."""

    keys: tuple[str, ...]
    tasks: int
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "GroupSizes":
        """Estimate group sizes by sampling ``df``.

        Unless the session configures a threshold, a group is hot if it has more rows than an
        average task. In both cases, there are never more hot groups than shuffle partitions.
        """
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        configured_threshold = spark.conf.get(HOT_GROUP_SETTING, None)
        min_rows = int(configured_threshold or _MIN_HOT_GROUP_ROWS)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_rows)
        keys_df = df.select(*keys)
        sample = keys_df.sample(fraction, seed=0).select(struct(*keys).alias("group"))
        # The rollup adds a grand total row with a null group, which holds the sample size.
        sizes = (
            sample.rollup("group").count().filter(col("count") >= min_rows * fraction)
        )
        largest_groups = dict(sizes.orderBy(desc("count")).take(num_partitions + 1))
        sample_size = largest_groups.pop(None, 0)
        num_tasks = estimate_task_count(spark, sample_size / fraction)
        avg_task_size = sample_size / max(num_partitions, num_tasks)
        hot_keys = [
            group
            for group, size in largest_groups.items()
            if configured_threshold or size > avg_task_size
        ]
        return cls(
            tuple(keys),
            num_tasks,
            (
                create_small_dataframe(spark, hot_keys, keys_df.schema)
                if hot_keys
                else None
            ),
        )

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not in a hot group."""
        if self.hot is None:
            return df
        return lookup_join(df, broadcast(self.hot), self.keys, "left_anti")

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in hot groups. Requires at least one hot group."""
        return lookup_join(df, broadcast(self.hot), self.keys, "left_semi")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys. Spark picks the partition count only for small inputs."""
        if self.tasks == 1:
            return df.repartition(*self.keys)
        return df.repartition(self.tasks, *self.keys)

    def summarize(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply per-group aggregations and window functions after a single shuffle.

        Hot groups skip that shuffle: each step of ``transform`` partitions them by its own, finer keys.
        """
        ordinary_result = transform(self.gather(self.ordinary_rows(df)))
        return (
            ordinary_result
            if self.hot is None
            else ordinary_result.unionByName(transform(self.hot_rows(df)))
        )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups too large for one task, or ``None`` if there are none."""
    return GroupSizes.of(df, keys).hot


def repartition_with_salting(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them across all partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = find_hot_groups(df, keys)
    if hot_keys is None:
        return df.repartition(num_partitions, *keys)
    flagged_df = lookup_join(
        df, broadcast(hot_keys.withColumn("_is_hot", lit(True))), keys, "left"
    )
    salt = when(col("_is_hot"), F.hash(*df.columns, spark_partition_id()))
    return (
        flagged_df.withColumn("_salt", salt)
        .repartition(num_partitions, *keys, "_salt")
        .select(df.columns)
    )
