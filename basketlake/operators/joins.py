"""Null-safe joins that tolerate skewed keys.

Adaptive query execution splits a skewed partition only if both join inputs come directly from a
shuffle. A plain join of a DataFrame with its own aggregate reuses the aggregate's partitioning,
which sends a hot key to a single task. A null-safe comparison forces a shuffle on both sides,
which keeps the join splittable. Spark broadcasts a side only if its measured size is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketlake.session import get_shuffle_partitions


def lookup_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, dropping the key columns of ``right``."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on salted, non-null keys when the output may be far larger than the input.

    The partition count is fixed because Spark sizes partitions by input and would coalesce these.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), list(keys)
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys have a match in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys have no match in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")
