"""Global and per-group top-N selection. Both apply the limit before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def get_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_column: str = "ranking"
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based ``rank_column`` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_column), "*")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str = "ranking",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank_column``.

    Spark applies the limit per input partition first, so a hot group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
