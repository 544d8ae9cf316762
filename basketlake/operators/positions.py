"""Positions: published rows aggregated to one per index, date and ticker.

After aggregation a series has at most one row per calendar day, so its window partition is
bounded by the number of days, regardless of duplicates in the input.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from basketlake.operators.hot_groups import GroupSizes
from basketlake.operators.joins import lookup_join
from basketlake.schemas import (
    DATE,
    INDEX,
    QUANTITY,
    SERIES_KEYS,
    SNAPSHOT_KEYS,
    TICKER,
    WEIGHT,
)
from basketlake.session import materialize


def repartition_by_series(history: DataFrame) -> DataFrame:
    """Repartition so that the position aggregation and a series window share one shuffle.

    A longer history gets more tasks, not larger ones. Series skewed by duplicate rows are
    pre-aggregated to one row per date before repartitioning.
    """
    ticker_rows = history.filter(col(TICKER).isNotNull()).select(
        *SERIES_KEYS, DATE, WEIGHT, QUANTITY
    )
    sizes = GroupSizes.of(ticker_rows, SERIES_KEYS)
    if sizes.hot is None:
        return sizes.gather(ticker_rows)
    max_aggs = (F.max(column).alias(column) for column in (WEIGHT, QUANTITY))
    pre_aggregated = (
        sizes.hot_rows(ticker_rows).groupBy(*SERIES_KEYS, DATE).agg(*max_aggs)
    )
    return sizes.gather(sizes.ordinary_rows(ticker_rows).unionByName(pre_aggregated))


def positions(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the maximum ``weight`` and ``quantity`` per index, date and non-null ticker.

    ``extra_columns`` are kept in the output and must be constant within each position.
    """
    return (
        history.filter(col(TICKER).isNotNull())
        .groupBy(*SNAPSHOT_KEYS, TICKER, *extra_columns)
        .agg(F.max(WEIGHT).alias("weight"), F.max(QUANTITY).alias("quantity"))
    )


def weighted_positions(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return positions with a non-null weight, dropping the quantity column."""
    return positions(history.filter(col(WEIGHT).isNotNull()), *extra_columns).drop(
        "quantity"
    )


def held_positions(history: DataFrame) -> DataFrame:
    """Return positions with a positive weight, dropping the quantity column."""
    return positions(history.filter(col(WEIGHT) > 0)).drop("quantity")


def series_window() -> WindowSpec:
    """Return a window over positions, partitioned by index and ticker and ordered by date."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(DATE)


def index_window() -> WindowSpec:
    """Return a per-index window ordered by date, for tables with one row per snapshot."""
    return Window.partitionBy(INDEX).orderBy(DATE)


def snapshot_calendar(history: DataFrame) -> DataFrame:
    """Return the sequence number, previous date and next date of each snapshot with positions."""
    snapshots = (
        history.filter(col(TICKER).isNotNull()).select(*SNAPSHOT_KEYS).distinct()
    )
    return snapshots.withColumns(
        {
            "snapshot_no": row_number().over(index_window()),
            "previous_date": lag(DATE).over(index_window()),
            "next_date": lead(DATE).over(index_window()),
        }
    )


def join_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join ``history`` with the given snapshots, pruning the scan to their dates."""
    snapshots = materialize(snapshots, "snapshots")
    dates = [date for (date,) in snapshots.select(DATE).distinct().collect()]
    return lookup_join(history.filter(col(DATE).isin(dates)), snapshots, SNAPSHOT_KEYS)


def latest_snapshots(history: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot for each index."""
    return join_snapshots(history, history.groupBy(INDEX).agg(F.max(DATE).alias(DATE)))
