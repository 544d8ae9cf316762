"""Aggregations of published rows by stock, class, date and band. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    row_number,
    trunc,
)

from basketlake.functions.aggregates import (
    exact_mean,
    mean_sort_key,
    ratio,
    sample_deviation,
)
from basketlake.functions.bands import size_band
from basketlake.operators.joins import lookup_join
from basketlake.operators.ranking import get_top_n, get_top_n_per_group
from basketlake.schemas import (
    DATE,
    INDEX,
    NAME,
    QUANTITY,
    SECTOR,
    SHARE_CLASS,
    TICKER,
    WEIGHT,
)

BAND = "classificacao_quantidade_teorica"
TOP_STOCKS = 20

_BAND_COUNT_COLUMNS = {
    "Baixa": "rows_baixa",
    "Média": "rows_media",
    "Alta": "rows_alta",
    "Muito Alta": "rows_muito_alta",
}


def with_band(df: DataFrame, quantity_col: str = QUANTITY) -> DataFrame:
    """Add each row's size band."""
    return df.withColumn(BAND, size_band(col(quantity_col)))


def preview(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first rows in a deterministic order: by date, ticker, then all other columns."""
    return get_top_n(
        history, [*dict.fromkeys([DATE, TICKER, *history.columns])], limit, "row_no"
    )


def summary_by_class(history: DataFrame, key: str = SHARE_CLASS) -> DataFrame:
    """Compute total and mean quantity and weight per share class. Nulls form their own group."""
    return history.groupBy(key).agg(
        F.sum(QUANTITY).alias(f"total_{QUANTITY}"),
        exact_mean(QUANTITY).alias(f"media_{QUANTITY}"),
        F.sum(WEIGHT).alias(f"total_{WEIGHT}"),
        exact_mean(WEIGHT).alias(f"media_{WEIGHT}"),
    )


def trading_dates(history: DataFrame) -> DataFrame:
    """Return the distinct trading dates in ascending order."""
    return history.select(DATE).dropna().distinct().orderBy(DATE)


def rows_per_day(history: DataFrame) -> DataFrame:
    """Count rows per trading date, and rank the dates chronologically and by descending count."""
    # The unpartitioned windows are safe because they process only one row per date.
    daily_counts = (
        history.dropna(subset=DATE).groupBy(DATE).agg(count("*").alias("row_count"))
    )
    return daily_counts.select(
        "*",
        row_number().over(Window.orderBy(DATE)).alias("date_no"),
        row_number().over(Window.orderBy(desc("row_count"), DATE)).alias("size_rank"),
    ).orderBy("size_rank")


def totals_by_stock(history: DataFrame) -> DataFrame:
    """Compute each ticker's day count, index count, date range and total theoretical quantity."""
    return history.groupBy(TICKER).agg(
        count_distinct(DATE).alias("days_present"),
        count_distinct(INDEX).alias("index_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.sum(QUANTITY).alias(f"total_{QUANTITY}"),
    )


def _mean_and_stddev_columns(*columns: str) -> list[Column]:
    return [
        agg_func(column).alias(f"{prefix}_{column}")
        for column in columns
        for prefix, agg_func in (("media", exact_mean), ("desvio", sample_deviation))
    ]


def compute_stats_with_sort_key(history: DataFrame, key: str = NAME) -> DataFrame:
    """Compute per-stock statistics with a ``sort_key`` for ordering by exact mean weight."""
    return (
        history.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            *_mean_and_stddev_columns(WEIGHT, QUANTITY),
            mean_sort_key(WEIGHT).alias("sort_key"),
        )
    )


def stock_stats(history: DataFrame, key: str = NAME) -> DataFrame:
    """Compute the mean and sample standard deviation of weight and quantity per non-null ``key``."""
    return compute_stats_with_sort_key(history, key).drop("sort_key")


def select_top_by_mean_weight(
    stats: DataFrame, limit: int = TOP_STOCKS, key: str = NAME
) -> DataFrame:
    """Select the rows from ``compute_stats_with_sort_key`` with the highest mean weight.

    Ties are broken by ``key``, and nulls sort last.
    """
    return get_top_n(stats, [desc("sort_key"), key], limit).drop("sort_key")


def top_stocks(
    history: DataFrame, limit: int = TOP_STOCKS, key: str = NAME
) -> DataFrame:
    """Return ranked statistics for the stocks with the highest mean weight."""
    return select_top_by_mean_weight(
        compute_stats_with_sort_key(history, key), limit, key
    )


def chart_data(top_stocks: DataFrame, key: str = NAME) -> DataFrame:
    """Convert ``top_stocks`` output to the labels, heights and error bars of a bar chart."""
    return top_stocks.select(
        "ranking",
        col(key).alias("label"),
        col(f"media_{WEIGHT}").alias("height"),
        col(f"desvio_{WEIGHT}").alias("error"),
    )


def top_stocks_per_index(history: DataFrame, limit: int = TOP_STOCKS) -> DataFrame:
    """Return the stocks with the highest exact mean weight in each index, grouped by name."""
    stats = (
        history.filter(col(NAME).isNotNull())
        .groupBy(INDEX, NAME)
        .agg(*_mean_and_stddev_columns(WEIGHT), mean_sort_key(WEIGHT).alias("sort_key"))
    )
    top_stocks = get_top_n_per_group(stats, [INDEX], [desc("sort_key"), NAME], limit)
    return top_stocks.select(
        INDEX, "ranking", NAME, f"media_{WEIGHT}", f"desvio_{WEIGHT}"
    )


def heavy_volatile_stocks(history: DataFrame) -> DataFrame:
    """Find stocks whose weight mean and standard deviation both exceed their index's averages."""
    stats = (
        history.filter(col(NAME).isNotNull())
        .groupBy(INDEX, NAME)
        .agg(
            exact_mean(WEIGHT).alias("mean_weight"),
            sample_deviation(WEIGHT).alias("weight_deviation"),
        )
        .filter(col("weight_deviation").isNotNull())
    )
    index_averages = stats.groupBy(INDEX).agg(
        avg("mean_weight").alias("index_mean_weight"),
        avg("weight_deviation").alias("index_mean_deviation"),
    )
    return lookup_join(stats, index_averages, [INDEX]).filter(
        (col("mean_weight") > col("index_mean_weight"))
        & (col("weight_deviation") > col("index_mean_deviation"))
    )


def monthly_band_rollup(history: DataFrame) -> DataFrame:
    """Roll up totals by month, sector and class, with size band counts pivoted into columns.

    ``detail_level`` is the number of those three columns that a row is grouped by.
    """
    dimensions = ("month_start", SECTOR, SHARE_CLASS)
    band_counts = [
        count_if(col(BAND) == band).alias(name)
        for band, name in _BAND_COUNT_COLUMNS.items()
    ]
    # Pre-aggregate per ticker, because a rollup duplicates its input once per grouping level.
    per_ticker = (
        with_band(history.withColumn("month_start", trunc(DATE, "month")))
        .groupBy(*dimensions, TICKER)
        .agg(
            F.sum(QUANTITY).alias("quantity"),
            F.sum(WEIGHT).alias("weight"),
            count(WEIGHT).alias("weights"),
            *band_counts,
        )
    )
    rolled_up = per_ticker.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("detail_level"),
        count_distinct(TICKER).alias("ticker_count"),
        F.sum("quantity").cast("decimal(28,0)").alias(f"total_{QUANTITY}"),
        ratio(F.sum("weight"), F.sum("weights")).alias(f"media_{WEIGHT}"),
        *(F.sum(name).alias(name) for name in _BAND_COUNT_COLUMNS.values()),
    )
    return rolled_up.select(*dict.fromkeys(["detail_level", *rolled_up.columns]))
