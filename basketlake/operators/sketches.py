"""Approximate aggregations using mergeable sketches whose size does not grow with the table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from basketlake.schemas import (
    DATE,
    INDEX,
    QUANTITY,
    SECTOR,
    SHARE_CLASS,
    TICKER,
    WEIGHT,
)

# KLL rank error is about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000
# HLL relative error is about 0.8%, with sketches of at most 16 KB.
_DISTINCT_SKETCH_BITS = 14
# Top-k count error is at most 0.025% of the total row count.
_TRACKED_TICKERS = 10_000
_MERGE_GROUPS = 64


def estimate_weight_and_quantity_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate weight and quantity quantiles per share class. Each estimate is an observed value."""
    # Scale to integers, which fit a long exactly. Doubles would lose precision on large quantities.
    measures = {"weight": (WEIGHT, 1000), "quantity": (QUANTITY, 1)}
    sketch_aggs = [
        struct(
            lit(measure).alias("measure"),
            lit(scale).alias("scale"),
            count(column).alias("value_count"),
            kll_sketch_agg_bigint(
                (col(column) * scale).cast("long"), _QUANTILE_SKETCH_SIZE
            ).alias("sketch"),
        )
        for measure, (column, scale) in measures.items()
    ]
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    percentile_estimates = arrays_zip(lit(list(percentiles)), estimates)
    estimate = col("units").cast("decimal(19,0)") / col("scale")
    return (
        history.groupBy(SHARE_CLASS)
        .agg(inline(array(*sketch_aggs)))
        .filter(col("value_count") > 0)
        .select("*", inline(percentile_estimates).alias("percent_point", "units"))
        .select(
            SHARE_CLASS,
            "measure",
            "percent_point",
            "value_count",
            estimate.cast("decimal(21,3)").alias("estimate"),
        )
    )


def build_daily_member_sketches(history: DataFrame) -> DataFrame:
    """Build row counts and HLL sketches of tickers and index memberships per sector and date."""

    def build_hll_sketch(*columns: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(xxhash64(*columns), _DISTINCT_SKETCH_BITS)

    return (
        history.filter(col(TICKER).isNotNull())
        .groupBy(SECTOR, DATE)
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch(TICKER).alias("tickers"),
            build_hll_sketch(INDEX, TICKER).alias("memberships"),
        )
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ticker and membership counts per sector and month.

    Rows with a null ``month_start`` hold each sector's counts across all months.
    """
    periods = explode(array(trunc(DATE, "month"), lit(None)))
    return (
        sketches.withColumn("month_start", periods)
        .groupBy(SECTOR, "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_estimate"),
            hll_sketch_estimate(hll_union_agg("memberships")).alias(
                "membership_estimate"
            ),
        )
    )


def find_widely_held_stocks(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all tickers with at least ``min_share`` of the rows (heavy hitters) in a single pass.

    The result may include false positives just below ``min_share``. Partial sketches are merged
    in two stages, so that no single task has to merge them all.
    """
    threshold = min_share - 3.5 / _TRACKED_TICKERS
    if threshold < 1 / _TRACKED_TICKERS:
        raise ValueError(f"A share of {min_share} is too small for the sketch to tell")
    max_tracked = lit(_TRACKED_TICKERS)
    top_k = lit(math.ceil(1 / threshold))
    tickers = history.select(TICKER).filter(col(TICKER).isNotNull())
    merged = (
        tickers.withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(
            call_function("approx_top_k_accumulate", col(TICKER), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
    )
    estimates = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return merged.select(estimates.alias(TICKER, "row_estimate"), "total_rows").filter(
        col("row_estimate") >= threshold * col("total_rows")
    )
