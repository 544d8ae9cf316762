"""Pairwise correlation of weight changes between the members of an index.

The result is one matrix per index. A self-join on each snapshot would produce one row per pair
and day, and skew a large index onto a few tasks. Instead, the matrix is split into fixed-size
tiles, and each tile is computed in a single task with a few matrix multiplications.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from basketlake.operators.hot_groups import estimate_task_count
from basketlake.operators.joins import lookup_join
from basketlake.operators.trends import compute_weight_changes
from basketlake.schemas import DATE, INDEX, SERIES_KEYS, TICKER
from basketlake.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

_RESULT_SCHEMA = f"{INDEX} string, ticker_a string, ticker_b string, common_days bigint, correlation double"


def member_correlation(
    history: DataFrame, min_common_days: int = 20, tile_members: int = 512
) -> DataFrame:
    """Compute the Pearson correlation of weight changes for member pairs with enough common days."""
    spark = history.sparkSession
    change_thousandths = (col("weight_change") * 1000).cast("long")
    change = struct(unix_date(DATE).alias("day"), change_thousandths.alias("size"))
    series = materialize(
        compute_weight_changes(history)
        .groupBy(*SERIES_KEYS)
        .agg(collect_list(change).alias("changes"), count("*").alias("days"))
        .filter(col("days") >= min_common_days),
        "changes",
    )
    block_counts = series.groupBy(INDEX).agg(
        ceil(count("*") / tile_members).alias("blocks"), F.sum("days").alias("entries")
    )
    num_tiled_entries = (
        block_counts.agg(F.sum(col("blocks") * col("entries"))).first()[0] or 0
    )
    tile_keys = (INDEX, "row_block", "column_block")
    tiled_series = (
        lookup_join(series, block_counts.hint("shuffle_hash"), [INDEX])
        .withColumn("block", pmod(xxhash64(TICKER), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("row_block", least("block", "other"))
        .withColumn("column_block", greatest("block", "other"))
        .select(*tile_keys, "block", TICKER, "changes")
    )
    # A tile's output is far larger than its input, so small partitions must not be coalesced.
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_task_count(spark, num_tiled_entries)
    )
    tiles = tiled_series.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
    pairs = tiles.applyInArrow(
        lambda tile: _correlate_tile(tile, min_common_days), _RESULT_SCHEMA
    )
    return pairs.withColumns(
        {
            "ticker_a": least("ticker_a", "ticker_b"),
            "ticker_b": greatest("ticker_a", "ticker_b"),
        }
    )


def _change_matrix(changes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a member-by-day matrix of weight changes and a mask of the observed entries."""
    entries = changes.flatten()
    member_idx = changes.value_parent_indices().to_numpy()
    days, day_idx = np.unique(entries.field("day").to_numpy(), return_inverse=True)
    values = np.zeros((len(changes), len(days)), np.int64)
    observed = np.zeros(values.shape, bool)
    values[member_idx, day_idx] = entries.field("size").to_numpy()
    observed[member_idx, day_idx] = True
    return values, observed


def _centre_on_median(values: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Subtract each member's median change to avoid precision loss in the sums of squares."""
    medians = np.nanmedian(np.where(observed, values, np.nan), axis=1, keepdims=True)
    return np.where(observed, values - medians.astype(np.int64), 0).astype(np.float64)


def _dense_ranks(values: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Dense-rank each member's changes. Ranks preserve ties and are small enough to sum exactly."""
    order = values.argsort(axis=1)
    sorted_values = np.take_along_axis(values, order, axis=1)
    ranks = np.zeros(values.shape)
    np.put_along_axis(
        ranks, order[:, 1:], (np.diff(sorted_values) != 0).cumsum(axis=1), axis=1
    )
    return ranks * observed


def _pairwise_scaled_variance(
    values: np.ndarray, other_mask: np.ndarray, common_days: np.ndarray
) -> np.ndarray:
    """Compute each member's variance over each pair's common days, times ``common_days`` squared."""
    sums = (values @ other_mask.T).astype(np.longdouble)
    return common_days * ((values * values) @ other_mask.T) - sums * sums


def _correlate_tile(tile: pa.Table, min_common_days: int) -> pa.Table:
    values, observed = _change_matrix(tile["changes"].combine_chunks())
    centred = _centre_on_median(values, observed)
    ranks = _dense_ranks(values, observed)
    block_ids = tile["block"].to_numpy()
    row_block = tile["row_block"][0].as_py()
    column_block = tile["column_block"][0].as_py()
    rows = np.flatnonzero(block_ids == row_block)
    columns = np.flatnonzero(block_ids == column_block)
    x, y = centred[rows], centred[columns]
    x_mask = observed[rows].astype(np.float64)
    y_mask = observed[columns].astype(np.float64)

    common_days = (x_mask @ y_mask.T).astype(np.longdouble)
    covariance = common_days * (x @ y.T) - (x @ y_mask.T).astype(np.longdouble) * (
        x_mask @ y.T
    )
    variance_product = (
        _pairwise_scaled_variance(x, y_mask, common_days)
        * _pairwise_scaled_variance(y, x_mask, common_days.T).T
    )
    has_zero_variance = (
        _pairwise_scaled_variance(ranks[rows], y_mask, common_days)
        * _pairwise_scaled_variance(ranks[columns], x_mask, common_days.T).T
        == 0
    )

    has_enough_days = common_days >= min_common_days
    pairs = np.nonzero(
        np.triu(has_enough_days, 1) if row_block == column_block else has_enough_days
    )
    correlation = (
        covariance[pairs] / np.sqrt(variance_product[pairs].clip(min=1))
    ).astype(np.float64)
    return pa.table(
        {
            INDEX: tile[INDEX].take(rows[pairs[0]]),
            "ticker_a": tile[TICKER].take(rows[pairs[0]]),
            "ticker_b": tile[TICKER].take(columns[pairs[1]]),
            "common_days": common_days[pairs].astype(np.int64),
            "correlation": pa.array(
                correlation.clip(-1, 1), mask=has_zero_variance[pairs]
            ),
        }
    )
