"""Weight distribution within a snapshot and across the indexes that hold a ticker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from basketlake.functions.aggregates import ratio
from basketlake.operators.hot_groups import GroupSizes
from basketlake.operators.ordered_groups import (
    OrderedGroups,
    max_of,
    min_of,
    row_count,
    sum_of,
)
from basketlake.operators.positions import (
    repartition_by_series,
    held_positions,
    series_window,
    positions,
    weighted_positions,
)
from basketlake.schemas import (
    DATE,
    INDEX,
    QUANTITY,
    SECTOR,
    SECTOR_WEIGHT,
    SNAPSHOT_KEYS,
    TICKER,
    WEIGHT,
)

_TICKER_DAY_KEYS = (TICKER, DATE)


def _order_by_weight_desc(members: DataFrame, history: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        members, SNAPSHOT_KEYS, [desc("weight"), TICKER], sized_by=history
    )


def weight_ranking(history: DataFrame) -> DataFrame:
    """Compute each member's weight rank, cumulative weight and rank gain since its previous row."""
    ranked = (
        _order_by_weight_desc(weighted_positions(history), history)
        .running(weight_rank=row_count(), running_weight=sum_of(col("weight")))
        .rows()
        .withColumn("weight_rank", col("weight_rank").cast("int"))
    )
    rank_gain = lag("weight_rank").over(series_window()) - col("weight_rank")
    return ranked.withColumn("places_gained", rank_gain)


def index_concentration(history: DataFrame) -> DataFrame:
    """Compute each snapshot's top-1 and top-5 weight shares and its Herfindahl index."""
    ranked = (
        _order_by_weight_desc(held_positions(history), history)
        .running(place=row_count())
        .rows()
    )
    weight = col("weight")
    total = F.sum("weight").cast("double")
    herfindahl = F.sum(weight.cast("double") ** 2) / total**2
    effective_members = greatest(least(1 / herfindahl, count("*")), lit(1.0))
    return ranked.groupBy(*SNAPSHOT_KEYS).agg(
        count("*").alias("member_count"),
        ratio(F.max(weight), total).alias("top1_share"),
        ratio(F.sum(when(col("place") <= 5, weight)), total).alias("top5_share"),
        herfindahl.alias("herfindahl"),
        effective_members.alias("effective_members"),
    )


def capped_weights(history: DataFrame, cap: float = 20.0) -> DataFrame:
    """Normalize each snapshot to 100, capping weights at the larger of ``cap`` and 100 / members.

    If the top k members were capped, the rest would need the scale factor
    (100 - k * cap) / their total weight. The correct factor is the maximum over all k, so no
    iterative redistribution is needed.
    """
    weight = col("weight")
    effective_cap = greatest(lit(float(cap)), 100 / col("members"))
    remaining_weight = col("total") - col("down_to_here") + weight
    scale_factor = ratio(100 - (col("place") - 1) * effective_cap, remaining_weight)
    ranked = (
        _order_by_weight_desc(held_positions(history), history)
        .running(place=row_count(), down_to_here=sum_of(weight))
        .totals(members=row_count(), total=sum_of(weight))
        .totals(factor=max_of(scale_factor))
        .rows()
    )
    capped_weight = when(col("members") * cap <= 100, effective_cap).otherwise(
        least(effective_cap, weight * col("factor"))
    )
    return ranked.select(
        *SNAPSHOT_KEYS, TICKER, "weight", capped_weight.alias("capped_weight")
    )


def sector_weights(history: DataFrame) -> DataFrame:
    """Sum weights per snapshot and sector, and compare with the reported and previous totals."""
    return GroupSizes.of(history, [INDEX, SECTOR]).summarize(
        history, _aggregate_sectors
    )


def _aggregate_sectors(history: DataFrame) -> DataFrame:
    sectors = (
        history.distinct()
        .groupBy(*SNAPSHOT_KEYS, SECTOR)
        .agg(
            count("*").alias("member_count"),
            F.sum(WEIGHT).alias("sector_weight"),
            F.max(SECTOR_WEIGHT).alias("reported_weight"),
        )
    )
    weight = col("sector_weight")
    prev_weight = lag(weight).over(Window.partitionBy(INDEX, SECTOR).orderBy(DATE))
    return sectors.select(
        "*",
        (weight - col("reported_weight")).alias("reported_difference"),
        (weight - prev_weight).alias("weight_change"),
    )


def _rank_holders(
    holders: DataFrame, order_by: Sequence[Column | str], history: DataFrame
) -> OrderedGroups:
    """Add the row number (``place``) and ``holder_count`` within each ticker and date."""
    groups = OrderedGroups.of(
        holders, _TICKER_DAY_KEYS, [*order_by, INDEX], sized_by=history
    )
    return groups.running(place=row_count()).totals(holder_count=row_count())


def _value_at_median_rows(value: Column) -> Column:
    """Return ``value`` for the one or two median rows of the ranked holders, and null otherwise."""
    return when(F.abs(2 * col("place") - col("holder_count") - 1) <= 1, value)


def ticker_index_exposure(history: DataFrame) -> DataFrame:
    """Rank the indexes holding each ticker by weight, and compute their excess over the median."""
    weight = col("weight")
    # The running maximum picks the first row tied with the current weight, so ties share a rank.
    rank_key = struct(-weight, (-col("place")).alias("negated_place"))
    holders = (
        _rank_holders(weighted_positions(history), [weight.desc()], history)
        .running(first_of_tie=max_of(rank_key))
        .totals(
            lower=min_of(_value_at_median_rows(weight)),
            upper=max_of(_value_at_median_rows(weight)),
        )
        .rows()
    )
    median = ((col("lower") + col("upper")) / 2).cast("decimal(19,4)")
    return holders.select(
        *_TICKER_DAY_KEYS,
        INDEX,
        weight,
        "holder_count",
        (-col("first_of_tie.negated_place")).alias("holder_rank"),
        median.alias("median_weight"),
        (weight - median).alias("excess_weight"),
    )


def quantity_events(history: DataFrame) -> DataFrame:
    """Detect splits, issues and buybacks: dates when a ticker's quantity changed in most indexes."""
    quantity = col("quantity")
    prev_quantity = lag("quantity").over(series_window())
    quantity_ratios = positions(
        repartition_by_series(history.filter(col(QUANTITY) > 0))
    ).select(
        *_TICKER_DAY_KEYS,
        INDEX,
        ratio(quantity, prev_quantity).alias("ratio"),
        (quantity != prev_quantity).alias("changed"),
    )
    return (
        _rank_holders(quantity_ratios.dropna(subset="ratio"), ["ratio"], history)
        .rows()
        .groupBy(*_TICKER_DAY_KEYS)
        .agg(
            count("*").alias("indexes_compared"),
            count_if("changed").alias("indexes_changed"),
            avg(_value_at_median_rows(col("ratio"))).alias("median_ratio"),
        )
        .filter(2 * col("indexes_changed") > col("indexes_compared"))
    )
