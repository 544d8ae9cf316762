"""Index membership over time: entries, exits, spells, turnover and point-in-time compositions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from basketlake.functions.aggregates import exact_mean
from basketlake.operators.joins import lookup_join
from basketlake.operators.positions import (
    index_window,
    series_window,
    positions,
    join_snapshots,
    snapshot_calendar,
)
from basketlake.schemas import DATE, INDEX, SERIES_KEYS, SNAPSHOT_KEYS, TICKER


def _positions_with_calendar(history: DataFrame) -> DataFrame:
    return lookup_join(positions(history), snapshot_calendar(history), SNAPSHOT_KEYS)


def membership_changes(history: DataFrame) -> DataFrame:
    """Return the tickers that entered or left each index between consecutive snapshots."""
    with_adjacent_dates = positions(history).withColumns(
        {
            "last_seen": lag(DATE).over(series_window()),
            "next_seen": lead(DATE).over(series_window()),
        }
    )
    # A ticker present on both the previous and the next day cannot have entered or left.
    candidates = with_adjacent_dates.filter(
        ~datediff("next_seen", "last_seen").eqNullSafe(2)
    )
    entry_label = when(~col("last_seen").eqNullSafe(col("previous_date")), "entered")
    exit_label = when(~col("next_seen").eqNullSafe(col("next_date")), "left")
    events = stack(
        lit(2), DATE, "previous_date", entry_label, "next_date", DATE, exit_label
    )
    return (
        lookup_join(candidates, snapshot_calendar(history), SNAPSHOT_KEYS)
        .select(
            *SERIES_KEYS, "weight", events.alias(DATE, "previous_date", "change_kind")
        )
        .dropna(subset="change_kind")
        .select(*SNAPSHOT_KEYS, TICKER, "previous_date", "change_kind", "weight")
    )


def index_turnover(history: DataFrame) -> DataFrame:
    """Compute the weight turnover between consecutive snapshots, in percentage points.

    With no retained tickers, the full weight of both snapshots would turn over. Each retained
    ticker offsets part of that, so turnover follows from per-snapshot sums without a self-join.
    """
    weight = zeroifnull("weight")
    prev_weight = lag(weight).over(series_window())
    transitions = positions(history).select(
        *SNAPSHOT_KEYS,
        F.abs(weight).alias("size"),
        lag(DATE).over(series_window()).alias("last_seen"),
        (F.abs(weight) + F.abs(prev_weight) - F.abs(weight - prev_weight)).alias(
            "spared"
        ),
    )
    totals_by_last_seen = transitions.groupBy(*SNAPSHOT_KEYS, "last_seen").agg(
        count("*").alias("members"),
        F.sum("size").alias("size"),
        F.sum("spared").alias("spared"),
    )
    snapshots = totals_by_last_seen.groupBy(*SNAPSHOT_KEYS).agg(
        F.sum("members").alias("members"),
        F.sum("size").alias("size"),
        F.max(struct("last_seen", "members", "spared")).alias("freshest"),
    )
    prev_snapshot = lag(struct(DATE, "members", "size")).over(index_window())
    retained = when(col("freshest.last_seen") == col("previous")[DATE], col("freshest"))
    retained_count = zeroifnull(retained["members"])
    two_way_turnover = (
        col("size") + col("previous.size") - zeroifnull(retained["spared"])
    )
    return (
        snapshots.withColumn("previous", prev_snapshot)
        .dropna(subset="previous")
        .select(
            *SNAPSHOT_KEYS,
            col("previous")[DATE].alias("previous_date"),
            (two_way_turnover / 2).cast("decimal(28,4)").alias("turnover"),
            (col("members") - retained_count).alias("entered_count"),
            (col("previous.members") - retained_count).alias("left_count"),
            retained_count.alias("kept_count"),
        )
    )


def membership_spells(history: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which an index holds a ticker."""
    spell_id = col("snapshot_no") - row_number().over(series_window())
    return (
        _positions_with_calendar(history)
        .withColumn("spell", spell_id)
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            count("*").alias("snapshot_count"),
            (datediff(F.max(DATE), F.min(DATE)) + 1).alias("calendar_days"),
            exact_mean("weight").alias("mean_weight"),
            bool_or(col("next_date").isNull()).alias("is_current"),
        )
        .drop("spell")
    )


def calendar_fill(history: DataFrame) -> DataFrame:
    """Forward-fill each snapshot's positions over every calendar day until the next snapshot."""
    last_day = coalesce(date_sub("next_date", 1), col(DATE))
    day_offsets = explode(sequence(lit(0), datediff(last_day, DATE)))
    return (
        _positions_with_calendar(history)
        .withColumn("age", day_offsets)
        .select(
            INDEX,
            date_add(DATE, col("age")).alias("calendar_date"),
            TICKER,
            col(DATE).alias("source_date"),
            "weight",
            "quantity",
            (col("age") > 0).alias("is_filled"),
        )
    )


def portfolio_as_of(history: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """Return the rows of every index's latest snapshot on or before each of ``dates``."""
    as_of_structs = [
        struct(
            lit(as_of).alias("as_of_date"),
            F.max(when(col(DATE) <= as_of, col(DATE))).alias(DATE),
        )
        for as_of in sorted(set(dates))
    ]
    snapshot_dates = (
        history.groupBy(INDEX).agg(inline(array(*as_of_structs))).dropna(subset=DATE)
    )
    age_days = datediff("as_of_date", DATE).alias("age_days")
    return join_snapshots(history, snapshot_dates).select(
        "as_of_date", *history.columns, age_days
    )
