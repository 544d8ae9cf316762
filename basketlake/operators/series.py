"""Window features that compare each published row with the preceding rows in its series.

All rows are kept, including duplicates. Each series is ordered by date and then by all other
columns, so results do not depend on storage order.
"""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lag, lit

from basketlake.functions.aggregates import ratio
from basketlake.operators.joins import lookup_join, anti_join
from basketlake.operators.ordered_groups import OrderedGroups
from basketlake.operators.ranking import get_top_n_per_group
from basketlake.schemas import DATE, QUANTITY, SERIES_KEYS, SNAPSHOT_KEYS, WEIGHT
from basketlake.session import materialize

_LOOKBACK_PERIOD = datetime.timedelta(days=7)


@dataclass(frozen=True)
class WindowFeature:
    """Columns computed from the current row and at most ``depth`` preceding rows."""

    depth: int
    columns: Callable[[WindowSpec], dict[str, Column]]


def previous_values(columns: Sequence[str] = (QUANTITY, WEIGHT)) -> WindowFeature:
    """Define ``<column>_anterior`` as the previous row's value, even if it is null."""
    return WindowFeature(
        1, lambda window: {f"{c}_anterior": lag(c).over(window) for c in columns}
    )


def differences(columns: Sequence[str] = (QUANTITY, WEIGHT)) -> WindowFeature:
    """Define ``variacao_<column>`` as the current value minus the previous row's value."""
    return WindowFeature(
        1,
        lambda window: {f"variacao_{c}": col(c) - lag(c).over(window) for c in columns},
    )


def observation_gap(date: str = DATE) -> WindowFeature:
    """Define ``intervalo`` as calendar days since the previous row (3 from Friday to Monday)."""
    return WindowFeature(
        1, lambda window: {"intervalo": datediff(date, lag(date).over(window))}
    )


def moving_mean(period: int = 3, column: str = QUANTITY) -> WindowFeature:
    """Define ``media_movel_<column>`` as the mean of the last ``period`` rows, ignoring nulls."""
    if period < 1:
        raise ValueError(f"The period must be at least 1, not {period}")

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - period, 0)
        total = F.sum(column).over(frame)
        count = F.count(column).over(frame)
        return {f"media_movel_{column}": ratio(total, count)}

    return WindowFeature(period - 1, build_columns)


DAILY_CHANGES = (previous_values(), differences(), observation_gap())


def with_window_features(
    df: DataFrame,
    *features: WindowFeature,
    keys: Sequence[str] = SERIES_KEYS,
    date: str = DATE,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the columns of all ``features``, which share one shuffle and one sort."""
    order = [date, *(column for column in df.columns if column not in (*keys, date))]

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: value
            for feature in features
            for name, value in feature.columns(window).items()
        }

    depth = max(feature.depth for feature in features)
    return (
        OrderedGroups.of(df, keys, order, sized_by)
        .look_back(depth, build_columns)
        .rows()
    )


def with_incremental_window_features(
    new_rows: DataFrame, published: DataFrame, *features: WindowFeature
) -> DataFrame:
    """Apply ``with_window_features`` to new snapshots that follow or replace published ones.

    Only the published rows needed for the lookback are sorted: everything from a week before the
    first new date onward, plus the latest older rows of the few series with too few rows that week.
    """
    first_date = new_rows.agg(F.min(DATE)).first()[0]
    if first_date is None:
        return with_window_features(new_rows, *features)
    depth = max(feature.depth for feature in features)
    date = col(DATE)
    recent = published.filter(
        (date >= first_date - _LOOKBACK_PERIOD) & (date < first_date)
    )
    unreplaced = anti_join(
        published.filter(date >= first_date), new_rows, SNAPSHOT_KEYS
    )

    covered_series = recent.groupBy(*SERIES_KEYS).count().filter(col("count") >= depth)
    uncovered_series = materialize(
        anti_join(
            new_rows.select(*SERIES_KEYS).distinct(), covered_series, SERIES_KEYS
        ),
        "series",
    )
    older = lookup_join(
        published.filter(date < first_date - _LOOKBACK_PERIOD),
        uncovered_series,
        SERIES_KEYS,
        "left_semi",
    )
    descending_order = [
        desc(column) for column in dict.fromkeys([DATE, *published.columns])
    ]
    latest_older = get_top_n_per_group(
        older, SERIES_KEYS, descending_order, depth
    ).select(published.columns)

    context = (
        materialize(latest_older, "older").unionByName(recent).unionByName(unreplaced)
    )
    combined = new_rows.withColumn("is_new", lit(True)).unionByName(
        context.withColumn("is_new", lit(False))
    )
    sampling_source = new_rows.unionByName(
        published.filter(date >= first_date - _LOOKBACK_PERIOD)
    )
    return (
        with_window_features(combined, *features, sized_by=sampling_source)
        .filter("is_new")
        .drop("is_new")
    )
