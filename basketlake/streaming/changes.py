"""Incrementally compute day-over-day position changes from rows that may arrive out of order.

Each stored row includes the previous observation's date and values, and a small state table holds
the latest position per series. Together they provide every lag value preceding a batch's earliest
date, so a batch only processes its own series from that date onward and never scans older history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, isnull, lag, struct
from pyspark.sql.streaming import StreamingQuery

from basketlake.operators.joins import lookup_join, semi_join
from basketlake.operators.positions import series_window, positions
from basketlake.schemas import DATE, SERIES_KEYS
from basketlake.session import cached, materialize
from basketlake.sources.folders import Folder, collect_partitions
from basketlake.streaming.batches import start
from basketlake.streaming.layers import LayeredTable

_OBSERVATION = (DATE, "weight", "quantity")
_POSITION = (*SERIES_KEYS, *_OBSERVATION)


def track_daily_changes(
    refined_history: DataFrame, output: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each position's change from the previous observation in its series.

    A late row also updates the next row in its series. Only partitions with changes are rewritten.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(positions(batch_df).select(*_POSITION)) as incoming_df:
            state_path = f"{work_dir}/latest_positions"
            state_table = LayeredTable(
                batch_df.sparkSession,
                state_path,
                incoming_df.schema,
                _get_latest_observations,
            )
            min_date, has_null_dates = incoming_df.agg(
                F.min(DATE), bool_or(isnull(DATE))
            ).first()
            if min_date is not None:
                _update_changes(
                    incoming_df,
                    col(DATE) >= min_date,
                    has_null_dates,
                    output,
                    state_table.unmerged(),
                )
                state_table.add(incoming_df, batch_id)

    return start(refined_history, process_batch, output, work_dir, interval)


def _update_changes(
    incoming_df: DataFrame,
    date_filter: Column,
    has_null_dates: bool,
    output: str,
    latest_df: DataFrame,
) -> None:
    changes_table = Folder.like(_with_changes(incoming_df), output, [DATE])
    with changes_table.writing():
        affected_days = collect_partitions(
            changes_table.partition_table().filter(date_filter), [DATE]
        )
        existing_df = materialize(
            semi_join(changes_table.read(affected_days), incoming_df, SERIES_KEYS),
            "stored",
        )
        history_df = (
            existing_df.select(*_POSITION)
            .union(existing_df.select(*SERIES_KEYS, "previous.*").filter(~date_filter))
            .union(
                _get_latest_observations(semi_join(latest_df, incoming_df, SERIES_KEYS))
            )
        )
        if affected_days or has_null_dates:
            series_df = _merged(history_df.union(incoming_df))
        else:
            # Incoming positions are distinct and newer than all stored dates, so skip deduplicating them.
            series_df = _merged(history_df).union(incoming_df)
        recomputed_df = _with_changes(series_df).filter(date_filter)
        changes_table.upsert(
            lookup_join(recomputed_df, existing_df, changes_table.columns, "left_anti"),
            SERIES_KEYS,
        )


def _merged(sightings: DataFrame) -> DataFrame:
    """Deduplicate by series and date. Values only increase, so the max supersedes stale versions."""
    max_exprs = (F.max("weight").alias("weight"), F.max("quantity").alias("quantity"))
    return sightings.groupBy(*SERIES_KEYS, DATE).agg(*max_exprs)


def _get_latest_observations(sightings: DataFrame) -> DataFrame:
    latest_exprs = (
        F.max(struct(DATE, name))[name].alias(name) for name in ("weight", "quantity")
    )
    return sightings.groupBy(*SERIES_KEYS).agg(F.max(DATE).alias(DATE), *latest_exprs)


def _with_changes(series_df: DataFrame) -> DataFrame:
    previous = col("previous")
    return series_df.withColumn(
        "previous", lag(struct(*_OBSERVATION)).over(series_window())
    ).select(
        *_POSITION,
        (col("weight") - previous["weight"]).alias("weight_change"),
        (col("quantity") - previous["quantity"]).alias("quantity_change"),
        datediff(DATE, previous[DATE]).alias("gap_days"),
        previous,
    )
