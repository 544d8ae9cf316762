"""Repair jobs for the published history. Each is safe to interrupt and rerun."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from basketlake.functions.days import date_from_day_keys
from basketlake.operators.joins import lookup_join, anti_join
from basketlake.operators.refine import upgrade_legacy, with_trade_date
from basketlake.operators.standardize import standardize
from basketlake.schemas import DATE, DAY_KEYS, INDEX
from basketlake.session import materialize
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.filesystem import reads_from
from basketlake.sources.folders import (
    Partition,
    StagedCopy,
    collect_partitions,
    write_report,
)
from basketlake.sources.layouts import REFINED_TABLE, STANDARDIZED_TABLE

_CAPTURED_SNAPSHOT_KEYS = (INDEX, *DAY_KEYS)
_SNAPSHOT_COPY_KEYS = (*_CAPTURED_SNAPSHOT_KEYS, DATE)


def repair_misdated_rows(
    spark: SparkSession, refined: TableAddress, reports: str
) -> Table:
    """Reset misdated snapshots to their capture date and drop duplicates left by reruns.

    For each index and capture day, the copy with the latest trading date is kept. Affected days
    are identified from the partition paths, and no other day is read. The copies that were
    moved or removed are listed in ``<reports>/repaired_copies``.
    """
    table = Table.ensure(spark, refined, REFINED_TABLE)
    with table.writing():
        if days := collect_partitions(
            table.partition_table().filter(_is_misdated()), DAY_KEYS
        ):
            _repair_days(table, days, reports)
    return table


def _is_misdated() -> Column:
    return col(DATE) != date_from_day_keys()


def _repair_days(table: Table, days: list[Partition], reports: str) -> None:
    df = table.read(days)
    latest_date = F.max(DATE).over(Window.partitionBy(*_CAPTURED_SNAPSHOT_KEYS))
    action = when(col(DATE) < latest_date, "removed").when(_is_misdated(), "moved")
    row_counts = df.groupBy(*_SNAPSHOT_COPY_KEYS).agg(count("*").alias("row_count"))
    copies = materialize(
        row_counts.withColumn("action", action).dropna(subset="action"), "copies"
    )
    write_report(copies, reports, "repaired_copies")

    # Materialize the keys for an accurate size estimate, so a small set joins without a shuffle.
    removed = materialize(
        copies.filter(col("action") == "removed").select(*_SNAPSHOT_COPY_KEYS),
        "removed",
    )
    repaired = with_trade_date(
        lookup_join(df, removed, _SNAPSHOT_COPY_KEYS, "left_anti")
    )
    StagedCopy(table, repaired, whole=days).publish()


def merge_legacy_table(legacy_history: DataFrame, refined: TableAddress) -> Table:
    """Upgrade legacy snapshots to the current schema and insert those not yet published."""
    table = Table.ensure(legacy_history.sparkSession, refined, REFINED_TABLE)
    upgraded = upgrade_legacy(legacy_history)
    with table.writing():
        published = table.read(collect_partitions(upgraded, DAY_KEYS))
        missing = materialize(
            anti_join(upgraded, published, _CAPTURED_SNAPSHOT_KEYS), "missing"
        )
        if partitions := collect_partitions(missing, table.keys):
            # Stage the write: reruns would skip a partial snapshot left by an interrupted append.
            StagedCopy(table, table.read(partitions).unionByName(missing)).publish()
    return table


def publish_standardized(
    refined_history: DataFrame, standardized: TableAddress
) -> Table:
    """Publish a copy of the history with text normalized and missing descriptions filled in.

    Aggregations over this table do not split a stock by case, whitespace or Unicode form. The
    source history is never modified: a target location that contains its files is rejected.
    """
    if standardized.location and reads_from(refined_history, standardized.location):
        raise ValueError(
            f"{standardized.location} holds the history; choose a separate location"
        )
    table = Table.ensure(refined_history.sparkSession, standardized, STANDARDIZED_TABLE)
    table.overwrite(standardize(refined_history))
    return table
