"""Jobs that refine and publish raw daily snapshots."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from basketlake.functions.days import padded_day_keys
from basketlake.operators import series
from basketlake.operators.joins import semi_join
from basketlake.operators.quality import refine_with_rejection_reasons
from basketlake.operators.refine import refine, refine_dated, with_index
from basketlake.operators.summaries import BAND, summary_by_class, with_band
from basketlake.schemas import DATE, DAY_KEYS, INDEX, REFINED_SCHEMA
from basketlake.session import cached, materialize
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.folders import Folder, collect_partitions, write_report
from basketlake.sources.layouts import REFINED_DAYS, REFINED_TABLE
from basketlake.sources.raw import read_all_days, read_day, read_partitions
from basketlake.sources.ticker_folders import write_by_ticker


def publish_day(
    spark: SparkSession,
    day_folder: str,
    refined: TableAddress,
    trade_date: datetime.date | None = None,
    index_code: str | None = None,
) -> Table:
    """Refine one raw day partition and overwrite that day in the published table.

    The day is parsed from the folder path, which is validated before anything is written.
    ``trade_date`` overrides the trading date derived from the path. ``index_code`` supplies the
    index for a feed whose files omit it; that day's other indexes are then left unchanged.
    """
    refined_df = refine(with_index(read_day(spark, day_folder), index_code), trade_date)
    table = Table.ensure(spark, refined, REFINED_TABLE)
    if index_code is None:
        table.overwrite(
            refined_df, collect_partitions(refined_df, table.keys), regroup=False
        )
    else:
        table.upsert(refined_df, [INDEX])
    return table


def publish_days(raw_snapshot: DataFrame, refined: TableAddress) -> Table:
    """Refine any number of raw days and overwrite those days in the published table."""
    table = Table.ensure(raw_snapshot.sparkSession, refined, REFINED_TABLE)
    refined_df = refine(raw_snapshot)
    table.overwrite(refined_df, collect_partitions(refined_df, DAY_KEYS))
    return table


def republish(
    raw: Folder, days: DataFrame, target_table: Table, index_code: str | None
) -> None:
    """Fully republish each day in ``days`` that has raw partitions."""
    # The raw partitions mes=2 and mes=02 map to the same published day.
    day = concat_ws("-", *padded_day_keys().values()).alias("day")
    partitions = semi_join(
        raw.partition_table().select("*", day), days.select(day), ["day"]
    )
    with cached(partitions):
        source_partitions = collect_partitions(partitions, DAY_KEYS)
        target_partitions = collect_partitions(
            partitions.withColumns(padded_day_keys()), DAY_KEYS
        )
    refined_df = refine(with_index(read_partitions(raw, source_partitions), index_code))
    if index_code is None:
        target_table.overwrite(refined_df, target_partitions)
    else:
        target_table.upsert(refined_df, [INDEX])


def backfill(spark: SparkSession, raw_root: str, output: str) -> Folder:
    """Refine all days under ``raw_root``, overwriting only those day partitions in the output."""
    folder = Folder(spark, output, REFINED_DAYS)
    folder.overwrite(refine(read_all_days(spark, raw_root)))
    return folder


def publish_day_by_ticker(spark: SparkSession, day_folder: str, output: str) -> None:
    """Refine one raw day into partitions by trading date and ticker, overwriting that date."""
    refined_df = refine(read_day(spark, day_folder))
    write_by_ticker(refined_df, output, collect_partitions(refined_df, [DATE]))


def refine_with_quarantine(
    raw_snapshot: DataFrame, output: str, quarantine: str
) -> tuple[Folder, Folder]:
    """Publish one valid row per index, ticker and date, and quarantine all other rows.

    Quarantined rows keep their raw text and get a rejection reason. Both outputs are partitioned
    by day and the input's days are overwritten in both, so reprocessing a corrected day also
    clears it from the quarantine.
    """
    validated = materialize(refine_with_rejection_reasons(raw_snapshot), "checked")
    days = collect_partitions(validated, DAY_KEYS)
    accepted = Folder(raw_snapshot.sparkSession, output, REFINED_DAYS)
    rejected = Folder.like(validated, quarantine, DAY_KEYS)
    accepted.overwrite_exactly(validated.filter(col("reason").isNull()), days)
    rejected.overwrite_exactly(validated.filter(col("reason").isNotNull()), days)
    return accepted, rejected


def enrich_new_days(
    raw_snapshot: DataFrame,
    refined_history: DataFrame,
    output: str,
    reports: str,
    period: int = 3,
) -> Folder:
    """Publish new days enriched with a size band, daily changes and a moving average.

    Window features are computed incrementally from the history. Totals per share class for the
    new rows are written to ``<reports>/summary_by_class``.
    """
    steps = (*series.DAILY_CHANGES, series.moving_mean(period))
    with cached(refine_dated(raw_snapshot)) as new_df:
        features_df = series.with_incremental_window_features(
            new_df, refined_history, *steps
        )
        feature_columns = features_df.columns[len(REFINED_SCHEMA) :]
        enriched = with_band(features_df).select(
            *REFINED_SCHEMA.names, BAND, *feature_columns
        )
        folder = Folder.like(enriched, output, DAY_KEYS)
        folder.overwrite(enriched)
        write_report(summary_by_class(new_df), reports, "summary_by_class")
    return folder
