"""Analysis jobs that persist results for dashboards, charts and later runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, trunc

from basketlake.functions.days import day_keys_from_date
from basketlake.jobs.landing import land_payloads
from basketlake.jobs.publishing import export_csv_days
from basketlake.jobs.refining import publish_days
from basketlake.operators import exports, summaries
from basketlake.operators.moments import daily_moments, merge_moments
from basketlake.operators.sketches import (
    build_daily_member_sketches,
    estimate_distinct_members,
)
from basketlake.operators.tickers import build_attribute_history
from basketlake.schemas import DATE, DAY_KEYS, NAME, QUANTITY, WEIGHT
from basketlake.session import cached
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.csv_files import read_export
from basketlake.sources.folders import Folder, collect_partitions, write_report
from basketlake.sources.layouts import Layout


def analyse_stocks(refined_history: DataFrame, reports: str) -> DataFrame:
    """Return the top 20 stocks by mean weight and write the supporting reports.

    Writes ``trading_dates``, ``rows_per_day``, ``stock_stats``, ``top_stocks`` and
    ``chart_data`` under ``reports``.
    """
    counts_df = write_report(
        summaries.rows_per_day(refined_history), reports, "rows_per_day"
    )
    write_report(summaries.trading_dates(counts_df), reports, "trading_dates")
    with cached(summaries.compute_stats_with_sort_key(refined_history)) as stats_df:
        write_report(stats_df.drop("sort_key"), reports, "stock_stats")
        top_df = write_report(
            summaries.select_top_by_mean_weight(stats_df), reports, "top_stocks"
        )
    write_report(summaries.chart_data(top_df), reports, "chart_data")
    return top_df


def _analyse_parsed(parsed_df: DataFrame, reports: str) -> DataFrame:
    """Run the stock analysis, caching the input so that its two scans parse the text only once."""
    with cached(parsed_df.select(DATE, NAME, WEIGHT, QUANTITY)) as cached_df:
        return analyse_stocks(cached_df, reports)


def analyse_csv_files(
    spark: SparkSession,
    export: str,
    reports: str,
    rename: dict[str, str] | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Run the stock analysis on a CSV file or folder exported from the published table.

    ``rename`` maps source column names to published names. Set ``splittable`` only if no value
    contains a line break; it lets multiple tasks read one large file in parallel.
    """
    return _analyse_parsed(read_export(spark, export, rename, splittable), reports)


def analyse_exports(export_lines: DataFrame, reports: str) -> DataFrame:
    """Run the stock analysis on CSV export lines, quarantining malformed lines."""
    return _analyse_parsed(scan_exports(export_lines, reports), reports)


def scan_exports(export_lines: DataFrame, reports: str) -> DataFrame:
    """Parse lines into published rows, writing malformed ones to ``<reports>/rejected_lines``."""
    write_report(exports.rejected_lines(export_lines), reports, "rejected_lines")
    return exports.parse_export_lines(export_lines)


def land_publish_and_analyse(
    payloads: DataFrame,
    raw: TableAddress,
    refined: TableAddress,
    export: str,
    reports: str,
) -> DataFrame:
    """Run the full pipeline: land responses, publish, export to CSV and rank the top 20 stocks.

    Every stage is idempotent, so an interrupted pipeline can simply be rerun.
    Only the days in these payloads are exported; the ranking reads the published Parquet files.
    """
    raw_table = land_payloads(payloads, raw, reports)
    partitions = collect_partitions(
        payloads.withColumns(day_keys_from_date(col("captured_at"))), DAY_KEYS
    )
    refined_table = publish_days(raw_table.read(partitions), refined)
    export_csv_days(refined_table.read(partitions), export)
    return analyse_stocks(
        refined_table.read().withColumn(NAME, nullif(NAME, lit(""))), reports
    )


def publish_ticker_master(refined_history: DataFrame, master: TableAddress) -> Table:
    """Publish the validity periods of each ticker's name, share class and sector as a table."""
    periods_df = build_attribute_history(refined_history)
    table = Table.ensure(periods_df.sparkSession, master, Layout(periods_df.schema))
    table.replace(periods_df)
    return table


def update_stock_stats(refined_history: DataFrame, work_dir: str) -> DataFrame:
    """Upsert complete dates into the per-stock statistics without rescanning other dates' rows.

    Pass the full history on the first run, then only new or corrected dates. State is stored in
    ``<work_dir>/daily_moments`` and the result in ``<work_dir>/stock_stats``.
    """
    state_df = _overwrite_dates(
        daily_moments(refined_history), f"{work_dir}/daily_moments"
    )
    return write_report(merge_moments(state_df), work_dir, "stock_stats")


def update_member_estimates(refined_history: DataFrame, work_dir: str) -> DataFrame:
    """Upsert daily sketches, then estimate distinct member counts from all stored sketches."""
    sketches_df = build_daily_member_sketches(refined_history)
    return estimate_distinct_members(
        _overwrite_dates(sketches_df, f"{work_dir}/daily_sketches")
    )


def _overwrite_dates(daily_summaries_df: DataFrame, location: str) -> DataFrame:
    """Upsert summaries by date and return all stored rows. They are small, so partition by month."""
    with_month_df = daily_summaries_df.withColumn("month", trunc(DATE, "month"))
    folder = Folder.like(with_month_df, location, ["month"])
    folder.upsert(with_month_df, [DATE])
    return folder.read().drop("month")
