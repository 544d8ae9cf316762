"""Ingestion of externally produced files whose schemas vary from file to file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlake.functions.days import day_keys_from_file_path
from basketlake.operators.refine import refine
from basketlake.schemas import DAY_KEYS, INDEX, RAW_SCHEMA
from basketlake.session import materialize, create_small_dataframe
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.csv_files import infer_export_layouts, read_by_layout
from basketlake.sources.filesystem import qualify_path
from basketlake.sources.folders import Folder, write_report
from basketlake.sources.foreign_files import (
    list_files_recursively,
    read_members_from_paths,
)
from basketlake.sources.layouts import REFINED_TABLE

_log = logging.getLogger(__name__)


def publish_feeds(
    spark: SparkSession, feeds: dict[str, str], refined: TableAddress
) -> Table:
    """Upsert single-index feeds into one table, replacing only the index-days they contain.

    ``feeds`` maps each feed's folder to its index. Raw Parquet files are stored under it in day
    partitions such as ``ano=2025/mes=02/dia=03``, and each file may have its own schema.
    Pass a single day partition's folder to publish only that day of the feed.
    """
    feed_rows = [
        (qualify_path(spark, folder), index) for folder, index in feeds.items()
    ]
    feeds_df = create_small_dataframe(spark, feed_rows, f"path string, {INDEX} string")
    return publish_listed_feeds(feeds_df, refined)


def publish_listed_feeds(feeds: DataFrame, refined: TableAddress) -> Table:
    """Like ``publish_feeds``, but take a DataFrame with a qualified ``path`` and index per feed.

    Folders are listed on executors and their files redistributed, so large feeds are read in
    parallel. A missing folder fails the job before anything is written. Files outside day
    partitions are skipped, and their count is logged.
    """
    folders_df = feeds.select("path", col(INDEX).alias("feed"))
    listing_df = (
        list_files_recursively(folders_df)
        .distinct()
        .withColumns(day_keys_from_file_path(col("path")))
    )
    files_df = materialize(listing_df, "feed-files")
    has_day_keys = col(DAY_KEYS[0]).isNotNull()
    if num_skipped := files_df.filter(~has_day_keys).count():
        _log.warning(
            "%d files of the feeds lie in no day folder and are not published",
            num_skipped,
        )
    raw_df = read_members_from_paths(files_df.filter(has_day_keys)).withColumn(
        INDEX, col("feed")
    )
    table = Table.ensure(feeds.sparkSession, refined, REFINED_TABLE)
    table.upsert(refine(raw_df.select(RAW_SCHEMA.names)), [INDEX])
    return table


def import_exports(
    spark: SparkSession,
    exports: str,
    output: str,
    reports: str,
    rename: dict[str, str] | None = None,
    splittable: bool = False,
) -> Folder:
    """Conform a folder of CSV exports to the published schema, using each file's own header.

    ``rename`` maps headers to published names; case and column order are ignored. Every record is
    written to ``output``, with ``absent_columns`` listing the columns its file lacks. Missing and
    unknown columns are reported per file in ``<reports>/export_layouts``. Set ``splittable`` only
    if no value contains a line break; it lets multiple tasks read one file in parallel.
    """
    layouts_df = materialize(infer_export_layouts(spark, exports, rename), "layouts")
    schema_report_df = layouts_df.select("path", "absent_columns", "unknown_columns")
    write_report(schema_report_df, reports, "export_layouts")
    records_df = read_by_layout(exports, layouts_df, splittable)
    folder = Folder.like(records_df, output)
    folder.replace(records_df)
    return folder
