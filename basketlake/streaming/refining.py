"""Streaming queries that refine raw data as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlake.jobs.refining import republish
from basketlake.operators import uploads
from basketlake.operators.joins import lookup_join
from basketlake.operators.refine import refine_dated
from basketlake.schemas import DATE, DAY_KEYS, INDEX, REFINED_SCHEMA, SNAPSHOT_KEYS
from basketlake.session import cached
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.folders import Folder, collect_partitions
from basketlake.sources.inputs import stream_input
from basketlake.sources.layouts import RAW_TABLE, REFINED_TABLE
from basketlake.streaming.batches import write_journal_batch, start
from basketlake.streaming.layers import LayeredTable


def refine_arriving_files(
    raw_files: DataFrame,
    refined: TableAddress,
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish uploads as they arrive; a re-uploaded object replaces its previous rows.

    Uploads are journaled by day in ``<work_dir>/uploads``, and each affected partition is rebuilt
    in full from the journal. Invalid uploads are logged in ``<work_dir>/ignored_files``.
    """
    table = Table.ensure(raw_files.sparkSession, refined, REFINED_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_journal_batch(
                uploads.filter_invalid_uploads(batch_df),
                batch_id,
                f"{work_dir}/ignored_files",
            )
            journal = write_journal_batch(
                uploads.filter_valid_uploads(batch_df),
                batch_id,
                f"{work_dir}/uploads",
                DAY_KEYS,
            )
            affected_days = collect_partitions(
                uploads.filter_valid_uploads(batch_df), DAY_KEYS
            )
        table.overwrite(
            uploads.refine_members(
                uploads.get_latest_uploads(journal.read(affected_days))
            ),
            affected_days,
        )

    return start(
        uploads.validate_uploads(raw_files),
        process_batch,
        table.location,
        work_dir,
        interval,
    )


def follow_raw_folders(
    spark: SparkSession,
    raw_root: str,
    refined: TableAddress,
    work_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    index_code: str | None = None,
) -> StreamingQuery:
    """Monitor the raw table and republish a daily partition whenever it receives a new file.

    A batch may contain a partial day, so it is only used to identify partitions to read in full.
    Files overwritten in place are not detected; use ``publish_announced_days`` for such producers.
    ``index_code`` sets the index for a feed whose files omit it, leaving other indexes unchanged.
    """
    raw_folder = Folder(spark, raw_root, RAW_TABLE)
    table = Table.ensure(spark, refined, REFINED_TABLE)

    def process_batch(affected_days_df: DataFrame, _batch_id: int) -> None:
        republish(raw_folder, affected_days_df, table, index_code)

    # Missing files are safe to skip: their replacements arrive in a later batch.
    stream_df = stream_input(
        spark, "raw_snapshot", raw_root, files_per_batch, skip_missing=True
    )
    return start(
        stream_df.select(*DAY_KEYS), process_batch, table.location, work_dir, interval
    )


def serve_current_portfolios(
    raw_snapshot: DataFrame, output: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a serving table with the latest snapshot of each index.

    Each batch appends a layer of its own size. Read the table with ``current_portfolios``.
    """
    serving_table = _open_portfolios_table(raw_snapshot.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            serving_table.add(batch_df, batch_id)

    return start(refine_dated(raw_snapshot), process_batch, output, work_dir, interval)


def current_portfolios(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by ``serve_current_portfolios``."""
    return _open_portfolios_table(spark, output).read()


def _open_portfolios_table(spark: SparkSession, location: str) -> LayeredTable:
    def get_latest_snapshots(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, df.groupBy(INDEX).agg(F.max(DATE).alias(DATE)), SNAPSHOT_KEYS
        )

    return LayeredTable(spark, location, REFINED_SCHEMA, get_latest_snapshots)
