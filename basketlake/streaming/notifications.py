"""Streaming queries over object-created notifications."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from basketlake.functions.days import date_from_day_keys, day_keys_from_path
from basketlake.operators.joins import semi_join
from basketlake.operators.notifications import (
    OBJECT_KEYS,
    arrival_events,
    group_into_bursts,
    extract_folder_notifications,
    trigger_delays,
)
from basketlake.schemas import DAY_KEYS
from basketlake.session import cached
from basketlake.sources.folders import Folder, Partition, collect_partitions
from basketlake.streaming.batches import (
    DAY,
    filter_by_days,
    write_journal_batch,
    start,
    upsert_by_day,
    with_day,
)

BURST_GAP = datetime.timedelta(minutes=5)
NOTIFICATION_TIMEOUT = datetime.timedelta(hours=1)

_UNDATED_BUCKET_COUNT = 256


def fold_notification_bursts(
    notifications: DataFrame, output: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table with one refine request per burst of notifications for a folder.

    A session window would require a watermark and drop late notifications, which may merge two
    bursts. Instead, notifications are journaled by the date in their folder path, and bursts are
    recomputed for the folders in each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_with_partition_key(batch_df.distinct())) as events_df:
            journal = write_journal_batch(
                events_df, batch_id, f"{work_dir}/mentions", ["shelf"]
            )
            history_df = journal.read(collect_partitions(events_df, ["shelf"]))
            requests_df = _with_partition_key(
                group_into_bursts(
                    semi_join(history_df, events_df, ["folder"]), BURST_GAP
                )
            )
            Folder.like(requests_df, output, ["shelf"]).upsert(requests_df, ["folder"])

    return start(
        extract_folder_notifications(notifications),
        process_batch,
        output,
        work_dir,
        interval,
    )


def _with_partition_key(df: DataFrame) -> DataFrame:
    """Add the ``shelf`` partition key: the date in the folder path, or a hash bucket if it has none."""
    hash_bucket = concat(
        lit("undated-"), pmod(xxhash64("folder"), lit(_UNDATED_BUCKET_COUNT))
    )
    partition_key = coalesce(date_from_day_keys().cast("string"), hash_bucket)
    keyed_df = df.withColumns(day_keys_from_path(col("folder")))
    return keyed_df.withColumn("shelf", partition_key).drop(*DAY_KEYS)


def track_trigger_delays(
    raw_files: DataFrame,
    notifications: DataFrame,
    output: str,
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of all uploads and their notification delay, if notified within an hour.

    Each upload is written immediately and updated when its notification arrives. A stream-stream
    outer join would not emit unmatched uploads until the watermark advanced.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_day(batch_df, "at")) as events_df:
            journal = write_journal_batch(
                events_df, batch_id, f"{work_dir}/events", [DAY]
            )
            earliest_upload_date = (col("at") - lit(NOTIFICATION_TIMEOUT)).cast("date")
            affected_days_df = events_df.select(
                explode(array(earliest_upload_date, DAY)).alias(DAY)
            )
            affected_days = collect_partitions(affected_days_df, [DAY])
            history_df = journal.read(
                list({*affected_days, *map(_next_day_partition, affected_days)})
            )
            delays_df = trigger_delays(
                semi_join(history_df, events_df, OBJECT_KEYS), NOTIFICATION_TIMEOUT
            )
            updates_df = filter_by_days(with_day(delays_df, "landed_at"), affected_days)
            upsert_by_day(updates_df, output, "landed_at", ["file_id", "object_key"])

    return start(
        arrival_events(raw_files, notifications),
        process_batch,
        output,
        work_dir,
        interval,
    )


def _next_day_partition(day: Partition) -> Partition:
    return (str(datetime.date.fromisoformat(day[0]) + datetime.timedelta(days=1)),)
