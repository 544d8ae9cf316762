"""Helpers for running a stream as micro-batches that may be replayed after a failure."""

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from basketlake.session import scratch_scope
from basketlake.sources.folders import Folder, Partition
from basketlake.sources.leases import Lease

BATCH_ID = "batch_id"
DAY = "day"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target_path: str,
    work_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given.

    The query holds the lease on ``target_path`` until it terminates, so concurrent writes from
    other streams or jobs are rejected, whether in this process or another.
    """
    spark = stream_df.sparkSession

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with lease.acting(), scratch_scope(spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as stack:
        lease = stack.enter_context(closing(Lease(spark, target_path)))
        query = (
            stream_df.writeStream.queryName(f"writer of {target_path}")
            .outputMode("update")
            .foreachBatch(process_batch_with_cleanup)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        threading.Thread(
            target=_hold_until_termination, args=(query, stack.pop_all()), daemon=True
        ).start()
    return query


def _hold_until_termination(query: StreamingQuery, held: ExitStack) -> None:
    # Safe to suppress: the failure is also raised to the caller that awaits the query.
    with held, suppress(StreamingQueryException):
        query.awaitTermination()


def write_journal_batch(
    df: DataFrame, batch_id: int, location: str, partition_keys: Sequence[str] = ()
) -> Folder:
    """Write a batch to a journal partitioned by ``partition_keys`` and then by batch ID.

    The write is idempotent: a replayed batch overwrites its own files, so rows are stored once.
    """
    entries_df = df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
    journal = Folder.like(entries_df, location, [*partition_keys, BATCH_ID])
    journal.overwrite(entries_df)
    return journal


def upsert_by_day(
    df: DataFrame, location: str, timestamp_col: str, merge_keys: Sequence[str]
) -> None:
    """Upsert rows on ``merge_keys`` into a table partitioned by the date of ``timestamp_col``."""
    dated_df = with_day(df, timestamp_col)
    Folder.like(dated_df, location, [DAY]).upsert(dated_df, merge_keys)


def with_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a ``day`` column containing the date of ``timestamp_col``."""
    return df.withColumn(DAY, col(timestamp_col).cast("date"))


def filter_by_days(df: DataFrame, days: Sequence[Partition]) -> DataFrame:
    """Filter rows to the given daily partitions."""
    return df.filter(col(DAY).cast("string").isin([day for (day,) in days]))
