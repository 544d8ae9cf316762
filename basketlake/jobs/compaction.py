"""Small-file compaction for the published table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    pmod,
    xxhash64,
    zeroifnull,
)

from basketlake.operators.joins import lookup_join, semi_join
from basketlake.session import materialize
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.folders import (
    Folder,
    Partition,
    StagedCopy,
    collect_partitions,
    write_report,
)
from basketlake.sources.layouts import REFINED_TABLE

TARGET_FILE_BYTES = 128 * 1024 * 1024
STAGED_BYTES = 256 * 1024**3

_SMALLEST_TASK_BYTES = 256 * 1024


def compact_table(
    spark: SparkSession,
    refined: TableAddress,
    reports: str,
    target_bytes: int = TARGET_FILE_BYTES,
    staged_bytes: int = STAGED_BYTES,
) -> Table:
    """Compact partitions that have too many files or oversized files, leaving the data unchanged.

    A partition within the target size ends up as one file, and no file exceeds twice the target;
    the job fails if this cannot be achieved. Partitions are staged in batches of ``staged_bytes``.
    Row counts are verified on the staged copy before old files are deleted, and on the new files
    before the copy is deleted. ``<reports>/file_counts`` records each partition's file count
    before and after compaction.
    """
    table = Table.ensure(spark, refined, REFINED_TABLE)
    with table.writing():
        if not table.stored_partitions():
            return table
        before_df = _build_file_inventory(table, target_bytes)
        after_df = _compact(table, before_df, target_bytes, staged_bytes)
    file_counts_df = lookup_join(
        before_df.select(*table.keys, col("files").alias("files_before")),
        after_df.select(*table.keys, col("files").alias("files_after")),
        table.keys,
    )
    write_report(file_counts_df, reports, "file_counts")
    return table


def _compact(
    folder: Folder, inventory: DataFrame, target_bytes: int, staged_bytes: int
) -> DataFrame:
    """Compact until no partition needs it. Merged files compress better, so one pass may not do."""
    while not (pending_df := inventory.filter("excess >= 1")).isEmpty():
        for partitions in _batch_partitions(pending_df, folder.keys, staged_bytes):
            _rewrite(folder, partitions, pending_df)
        inventory = _build_file_inventory(folder, target_bytes)
        previous_df = pending_df.select(
            *folder.keys, col("excess").alias("former_excess")
        )
        stalled_df = lookup_join(inventory, previous_df, folder.keys).filter(
            "excess >= former_excess"
        )
        if partitions := collect_partitions(stalled_df, folder.keys):
            raise RuntimeError(
                f"Files of {target_bytes} bytes are out of reach for {partitions}"
            )
    return inventory


def _build_file_inventory(folder: Folder, target_bytes: int) -> DataFrame:
    """Compute actual and target file counts per partition; ``excess >= 1`` triggers compaction."""
    file_count = count("*")
    target_count = ceil(F.sum("length") / target_bytes)
    excess = greatest(
        file_count / (2 * target_count), F.max("length") / (2 * target_bytes + 1)
    )
    inventory = (
        folder.files()
        .groupBy(*folder.keys)
        .agg(
            F.sum("length").alias("bytes"),
            file_count.alias("files"),
            target_count.alias("wanted"),
            excess.alias("excess"),
        )
    )
    return materialize(inventory, "inventory")


def _batch_partitions(
    pending_df: DataFrame, keys: Sequence[str], max_bytes: int
) -> Iterator[list[Partition]]:
    batch, batch_bytes = [], 0
    sizes_df = pending_df.select("bytes", *(col(key).cast("string") for key in keys))
    for partition_bytes, *partition_values in sizes_df.collect():
        if batch and batch_bytes + partition_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(tuple(partition_values))
        batch_bytes += partition_bytes
    yield batch


def _rewrite(folder: Folder, partitions: list[Partition], inventory: DataFrame) -> None:
    pending_df = semi_join(inventory, folder.as_table(partitions), folder.keys)
    expected_counts = _row_counts(folder.read(partitions), folder)
    staged_copy = StagedCopy(folder, folder.read(partitions))
    staged_df = staged_copy.folder.read()
    if _row_counts(staged_df, folder) != expected_counts:
        staged_copy.discard()
        raise RuntimeError(
            f"The copy of {folder.location} has other row counts; nothing changed"
        )

    def verify_row_counts() -> None:
        if _row_counts(folder.read(partitions), folder) != expected_counts:
            raise RuntimeError(
                f"{folder.location} has other row counts; a rerun restores them"
            )

    staged_copy.publish(
        _repartition_by_output_file(staged_df, pending_df, folder.keys),
        verify_row_counts,
    )


def _repartition_by_output_file(
    df: DataFrame, pending_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition so that one task writes each output file. Very small partitions share a task."""
    task_share = least(col("wanted"), col("bytes") / _SMALLEST_TASK_BYTES)
    # The unpartitioned window is safe: its input has only one row per table partition.
    preceding_window = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    first_task = floor(zeroifnull(F.sum(task_share).over(preceding_window)))
    tasks_df = materialize(
        pending_df.select(*keys, "wanted", first_task.alias("first_task")), "tasks"
    )
    # Salt by file name and row index to spread duplicate rows and stay deterministic on task retry.
    salted_df = df.withColumn(
        "lot", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    task_id = (col("first_task") + pmod("lot", "wanted")).cast("int")
    task_count = tasks_df.agg(F.max(col("first_task") + col("wanted"))).first()[0]
    return (
        lookup_join(salted_df, tasks_df, keys)
        .withColumn("task", task_id)
        .repartitionById(task_count, "task")
    )


def _row_counts(df: DataFrame, folder: Folder) -> set[tuple]:
    return set(df.groupBy(*folder.keys).count().collect())
