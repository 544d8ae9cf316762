"""Partition-level reads and writes for file-based tables.

All writes use Spark's writer and are idempotent. Plain files do not support transactions, so a
partitioned folder allows one writer at a time and rejects concurrent writers.
"""

import logging
import re
import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, partial
from itertools import chain, compress
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from basketlake.operators.joins import semi_join, anti_join
from basketlake.session import (
    cached,
    materialize,
    run_jobs_concurrently,
    create_small_dataframe,
)
from basketlake.sources import filesystem
from basketlake.sources.layouts import Layout
from basketlake.sources.leases import sole_writer

# String values of the leading partition keys. A prefix selects every partition under it.
Partition = tuple[str | None, ...]
ALL_PARTITIONS: Sequence[Partition] = ((),)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_CONCURRENT_REQUESTS = 16

_log = logging.getLogger(__name__)


def collect_partitions(df: DataFrame, keys: Sequence[str]) -> list[Partition]:
    """Collect distinct partition values. Use for low-cardinality keys such as days and buckets."""
    partitions_df = (
        df.select(*keys).distinct().select(*(col(key).cast("string") for key in keys))
    )
    return [tuple(row) for row in partitions_df.collect()]


def parse_partition(path: str, depth: int) -> Partition:
    """Parse the values from the last ``depth`` segments of a path such as ``ano=2025/mes=02``."""
    values = (segment.partition("=")[2] for segment in path.split("/")[-depth:])
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )


def _format_partition_dir(key: str, value: str | None) -> str:
    escaped = PATH_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION
    )
    return f"{key}={escaped}"


def _run_storage_requests(request: Callable, arguments: Iterable) -> list:
    """Run requests, concurrently if there are many, since each is an object store round trip."""
    arguments = list(arguments)
    if len(arguments) <= _CONCURRENT_REQUESTS:
        return list(map(request, arguments))
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request, arguments))


class Folder:
    """A file-based table at any location that Spark can write to.

    ``overwrite`` and ``replace`` expect data read from another source. ``upsert`` preserves some
    existing rows, so it rewrites partitions through a ``StagedCopy``.
    """

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        self.spark = spark
        self.location = location.rstrip("/")
        self.layout = layout
        self.keys = layout.partition_keys
        self.columns = layout.schema.names

    @staticmethod
    def like(df: DataFrame, location: str, keys: Sequence[str] = ()) -> "Folder":
        """Return a Parquet ``Folder`` with the schema of ``df``."""
        return Folder(df.sparkSession, location, Layout(df.schema, tuple(keys)))

    def path_of(self, partition: Partition) -> str:
        """Return the path of a partition's folder."""
        return "/".join(
            [self.location, *map(_format_partition_dir, self.keys, partition)]
        )

    def existing(self, partitions: Sequence[Partition]) -> list[Partition]:
        """Filter ``partitions`` to those that exist in storage."""
        exists_mask = _run_storage_requests(
            partial(filesystem.exists, self.spark), map(self.path_of, partitions)
        )
        return list(compress(partitions, exists_mask))

    def stored_partitions(
        self, prefixes: Sequence[Partition] = ALL_PARTITIONS
    ) -> list[Partition]:
        """List the leaf partitions stored under ``prefixes`` without opening any files."""

        def list_partition_paths(prefix: Partition) -> list[str]:
            pattern = "/".join(f"{key}=*" for key in self.keys[len(prefix) :])
            return filesystem.list_subfolders(self.spark, self.path_of(prefix), pattern)

        paths = chain.from_iterable(
            _run_storage_requests(list_partition_paths, prefixes)
        )
        return [parse_partition(path, len(self.keys)) for path in paths]

    def partition_table(self) -> DataFrame:
        """Return ``stored_partitions`` as a DataFrame, for filtering with column expressions."""
        return self.as_table(self.stored_partitions())

    def as_table(self, partitions: Sequence[Partition]) -> DataFrame:
        """Convert leaf partitions to a DataFrame, casting values to the partition key types."""
        string_schema = StructType(
            [StructField(key, StringType()) for key in self.keys]
        )
        partitions_df = create_small_dataframe(self.spark, partitions, string_schema)
        return partitions_df.select(
            *(col(k).cast(self.layout.schema[k].dataType) for k in self.keys)
        )

    def files(self) -> DataFrame:
        """List each data file's partition values, ``path`` and ``length`` without opening it."""
        partition_fields = [self.layout.schema[key] for key in self.keys]
        schema = StructType([*StructType.fromDDL(FILE_COLUMNS), *partition_fields])
        listing_df = (
            self.spark.read.format("binaryFile").schema(schema).load(self.location)
        )
        return listing_df.select(*self.keys, "path", "length")

    def read(self, partitions: Sequence[Partition] = ALL_PARTITIONS) -> DataFrame:
        """Read the given partitions without listing any others. Missing ones yield no rows."""
        paths = [self.path_of(partition) for partition in self.existing(partitions)]
        if not paths:
            return create_small_dataframe(self.spark, [], self.layout.schema)
        reader = self.spark.read.format(self.layout.file_format).schema(
            self.layout.schema
        )
        reader = reader.options(**self.layout.options, basePath=self.location)
        return reader.load(paths).select(self.columns)

    def overwrite(
        self,
        df: DataFrame,
        prefixes: Sequence[Partition] = ALL_PARTITIONS,
        regroup: bool = True,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        If known, pass the partition ``prefixes`` that cover ``df`` to avoid listing other folders.
        Use ``regroup=False`` to skip the shuffle when each task already holds only a few partitions.
        """
        with self.writing():
            self._overwrite(df, prefixes, regroup)

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[Partition] = ALL_PARTITIONS,
        regroup: bool = True,
    ) -> None:
        """Replace each of ``partitions`` and all its subpartitions (static partition overwrite).

        Raises ``FileExistsError`` if a target folder contains anything that is not part of the table.
        """
        with self.writing():
            self._replace(df, partitions, regroup)

    def overwrite_exactly(self, df: DataFrame, partitions: Sequence[Partition]) -> None:
        """Like ``overwrite``, but also truncate any of ``partitions`` with no rows in ``df``."""
        populated = collect_partitions(df, self.keys)
        with self.writing():
            self._overwrite(df, populated, regroup=True)
            self._empty(set(partitions) - set(populated))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, matching existing rows on ``keys`` within each partition.

        ``replaced`` holds the keys and partition values of additional rows to delete. Only
        partitions with updated or deleted rows are rewritten; inserts elsewhere are appended.
        """
        merge_keys = list(dict.fromkeys([*keys, *self.keys]))
        with self.writing():
            if not filesystem.list_subfolders(
                self.spark, self.location, f"{self.keys[0]}=*"
            ):
                self._overwrite(df, ALL_PARTITIONS, regroup=True)
                return
            with cached(df.select(self.columns)) as incoming_df:
                delete_keys_df = incoming_df.select(merge_keys)
                if replaced is not None:
                    delete_keys_df = delete_keys_df.union(replaced.select(merge_keys))
                self._exchange(delete_keys_df, incoming_df)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive write lease, first recovering changes staged by interrupted runs.

        Every write uses this context. Read-modify-write jobs should wrap both the read and the write.
        """
        if not self.keys:
            yield
            return
        with sole_writer(self.spark, self.location):
            StagedCopy.publish_abandoned(self)
            yield

    def _exchange(self, delete_keys_df: DataFrame, incoming_df: DataFrame) -> None:
        affected = collect_partitions(delete_keys_df, self.keys)
        to_rewrite = collect_partitions(
            semi_join(self.read(affected), delete_keys_df, delete_keys_df.columns),
            self.keys,
        )
        if to_rewrite:
            # Materialize first: incoming rows may depend on files that are about to be overwritten.
            incoming_df = materialize(incoming_df, "new")
            retained_df = anti_join(
                self.read(to_rewrite), delete_keys_df, delete_keys_df.columns
            )
            rewrite_partitions_df = self.as_table(to_rewrite)
            staged = StagedCopy(
                self,
                retained_df.union(
                    semi_join(incoming_df, rewrite_partitions_df, self.keys)
                ),
            )
            to_truncate = set(to_rewrite) - set(staged.partitions)
            staged.publish()
            self._empty(to_truncate)
            incoming_df = anti_join(incoming_df, rewrite_partitions_df, self.keys)
        if to_append := list(set(affected) - set(to_rewrite)):
            self._append(incoming_df, to_append)

    def _append(self, df: DataFrame, prefixes: Sequence[Partition]) -> None:
        """Append ``df``. Rows from an interrupted append are replaced when the upsert is retried."""
        writer = self._writer(df, self.keys, regroup=True, mode="append")
        # With the default attempt ID, the commit would include task files left by a killed run.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.save(self.location)
        self._register(prefixes)

    def _empty(self, partitions: set[Partition]) -> None:
        if partitions:
            self._replace(self.read([]), self.existing(list(partitions)), regroup=False)

    def _overwrite(
        self, df: DataFrame, prefixes: Sequence[Partition], regroup: bool
    ) -> None:
        writer = self._writer(df.select(self.columns), self.keys, regroup)
        writer.option("partitionOverwriteMode", "dynamic").save(self.location)
        self._register(prefixes)

    def _replace(
        self, df: DataFrame, partitions: Sequence[Partition], regroup: bool
    ) -> None:
        def write_partition(partition: Partition) -> None:
            path = self.path_of(partition)
            subpartition_keys = self.keys[len(partition) :]
            self._require_only_table_files(path, subpartition_keys)
            partition_df = df.select(self.columns)
            for key, value in zip(self.keys, partition):
                partition_df = partition_df.filter(
                    col(key).cast("string").eqNullSafe(value)
                ).drop(key)
            writer = self._writer(partition_df, subpartition_keys, regroup)
            writer.option("partitionOverwriteMode", "static").save(path)

        run_jobs_concurrently(self.spark, write_partition, partitions)
        self._register(partitions, drop_missing=True)

    def _require_only_table_files(self, path: str, keys: Sequence[str]) -> None:
        allowed_prefixes = ("_", ".", "part-", *(f"{key}=" for key in keys[:1]))
        for name in filesystem.list_names(self.spark, path):
            if not name.startswith(allowed_prefixes):
                raise FileExistsError(
                    f"{path} holds {name!r}, which is no part of this table"
                )

    def _writer(
        self, df: DataFrame, keys: Sequence[str], regroup: bool, mode: str = "overwrite"
    ) -> DataFrameWriter:
        if regroup and keys:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            df = df.hint("rebalance", *keys)
        writer = df.write.format(self.layout.file_format).options(**self.layout.options)
        return writer.mode(mode).partitionBy(*keys)

    def _register(
        self, prefixes: Sequence[Partition], drop_missing: bool = False
    ) -> None:
        """Post-write hook for subclasses that sync partitions to a catalog."""


class StagedCopy:
    """Replacement partition data, written to a staging folder before overwriting the target.

    Rows read from the target partitions would be lost if a run failed midway through the
    overwrite. A complete staged copy lets the next run retry it instead.
    ``whole`` lists partition prefixes of equal depth that cover all of ``df`` and are replaced
    along with their subpartitions. Each is copied separately, which avoids a shuffle and sort.
    """

    def __init__(self, target: Folder, df: DataFrame, whole: Sequence[Partition] = ()):
        depth = len(whole[0]) if whole else 0
        self._target = target
        self._own = filesystem.ManagedFolder(
            target.spark, self._area(target), f"depth{depth}"
        )
        self.folder = self._open(target, self._own.path)
        self.folder.replace(df, whole or ALL_PARTITIONS)

    @cached_property
    def partitions(self) -> list[Partition]:
        """The target partitions present in the staged data."""
        return collect_partitions(self.folder.read(), self._target.keys)

    def publish(
        self,
        repartitioned_df: DataFrame | None = None,
        verify: Callable[[], None] | None = None,
    ) -> None:
        """Overwrite the target partitions with the staged data.

        ``repartitioned_df``, if given, is the staged data with one task per output file.
        If ``verify`` raises after the write, the copy is retained and the next writer republishes it.
        """
        spark = self._target.spark
        filesystem.write_marker(spark, f"{self._own.path}/_READY")
        self._apply(self.folder, self._target, self.partitions, repartitioned_df)
        if verify:
            verify()
        filesystem.write_marker(spark, f"{self._own.path}/_PUBLISHED")
        self.discard()

    def discard(self) -> None:
        """Delete the staged copy."""
        self._own.remove()

    @classmethod
    def publish_abandoned(cls, target: Folder) -> None:
        """Publish complete copies left by earlier runs. They are marked published, not deleted."""
        spark = target.spark
        for path in filesystem.list_subfolders(spark, cls._area(target)):
            is_ready = filesystem.exists(spark, f"{path}/_READY")
            if is_ready and not filesystem.exists(spark, f"{path}/_PUBLISHED"):
                _log.warning("Finishing the change that a stopped run left in %s", path)
                cls._apply(cls._open(target, path), target, ALL_PARTITIONS)
                filesystem.write_marker(spark, f"{path}/_PUBLISHED")

    @staticmethod
    def _area(target: Folder) -> str:
        return f"{target.location}/_staged"

    @staticmethod
    def _open(target: Folder, path: str) -> Folder:
        depth = int(re.search(r"/depth(\d+)-\w+$", path)[1])
        layout = Layout(target.layout.schema, target.keys[:depth])
        return Folder(target.spark, f"{path}/rows", layout)

    @staticmethod
    def _apply(
        staged: Folder,
        target: Folder,
        prefixes: Sequence[Partition],
        repartitioned_df: DataFrame | None = None,
    ) -> None:
        if staged.keys:
            target._replace(staged.read(), staged.stored_partitions(), regroup=False)
        elif repartitioned_df is None:
            target._overwrite(staged.read(), prefixes, regroup=True)
        else:
            target._overwrite(repartitioned_df, prefixes, regroup=False)


def write_report(df: DataFrame, reports_path: str, name: str) -> DataFrame:
    """Overwrite the report at ``<reports_path>/<name>`` with ``df`` and read it back."""
    folder = Folder.like(df, f"{reports_path}/{name}")
    folder.replace(df)
    return folder.read()
