"""Per-file I/O on executors for raw Parquet files as written by external tools.

pandas writes all-null columns without a type and numeric columns as doubles, so column types can
differ between files of the same table. Spark's native reader requires one schema for all files.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from basketlake.schemas import INDEX, QUANTITY, RAW_SCHEMA, RAW_COLUMNS, REFINED_NAMES
from basketlake.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

_FILE_COLUMNS = (INDEX, *RAW_COLUMNS)

# Passing a batch to Spark costs about as much as decoding a small file, so coalesce small batches.
_COALESCED_BATCH_ROWS = 1024

# A batch of member rows from one file, as one string array per column in ``_FILE_COLUMNS``.
_Members = list[pa.Array]


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI (shared disk, HDFS or object store) to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    fs, root = FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{authority}/")
    return fs, f"{root.rstrip('/')}/{path}"


def _format_as_feed_text(values: pa.Array, whole: bool) -> pa.Array:
    """Convert values to strings in the feed's format, or nulls if the cast fails (e.g. lists).

    Numbers use their shortest form with a decimal comma, since a period is the thousands separator
    in raw quantities. ``whole`` rounds half away from zero, since quantities are integers.
    """

    def format_decimal(text: str) -> str:
        number = (
            Decimal(text).to_integral_value(ROUND_HALF_UP) if whole else Decimal(text)
        )
        return f"{number.normalize():f}".replace(".", ",")

    if isinstance(values, pa.StringArray):
        return values
    try:
        strings = values.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.nulls(len(values), pa.string())
    if pa.types.is_floating(values.type) or pa.types.is_decimal(values.type):
        return pa.array(
            [text and format_decimal(text) for text in strings.to_pylist()], pa.string()
        )
    return strings


def _iter_file_members(file: pa.NativeFile) -> Iterator[_Members]:
    """Yield batches of a file's raw columns, matching column names case-insensitively.

    If names differ only in case, the first in code point order is used.
    """
    for batch in pq.ParquetFile(file).iter_batches(use_threads=False):
        sorted_columns = sorted(
            zip(batch.schema.names, batch.columns), key=itemgetter(0)
        )
        columns_by_name = {
            name.lower(): values for name, values in reversed(sorted_columns)
        }
        nulls = pa.nulls(len(batch), pa.string())
        yield [
            _format_as_feed_text(
                columns_by_name.get(name, nulls),
                whole=REFINED_NAMES.get(name) == QUANTITY,
            )
            for name in _FILE_COLUMNS
        ]


def _coalesce_batches(
    source_batch: pa.RecordBatch, members_by_source: Iterable[Iterable[_Members]]
) -> Iterator[pa.RecordBatch]:
    """Coalesce small member batches and prepend the columns of their ``source_batch`` row.

    Large batches pass through without copying.
    """

    def combine(chunks: list[tuple[int, int, _Members]]) -> list[pa.RecordBatch]:
        row_indices, sizes, members = zip(*chunks)
        repeated = source_batch.take(np.repeat(row_indices, sizes))
        columns = [*repeated.columns, *map(pa.chunked_array, zip(*members))]
        return (
            pa.table(columns, [*source_batch.schema.names, *_FILE_COLUMNS])
            .combine_chunks()
            .to_batches()
        )

    buffer, buffered_rows = [], 0
    for row_index, chunks in enumerate(members_by_source):
        for members in chunks:
            size = len(members[0])
            if buffer and buffered_rows + size > _COALESCED_BATCH_ROWS:
                yield from combine(buffer)
                buffer, buffered_rows = [], 0
            if size > _COALESCED_BATCH_ROWS:
                yield from combine([(row_index, size, members)])
            else:
                buffer.append((row_index, size, members))
                buffered_rows += size
    if buffer:
        yield from combine(buffer)


def _iter_data_files(
    fs: FileSystem, folder: str, recursive: bool = False
) -> Iterator[str]:
    """Yield data file paths relative to ``folder``, skipping hidden and empty files."""
    for entry in fs.get_file_info(FileSelector(folder, recursive=recursive)):
        name = entry.path.removeprefix(folder).lstrip("/")
        is_hidden = any(segment.startswith(("_", ".")) for segment in name.split("/"))
        if entry.is_file and entry.size and not is_hidden:
            yield name


def repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by ``path`` for parallelism, since rows are small but expensive to process."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "path")


def _schema_with_raw_columns(df: DataFrame) -> StructType:
    return StructType([*df.schema, *(RAW_SCHEMA[name] for name in _FILE_COLUMNS)])


def _read_members(
    df: DataFrame, source_col: str, read_fn: Callable[[pa.Scalar], Iterable[_Members]]
) -> DataFrame:
    """Expand ``source_col`` into one row per member using ``read_fn``, keeping other columns."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _coalesce_batches(
                batch.drop_columns(source_col), map(read_fn, batch[source_col])
            )

    return df.mapInArrow(read_batches, _schema_with_raw_columns(df.drop(source_col)))


def read_members_from_content(files_df: DataFrame) -> DataFrame:
    """Parse each file's binary ``content`` into one row per member, keeping other columns."""

    def read_content(content: pa.Scalar) -> Iterator[_Members]:
        return _iter_file_members(pa.BufferReader(content.as_buffer()))

    return _read_members(files_df, "content", read_content)


def read_members_from_folders(folders_df: DataFrame) -> DataFrame:
    """Read the files directly under each ``path`` into one row per member, keeping other columns.

    Only the given folders are listed, each by the task that reads it. Missing folders yield no
    rows. Hidden and empty files are treated as markers and skipped.
    """

    def read_folder(uri: pa.Scalar) -> Iterator[_Members]:
        fs, path = resolve_arrow_path(uri.as_py())
        if fs.get_file_info(path).type != FileType.Directory:
            return
        for name in _iter_data_files(fs, path):
            with fs.open_input_file(posixpath.join(path, name)) as file:
                yield from _iter_file_members(file)

    return _read_members(repartition_by_path(folders_df), "path", read_folder)


def list_files_recursively(folders_df: DataFrame) -> DataFrame:
    """Recursively expand each folder row into one row per data file, with that file's ``path``."""

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, uri in enumerate(batch["path"].to_pylist()):
                names = _iter_data_files(*resolve_arrow_path(uri), recursive=True)
                paths = pa.array(
                    [posixpath.join(uri, name) for name in names], pa.string()
                )
                rows = batch.take(pa.repeat(row_index, len(paths)))
                yield rows.set_column(
                    rows.schema.get_field_index("path"), "path", paths
                )

    return repartition_by_path(folders_df).mapInArrow(list_files, folders_df.schema)


def read_members_from_paths(files_df: DataFrame) -> DataFrame:
    """Read the file at each ``path`` into one row per member, keeping other columns."""

    def read_file(uri: pa.Scalar) -> Iterator[_Members]:
        fs, path = resolve_arrow_path(uri.as_py())
        with fs.open_input_file(path) as file:
            yield from _iter_file_members(file)

    return _read_members(repartition_by_path(files_df), "path", read_file)


def write_member_files(uploads_df: DataFrame) -> None:
    """Write each upload's ``members`` and index column to a single Parquet file at its ``path``."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, index, members in zip(*batch.columns):
                fs, path = resolve_arrow_path(uri.as_py())
                table = pa.Table.from_struct_array(members.values)
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(path) as file:
                    pq.write_table(
                        table.append_column(INDEX, pa.repeat(index, len(table))), file
                    )
            yield batch.select(["path"])

    repartitioned_df = repartition_by_path(uploads_df.select("path", INDEX, "members"))
    repartitioned_df.mapInArrow(write_files, "path string").count()
