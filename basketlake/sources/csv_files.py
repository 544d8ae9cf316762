"""Readers for CSV exports of the published table, regardless of which tool wrote them."""

import csv
import io
import logging
from collections.abc import Iterator, Mapping
from itertools import batched, chain, islice, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DateType, NumericType

from basketlake.functions.days import padded_day_keys
from basketlake.operators.exports import with_declared_types
from basketlake.operators.joins import lookup_join
from basketlake.schemas import REFINED_SCHEMA
from basketlake.session import register_module_by_value
from basketlake.sources.foreign_files import resolve_arrow_path, repartition_by_path
from basketlake.sources.layouts import CSV_EXPORT

register_module_by_value(__name__)

_PUBLISHED_COLUMNS = REFINED_SCHEMA.names
_RECORDS_PER_BATCH = 4096
_MAX_STRING_LENGTH = 2**31 - 1
_SINGLE_LINE_TYPES = (NumericType, DateType)

_log = logging.getLogger(__name__)


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any value contains a line break."""
    text_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _SINGLE_LINE_TYPES)
    ]
    concatenated = concat_ws("", *text_cols)
    return not df.where(
        concatenated.contains("\n") | concatenated.contains("\r")
    ).isEmpty()


def read_export(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read CSV files that share the same header into the published schema.

    Columns are matched by name, in any order; ``column_mapping`` maps source to published names.
    Missing columns are logged and filled with nulls, and unparseable values become null.
    Set ``splittable`` only if no value contains a line break; it lets Spark split files across tasks.
    """
    options = {
        **CSV_EXPORT.options,
        "enforceSchema": False,
        "multiLine": not splittable,
    }
    raw_df = (
        spark.read.options(**options)
        .csv(path)
        .withColumnsRenamed(dict(column_mapping or {}))
    )
    missing = [
        name
        for name in REFINED_SCHEMA.names
        if name not in map(str.lower, raw_df.columns)
    ]
    if missing:
        _log.warning(
            "%s lacks %s; it has %s",
            path,
            ", ".join(missing),
            ", ".join(raw_df.columns),
        )
    padded_df = raw_df.withColumns(dict.fromkeys(missing, lit(None).cast("string")))
    return with_declared_types(padded_df.select(REFINED_SCHEMA.names))


def _iter_records(uri: str) -> Iterator[list[str]]:
    """Lazily yield a CSV file's records, including the header and skipping blank lines."""
    fs, path = resolve_arrow_path(uri)
    csv.field_size_limit(_MAX_STRING_LENGTH)
    with io.TextIOWrapper(
        fs.open_input_stream(path), "utf-8-sig", "replace", ""
    ) as stream:
        yield from filter(None, csv.reader(stream))


def infer_export_layouts(
    spark: SparkSession, folder: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer the column layout of each CSV file in a folder from its header.

    Returns one row per file with its URI (``file``), ``path`` and ``header``. ``places`` holds each
    published column's position in the file, or null. ``absent_columns`` lists missing columns, and
    ``unknown_columns`` lists unused headers. Names are matched case-insensitively after applying
    ``column_mapping``; if several headers match one column, the first is used.
    """
    lowercase_mapping = {
        old.lower(): new.lower() for old, new in (column_mapping or {}).items()
    }
    string_list_type = pa.list_(pa.string())
    schema = pa.schema(
        {
            "file": pa.string(),
            "path": pa.string(),
            "header": string_list_type,
            "places": pa.list_(pa.int32()),
            "absent_columns": string_list_type,
            "unknown_columns": string_list_type,
        }
    )

    def infer_layout(file: str, path: str) -> dict:
        header = next(_iter_records(path), [])
        names = [lowercase_mapping.get(name, name) for name in map(str.lower, header)]
        positions = [
            names.index(name) if name in names else None for name in _PUBLISHED_COLUMNS
        ]
        missing = [name for name in _PUBLISHED_COLUMNS if name not in names]
        unknown = [
            name for position, name in enumerate(header) if position not in positions
        ]
        return dict(
            zip(schema.names, (file, path, header, positions, missing, unknown))
        )

    def infer_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [infer_layout(**row) for row in batch.to_pylist()], schema
            )

    listing_df = spark.read.format("binaryFile").load(folder)
    files_df = listing_df.select(col("_metadata.file_path").alias("file"), "path")
    return repartition_by_path(files_df).mapInArrow(
        infer_layouts, from_arrow_schema(schema)
    )


def _read_single_line_fields(folder: str, layouts_df: DataFrame) -> DataFrame:
    """Read all files positionally in one scan, then map fields to columns using each file's layout.

    The CSV reader already returns null for empty fields. Rechecking the selected fields would make
    the generated code too large for the JVM to JIT-compile, and several times slower.
    """
    max_fields = layouts_df.agg(F.max(size("header"))).first()[0] or 1
    fields = [f"field_{position}" for position in range(max_fields)]
    reader = layouts_df.sparkSession.read.options(
        **{**CSV_EXPORT.options, "multiLine": False}
    )
    records_df = reader.csv(
        folder, ", ".join(f"{field} string" for field in fields)
    ).select(col("_metadata.file_path").alias("file"), array(*fields).alias("fields"))
    columns = [
        get("fields", col("places")[i]).alias(name)
        for i, name in enumerate(_PUBLISHED_COLUMNS)
    ]
    joined_df = lookup_join(
        records_df, layouts_df.select("file", "places", "absent_columns"), ["file"]
    )
    return joined_df.select(*columns, "absent_columns")


def _read_multiline_fields(layouts_df: DataFrame) -> DataFrame:
    """Stream each file through one task, since record boundaries cannot be detected mid-file.

    Spark's multiline reader does the same, but it normalizes line breaks inside values.
    """
    schema = pa.schema(
        dict.fromkeys([*_PUBLISHED_COLUMNS, "absent_columns"], pa.string())
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for layout in chain.from_iterable(batch.to_pylist() for batch in batches):
            for records in batched(
                islice(_iter_records(layout["path"]), 1, None), _RECORDS_PER_BATCH
            ):
                by_position = dict(enumerate(zip_longest(*records)))
                columns = [
                    by_position.get(position, [None] * len(records))
                    for position in layout["places"]
                ]
                missing = [layout["absent_columns"]] * len(records)
                yield pa.record_batch([*columns, missing], schema=schema)

    files_df = repartition_by_path(
        layouts_df.select("path", "places", "absent_columns")
    )
    fields_df = files_df.mapInArrow(read_files, from_arrow_schema(schema))
    return fields_df.withColumns(
        {name: nullif(name, lit("")) for name in _PUBLISHED_COLUMNS}
    )


def read_by_layout(
    folder: str, layouts_df: DataFrame, splittable: bool = False
) -> DataFrame:
    """Read the published columns and ``absent_columns`` using ``infer_export_layouts`` output.

    Empty fields, missing fields and unparseable numbers and dates become null. Set ``splittable``
    only if no value contains a line break; it lets Spark split files across tasks.
    """
    layouts_df = layouts_df.withColumn(
        "absent_columns", array_join("absent_columns", ",")
    )
    raw_df = (
        _read_single_line_fields(folder, layouts_df)
        if splittable
        else _read_multiline_fields(layouts_df)
    )
    return with_declared_types(raw_df).withColumns(padded_day_keys())
