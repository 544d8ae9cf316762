"""Batch and streaming readers that load input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.schemas import INPUT_SCHEMAS
from basketlake.session import get_shuffle_partitions
from basketlake.sources import filesystem

_BATCH_BYTES_PER_PARTITION = 64 * 1024 * 1024


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of input table ``name``."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(schema.names)


def stream_input(
    spark: SparkSession,
    name: str,
    path: str,
    files_per_batch: int | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Stream the Parquet file or directory at ``path`` with the schema of input table ``name``.

    A large backlog is split into micro-batches, sized by default from the shuffle partition count.
    """
    schema = INPUT_SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", skip_missing)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = get_shuffle_partitions(spark) * _BATCH_BYTES_PER_PARTITION
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path).select(schema.names)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_input(spark, name, f"{data_dir}/{name}.parquet")


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    return stream_input(spark, name, f"{data_dir}/{name}.parquet")
