"""Read the raw table's daily partitions directly from storage."""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from basketlake.functions.days import date_from_day_keys, require_day_keys
from basketlake.schemas import DATE, DAY_KEYS, RAW_SCHEMA
from basketlake.session import create_small_dataframe
from basketlake.sources import filesystem
from basketlake.sources.folders import (
    FILE_COLUMNS,
    Folder,
    Partition,
    collect_partitions,
)
from basketlake.sources.foreign_files import read_members_from_content
from basketlake.sources.layouts import RAW_TABLE

_SPARK_PART_FILE_PATTERN = r"part-\d{5,}-[^/]*c\d{3,}[^/]*$"


def _read(
    spark: SparkSession,
    paths: list[str],
    partition_keys: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read the raw columns and ``partition_keys`` from files written by Spark or other tools."""
    partition_fields = [RAW_SCHEMA[key] for key in partition_keys]
    schema = StructType(
        [field for field in RAW_SCHEMA if field.name not in DAY_KEYS] + partition_fields
    )
    df = spark.read.options(**options).schema(schema).parquet(*paths)
    if all(re.search(_SPARK_PART_FILE_PATTERN, path) for path in df.inputFiles()):
        return df
    is_spark_file = col("_metadata.file_name").rlike(_SPARK_PART_FILE_PATTERN)
    binary_schema = StructType([*StructType.fromDDL(FILE_COLUMNS), *partition_fields])
    binary_df = (
        spark.read.options(**options)
        .load(paths, "binaryFile", binary_schema)
        .filter(~is_spark_file)
    )
    external_df = read_members_from_content(
        binary_df.select("path", *partition_keys, "content")
    )
    return df.filter(is_spark_file).unionByName(external_df.drop("path"))


def read_partitions(raw_folder: Folder, partitions: Sequence[Partition]) -> DataFrame:
    """Read raw rows from the given existing daily partitions."""
    if not partitions:
        return create_small_dataframe(raw_folder.spark, [], RAW_SCHEMA)
    return _read(
        raw_folder.spark,
        list(map(raw_folder.path_of, partitions)),
        DAY_KEYS,
        basePath=raw_folder.location,
    )


def read_day(spark: SparkSession, partition_path: str) -> DataFrame:
    """Read one daily partition, adding the partition columns parsed from its path.

    A missing partition returns an empty DataFrame, but a missing raw table raises an error.
    """
    partition_values = require_day_keys(partition_path)
    raw_root = partition_path.partition(f"ano={partition_values['ano']}")[0]
    if (
        raw_root
        and filesystem.exists(spark, raw_root)
        and not filesystem.exists(spark, partition_path)
    ):
        return create_small_dataframe(spark, [], RAW_SCHEMA)
    df = _read(spark, [partition_path])
    return df.withColumns({key: lit(value) for key, value in partition_values.items()})


def read_all_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read all daily partitions, preserving partition values exactly as written in the paths."""
    return _read(spark, [raw_root], DAY_KEYS).select(RAW_SCHEMA.names)


def read_days(
    spark: SparkSession,
    raw_root: str,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Read an inclusive date range and add the date column, pruning partitions before listing files.

    Partition values are parsed as numbers, so both ``mes=2`` and ``mes=02`` match.
    """
    raw_folder = Folder(spark, raw_root, RAW_TABLE)
    partitions_df = raw_folder.partition_table().filter(
        date_from_day_keys().between(start_date, end_date)
    )
    return read_partitions(
        raw_folder, collect_partitions(partitions_df, DAY_KEYS)
    ).withColumn(DATE, date_from_day_keys())
