"""Shared helpers for keying documents and joining operator results back to them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from basketlake.operators.joins import lookup_join
from basketlake.session import new_scratch_path, scratch_scope

# The text digest distinguishes documents with null or duplicate IDs.
KEY = ("doc_id", "digest")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def _key_columns() -> list[Column]:
    return alias_columns(
        {"doc_id": col("doc_id").cast("long"), "digest": xxhash64(text_or_empty())}
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``KEY`` and a non-null ``text`` to avoid collisions with intermediate columns."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def unpack_doc_columns(
    docs: DataFrame, struct_name: str, exclude: Sequence[str]
) -> list[Column]:
    """Extract the columns of ``docs`` from the named struct, skipping those in ``exclude``."""
    names = [name for name in docs.columns if name.lower() not in exclude]
    return [col(struct_name)[name].alias(name) for name in names]


def annotate(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations`` to the documents on ``KEY``; unmatched documents get nulls."""
    added_columns = [name for name in annotations.columns if name not in KEY]
    packed = docs.select(struct("*").alias("document"), *_key_columns())
    joined = lookup_join(packed, annotations, KEY, "left")
    return joined.select(
        *unpack_doc_columns(docs, "document", added_columns), *added_columns
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder with shuffle file cleanup enabled.

    Otherwise, shuffle files from every step of an operator stay on disk until garbage collection.
    """
    return _materialize_at(df, new_scratch_path(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _materialize_at(compute(), path)


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
