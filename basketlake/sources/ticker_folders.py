"""Refined data partitioned by trading date and ticker, for single-stock queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from basketlake.operators.hot_groups import repartition_with_salting
from basketlake.schemas import DATE, REFINED_SCHEMA, TICKER
from basketlake.session import read_with_defaults, get_shuffle_partitions
from basketlake.sources.filesystem import supports_non_ascii_names
from basketlake.sources.folders import (
    PATH_ESCAPE_PATTERN,
    NULL_PARTITION,
    Folder,
    Partition,
)
from basketlake.sources.layouts import Layout

# Tickers that are not valid directory names are hashed; this column stores the original value.
_FULL_TICKER = "full_ticker"
_MAX_NAME_BYTES = 255

# Spark's default file open cost is 4 MB, but a ticker's daily file is only a few kilobytes.
_FILE_OPEN_COST = "128k"

_LAYOUT = Layout(
    StructType([*REFINED_SCHEMA, StructField(_FULL_TICKER, StringType())]),
    (DATE, TICKER),
)


def _is_invalid_folder_name(ticker: Column, ascii_only: bool) -> Column:
    escaped = regexp_replace(ticker, PATH_ESCAPE_PATTERN.pattern, "%XX")
    is_too_long = octet_length(escaped) > _MAX_NAME_BYTES - len(f"{TICKER}=")
    invalid_char_pattern = r"[^\x01-\x7f]" if ascii_only else r"\x00"
    return is_too_long | ticker.rlike(invalid_char_pattern) | (ticker == NULL_PARTITION)


def write_by_ticker(
    refined_df: DataFrame, root: str, date_partitions: Sequence[Partition]
) -> None:
    """Overwrite ``date_partitions`` in full, removing tickers that are absent from ``refined_df``.

    A ticker that is not a valid directory name is partitioned by its SHA-256 hash instead.
    Only ``read_by_ticker`` restores the original value.
    """
    ticker = col(TICKER)
    needs_hash = _is_invalid_folder_name(
        ticker, not supports_non_ascii_names(refined_df.sparkSession, root)
    )
    encoded_df = refined_df.withColumns(
        {
            _FULL_TICKER: when(needs_hash, ticker),
            TICKER: when(needs_hash, sha2(ticker, 256)).otherwise(
                nullif(ticker, lit(""))
            ),
        }
    )
    # File count dominates the write cost, so small tickers must not be coalesced into one task.
    repartitioned_df = repartition_with_salting(encoded_df, [TICKER])
    Folder(refined_df.sparkSession, root, _LAYOUT).replace(
        repartitioned_df, date_partitions, regroup=False
    )


def read_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Read all rows under ``root``, restoring hashed tickers. Empty tickers are returned as null.

    Each task lists many directories and reads many small files. Large files are still split by size.
    """
    listing_parallelism = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
    }
    encoded_df = read_with_defaults(
        spark, defaults, lambda session: Folder(session, root, _LAYOUT).read()
    )
    return encoded_df.withColumn(TICKER, coalesce(_FULL_TICKER, TICKER)).drop(
        _FULL_TICKER
    )
