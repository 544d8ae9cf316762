"""Convert raw string columns to the typed, published schema.

Refining is a single projection that never drops or merges rows, so it supports both batch and
streaming input.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from basketlake.functions.days import date_from_day_keys, padded_day_keys
from basketlake.functions.numbers import parse_comma_decimal, parse_grouped_integer
from basketlake.schemas import (
    DATE,
    INDEX,
    QUANTITY,
    REFINED_SCHEMA,
    REFINED_NAMES,
    SECTOR,
    SECTOR_WEIGHT,
    WEIGHT,
)


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename raw columns to their published names, ignoring case; other columns pass through."""
    return raw.withColumnsRenamed(REFINED_NAMES)


def with_index(raw: DataFrame, index_code: str | None) -> DataFrame:
    """Fill null index values with ``index_code``, e.g. for files from a single-index feed."""
    return raw.withColumn(INDEX, coalesce(INDEX, lit(index_code)))


def with_trade_date(
    df: DataFrame, trade_date: datetime.date | Column | None = None
) -> DataFrame:
    """Add the trading date, derived from the day keys by default (null if they are invalid).

    The system clock is never used, so reprocessing a day later yields the same date.
    """
    return df.withColumn(
        DATE, date_from_day_keys() if trade_date is None else lit(trade_date)
    )


def refine(
    raw: DataFrame, trade_date: datetime.date | Column | None = None
) -> DataFrame:
    """Rename and parse raw columns. Columns that are not part of the raw table come last."""
    typed = with_trade_date(rename_columns(raw), trade_date).withColumns(
        {
            WEIGHT: parse_comma_decimal(col(WEIGHT)),
            SECTOR_WEIGHT: parse_comma_decimal(col(SECTOR_WEIGHT)),
            QUANTITY: parse_grouped_integer(col(QUANTITY)),
            **padded_day_keys(),
        }
    )
    extra_columns = [
        column for column in typed.columns if column not in REFINED_SCHEMA.names
    ]
    return typed.select(*REFINED_SCHEMA.names, *extra_columns)


def refine_dated(raw: DataFrame) -> DataFrame:
    """Refine raw rows, keeping only those whose day keys form a valid date."""
    return refine(raw).filter(col(DATE).isNotNull())


def upgrade_legacy(legacy: DataFrame) -> DataFrame:
    """Migrate legacy published rows, which have no sector columns, to the current schema."""
    upgraded = legacy.withColumns(
        {
            SECTOR: lit(None),
            SECTOR_WEIGHT: lit(None),
            DATE: coalesce(DATE, date_from_day_keys()),
            **padded_day_keys(),
        }
    )
    return upgraded.select(
        *(col(field.name).try_cast(field.dataType) for field in REFINED_SCHEMA)
    )
