"""Normalize ticker and description text, and forward-fill missing description attributes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    last,
    lit,
    posexplode,
    struct,
    when,
)

from basketlake.functions.spelling import is_blank, standard_spelling
from basketlake.operators.joins import lookup_join
from basketlake.schemas import DATE, DESCRIPTION_COLUMNS, STANDARDIZED_SCHEMA, TICKER
from basketlake.session import materialize

_TEXT_COLUMNS = (TICKER, *DESCRIPTION_COLUMNS)


def _count_missing_attributes() -> Column:
    return sum(is_blank(F.col(name)).cast("int") for name in DESCRIPTION_COLUMNS)


def _normalize_text_columns(df: DataFrame) -> DataFrame:
    normalized = df.withColumns(
        {f"new_{name}": standard_spelling(F.col(name)) for name in _TEXT_COLUMNS}
    )
    new_cols = {name: F.col(f"new_{name}") for name in _TEXT_COLUMNS}
    changed_count = sum(
        (~col.eqNullSafe(F.col(name))).cast("int") for name, col in new_cols.items()
    )
    return normalized.withColumns({**new_cols, "respelled_count": changed_count}).drop(
        *new_cols.values()
    )


def _build_description_lookup(history: DataFrame) -> DataFrame:
    """Return the last ``known`` attributes as of each ticker and date with missing values.

    Rows are pre-aggregated before normalization, so even a ticker held by every index has only a
    few rows per date, and its window partition is bounded by the number of dates.
    """
    normalized = _normalize_text_columns(
        history.dropna(subset=DATE).groupBy(DATE, *_TEXT_COLUMNS).count()
    )
    attributes = posexplode(array(*DESCRIPTION_COLUMNS)).alias("place", "value")
    unpivoted = normalized.select(TICKER, DATE, "count", attributes)
    value_counts = unpivoted.groupBy(TICKER, DATE, "place", "value").agg(
        F.sum("count").alias("votes")
    )

    def get_mode(pos: int) -> Column:
        is_candidate = (F.col("place") == pos) & F.col("value").isNotNull()
        return F.min(when(is_candidate, struct(-F.col("votes"), "value")))["value"]

    daily_modes = value_counts.groupBy(TICKER, DATE).agg(
        bool_or(F.col("value").isNull()).alias("has_gap"),
        *(get_mode(pos).alias(name) for pos, name in enumerate(DESCRIPTION_COLUMNS)),
    )
    window = Window.partitionBy(TICKER).orderBy(DATE)
    last_known = (
        last(name, ignorenulls=True).over(window).alias(name)
        for name in DESCRIPTION_COLUMNS
    )
    forward_filled = daily_modes.withColumn("known", struct(*last_known))
    return forward_filled.filter("has_gap").select(TICKER, DATE, "known")


def standardize(history: DataFrame) -> DataFrame:
    """Normalize tickers and descriptions with ``standard_spelling`` and fill missing attributes.

    A missing name, class or sector is filled from the ticker's rows across all indexes, using the
    most frequent value on the latest date that has one, on or before the row's date. Ties are
    broken by code point order. Later data therefore never changes earlier rows. Rows without a
    ticker or date are neither filled nor used to fill others. ``respelled_count`` and
    ``filled_count`` record how many values were normalized and filled in each row.
    """
    has_ticker = ~is_blank(F.col(TICKER))
    lookup = materialize(
        _build_description_lookup(history.filter(has_ticker)), "descriptions"
    )
    # Few rows have missing attributes, so restrict the join to those rows.
    needs_fill = has_ticker & (_count_missing_attributes() > 0)
    filled = (
        lookup_join(
            _normalize_text_columns(history.filter(needs_fill)),
            lookup,
            [TICKER, DATE],
            "left",
        )
        .withColumn("gaps_before", _count_missing_attributes())
        .withColumns(
            {name: coalesce(name, F.col("known")[name]) for name in DESCRIPTION_COLUMNS}
        )
        .withColumn("filled_count", F.col("gaps_before") - _count_missing_attributes())
    )
    unfilled = _normalize_text_columns(history.filter(~needs_fill)).withColumn(
        "filled_count", lit(0)
    )
    return unfilled.select(STANDARDIZED_SCHEMA.names).union(
        filled.select(STANDARDIZED_SCHEMA.names)
    )
