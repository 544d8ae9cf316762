"""Data quality checks for unenforced constraints on the raw and published tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    least,
    lit,
    struct,
    trim,
    when,
)

from basketlake.functions.days import date_from_day_keys, count_weekdays
from basketlake.functions.numbers import parse_comma_decimal, parse_grouped_integer
from basketlake.operators.joins import lookup_join
from basketlake.operators.ordered_groups import OrderedGroups, max_of, min_of, row_count
from basketlake.operators.positions import index_window, join_snapshots
from basketlake.operators.refine import refine, refine_dated
from basketlake.schemas import (
    DATE,
    DAY_KEYS,
    INDEX,
    QUANTITY,
    RAW_COLUMNS,
    REFINED_NAMES,
    SERIES_KEYS,
    SNAPSHOT_KEYS,
    TICKER,
    WEIGHT,
)
from basketlake.session import materialize


def _is_blank(column: str) -> Column:
    return col(column).isNull() | (trim(column) == "")


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def profile_raw_quality(raw: DataFrame) -> DataFrame:
    """Count duplicate rows, missing values and unparseable numbers per day in the raw table."""

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    def count_parse_failures(text: Column, parsed: Column) -> Column:
        return count_rows_if(text.isNotNull() & parsed.isNull())

    weight = col("part")
    sector_weight = col("partacum")
    quantity = col("theoricalqty")
    return (
        _deduplicate_with_counts(raw)
        .groupBy(*DAY_KEYS)
        .agg(
            date_from_day_keys().isNotNull().alias("real_date"),
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count_rows_if(_is_blank("cod")).alias("missing_ticker"),
            count_rows_if(weight.isNull()).alias("null_weight"),
            count_rows_if(quantity.isNull()).alias("null_quantity"),
            count_parse_failures(weight, parse_comma_decimal(weight)).alias(
                "bad_weight"
            ),
            count_parse_failures(
                sector_weight, parse_comma_decimal(sector_weight)
            ).alias("bad_sector_weight"),
            count_parse_failures(quantity, parse_grouped_integer(quantity)).alias(
                "bad_quantity"
            ),
        )
    )


def refine_with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Refine rows, adding their ``raw`` values and a rejection ``reason`` (null if accepted).

    If valid rows for the same index, ticker and date differ, all are marked ``conflict``.
    Otherwise one is accepted and the rest are marked ``duplicate``.
    """
    validation_error = (
        when(col(DATE).isNull(), "bad_date")
        .when(_is_blank(TICKER), "no_ticker")
        .when(col(WEIGHT).isNull() | ~col(WEIGHT).between(0, 100), "bad_weight")
        .when(col(QUANTITY).isNull() | (col(QUANTITY) < 0), "bad_quantity")
    )
    refined = refine(raw.withColumn("raw", struct(*RAW_COLUMNS, *DAY_KEYS)))
    valid_values = when(col("flaw").isNull(), struct(*REFINED_NAMES.values()))
    with_key_stats = (
        OrderedGroups.of(
            refined.withColumn("flaw", validation_error),
            [*SERIES_KEYS, DATE],
            ["flaw", "raw"],
        )
        .running(place=row_count())
        .totals(least=min_of(valid_values), greatest=max_of(valid_values))
        .rows()
    )
    uniqueness_error = when(col("least") != col("greatest"), "conflict").when(
        col("place") > 1, "duplicate"
    )
    return with_key_stats.select(
        *refined.columns, coalesce("flaw", uniqueness_error).alias("reason")
    )


def get_publication_backlog(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each raw snapshot as ``unpublished``, ``outdated`` or ``current`` in ``history``.

    ``rows_to_add`` and ``rows_to_remove`` count the changes publishing would make, including
    duplicates. Only published dates that also occur in the raw table are read.
    """
    refined = refine_dated(raw)
    published = join_snapshots(history, refined.select(*SNAPSHOT_KEYS).distinct())
    is_raw = col("is_raw")
    raw_count = col("in_raw")
    published_count = col("in_published")
    snapshots = (
        refined.withColumn("is_raw", lit(True))
        .unionByName(published.withColumn("is_raw", lit(False)))
        .groupBy(*history.columns)
        .agg(count_if(is_raw).alias("in_raw"), count_if(~is_raw).alias("in_published"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum(raw_count).alias("raw_rows"),
            F.sum(published_count).alias("published_rows"),
            F.sum(raw_count - least(raw_count, published_count)).alias("rows_to_add"),
            F.sum(published_count - least(raw_count, published_count)).alias(
                "rows_to_remove"
            ),
        )
    )
    status = (
        when(col("published_rows") == 0, "unpublished")
        .when(col("rows_to_add") + col("rows_to_remove") > 0, "outdated")
        .otherwise("current")
    )
    return snapshots.withColumn("status", status)


def check_weight_totals(history: DataFrame) -> DataFrame:
    """Check that each snapshot's weights sum to 100, allowing for rounding to three decimals."""
    num_rows = count("*")
    num_weights = count(WEIGHT)
    total_weight = F.sum(WEIGHT)
    return history.groupBy(*SNAPSHOT_KEYS).agg(
        num_rows.alias("row_count"),
        (num_rows - num_weights).alias("null_weights"),
        total_weight.alias("total_weight"),
        (
            (num_rows == num_weights) & (F.abs(total_weight - 100) * 2000 <= num_rows)
        ).alias("balanced"),
    )


def find_missing_days(history: DataFrame) -> DataFrame:
    """Find gaps in snapshot dates, from each index's first date to the table's last date."""
    snapshots = history.select(*SNAPSHOT_KEYS).distinct()
    last_date = snapshots.agg(F.max(DATE)).scalar()
    start, end = col("gap_start"), col("gap_end")
    return (
        snapshots.withColumn("next_date", lead(DATE).over(index_window()))
        .withColumn("gap_start", date_add(DATE, 1))
        .withColumn("gap_end", coalesce(date_sub("next_date", 1), last_date))
        .filter(start <= end)
        .select(
            INDEX,
            start,
            end,
            (datediff(end, start) + 1).alias("missing_days"),
            count_weekdays(start, end).alias("missing_weekdays"),
            col("next_date").isNull().alias("is_open"),
        )
    )


def flag_stale_snapshots(history: DataFrame) -> DataFrame:
    """Flag snapshots with the same set of tickers, weights and quantities as the previous one.

    Two sets are equal if they have the same size and every entry of the later was last seen in
    the earlier, which allows an exact comparison without collecting them.
    """
    entry_columns = (INDEX, TICKER, WEIGHT, QUANTITY)
    snapshots = (
        history.select(*entry_columns, DATE)
        .distinct()
        .withColumn(
            "last_seen",
            lag(DATE).over(Window.partitionBy(*entry_columns).orderBy(DATE)),
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("entries"),
            when(count("last_seen") == count("*"), F.min("last_seen")).alias(
                "all_seen"
            ),
        )
    )
    is_same_size = col("entries") == lag("entries").over(index_window())
    is_subset = col("all_seen") == lag(DATE).over(index_window())
    content_since = F.max(when(~col("is_stale"), col(DATE))).over(index_window())
    flagged = snapshots.withColumn(
        "is_stale", coalesce(is_same_size & is_subset, lit(False))
    )
    return flagged.select(
        *SNAPSHOT_KEYS, "is_stale", content_since.alias("content_since")
    )


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Find the (index, ticker, date) keys that have more than one row.

    Duplicates are detected from the key columns alone; only their rows are compared in full.
    """
    key_columns = (*SERIES_KEYS, DATE)
    key_counts = history.filter(col(TICKER).isNotNull()).groupBy(*key_columns).count()
    duplicate_keys = materialize(
        key_counts.filter(col("count") > 1).select(*key_columns), "repeated-keys"
    )
    return (
        _deduplicate_with_counts(
            lookup_join(history, duplicate_keys, key_columns, "left_semi")
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            count_distinct(*DAY_KEYS).alias("capture_days"),
            F.min(WEIGHT).alias("min_weight"),
            F.max(WEIGHT).alias("max_weight"),
        )
    )
