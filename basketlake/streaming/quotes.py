"""Streaming queries over fetched quote pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lead, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketlake.functions.days import truncate_to_hour
from basketlake.operators import quotes
from basketlake.operators.joins import semi_join
from basketlake.session import cached, materialize
from basketlake.sources.folders import Folder, collect_partitions
from basketlake.streaming.batches import (
    DAY,
    write_journal_batch,
    start,
    upsert_by_day,
    with_day,
)
from basketlake.streaming.layers import LayeredTable

_QUOTE_COLUMNS = ("page_id", "url", "fetched_at", "price")
_URL_DAY_KEYS = ("url", DAY)


def build_candles(
    quote_pages: DataFrame, output: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Store each extracted price once and maintain hourly candles per URL.

    Prices are written by day to ``<work_dir>/prices``, and pages without one to ``<work_dir>/unpriced``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_day(batch_df, "fetched_at")) as pages_df:
            write_journal_batch(
                pages_df.filter(~quotes.has_price()),
                batch_id,
                f"{work_dir}/unpriced",
                [DAY],
            )
            prices_df = pages_df.filter(quotes.has_price()).select(*_QUOTE_COLUMNS, DAY)
            journal = write_journal_batch(
                prices_df, batch_id, f"{work_dir}/prices", [DAY]
            )
            affected_days = collect_partitions(prices_df, [DAY])
            first_hour = prices_df.agg(
                truncate_to_hour(F.min("fetched_at")).cast("string")
            ).first()[0]
        start_time = lit(first_hour).cast("timestamp_ntz")
        candles_df = quotes.compute_hourly_candles(
            journal.read(affected_days).filter(col("fetched_at") >= start_time)
        )
        upsert_by_day(candles_df, output, "hour_start", ["url", "hour_start"])

    return start(
        quotes.extract_prices(quote_pages), process_batch, output, work_dir, interval
    )


def track_moving_prices(
    quote_pages: DataFrame, output: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the mean and standard deviation of each URL's price over one-hour sliding windows.

    Pages can arrive arbitrarily late, so windows are never finalized and are not kept in Spark's
    state store. Each batch writes its 15-minute moments by day to ``<work_dir>/moments``, and the
    affected windows are recomputed from them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_day(quotes.compute_price_moments(batch_df), "quarter")
        ) as moments_df:
            journal = write_journal_batch(
                moments_df, batch_id, f"{work_dir}/moments", [DAY]
            )
            affected_windows_df = quotes.assign_sliding_windows(moments_df)
            bounds_df = affected_windows_df.select(
                explode(array("window.start", "window.end")).alias("at")
            )
            history_df = quotes.assign_sliding_windows(
                journal.read(collect_partitions(with_day(bounds_df, "at"), [DAY]))
            )
            stats_df = quotes.compute_sliding_statistics(
                semi_join(history_df, affected_windows_df, ["url", "window"])
            )
            upsert_by_day(stats_df, output, "window_start", ["url", "window_start"])

    return start(
        quotes.extract_prices(quote_pages), process_batch, output, work_dir, interval
    )


def serve_latest_quotes(
    quote_pages: DataFrame, output: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per URL with its latest price and the number of subsequent failed fetches.

    A late price may fall between failures, so the table retains all pages from each URL's latest
    price onward. Each batch appends a layer of its own size. Read the table with ``latest_quotes``.
    """
    recent_pages_table = _open_recent_pages_table(quote_pages.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            recent_pages_table.add(batch_df, batch_id)

    pages_df = quotes.extract_prices(quote_pages).select(*_QUOTE_COLUMNS)
    return start(pages_df, process_batch, output, work_dir, interval)


def latest_quotes(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest quote per URL from the table maintained by ``serve_latest_quotes``."""
    return quotes.get_latest_quotes(_open_recent_pages_table(spark, output).read())


def _open_recent_pages_table(spark: SparkSession, location: str) -> LayeredTable:
    schema_ddl = "page_id long, url string, fetched_at timestamp_ntz, price double"
    return LayeredTable(
        spark, location, StructType.fromDDL(schema_ddl), quotes.since_last_price
    )


def alert_on_price_jumps(
    quote_pages: DataFrame,
    output: str,
    work_dir: str,
    interval: str | None = None,
    threshold: float = 0.02,
) -> StreamingQuery:
    """Maintain a table of quotes that differ from the previous quote by more than ``threshold``.

    A late page may add or retract alerts on its own day and at the start of the URL's next day with
    quotes. Only those days are recomputed for that URL, each starting from the previous close.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            journal = write_journal_batch(
                batch_df, batch_id, f"{work_dir}/prices", [DAY]
            )
            affected_prices_df = semi_join(
                journal.read(collect_partitions(batch_df, [DAY])),
                batch_df,
                _URL_DAY_KEYS,
            )
            closes_df = _update_closes(affected_prices_df, f"{work_dir}/closes")
            affected_day = explode(array_compact(array(DAY, "next_day"))).alias(DAY)
            affected_keys_df = materialize(
                semi_join(closes_df, batch_df, _URL_DAY_KEYS).select(
                    "url", affected_day
                ),
                "due",
            )
        prev_closes_df = closes_df.select("url", "close.*", col("next_day").alias(DAY))
        prices_df = (
            journal.read(collect_partitions(affected_keys_df, [DAY]))
            .select(*_QUOTE_COLUMNS, DAY)
            .unionByName(prev_closes_df)
        )
        jumps_df = quotes.detect_price_jumps(
            semi_join(prices_df, affected_keys_df, _URL_DAY_KEYS),
            threshold,
            _URL_DAY_KEYS,
        )
        alerts_df = with_day(jumps_df, "fetched_at")
        Folder.like(alerts_df, output, [DAY]).upsert(
            alerts_df, ["url"], replaced=affected_keys_df
        )

    positive_prices_df = (
        quotes.extract_prices(quote_pages)
        .filter(col("price") > 0)
        .select(*_QUOTE_COLUMNS)
    )
    return start(
        with_day(positive_prices_df, "fetched_at"),
        process_batch,
        output,
        work_dir,
        interval,
    )


def _update_closes(full_day_prices_df: DataFrame, location: str) -> DataFrame:
    """Upsert daily closes and return all closes for the affected URLs, with a ``next_day`` column."""
    with cached(
        quotes.compute_daily_closes(full_day_prices_df).withColumnRenamed(
            "quote_date", DAY
        )
    ) as updates_df:
        closes_table = Folder.like(updates_df, location, [DAY])
        closes_table.upsert(updates_df, ["url"])
        closes_df = semi_join(closes_table.read(), updates_df, ["url"])
        next_day = lead(DAY).over(Window.partitionBy("url").orderBy(DAY))
        return materialize(closes_df.withColumn("next_day", next_day), "closes")
