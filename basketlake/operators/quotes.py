"""Extract prices from fetched quote pages and analyze each URL's price series.

The table may be heavily skewed toward one URL, so windows partitioned by URL either run after a
daily aggregation or use ``OrderedGroups``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    lag,
    sqrt,
    struct,
    var_pop,
    when,
)

from basketlake.functions.days import truncate_to_hour
from basketlake.functions.evaluation import evaluate_once
from basketlake.functions.html_text import (
    decode_number_characters,
    extract_element_text,
)
from basketlake.functions.numbers import parse_price
from basketlake.functions.responses import request_failed
from basketlake.operators.joins import lookup_join
from basketlake.operators.ordered_groups import OrderedGroups, sum_of
from basketlake.session import materialize

# The HTML element containing the last price, as (tag, attribute name, attribute value).
PRICE_ELEMENT = ("div", "data-test", "instrument-price-last")
FETCH_ORDER = ("fetched_at", "page_id")

_WINDOW_LENGTH = "60 minutes"
_WINDOW_SLIDE = "15 minutes"


def has_price() -> Column:
    """Return whether a row from ``extract_prices`` has a price."""
    return col("price").isNotNull()


def _quote_struct() -> Column:
    """Wrap the price in a struct that sorts by fetch order, so ``max`` returns the latest quote."""
    return struct(*FETCH_ORDER, "price")


def extract_prices(quote_pages: DataFrame) -> DataFrame:
    """Extract each page's ``price_text`` and ``price``, or the ``cause`` of the failure.

    The cause is ``request``, ``element`` or ``number``. No currency is assumed.
    """
    failed = request_failed(col("http_status"))
    text = decode_number_characters(extract_element_text(col("html"), *PRICE_ELEMENT))
    cause = (
        when(failed, "request")
        .when(col("price_text").isNull(), "element")
        .when(~has_price(), "number")
    )
    return (
        quote_pages.withColumn("price_text", evaluate_once(when(~failed, text)))
        .withColumn("price", evaluate_once(parse_price(col("price_text"))))
        .select(
            "page_id", "url", "fetched_at", "price_text", "price", cause.alias("cause")
        )
    )


def compute_daily_closes(prices: DataFrame) -> DataFrame:
    """Compute the quote count and last quote (the ``close`` struct) per URL and day."""
    return (
        prices.filter(has_price())
        .groupBy("url", col("fetched_at").cast("date").alias("quote_date"))
        .agg(F.count("*").alias("quote_count"), F.max(_quote_struct()).alias("close"))
    )


def daily_changes(prices: DataFrame, period: int = 3) -> DataFrame:
    """Compute daily closes per URL with their change, gap in days and row-based moving average."""
    daily_window = Window.partitionBy("url").orderBy("quote_date")
    close = col("close.price")
    return compute_daily_closes(prices).select(
        "url",
        "quote_date",
        "quote_count",
        close.alias("close_price"),
        (close - lag(close).over(daily_window)).alias("price_change"),
        datediff("quote_date", lag("quote_date").over(daily_window)).alias("gap_days"),
        avg(close).over(daily_window.rowsBetween(1 - period, 0)).alias("moving_close"),
    )


def find_outages(prices: DataFrame, min_pages: int = 2) -> DataFrame:
    """Find each URL's runs of consecutive pages without a price, and their recovery times."""
    # Slicing a hot URL scans its input more than once, so materialize to avoid reparsing the HTML.
    materialized = materialize(
        prices.select("url", *FETCH_ORDER, "price", "cause"), "prices"
    )
    pages = OrderedGroups.of(materialized, ["url"], FETCH_ORDER)
    price_flag = has_price().cast("int")

    def when_failed(value: Column) -> Column:
        return when(~has_price(), value)

    # Gaps and islands: an outage and the page that ends it share the same count of earlier prices.
    return (
        pages.running(prices_so_far=sum_of(price_flag))
        .rows()
        .groupBy("url", (col("prices_so_far") - price_flag).alias("run"))
        .agg(
            F.min(when_failed(struct(*FETCH_ORDER)))["page_id"].alias("first_page_id"),
            F.min(when_failed(col("fetched_at"))).alias("started_at"),
            F.max(when_failed(col("fetched_at"))).alias("ended_at"),
            count_if(~has_price()).alias("page_count"),
            count_if(col("cause") == "request").alias("http_errors"),
            F.max(when(has_price(), col("fetched_at"))).alias("recovered_at"),
        )
        .filter(col("page_count") >= min_pages)
        .drop("run")
    )


def compute_hourly_candles(prices: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per URL and clock hour."""
    return (
        prices.filter(has_price())
        .groupBy("url", truncate_to_hour(col("fetched_at")).alias("hour_start"))
        .agg(
            F.min(_quote_struct())["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(_quote_struct())["price"].alias("close_price"),
            F.count("*").alias("quote_count"),
        )
    )


def compute_price_moments(prices: DataFrame) -> DataFrame:
    """Compute partial aggregates for window statistics per URL and 15-minute ``quarter``."""
    quarter_hour = F.window("fetched_at", _WINDOW_SLIDE)
    return (
        prices.filter(has_price())
        .groupBy("url", quarter_hour["start"].alias("quarter"))
        .agg(
            F.count("*").alias("quotes"),
            avg("price").alias("mean"),
            (var_pop("price") * F.count("*")).alias("squares"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )


def assign_sliding_windows(moments: DataFrame) -> DataFrame:
    """Assign each ``compute_price_moments`` row to every one-hour ``window`` that contains it."""
    return moments.withColumn(
        "window", F.window("quarter", _WINDOW_LENGTH, _WINDOW_SLIDE)
    )


def compute_sliding_statistics(windowed: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of prices per URL and window.

    Expects the output of ``assign_sliding_windows``. The total sum of squared deviations is the
    sum of squares within the 15-minute buckets plus the sum of squares between them.
    """
    count = F.sum("quotes")
    total = F.sum(col("quotes") * col("mean"))
    window_spec = Window.partitionBy("url", "window")
    mean_delta = col("mean") - total.over(window_spec) / count.over(window_spec)
    stddev = (
        when(count < 2, None)
        .when(F.min("low") == F.max("high"), 0.0)
        .otherwise(sqrt(F.sum("squares") / (count - 1)))
    )
    return (
        windowed.withColumn("squares", col("squares") + col("quotes") * mean_delta**2)
        .groupBy("url", "window")
        .agg(
            col("window.start").alias("window_start"),
            count.alias("quote_count"),
            (total / count).alias("mean_price"),
            stddev.alias("price_deviation"),
        )
        .drop("window")
    )


def since_last_price(prices: DataFrame) -> DataFrame:
    """Keep each URL's last priced page and any later failures, which fully determine its status."""
    sort_key = struct(*FETCH_ORDER)
    last_priced = prices.groupBy("url").agg(
        F.max(when(has_price(), sort_key)).alias("last_priced")
    )
    is_recent = col("last_priced").isNull() | (sort_key >= col("last_priced"))
    return (
        lookup_join(prices, last_priced, ["url"]).filter(is_recent).drop("last_priced")
    )


def get_latest_quotes(recent_prices: DataFrame) -> DataFrame:
    """Return each URL's last price and subsequent failure count from ``since_last_price`` rows."""
    return recent_prices.groupBy("url").agg(
        F.max("price").alias("price"),
        F.max(when(has_price(), col("fetched_at"))).alias("priced_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        count_if(~has_price()).alias("failures_since"),
    )


def detect_price_jumps(
    prices: DataFrame, threshold: float, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Find changes between consecutive positive prices that exceed a relative ``threshold``."""
    return (
        OrderedGroups.of(prices.filter(col("price") > 0), keys, FETCH_ORDER)
        .look_back(1, lambda window: {"previous_price": lag("price").over(window)})
        .rows()
        .select("page_id", "url", "fetched_at", "price", "previous_price")
        .withColumn("relative_change", col("price") / col("previous_price") - 1)
        .filter(F.abs("relative_change") > threshold)
    )
