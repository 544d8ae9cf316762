"""Plans for building price series from fetched quote pages.

SQL cannot parse HTML, so the queries here read from a ``page_texts(page_id, price_text)`` table
containing the text of each page's price element, as extracted by an HTML parser.
"""

from pyspark.sql import DataFrame, SparkSession

from basketlake.jobs.quotes import extract_quote_prices
from basketlake.operators import quotes
from basketlake.plans.shared_sql import NUMBER_PATTERN
from basketlake.plans.workspace import Workspace
from basketlake.sources.inputs import load, load_stream
from basketlake.streaming import quotes as streams

_PAGES = rf"""(
    SELECT *, if(regexp_full_match(plain, '{NUMBER_PATTERN}') AND isfinite(number), number, NULL)
                  AS price
    FROM (SELECT page_id, url, fetched_at,
                 coalesce(http_status BETWEEN 400 AND 599, true) AS failed,
                 if(failed, NULL, price_text) AS found,
                 regexp_replace(replace(replace(found, '.', ''), ',', '.'),
                                '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS plain,
                 try_cast(plain AS DOUBLE) AS number
          FROM quote_pages JOIN page_texts USING (page_id)))"""

_IN_FETCH_ORDER = "PARTITION BY url ORDER BY fetched_at, page_id"


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.extract_prices(load(spark, data_dir, "quote_pages"))


def quote_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price from each fetched page, or null if none can be extracted."""
    lake = Workspace(spark)
    prices = extract_quote_prices(
        load(spark, data_dir, "quote_pages"), lake.output, lake.reports
    )
    return prices.read().select("page_id", "url", "fetched_at", "price")


QUOTE_PRICE_EXTRACT_SQL = f"SELECT page_id, url, fetched_at, price FROM {_PAGES}"


def html_quote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's price or failure cause (failed request, no element or invalid number)."""
    return _load_prices(spark, data_dir).select("page_id", "url", "price", "cause")


HTML_QUOTE_EXTRACT_SQL = f"""
SELECT page_id, url, price, CASE WHEN failed THEN 'request' WHEN found IS NULL THEN 'element'
                                 WHEN price IS NULL THEN 'number' END AS cause
FROM {_PAGES}"""


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each price element and its parsed numeric value."""
    with_price_text = _load_prices(spark, data_dir).dropna(subset="price_text")
    return with_price_text.select("page_id", "price_text", "price")


PARSE_PRICE_SQL = f"""
SELECT page_id, found AS price_text, price FROM {_PAGES} WHERE found IS NOT NULL"""


def quote_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily closing price, price change and three-row moving average."""
    return quotes.daily_changes(_load_prices(spark, data_dir))


QUOTE_DAILY_CHANGES_SQL = f"""
SELECT *, close_price - lag(close_price) OVER by_day AS price_change,
       (quote_date - lag(quote_date) OVER by_day)::INT AS gap_days,
       avg(close_price) OVER (by_day ROWS 2 PRECEDING) AS moving_close
FROM (SELECT url, fetched_at::DATE AS quote_date, count(*) AS quote_count,
             last(price ORDER BY fetched_at, page_id) AS close_price
      FROM {_PAGES} WHERE price IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (PARTITION BY url ORDER BY quote_date)"""


def quote_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which consecutive fetches of a URL returned no price."""
    return quotes.find_outages(_load_prices(spark, data_dir))


QUOTE_OUTAGES_SQL = f"""
WITH failing AS (
    SELECT *, row_number() OVER fetches AS place, lead(fetched_at) OVER fetches AS next_at
    FROM {_PAGES} WINDOW fetches AS ({_IN_FETCH_ORDER}) QUALIFY price IS NULL
)
SELECT url, arg_min(page_id, place) AS first_page_id, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*) AS page_count, count(*) FILTER (failed) AS http_errors,
       last(next_at ORDER BY place) AS recovered_at
FROM (SELECT *, place - row_number() OVER ({_IN_FETCH_ORDER}) AS run FROM failing)
GROUP BY url, run HAVING count(*) >= 2"""


def stream_quote_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages and return hourly OHLC candles."""
    lake = Workspace(spark)
    page_stream = load_stream(spark, data_dir, "quote_pages")
    streams.build_candles(page_stream, lake.output, lake.work_dir).awaitTermination()
    return lake.read_output(
        "url string, hour_start timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, quote_count bigint"
    )


STREAM_QUOTE_CANDLES_SQL = f"""
SELECT url, date_trunc('hour', fetched_at) AS hour_start,
       first(price ORDER BY fetched_at, page_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY fetched_at, page_id) AS close_price,
       count(*) AS quote_count
FROM {_PAGES} WHERE price IS NOT NULL GROUP BY ALL"""


def stream_quote_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages and return the price mean and stddev over one-hour sliding windows."""
    lake = Workspace(spark)
    page_stream = load_stream(spark, data_dir, "quote_pages")
    streams.track_moving_prices(
        page_stream, lake.output, lake.work_dir
    ).awaitTermination()
    return lake.read_output(
        "url string, window_start timestamp_ntz, quote_count bigint, mean_price double, "
        "price_deviation double"
    )


STREAM_QUOTE_MOVING_AVERAGE_SQL = f"""
SELECT url, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS quote_count, avg(price) AS mean_price, stddev_samp(price) AS price_deviation
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {_PAGES} WHERE price IS NOT NULL)
GROUP BY ALL"""


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages and return each coin's latest price and subsequent failure count."""
    lake = Workspace(spark)
    page_stream = load_stream(spark, data_dir, "quote_pages")
    streams.serve_latest_quotes(
        page_stream, lake.output, lake.work_dir
    ).awaitTermination()
    return streams.latest_quotes(spark, lake.output)


STREAM_LATEST_QUOTES_SQL = f"""
SELECT url, arg_max(price, place) AS price,
       max(fetched_at) FILTER (price IS NOT NULL) AS priced_at, max(fetched_at) AS last_fetched_at,
       count(*) - coalesce(max(place) FILTER (price IS NOT NULL), 0) AS failures_since
FROM (SELECT *, row_number() OVER ({_IN_FETCH_ORDER}) AS place FROM {_PAGES}) GROUP BY url"""


def stream_quote_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages and return alerts for price changes of more than two percent."""
    lake = Workspace(spark)
    page_stream = load_stream(spark, data_dir, "quote_pages")
    streams.alert_on_price_jumps(
        page_stream, lake.output, lake.work_dir
    ).awaitTermination()
    return lake.read_output(
        "page_id bigint, url string, fetched_at timestamp_ntz, price double, "
        "previous_price double, relative_change double"
    )


STREAM_QUOTE_JUMPS_SQL = f"""
SELECT page_id, url, fetched_at, price, lag(price) OVER ({_IN_FETCH_ORDER}) AS previous_price,
       price / previous_price - 1 AS relative_change
FROM {_PAGES} WHERE price > 0 QUALIFY abs(relative_change) > 0.02"""
