"""Job that extracts prices from a batch of fetched quote pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from basketlake.operators.quotes import extract_prices, has_price
from basketlake.sources.folders import Folder, write_report


def extract_quote_prices(quote_pages: DataFrame, output: str, reports: str) -> Folder:
    """Write each page's price, or the reason it is missing, overwriting the previous output.

    ``<reports>/unpriced_pages`` counts the pages without a price by URL and cause.
    """
    prices = extract_prices(quote_pages)
    folder = Folder.like(prices, output)
    folder.replace(prices)
    unpriced = folder.read().filter(~has_price()).groupBy("url", "cause")
    write_report(
        unpriced.agg(count("*").alias("page_count")), reports, "unpriced_pages"
    )
    return folder
