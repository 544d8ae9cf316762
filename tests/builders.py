"""Helpers for building test input rows."""

import datetime
import json
import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from basketlake.schemas import INPUT_SCHEMAS
from basketlake.session import create_small_dataframe


def july_date(day: int) -> datetime.date:
    return datetime.date(2025, 7, day)


def july_timestamp(day: int, hour: int = 12, minute: int = 0) -> datetime.datetime:
    return datetime.datetime(2025, 7, day, hour, minute)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``."""
    return create_small_dataframe(spark, rows, INPUT_SCHEMAS[name])


def raw_row(
    ticker, day, part="1,000", quantity="1.000", index="IX", month="07"
) -> tuple:
    day = day if isinstance(day, str) else f"{day:02d}"
    return (index, "S", ticker, "NAME", "ON", part, part, quantity, "2025", month, day)


def refined_row(
    ticker, date, weight="1", quantity=1000, index="IX", name="NAME", stamp=None
):
    date = july_date(date) if isinstance(date, int) else date
    weight, quantity = (
        None if n is None else Decimal(str(n)) for n in (weight, quantity)
    )
    partition_values = (f"{date:%Y}", f"{date:%m}", f"{date:%d}")
    return (
        index,
        "S",
        ticker,
        name,
        "ON",
        weight,
        weight,
        quantity,
        *partition_values,
        stamp or date,
    )


def upload_row(file_id, key, tickers, index="IX", landed_at=None) -> tuple:
    constituents = [dict(zip(("cod", "part"), (ticker, "1,5"))) for ticker in tickers]
    return (
        file_id,
        landed_at or july_timestamp(20),
        "landing",
        key,
        index,
        constituents,
    )


def payload_row(payload_id, captured_at, *tickers, index="IX", page=1, status=200):
    body = json.dumps(
        {"results": [{"cod": t, "asset": t, "part": "1,5"} for t in tickers]}
    )
    return (payload_id, captured_at, index, page, status, body)


def notification_row(notification_id, key):
    record = {"s3": {"bucket": {"name": "landing"}, "object": {"key": key}}}
    return (notification_id, july_timestamp(20), json.dumps({"Records": [record]}))


def quote_page_row(page_id, fetched_at, price, url="url", status=200) -> tuple:
    html = f'<div data-test="instrument-price-last">{price}</div>'
    return (page_id, fetched_at, url, status, html)


def evaluate(spark: SparkSession, column_fn, texts: list[str | None]) -> list:
    """Apply ``column_fn`` to each text and return the results in input order."""
    df = create_small_dataframe(spark, list(enumerate(texts)), "place int, text string")
    result_col: Column = column_fn(df["text"])
    return [result for _, result in sorted(df.select("place", result_col).collect())]


def list_data_files(location: str) -> dict[str, int]:
    """Map each data file under a local directory to its modification time."""
    root = Path(location.removeprefix("file:"))
    files = (path for path in root.rglob("part-*") if "_staged" not in path.parts)
    return {str(path.relative_to(root)): os.stat(path).st_mtime_ns for path in files}


def count_rows_written_since(location: str, snapshot: dict[str, int]) -> int:
    """Count the rows in local files added or modified since a ``list_data_files`` snapshot."""
    changed_files = list_data_files(location).items() - snapshot.items()
    return sum(
        pq.read_metadata(Path(location, name)).num_rows for name, _ in changed_files
    )
