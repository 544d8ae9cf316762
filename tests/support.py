"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import inspect
import io
import math
import re
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from functools import cache
from html.parser import HTMLParser
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlake.schemas import INPUT_SCHEMAS


class _PriceElementParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.text = None
        self.depth = 0

    def parse_comment(self, i, report=True):
        # The HTML spec treats "<!-->" and "<!--->" as empty comments and "--!>" as a terminator.
        # HTMLParser does the former only if no comment follows, the latter only in newer releases.
        comment_match = re.match("(?s)<!--(-?>|.*?--!?>)", self.rawdata[i:])
        return (
            i + comment_match.end()
            if comment_match
            else super().parse_comment(i, report)
        )

    def handle_starttag(self, tag, attrs):
        if tag == "div" and self.depth:
            self.depth += 1
        elif (
            tag == "div"
            and self.text is None
            and ("data-test", "instrument-price-last") in attrs
        ):
            self.text, self.depth = "", 1

    def handle_endtag(self, tag):
        if tag == "div" and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if self.depth and not self.cdata_elem:
            self.text += data


def price_text(html: str | None) -> str | None:
    """Extract the text of a page's price element using the standard library's HTML parser."""
    parser = _PriceElementParser()
    parser.feed(html or "")
    parser.close()
    return parser.text


def get_reference_sql(plan: Callable) -> str | None:
    """Return the reference DuckDB query defined in the plan's module, if any."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view per input table, plus ``page_texts``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    pages = connection.sql("SELECT page_id, html FROM quote_pages").fetchall()
    page_texts = {
        "page_id": pa.array([page_id for page_id, _ in pages], pa.int64()),
        "price_text": pa.array([price_text(html) for _, html in pages], pa.string()),
    }
    connection.register("page_texts", pa.table(page_texts))
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, in no particular order."""
    return _to_tuples(df.toArrow())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"{actual.total()} rows instead of {expected.total()}: got {unexpected[:3]}, not {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, not {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan as text."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
