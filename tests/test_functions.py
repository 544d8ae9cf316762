"""Column expressions against known values and against the standard library.

All pages and documents here, the broken ones included, are made up for the tests.
"""

import csv
import datetime
import io
import json
from decimal import Decimal
from urllib.parse import unquote_plus

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from basketlake.functions import csv_text, days, json_text, numbers, paths
from basketlake.functions.bands import size_band
from basketlake.functions.html_text import (
    decode_number_characters,
    extract_element_text,
)
from basketlake.operators.quotes import PRICE_ELEMENT
from basketlake.schemas import API_MEMBER_SCHEMA
from basketlake.session import create_small_dataframe
from tests.builders import evaluate
from tests.support import price_text

batch_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def text_batch_strategy(*pieces: str):
    """Batches of texts that are glued together from the given pieces."""
    text = st.lists(st.sampled_from(pieces), max_size=12).map("".join)
    return st.lists(text, min_size=150, max_size=150)


NUMBER_PARSING_CASES = {
    "1.234.567": ("1234567", None, 1234567.0),
    "2,345": (None, "2.345", 2.345),
    "12.345,6": (None, None, 12345.6),
    "1.5": ("15", "1.5", 15.0),
    "0,0005": (None, "0.001", 0.0005),
    "-0,0005": (None, "-0.001", -0.0005),
    " +7 ": ("7", "7", 7.0),
    "25e-1": ("3", "2.5", 2.5),
    "999999999999999,9995": (None, None, 1e15),
    "9" * 19: (None, None, 1e19),
    "0e50": ("0", "0", 0.0),
    "1e-2147483647": ("0", "0", 0.0),
    "1e2147483647": (None, None, None),
    "\xa07 ": (None, None, 7.0),
    **dict.fromkeys(
        [None, "", "x", "1d", "0f", "NaN", "Infinity", "1 0", "١٢"], (None,) * 3
    ),
}


def test_each_number_format_has_its_own_reading(spark):
    def all_three(text):
        parsers = (
            numbers.parse_grouped_integer,
            numbers.parse_comma_decimal,
            numbers.parse_price,
        )
        return struct(*(parse(text).alias(parse.__name__) for parse in parsers))

    expected = [
        (q and Decimal(q), w and Decimal(w), price)
        for q, w, price in NUMBER_PARSING_CASES.values()
    ]
    assert evaluate(spark, all_three, list(NUMBER_PARSING_CASES)) == expected


@batch_settings
@given(st.lists(st.integers(1 - 10**18, 10**18 - 1), min_size=50, max_size=50))
def test_formatted_numbers_read_back(spark, values):
    grouped = [f"{value:,}".replace(",", ".") for value in values]
    assert evaluate(spark, numbers.parse_grouped_integer, grouped) == values
    weights = [Decimal(value).scaleb(-3) for value in values]
    with_comma = [f"{weight:f}".replace(".", ",") for weight in weights]
    assert evaluate(spark, numbers.parse_comma_decimal, with_comma) == weights


def test_band_bounds_are_strict(spark):
    bands = {
        "5000000001": "Muito Alta",
        "5000000000": "Alta",
        "3000000001": "Alta",
        "3000000000": "Média",
        "1000000001": "Média",
        "1000000000": "Baixa",
        None: "Baixa",
    }
    found = evaluate(
        spark, lambda text: size_band(text.cast("decimal(18,0)")), list(bands)
    )
    assert found == list(bands.values())


def test_only_single_digits_are_padded(spark):
    assert evaluate(spark, days.two_digits, ["7", "07", "123"]) == ["07", "07", "123"]


@pytest.mark.parametrize(
    "path", ["raw/", "raw/ano=2025/mes=7/dia=10/", "ano=25/mes=07/dia=10"]
)
def test_a_day_folder_needs_all_three_keys(path):
    with pytest.raises(ValueError, match="lacks"):
        days.require_day_keys(path)


def test_weekdays_match_counting(spark):
    dates = [datetime.date(1969, 12, 20) + datetime.timedelta(n) for n in range(25)]
    ranges = [(first, last) for first in dates for last in dates if first <= last]
    rows = create_small_dataframe(spark, ranges, "first date, last date")
    counted = rows.select("*", days.count_weekdays(col("first"), col("last"))).collect()
    for first, last, count in counted:
        assert count == sum(
            first <= date <= last and date.weekday() < 5 for date in dates
        )


@batch_settings
@given(
    text_batch_strategy(
        "a",
        "é",
        "+",
        "%",
        "%2",
        "%3D",
        "%2B",
        "%25",
        "%C3%A9",
        "%zz",
        "%FF",
        "%-1",
        "/",
    )
)
def test_keys_decode_like_form_data(spark, keys):
    assert evaluate(spark, paths.form_decode, keys) == list(map(unquote_plus, keys))


def test_a_folder_is_the_key_before_its_last_slash(spark):
    keys = ["x.parquet", "a/b/x", "a//x", "line\nbreak/x"]
    folders = evaluate(spark, lambda key: paths.object_folder(lit("b"), key), keys)
    assert folders == ["s3://b//", "s3://b/a/b/", "s3://b/a//", "s3://b/line\nbreak/"]


def is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


@batch_settings
@given(
    text_batch_strategy(
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        "1",
        "0",
        " ",
        "null",
        "NaN",
        "'",
        '"',
        "\t",
    )
)
def test_json_validity_is_strict(spark, texts):
    texts = [
        *texts,
        *(text[:3] for text in texts),
        '{"a":1,"a":2}',
        '"\\q"',
        "/**/1",
        "+1",
        "1.",
    ]
    assert evaluate(spark, json_text.is_valid_json, texts) == list(map(is_json, texts))


def test_json_numbers_stay_as_written(spark):
    def tickers(body):
        return json_text.json_records(
            json_text.quote_numbers(body), "results", API_MEMBER_SCHEMA
        )["cod"]

    elements = r'{"cod": 1.50}, {"cod":-0}, {"cod":1E+3}, {"cod":"a\": 1.0, \\"}, {"cod":false}'
    expected = ["1.50", "-0", "1E+3", 'a": 1.0, \\', "false"]
    bodies = [f'{{"results": [{elements}]}}', f'{{"results": [7, {elements}]}}']
    assert evaluate(spark, tickers, bodies) == [expected, [None, *expected]]


@batch_settings
@given(text_batch_strategy("a", '"', ",", "\\", " ", "\n"))
def test_csv_fields_read_back(spark, values):
    def line_of(value: str) -> str:
        line = io.StringIO()
        csv.writer(line).writerow(["x", value])
        return line.getvalue().removesuffix("\r\n")

    def second_field(line):
        return csv_text.split_fields(line, 2)[1]

    assert evaluate(spark, second_field, list(map(line_of, values))) == values


def test_malformed_csv_lines_are_not_repaired(spark):
    lines = ["a", "a,b,c", '"a,b', 'a"b,c', '"a"b,c', 'a,"b\\"c"', ' "a",b']
    assert (
        evaluate(spark, lambda line: csv_text.split_fields(line, 2), lines)
        == [None] * 7
    )


PRICE_HTML_TAG = '<div data-test="instrument-price-last">'


def text_of_price(html):
    return decode_number_characters(extract_element_text(html, *PRICE_ELEMENT))


@batch_settings
@given(
    text_batch_strategy(
        PRICE_HTML_TAG,
        "<DIV class=a\nDATA-TEST = 'instrument-price-last' hidden>",
        '<div title="a>b" data-test=instrument-price-last>',
        '<div data-test="instrument-price-last"/>',
        '<div data-test="instrument-price-last-close">',
        '<div data-test="Instrument-Price-Last">',
        '<div x-data-test="instrument-price-last">',
        '<divider data-test="instrument-price-last">',
        f"<a title='{PRICE_HTML_TAG}'>",
        f"<!-- {PRICE_HTML_TAG}9</div> -->",
        f"<SCRIPT>'{PRICE_HTML_TAG}9</div><!--'</script>",
        *("<!-- <script> -->", "<!-->", "<!--->", f"<!-- {PRICE_HTML_TAG}8 --!>"),
        '<div data-test="instrument&#45;price&#x2D;l&#097st">',
        '<div data-test="instrument&#450;price-last">',
        "<div path=ends/with/a/slash/>",
        *(
            "<div>",
            "<div/>",
            "</div>",
            "</DIV >",
            "<b>",
            "</b>",
            "<br/>",
            "<!DOCTYPE html>",
        ),
        *(
            "1",
            "2.0",
            ",",
            " ",
            " < ",
            ">",
            "&#44;",
            "&#x31;",
            "&nbsp;",
            "&comma;",
            " & ",
        ),
    )
)
def test_element_text_matches_an_html_parser(spark, pages):
    assert evaluate(spark, text_of_price, pages) == list(map(price_text, pages))


def test_very_long_documents_are_read_whole(spark):
    filler = '<p class="x">a &amp; b</p><!-- c -->' * 30_000
    pages = [
        f"{filler}{PRICE_HTML_TAG}{'<div>' * 500}1,5{'</div>' * 501}{filler}",
        "<a " * 100_000,
    ]
    assert evaluate(spark, text_of_price, pages) == ["1,5", None]

    body = json.dumps({"results": [{"cod": 'a"' * 20}] * 30_000 + [{"cod": 1.5}]})
    assert evaluate(spark, json_text.quote_numbers, [body]) == [
        body.replace("1.5", '"1.5"')
    ]
