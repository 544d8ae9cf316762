"""Parsers for numeric strings. Invalid input returns null instead of failing the job.

The feed uses ``1.234.567`` for quantities and ``2,345`` for weights, and quote pages use
``12.345,6``. Each format has its own parser, since ``1.5`` is 15 in two of them and 1.5 in one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    log10,
    octet_length,
    regexp_extract,
    replace,
    translate,
    when,
)
from pyspark.sql.types import DecimalType

from basketlake.functions.evaluation import let
from basketlake.schemas import QUANTITY_TYPE, WEIGHT_TYPE

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]*+"


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a number with a decimal point, rounding half away from zero; null on overflow."""
    # try_cast throws on extreme exponents and accepts non-ASCII digits. Input that may contain
    # either must first parse as a double of moderate magnitude.
    is_plain = (
        (octet_length(text) == length(text)) & ~text.contains("e") & ~text.contains("E")
    )
    magnitude = F.abs(text.try_cast("double"))
    is_safe = is_plain | (F.abs(log10(magnitude)) < 40)
    is_zero = (magnitude < 1) & text.rlike(rf"\A\s*+{_NUMBER_PATTERN}\s*+\z")
    return when(is_safe, text.try_cast(data_type)).when(is_zero, lit(0).cast(data_type))


def parse_grouped_integer(text: Column) -> Column:
    """Parse a quantity such as ``1.234.567``, treating every dot as a thousands separator."""
    return parse_decimal(replace(text, lit("."), lit("")), QUANTITY_TYPE)


def parse_comma_decimal(text: Column) -> Column:
    """Parse a weight such as ``2,345``, treating every comma as a decimal separator."""
    return parse_decimal(replace(text, lit(","), lit(".")), WEIGHT_TYPE)


def parse_price(text: Column) -> Column:
    """Parse a finite price such as ``12.345,6``, ignoring surrounding Unicode whitespace."""
    normalised = translate(text, ",.", ".")
    number = regexp_extract(
        normalised,
        rf"\A{_WHITESPACE_PATTERN}({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}\z",
        1,
    )
    return let(
        number.try_cast("double"),
        lambda price: when(F.abs(price) < float("inf"), price),
    )
