"""Strict CSV line parsing, with quotes escaped by doubling and backslashes treated as literals.

Spark's CSV reader silently repairs unescaped and unclosed quotes, which would let truncated lines
pass as valid records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into unquoted values; null unless it has exactly ``num_fields`` valid fields."""
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed_fields = when(is_well_formed, transform(raw_fields, _unquote))
    tokens = split(line, ",")
    return when(line.contains('"'), parsed_fields).when(
        size(tokens) == num_fields, tokens
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
