"""Strict JSON parsing built on ``from_json``.

By default ``from_json`` accepts single quotes and trailing text, rewrites ``1.50`` as ``1.5`` and
nulls an entire array if one element has the wrong type. These helpers work around those issues.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one strictly valid JSON value; never null."""
    # The sentinel is the second element only if there is no trailing content. It holds the input's
    # hash, so the input cannot spoof it. Objects are skipped, which is faster than copying them.
    digest = xxhash64(text)
    sentinel = concat(lit('{"_end":'), digest.cast("string"), lit("}"))
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed_digest = get(
        from_json(wrapped, "array<struct<_end: bigint>>", _STRICT_JSON_OPTIONS), 1
    )["_end"]
    parsed_sentinel = get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
    return when(parsed_digest == digest, True).otherwise(
        parsed_sentinel.eqNullSafe(sentinel)
    )


def json_field(text: Column, name: str, data_type: DataType) -> Column:
    """Extract a top-level field; null for a missing field, type mismatch or non-object input."""
    return from_json(
        text, StructType([StructField(name, data_type)]), _STRICT_JSON_OPTIONS
    )[name]


def json_elements(text: Column, name: str) -> Column:
    """Extract the elements of a top-level array field as strings."""
    return json_field(text, name, ArrayType(StringType()))


def json_length(text: Column, name: str) -> Column:
    """Return the length of a top-level array field, or null if there is no such array."""
    empty_structs = json_field(text, name, ArrayType(StructType()))
    return coalesce(array_size(empty_structs), array_size(json_elements(text, name)))


def json_records(text: Column, name: str, schema: StructType) -> Column:
    """Parse a top-level array field into structs; non-object elements have all-null fields."""
    # Prevent string elements that start with a brace from being parsed as objects.
    escaped_json = regexp_replace(text, r'([\[,]\s*+")(?=(?: |\\[nrt])*+\{)', "$1-")
    fallback_records = transform(
        json_elements(escaped_json, name),
        lambda element: from_json(element, schema, _STRICT_JSON_OPTIONS),
    )
    return coalesce(json_field(text, name, ArrayType(schema)), fallback_records)


def quote_numbers(text: Column) -> Column:
    """Quote the numeric fields of a valid JSON document to preserve their original formatting."""
    # A quote after a letter or digit can only close a string, in this case a field name.
    return regexp_replace(text, r'("(?<=\w")\s*+:\s*+)(-?\d[\d.eE+-]*+)', '$1"$2"')


def clear_string_values(text: Column) -> Column:
    """Replace string values in valid JSON with empty strings, keeping keys and other values."""
    return regexp_replace(
        text, rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}', '$1""'
    )
