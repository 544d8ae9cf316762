"""String normalisation for whitespace, case and Unicode form."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    octet_length,
    regexp_replace,
    trim,
    upper,
    when,
)


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def standard_spelling(text: Column) -> Column:
    """Trim, collapse whitespace, uppercase and normalise to NFC, keeping accents; null if blank."""

    @arrow_udf("string")
    def normalise_nfc(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        composed = [
            unicodedata.normalize("NFC", value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(composed, pa.string()).take(encoded.indices)

    upper_text = upper(trim(regexp_replace(text, r"\p{IsWhite_Space}+", " ")))
    # Spark has no Unicode normalisation. ASCII needs none, so send only non-ASCII text to the UDF.
    non_ascii_text = when(octet_length(text) > length(text), upper_text)
    return when(~is_blank(text), coalesce(normalise_nfc(non_ascii_text), upper_text))
