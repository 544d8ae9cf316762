"""Helpers for object storage keys and folder paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    url_decode,
    url_encode,
    when,
)


def form_decode(text: Column) -> Column:
    """URL-decode ``+`` and UTF-8 ``%XX`` escapes once, leaving malformed escapes unchanged."""
    return url_decode(regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"))


def object_folder(bucket: Column, key: Column) -> Column:
    """Return the S3 URI of an object's parent folder, with a trailing slash."""
    parent = regexp_extract(key, r"(?s)\A(.*)/", 1)
    return concat(lit("s3://"), bucket, lit("/"), parent, lit("/"))


def percent_encode_parts(path: Column) -> Column:
    """Encode each segment of a relative path to be filesystem-safe and prevent path traversal."""

    def encode_segment(segment: Column) -> Column:
        escaped = replace(url_encode(segment), lit("."), lit("%2E"))
        digest = concat(lit("%%"), sha2(segment, 256))
        return when(length(escaped).between(1, 255), escaped).otherwise(digest)

    return array_join(transform(split(path, "/"), encode_segment), "/")
