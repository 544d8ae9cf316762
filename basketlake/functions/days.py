"""Conversions between dates, timestamps and the day partition keys ``ano``, ``mes`` and ``dia``.

All conversions are independent of the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    floor,
    get,
    hour,
    least,
    length,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    regexp_extract_all,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    when,
)

from basketlake.schemas import DAY_KEYS

# Regex for each day partition key's path segment.
DAY_KEY_PATTERNS = {
    "ano": "ano=([0-9]{4})",
    "mes": "mes=([0-9]{2})",
    "dia": "dia=([0-9]{2})",
}


def two_digits(key: Column) -> Column:
    """Format a month or day as a string, zero-padding single digits."""
    text = key.cast("string")
    return when(length(text) == 1, concat(lit("0"), text)).otherwise(text)


def padded_day_keys() -> dict[str, Column]:
    """Return the existing day key columns as zero-padded strings."""
    year, month, day = map(col, DAY_KEYS)
    return dict(
        zip(DAY_KEYS, (year.cast("string"), two_digits(month), two_digits(day)))
    )


def day_keys_from_date(date: Column) -> dict[str, Column]:
    """Derive day keys from a date or timestamp, formatted as ``yyyy``, ``MM`` and ``dd``."""
    text = date.cast("date").cast("string")
    return dict(
        zip(DAY_KEYS, (text.substr(1, 4), text.substr(6, 2), text.substr(9, 2)))
    )


def day_keys_from_path(path: Column) -> dict[str, Column]:
    """Extract the first occurrence of each day key from a path; missing keys are null."""
    return {
        key: get(regexp_extract_all(path, lit(pattern), 1), 0)
        for key, pattern in DAY_KEY_PATTERNS.items()
    }


def day_keys_from_file_path(path: Column) -> dict[str, Column]:
    """Extract the keys of a file's parent day partition, padded or not; all null if it has none."""
    pattern = r"/ano=([0-9]{4})/mes=([0-9]{1,2})/dia=([0-9]{1,2})/[^/]*\z"
    return {
        key: nullif(regexp_extract(path, pattern, group), lit(""))
        for group, key in enumerate(DAY_KEYS, 1)
    }


def require_day_keys(path: str) -> dict[str, str]:
    """Parse day keys from complete path segments, raising ``ValueError`` if any is missing."""
    matches = {
        key: re.search(f"/{regex}/", f"/{path}/")
        for key, regex in DAY_KEY_PATTERNS.items()
    }
    missing = [key for key, match in matches.items() if match is None]
    if missing:
        raise ValueError(
            f"{path!r} lacks {', '.join(missing)}; expected a folder like ano=2025/mes=02/dia=03"
        )
    return {key: match[1] for key, match in matches.items()}


def date_from_day_keys() -> Column:
    """Build a date from the day keys cast to integers; null if they do not form a valid date."""
    year, month, day = (col(key).try_cast("int") for key in DAY_KEYS)
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(year.between(1, 9999), midnight.cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null for anything else."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def count_weekdays(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) in an inclusive date range."""

    def weekdays_before(date: Column) -> Column:
        days_since_base_monday = unix_date(date) + 3
        return floor(days_since_base_monday / 7) * 5 + least(weekday(date), lit(5))

    return (weekdays_before(date_add(end_date, 1)) - weekdays_before(start_date)).cast(
        "int"
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` value to the start of the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds between two ``timestamp_ntz`` values."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("long")
