"""Table storage layouts: schema, partition keys, file format and format options."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from basketlake.schemas import (
    DATE,
    DAY_KEYS,
    RAW_SCHEMA,
    RAW_COMMENTS,
    REFINED_SCHEMA,
    REFINED_COMMENTS,
    STANDARDIZED_SCHEMA,
)


@dataclass(frozen=True)
class Layout:
    """Storage definition shared by a table's readers, writers and DDL."""

    schema: StructType
    partition_keys: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    comments: Mapping[str, str] = field(default_factory=dict)


def csv_dialect(escape: str) -> dict[str, str]:
    """Return CSV options that use a header and preserve whitespace and line breaks in values."""
    return {
        "sep": ",",
        "quote": '"',
        "escape": escape,
        "header": "true",
        "encoding": "UTF-8",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so limit their size.
        "maxRecordsPerFile": "500000",
    }


RAW_TABLE = Layout(RAW_SCHEMA, DAY_KEYS, comments=RAW_COMMENTS)
REFINED_TABLE = Layout(REFINED_SCHEMA, (*DAY_KEYS, DATE), comments=REFINED_COMMENTS)
STANDARDIZED_TABLE = Layout(
    STANDARDIZED_SCHEMA, (*DAY_KEYS, DATE), comments=REFINED_COMMENTS
)
REFINED_DAYS = Layout(REFINED_SCHEMA, DAY_KEYS)
CSV_TABLE = Layout(
    REFINED_SCHEMA, DAY_KEYS, "csv", csv_dialect(escape="\\"), REFINED_COMMENTS
)
CSV_EXPORT = Layout(REFINED_SCHEMA, (), "csv", csv_dialect(escape='"'))
