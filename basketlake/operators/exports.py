"""Parse and validate CSV exports of the published table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import DataType, DateType, DecimalType

from basketlake.functions.csv_text import split_fields
from basketlake.functions.days import parse_iso_date
from basketlake.functions.evaluation import evaluate_once
from basketlake.functions.numbers import parse_decimal
from basketlake.schemas import INDEX, REFINED_SCHEMA


def _split_line_fields() -> Column:
    return split_fields(col("line_text"), len(REFINED_SCHEMA))


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    return parse_iso_date(text) if isinstance(data_type, DateType) else text


def with_declared_types(df: DataFrame) -> DataFrame:
    """Cast exported string columns to the published schema; unparseable values become null."""
    return df.withColumns(
        {
            field.name: _parse_as_type(df[field.name], field.dataType)
            for field in REFINED_SCHEMA
        }
    )


def parse_export_lines(export_lines: DataFrame) -> DataFrame:
    """Parse CSV lines into rows of the published table, skipping headers and malformed lines."""
    line_keys = ("export_id", "line_no")
    raw_values = [nullif(col("fields")[i], lit("")) for i in range(len(REFINED_SCHEMA))]
    return with_declared_types(
        export_lines.select(
            *line_keys, evaluate_once(_split_line_fields()).alias("fields")
        )
        .filter(col("fields").isNotNull() & ~raw_values[0].eqNullSafe(INDEX))
        .select(
            *line_keys,
            *(
                value.alias(name)
                for value, name in zip(raw_values, REFINED_SCHEMA.names)
            )
        )
    )


def rejected_lines(export_lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that are malformed or have the wrong number of fields."""
    return export_lines.filter((col("line_text") != "") & _split_line_fields().isNull())
