"""Column names and declared schemas of every table the library reads or publishes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the published table.
INDEX = "index_code"
SECTOR = "segmento"
TICKER = "codigo_acao"
NAME = "nome_acao"
SHARE_CLASS = "nome_tipo_acao"
WEIGHT = "percentual_participacao_acao"
SECTOR_WEIGHT = "percentual_participacao_acumulada"
QUANTITY = "quantidade_teorica"
DAY_KEYS = ("ano", "mes", "dia")
DATE = "data_pregao"

# A snapshot is one index on one date; a series is one ticker within one index.
SNAPSHOT_KEYS = (INDEX, DATE)
SERIES_KEYS = (INDEX, TICKER)

# Ticker attributes from the feed that are independent of the index.
DESCRIPTION_COLUMNS = (NAME, SHARE_CLASS, SECTOR)

WEIGHT_TYPE = DecimalType(18, 3)
QUANTITY_TYPE = DecimalType(18, 0)

# Index member field names as returned by the exchange's API.
MEMBER_FIELDS = ("segment", "cod", "asset", "type", "part", "partAcum", "theoricalQty")
RAW_COLUMNS = tuple(field.lower() for field in MEMBER_FIELDS)
REFINED_NAMES = dict(
    zip(
        RAW_COLUMNS,
        (SECTOR, TICKER, NAME, SHARE_CLASS, WEIGHT, SECTOR_WEIGHT, QUANTITY),
    )
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


API_MEMBER_SCHEMA = StructType(_string_fields(*MEMBER_FIELDS))

RAW_SCHEMA = StructType(_string_fields(INDEX, *RAW_COLUMNS, *DAY_KEYS))

REFINED_SCHEMA = StructType(
    _string_fields(INDEX, SECTOR, TICKER, NAME, SHARE_CLASS)
    + _fields(WEIGHT_TYPE, WEIGHT, SECTOR_WEIGHT)
    + _fields(QUANTITY_TYPE, QUANTITY)
    + _string_fields(*DAY_KEYS)
    + _fields(DateType(), DATE)
)

STANDARDIZED_SCHEMA = StructType(
    [*REFINED_SCHEMA, *_fields(IntegerType(), "respelled_count", "filled_count")]
)

LEGACY_SCHEMA = StructType(
    _string_fields(INDEX, TICKER, NAME, SHARE_CLASS)
    + _fields(DecimalType(18, 2), QUANTITY, WEIGHT)
    + _fields(DateType(), DATE)
    + _fields(IntegerType(), *DAY_KEYS)
)

PAYLOADS_SCHEMA = StructType(
    _fields(LongType(), "payload_id")
    + _fields(TimestampNTZType(), "captured_at")
    + _string_fields(INDEX)
    + _fields(IntegerType(), "page_number", "http_status")
    + _string_fields("body")
)

RAW_FILES_SCHEMA = StructType(
    _fields(LongType(), "file_id")
    + _fields(TimestampNTZType(), "landed_at")
    + _string_fields("bucket_name", "object_key", INDEX)
    + _fields(ArrayType(StructType(_string_fields(*RAW_COLUMNS))), "members")
)

NOTIFICATIONS_SCHEMA = StructType(
    _fields(LongType(), "notification_id")
    + _fields(TimestampNTZType(), "sent_at")
    + _string_fields("body")
)

EXPORT_LINES_SCHEMA = StructType(
    _fields(LongType(), "export_id")
    + _fields(IntegerType(), "line_no")
    + _string_fields("line_text")
)

QUOTE_PAGES_SCHEMA = StructType(
    _fields(LongType(), "page_id")
    + _fields(TimestampNTZType(), "fetched_at")
    + _string_fields("url")
    + _fields(IntegerType(), "http_status")
    + _string_fields("html")
)

INPUT_SCHEMAS = {
    "refined_history": REFINED_SCHEMA,
    "raw_snapshot": RAW_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "notifications": NOTIFICATIONS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "legacy_history": LEGACY_SCHEMA,
    "quote_pages": QUOTE_PAGES_SCHEMA,
}

REFINED_COMMENTS = {
    INDEX: "Index that holds the stock",
    SECTOR: "Sector",
    TICKER: "Ticker",
    NAME: "Name of the issuer",
    SHARE_CLASS: "Share class",
    WEIGHT: "Weight in the index, in percent",
    SECTOR_WEIGHT: "Total weight of the sector, as the feed reports it",
    QUANTITY: "Theoretical quantity of shares",
    DATE: "Trading date",
}
RAW_COMMENTS = {
    raw: REFINED_COMMENTS[refined] for raw, refined in REFINED_NAMES.items()
}
