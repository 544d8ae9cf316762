"""Plans that transform the raw table into the published table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlake.functions import numbers
from basketlake.jobs import refining
from basketlake.operators import refine
from basketlake.plans.shared_sql import (
    CHANGE_COLUMNS,
    DATE_FROM_KEYS,
    MOVING_MEAN_COLUMN,
    REFINED_COLUMNS,
    REFINED_RAW,
    ROW_WINDOW,
    quantity_band_sql,
    parse_quantity_sql,
    refine_sql,
    parse_weight_sql,
)
from basketlake.plans.workspace import Workspace
from basketlake.schemas import INDEX
from basketlake.sources import raw
from basketlake.sources.folders import Folder
from basketlake.sources.inputs import load
from basketlake.sources.layouts import REFINED_DAYS
from basketlake.sources.ticker_folders import read_by_ticker

DAY = datetime.date(2025, 2, 3)
FIRST_DAY = datetime.date(2025, 2, 5)
LAST_DAY = datetime.date(2025, 2, 12)

_RAW_DAY = (
    f"raw_snapshot WHERE ano = '{DAY:%Y}' AND mes = '{DAY:%m}' AND dia = '{DAY:%d}'"
)


def _create_lake_with_raw_folders(spark: SparkSession, data_dir: str) -> Workspace:
    lake = Workspace(spark)
    lake.store_raw(load(spark, data_dir, "raw_snapshot"))
    return lake


def _day_partition_path(lake: Workspace, day: datetime.date) -> str:
    return f"{lake.raw.location}/ano={day:%Y}/mes={day:%m}/dia={day:%d}/"


def partition_scan(
    spark: SparkSession, data_dir: str, day: datetime.date = DAY
) -> DataFrame:
    """Read one daily raw partition, deriving the partition columns from its path."""
    return raw.read_day(
        spark, _day_partition_path(_create_lake_with_raw_folders(spark, data_dir), day)
    )


PARTITION_SCAN_SQL = f"SELECT * FROM {_RAW_DAY}"


def raw_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Read the raw partitions in an inclusive date range."""
    lake = _create_lake_with_raw_folders(spark, data_dir)
    return raw.read_days(spark, lake.raw.location, first_day, last_day)


RAW_RANGE_SCAN_SQL = f"""
SELECT *, {DATE_FROM_KEYS} AS data_pregao FROM raw_snapshot
WHERE data_pregao BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw columns to their published names, leaving the values as strings."""
    return refine.rename_columns(load(spark, data_dir, "raw_snapshot"))


RENAME_COLUMNS_SQL = """
SELECT * RENAME (segment AS segmento, cod AS codigo_acao, asset AS nome_acao,
                 type AS nome_tipo_acao, part AS percentual_participacao_acao,
                 partacum AS percentual_participacao_acumulada, theoricalqty AS quantidade_teorica)
FROM raw_snapshot"""


def trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a trading date to the raw rows, derived from their partition columns."""
    return refine.with_trade_date(load(spark, data_dir, "raw_snapshot"))


TRADE_DATE_SQL = f"SELECT *, {DATE_FROM_KEYS} AS data_pregao FROM raw_snapshot"


def parse_grouped_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quantity with its parsed numeric value."""
    quantity = numbers.parse_grouped_integer(col("theoricalqty")).alias("quantity")
    return load(spark, data_dir, "raw_snapshot").select(
        INDEX, "cod", "theoricalqty", quantity
    )


PARSE_GROUPED_INTEGER_SQL = f"""
SELECT index_code, cod, theoricalqty, {parse_quantity_sql("theoricalqty")} AS quantity FROM raw_snapshot"""


def parse_comma_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw weight and sector weight with their parsed decimal values."""
    return load(spark, data_dir, "raw_snapshot").select(
        INDEX,
        "cod",
        "part",
        "partacum",
        numbers.parse_comma_decimal(col("part")).alias("weight"),
        numbers.parse_comma_decimal(col("partacum")).alias("sector_weight"),
    )


PARSE_COMMA_DECIMAL_SQL = f"""
SELECT index_code, cod, part, partacum,
       {parse_weight_sql("part")} AS weight, {parse_weight_sql("partacum")} AS sector_weight
FROM raw_snapshot"""


def refine_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine all raw rows without writing the result."""
    return refine.refine(load(spark, data_dir, "raw_snapshot"))


REFINE_SNAPSHOT_SQL = f"SELECT * FROM {REFINED_RAW}"


def refine_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the refined partitions from all raw partitions and return their rows."""
    lake = _create_lake_with_raw_folders(spark, data_dir)
    return refining.backfill(spark, lake.raw.location, lake.output).read()


REFINE_BACKFILL_SQL = REFINE_SNAPSHOT_SQL


def refined_path_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill over existing history, overwriting only the partitions present in the raw table."""
    lake = _create_lake_with_raw_folders(spark, data_dir)
    Folder(spark, lake.output, REFINED_DAYS).replace(
        load(spark, data_dir, "refined_history")
    )
    return refining.backfill(spark, lake.raw.location, lake.output).read()


REFINED_PATH_WRITE_SQL = f"""
WITH new AS {REFINED_RAW}
SELECT * FROM refined_history ANTI JOIN new USING (ano, mes, dia) UNION ALL SELECT * FROM new"""


def refined_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine all raw partitions into a new catalog table and return its rows."""
    lake = Workspace(spark)
    return refining.publish_days(
        load(spark, data_dir, "raw_snapshot"), lake.refined
    ).read()


REFINED_TABLE_WRITE_SQL = REFINE_SNAPSHOT_SQL


def refine_publish_day(
    spark: SparkSession, data_dir: str, day: datetime.date = DAY
) -> DataFrame:
    """Refine and publish one daily raw partition, then return the updated history."""
    lake = _create_lake_with_raw_folders(spark, data_dir)
    lake.store_refined(load(spark, data_dir, "refined_history"))
    return refining.publish_day(
        spark, _day_partition_path(lake, day), lake.refined
    ).read()


REFINE_PUBLISH_DAY_SQL = f"""
WITH new AS {refine_sql(_RAW_DAY)}
SELECT * FROM refined_history ANTI JOIN new USING (ano, mes, dia, data_pregao)
UNION ALL SELECT * FROM new"""


def ticker_partitioned_write(
    spark: SparkSession, data_dir: str, day: datetime.date = DAY
) -> DataFrame:
    """Write one day of refined rows, partitioned by trading date and ticker, and read it back."""
    lake = _create_lake_with_raw_folders(spark, data_dir)
    refining.publish_day_by_ticker(spark, _day_partition_path(lake, day), lake.output)
    return read_by_ticker(spark, lake.output)


TICKER_PARTITIONED_WRITE_SQL = f"""
SELECT * REPLACE (nullif(codigo_acao, '') AS codigo_acao) FROM {refine_sql(_RAW_DAY)}"""


def refine_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of accepted and quarantined rows; ``reason`` is null for accepted rows."""
    lake = Workspace(spark)
    raw_df = load(spark, data_dir, "raw_snapshot")
    accepted, rejected = refining.refine_with_quarantine(
        raw_df, lake.output, lake.reports
    )
    return accepted.read().unionByName(
        rejected.read().drop("raw"), allowMissingColumns=True
    )


REFINE_WITH_QUARANTINE_SQL = f"""
WITH checked AS (
    SELECT *, CASE WHEN data_pregao IS NULL THEN 'bad_date'
                   WHEN coalesce(trim(codigo_acao, ' '), '') = '' THEN 'no_ticker'
                   WHEN coalesce(percentual_participacao_acao NOT BETWEEN 0 AND 100, true)
                       THEN 'bad_weight'
                   WHEN coalesce(quantidade_teorica < 0, true) THEN 'bad_quantity' END AS flaw
    FROM {REFINED_RAW}
)
SELECT {REFINED_COLUMNS},
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN count(DISTINCT row({REFINED_COLUMNS})) OVER same_key > 1 THEN 'conflict'
            WHEN row_number() OVER same_key > 1 THEN 'duplicate' END AS reason
FROM checked WINDOW same_key AS (PARTITION BY index_code, codigo_acao, data_pregao, flaw)"""


def enrich_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add size band, daily changes and moving average to new rows, using history for lookback."""
    lake = Workspace(spark)
    raw_df = load(spark, data_dir, "raw_snapshot")
    history_df = load(spark, data_dir, "refined_history")
    return refining.enrich_new_days(
        raw_df, history_df, lake.output, lake.reports
    ).read()


ENRICH_NEW_DAYS_SQL = f"""
WITH new AS (SELECT * FROM {REFINED_RAW} WHERE data_pregao IS NOT NULL),
combined AS (
    SELECT * FROM refined_history ANTI JOIN new USING (index_code, data_pregao)
    UNION ALL SELECT * FROM new
), enriched AS (
    SELECT *, {quantity_band_sql("quantidade_teorica")} AS classificacao_quantidade_teorica,
           {CHANGE_COLUMNS}, {MOVING_MEAN_COLUMN}
    FROM combined {ROW_WINDOW}
)
SELECT * FROM enriched SEMI JOIN new USING (index_code, data_pregao)"""
