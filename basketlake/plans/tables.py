"""Plans for catalog registration, SQL access and table maintenance."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, unix_date

from basketlake.jobs import publishing, repairs
from basketlake.jobs.compaction import compact_table
from basketlake.jobs.landing import register_uploads
from basketlake.operators.hot_groups import estimate_task_count
from basketlake.plans.shared_sql import (
    DATE_FROM_KEYS,
    PADDED_KEYS,
    extract_day_keys_sql,
)
from basketlake.plans.workspace import Workspace
from basketlake.schemas import DATE, DAY_KEYS
from basketlake.session import get_shuffle_partitions
from basketlake.sources.catalog import Table
from basketlake.sources.csv_files import has_line_breaks, read_export
from basketlake.sources.folders import Folder
from basketlake.sources.inputs import load
from basketlake.sources.layouts import CSV_TABLE, RAW_TABLE, REFINED_TABLE

FIRST_DAY = datetime.date(2025, 1, 1)
LAST_DAY = datetime.date(2025, 1, 31)

_FILES_BEFORE_COMPACTION = 3

_AS_CSV_READS_IT = """
SELECT * REPLACE (nullif(index_code, '') AS index_code, nullif(segmento, '') AS segmento,
                  nullif(codigo_acao, '') AS codigo_acao, nullif(nome_acao, '') AS nome_acao,
                  nullif(nome_tipo_acao, '') AS nome_tipo_acao)
FROM refined_history"""


def _create_lake_with_history(spark: SparkSession, data_dir: str) -> Workspace:
    lake = Workspace(spark)
    lake.store_refined(load(spark, data_dir, "refined_history"))
    return lake


def _count_rows_per_partition(table: Table) -> DataFrame:
    return table.read().groupBy(*table.keys).agg(count("*").alias("row_count"))


def parquet_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external Parquet table over existing raw partitions and return its rows."""
    lake = Workspace(spark)
    lake.store_raw(load(spark, data_dir, "raw_snapshot"))
    return Table.ensure(spark, lake.raw, RAW_TABLE).read()


PARQUET_TABLE_CREATE_SQL = "SELECT * FROM raw_snapshot"


def catalog_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw and refined tables over existing data and count rows per partition."""
    lake = _create_lake_with_history(spark, data_dir)
    lake.store_raw(load(spark, data_dir, "raw_snapshot"))
    raw_table, refined_table = publishing.bootstrap_catalog(
        spark, lake.raw, lake.refined
    )
    counts_df = (
        _count_rows_per_partition(raw_table)
        .withColumn("layer", lit("raw"))
        .unionByName(
            _count_rows_per_partition(refined_table).withColumn(
                "layer", lit("refined")
            ),
            allowMissingColumns=True,
        )
    )
    return counts_df.select("layer", *DAY_KEYS, DATE, "row_count")


CATALOG_BOOTSTRAP_SQL = """
SELECT 'raw' AS layer, ano, mes, dia, NULL::DATE AS data_pregao, count(*) AS row_count
FROM raw_snapshot GROUP BY ano, mes, dia
UNION ALL
SELECT 'refined', ano, mes, dia, data_pregao, count(*)
FROM refined_history GROUP BY ano, mes, dia, data_pregao"""


def partition_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register partitions from the uploads' object keys and return all raw table partitions."""
    lake = Workspace(spark)
    Table.ensure(spark, lake.raw, RAW_TABLE).replace(
        load(spark, data_dir, "raw_snapshot")
    )
    return register_uploads(load(spark, data_dir, "raw_files"), lake.raw)


PARTITION_REGISTER_SQL = f"""
WITH named AS (
    SELECT ano, mes, dia, count(*) AS uploads
    FROM (SELECT {extract_day_keys_sql("object_key")} FROM raw_files)
    WHERE ano || mes || dia IS NOT NULL GROUP BY ALL
), known AS (SELECT DISTINCT ano, mes, dia FROM raw_snapshot)
SELECT ano, mes, dia, known.ano IS NULL AS is_new, coalesce(uploads, 0) AS upload_count
FROM known FULL JOIN named USING (ano, mes, dia)"""


def csv_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as an external CSV table and read it back."""
    history_df = load(spark, data_dir, "refined_history")
    return publishing.publish_csv_table(
        history_df, Workspace(spark).address("export")
    ).read()


CSV_TABLE_PUBLISH_SQL = _AS_CSV_READS_IT


def csv_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table over existing CSV files and count rows per partition."""
    address = Workspace(spark).address("export")
    Folder(spark, address.location, CSV_TABLE).replace(
        load(spark, data_dir, "refined_history")
    )
    return _count_rows_per_partition(Table.ensure(spark, address, CSV_TABLE))


CSV_TABLE_CREATE_SQL = """
SELECT ano, mes, dia, count(*) AS row_count FROM refined_history GROUP BY ALL"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to plain CSV files and read them back with the declared schema."""
    history_df = load(spark, data_dir, "refined_history")
    export = publishing.export_csv(history_df, Workspace(spark).output)
    return read_export(
        spark, export.location, splittable=not has_line_breaks(history_df)
    )


CSV_SCAN_SQL = _AS_CSV_READS_IT


def sql_over_refined(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Query the published table with SQL for daily totals per sector in a date range."""
    lake = _create_lake_with_history(spark, data_dir)
    return publishing.query_date_range(spark, lake.refined, first_day, last_day)


SQL_OVER_REFINED_SQL = f"""
SELECT data_pregao, segmento, count(*) AS row_count, count(DISTINCT index_code) AS index_count,
       count(DISTINCT codigo_acao) AS ticker_count,
       sum(quantidade_teorica)::DECIMAL(28, 0) AS total_quantidade_teorica
FROM refined_history WHERE data_pregao BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}' GROUP BY ALL"""


def misdated_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair misdated snapshots in the published history and return the result."""
    lake = _create_lake_with_history(spark, data_dir)
    return repairs.repair_misdated_rows(spark, lake.refined, lake.reports).read()


MISDATED_ROWS_REPAIR_SQL = f"""
SELECT * EXCLUDE (captured) REPLACE (coalesce(captured, data_pregao) AS data_pregao)
FROM (SELECT *, {DATE_FROM_KEYS} AS captured FROM refined_history
      QUALIFY captured IS NULL
           OR data_pregao = max(data_pregao) OVER (PARTITION BY index_code, ano, mes, dia))"""


def legacy_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy table's snapshots into the published history and return the result."""
    lake = _create_lake_with_history(spark, data_dir)
    return repairs.merge_legacy_table(
        load(spark, data_dir, "legacy_history"), lake.refined
    ).read()


LEGACY_TABLE_MERGE_SQL = f"""
WITH upgraded AS (
    SELECT index_code, NULL::VARCHAR, codigo_acao, nome_acao, nome_tipo_acao,
           try_cast(percentual_participacao_acao AS DECIMAL(18, 3)), NULL::DECIMAL(18, 3),
           round(quantidade_teorica)::DECIMAL(18, 0), {PADDED_KEYS},
           coalesce(data_pregao, {DATE_FROM_KEYS})
    FROM legacy_history
)
SELECT * FROM refined_history
UNION ALL SELECT * FROM upgraded ANTI JOIN refined_history USING (index_code, ano, mes, dia)"""


def standardize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to a separate table with normalized text and forward-filled attributes."""
    target_address = Workspace(spark).address("refined", "standardized")
    history_df = load(spark, data_dir, "refined_history")
    return repairs.publish_standardized(history_df, target_address).read()


def _normalize_text_sql(column: str) -> str:
    """Return SQL that normalizes whitespace, case and Unicode form, mapping blanks to null.

    DuckDB uppercases one character at a time, so the sharp s is expanded first.
    """
    collapsed = rf"regexp_replace({column}, '[\t-\r\x85\p{{Z}}]+', ' ', 'g')"
    return f"nullif(nfc_normalize(upper(replace(trim({collapsed}), 'ß', 'ss'))), '')"


def _daily_mode_sql(column: str) -> str:
    return f"""(
    SELECT ticker, data_pregao, first({column} ORDER BY votes DESC, {column}) AS known
    FROM (SELECT ticker, data_pregao, {column}, count(*) AS votes FROM cleaned GROUP BY ALL)
    WHERE {column} IS NOT NULL GROUP BY ALL)"""


STANDARDIZE_HISTORY_SQL = f"""
WITH cleaned AS (
    SELECT *, {_normalize_text_sql("codigo_acao")} AS ticker, {_normalize_text_sql("nome_acao")} AS issuer,
           {_normalize_text_sql("nome_tipo_acao")} AS share_class, {_normalize_text_sql("segmento")} AS sector
    FROM refined_history
)
SELECT index_code, coalesce(sector, s.known) AS segmento, cleaned.ticker AS codigo_acao,
       coalesce(issuer, i.known) AS nome_acao, coalesce(share_class, c.known) AS nome_tipo_acao,
       percentual_participacao_acao, percentual_participacao_acumulada, quantidade_teorica,
       ano, mes, dia, cleaned.data_pregao,
       (cleaned.ticker IS DISTINCT FROM cleaned.codigo_acao)::INTEGER
           + (issuer IS DISTINCT FROM cleaned.nome_acao)::INTEGER
           + (share_class IS DISTINCT FROM cleaned.nome_tipo_acao)::INTEGER
           + (sector IS DISTINCT FROM cleaned.segmento)::INTEGER AS respelled_count,
       (issuer IS NULL AND i.known IS NOT NULL)::INTEGER
           + (share_class IS NULL AND c.known IS NOT NULL)::INTEGER
           + (sector IS NULL AND s.known IS NOT NULL)::INTEGER AS filled_count
FROM cleaned
ASOF LEFT JOIN {_daily_mode_sql("issuer")} i USING (ticker, data_pregao)
ASOF LEFT JOIN {_daily_mode_sql("share_class")} c USING (ticker, data_pregao)
ASOF LEFT JOIN {_daily_mode_sql("sector")} s USING (ticker, data_pregao)"""


def compact_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as several files per partition, compact it and return the result."""
    lake = Workspace(spark)
    history_df = load(spark, data_dir, "refined_history")
    salt = pmod(F.hash(*history_df.columns), lit(_FILES_BEFORE_COMPACTION))
    estimated_tasks = estimate_task_count(spark, history_df.count())
    num_partitions = max(
        get_shuffle_partitions(spark), estimated_tasks, _FILES_BEFORE_COMPACTION
    )
    repartitioned_df = history_df.repartitionById(
        num_partitions, unix_date(DATE) * _FILES_BEFORE_COMPACTION + salt
    )
    Folder(spark, lake.refined.location, REFINED_TABLE).overwrite(
        repartitioned_df, regroup=False
    )
    return compact_table(spark, lake.refined, lake.reports).read()


COMPACT_PUBLISHED_TABLE_SQL = "SELECT * FROM refined_history"
