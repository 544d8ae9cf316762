"""Data quality reports for the raw and published tables."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import quality
from basketlake.plans.shared_sql import (
    DATE_FROM_KEYS,
    REFINED_RAW,
    parse_quantity_sql,
    parse_weight_sql,
)
from basketlake.sources.inputs import load


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, missing values and unparseable numbers per raw daily partition."""
    return quality.profile_raw_quality(load(spark, data_dir, "raw_snapshot"))


RAW_QUALITY_REPORT_SQL = f"""
SELECT ano, mes, dia, {DATE_FROM_KEYS} IS NOT NULL AS real_date, count(*) AS row_count,
       count(*) - count(DISTINCT raw_snapshot) AS repeated_rows,
       count(*) FILTER (coalesce(trim(cod, ' '), '') = '') AS missing_ticker,
       count(*) - count(part) AS null_weight, count(*) - count(theoricalqty) AS null_quantity,
       count(part) - count({parse_weight_sql("part")}) AS bad_weight,
       count(partacum) - count({parse_weight_sql("partacum")}) AS bad_sector_weight,
       count(theoricalqty) - count({parse_quantity_sql("theoricalqty")}) AS bad_quantity
FROM raw_snapshot GROUP BY ano, mes, dia"""


def publication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw snapshots are missing or outdated in the published table."""
    raw = load(spark, data_dir, "raw_snapshot")
    history = load(spark, data_dir, "refined_history")
    return quality.get_publication_backlog(raw, history)


PUBLICATION_BACKLOG_SQL = f"""
WITH refined AS (SELECT * FROM {REFINED_RAW} WHERE data_pregao IS NOT NULL), tagged AS (
    SELECT 'raw' AS kind, * FROM refined
    UNION ALL SELECT 'published', * FROM refined_history
    UNION ALL SELECT 'add', * FROM (FROM refined EXCEPT ALL FROM refined_history)
    UNION ALL SELECT 'remove', * FROM (FROM refined_history EXCEPT ALL FROM refined)
)
SELECT index_code, data_pregao, count(*) FILTER (kind = 'raw') AS raw_rows,
       count(*) FILTER (kind = 'published') AS published_rows,
       count(*) FILTER (kind = 'add') AS rows_to_add,
       count(*) FILTER (kind = 'remove') AS rows_to_remove,
       CASE WHEN published_rows = 0 THEN 'unpublished'
            WHEN rows_to_add + rows_to_remove > 0 THEN 'outdated' ELSE 'current' END AS status
FROM tagged GROUP BY index_code, data_pregao HAVING raw_rows > 0"""


def weight_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published snapshot's weights sum to 100."""
    return quality.check_weight_totals(load(spark, data_dir, "refined_history"))


WEIGHT_TOTAL_CHECK_SQL = """
SELECT index_code, data_pregao, count(*) AS row_count,
       count(*) - count(percentual_participacao_acao) AS null_weights,
       sum(percentual_participacao_acao)::DECIMAL(28, 3) AS total_weight,
       null_weights = 0 AND abs(total_weight - 100) <= 0.0005 * row_count AS balanced
FROM refined_history GROUP BY index_code, data_pregao"""


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an index has no published snapshot."""
    return quality.find_missing_days(load(spark, data_dir, "refined_history"))


MISSING_SNAPSHOT_DAYS_SQL = """
WITH spans AS (
    SELECT index_code, min(data_pregao) AS first_date, max(max(data_pregao)) OVER () AS last_date
    FROM refined_history GROUP BY index_code
), expected AS (
    SELECT *, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS data_pregao
    FROM spans
), missing AS (
    SELECT *, data_pregao - (row_number() OVER (PARTITION BY index_code ORDER BY data_pregao))::INT
                  AS run
    FROM expected ANTI JOIN refined_history USING (index_code, data_pregao)
)
SELECT index_code, min(data_pregao) AS gap_start, max(data_pregao) AS gap_end,
       count(*)::INT AS missing_days,
       (count(*) FILTER (isodow(data_pregao) <= 5))::INT AS missing_weekdays,
       bool_or(data_pregao = last_date) AS is_open
FROM missing GROUP BY index_code, run"""


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each snapshot as stale if its contents match the previous snapshot."""
    return quality.flag_stale_snapshots(load(spark, data_dir, "refined_history"))


STALE_SNAPSHOTS_SQL = """
WITH contents AS (
    SELECT index_code, data_pregao,
           list_sort(list(DISTINCT json_array(codigo_acao, percentual_participacao_acao::VARCHAR,
                                              quantidade_teorica::VARCHAR)::VARCHAR)) AS entries
    FROM refined_history GROUP BY ALL
), marked AS (
    SELECT index_code, data_pregao,
           entries IS NOT DISTINCT FROM
               lag(entries) OVER (PARTITION BY index_code ORDER BY data_pregao) AS is_stale
    FROM contents
)
SELECT *, max(data_pregao) FILTER (NOT is_stale)
              OVER (PARTITION BY index_code ORDER BY data_pregao) AS content_since
FROM marked"""


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (index, ticker, date) keys in the published table."""
    return quality.find_duplicate_keys(load(spark, data_dir, "refined_history"))


REPEATED_KEY_REPORT_SQL = """
SELECT index_code, codigo_acao, data_pregao, count(*) AS row_count,
       count(DISTINCT refined_history) AS version_count,
       count(DISTINCT (ano, mes, dia)) AS capture_days,
       min(percentual_participacao_acao) AS min_weight,
       max(percentual_participacao_acao) AS max_weight
FROM refined_history WHERE codigo_acao IS NOT NULL
GROUP BY index_code, codigo_acao, data_pregao HAVING count(*) > 1"""
