"""Summaries of the published history and of its CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.jobs import analysis
from basketlake.operators import summaries
from basketlake.operators.low_weights import explain_low_weights
from basketlake.operators.refine import refine_dated
from basketlake.plans.shared_sql import (
    EXACT_MEAN_WEIGHT,
    REFINED_RAW,
    ROW_ORDER,
    quantity_band_sql,
    parse_decimal_sql,
    stock_stats_sql,
    top_stocks_sql,
)
from basketlake.plans.workspace import Workspace
from basketlake.sources.inputs import load


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the CSV exports into typed rows."""
    return analysis.scan_exports(
        load(spark, data_dir, "export_lines"), Workspace(spark).reports
    )


_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

EXPORT_CSV_SCAN_SQL = rf"""
WITH split AS (
    SELECT export_id, line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] AS f
    FROM export_lines WHERE regexp_full_match(line_text, '{_FIELD}(,{_FIELD}){{11}}')
)
SELECT export_id, line_no, f[1] AS index_code, f[2] AS segmento, f[3] AS codigo_acao,
       f[4] AS nome_acao, f[5] AS nome_tipo_acao,
       {parse_decimal_sql("f[6]", 3)} AS percentual_participacao_acao,
       {parse_decimal_sql("f[7]", 3)} AS percentual_participacao_acumulada,
       {parse_decimal_sql("f[8]", 0)} AS quantidade_teorica, f[9] AS ano, f[10] AS mes, f[11] AS dia,
       if(regexp_full_match(f[12], '\d{{4}}-\d\d-\d\d'), try_cast(f[12] AS DATE), NULL)
           AS data_pregao
FROM split WHERE f[1] IS DISTINCT FROM 'index_code'"""


def export_top_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stocks by mean weight in the CSV exports."""
    lines = load(spark, data_dir, "export_lines")
    return analysis.analyse_exports(lines, Workspace(spark).reports).drop("row_count")


EXPORT_TOP_STOCKS_SQL = f"""
SELECT * EXCLUDE (row_count) FROM ({top_stocks_sql(f"({EXPORT_CSV_SCAN_SQL})")})"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 published rows in a deterministic order."""
    return summaries.preview(load(spark, data_dir, "refined_history"))


PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY {ROW_ORDER}))::INT AS row_no, *
FROM refined_history QUALIFY row_no <= 20"""


def quantity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the size band to each published row."""
    return summaries.with_band(load(spark, data_dir, "refined_history"))


QUANTITY_BAND_SQL = f"""
SELECT *, {quantity_band_sql("quantidade_teorica")} AS classificacao_quantidade_teorica
FROM refined_history"""


def summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean quantity and weight per share class."""
    return summaries.summary_by_class(load(spark, data_dir, "refined_history"))


SUMMARY_BY_CLASS_SQL = """
SELECT nome_tipo_acao, sum(quantidade_teorica)::DECIMAL(28, 0) AS total_quantidade_teorica,
       avg(quantidade_teorica) AS media_quantidade_teorica,
       sum(percentual_participacao_acao)::DECIMAL(28, 3) AS total_percentual_participacao_acao,
       avg(percentual_participacao_acao) AS media_percentual_participacao_acao
FROM refined_history GROUP BY ALL"""


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published trading dates in ascending order."""
    return summaries.trading_dates(load(spark, data_dir, "refined_history"))


DISTINCT_DATES_SQL = (
    "SELECT DISTINCT data_pregao FROM refined_history ORDER BY data_pregao"
)


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published rows per trading date."""
    return summaries.rows_per_day(load(spark, data_dir, "refined_history"))


ROWS_PER_DAY_SQL = """
SELECT data_pregao, count(*) AS row_count,
       (row_number() OVER (ORDER BY data_pregao))::INT AS date_no,
       (row_number() OVER (ORDER BY count(*) DESC, data_pregao))::INT AS size_rank
FROM refined_history GROUP BY data_pregao"""


def stock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of weight and quantity per stock name."""
    return summaries.stock_stats(load(spark, data_dir, "refined_history"))


STOCK_STATS_SQL = stock_stats_sql("refined_history")


def top_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stocks by mean weight in the published history."""
    return summaries.top_stocks(load(spark, data_dir, "refined_history"))


TOP_STOCKS_SQL = top_stocks_sql("refined_history")


def incremental_stock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store statistics for the history, then update them incrementally from the raw snapshot."""
    workspace = Workspace(spark)
    analysis.update_stock_stats(
        load(spark, data_dir, "refined_history"), workspace.work_dir
    )
    new_batch = refine_dated(load(spark, data_dir, "raw_snapshot"))
    return analysis.update_stock_stats(new_batch, workspace.work_dir)


INCREMENTAL_STOCK_STATS_SQL = f"""
WITH new AS (SELECT * FROM {REFINED_RAW} WHERE data_pregao IS NOT NULL),
combined AS (
    SELECT * FROM refined_history ANTI JOIN new USING (data_pregao) UNION ALL SELECT * FROM new
)
{stock_stats_sql("combined")}"""


def top_stocks_per_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stocks by mean weight in each index."""
    return summaries.top_stocks_per_index(load(spark, data_dir, "refined_history"))


TOP_STOCKS_PER_INDEX_SQL = f"""
SELECT index_code,
       (row_number() OVER (PARTITION BY index_code
                           ORDER BY {EXACT_MEAN_WEIGHT} DESC NULLS LAST, nome_acao))::INT
           AS ranking,
       nome_acao, avg(percentual_participacao_acao) AS media_percentual_participacao_acao,
       stddev_samp(percentual_participacao_acao) AS desvio_percentual_participacao_acao
FROM refined_history WHERE nome_acao IS NOT NULL
GROUP BY index_code, nome_acao QUALIFY ranking <= 20"""


def totals_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day count, index count and total quantity per ticker."""
    return summaries.totals_by_stock(load(spark, data_dir, "refined_history"))


TOTALS_BY_STOCK_SQL = """
SELECT codigo_acao, count(DISTINCT data_pregao) AS days_present,
       count(DISTINCT index_code) AS index_count,
       min(data_pregao) AS first_date, max(data_pregao) AS last_date,
       sum(quantidade_teorica)::DECIMAL(28, 0) AS total_quantidade_teorica
FROM refined_history GROUP BY ALL"""


def heavy_volatile_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks whose weight is both higher and more volatile than their index's average."""
    return summaries.heavy_volatile_stocks(load(spark, data_dir, "refined_history"))


HEAVY_VOLATILE_STOCKS_SQL = """
SELECT *, avg(mean_weight) OVER (PARTITION BY index_code) AS index_mean_weight,
       avg(weight_deviation) OVER (PARTITION BY index_code) AS index_mean_deviation
FROM (SELECT index_code, nome_acao, avg(percentual_participacao_acao) AS mean_weight,
             stddev_samp(percentual_participacao_acao) AS weight_deviation
      FROM refined_history WHERE nome_acao IS NOT NULL
      GROUP BY ALL HAVING count(percentual_participacao_acao) >= 2)
QUALIFY mean_weight > index_mean_weight AND weight_deviation > index_mean_deviation"""


def monthly_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard rollup by month, sector and class, with band counts pivoted into columns."""
    return summaries.monthly_band_rollup(load(spark, data_dir, "refined_history"))


MONTHLY_BAND_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(month_start, segmento, nome_tipo_acao)))::INT AS detail_level,
       month_start, segmento, nome_tipo_acao, count(DISTINCT codigo_acao) AS ticker_count,
       sum(quantidade_teorica)::DECIMAL(28, 0) AS total_quantidade_teorica,
       avg(percentual_participacao_acao) AS media_percentual_participacao_acao,
       count(*) FILTER (band = 'Baixa') AS rows_baixa,
       count(*) FILTER (band = 'Média') AS rows_media,
       count(*) FILTER (band = 'Alta') AS rows_alta,
       count(*) FILTER (band = 'Muito Alta') AS rows_muito_alta
FROM (SELECT *, date_trunc('month', data_pregao)::DATE AS month_start,
             {quantity_band_sql("quantidade_teorica")} AS band
      FROM refined_history)
GROUP BY ROLLUP (month_start, segmento, nome_tipo_acao) HAVING count(*) > 0"""


def low_weight_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the low weight of each stock outside the top 20 to breadth, quantity and price."""
    return explain_low_weights(load(spark, data_dir, "refined_history"))


LOW_WEIGHT_FACTORS_SQL = f"""
WITH members AS (
    SELECT index_code, data_pregao, codigo_acao, max(nome_acao) AS nome_acao,
           max(percentual_participacao_acao) AS part, max(quantidade_teorica) AS shares
    FROM refined_history WHERE codigo_acao IS NOT NULL GROUP BY 1, 2, 3
), logs AS (
    SELECT nome_acao, ln(part) AS weight, ln(100 / peer_count) AS breadth,
           ln(shares / peer_shares) AS quantity
    FROM (SELECT *, count(*) OVER peers AS peer_count,
                 avg(shares) FILTER (shares > 0) OVER peers AS peer_shares
          FROM members WINDOW peers AS (PARTITION BY index_code, data_pregao))
    WHERE part > 0 AND shares > 0
), stocks AS (
    SELECT nome_acao, count(weight) AS position_count, avg(weight) AS weight,
           avg(breadth) AS breadth, avg(quantity) AS quantity,
           nome_acao IN (SELECT nome_acao FROM ({top_stocks_sql("refined_history")})) AS leads
    FROM (SELECT DISTINCT nome_acao FROM refined_history) LEFT JOIN logs USING (nome_acao)
    WHERE nome_acao IS NOT NULL GROUP BY nome_acao
), effects AS (
    SELECT nome_acao, position_count, exp(weight) AS typical_weight,
           weight - avg(weight) FILTER (leads) OVER () AS log_weight_gap,
           breadth - avg(breadth) FILTER (leads) OVER () AS breadth_effect,
           quantity - avg(quantity) FILTER (leads) OVER () AS quantity_effect,
           log_weight_gap - breadth_effect - quantity_effect AS price_effect
    FROM stocks QUALIFY NOT leads
)
SELECT *, CASE least(breadth_effect, quantity_effect, price_effect)
              WHEN breadth_effect THEN 'breadth' WHEN price_effect THEN 'price'
              WHEN quantity_effect THEN 'quantity' END AS main_factor,
       CASE WHEN position_count = 0 THEN 'no_usable_position'
            WHEN log_weight_gap IS NULL THEN 'no_usable_leader' END AS unexplained
FROM effects"""
