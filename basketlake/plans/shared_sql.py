"""DuckDB expressions and subqueries shared by the plans' SQL statements."""

REFINED_COLUMNS = """index_code, segmento, codigo_acao, nome_acao, nome_tipo_acao,
    percentual_participacao_acao, percentual_participacao_acumulada, quantidade_teorica,
    ano, mes, dia, data_pregao"""

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parse_decimal_sql(expr: str, scale: int) -> str:
    """Return SQL that casts a string with a dot decimal separator to DECIMAL, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *{NUMBER_PATTERN} *')
        THEN try_cast(trim({expr}) AS DECIMAL(18, {scale})) END"""


def parse_weight_sql(column: str) -> str:
    """Return SQL that parses a raw weight as a decimal, or null if invalid."""
    return parse_decimal_sql(f"replace({column}, ',', '.')", 3)


def parse_quantity_sql(column: str) -> str:
    """Return SQL that parses a raw quantity as a decimal, or null if invalid."""
    return parse_decimal_sql(f"replace({column}, '.', '')", 0)


def quantity_band_sql(quantity: str) -> str:
    """Return SQL that classifies a quantity into a size band."""
    return f"""CASE WHEN {quantity} > 5000000000 THEN 'Muito Alta'
        WHEN {quantity} > 3000000000 THEN 'Alta'
        WHEN {quantity} > 1000000000 THEN 'Média' ELSE 'Baixa' END"""


def extract_day_keys_sql(path: str) -> str:
    """Return SQL that extracts the year, month and day partition columns from a path."""
    return rf"""nullif(regexp_extract({path}, 'ano=(\d{{4}})', 1), '') AS ano,
        nullif(regexp_extract({path}, 'mes=(\d{{2}})', 1), '') AS mes,
        nullif(regexp_extract({path}, 'dia=(\d{{2}})', 1), '') AS dia"""


DATE_FROM_KEYS = """CASE WHEN try_cast(ano AS INT) BETWEEN 1 AND 9999
    THEN try(make_date(try_cast(ano AS INT), try_cast(mes AS INT), try_cast(dia AS INT))) END"""

PADDED_KEYS = """ano::VARCHAR AS ano,
    if(length(mes::VARCHAR) = 1, '0' || mes, mes::VARCHAR) AS mes,
    if(length(dia::VARCHAR) = 1, '0' || dia, dia::VARCHAR) AS dia"""


def refine_sql(source: str) -> str:
    """Return a subquery that converts the raw rows in ``source`` to the refined schema."""
    return f"""(
    SELECT index_code, segment AS segmento, cod AS codigo_acao, asset AS nome_acao,
           type AS nome_tipo_acao, {parse_weight_sql("part")} AS percentual_participacao_acao,
           {parse_weight_sql("partacum")} AS percentual_participacao_acumulada,
           {parse_quantity_sql("theoricalqty")} AS quantidade_teorica,
           {PADDED_KEYS}, {DATE_FROM_KEYS} AS data_pregao
    FROM {source})"""


REFINED_RAW = refine_sql("raw_snapshot")

POSITIONS = """(
    SELECT index_code, data_pregao, codigo_acao,
           max(percentual_participacao_acao) AS weight, max(quantidade_teorica) AS quantity
    FROM refined_history WHERE codigo_acao IS NOT NULL GROUP BY ALL)"""

SERIES_WINDOW_SPEC = "PARTITION BY index_code, codigo_acao ORDER BY data_pregao"

ROW_ORDER = """data_pregao, codigo_acao NULLS FIRST, index_code, segmento NULLS FIRST,
    nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST,
    percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano, mes, dia"""

ROW_WINDOW = (
    f"WINDOW series AS (PARTITION BY index_code, codigo_acao ORDER BY {ROW_ORDER})"
)

PREVIOUS_COLUMNS = """lag(quantidade_teorica) OVER series AS quantidade_teorica_anterior,
    lag(percentual_participacao_acao) OVER series AS percentual_participacao_acao_anterior"""

GAP_COLUMN = "(data_pregao - lag(data_pregao) OVER series)::INT AS intervalo"

CHANGE_COLUMNS = f"""{PREVIOUS_COLUMNS},
    (quantidade_teorica::DECIMAL(19, 0) - lag(quantidade_teorica) OVER series)::DECIMAL(19, 0)
        AS variacao_quantidade_teorica,
    (percentual_participacao_acao::DECIMAL(19, 3)
        - lag(percentual_participacao_acao) OVER series)::DECIMAL(19, 3)
        AS variacao_percentual_participacao_acao,
    {GAP_COLUMN}"""

MOVING_MEAN_COLUMN = """avg(quantidade_teorica) OVER (series ROWS 2 PRECEDING)
    AS media_movel_quantidade_teorica"""

EXACT_MEAN_WEIGHT = """(sum(percentual_participacao_acao) * 1000)::DOUBLE
    / nullif(count(percentual_participacao_acao), 0)"""

STAT_COLUMNS = """avg(percentual_participacao_acao) AS media_percentual_participacao_acao,
    stddev_samp(percentual_participacao_acao) AS desvio_percentual_participacao_acao,
    avg(quantidade_teorica) AS media_quantidade_teorica,
    stddev_samp(quantidade_teorica) AS desvio_quantidade_teorica"""


def stock_stats_sql(source: str) -> str:
    """Return a query for statistics per stock name over the refined rows in ``source``."""
    return f"""SELECT nome_acao, count(*) AS row_count, {STAT_COLUMNS}
    FROM {source} WHERE nome_acao IS NOT NULL GROUP BY nome_acao"""


def top_stocks_sql(source: str) -> str:
    """Return a query for statistics of the top 20 stock names by mean weight in ``source``."""
    return f"""
    SELECT (row_number() OVER (ORDER BY {EXACT_MEAN_WEIGHT} DESC NULLS LAST, nome_acao))::INT
               AS ranking, nome_acao, count(*) AS row_count, {STAT_COLUMNS}
    FROM {source} WHERE nome_acao IS NOT NULL GROUP BY nome_acao QUALIFY ranking <= 20"""


def strict_json_sql(expr: str) -> str:
    """Return SQL that yields ``expr`` if it is strictly valid JSON, otherwise null.

    DuckDB's ``json_valid`` alone also accepts NaN and trailing commas.
    """
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({expr})
        AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN {expr} END"""
