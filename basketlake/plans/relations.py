"""Plans for ticker history, issuer lineage and index similarity."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.jobs.analysis import publish_ticker_master
from basketlake.operators import families, tickers
from basketlake.plans.shared_sql import POSITIONS
from basketlake.plans.workspace import Workspace
from basketlake.sources.inputs import load

_SIMILAR = """
members AS (
    SELECT DISTINCT index_code, codigo_acao FROM refined_history WHERE codigo_acao IS NOT NULL
    QUALIFY data_pregao = max(data_pregao) OVER (PARTITION BY index_code)
), sized AS (SELECT *, count(*) OVER (PARTITION BY index_code) AS size FROM members),
alike AS (
    SELECT a.index_code AS index_a, b.index_code AS index_b, count(*) AS shared_count,
           max(a.size + b.size) - count(*) AS union_count, shared_count / union_count AS similarity
    FROM sized AS a JOIN sized AS b USING (codigo_acao)
    GROUP BY a.index_code, b.index_code HAVING 5 * shared_count >= 4 * union_count
)"""


def ticker_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker master, an SCD Type 2 history of name, share class and sector."""
    master_address = Workspace(spark).address("master", "tickers")
    return publish_ticker_master(
        load(spark, data_dir, "refined_history"), master_address
    ).read()


TICKER_ATTRIBUTE_HISTORY_SQL = """
WITH daily AS (
    SELECT codigo_acao, data_pregao, nome_acao, nome_tipo_acao, segmento FROM refined_history
    WHERE codigo_acao || nome_acao || nome_tipo_acao || segmento IS NOT NULL
    GROUP BY codigo_acao, data_pregao, nome_acao, nome_tipo_acao, segmento
    QUALIFY row_number() OVER (PARTITION BY codigo_acao, data_pregao
                               ORDER BY count(*) DESC, nome_acao, nome_tipo_acao, segmento) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY [nome_acao, nome_tipo_acao, segmento] IS DISTINCT FROM
        lag([nome_acao, nome_tipo_acao, segmento])
            OVER (PARTITION BY codigo_acao ORDER BY data_pregao)
)
SELECT codigo_acao, (row_number() OVER dates)::INT AS version_no, nome_acao, nome_tipo_acao,
       segmento, data_pregao AS valid_from, lead(data_pregao) OVER dates AS valid_to
FROM starts WINDOW dates AS (PARTITION BY codigo_acao ORDER BY data_pregao)"""


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticker to its issuer across share classes, renames and takeovers."""
    return tickers.build_issuer_lineage(load(spark, data_dir, "refined_history"))


ISSUER_LINEAGE_SQL = """
WITH RECURSIVE named AS (
    SELECT DISTINCT codigo_acao, nullif(nome_acao, '') AS nome_acao
    FROM refined_history WHERE codigo_acao <> ''
), links AS (
    SELECT DISTINCT a.codigo_acao AS one, b.codigo_acao AS other
    FROM named AS a JOIN named AS b USING (nome_acao)
), reach AS (
    SELECT codigo_acao, codigo_acao AS reached FROM named
    UNION SELECT codigo_acao, other FROM reach JOIN links ON reached = one
), issuers AS (SELECT codigo_acao, min(reached) AS issuer_code FROM reach GROUP BY ALL)
SELECT codigo_acao, issuer_code, count(*) OVER issuer AS ticker_count,
       min(min(data_pregao)) OVER issuer AS first_date,
       max(max(data_pregao)) OVER issuer AS last_date
FROM issuers JOIN refined_history USING (codigo_acao)
GROUP BY codigo_acao, issuer_code WINDOW issuer AS (PARTITION BY issuer_code)"""


def issuer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ticker weights per issuer and snapshot, and add the change from the previous total."""
    return tickers.issuer_weights(load(spark, data_dir, "refined_history"))


ISSUER_WEIGHTS_SQL = f"""
SELECT *, (weight - lag(weight) OVER (PARTITION BY index_code, issuer_code ORDER BY data_pregao))
              ::DECIMAL(29, 3) AS weight_change
FROM (SELECT index_code, data_pregao, issuer_code, count(*) AS ticker_count,
             sum(weight)::DECIMAL(28, 3) AS weight
      FROM {POSITIONS} JOIN ({ISSUER_LINEAGE_SQL}) USING (codigo_acao)
      WHERE weight IS NOT NULL GROUP BY ALL)"""


def similar_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index pairs whose latest member sets have a Jaccard similarity of at least 0.8."""
    return families.similar_indexes(load(spark, data_dir, "refined_history"))


SIMILAR_INDEXES_SQL = f"WITH {_SIMILAR} SELECT * FROM alike WHERE index_a < index_b"


def index_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each index to a family: its connected component in the similarity graph."""
    return families.index_families(load(spark, data_dir, "refined_history"))


INDEX_FAMILIES_SQL = f"""
WITH RECURSIVE {_SIMILAR}, reach AS (
    SELECT index_a AS index_code, index_b AS reached FROM alike
    UNION SELECT index_code, index_b FROM reach JOIN alike ON reached = index_a
), families AS (
    SELECT index_code, min(reached) AS family_code, count(*) AS family_size FROM reach GROUP BY ALL
), walks AS (
    SELECT index_code, 0 AS links, family_size FROM families WHERE index_code = family_code
    UNION SELECT index_b, links + 1, family_size FROM walks JOIN alike ON index_code = index_a
    WHERE links + 1 < family_size
)
SELECT families.*, min(links) AS link_distance
FROM families JOIN walks USING (index_code) GROUP BY ALL"""
