"""Plans for index membership and weight distribution."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import composition, membership
from basketlake.plans.shared_sql import SERIES_WINDOW_SPEC, POSITIONS
from basketlake.sources.inputs import load

AS_OF_DATES = (
    datetime.date(2024, 11, 30),
    datetime.date(2024, 12, 25),
    datetime.date(2025, 1, 31),
)

_IN_SNAPSHOT = "PARTITION BY index_code, data_pregao"

_CALENDAR = f"""
WITH members AS {POSITIONS}, calendar AS (
    SELECT *, lag(data_pregao) OVER dates AS previous_date,
           lead(data_pregao) OVER dates AS next_date, row_number() OVER dates AS snapshot_no
    FROM (SELECT DISTINCT index_code, data_pregao FROM members)
    WINDOW dates AS (PARTITION BY index_code ORDER BY data_pregao)
), dated AS (SELECT * FROM members JOIN calendar USING (index_code, data_pregao))"""

_STEPS = f"""{_CALENDAR}, steps AS (
    SELECT index_code, data_pregao, codigo_acao, previous_date,
           CASE WHEN earlier.codigo_acao IS NULL THEN 'entered'
                WHEN later.codigo_acao IS NULL THEN 'left' ELSE 'kept' END AS change_kind,
           later.weight AS weight_after, earlier.weight AS weight_before
    FROM (SELECT * FROM dated WHERE previous_date IS NOT NULL) AS later
    FULL JOIN (SELECT index_code, codigo_acao, weight, data_pregao AS previous_date,
                      next_date AS data_pregao
               FROM dated WHERE next_date IS NOT NULL) AS earlier
    USING (index_code, data_pregao, codigo_acao, previous_date))"""


def portfolio_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[datetime.date] = AS_OF_DATES
) -> DataFrame:
    """Return every index's composition as of each of the given dates."""
    return membership.portfolio_as_of(load(spark, data_dir, "refined_history"), dates)


PORTFOLIO_AS_OF_SQL = f"""
SELECT as_of_date, refined_history.*, (as_of_date - data_pregao)::INT AS age_days
FROM refined_history
JOIN (SELECT unnest({[str(date) for date in AS_OF_DATES]})::DATE AS as_of_date)
  ON data_pregao <= as_of_date
QUALIFY data_pregao = max(data_pregao) OVER (PARTITION BY as_of_date, index_code)"""


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's daily positions, forward-filled over weekends and missing days."""
    return membership.calendar_fill(load(spark, data_dir, "refined_history"))


CALENDAR_FILL_SQL = f"""
WITH members AS {POSITIONS}, days AS (
    SELECT index_code,
           unnest(generate_series(min(data_pregao), max(data_pregao), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM members GROUP BY index_code
), sources AS (
    SELECT index_code, calendar_date, max(data_pregao) AS data_pregao
    FROM days JOIN (SELECT DISTINCT index_code, data_pregao FROM members) USING (index_code)
    WHERE data_pregao <= calendar_date GROUP BY ALL
)
SELECT index_code, calendar_date, codigo_acao, data_pregao AS source_date, weight, quantity,
       calendar_date <> data_pregao AS is_filled
FROM sources JOIN members USING (index_code, data_pregao)"""


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that entered or left each index between consecutive snapshots."""
    return membership.membership_changes(load(spark, data_dir, "refined_history"))


MEMBERSHIP_CHANGES_SQL = f"""{_STEPS}
SELECT index_code, data_pregao, codigo_acao, previous_date, change_kind,
       coalesce(weight_after, weight_before) AS weight
FROM steps WHERE change_kind <> 'kept'"""


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's one-way turnover between consecutive snapshots."""
    return membership.index_turnover(load(spark, data_dir, "refined_history"))


INDEX_TURNOVER_SQL = f"""{_STEPS}
SELECT index_code, data_pregao, previous_date,
       (sum(abs(coalesce(weight_after::DECIMAL(19, 3), 0) - coalesce(weight_before, 0))) * 0.5)
           ::DECIMAL(28, 4) AS turnover,
       count(*) FILTER (change_kind = 'entered') AS entered_count,
       count(*) FILTER (change_kind = 'left') AS left_count,
       count(*) FILTER (change_kind = 'kept') AS kept_count
FROM steps GROUP BY ALL"""


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's periods of continuous membership in each index."""
    return membership.membership_spells(load(spark, data_dir, "refined_history"))


MEMBERSHIP_SPELLS_SQL = f"""{_CALENDAR}
SELECT index_code, codigo_acao, min(data_pregao) AS first_date, max(data_pregao) AS last_date,
       count(*) AS snapshot_count, (last_date - first_date + 1)::INT AS calendar_days,
       avg(weight) AS mean_weight, bool_or(next_date IS NULL) AS is_current
FROM (SELECT *, snapshot_no - row_number() OVER ({SERIES_WINDOW_SPEC}) AS spell FROM dated)
GROUP BY index_code, codigo_acao, spell"""


def index_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight concentration metrics for each snapshot."""
    return composition.index_concentration(load(spark, data_dir, "refined_history"))


INDEX_CONCENTRATION_SQL = f"""
SELECT index_code, data_pregao, count(*) AS member_count, max(portion) AS top1_share,
       list_sum(max(portion, 5)) AS top5_share, sum(portion * portion) AS herfindahl,
       1 / sum(portion * portion) AS effective_members
FROM (SELECT *, weight / sum(weight) OVER ({_IN_SNAPSHOT}) AS portion
      FROM {POSITIONS} WHERE weight > 0)
GROUP BY ALL"""


def sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector weights per snapshot, their change, and their difference from the feed."""
    return composition.sector_weights(load(spark, data_dir, "refined_history"))


SECTOR_WEIGHTS_SQL = """
SELECT *, (sector_weight - reported_weight)::DECIMAL(29, 3) AS reported_difference,
       (sector_weight - lag(sector_weight) OVER (PARTITION BY index_code, segmento
                                                 ORDER BY data_pregao))::DECIMAL(29, 3)
           AS weight_change
FROM (SELECT index_code, data_pregao, segmento, count(*) AS member_count,
             sum(percentual_participacao_acao)::DECIMAL(28, 3) AS sector_weight,
             max(percentual_participacao_acumulada) AS reported_weight
      FROM (SELECT DISTINCT * FROM refined_history) GROUP BY ALL)"""


def weight_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of each snapshot by weight."""
    return composition.weight_ranking(load(spark, data_dir, "refined_history"))


WEIGHT_RANKING_SQL = f"""
SELECT *, lag(weight_rank) OVER ({SERIES_WINDOW_SPEC}) - weight_rank AS places_gained
FROM (SELECT index_code, data_pregao, codigo_acao, weight,
             (row_number() OVER heaviest_first)::INT AS weight_rank,
             (sum(weight) OVER heaviest_first)::DECIMAL(28, 3) AS running_weight
      FROM {POSITIONS} WHERE weight IS NOT NULL
      WINDOW heaviest_first AS ({_IN_SNAPSHOT} ORDER BY weight DESC, codigo_acao))"""


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each snapshot with a cap of 20 percent per member."""
    return composition.capped_weights(load(spark, data_dir, "refined_history"))


# Use the scaling factor of the highest-weighted member that stays within the cap after all
# higher-ranked members have been capped.
CAPPED_WEIGHTS_SQL = f"""
WITH tried AS (
    SELECT *, greatest(20, 100 / count(*) OVER ({_IN_SNAPSHOT})) AS cap,
           row_number() OVER heaviest_first AS place,
           (100 - (place - 1) * cap) / sum(weight) OVER (
               heaviest_first ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS factor
    FROM {POSITIONS} WHERE weight > 0
    WINDOW heaviest_first AS ({_IN_SNAPSHOT} ORDER BY weight DESC, codigo_acao)
)
SELECT index_code, data_pregao, codigo_acao, weight,
       least(cap, weight * arg_min(factor, place) FILTER (weight * factor <= cap + 1e-11)
                           OVER ({_IN_SNAPSHOT})) AS capped_weight
FROM tried"""


def ticker_index_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker and date, rank the indexes that hold it by the ticker's weight in each."""
    return composition.ticker_index_exposure(load(spark, data_dir, "refined_history"))


TICKER_INDEX_EXPOSURE_SQL = f"""
SELECT codigo_acao, data_pregao, index_code, weight, count(*) OVER holders AS holder_count,
       rank() OVER (holders ORDER BY weight DESC) AS holder_rank,
       median(weight::DECIMAL(19, 4)) OVER holders AS median_weight,
       (weight - median_weight)::DECIMAL(20, 4) AS excess_weight
FROM {POSITIONS} WHERE weight IS NOT NULL
WINDOW holders AS (PARTITION BY codigo_acao, data_pregao)"""


def quantity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a ticker's quantity changed in most of the indexes that hold it."""
    return composition.quantity_events(load(spark, data_dir, "refined_history"))


QUANTITY_EVENTS_SQL = f"""
SELECT codigo_acao, data_pregao, count(*) AS indexes_compared,
       count(*) FILTER (quantity <> earlier) AS indexes_changed,
       median(quantity / earlier) AS median_ratio
FROM (SELECT *, lag(quantity) OVER ({SERIES_WINDOW_SPEC}) AS earlier FROM {POSITIONS} WHERE quantity > 0)
WHERE earlier IS NOT NULL GROUP BY ALL HAVING 2 * indexes_changed > indexes_compared"""
