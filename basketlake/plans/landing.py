"""Plans for ingesting captured API responses into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from basketlake.functions.days import day_keys_from_date
from basketlake.jobs.analysis import land_publish_and_analyse
from basketlake.jobs.landing import land_payloads
from basketlake.operators import payloads
from basketlake.plans.shared_sql import refine_sql, strict_json_sql, top_stocks_sql
from basketlake.plans.workspace import Workspace
from basketlake.schemas import DAY_KEYS, INDEX
from basketlake.sources.inputs import load, load_stream
from basketlake.streaming.landing import land_arriving_payloads, monitor_captures

_TRIAGED = f"""(
    SELECT *, CASE WHEN failed THEN 'http_error' WHEN document IS NULL THEN 'malformed'
                   WHEN member_count > 0 THEN 'ok' ELSE 'empty' END AS outcome
    FROM (SELECT *, coalesce(http_status BETWEEN 400 AND 599, true) AS failed,
                 if(failed, NULL, {strict_json_sql("body")}) AS document,
                 coalesce(json_array_length(document, '$.results'), 0)::INT AS member_count
          FROM payloads))"""

_ELEMENTS = f"""(
    SELECT payload_id, index_code, captured_at,
           unnest(range(1, member_count + 1))::INT AS member_no,
           unnest(json_extract(document, '$.results[*]')) AS element
    FROM {_TRIAGED} WHERE outcome = 'ok')"""

_RAW_COLUMNS = """element->>'segment' AS segment, element->>'cod' AS cod,
    element->>'asset' AS asset, element->>'type' AS type, element->>'part' AS part,
    element->>'partAcum' AS partacum, element->>'theoricalQty' AS theoricalqty"""

_CAPTURE_DAY_KEYS = """strftime(captured_at, '%Y') AS ano, strftime(captured_at, '%m') AS mes,
    strftime(captured_at, '%d') AS dia"""


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ok, empty, malformed or an HTTP error."""
    return payloads.outcome_report(
        payloads.with_outcome(load(spark, data_dir, "payloads"))
    )


PAYLOAD_TRIAGE_SQL = f"""
SELECT payload_id, index_code, captured_at, outcome,
       CASE outcome WHEN 'ok' THEN 200 WHEN 'empty' THEN 404 ELSE 500 END AS status_code,
       member_count
FROM {_TRIAGED}"""


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses to one row per member, with its payload ID and array position."""
    return payloads.flatten(load(spark, data_dir, "payloads"))


PAYLOAD_FLATTEN_SQL = f"""
SELECT payload_id, member_no, index_code, captured_at, {_RAW_COLUMNS} FROM {_ELEMENTS}"""


def json_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of all valid responses in the raw table schema, before deduplication."""
    return payloads.to_raw_rows(
        payloads.filter_well_formed(load(spark, data_dir, "payloads"))
    )


JSON_PAYLOAD_INGEST_SQL = f"""
SELECT index_code, {_RAW_COLUMNS}, {_CAPTURE_DAY_KEYS} FROM {_ELEMENTS}"""


def date_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each response's date partition keys from its capture timestamp."""
    captures = load(spark, data_dir, "payloads").select("payload_id", "captured_at")
    return captures.withColumns(day_keys_from_date(col("captured_at")))


DATE_PARTITION_KEYS_SQL = (
    f"SELECT payload_id, captured_at, {_CAPTURE_DAY_KEYS} FROM payloads"
)


def land_daily_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest valid capture per index and day and return the raw table."""
    lake = Workspace(spark)
    return land_payloads(
        load(spark, data_dir, "payloads"), lake.raw, lake.reports
    ).read()


LAND_DAILY_PORTFOLIOS_SQL = f"""
{JSON_PAYLOAD_INGEST_SQL}
WHERE payload_id IN (
    SELECT payload_id FROM {_TRIAGED} WHERE outcome = 'ok'
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY index_code, captured_at::DATE)
        AND payload_id = max(payload_id) OVER (PARTITION BY index_code, captured_at, page_number))
"""


def raw_daily_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses and count the indexes and rows in each raw table partition."""
    return (
        land_daily_portfolios(spark, data_dir)
        .groupBy(*DAY_KEYS)
        .agg(count_distinct(INDEX).alias("index_count"), count("*").alias("row_count"))
    )


RAW_DAILY_WRITE_SQL = f"""
SELECT ano, mes, dia, count(DISTINCT index_code) AS index_count, count(*) AS row_count
FROM ({LAND_DAILY_PORTFOLIOS_SQL}) GROUP BY ALL"""


def stream_land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses as a stream and return the raw table."""
    lake = Workspace(spark)
    payload_stream = load_stream(spark, data_dir, "payloads")
    land_arriving_payloads(payload_stream, lake.raw, lake.work_dir).awaitTermination()
    return lake.read_table(lake.raw)


STREAM_LAND_PAYLOADS_SQL = LAND_DAILY_PORTFOLIOS_SQL


def payloads_to_top_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from API responses to CSV export and return the top 20 stocks."""
    lake = Workspace(spark)
    responses = load(spark, data_dir, "payloads")
    return land_publish_and_analyse(
        responses, lake.raw, lake.refined, lake.output, lake.reports
    )


PAYLOADS_TO_TOP_STOCKS_SQL = top_stocks_sql(
    refine_sql(f"({LAND_DAILY_PORTFOLIOS_SQL}) WHERE asset <> ''")
)


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each capture's page and member counts with the totals reported by the API."""
    return payloads.capture_completeness(load(spark, data_dir, "payloads"))


CAPTURE_COMPLETENESS_SQL = f"""
WITH kept AS (
    SELECT index_code, captured_at, member_count,
           json_extract(document, '$.page.totalPages') AS pages,
           json_extract(document, '$.page.totalRecords') AS members
    FROM {_TRIAGED} WHERE outcome = 'ok'
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY index_code, captured_at, page_number)
), received AS (
    SELECT index_code, captured_at, count(*) AS page_count, sum(member_count) AS member_total,
           max(try_cast(pages AS BIGINT)) FILTER (json_type(pages) LIKE '%INT') AS pages_expected,
           max(try_cast(members AS BIGINT)) FILTER (json_type(members) LIKE '%INT')
               AS members_expected
    FROM kept GROUP BY ALL
)
SELECT index_code, captured_at, payload_count, coalesce(page_count, 0) AS pages_received,
       coalesce(member_total, 0)::BIGINT AS members_received, pages_expected, members_expected,
       coalesce(page_count = pages_expected AND member_total = members_expected, false) AS complete
FROM (SELECT index_code, captured_at, count(*) AS payload_count FROM payloads GROUP BY ALL)
LEFT JOIN received USING (index_code, captured_at)"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing each day's response fields with the declared schema."""
    return payloads.field_drift(load(spark, data_dir, "payloads"))


PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH objects AS (
    SELECT captured_at::DATE AS capture_date, element,
           count(*) OVER (PARTITION BY captured_at::DATE) AS all_objects
    FROM {_ELEMENTS} WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT *, json_type(element, '/' || field_name) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(element))) AS field_name FROM objects)
)
SELECT capture_date, field_name,
       field_name IN ('segment', 'cod', 'asset', 'type', 'part', 'partAcum', 'theoricalQty')
           AS declared,
       count(*) AS present_count, max(all_objects) - count(*) AS absent_count,
       count(*) FILTER (kind = 'NULL') AS null_count,
       count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS non_text_count
FROM fields GROUP BY capture_date, field_name"""


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the responses as a stream and return hourly counts by outcome."""
    lake = Workspace(spark)
    payload_stream = load_stream(spark, data_dir, "payloads")
    monitor_captures(payload_stream, lake.output, lake.work_dir).awaitTermination()
    return lake.read_output(
        "hour_start timestamp_ntz, payload_count bigint, ok_count bigint, empty_count bigint, "
        "malformed_count bigint, http_error_count bigint, member_total bigint"
    )


STREAM_CAPTURE_HEALTH_SQL = f"""
SELECT date_trunc('hour', captured_at) AS hour_start, count(*) AS payload_count,
       count(*) FILTER (outcome = 'ok') AS ok_count,
       count(*) FILTER (outcome = 'empty') AS empty_count,
       count(*) FILTER (outcome = 'malformed') AS malformed_count,
       count(*) FILTER (outcome = 'http_error') AS http_error_count,
       sum(member_count)::BIGINT AS member_total
FROM {_TRIAGED} GROUP BY ALL"""
