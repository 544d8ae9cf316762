"""Plans for file arrivals, S3 event notifications and event-driven publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlake.functions.days import day_keys_from_path
from basketlake.jobs.arrivals import (
    merge_relanded_files,
    publish_announced_days,
    refine_announced_folders,
)
from basketlake.jobs.refining import publish_days
from basketlake.operators import notifications, uploads
from basketlake.plans.shared_sql import (
    DATE_FROM_KEYS,
    REFINED_RAW,
    extract_day_keys_sql,
    refine_sql,
    strict_json_sql,
)
from basketlake.plans.workspace import Workspace
from basketlake.sources.inputs import load, load_stream
from basketlake.streaming.notifications import (
    fold_notification_bursts,
    track_trigger_delays,
)
from basketlake.streaming.refining import (
    current_portfolios,
    follow_raw_folders,
    refine_arriving_files,
    serve_current_portfolios,
)

_FOLDER = "'s3://' || bucket_name || '/' || regexp_extract(object_key, '(?s)^(.*)/', 1) || '/'"

_RECORDS = f"""(
    SELECT notification_id, sent_at, record->>'$.s3.bucket.name' AS bucket_name,
           url_decode(replace(record->>'$.s3.object.key', '+', ' ')) AS object_key,
           {_FOLDER} AS folder
    FROM (SELECT *, unnest(json_extract({strict_json_sql("body")}, '$.Records[*]')) AS record
          FROM notifications)
    WHERE bucket_name <> '' AND object_key <> '')"""

_CURRENT_MEMBERS = f"""(
    SELECT index_code, unnest(members, recursive := true), ano, mes, dia, {_FOLDER} AS folder
    FROM (SELECT * FROM (SELECT *, {extract_day_keys_sql("object_key")} FROM raw_files)
          WHERE len(members) > 0 AND {DATE_FROM_KEYS} IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key
                                     ORDER BY landed_at DESC, file_id DESC) = 1))"""


def partition_keys_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date partition keys from each upload's path. Missing keys are null."""
    files = load(spark, data_dir, "raw_files").select("file_id", "object_key")
    return files.withColumns(day_keys_from_path(col("object_key")))


PARTITION_KEYS_FROM_PATH_SQL = f"""
SELECT file_id, object_key, {extract_day_keys_sql("object_key")} FROM raw_files"""


def notification_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct partition folders referenced by the notifications."""
    return notifications.extract_notified_folders(
        load(spark, data_dir, "notifications")
    )


NOTIFICATION_PARTITIONS_SQL = f"""
SELECT folder, {extract_day_keys_sql("folder")}, count(DISTINCT notification_id) AS notification_count
FROM {_RECORDS} GROUP BY folder"""


def notification_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upload and notification counts for each object."""
    files = load(spark, data_dir, "raw_files")
    messages = load(spark, data_dir, "notifications")
    return notifications.reconcile(files, messages)


NOTIFICATION_RECONCILIATION_SQL = f"""
SELECT bucket_name, object_key, coalesce(uploads, 0) AS upload_count,
       coalesce(messages, 0) AS notification_count,
       CASE WHEN uploads IS NULL THEN 'no_file' WHEN messages IS NULL THEN 'unannounced'
            WHEN messages < uploads THEN 'fewer' WHEN messages > uploads THEN 'more'
            ELSE 'matched' END AS status
FROM (SELECT bucket_name, object_key, count(*) AS uploads FROM raw_files GROUP BY ALL)
FULL JOIN (SELECT bucket_name, object_key, count(DISTINCT notification_id) AS messages
           FROM {_RECORDS} GROUP BY ALL) USING (bucket_name, object_key)"""


def notification_triggered_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine every folder referenced by a notification and return the published table."""
    lake = Workspace(spark)
    files = load(spark, data_dir, "raw_files")
    messages = load(spark, data_dir, "notifications")
    return refine_announced_folders(messages, files, lake.refined, lake.work_dir).read()


NOTIFICATION_TRIGGERED_REFINE_SQL = "SELECT * FROM " + refine_sql(
    f"{_CURRENT_MEMBERS} WHERE folder IN (SELECT folder FROM {_RECORDS})"
)


def announced_days_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish directly from the folders named in notifications and return the published table."""
    lake = Workspace(spark)
    buckets = lake.store_uploads(load(spark, data_dir, "raw_files"))
    messages = load(spark, data_dir, "notifications")
    published = publish_announced_days(
        messages,
        buckets,
        lake.refined,
        lake.work_dir,
        announced_as="s3://",
        key_encoding="percent",
    )
    return published.read()


ANNOUNCED_DAYS_PUBLISH_SQL = NOTIFICATION_TRIGGERED_REFINE_SQL


def stream_refine_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the uploads as a stream and return the published table."""
    lake = Workspace(spark)
    file_stream = load_stream(spark, data_dir, "raw_files")
    refine_arriving_files(file_stream, lake.refined, lake.work_dir).awaitTermination()
    return lake.read_table(lake.refined)


STREAM_REFINE_ARRIVALS_SQL = f"SELECT * FROM {refine_sql(_CURRENT_MEMBERS)}"


def incremental_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refine the raw partitions as a file stream and return the published table."""
    lake = Workspace(spark)
    raw = lake.store_raw(load(spark, data_dir, "raw_snapshot"))
    follow_raw_folders(
        spark, raw.location, lake.refined, lake.work_dir
    ).awaitTermination()
    return lake.read_table(lake.refined)


INCREMENTAL_REFINE_SQL = f"SELECT * FROM {REFINED_RAW}"


def stream_current_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows into the serving table and return each index's latest composition."""
    lake = Workspace(spark)
    raw_stream = load_stream(spark, data_dir, "raw_snapshot")
    serve_current_portfolios(raw_stream, lake.output, lake.work_dir).awaitTermination()
    return current_portfolios(spark, lake.output)


STREAM_CURRENT_PORTFOLIOS_SQL = f"""
SELECT * FROM {REFINED_RAW} QUALIFY data_pregao = max(data_pregao) OVER (PARTITION BY index_code)"""


def relanded_files_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw data, upsert corrected, late and new files, and return the result."""
    lake = Workspace(spark)
    publish_days(load(spark, data_dir, "raw_snapshot"), lake.refined)
    files = load(spark, data_dir, "raw_files")
    return merge_relanded_files(files, lake.refined, lake.reports).read()


RELANDED_FILES_UPSERT_SQL = f"""
WITH new AS {refine_sql(_CURRENT_MEMBERS)}
SELECT * FROM {REFINED_RAW} ANTI JOIN new USING (index_code, data_pregao)
UNION ALL SELECT * FROM new"""


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that the latest uploads would make to existing raw snapshots."""
    existing = load(spark, data_dir, "raw_snapshot")
    files = load(spark, data_dir, "raw_files")
    return uploads.correction_diff(existing, files)


_ENTRY = """index_code, data_pregao, codigo_acao, max(percentual_participacao_acao) AS weight,
    max(quantidade_teorica) AS quantity"""

CORRECTION_DIFF_SQL = f"""
WITH old_rows AS {REFINED_RAW}, new_rows AS {refine_sql(_CURRENT_MEMBERS)},
earlier AS (
    SELECT {_ENTRY} FROM old_rows SEMI JOIN new_rows USING (index_code, data_pregao)
    WHERE codigo_acao IS NOT NULL GROUP BY ALL
), later AS (
    SELECT {_ENTRY} FROM new_rows SEMI JOIN old_rows USING (index_code, data_pregao)
    WHERE codigo_acao IS NOT NULL GROUP BY ALL
)
SELECT index_code, data_pregao, codigo_acao,
       CASE WHEN earlier.codigo_acao IS NULL THEN 'added'
            WHEN later.codigo_acao IS NULL THEN 'removed'
            WHEN earlier.weight IS DISTINCT FROM later.weight
              OR earlier.quantity IS DISTINCT FROM later.quantity THEN 'changed' END AS change_kind,
       earlier.weight AS old_weight, later.weight AS new_weight,
       earlier.quantity AS old_quantity, later.quantity AS new_quantity
FROM earlier FULL JOIN later USING (index_code, data_pregao, codigo_acao)
WHERE change_kind IS NOT NULL"""


def stream_notification_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the notification stream by folder and return one refine request per session."""
    lake = Workspace(spark)
    notification_stream = load_stream(spark, data_dir, "notifications")
    fold_notification_bursts(
        notification_stream, lake.output, lake.work_dir
    ).awaitTermination()
    return lake.read_output(
        "folder string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, "
        "notification_count bigint"
    )


STREAM_NOTIFICATION_BURSTS_SQL = f"""
WITH paced AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY folder ORDER BY sent_at)
                        + INTERVAL 5 MINUTE AS after_a_pause
    FROM (SELECT DISTINCT folder, notification_id, sent_at FROM {_RECORDS})
), numbered AS (
    SELECT *, count(*) FILTER (after_a_pause) OVER (PARTITION BY folder ORDER BY sent_at) AS burst
    FROM paced
)
SELECT folder, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS notification_count
FROM numbered GROUP BY folder, burst"""


def stream_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads and notifications and return each upload's notification latency."""
    lake = Workspace(spark)
    files = load_stream(spark, data_dir, "raw_files")
    messages = load_stream(spark, data_dir, "notifications")
    track_trigger_delays(files, messages, lake.output, lake.work_dir).awaitTermination()
    return lake.read_output(
        "file_id bigint, object_key string, landed_at timestamp_ntz, notified_at timestamp_ntz, "
        "delay_micros bigint"
    )


STREAM_ARRIVAL_LATENCY_SQL = f"""
SELECT file_id, upload.object_key, landed_at, min(sent_at) AS notified_at,
       epoch_us(min(sent_at)) - epoch_us(landed_at) AS delay_micros
FROM raw_files AS upload LEFT JOIN {_RECORDS} AS record
  ON record.bucket_name = upload.bucket_name AND record.object_key = upload.object_key
 AND sent_at BETWEEN landed_at AND landed_at + INTERVAL 1 HOUR
GROUP BY file_id, upload.object_key, landed_at"""
