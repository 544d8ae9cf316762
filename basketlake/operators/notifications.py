"""Parse object-created notifications and reconcile them with the landed files.

Notifications are delivered at least once, so all notification counts use distinct ids.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StringType, StructType

from basketlake.functions.days import day_keys_from_path, micros_between
from basketlake.functions.json_text import is_valid_json, json_records
from basketlake.functions.paths import form_decode, object_folder
from basketlake.operators.ordered_groups import OrderedGroups, min_of

OBJECT_KEYS = ("bucket_name", "object_key")

_RECORD_SCHEMA = StructType().add(
    "s3",
    StructType()
    .add("bucket", StructType().add("name", StringType()))
    .add("object", StructType().add("key", StringType())),
)


def folder_of_object() -> Column:
    """Derive the ``folder`` column from the bucket name and object key."""
    return object_folder(*map(col, OBJECT_KEYS)).alias("folder")


def extract_notified_objects(notifications: DataFrame) -> DataFrame:
    """Return one row per event record that has a bucket and a key, with the key URL-decoded."""
    body = col("body")
    bucket = col("record.s3.bucket.name")
    key = col("record.s3.object.key")
    return (
        notifications.filter(is_valid_json(body))
        .withColumn("record", explode(json_records(body, "Records", _RECORD_SCHEMA)))
        .filter((bucket != "") & (key != ""))
        .select(
            "notification_id",
            "sent_at",
            bucket.alias("bucket_name"),
            form_decode(key).alias("object_key"),
        )
    )


def extract_folder_notifications(notifications: DataFrame) -> DataFrame:
    """Return the folder, notification id and send time of each notified object."""
    return extract_notified_objects(notifications).select(
        folder_of_object(), "notification_id", "sent_at"
    )


def extract_notified_folders(notifications: DataFrame) -> DataFrame:
    """Return the distinct folders to process, with the date partition keys from their paths."""
    folder_counts = (
        extract_folder_notifications(notifications)
        .groupBy("folder")
        .agg(count_distinct("notification_id").alias("notification_count"))
    )
    partition_cols = [
        value.alias(key) for key, value in day_keys_from_path(col("folder")).items()
    ]
    return folder_counts.select("folder", *partition_cols, "notification_count")


def reconcile(raw_files: DataFrame, notifications: DataFrame) -> DataFrame:
    """Compare upload and notification counts per object to find missing and spurious triggers."""
    object_notifications = (
        extract_notified_objects(notifications)
        .select(*OBJECT_KEYS, "notification_id")
        .distinct()
    )
    object_counts = (
        raw_files.select(*OBJECT_KEYS, "file_id")
        .unionByName(object_notifications, allowMissingColumns=True)
        .groupBy(*OBJECT_KEYS)
        .agg(
            count("file_id").alias("upload_count"),
            count("notification_id").alias("notification_count"),
        )
    )
    upload_count = col("upload_count")
    notification_count = col("notification_count")
    status = (
        when(upload_count == 0, "no_file")
        .when(notification_count == 0, "unannounced")
        .when(notification_count < upload_count, "fewer")
        .when(notification_count > upload_count, "more")
        .otherwise("matched")
    )
    return object_counts.withColumn("status", status)


def group_into_bursts(
    folder_notifications: DataFrame, max_gap: datetime.timedelta
) -> DataFrame:
    """Sessionize each folder's notifications into bursts, splitting on gaps longer than ``max_gap``.

    Notifications in the same ``max_gap``-wide time bucket always share a burst. They are
    pre-aggregated, so the window processes one row per bucket regardless of the folder's volume.
    """
    epoch_micros = micros_between(
        lit("1970-01-01").cast("timestamp_ntz"), col("sent_at")
    )
    bucket_start = epoch_micros - pmod(
        epoch_micros, lit(max_gap // datetime.timedelta(microseconds=1))
    )
    time_buckets = folder_notifications.groupBy(
        "folder", bucket_start.alias("slot")
    ).agg(
        F.min("sent_at").alias("first"),
        F.max("sent_at").alias("last"),
        count_distinct("notification_id").alias("notifications"),
    )
    folder_window = Window.partitionBy("folder").orderBy("slot")
    is_new_burst = col("first") - lag("last").over(folder_window) > lit(max_gap)
    return (
        time_buckets.withColumn("after_a_pause", is_new_burst)
        .withColumn("burst", count_if("after_a_pause").over(folder_window))
        .groupBy("folder", "burst")
        .agg(
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
            F.sum("notifications").alias("notification_count"),
        )
        .drop("burst")
    )


def arrival_events(raw_files: DataFrame, notifications: DataFrame) -> DataFrame:
    """Union uploads and notifications into one event table; only uploads have a ``file_id``."""
    upload_events = raw_files.select(
        *OBJECT_KEYS, col("landed_at").alias("at"), "file_id"
    )
    notification_events = extract_notified_objects(notifications).select(
        *OBJECT_KEYS, col("sent_at").alias("at")
    )
    return upload_events.unionByName(notification_events, allowMissingColumns=True)


def trigger_delays(events: DataFrame, max_delay: datetime.timedelta) -> DataFrame:
    """Match each upload to the next notification for its object within ``max_delay``, if any.

    A running minimum in reverse time order avoids joining every upload to every notification.
    """
    is_upload = col("file_id").isNotNull()
    events_desc = OrderedGroups.of(
        events, OBJECT_KEYS, [desc("at"), asc_nulls_first("file_id")]
    )
    with_next_notification = events_desc.running(
        next_at=min_of(when(~is_upload, col("at")))
    ).rows()
    notified_at = when(col("next_at") - col("at") <= lit(max_delay), col("next_at"))
    return with_next_notification.filter(is_upload).select(
        "file_id",
        "object_key",
        col("at").alias("landed_at"),
        notified_at.alias("notified_at"),
        micros_between(col("at"), notified_at).alias("delay_micros"),
    )
