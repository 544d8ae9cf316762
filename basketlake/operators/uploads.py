"""Validate raw uploads, select the latest per object, and diff them against existing snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from basketlake.functions.days import date_from_day_keys, day_keys_from_path
from basketlake.operators.joins import lookup_join, semi_join
from basketlake.operators.notifications import OBJECT_KEYS
from basketlake.operators.refine import refine, refine_dated
from basketlake.schemas import DAY_KEYS, INDEX, QUANTITY, SNAPSHOT_KEYS, TICKER, WEIGHT
from basketlake.session import materialize


def validate_uploads(raw_files: DataFrame, path_col: str = "object_key") -> DataFrame:
    """Parse day keys from ``path_col`` and set ``problem`` for uploads that cannot be refined."""
    # Count a single nested field so that Spark can prune the other member fields.
    is_empty = coalesce(array_size("members.cod"), lit(0)) == 0
    error_code = when(date_from_day_keys().isNull(), "bad_day_keys").when(
        is_empty, "no_members"
    )
    uploads = raw_files.withColumns(day_keys_from_path(col(path_col)))
    return uploads.withColumn("problem", error_code)


def filter_valid_uploads(validated: DataFrame) -> DataFrame:
    """Return the uploads that passed validation."""
    return validated.filter(col("problem").isNull()).drop("problem")


def filter_invalid_uploads(validated: DataFrame) -> DataFrame:
    """Return the file ID, object keys and ``problem`` of each upload that failed validation."""
    return validated.filter(col("problem").isNotNull()).select(
        "file_id", *OBJECT_KEYS, "problem"
    )


def _get_latest_file_ids(uploads: DataFrame) -> DataFrame:
    latest = uploads.groupBy(*OBJECT_KEYS).agg(
        F.max(struct("landed_at", "file_id")).alias("upload")
    )
    return latest.select("upload.file_id")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate valid uploads to the latest per object, without shuffling members by object."""
    return uploads.join(_get_latest_file_ids(uploads), "file_id", "left_semi")


def get_ignored_uploads(validated: DataFrame) -> DataFrame:
    """Return the invalid and superseded uploads, with the reason each was ignored."""
    valid_uploads = filter_valid_uploads(validated)
    superseded = valid_uploads.join(
        _get_latest_file_ids(valid_uploads), "file_id", "left_anti"
    )
    return filter_invalid_uploads(validated).union(
        superseded.select("file_id", *OBJECT_KEYS, lit("superseded"))
    )


def refine_members(uploads: DataFrame) -> DataFrame:
    """Explode valid uploads into one refined row per member."""
    return refine(uploads.select(INDEX, inline("members"), *DAY_KEYS))


def correction_diff(raw_snapshot: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Return the tickers that the latest uploads add, remove or change in existing snapshots."""
    valid_uploads = filter_valid_uploads(validate_uploads(raw_files))
    latest_uploads = materialize(
        get_latest_uploads(valid_uploads.drop("members")), "current"
    )
    old = refine_dated(raw_snapshot)
    new = refine_members(valid_uploads.join(latest_uploads, "file_id", "left_semi"))
    uploaded_keys = (
        latest_uploads.select(INDEX, date_from_day_keys())
        .toDF(*SNAPSHOT_KEYS)
        .distinct()
    )
    matched_keys = materialize(
        semi_join(uploaded_keys, old, SNAPSHOT_KEYS), "snapshots"
    )
    combined = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )

    def get_max(side: str, column: str) -> Column:
        return F.max(when(col("side") == side, col(column)))

    def has_changed(column: str) -> Column:
        return ~get_max("old", column).eqNullSafe(get_max("new", column))

    change_kind = (
        when(bool_and(col("side") == "new"), "added")
        .when(bool_and(col("side") == "old"), "removed")
        .when(has_changed(WEIGHT) | has_changed(QUANTITY), "changed")
    )
    return (
        lookup_join(
            combined.filter(col(TICKER).isNotNull()), matched_keys, SNAPSHOT_KEYS
        )
        .groupBy(*SNAPSHOT_KEYS, TICKER)
        .agg(
            change_kind.alias("change_kind"),
            get_max("old", WEIGHT).alias("old_weight"),
            get_max("new", WEIGHT).alias("new_weight"),
            get_max("old", QUANTITY).alias("old_quantity"),
            get_max("new", QUANTITY).alias("new_quantity"),
        )
        .filter(col("change_kind").isNotNull())
    )
