"""Batch jobs that publish raw files on arrival or in response to notifications."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, inline, length, lit, substring, when

from basketlake.functions.days import date_from_day_keys
from basketlake.functions.paths import percent_encode_parts
from basketlake.operators import uploads
from basketlake.operators.joins import semi_join, anti_join
from basketlake.operators.notifications import (
    extract_notified_folders,
    folder_of_object,
)
from basketlake.operators.refine import refine, with_index, with_trade_date
from basketlake.schemas import DAY_KEYS, INDEX
from basketlake.session import materialize
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.filesystem import qualify_path
from basketlake.sources.folders import Folder, collect_partitions, write_report
from basketlake.sources.foreign_files import read_members_from_folders
from basketlake.sources.layouts import REFINED_TABLE

_FOLDER_KEYS = ("folder", *DAY_KEYS)
_INDEX_DAY_KEYS = (INDEX, *DAY_KEYS)


def publish_announced_days(
    notifications: DataFrame,
    raw_root: str,
    refined: TableAddress,
    work_dir: str,
    announced_as: str | None = None,
    index_code: str | None = None,
    key_encoding: str = "plain",
) -> Table:
    """Read the folders referenced by notifications and publish the index-days they contain.

    Only folders under ``announced_as``, at any depth, are read. Set it to the raw root URI used in
    notifications if that differs from the path Spark reads. Set ``key_encoding`` to ``percent``
    for a mirror with percent-encoded folder names. ``index_code`` is the default index for files
    without one. See ``refine_announced_folders`` for how ``work_dir`` is used.
    """
    if key_encoding not in ("plain", "percent"):
        raise ValueError(f"The key encoding is plain or percent, not {key_encoding!r}")
    prefix = (announced_as or raw_root).removesuffix("/") + "/"
    folder = col("folder")
    relative_path = substring(folder, len(prefix) + 1, length(folder) - len(prefix) - 1)
    if key_encoding == "percent":
        relative_path = percent_encode_parts(relative_path)
    is_under_root = folder.startswith(prefix) & ~relative_path.rlike(
        r"(\A|/)\.\.(/|\z)|\x00"
    )
    path = concat(
        lit(qualify_path(notifications.sparkSession, raw_root) + "/"), relative_path
    )

    def read_members(folders_df: DataFrame) -> DataFrame:
        paths_df = folders_df.filter(is_under_root).withColumn("path", path)
        return with_index(read_members_from_folders(paths_df), index_code)

    return _publish_folders(notifications, read_members, refined, work_dir)


def refine_announced_folders(
    notifications: DataFrame, raw_files: DataFrame, refined: TableAddress, work_dir: str
) -> Table:
    """Refine and publish the uploads in each notified folder, processing the folder as a unit.

    An index-day may span multiple folders, and a folder's index may change. ``<work_dir>/feeds``
    therefore tracks lineage from folders to index-days, and affected index-days are rebuilt from
    all their source folders, so the result does not depend on how notifications are batched.
    Folders with invalid day keys or no files are reported in ``<work_dir>/skipped_folders``.
    """
    files_df = uploads.filter_valid_uploads(
        uploads.validate_uploads(raw_files.select("*", folder_of_object()), "folder")
    )
    # Deduplicate on metadata columns only, to avoid shuffling the members arrays by object.
    latest_df = materialize(
        uploads.get_latest_uploads(files_df.drop("members")), "current"
    )

    def read_members(folders_df: DataFrame) -> DataFrame:
        matched_df = files_df.join(
            semi_join(latest_df, folders_df, ["folder"]), "file_id", "left_semi"
        )
        return matched_df.select(*_FOLDER_KEYS, INDEX, inline("members"))

    return _publish_folders(notifications, read_members, refined, work_dir)


def _publish_folders(
    notifications: DataFrame,
    read_members: Callable[[DataFrame], DataFrame],
    refined: TableAddress,
    work_dir: str,
) -> Table:
    table = Table.ensure(notifications.sparkSession, refined, REFINED_TABLE)
    folders_df = materialize(
        extract_notified_folders(notifications).select(*_FOLDER_KEYS), "folders"
    )
    members_df = materialize(
        read_members(folders_df.filter(date_from_day_keys().isNotNull())), "members"
    )
    batch_lineage_df = materialize(
        members_df.select(*_FOLDER_KEYS, INDEX).distinct(), "fed"
    )

    skip_reason = when(date_from_day_keys().isNull(), "bad_day_keys").otherwise(
        "no_files"
    )
    skipped_df = anti_join(folders_df, batch_lineage_df, ["folder"]).withColumn(
        "problem", skip_reason
    )
    write_report(skipped_df, work_dir, "skipped_folders")

    with table.writing():
        lineage_store = Folder.like(batch_lineage_df, f"{work_dir}/feeds", DAY_KEYS[:2])
        lineage_store.upsert(batch_lineage_df, ["folder", INDEX])
        lineage_df = lineage_store.read(
            collect_partitions(batch_lineage_df, lineage_store.keys)
        )
        affected_df = semi_join(lineage_df, batch_lineage_df, ["folder"])
        other_folders_df = anti_join(
            semi_join(lineage_df, affected_df, _INDEX_DAY_KEYS),
            batch_lineage_df,
            ["folder"],
        )
        other_members_df = semi_join(
            read_members(other_folders_df.drop(INDEX).distinct()),
            affected_df,
            _INDEX_DAY_KEYS,
        )
        table.upsert(
            refine(members_df.unionByName(other_members_df)),
            [INDEX],
            with_trade_date(affected_df),
        )
    return table


def merge_relanded_files(
    raw_files: DataFrame, refined: TableAddress, reports: str
) -> Table:
    """Upsert new, late-arriving and corrected files into the published table by index-day.

    Unaffected days are not rewritten. Uploads that are superseded, are empty or have invalid
    day keys are reported in ``<reports>/ignored_files``.
    """
    table = Table.ensure(raw_files.sparkSession, refined, REFINED_TABLE)
    validated_df = uploads.validate_uploads(raw_files)
    write_report(uploads.get_ignored_uploads(validated_df), reports, "ignored_files")
    table.upsert(
        uploads.refine_members(
            uploads.get_latest_uploads(uploads.filter_valid_uploads(validated_df))
        ),
        [INDEX],
    )
    return table
