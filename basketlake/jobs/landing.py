"""Ingestion of captured responses and landed files into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from basketlake.functions.days import day_keys_from_path
from basketlake.operators import payloads as responses
from basketlake.operators.joins import lookup_join
from basketlake.schemas import DAY_KEYS, INDEX
from basketlake.session import materialize
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.folders import collect_partitions, write_report
from basketlake.sources.layouts import RAW_TABLE

UNKNOWN_KEY_VALUE = "unknown"


def land_payloads(payloads: DataFrame, raw: TableAddress, reports: str) -> Table:
    """Upsert the latest usable capture for each index and day into the raw table.

    Only the index-days being landed are replaced, so an unusable response never deletes data.
    Unusable responses are reported with their outcome in ``<reports>/unusable_payloads``.

    The job is stateless across runs, so pass all payloads for an index-day in the same batch.
    Use ``land_arriving_payloads`` for payloads that arrive incrementally or out of order.
    """
    table = Table.ensure(payloads.sparkSession, raw, RAW_TABLE)
    # Materialize so that each body is validated only once; dropping it keeps the result small.
    outcomes_df = materialize(responses.with_outcome(payloads).drop("body"), "triaged")
    unusable_df = responses.outcome_report(outcomes_df.filter(~responses.is_usable()))
    write_report(unusable_df, reports, "unusable_payloads")
    latest_df = responses.latest_captures(outcomes_df.filter(responses.is_usable()))
    table.upsert(
        responses.to_raw_rows(payloads.join(latest_df, "payload_id", "left_semi")),
        [INDEX],
    )
    return table


def register_uploads(raw_files: DataFrame, raw: TableAddress) -> DataFrame:
    """Register the day partitions found in upload paths with an existing table.

    This is a metadata-only operation. Partition keys other than day keys are set to ``unknown``.
    Returns every partition in the catalog with its ``is_new`` flag and ``upload_count``.
    """
    table = Table.open(raw_files.sparkSession, raw)
    if not table.keys:
        raise ValueError(f"{table.name} has no partition keys")
    key_defaults = {
        key: lit(UNKNOWN_KEY_VALUE) for key in table.keys if key not in DAY_KEYS
    }
    upload_counts_df = (
        raw_files.withColumns({**key_defaults, **day_keys_from_path(col("object_key"))})
        .dropna(subset=DAY_KEYS)
        .groupBy(*table.keys)
        .agg(count("*").alias("upload_count"))
    )
    existing_partitions = table.registered_partitions()
    table.add_partitions(collect_partitions(upload_counts_df, table.keys))
    partitions_df = table.as_table(table.registered_partitions())
    existing_df = table.as_table(existing_partitions).withColumn("is_new", lit(False))
    report_df = lookup_join(
        lookup_join(partitions_df, existing_df, table.keys, "left"),
        upload_counts_df,
        table.keys,
        "left",
    )
    return report_df.fillna({"is_new": True, "upload_count": 0})
