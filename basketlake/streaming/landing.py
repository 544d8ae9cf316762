"""Streaming ingestion and monitoring of captured API responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketlake.operators import payloads as responses
from basketlake.operators.joins import lookup_join, semi_join
from basketlake.schemas import INDEX
from basketlake.session import materialize, run_jobs_concurrently
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.folders import Partition, collect_partitions
from basketlake.sources.layouts import RAW_TABLE
from basketlake.streaming.batches import (
    DAY,
    filter_by_days,
    write_journal_batch,
    start,
    upsert_by_day,
    with_day,
)
from basketlake.streaming.layers import LayeredTable


def land_arriving_payloads(
    payloads: DataFrame, raw: TableAddress, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest usable capture per index and day into the raw table.

    The latest payloads are stored by day in ``<work_dir>/winners``, so a capture's pages can be
    combined across batches. Unusable payloads are logged in ``<work_dir>/unusable_payloads``.
    An index's first capture of a day only appends a file; replacing it rewrites that partition.
    """
    spark = payloads.sparkSession
    table = Table.ensure(spark, raw, RAW_TABLE)

    def open_state_table(day: Partition) -> LayeredTable:
        return LayeredTable(
            spark,
            f"{work_dir}/winners/{day[0]}",
            classified_df.schema,
            _select_latest_payloads,
        )

    def upsert_payloads(
        usable: DataFrame, days: list[Partition], batch_id: int
    ) -> None:
        def update_state(day: Partition) -> None:
            open_state_table(day).add(filter_by_days(usable, [day]), batch_id)

        run_jobs_concurrently(spark, update_state, days)
        state_df = reduce(
            DataFrame.union, (open_state_table(day).unmerged() for day in days)
        )
        candidates_df = materialize(semi_join(state_df, usable, [INDEX, DAY]), "rivals")
        latest_df = materialize(
            _select_latest_payloads(candidates_df.drop("body")), "winners"
        )
        changed_df = semi_join(
            latest_df, semi_join(latest_df, usable, ["payload_id"]), [INDEX, DAY]
        )
        table.upsert(
            responses.to_raw_rows(semi_join(candidates_df, changed_df, ["payload_id"])),
            [INDEX],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df, "triaged")
        unusable_df = responses.outcome_report(
            materialized_df.filter(~responses.is_usable())
        )
        write_journal_batch(unusable_df, batch_id, f"{work_dir}/unusable_payloads")
        usable_df = materialized_df.filter(responses.is_usable())
        if affected_days := collect_partitions(usable_df, [DAY]):
            upsert_payloads(usable_df, affected_days, batch_id)

    classified_df = with_day(responses.with_outcome(payloads), "captured_at")
    return start(classified_df, process_batch, table.location, work_dir, interval)


def _select_latest_payloads(usable: DataFrame) -> DataFrame:
    latest_ids_df = responses.latest_captures(usable).select("payload_id").distinct()
    return lookup_join(usable, latest_ids_df, ["payload_id"])


def monitor_captures(
    payloads: DataFrame, output: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of hourly response counts by outcome, with one state row per hour."""

    def process_batch(hourly_df: DataFrame, _batch_id: int) -> None:
        upsert_by_day(hourly_df, output, "hour_start", ["hour_start"])

    return start(
        responses.hourly_health(payloads), process_batch, output, work_dir, interval
    )
