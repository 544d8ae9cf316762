"""Test the data and reports that batch jobs write across multiple runs."""

import datetime
import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from basketlake.jobs import (
    analysis,
    arrivals,
    compaction,
    landing,
    quotes,
    refining,
    repairs,
)
from basketlake.operators.summaries import stock_stats
from basketlake.schemas import (
    DATE,
    INDEX,
    MEMBER_FIELDS,
    QUANTITY,
    SECTOR,
    TICKER,
    WEIGHT,
)
from basketlake.sources.catalog import MissingTableError, Table
from basketlake.sources.csv_files import read_export
from basketlake.sources.filesystem import supports_non_ascii_names
from basketlake.sources.folders import Folder
from basketlake.sources.inputs import load
from basketlake.sources.layouts import REFINED_TABLE, Layout
from basketlake.sources.ticker_folders import read_by_ticker
from basketlake.streaming.refining import follow_raw_folders
from tests.builders import (
    notification_row,
    july_timestamp,
    list_data_files,
    july_date,
    payload_row,
    raw_row,
    refined_row,
    table,
    upload_row,
)
from tests.failures import Stopped, stop_while_overwriting
from tests.support import assert_same_rows, get_executed_plan, collect_rows

DAY_10_PARTITION = "ano=2025/mes=07/dia=10"


def read_report_rows(spark, reports_dir, report_name, *columns):
    return collect_rows(
        spark.read.parquet(f"{reports_dir}/{report_name}").select(*columns)
    )


def get_files_outside_partition(location, partition):
    return {
        name: mtime
        for name, mtime in list_data_files(location).items()
        if partition not in name
    }


def test_landing_overwrites_only_index_days_with_usable_payloads(spark, lake):
    def run_landing(*rows):
        raw_table = landing.land_payloads(
            table(spark, "payloads", list(rows)), lake.raw, lake.reports
        )
        return sorted(
            ticker
            for (ticker,) in collect_rows(
                spark.sql(f"SELECT cod FROM {raw_table.name}")
            )
        )

    first_batch = (
        payload_row(1, july_timestamp(10), "A"),
        payload_row(2, july_timestamp(10), "B", index="Y"),
        payload_row(3, july_timestamp(11), "C"),
    )
    assert run_landing(*first_batch) == ["A", "B", "C"]
    second_batch = (
        payload_row(4, july_timestamp(10, 13), "D"),
        payload_row(5, july_timestamp(11, 13)),
        payload_row(6, july_timestamp(11), status=503),
    )
    assert run_landing(*second_batch) == run_landing(*second_batch) == ["B", "C", "D"]
    unusable_payloads = read_report_rows(
        spark, lake.reports, "unusable_payloads", "payload_id", "outcome"
    )
    assert dict(unusable_payloads) == {5: "empty", 6: "http_error"}


def test_partitions_are_registered_in_table_partition_key_order(spark, lake):
    files_df = table(
        spark,
        "raw_files",
        [upload_row(1, f"{DAY_10_PARTITION}/a", "A"), upload_row(2, "loose", "A")],
    )
    with pytest.raises(MissingTableError):
        landing.register_uploads(files_df, lake.raw)
    schema = StructType.fromDDL(
        "cod string, dia string, region string, ano string, mes string"
    )
    Table.ensure(spark, lake.raw, Layout(schema, ("dia", "region", "ano", "mes")))
    for is_new in (True, False):
        partitions = collect_rows(landing.register_uploads(files_df, lake.raw))
        assert partitions == [("10", "unknown", "2025", "07", is_new, 1)]


@pytest.mark.parametrize("day", ["mes=7/dia=10", "mes=07/dia=031", "mes=07/media=10"])
def test_invalid_partition_path_fails_before_writing(spark, lake, day):
    with pytest.raises(ValueError, match="lacks (mes|dia)"):
        refining.publish_day(spark, f"{lake.raw.location}/ano=2025/{day}", lake.refined)
    assert not spark.catalog.databaseExists(lake.refined.database)


def test_publish_day_does_not_rewrite_other_partitions(spark, lake):
    other_rows = [
        refined_row("A", 11),
        refined_row("MISDATED", 10, stamp=july_date(12)),
    ]
    lake.store_refined(
        table(spark, "refined_history", [refined_row("OLD", 10), *other_rows])
    )
    lake.store_raw(
        table(spark, "raw_snapshot", [raw_row("NEW", 10), raw_row("LATER", 12)])
    )
    files_before = get_files_outside_partition(lake.refined.location, "2025-07-10")
    for day in ("10", "10", "11"):
        folder = f"{lake.raw.location}/ano=2025/mes=07/dia={day}/"
        refined_table = refining.publish_day(spark, folder, lake.refined)
        assert_same_rows(refined_table.read(), [refined_row("NEW", 10), *other_rows])
    assert (
        get_files_outside_partition(lake.refined.location, "2025-07-10") == files_before
    )


def test_publishes_single_index_files_with_api_column_names(spark, lake, tmp_path):
    folder = tmp_path / DAY_10_PARTITION
    folder.mkdir(parents=True)
    member = dict(zip(MEMBER_FIELDS, raw_row("A", 10)[1:]), extra=1)
    pq.write_table(pa.Table.from_pylist([member]), folder / "data.parquet")
    refined_table = refining.publish_day(
        spark, str(folder), lake.refined, index_code="IX"
    )
    assert_same_rows(refined_table.read(), [refined_row("A", 10)])


def write_pandas_style_parquet(folder: Path, ticker: str) -> None:
    """Write a Parquet file with no index code, a null-typed column, and numbers as doubles."""
    folder.mkdir(parents=True)
    member = {"segment": None, "cod": ticker, "part": 1.5, "theoricalQty": 5e9}
    pd.DataFrame([member]).to_parquet(folder / "data.parquet")


def read_published_members(spark, lake) -> list[tuple]:
    columns = INDEX, TICKER, DATE, SECTOR, WEIGHT, QUANTITY
    rows = collect_rows(spark.table(lake.refined.name).select(*columns))
    assert all(row[3:] == (None, 1.5, 5 * 10**9) for row in rows)
    return sorted((index, ticker, date.day) for index, ticker, date, *_ in rows)


def test_single_index_pandas_feeds_overwrite_only_their_own_index(
    spark, lake, tmp_path
):
    for feed_id, index in enumerate("ABA"):
        write_pandas_style_parquet(
            tmp_path / str(feed_id) / DAY_10_PARTITION, f"T{feed_id}"
        )
        refining.publish_day(
            spark,
            f"{tmp_path}/{feed_id}/{DAY_10_PARTITION}",
            lake.refined,
            index_code=index,
        )
    assert read_published_members(spark, lake) == [("A", "T2", 10), ("B", "T1", 10)]

    row_with_index = (
        "D",
        None,
        "OWN",
        None,
        None,
        "1,5",
        None,
        "5.000.000.000",
        "2025",
        "07",
        "11",
    )
    root = lake.store_raw(table(spark, "raw_snapshot", [row_with_index])).location
    write_pandas_style_parquet(Path(root, DAY_10_PARTITION), "T3")
    follow_raw_folders(
        spark, root, lake.refined, lake.work_dir, index_code="B"
    ).awaitTermination()
    spark.catalog.refreshTable(lake.refined.name)
    assert read_published_members(spark, lake) == [
        ("A", "T2", 10),
        ("B", "T3", 10),
        ("D", "OWN", 11),
    ]


def test_reads_only_folders_under_root_with_notifications(spark, lake, tmp_path):
    for ticker, feed in {
        "A": "raw/ação 1",
        "SILENT": "raw/b",
        "OUTSIDE": "raw-copy",
    }.items():
        write_pandas_style_parquet(tmp_path / feed / DAY_10_PARTITION, ticker)
    (tmp_path / "raw/ação 1" / DAY_10_PARTITION / "_SUCCESS").touch()
    feeds = [
        "raw/a%C3%A7%C3%A3o+1",
        "raw/ação 1",
        "raw-copy",
        "raw/../raw-copy",
        "raw/empty",
    ]
    keys = [*(f"{feed}/{DAY_10_PARTITION}/a" for feed in feeds), "raw/a"]
    notifications_df = table(
        spark,
        "notifications",
        [notification_row(*id_and_key) for id_and_key in enumerate(keys)],
    )
    arrivals.publish_announced_days(
        notifications_df,
        f"{tmp_path}/raw",
        lake.refined,
        lake.work_dir,
        "s3://landing/raw",
        "IX",
    )
    assert read_published_members(spark, lake) == [("IX", "A", 10)]
    skip_reasons = read_report_rows(spark, lake.work_dir, "skipped_folders", "problem")
    assert Counter(skip_reasons) == {("bad_day_keys",): 1, ("no_files",): 3}


def test_reuploading_key_under_another_index_removes_stale_rows(spark, lake):
    reuploaded_key = f"first/{DAY_10_PARTITION}/a"
    other_key = f"second/{DAY_10_PARTITION}/a"
    uploads = [
        upload_row(1, reuploaded_key, "A"),
        upload_row(2, other_key, "B", "Y"),
        upload_row(3, reuploaded_key, "C", "Y"),
    ]
    for current_uploads, keys in (
        (uploads[:2], [reuploaded_key, other_key]),
        (uploads, [reuploaded_key]),
    ):
        notifications_df = table(
            spark, "notifications", [notification_row(1, key) for key in keys]
        )
        files_df = table(spark, "raw_files", current_uploads)
        refined_table = arrivals.refine_announced_folders(
            notifications_df, files_df, lake.refined, lake.work_dir
        )
    assert_same_rows(
        refined_table.read().select(INDEX, TICKER), [("Y", "B"), ("Y", "C")]
    )


def test_ticker_is_used_as_partition_value_when_filesystem_supports_it(spark, lake):
    tickers = ["x" * 243, "x" * 244, "/" * 82, "AÇÃO3"]
    lake.store_raw(
        table(spark, "raw_snapshot", [raw_row(ticker, 10) for ticker in tickers])
    )
    refining.publish_day_by_ticker(
        spark, f"{lake.raw.location}/{DAY_10_PARTITION}", lake.output
    )
    expected = [refined_row(ticker, 10) for ticker in tickers]
    assert_same_rows(read_by_ticker(spark, lake.output), expected)
    partition_values = {
        ticker
        for (ticker,) in collect_rows(spark.read.parquet(lake.output).select(TICKER))
    }
    is_supported = [True, False, False, supports_non_ascii_names(spark, lake.output)]
    assert [ticker in partition_values for ticker in tickers] == is_supported


def test_csv_analysis_resolves_columns_by_name(spark, lake, tmp_path):
    lines = [
        "data_pregao,percentual_participacao_acao,note,nome_acao",
        '2025-07-10,1.5,x,"A ""B"", C"',
        '2025-07-11,2.5,x,"A ""B"", C"',
        '2025-07-11,"2,5",x,D',
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    top_stocks_df = analysis.analyse_csv_files(
        spark, str(tmp_path / "export.csv"), lake.reports
    )
    assert [row[:4] for row in collect_rows(top_stocks_df)] == [
        (1, 'A "B", C', 2, 2.0),
        (2, "D", 1, None),
    ]


def test_publish_day_by_ticker_removes_stale_tickers(spark, lake):
    for rows in (
        [raw_row("A", 11)],
        [raw_row("A", 10), raw_row("B", 10)],
        [raw_row("A/b", 10)],
    ):
        lake.store_raw(table(spark, "raw_snapshot", rows))
        folder = f"{lake.raw.location}/ano=2025/mes=07/dia={rows[0][-1]}"
        refining.publish_day_by_ticker(spark, folder, lake.output)
    published_df = read_by_ticker(spark, lake.output)
    assert_same_rows(published_df, [refined_row("A", 11), refined_row("A/b", 10)])


def test_reprocessed_day_moves_between_quarantine_and_table(spark, lake):
    def run(*rows):
        raw_df = table(spark, "raw_snapshot", list(rows))
        accepted, rejected = refining.refine_with_quarantine(
            raw_df, lake.output, lake.reports
        )
        return accepted.read().count(), collect_rows(
            rejected.read().select("raw.part", "reason")
        )

    invalid_row = raw_row("A", 10, part="n/d")
    assert (
        run(invalid_row, raw_row("A", 11))
        == run(invalid_row)
        == (1, [("n/d", "bad_weight")])
    )
    assert run(raw_row("A", 10)) == (2, [])
    assert run(invalid_row) == (1, [("n/d", "bad_weight")])


def test_enrichment_lookback_has_no_date_limit(spark, lake):
    history_dates = [datetime.date(year, 7, 10) for year in (2021, 2022, 2023)]
    history = [
        refined_row("A", date, quantity=n)
        for date, n in zip(history_dates, (9000, 100, 400))
    ]
    raw_df = table(spark, "raw_snapshot", [raw_row("A", 10)])
    enriched = refining.enrich_new_days(
        raw_df, table(spark, "refined_history", history), lake.output, lake.reports
    )
    (row,) = enriched.read().collect()
    assert (row.intervalo, row.media_movel_quantidade_teorica) == (731, 500.0)
    assert read_report_rows(
        spark, lake.reports, "summary_by_class", "total_quantidade_teorica"
    ) == [(1000,)]


def test_folders_from_separate_notification_batches_accumulate(spark, lake):
    keys = [
        f"first/{DAY_10_PARTITION}/a",
        f"second/{DAY_10_PARTITION}/a",
        f"silent/{DAY_10_PARTITION}/a",
    ]
    files_df = table(
        spark,
        "raw_files",
        [upload_row(n, key, [key[:2]]) for n, key in enumerate(keys)],
    )
    for notified_keys in (
        [keys[0]],
        [keys[1]],
        [keys[0], f"empty/{DAY_10_PARTITION}/a", "ano=2025/a"],
    ):
        notifications_df = table(
            spark, "notifications", [notification_row(1, key) for key in notified_keys]
        )
        refined_table = arrivals.refine_announced_folders(
            notifications_df, files_df, lake.refined, lake.work_dir
        )
    assert_same_rows(refined_table.read().select(TICKER), [("fi",), ("se",)])
    skip_reasons = read_report_rows(spark, lake.work_dir, "skipped_folders", "problem")
    assert sorted(skip_reasons) == [("bad_day_keys",), ("no_files",)]


def test_interrupted_merge_preserves_other_indexes(spark, lake):
    existing_rows = [
        refined_row("OLD", 10),
        refined_row("B", 10, index="Y"),
        refined_row("C", 11),
    ]
    lake.store_refined(table(spark, "refined_history", existing_rows))
    files_before = get_files_outside_partition(lake.refined.location, DAY_10_PARTITION)
    key = f"{DAY_10_PARTITION}/data.parquet"
    uploads = [
        upload_row(1, key, "X"),
        upload_row(2, key, "A"),
        upload_row(3, key, ""),
        upload_row(4, "k", "Z"),
    ]
    files_df = table(spark, "raw_files", uploads)
    with pytest.raises(Stopped), stop_while_overwriting(lake.refined.location):
        arrivals.merge_relanded_files(files_df, lake.refined, lake.reports)

    refined_table = arrivals.merge_relanded_files(files_df, lake.refined, lake.reports)
    assert_same_rows(
        refined_table.read().select(INDEX, TICKER),
        [("IX", "A"), ("Y", "B"), ("IX", "C")],
    )
    assert (
        get_files_outside_partition(lake.refined.location, DAY_10_PARTITION)
        == files_before
    )
    ignored_files = read_report_rows(
        spark, lake.reports, "ignored_files", "file_id", "problem"
    )
    assert dict(ignored_files) == {1: "superseded", 3: "no_members", 4: "bad_day_keys"}


def test_repair_drops_emptied_partitions_from_storage_and_catalog(spark, lake):
    same_day_rows = [
        refined_row("FIRST", 10),
        refined_row("RERUN", 10, stamp=july_date(12)),
    ]
    lake.store_refined(
        table(spark, "refined_history", [*same_day_rows, refined_row("A", 11)])
    )
    unaffected_files = get_files_outside_partition(
        lake.refined.location, DAY_10_PARTITION
    )
    with pytest.raises(Stopped), stop_while_overwriting(lake.refined.location):
        repairs.repair_misdated_rows(spark, lake.refined, lake.reports)

    repaired_table = repairs.repair_misdated_rows(spark, lake.refined, lake.reports)
    assert_same_rows(
        repaired_table.read(), [refined_row("RERUN", 10), refined_row("A", 11)]
    )
    partitions = [("2025", "07", day, f"2025-07-{day}") for day in ("10", "11")]
    assert (
        repaired_table.stored_partitions()
        == repaired_table.registered_partitions()
        == partitions
    )
    assert (
        get_files_outside_partition(lake.refined.location, DAY_10_PARTITION)
        == unaffected_files
    )
    actions = read_report_rows(spark, lake.reports, "repaired_copies", DATE, "action")
    assert dict(actions) == {july_date(10): "removed", july_date(12): "moved"}

    files_after_repair = list_data_files(lake.refined.location)
    repairs.repair_misdated_rows(spark, lake.refined, lake.reports)
    assert list_data_files(lake.refined.location) == files_after_repair


def test_repair_does_not_shuffle_rewritten_rows(spark, lake):
    original_rows = [refined_row("FIRST", day) for day in (10, 11)]
    rerun_rows = [refined_row("RERUN", day, stamp=july_date(12)) for day in (10, 11)]
    lake.store_refined(table(spark, "refined_history", original_rows + rerun_rows))
    plans, original_writer = [], Folder._writer

    def writer_spy(folder, df, keys, regroup):
        if TICKER in df.columns:
            assert not (regroup and keys)
            plans.append(get_executed_plan(df))
        return original_writer(folder, df, keys, regroup)

    with mock.patch.object(Folder, "_writer", writer_spy):
        with mock.patch("basketlake.session._CONCURRENT_JOBS", 1):
            repaired_table = repairs.repair_misdated_rows(
                spark, lake.refined, lake.reports
            )
    assert plans
    assert not any("Exchange hashpartitioning" in plan for plan in plans)
    assert_same_rows(
        repaired_table.read(), [refined_row("RERUN", day) for day in (10, 11)]
    )


def test_merge_legacy_table_is_idempotent(spark, lake):
    lake.store_refined(table(spark, "refined_history", [refined_row("A", 10)]))
    rows = [
        (index, "OLD", None, None, None, None, None, 2025, 7, 10)
        for index in ("IX", "Y")
    ]
    legacy_df = table(spark, "legacy_history", rows)
    merged_table = repairs.merge_legacy_table(legacy_df, lake.refined)
    assert_same_rows(
        merged_table.read().select(INDEX, TICKER), [("IX", "A"), ("Y", "OLD")]
    )
    files = list_data_files(lake.refined.location)
    repairs.merge_legacy_table(legacy_df, lake.refined)
    assert list_data_files(lake.refined.location) == files


@pytest.fixture
def fragmented(spark, lake):
    """Publish one large single-file partition and two fragmented ones, and return their rows."""
    rng = random.Random(0)

    def make_rows(day, count):
        return [refined_row(rng.randbytes(20).hex(), day) for _ in range(count)]

    single_file_rows = make_rows(9, 4000)
    fragmented_rows = make_rows(10, 40) + make_rows(11, 2000)
    refined_table = Table.ensure(spark, lake.refined, REFINED_TABLE)
    refined_table.overwrite(table(spark, "refined_history", single_file_rows))
    refined_table.overwrite(
        table(spark, "refined_history", fragmented_rows).repartition(20), regroup=False
    )
    return single_file_rows + fragmented_rows


def test_compaction_reaches_target_size_and_is_idempotent(spark, lake, fragmented):
    target_bytes = 30_000
    with pytest.raises(Stopped), stop_while_overwriting(lake.refined.location):
        compaction.compact_table(spark, lake.refined, lake.reports, target_bytes)
    compacted_table = compaction.compact_table(
        spark, lake.refined, lake.reports, target_bytes
    )
    assert_same_rows(compacted_table.read(), fragmented)

    files = list_data_files(lake.refined.location)
    assert sum(DAY_10_PARTITION in name for name in files) == 1
    assert (
        max(Path(lake.refined.location, name).stat().st_size for name in files)
        <= 2 * target_bytes
    )
    compaction.compact_table(spark, lake.refined, lake.reports, target_bytes)
    assert list_data_files(lake.refined.location) == files


def test_compaction_reports_file_counts(spark, lake, fragmented):
    counts_before = Counter(
        name.split("/")[2][-2:] for name in list_data_files(lake.refined.location)
    )
    compaction.compact_table(spark, lake.refined, lake.reports)
    counts = read_report_rows(
        spark, lake.reports, "file_counts", "dia", "files_before", "files_after"
    )
    assert sorted(counts) == [
        (day, counts_before[day], 1) for day in ("09", "10", "11")
    ]


def test_compaction_keeps_original_files_on_row_count_mismatch(spark, lake, fragmented):
    files = list_data_files(lake.refined.location)
    row_counts_patch = mock.patch.object(
        compaction, "_row_counts", side_effect=[{("a", 1)}, {("a", 2)}]
    )
    with row_counts_patch, pytest.raises(RuntimeError, match="row counts"):
        compaction.compact_table(spark, lake.refined, lake.reports)
    assert list_data_files(lake.refined.location) == files


def test_compaction_stages_partitions_in_batches(spark, lake, fragmented):
    with mock.patch.object(
        compaction, "_rewrite", wraps=compaction._rewrite
    ) as rewrite_spy:
        compacted_table = compaction.compact_table(
            spark, lake.refined, lake.reports, staged_bytes=1
        )
    assert [len(call.args[1]) for call in rewrite_spy.call_args_list] == [1, 1]
    assert_same_rows(compacted_table.read(), fragmented)


def test_compaction_writes_small_partitions_in_one_task(spark, lake):
    rows = [refined_row(ticker, day) for ticker in "AB" for day in range(1, 6)]
    writer = table(spark, "refined_history", rows).write.option("maxRecordsPerFile", 1)
    writer.partitionBy(*REFINED_TABLE.partition_keys).parquet(lake.refined.location)
    assert_same_rows(
        compaction.compact_table(spark, lake.refined, lake.reports).read(), rows
    )
    task_ids = [
        Path(name).name.split("-")[1] for name in list_data_files(lake.refined.location)
    ]
    assert task_ids == ["00000"] * 5


def test_compaction_fails_if_target_size_is_too_small(spark, lake):
    refined_table = lake.store_refined(
        table(spark, "refined_history", [refined_row("A", 10)])
    )
    with pytest.raises(RuntimeError, match="out of reach"):
        compaction.compact_table(spark, lake.refined, lake.reports, target_bytes=500)
    assert_same_rows(refined_table.read(), [refined_row("A", 10)])


def test_incremental_pipeline_run_exports_only_the_new_day(spark, lake):
    def run(*rows):
        args = (lake.raw, lake.refined, lake.output, lake.reports)
        top_stocks_df = analysis.land_publish_and_analyse(
            table(spark, "payloads", list(rows)), *args
        )
        return collect_rows(top_stocks_df.select("nome_acao", "row_count"))

    run(payload_row(1, july_timestamp(10), "A", "B", ""))
    first_day_files = list_data_files(lake.output)
    assert run(payload_row(2, july_timestamp(11), "A")) == [("A", 2), ("B", 1)]
    assert get_files_outside_partition(lake.output, "2025-07-11") == first_day_files
    daily_counts_df = read_export(spark, lake.output).groupBy(DATE).count()
    assert_same_rows(daily_counts_df, [(july_date(10), 3), (july_date(11), 1)])


def test_incremental_statistics_match_full_recomputation(spark, lake):
    unchanged_rows = [
        refined_row("A", 1, "0.1", 10**12 + 1),
        refined_row("A", 2, "0.1", 10**12 + 2),
    ]
    replaced_rows = [refined_row("B", 3, name="GONE")]
    update_rows = [
        refined_row("B", 3, name=None),
        refined_row("A", 4, "0.1", 10**12 + 6),
    ]
    for rows in (unchanged_rows + replaced_rows, update_rows, update_rows):
        stats_df = analysis.update_stock_stats(
            table(spark, "refined_history", rows), lake.work_dir
        )
    assert_same_rows(
        stats_df,
        stock_stats(table(spark, "refined_history", unchanged_rows + update_rows)),
    )


def test_export_analysis_writes_all_reports(spark, lake, odd_dir):
    top_stocks_df = analysis.analyse_exports(
        load(spark, odd_dir, "export_lines"), lake.reports
    )
    assert (
        len(
            read_report_rows(
                spark, lake.reports, "chart_data", "label", "height", "error"
            )
        )
        == top_stocks_df.count()
    )
    assert (
        len(read_report_rows(spark, lake.reports, "stock_stats", "nome_acao"))
        > top_stocks_df.count()
        == 20
    )
    assert read_report_rows(spark, lake.reports, "trading_dates", DATE) == [
        (datetime.date(2024, 10, 1),)
    ]
    assert read_report_rows(spark, lake.reports, "rows_per_day", "size_rank") == [(1,)]
    assert read_report_rows(
        spark, lake.reports, "rejected_lines", "export_id", "line_no"
    )


@pytest.mark.parametrize("stage", ["raw", "refined"])
def test_pipeline_can_be_rerun_after_interruption(spark, lake, stage):
    payloads_df = table(
        spark,
        "payloads",
        [
            payload_row(1, july_timestamp(10), "A", "B"),
            payload_row(2, july_timestamp(11), "A"),
        ],
    )

    def run():
        args = (payloads_df, lake.raw, lake.refined, lake.output, lake.reports)
        top_stocks_df = analysis.land_publish_and_analyse(*args)
        return collect_rows(top_stocks_df.select("nome_acao", "row_count"))

    with pytest.raises(Stopped), stop_while_overwriting(lake.address(stage).location):
        run()
    assert run() == [("A", 2), ("B", 1)]


def test_pages_without_a_price_are_counted_by_cause(spark, lake):
    tag = '<div data-test="instrument-price-last">'
    pages = [
        (200, f"{tag}1,5"),
        (None, f"{tag}1,5"),
        (503, None),
        (200, "<p>"),
        (200, f"{tag}-"),
    ]
    rows = [
        (page_id, july_timestamp(1), "url", *page) for page_id, page in enumerate(pages)
    ]
    quotes.extract_quote_prices(
        table(spark, "quote_pages", rows), lake.output, lake.reports
    )
    counts = read_report_rows(
        spark, lake.reports, "unpriced_pages", "cause", "page_count"
    )
    assert dict(counts) == {"request": 2, "element": 1, "number": 1}
