"""Tests for partitioned folders, catalog tables and scratch storage."""

import datetime
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from basketlake import session
from basketlake.schemas import INDEX, TICKER
from basketlake.sources import leases
from basketlake.sources.catalog import MissingTableError, Table
from basketlake.sources.csv_files import read_export
from basketlake.sources.folders import Folder
from basketlake.sources.layouts import CSV_TABLE, RAW_TABLE, REFINED_TABLE
from tests.builders import (
    list_data_files,
    raw_row,
    refined_row,
    count_rows_written_since,
    table,
)
from tests.failures import Stopped, stop_while_overwriting
from tests.support import assert_same_rows


def test_upsert_replaces_only_matching_keys_and_rewrites_only_affected_partitions(
    spark, lake
):
    unchanged_rows = [raw_row("A", 10, index="OTHER"), raw_row("A", 11)]
    folder = lake.store_raw(
        table(spark, "raw_snapshot", [*unchanged_rows, raw_row("GONE", 10)])
    )
    unchanged_files = {
        k: v for k, v in list_data_files(folder.location).items() if "dia=11" in k
    }
    new_rows = [raw_row("B", 10), raw_row("B", 10), raw_row("B", 12)]
    for _ in range(2):
        folder.upsert(table(spark, "raw_snapshot", new_rows), [INDEX])
        assert_same_rows(folder.read(), unchanged_rows + new_rows)
    assert (
        unchanged_files
        and unchanged_files.items() <= list_data_files(folder.location).items()
    )
    assert not list(Path(folder.location, "_staged").iterdir())


def test_upsert_appends_new_keys_and_retry_creates_no_duplicates(spark, lake):
    existing_rows = [raw_row(f"T{n}", 10, index="OTHER") for n in range(500)]
    folder = lake.store_raw(table(spark, "raw_snapshot", existing_rows))
    files_before = list_data_files(folder.location)
    folder.upsert(table(spark, "raw_snapshot", [raw_row("A", 10)]), [INDEX])
    assert count_rows_written_since(folder.location, files_before) == 1

    new_rows = [raw_row(ticker, 10, index="THIRD") for ticker in "ABC"]
    with pytest.raises(Stopped), stop_while_overwriting(folder.location):
        folder.upsert(table(spark, "raw_snapshot", new_rows), [INDEX])
    folder.upsert(table(spark, "raw_snapshot", new_rows), [INDEX])
    assert_same_rows(folder.read(), [*existing_rows, raw_row("A", 10), *new_rows])


def test_append_does_not_commit_orphaned_task_files(spark, lake):
    folder = lake.store_raw(table(spark, "raw_snapshot", [raw_row("A", 10)]))
    orphaned_task_dir = (
        f"{folder.location}/_temporary/0/task_202507100000_0001_m_000000"
    )
    uncommitted_df = table(spark, "raw_snapshot", [raw_row("B", 11)])
    uncommitted_df.write.parquet(orphaned_task_dir, partitionBy=folder.keys)
    folder.upsert(table(spark, "raw_snapshot", [raw_row("B", 11)]), [INDEX])
    assert_same_rows(folder.read(), [raw_row("A", 10), raw_row("B", 11)])


def test_write_is_rejected_until_concurrent_writer_lease_expires(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path / "raw"), RAW_TABLE)
    df = table(spark, "raw_snapshot", [raw_row("A", 10)])
    lease_file = tmp_path / "_raw.writers" / "x"
    lease_file.parent.mkdir()
    lease_file.touch()
    heartbeat_script = (
        "import os, sys, time\nwhile True: os.utime(sys.argv[1]); time.sleep(0.2)"
    )
    with subprocess.Popen(
        [sys.executable, "-c", heartbeat_script, lease_file]
    ) as concurrent_writer:
        try:
            with pytest.raises(leases.ConcurrentWriterError):
                folder.overwrite(df)
        finally:
            concurrent_writer.kill()
    assert not list_data_files(folder.location)
    monkeypatch.setattr(leases, "EXPIRY_SECONDS", 1)
    folder.overwrite(df)
    assert_same_rows(folder.read(), df)
    assert list(lease_file.parent.iterdir()) == [lease_file]


def test_read_export_splits_input_renames_columns_and_logs_missing_columns(
    spark, tmp_path, configure, caplog
):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join(["symbol,nome_acao", *(f'T{n},"A, ""B"""' for n in range(3000))])
    )
    df = read_export(spark, str(export_path), {"symbol": TICKER}, splittable=True)
    assert df.rdd.getNumPartitions() > 4
    assert_same_rows(
        df.select(TICKER, "nome_acao"), [(f"T{n}", 'A, "B"') for n in range(3000)]
    )
    assert "lacks index_code, segmento, nome_tipo_acao," in caplog.text


def test_empty_overwrite_and_upsert_are_noops(spark, lake):
    folder = lake.store_raw(table(spark, "raw_snapshot", [raw_row("A", 10)]))
    folder.overwrite(table(spark, "raw_snapshot", []))
    folder.upsert(table(spark, "raw_snapshot", []), [INDEX])
    assert_same_rows(folder.read(), [raw_row("A", 10)])


def test_interrupted_write_is_recovered_once_and_does_not_revert_later_write(
    spark, lake
):
    other_index_row = raw_row("A", 10, index="OTHER")
    folder = lake.store_raw(
        table(spark, "raw_snapshot", [other_index_row, raw_row("OLD", 10)])
    )
    with pytest.raises(Stopped), stop_while_overwriting(folder.location):
        folder.upsert(table(spark, "raw_snapshot", [raw_row("FIRST", 10)]), [INDEX])
    assert folder.read().isEmpty()

    folder.overwrite(table(spark, "raw_snapshot", [raw_row("A", 11)]))
    assert_same_rows(
        folder.read(), [other_index_row, raw_row("FIRST", 10), raw_row("A", 11)]
    )
    folder.overwrite(table(spark, "raw_snapshot", [raw_row("LATER", 10)]))
    folder.overwrite(table(spark, "raw_snapshot", []))
    assert_same_rows(folder.read(), [raw_row("LATER", 10), raw_row("A", 11)])


def test_ensure_creates_database_and_external_table_over_existing_partitions(
    spark, lake
):
    rows = [raw_row("A", 1), raw_row("A", "1", month="7")]
    lake.store_raw(table(spark, "raw_snapshot", rows))
    assert not spark.catalog.databaseExists(lake.raw.database)
    raw_table = Table.ensure(spark, lake.raw, RAW_TABLE)
    assert_same_rows(spark.sql(f"SELECT * FROM {raw_table.name}"), rows)
    columns = {
        column.name: column for column in spark.catalog.listColumns(raw_table.name)
    }
    assert columns["cod"].description == "Ticker"
    assert [name for name, column in columns.items() if column.isPartition] == [
        "ano",
        "mes",
        "dia",
    ]

    spark.sql(f"DROP TABLE {raw_table.name}")
    assert_same_rows(Folder(spark, lake.raw.location, RAW_TABLE).read(), rows)


def test_existing_table_keeps_its_location(spark, lake):
    Table.ensure(spark, lake.raw, RAW_TABLE)
    existing_table = Table.ensure(
        spark, replace(lake.raw, location=lake.output), RAW_TABLE
    )
    existing_table.overwrite(table(spark, "raw_snapshot", [raw_row("A", 1)]))
    assert list_data_files(lake.raw.location) and not list_data_files(lake.output)


def test_location_supports_spaces_and_quotes(spark, lake):
    address = replace(lake.raw, location=f"{lake.output}/it's here")
    raw_table = Table.ensure(spark, address, RAW_TABLE)
    for ticker in "AB":
        raw_table.upsert(table(spark, "raw_snapshot", [raw_row(ticker, 1)]), [INDEX])
    assert_same_rows(raw_table.read(), [raw_row("B", 1)])


def test_ensure_rejects_schema_mismatch(spark, lake):
    Table.ensure(spark, lake.raw, RAW_TABLE)
    with pytest.raises(ValueError, match="expected"):
        Table.ensure(spark, lake.raw, REFINED_TABLE)


def test_ensure_requires_location_for_missing_table(spark, lake):
    with pytest.raises(MissingTableError):
        Table.ensure(spark, replace(lake.raw, location=None), RAW_TABLE)


def test_csv_export_replaces_previous_export(spark, lake):
    export_table = Table.ensure(spark, lake.address("export"), CSV_TABLE)
    export_table.replace(
        table(spark, "refined_history", [refined_row("A", datetime.date(2024, 1, 1))])
    )
    rows = [refined_row('x,"y\\', 2)]
    export_table.replace(table(spark, "refined_history", rows))
    assert_same_rows(export_table.read(), rows)
    assert export_table.registered_partitions() == [("2025", "07", "02")]
    (file_name,) = list_data_files(export_table.location)
    header, line = (
        Path(lake.address("export").location, file_name).read_text().splitlines()
    )
    assert header.startswith(f"{INDEX},segmento,{TICKER},")
    assert line.startswith('IX,S,"x,\\"y\\\\",')


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Folder(spark, str(tmp_path), RAW_TABLE).replace(
            table(spark, "raw_snapshot", [])
        )
    assert (tmp_path / "notes.txt").exists()


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file() -> Path:
        return Path(
            urlparse(
                session.materialize(spark.range(3), "numbers").inputFiles()[0]
            ).path
        )

    unscoped_file = create_scratch_file()
    with session.scratch_scope(spark):
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert unscoped_file.is_relative_to(checkpoint_dir) and scoped_file.is_relative_to(
        checkpoint_dir
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
