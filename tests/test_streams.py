"""Check that streams match batch results despite out-of-order data, restarts and batch replays."""

import random
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketlake.jobs.refining import publish_days
from basketlake.plans.registry import PLANS
from basketlake.schemas import DATE, INDEX, TICKER
from basketlake.sources.folders import Folder
from basketlake.sources.inputs import stream_input
from basketlake.sources.layouts import RAW_TABLE
from basketlake.sources.leases import ConcurrentWriterError
from basketlake.streaming import changes, landing, notifications, quotes, refining
from basketlake.streaming.layers import LayeredTable
from tests.builders import (
    notification_row,
    july_timestamp,
    list_data_files,
    july_date,
    payload_row,
    quote_page_row,
    raw_row,
    refined_row,
    count_rows_written_since,
    table,
    upload_row,
)
from tests.failures import stop_while_overwriting
from tests.odd_tables import as_table
from tests.support import assert_same_rows, connect, collect_rows, get_reference_sql

STREAMS = {
    "stream_land_payloads": (landing.land_arriving_payloads, ["payloads"], "raw"),
    "stream_capture_health": (landing.monitor_captures, ["payloads"], "output"),
    "stream_refine_arrivals": (
        refining.refine_arriving_files,
        ["raw_files"],
        "refined",
    ),
    "stream_current_portfolios": (
        refining.serve_current_portfolios,
        ["raw_snapshot"],
        "output",
    ),
    "stream_daily_changes": (
        changes.track_daily_changes,
        ["refined_history"],
        "output",
    ),
    "stream_notification_bursts": (
        notifications.fold_notification_bursts,
        ["notifications"],
        "output",
    ),
    "stream_arrival_latency": (
        notifications.track_trigger_delays,
        ["raw_files", "notifications"],
        "output",
    ),
    "stream_quote_candles": (quotes.build_candles, ["quote_pages"], "output"),
    "stream_quote_moving_average": (
        quotes.track_moving_prices,
        ["quote_pages"],
        "output",
    ),
    "stream_latest_quotes": (quotes.serve_latest_quotes, ["quote_pages"], "output"),
    "stream_quote_jumps": (quotes.alert_on_price_jumps, ["quote_pages"], "output"),
}
READERS = {
    "stream_current_portfolios": refining.current_portfolios,
    "stream_latest_quotes": quotes.latest_quotes,
}
TIME_COLUMNS = {
    "captured_at",
    "landed_at",
    "sent_at",
    "fetched_at",
    "data_pregao",
    "dia",
}


class StreamHarness:
    """Test harness that writes input files and restarts the streaming query after each one."""

    def __init__(self, spark, lake, input_dir: Path, name: str):
        self.spark = spark
        self.lake = lake
        self.inbox = input_dir
        self.start, self.inputs, target_attr = STREAMS[name]
        self.target = getattr(lake, target_attr)
        self.location = getattr(self.target, "location", self.target)
        self.reader = READERS.get(name)
        for input_name in self.inputs:
            (input_dir / input_name).mkdir()

    def deliver(self, name: str, rows) -> None:
        rows = as_table(name, rows) if isinstance(rows, list) else rows
        source_dir = self.inbox / name
        pq.write_table(rows, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")
        self.run()

    def deliver_and_stop_in_mid_write(self, name: str, rows) -> None:
        with pytest.raises(StreamingQueryException, match="Stopped"):
            with stop_while_overwriting(self.location):
                self.deliver(name, rows)

    def run(self) -> None:
        streams = [
            stream_input(self.spark, name, str(self.inbox / name))
            for name in self.inputs
        ]
        self.start(*streams, self.target, self.lake.work_dir).awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a failure after processing but before the checkpoint commit."""
        commits_dir = Path(self.lake.work_dir, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.run()

    def result(self):
        if self.reader:
            return self.reader(self.spark, self.target)
        if isinstance(self.target, str):
            return self.spark.read.parquet(self.target)
        return self.spark.table(self.target.name)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_late_data_failures_and_replays(
    spark, lake, tmp_path, odd_dir, name
):
    harness = StreamHarness(spark, lake, tmp_path, name)
    rng = random.Random(name)
    batches = []
    for input_name in harness.inputs:
        rows = pq.read_table(f"{odd_dir}/{input_name}.parquet")
        rows = rows.sort_by(min(TIME_COLUMNS & set(rows.column_names)))
        # The middle third by event time arrives last, and about 20% of rows go to a random batch.
        batch_ids = [(0, 2, 1)[3 * i // len(rows)] for i in range(len(rows))]
        batch_ids = [
            rng.randrange(3) if rng.random() < 0.2 else batch_id
            for batch_id in batch_ids
        ]
        batches += [
            (n, input_name, rows.filter([batch_id == n for batch_id in batch_ids]))
            for n in range(3)
        ]
    first, second, *remaining = (
        entry[1:] for entry in sorted(batches, key=itemgetter(0))
    )
    harness.deliver(*first)
    harness.deliver_and_stop_in_mid_write(*second)
    for batch in remaining:
        harness.deliver(*batch)
    harness.repeat_last_batch()

    files_before = harness.result().inputFiles()
    harness.run()
    assert harness.result().inputFiles() == files_before
    expected = connect(odd_dir).sql(get_reference_sql(PLANS[name]))
    assert_same_rows(harness.result().select(expected.columns), expected.fetchall())


def test_reuploaded_file_replaces_rows_only_in_its_partition(spark, lake, tmp_path):
    harness = StreamHarness(spark, lake, tmp_path, "stream_refine_arrivals")
    key = "ano=2025/mes=07/dia=10/a"
    other_day_key = "ano=2025/mes=07/dia=11/a"
    first_batch = [
        upload_row(5, key, "AB"),
        upload_row(6, other_day_key, "C"),
        upload_row(7, "no day", "X"),
    ]
    harness.deliver("raw_files", first_batch)
    unchanged_files = {
        k: v for k, v in list_data_files(lake.refined.location).items() if "dia=11" in k
    }
    harness.deliver(
        "raw_files", [upload_row(8, key, "D", index="RENAMED"), upload_row(1, key, "E")]
    )
    assert_same_rows(harness.result().select(TICKER), [("C",), ("D",)])
    assert unchanged_files.items() <= list_data_files(lake.refined.location).items()
    ignored_df = spark.read.parquet(f"{lake.work_dir}/ignored_files")
    assert collect_rows(ignored_df.select("file_id", "problem")) == [
        (7, "bad_day_keys")
    ]


def test_late_quote_retracts_only_alert_in_later_partition(spark, lake, tmp_path):
    def make_page(day, price):
        return quote_page_row(day, july_timestamp(day), price)

    harness = StreamHarness(spark, lake, tmp_path, "stream_quote_jumps")
    harness.deliver("quote_pages", [make_page(1, "100"), make_page(9, "103")])
    assert collect_rows(harness.result().select("page_id")) == [(9,)]
    harness.deliver("quote_pages", [make_page(5, "101,5")])
    assert harness.result().isEmpty()


def test_late_data_rewrites_only_its_own_and_next_partition(spark, lake, tmp_path):
    harness = StreamHarness(spark, lake, tmp_path, "stream_daily_changes")
    harness.deliver("refined_history", [refined_row("A", day, day) for day in (1, 8)])
    harness.deliver("refined_history", [refined_row("A", 20, 20)])
    files_before = list_data_files(lake.output)
    harness.deliver("refined_history", [refined_row("A", 3, 3)])
    rewritten_days = {
        name.split("/")[0][-2:]
        for name in list_data_files(lake.output).keys() - files_before.keys()
    }
    assert rewritten_days == {"03", "08"}
    changes_df = harness.result().select("weight_change", "gap_days")
    assert_same_rows(changes_df, [(None, None), (2, 2), (5, 5), (12, 12)])


def test_positions_for_new_dates_are_not_reaggregated(
    spark, lake, tmp_path, monkeypatch
):
    def merge_spy(observations_df, merge=changes._merged):
        merge_input_counts.append(observations_df.count())
        return merge(observations_df)

    merge_input_counts = []
    monkeypatch.setattr(changes, "_merged", merge_spy)
    harness = StreamHarness(spark, lake, tmp_path, "stream_daily_changes")
    for days in ((1, 1, 2), (4, 7, 7)):
        harness.deliver("refined_history", [refined_row("A", day) for day in days])
    assert merge_input_counts == [0, 1]
    assert_same_rows(harness.result().select("gap_days"), [(None,), (1,), (2,), (3,)])


def test_duplicates_and_nulls_are_merged_within_and_across_batches(
    spark, lake, tmp_path
):
    harness = StreamHarness(spark, lake, tmp_path, "stream_daily_changes")
    harness.deliver("refined_history", [refined_row(None, 1)])
    assert not list_data_files(lake.output)

    duplicate_rows = [
        refined_row("A", 2, *values) for values in ((1, 30), (2, None), (2, None))
    ]
    null_date_row = (*refined_row("B", 2, 1, 1)[:-1], None)
    null_index_row = refined_row("A", 2, None, None, index=None)
    harness.deliver(
        "refined_history",
        [*duplicate_rows, null_date_row, null_index_row, refined_row(None, 2)],
    )
    later_rows = [
        refined_row("A", 5, 7, 50),
        refined_row("B", 5, 3, 3),
        refined_row("A", 5, index=None),
    ]
    second_null_date_row = (*refined_row("B", 2, 2, 0)[:-1], None)
    harness.deliver("refined_history", [*later_rows, *later_rows, second_null_date_row])
    harness.deliver(
        "refined_history", [refined_row("A", 5, 9, 40), refined_row("A", 5, None, 45)]
    )
    columns = (INDEX, TICKER, DATE, "weight_change", "quantity_change", "gap_days")
    assert_same_rows(
        harness.result().select(*columns),
        [
            ("IX", "A", july_date(2), None, None, None),
            ("IX", "A", july_date(5), 7, 20, 3),
            ("IX", "B", july_date(5), 1, 2, None),
            (None, "A", july_date(2), None, None, None),
            (None, "A", july_date(5), None, None, 3),
        ],
    )


def test_follow_raw_folders_publishes_complete_daily_partitions(spark, lake):
    def ingest_and_get_tickers(*rows):
        raw_folder.overwrite(table(spark, "raw_snapshot", list(rows)))
        args = (spark, raw_folder.location, lake.refined, lake.work_dir)
        refining.follow_raw_folders(*args, files_per_batch=1).awaitTermination()
        return sorted(row[TICKER] for row in spark.table(lake.refined.name).collect())

    raw_folder = Folder(spark, lake.raw.location, RAW_TABLE)
    assert ingest_and_get_tickers(raw_row("A", 10), raw_row("B", 10, month="7")) == [
        "A",
        "B",
    ]
    assert ingest_and_get_tickers(raw_row("LATE", 1), raw_row("AGAIN", 10)) == [
        "AGAIN",
        "B",
        "LATE",
    ]


def test_active_stream_blocks_concurrent_writers(spark, lake, tmp_path):
    snapshot_df = table(spark, "raw_snapshot", [raw_row("A", 10)])
    stream_df = stream_input(spark, "raw_files", str(tmp_path))
    query = refining.refine_arriving_files(
        stream_df, lake.refined, lake.work_dir, "1 minute"
    )
    try:
        with pytest.raises(ConcurrentWriterError):
            refining.refine_arriving_files(stream_df, lake.refined, lake.reports)
        with pytest.raises(ConcurrentWriterError):
            publish_days(snapshot_df, lake.refined)
    finally:
        query.stop()
    assert_same_rows(
        publish_days(snapshot_df, lake.refined).read(), [refined_row("A", 10)]
    )


ROW_FACTORIES = {
    "stream_current_portfolios": lambda key, day: raw_row("A", day, index=f"I{key}"),
    "stream_daily_changes": lambda key, day: refined_row("A", day, index=f"I{key}"),
    "stream_land_payloads": lambda key, day: payload_row(
        key * 50 + day, july_timestamp(day), "A", index=f"I{key}"
    ),
    "stream_notification_bursts": lambda key, day: notification_row(
        key * 50 + day, f"{key}/ano=2025/mes=07/dia={day}/a"
    ),
    **dict.fromkeys(
        ("stream_latest_quotes", "stream_quote_moving_average", "stream_quote_jumps"),
        lambda key, day: quote_page_row(
            key * 50 + day, july_timestamp(day), str(day), f"url{key}"
        ),
    ),
}


@pytest.mark.parametrize("name", ROW_FACTORIES)
def test_small_batch_into_large_table_has_bounded_write_amplification(
    spark, lake, tmp_path, name
):
    harness = StreamHarness(spark, lake, tmp_path, name)
    make_row = ROW_FACTORIES[name]
    harness.deliver(
        harness.inputs[0],
        [make_row(key, day) for key in range(1000) for day in (10, 11)],
    )
    files_before = {
        location: list_data_files(location)
        for location in (harness.location, lake.work_dir)
    }
    batch = [make_row(key, 12) for key in range(50)] + [
        make_row(key, 11) for key in range(1000, 1010)
    ]
    harness.deliver(harness.inputs[0], batch)
    assert (
        len(batch)
        <= sum(count_rows_written_since(*entry) for entry in files_before.items())
        <= 5 * len(batch)
    )
    assert not Path(lake.work_dir, "checkpoint", "state").exists()


def test_layer_count_is_bounded_and_batch_replay_is_idempotent(spark, lake):
    layered_table = LayeredTable(
        spark, lake.output, spark.range(0).schema, lambda df: df
    )
    for batch_id in [*range(12), 11]:
        layered_table.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert_same_rows(layered_table.read(), spark.range(12))
    assert len(list(Path(lake.output).iterdir())) <= 4
