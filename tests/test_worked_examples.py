"""Test plans on small synthetic datasets against hand-calculated results."""

import datetime
import json
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from basketlake.plans.registry import PLANS
from tests.builders import (
    notification_row,
    july_timestamp,
    july_date,
    quote_page_row,
    raw_row,
    refined_row,
    upload_row,
)
from tests.odd_tables import as_table
from tests.support import assert_same_rows

BILLION = 10**9
AUGUST_1 = datetime.date(2025, 8, 1)

# Friday the 4th, Monday the 7th and Tuesday the 8th. B leaves and re-enters; C has a null weight.
MEMBERSHIP_CHANGE_ROWS = [
    *(refined_row("A", 4, 60), refined_row("A", 4, 55), refined_row("B", 4, 40)),
    *(refined_row("A", 7, 100), refined_row("C", 7, None), refined_row(None, 7, 5)),
    *(refined_row("A", 8, 50), refined_row("B", 8, 50)),
]
EXPECTED_MEMBERSHIP_RESULTS = {
    "membership_changes": [
        ("IX", july_date(7), "B", july_date(4), "left", 40),
        ("IX", july_date(7), "C", july_date(4), "entered", None),
        ("IX", july_date(8), "B", july_date(7), "entered", 50),
        ("IX", july_date(8), "C", july_date(7), "left", None),
    ],
    "membership_spells": [
        ("IX", "A", july_date(4), july_date(8), 3, 5, 70.0, True),
        ("IX", "B", july_date(4), july_date(4), 1, 1, 40.0, False),
        ("IX", "B", july_date(8), july_date(8), 1, 1, 50.0, True),
        ("IX", "C", july_date(7), july_date(7), 1, 1, None, False),
    ],
    "index_turnover": [
        ("IX", july_date(7), july_date(4), 40, 1, 1, 1),
        ("IX", july_date(8), july_date(7), 50, 1, 1, 1),
    ],
    "weight_ranking": [
        ("IX", july_date(4), "A", 60, 1, 60, None),
        ("IX", july_date(4), "B", 40, 2, 100, None),
        ("IX", july_date(7), "A", 100, 1, 100, 0),
        ("IX", july_date(8), "A", 50, 1, 50, 0),
        ("IX", july_date(8), "B", 50, 2, 100, 0),
    ],
    "index_concentration": [
        ("IX", july_date(4), 2, 0.6, 1.0, 0.52, 1 / 0.52),
        ("IX", july_date(7), 1, 1.0, 1.0, 1.0, 1.0),
        ("IX", july_date(8), 2, 0.5, 1.0, 0.5, 2.0),
    ],
    "weight_trend": [
        ("IX", "A", 3, july_date(4), july_date(8), -10, 15 / 13, 50),
        ("IX", "B", 2, july_date(4), july_date(8), 10, 2.5, 0),
    ],
    "calendar_fill": [
        *(
            ("IX", july_date(day), "A", july_date(4), 60, 1000, day > 4)
            for day in (4, 5, 6)
        ),
        *(
            ("IX", july_date(day), "B", july_date(4), 40, 1000, day > 4)
            for day in (4, 5, 6)
        ),
        ("IX", july_date(7), "A", july_date(7), 100, 1000, False),
        ("IX", july_date(7), "C", july_date(7), None, 1000, False),
        ("IX", july_date(8), "A", july_date(8), 50, 1000, False),
        ("IX", july_date(8), "B", july_date(8), 50, 1000, False),
    ],
    "totals_by_stock": [
        ("A", 3, 1, july_date(4), july_date(8), 4000),
        ("B", 2, 1, july_date(4), july_date(8), 2000),
        ("C", 1, 1, july_date(7), july_date(7), 1000),
        (None, 1, 1, july_date(7), july_date(7), 1000),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name: str, refined_history=(), **other_tables):
        for table_name, rows in {
            "refined_history": list(refined_history),
            **other_tables,
        }.items():
            pq.write_table(
                as_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        return PLANS[name](spark, str(tmp_path))

    return run_plan


def with_sector(sector: str | None, row: tuple) -> tuple:
    return (row[0], sector, *row[2:])


@pytest.mark.parametrize("name", EXPECTED_MEMBERSHIP_RESULTS)
def test_plan_handles_member_exit_and_reentry(run, name):
    assert_same_rows(
        run(name, MEMBERSHIP_CHANGE_ROWS), EXPECTED_MEMBERSHIP_RESULTS[name]
    )


def test_portfolio_as_of_uses_latest_snapshot_on_or_before_each_date(run):
    dates = [
        datetime.date(*ymd) for ymd in ((2024, 12, 25), (2025, 1, 21), (2025, 2, 1))
    ]
    first, second, after_cutoff = (
        refined_row(ticker, date) for ticker, date in zip("ABC", dates)
    )
    expected = [(dates[0], *first, 0)] + [(datetime.date(2025, 1, 31), *second, 10)] * 2
    assert_same_rows(
        run("portfolio_as_of", [first, second, second, after_cutoff]), expected
    )


def test_anomaly_requires_ten_varying_prior_weights_and_z_score_above_four(run):
    baseline = [9, 11] * 5
    series = {"OUT": [*baseline, 15], "IN": [*baseline, 14]}
    series |= {"NEW": [*baseline[:9], 99], "FLAT": [1] * 10 + [9]}
    rows = [
        refined_row(t, day, w)
        for t, weights in series.items()
        for day, w in enumerate(weights, 1)
    ]
    stddev = math.sqrt(10 / 9)
    expected = [("IX", "OUT", july_date(11), 15, 10, 10.0, stddev, 5 / stddev)]
    assert_same_rows(run("weight_anomalies", rows), expected)


def test_band_transitions_use_strict_bounds_and_count_in_later_month(run):
    quantities = {1: None, 2: BILLION, 3: BILLION + 1, AUGUST_1: 5 * BILLION}
    rows = [
        refined_row("A", date, quantity=quantity)
        for date, quantity in quantities.items()
    ]
    expected = [
        (july_date(1), "Baixa", "Baixa", 1, 1, 0.5),
        (july_date(1), "Baixa", "Média", 1, 1, 0.5),
        (AUGUST_1, "Média", "Alta", 1, 1, 1.0),
    ]
    assert_same_rows(run("band_transitions", rows), expected)


def test_top_movers_break_ties_by_ticker_and_skip_null_weights(run):
    rows = [refined_row(ticker, day, day) for ticker in "ABCDEFGHIJK" for day in (1, 3)]
    rows += [refined_row("Y", day, 7) for day in (1, 3)]
    rows += [
        refined_row("Z", day, weight) for day, weight in ((1, 9), (2, None), (3, 4))
    ]
    gains = [
        (july_date(3), "up", n, "IX", t, july_date(1), 3, 2)
        for n, t in enumerate("ABCDEFGHIJ", 1)
    ]
    loss = (july_date(3), "down", 1, "IX", "Z", july_date(1), 4, -5)
    assert_same_rows(run("top_weight_movers", rows), [*gains, loss])


def test_calendar_moving_averages_look_back_exactly_2_and_29_days(run):
    quantities = {1: 10, 3: 20, 4: 60, 30: None, 31: 100}
    rows = [
        refined_row("A", day, quantity=quantity) for day, quantity in quantities.items()
    ] * 2
    expected = [
        ("IX", "A", july_date(1), 10, 10.0, 1, 10.0, 1),
        ("IX", "A", july_date(3), 20, 15.0, 2, 15.0, 2),
        ("IX", "A", july_date(4), 60, 40.0, 2, 30.0, 3),
        ("IX", "A", july_date(30), None, None, 0, 30.0, 3),
        ("IX", "A", july_date(31), 100, 100.0, 1, 60.0, 3),
    ]
    assert_same_rows(run("calendar_moving_average", rows), expected)


def test_quantity_event_requires_majority_of_indexes(run):
    final_quantities = {"SPLIT": (10, 20, 30, 50), "HALF": (10, 10, 20, 20)}
    rows = [
        refined_row(ticker, day, quantity=quantity, index=f"I{n}")
        for ticker, quantities in final_quantities.items()
        for n, final_quantity in enumerate(quantities)
        for day, quantity in ((1, 10), (2, 0), (3, final_quantity))
    ]
    assert_same_rows(run("quantity_events", rows), [("SPLIT", july_date(3), 4, 3, 2.5)])


def test_ticker_index_exposure_assigns_same_rank_to_tied_weights(run):
    weights = {"P": 9, "Q": 9, "R": 2, "S": 1, "T": None}
    rows = [
        refined_row("A", 1, weight, index=index) for index, weight in weights.items()
    ]
    ranked = [
        ("P", 9, 1, "3.5"),
        ("Q", 9, 1, "3.5"),
        ("R", 2, 3, "-3.5"),
        ("S", 1, 4, "-4.5"),
    ]
    expected = [
        ("A", july_date(1), index, weight, 4, rank, Decimal("5.5"), Decimal(excess))
        for index, weight, rank, excess in ranked
    ]
    assert_same_rows(run("ticker_index_exposure", rows), expected)


def test_sector_weights_deduplicates_rows_and_computes_change_across_gaps(run):
    rows = [refined_row("A", 1, 10)] * 2 + [
        refined_row("B", 1, 30),
        refined_row("A", 3, 25),
    ]
    expected = [
        ("IX", july_date(1), "S", 2, 40, 30, 10, None),
        ("IX", july_date(2), None, 1, None, None, None, None),
        ("IX", july_date(3), "S", 1, 25, 25, 0, -15),
    ]
    rows.append(with_sector(None, refined_row("A", 2, None)))
    assert_same_rows(run("sector_weights", rows), expected)


def test_missing_snapshot_days_counts_weekdays_and_marks_trailing_gaps_open(run):
    rows = [refined_row("A", day) for day in (4, 7, 10)] + [
        refined_row("A", 3, index="ENDED")
    ]
    expected = [
        ("IX", july_date(5), july_date(6), 2, 0, False),
        ("IX", july_date(8), july_date(9), 2, 2, False),
        ("ENDED", july_date(4), july_date(10), 7, 5, True),
    ]
    assert_same_rows(run("missing_snapshot_days", rows), expected)


def test_attribute_history_creates_new_version_for_reverted_value(run):
    names = {1: "OLD", 2: "OLD OLD NEW", 5: "OLD NEW", 9: "OLD"}
    rows = [
        refined_row("A", day, name=name) for day in names for name in names[day].split()
    ]
    expected = [
        ("A", 1, "OLD", "ON", "S", july_date(1), july_date(5)),
        ("A", 2, "NEW", "ON", "S", july_date(5), july_date(9)),
        ("A", 3, "OLD", "ON", "S", july_date(9), None),
    ]
    rows.append(refined_row("A", 7, name=None))
    assert_same_rows(run("ticker_attribute_history", rows), expected)


def test_rollup_distinguishes_null_sector_from_subtotal(run):
    rows = [
        refined_row("A", 1, 2, 3 * BILLION),
        with_sector(None, refined_row("A", 2, None, None)),
    ]
    sector_metrics = (1, 3 * BILLION, 2.0, 0, 1, 0, 0)
    null_sector_metrics = (1, None, None, 1, 0, 0, 0)
    total_metrics = (1, 3 * BILLION, 2.0, 1, 1, 0, 0)
    expected = [
        *(
            (3, july_date(1), "S", "ON", *sector_metrics),
            (3, july_date(1), None, "ON", *null_sector_metrics),
        ),
        *(
            (2, july_date(1), "S", None, *sector_metrics),
            (2, july_date(1), None, None, *null_sector_metrics),
        ),
        *(
            (1, july_date(1), None, None, *total_metrics),
            (0, None, None, None, *total_metrics),
        ),
    ]
    assert_same_rows(run("monthly_band_rollup", rows), expected)


def test_stock_filter_requires_both_high_weight_and_high_volatility(run):
    weights = {
        "BOTH": (24, 30, 36),
        "HEAVY": (30, 30),
        "VOLATILE": (0, 6, 12),
        "ONCE": (99,),
    }
    rows = [
        refined_row("T", 1, w, name=name)
        for name, values in weights.items()
        for w in values
    ]
    assert_same_rows(
        run("heavy_volatile_stocks", rows), [("IX", "BOTH", 30.0, 6.0, 22.0, 4.0)]
    )


def test_issuer_weights_sums_share_classes_and_tracks_ticker_changes(run):
    rows = [refined_row("A3", 1, 10), refined_row("A4", 1, 5), refined_row("Z3", 2, 18)]
    expected = [
        ("IX", july_date(1), "A3", 2, 15, None),
        ("IX", july_date(2), "A3", 1, 18, 3),
    ]
    assert_same_rows(run("issuer_weights", rows), expected)


def test_repeated_key_report_distinguishes_exact_duplicates_from_versions(run):
    rows = [refined_row("COPY", 2, None), refined_row(None, 2)] * 2 + [
        refined_row("ONCE", 2)
    ]
    rows += [refined_row("B", 2, 3), refined_row("B", 1, 4, stamp=july_date(2))]
    expected = [
        ("IX", "COPY", july_date(2), 2, 1, 1, None, None),
        ("IX", "B", july_date(2), 2, 2, 2, 3, 4),
    ]
    assert_same_rows(run("repeated_key_report", rows), expected)


def test_weight_total_check_uses_inclusive_rounding_tolerance(run):
    weights = {1: (50, "50.001"), 2: (50, "50.002"), 3: (100, None)}
    rows = [
        refined_row(None, day, weight)
        for day, values in weights.items()
        for weight in values
    ]
    expected = [
        ("IX", july_date(1), 2, 0, Decimal("100.001"), True),
        ("IX", july_date(2), 2, 0, Decimal("100.002"), False),
        ("IX", july_date(3), 2, 1, 100, False),
    ]
    assert_same_rows(run("weight_total_check", rows), expected)


def test_raw_quality_report_distinguishes_null_from_unparseable_values(run):
    rows = [raw_row(" ", 10, "", None)] * 2 + [
        raw_row("A", 10, None, "x"),
        raw_row("A", 32),
    ]
    expected = [
        ("2025", "07", "10", True, 3, 1, 2, 1, 2, 2, 2, 1),
        ("2025", "07", "32", False, 1, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(run("raw_quality_report", raw_snapshot=rows), expected)


def test_correction_diff_compares_latest_nonempty_upload_with_raw_snapshot(run):
    snapshot_rows = [
        raw_row("A", 10, "1,5", None),
        raw_row("B", 10, "1,5"),
        raw_row("C", 10),
    ]
    key = "ano=2025/mes=07/dia=10/a"
    files = [upload_row(1, key, "X"), upload_row(2, key, "ABD"), upload_row(3, key, "")]
    files.append(upload_row(4, "ano=2025/mes=07/dia=11/a", "N"))
    expected = [
        ("IX", july_date(10), "B", "changed", 1.5, 1.5, 1000, None),
        ("IX", july_date(10), "C", "removed", 1, None, 1000, None),
        ("IX", july_date(10), "D", "added", None, 1.5, None, None),
    ]
    assert_same_rows(
        run("correction_diff", raw_snapshot=snapshot_rows, raw_files=files), expected
    )


def test_reconciliation_deduplicates_redelivered_notifications(run):
    files = [
        upload_row(n, key, "")
        for n, key in enumerate(["a b", "fewer", "fewer", "more", "lost"])
    ]
    events = [
        (1, "a+b"),
        (1, "a+b"),
        (2, "fewer"),
        (3, "more"),
        (4, "more"),
        (5, "ghost"),
    ]
    messages = [notification_row(*event) for event in events]
    expected = [
        *(("landing", "a b", 1, 1, "matched"), ("landing", "fewer", 2, 1, "fewer")),
        *(("landing", "more", 1, 2, "more"), ("landing", "lost", 1, 0, "unannounced")),
        ("landing", "ghost", 0, 1, "no_file"),
    ]
    reconciled_df = run(
        "notification_reconciliation", raw_files=files, notifications=messages
    )
    assert_same_rows(reconciled_df, expected)


def test_capture_completeness_requires_integer_totals_in_page_object(run):
    def build_response(payload_id, index, page_number, page_metadata, status=200):
        body = json.dumps({"page": page_metadata, "results": [{}]})
        return (payload_id, july_timestamp(1), index, page_number, status, body)

    one_page_totals, two_page_totals = (
        {"totalPages": count, "totalRecords": count} for count in (1, 2)
    )
    payloads = [
        *(
            build_response(n, "RETRIED", page_number, two_page_totals)
            for n, page_number in enumerate((1, 1, 2))
        ),
        *(
            build_response(3, "CUT", 1, two_page_totals),
            build_response(4, "CUT", 2, two_page_totals, status=503),
        ),
        build_response(5, "TEXT", 1, json.dumps(one_page_totals)),
        build_response(6, "ODD", 1, one_page_totals | {"totalPages": "1"}),
    ]
    expected = [
        ("RETRIED", july_timestamp(1), 3, 2, 2, 2, 2, True),
        ("CUT", july_timestamp(1), 2, 1, 1, 2, 2, False),
        ("TEXT", july_timestamp(1), 1, 1, 1, None, None, False),
        ("ODD", july_timestamp(1), 1, 1, 1, None, 1, False),
    ]
    assert_same_rows(run("capture_completeness", payloads=payloads), expected)


def test_outage_requires_two_consecutive_failures_and_may_be_ongoing(run):
    fetches = [
        ("-", 200),
        ("1", 200),
        ("1", 503),
        ("-", 200),
        ("1", 200),
        ("1", None),
        ("1", 400),
    ]
    pages = [
        quote_page_row(n, july_timestamp(1, n), text, status=code)
        for n, (text, code) in enumerate(fetches)
    ]
    expected = [
        (
            "url",
            2,
            july_timestamp(1, 2),
            july_timestamp(1, 3),
            2,
            1,
            july_timestamp(1, 4),
        ),
        ("url", 5, july_timestamp(1, 5), july_timestamp(1, 6), 2, 2, None),
    ]
    assert_same_rows(run("quote_outages", quote_pages=pages), expected)
