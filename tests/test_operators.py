"""Unit tests for operators, using small DataFrames with hand-computed expected results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from basketlake.operators import (
    composition,
    payloads,
    quality,
    refine,
    series,
    summaries,
)
from basketlake.operators.correlation import member_correlation
from basketlake.operators.low_weights import explain_low_weights
from basketlake.schemas import DATE, NAME, QUANTITY, SECTOR_WEIGHT, TICKER, WEIGHT
from basketlake.session import create_small_dataframe
from basketlake.sources.inputs import load
from tests.builders import july_timestamp, july_date, raw_row, refined_row, table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def history(spark):
    rows = [
        ("AAAA3", "ALFA", "ON", "10,000", "5.000.000.001", "10"),
        ("AAAA3", "ALFA", "ON", "10,500", "5.000.000.000", "11"),
        ("AAAA3", "ALFA", "ON", "9,500", "3.000.000.000", "14"),
        ("AAAA3", "ALFA", "ON", "11,000", None, "15"),
        ("AAAA4", "ALFA", "PN", "4,000", "1.000.000.000", "10"),
        ("BBBB3", "BETA", "ON", "0,125", "1.000.000.001", "11"),
        ("CCCC3", None, None, "x", "12", "11"),
    ]
    raw_rows = [("IX", "S", *row[:4], *row[3:5], "2025", "7", row[5]) for row in rows]
    return refine.refine(table(spark, "raw_snapshot", raw_rows))


def test_daily_changes_and_moving_mean_use_row_based_windows(history):
    result = series.with_window_features(
        history, *series.DAILY_CHANGES, series.moving_mean(3)
    )
    columns = (
        f"variacao_{QUANTITY}",
        f"variacao_{WEIGHT}",
        "intervalo",
        f"media_movel_{QUANTITY}",
    )
    assert_same_rows(
        result.filter(col(TICKER) == "AAAA3").select("dia", *columns),
        [
            ("10", None, None, None, 5000000001.0),
            ("11", -1, Decimal("0.5"), 1, 5000000000.5),
            ("14", -2000000000, -1, 3, 13000000001 / 3),
            ("15", None, Decimal("1.5"), 1, 4000000000.0),
        ],
    )


def test_moving_mean_with_period_one_equals_quantity(history, every_large_group_is_hot):
    result = series.with_window_features(history, series.moving_mean(1))
    assert all(
        row[QUANTITY] == row[f"media_movel_{QUANTITY}"] for row in result.collect()
    )


def test_moving_mean_rejects_period_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        series.moving_mean(0)


def test_series_operators_accept_custom_column_names(spark):
    df = create_small_dataframe(
        spark,
        [("a", july_date(1), 1), ("a", july_date(4), 5)],
        "key string, on date, x int",
    )
    features = (series.differences(["x"]), series.observation_gap("on"))
    result = series.with_window_features(df, *features, keys=["key"], date="on")
    assert_same_rows(result.select("variacao_x", "intervalo"), [(None, None), (4, 3)])


def test_summarize_by_class_keeps_null_group(history):
    assert_same_rows(
        summaries.summary_by_class(history),
        [
            ("ON", 14000000002, 3500000000.5, Decimal("41.125"), 8.225),
            ("PN", 1000000000, 1e9, 4, 4.0),
            (None, 12, 12.0, None, None),
        ],
    )


def test_top_stocks_aggregate_by_name_and_exclude_null_names(history):
    alfa, beta = summaries.top_stocks(history).collect()
    assert alfa[:4] == (1, "ALFA", 5, 9.0)
    assert alfa[4:] == pytest.approx((2.850439, 3500000000.25, 1914854215.77))
    assert beta == (2, "BETA", 1, 0.125, None, 1000000001.0, None)


def test_top_stocks_are_ranked_by_exact_mean(spark):
    large_weight = "900000000000000"
    weights = {
        "A": ["0.1", "0.1", "0.1"],
        "B": ["0.1"],
        "C": [None],
        "D": ["-0.001", "0", "0"],
        "E": ["-0.001", "0"],
        "Y": [f"{large_weight}.001", large_weight, large_weight],
        "Z": [f"{large_weight}.001", large_weight],
    }
    rows = [
        refined_row("T", 1, w, name=name)
        for name, values in weights.items()
        for w in values
    ]
    top_df = summaries.top_stocks(table(spark, "refined_history", rows)).orderBy(
        "ranking"
    )
    assert "".join(row[NAME] for row in top_df.collect()) == "ZYABDEC"


def test_rename_columns_is_case_insensitive_and_keeps_unmapped_columns(spark):
    raw_df = create_small_dataframe(
        spark, [], "partAcum string, COD string, note string"
    )
    assert refine.rename_columns(raw_df).columns == [SECTOR_WEIGHT, TICKER, "note"]


def test_trading_date_can_be_overridden(spark):
    raw_df = table(spark, "raw_snapshot", [raw_row("A", 10)])
    assert refine.refine(raw_df).first()[DATE] == july_date(10)
    assert refine.refine(raw_df, july_date(12)).first()[DATE] == july_date(12)


def test_duplicate_json_key_is_counted_once_and_keeps_last_value(spark):
    body = '{"results": [{"cod": 1, "cod": "A", "part": "1", "part": null, "x": {"y": 1, "y": 2}}]}'
    responses_df = table(
        spark, "payloads", [(1, july_timestamp(1), "IX", 1, 200, body)]
    )
    assert collect_rows(payloads.flatten(responses_df).select("cod", "part")) == [
        ("A", None)
    ]
    assert_same_rows(
        payloads.field_drift(responses_df).drop("capture_date"),
        [
            ("cod", True, 1, 0, 0, 0),
            ("part", True, 1, 0, 1, 0),
            ("x", False, 1, 0, 0, 1),
        ],
    )


def test_backlog_classifies_current_outdated_and_unpublished_snapshots(spark):
    raw_rows = [raw_row("A", 1), raw_row("A", 2), raw_row("A", 2), raw_row("A", 3)]
    published_rows = [
        refined_row("A", 1),
        refined_row("A", 2),
        refined_row("B", 2),
        refined_row("A", 9),
    ]
    backlog_df = quality.get_publication_backlog(
        table(spark, "raw_snapshot", raw_rows),
        table(spark, "refined_history", published_rows),
    )
    assert_same_rows(
        backlog_df.select(DATE, "rows_to_add", "rows_to_remove", "status"),
        [
            (july_date(1), 0, 0, "current"),
            (july_date(2), 1, 1, "outdated"),
            (july_date(3), 1, 0, "unpublished"),
        ],
    )


def test_snapshot_reverting_to_earlier_content_is_not_stale(spark):
    tickers_by_day = {1: "AB", 2: "BAB", 3: "A", 4: "AB", 7: "AB", 8: "AC"}
    rows = [
        refined_row(ticker, day)
        for day, tickers in tickers_by_day.items()
        for ticker in tickers
    ]
    flagged_rows = (
        quality.flag_stale_snapshots(table(spark, "refined_history", rows))
        .orderBy(DATE)
        .collect()
    )
    assert [row.content_since.day for row in flagged_rows] == [1, 1, 3, 4, 4, 8]


@pytest.mark.parametrize(
    "weights", [[60, 15, 10, 5, 4, 3, 2, 1], [50, 40, 30, 20, 1, 1], [1] * 9]
)
def test_capped_weights_match_iterative_redistribution(spark, weights):
    expected = [100 * weight / sum(weights) for weight in weights]
    while max(expected) > 20 + 1e-12:
        excess = sum(max(weight - 20, 0) for weight in expected)
        uncapped_total = sum(weight for weight in expected if weight < 20)
        expected = [
            w * (1 + excess / uncapped_total) if w < 20 else 20 for w in expected
        ]
    rows = [refined_row(f"T{i}", 1, weight) for i, weight in enumerate(weights)]
    capped_df = composition.capped_weights(
        table(spark, "refined_history", rows)
    ).orderBy(TICKER)
    assert [row.capped_weight for row in capped_df.collect()] == pytest.approx(expected)


def test_correlations_are_independent_of_tile_size(spark, odd_dir):
    history_df = load(spark, odd_dir, "refined_history")
    expected = collect_rows(member_correlation(history_df))
    assert len(expected) > 50
    assert_same_rows(member_correlation(history_df, tile_members=3), expected)


def test_correlation_is_null_for_large_constant_changes(spark):
    step = Decimal("1234567890123.001")
    rows = [refined_row("EVEN", day, step * day) for day in range(1, 25)]
    rows += [
        refined_row(ticker, day, step * (day % 3))
        for day in range(1, 25)
        for ticker in "AB"
    ]
    result = member_correlation(table(spark, "refined_history", rows)).drop(
        "index_code"
    )
    expected = [("A", "B", 23, 1.0), ("A", "EVEN", 23, None), ("B", "EVEN", 23, None)]
    assert_same_rows(result, expected)


def test_explain_low_weights_identifies_main_factor(spark):
    stocks = [("LEADER", 80, 800), ("FEW SHARES", 10, 100), ("CHEAP", 10, 800)]
    rows = [
        refined_row(name, 1, weight, shares, name=name)
        for name, weight, shares in stocks
    ]
    rows += [
        refined_row(f"T{n}", 1, 2, index="BROAD", name="IN A CROWD") for n in range(50)
    ]
    rows += [refined_row("Z", 2, 0, name="WEIGHTLESS")]
    result = explain_low_weights(table(spark, "refined_history", rows), leaders=1)
    result_with_duplicates = explain_low_weights(
        table(spark, "refined_history", rows + rows[:3] * 30), leaders=1
    )
    assert_same_rows(result_with_duplicates, result)
    reasons = collect_rows(result.select(NAME, "unexplained").dropna())
    assert reasons == [("WEIGHTLESS", "no_usable_position")]
    assert dict(collect_rows(result.select(NAME, "main_factor"))) == {
        "WEIGHTLESS": None,
        "FEW SHARES": "quantity",
        "CHEAP": "price",
        "IN A CROWD": "breadth",
    }
