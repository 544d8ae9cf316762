"""Check text normalization and forward-filled descriptions against hand-computed results."""

import pytest

from basketlake.functions.spelling import standard_spelling
from basketlake.jobs.repairs import publish_standardized
from basketlake.operators.standardize import standardize
from basketlake.schemas import DESCRIPTION_COLUMNS, REFINED_SCHEMA, TICKER
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.layouts import REFINED_TABLE
from tests.builders import list_data_files, evaluate, july_date, table
from tests.support import assert_same_rows

TEXT_NORMALIZATION_CASES = {
    "\u00a0on \t\u2003\x85nm\n": "ON NM",
    "ac\u0327a\u0303o": "AÇÃO",
    "straße \ufb01n": "STRASSE FIN",
    "\u0390": "\u03aa\u0301",
    "\x1fa\u200b": "\x1fA\u200b",
    " \u3000": None,
    "": None,
    None: None,
}


def make_row(day, ticker, name, share_class="ON", sector="S", index="IX") -> tuple:
    partition_values = ("2025", "07", f"{day:02d}", july_date(day))
    return (
        index,
        sector,
        ticker,
        name,
        share_class,
        None,
        None,
        None,
        *partition_values,
    )


def test_standard_spelling_normalizes_text_and_is_idempotent(spark):
    normalized = list(TEXT_NORMALIZATION_CASES.values())
    assert (
        evaluate(spark, standard_spelling, [*TEXT_NORMALIZATION_CASES, *normalized])
        == normalized * 2
    )


def test_nulls_are_filled_with_mode_of_latest_populated_date(spark):
    cases = [
        (make_row(1, "A", None), ("A", None, "ON", "S", 0, 0)),
        (make_row(2, "a ", "zeta", index="OTHER"), ("A", "ZETA", "ON", "S", 2, 0)),
        (make_row(2, "A", "ZETA"), ("A", "ZETA", "ON", "S", 0, 0)),
        (make_row(2, "A", "ALFA"), ("A", "ALFA", "ON", "S", 0, 0)),
        (make_row(2, "A", " "), ("A", "ZETA", "ON", "S", 1, 1)),
        (make_row(3, "A", None, "PN", None), ("A", "ZETA", "PN", "S", 0, 2)),
        *[(make_row(4, "a", None, None, ""), ("A", "ZETA", "PN", "S", 2, 3))] * 2,
        (make_row(5, "A", "ÁGUA"), ("A", "ÁGUA", "ON", "S", 0, 0)),
        (make_row(5, "A", "VALE"), ("A", "VALE", "ON", "S", 0, 0)),
        (make_row(6, "A", None), ("A", "VALE", "ON", "S", 0, 1)),
        (make_row(6, "B", None), ("B", None, "ON", "S", 0, 0)),
        (make_row(6, None, "NOBODY"), (None, "NOBODY", "ON", "S", 0, 0)),
        (make_row(6, "", None), (None, None, "ON", "S", 1, 0)),
    ]
    result = standardize(
        table(spark, "refined_history", [input_row for input_row, _ in cases])
    )
    actual = result.select(
        "dia", TICKER, *DESCRIPTION_COLUMNS, "respelled_count", "filled_count"
    )
    assert_same_rows(
        actual, [(input_row[-2], *expected) for input_row, expected in cases]
    )
    assert_same_rows(
        standardize(result).select(REFINED_SCHEMA.names),
        result.select(REFINED_SCHEMA.names),
    )


def test_publish_standardized_leaves_source_table_unchanged(spark, lake):
    lake.store_refined(table(spark, "refined_history", [make_row(1, "a", "name")]))
    source_table = Table.ensure(spark, lake.refined, REFINED_TABLE)
    files_before = list_data_files(lake.refined.location)
    for _ in range(2):
        standardized_table = publish_standardized(
            source_table.read(), lake.address("refined", "standardized")
        )
    assert_same_rows(standardized_table.read(), [(*make_row(1, "A", "NAME"), 2, 0)])
    assert standardized_table.registered_partitions() == [
        ("2025", "07", "01", "2025-07-01")
    ]

    same_name = TableAddress(lake.refined.database, lake.refined.table)
    same_location = TableAddress(lake.refined.database, "other", lake.refined.location)
    for target in (same_name, same_location):
        with pytest.raises(ValueError):
            publish_standardized(source_table.read(), target)
    assert list_data_files(lake.refined.location) == files_before


def test_empty_history_publishes_empty_table(spark, lake):
    assert (
        publish_standardized(table(spark, "refined_history", []), lake.refined)
        .read()
        .isEmpty()
    )
