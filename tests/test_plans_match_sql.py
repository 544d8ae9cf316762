"""Check the columns, types and rows of every SQL-expressible plan against its DuckDB reference query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from basketlake.operators import ordered_groups
from basketlake.plans.registry import PLANS
from basketlake.session import materialize
from tests.support import assert_matches_sql, connect, get_reference_sql

WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
SKEW_HANDLING_PLANS = [
    "daily_changes",
    "moving_average",
    "enrich_new_days",
    "refine_with_quarantine",
    "weight_ranking",
    "index_concentration",
    "capped_weights",
    "ticker_index_exposure",
    "quantity_events",
    "similar_indexes",
    "quote_outages",
    "stream_quote_jumps",
    "stream_arrival_latency",
]


@pytest.fixture(scope="module")
def data_dirs(data_root, odd_dir) -> dict[str, str]:
    return {"sample": str(data_root / "sf0.001"), "odd": odd_dir}


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Return a completed future per selected test. Tiny queries mostly wait, so they run concurrently."""

    def run_plan(name: str, data: str):
        return PLANS[name](spark, data_dirs[data]).toArrow()

    selected_tests = [
        item for item in request.session.items if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            item.name: pool.submit(run_plan, **item.callspec.params)
            for item in selected_tests
        }


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_plan_matches_reference_sql(request, runs, data_dirs, data, name):
    result = runs[request.node.name].result()
    assert_matches_sql(result, connect(data_dirs[data]), get_reference_sql(PLANS[name]))


@pytest.mark.parametrize("name", SKEW_HANDLING_PLANS)
def test_plan_matches_reference_sql_with_skew_handling(
    spark, odd_dir, every_large_group_is_hot, name
):
    with mock.patch.object(
        ordered_groups, "materialize", wraps=materialize
    ) as materialize_spy:
        result = PLANS[name](spark, odd_dir)
    assert_matches_sql(result, connect(odd_dir), get_reference_sql(PLANS[name]))
    assert materialize_spy.called


def test_only_estimates_and_models_lack_reference_sql():
    modules = {
        inspect.getmodule(PLANS[name]).__name__ for name in set(PLANS) - set(WITH_SQL)
    }
    assert modules == {"basketlake.plans.estimates"}
