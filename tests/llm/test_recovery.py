"""Test that operators recover from executor data loss and free disk space between steps."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

from basketlake.llm import plans
from basketlake.llm.repeated_substrings import find_repeated_spans
from basketlake.session import build_session
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path for local_dir in local_dirs for path in Path(local_dir).rglob("shuffle_*")
    }


def test_span_search_cleans_up_shuffle_files_and_intermediate_tables(spark):
    docs_df = create_docs_df(
        spark, [make_doc(n, generate_text(n % 5, 60)) for n in range(10)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_shuffle_files(spark)
    tables_before = set(checkpoint_dir.iterdir())
    assert not find_repeated_spans(docs_df).isEmpty()
    assert list_shuffle_files(spark) <= files_before
    assert len(set(checkpoint_dir.iterdir()) - tables_before) == 1


def run_and_lose_shuffle_files(
    settings: dict, plan, data_dir: str
) -> tuple[list, list, list]:
    """Simulate shuffle file loss and return the baseline rows, deleted files and recovered rows."""
    with build_session("basketlake recovery", settings) as spark:
        result_df = plan(spark, data_dir).repartition(4, "doc_id")
        files_before = list_shuffle_files(spark)
        baseline_rows = collect_rows(result_df)
        new_files = list_shuffle_files(spark) - files_before
        lost_files = sorted(path for path in new_files if path.suffix == ".data")[::2]
        for path in lost_files:
            path.unlink()
        return baseline_rows, lost_files, collect_rows(result_df)


@pytest.mark.parametrize(
    "plan", [plans.poisson_source_mixing, plans.sum_of_squares_packing]
)
def test_results_are_unchanged_after_partial_shuffle_file_loss(spark, tmp_path, plan):
    docs = make_edge_case_docs() + [
        make_doc(n % 9, generate_text(n % 9, 500), source=f"s{n % 3}")
        for n in range(60)
    ]
    config_prefixes = (
        "spark.master",
        "spark.driver.memory",
        "spark.checkpoint.",
        "spark.sql.",
        "spark.ui.",
    )
    settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(config_prefixes)
    }
    data_dir = write_documents(tmp_path, docs)
    # Run in a separate process: after a fetch failure, a local session's only executor cannot
    # re-register, so large results are lost and failed heartbeats terminate the JVM.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(run_and_lose_shuffle_files, settings, plan, data_dir)
    baseline_rows, lost_files, recovered_rows = future.result()
    assert lost_files
    assert_same_rows(recovered_rows, baseline_rows)
