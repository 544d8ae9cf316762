"""Test text statistics against brute-force counts, and quality filtering with robust models."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketlake.llm import plans
from basketlake.llm.quality import text_statistics
from basketlake.llm.robust_covariance import fit_robust_models, squared_distance
from basketlake.session import create_small_dataframe
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    collect_records,
    words,
    write_documents,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def brute_force(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_statistics_match_brute_force_and_outliers_are_detected_per_group(
    spark, tmp_path
):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "😀",
        "#|",
        "\xa0",
        "\v",
        "ab ",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 10)], k=n)) for n in range(100)
    ]
    fuzzed_texts += [
        f"{'one two three four five ' * 2}{' '.join(words(0, n))}" for n in (39, 40)
    ]
    docs = [
        make_doc(1000 + n, text, source="fuzz") for n, text in enumerate(fuzzed_texts)
    ] + make_edge_case_docs()
    # Tabular text is an outlier in a prose source, but normal in a source made up of tables.
    docs += [make_doc(n, generate_text(n, 40 + n)) for n in range(60)]
    docs += [make_doc(100 + n, " | ".join(words(n, 60))) for n in range(30)]
    docs += [
        make_doc(200 + n, " | ".join(words(n, 60)), source="tables") for n in range(30)
    ]
    quality_df = plans.robust_outlier_quality(spark, write_documents(tmp_path, docs))
    rows = collect_rows(quality_df)
    expected = [(doc["doc_id"], *brute_force(doc["text"])) for doc in docs]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in rows)
    kept_ids = {
        doc_id for doc_id, *_, is_kept, _ in rows if is_kept and (doc_id or 0) < 1000
    }
    assert kept_ids == {*range(60), *range(200, 230), None, *range(904, 909)}
    for df in (
        quality_df,
        text_statistics(create_docs_df(spark, docs[:1]).repartition(1)),
    ):
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(df))


def test_quality_filter_agrees_with_sample_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    quality_pdf = (
        plans.robust_outlier_quality(spark, str(data_dir))
        .where("not base_failed")
        .toPandas()
    )
    labelled_pdf = quality_pdf.merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    retention_rate = labelled_pdf.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.1


def test_robust_fit_recovers_inlier_distribution_with_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 3.0], [3.0, 4.0]])
    inliers = rng.multivariate_normal([10, -5], covariance, 8000)
    points = np.vstack((inliers, rng.normal([18, -13], 1.5, (4000, 2))))
    points_df = create_small_dataframe(
        spark, [("g", *point) for point in points], "g string, x double, y double"
    )
    models_df = fit_robust_models(
        points_df, ["g"], {"x": 0.01, "y": 0.01}, tolerance=0.002
    )
    (model,) = collect_records(models_df)
    mean = np.array([model["mean_0"], model["mean_1"]])
    cholesky_factor = np.array(
        [[model["factor_0_0"], 0], [model["factor_1_0"], model["factor_1_1"]]]
    )
    assert mean == pytest.approx([10, -5], abs=0.2)
    fitted_covariance = cholesky_factor @ cholesky_factor.T
    assert fitted_covariance / fitted_covariance[0, 0] == pytest.approx(
        covariance / 4, abs=0.15
    )
    x, y, distance = (
        points_df.join(models_df, "g")
        .select("x", "y", squared_distance(["x", "y"]))
        .first()
    )
    assert distance == pytest.approx(
        ([x, y] - mean) @ np.linalg.inv(fitted_covariance) @ ([x, y] - mean)
    )


def test_empty_input_returns_empty_result(spark, empty_dir):
    assert plans.robust_outlier_quality(spark, empty_dir).isEmpty()
