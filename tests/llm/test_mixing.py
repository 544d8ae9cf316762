"""Test source mixing: Poisson replication counts, target weights and deterministic shuffling."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from basketlake.llm import plans
from basketlake.llm.mixing import mix_sources, replicate, compute_source_rates
from basketlake.session import create_small_dataframe
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    collect_records,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def inverse_poisson(rate: float, uniform: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_computes_sampling_rates_from_source_sizes_and_weights(spark):
    docs = [make_doc(1, "x" * 900, source="big")]
    docs += [make_doc(2, "x" * 99, source=None), make_doc(3, None, source=None)]
    docs_df = create_docs_df(spark, docs)
    assert_same_rows(
        compute_source_rates(docs_df),
        [("big", 900, 0.75, 750 / 900), (None, 100, 0.25, 2.5)],
    )
    custom_rates_df = compute_source_rates(docs_df, {None: 3, "absent": 5}, epochs=2)
    assert_same_rows(custom_rates_df, [("big", 900, 0.0, 0.0), (None, 100, 1.0, 20.0)])
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs_df, {"big": -1})


def test_replication_counts_match_inverse_poisson_cdf_at_any_rate(spark):
    rates = {"rare": 0.05, "even": 1.0, None: 7.5, "tiny": 2500.0, "unwanted": 0.0}
    sources = ["rare", "even", None, "unwanted", "unlisted"] * 100 + ["tiny"] * 3
    docs_df = create_docs_df(
        spark, [make_doc(n, "text", source=source) for n, source in enumerate(sources)]
    )
    hashes_df = docs_df.select(
        "doc_id", "source", xxhash64(lit(3), "doc_id", "source", "text")
    )
    expected = [
        (doc_id, copy_index)
        for doc_id, source, row_hash in collect_rows(hashes_df)
        if rates.get(source)
        for copy_index in range(
            inverse_poisson(rates[source], row_hash % 2**64 / 2**64)
        )
    ]
    rates_df = create_small_dataframe(
        spark, rates.items(), "source string, rate double"
    )
    assert_same_rows(
        replicate(docs_df, rates_df, seed=3).select("doc_id", "copy"), expected
    )


def test_mixes_skewed_sources_to_target_weights_without_python_udfs(spark):
    source_col = (
        when(col("id") < 16_000, "hot").when(col("id") < 19_000, "b").otherwise("c")
    )
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), source_col.alias("source")
    )
    mixed_df = mix_sources(
        docs_df.withColumn("text", lit("text")), {"hot": 2, "b": 3, "c": 5}
    )
    sources, shuffle_keys = zip(*collect_rows(mixed_df.select("source", "shuffle_key")))
    assert list(shuffle_keys) == sorted(shuffle_keys)
    assert Counter(sources) == pytest.approx(
        {"hot": 4000, "b": 6000, "c": 10_000}, rel=0.05
    )
    assert Counter(sources[:2000]) == pytest.approx(
        {"hot": 400, "b": 600, "c": 1000}, rel=0.15
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))


def test_replicates_edge_case_rows_unchanged_regardless_of_partitioning(spark):
    docs = make_edge_case_docs()
    mixed = collect_records(
        mix_sources(create_docs_df(spark, docs), smoothing=1, epochs=12)
    )
    reordered_df = create_docs_df(spark, docs[::-1]).coalesce(1)
    assert mixed == collect_records(mix_sources(reordered_df, smoothing=1, epochs=12))
    originals = [
        {name: row[name] for name in docs[0]} | {"copy": "mine"} for row in mixed
    ]
    assert all(doc in originals for doc in docs) and all(
        doc in docs for doc in originals
    )


def test_empty_input_returns_empty_result(spark, empty_dir):
    assert plans.poisson_source_mixing(spark, empty_dir).isEmpty()
