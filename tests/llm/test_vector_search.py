"""KD-tree search returns exactly the same results as brute-force search."""

import math
from unittest import mock

import duckdb
import numpy as np
import pytest

from basketlake.llm import kd_tree, plans
from basketlake.llm.kd_tree import NO_SCORE, KdTree
from basketlake.llm.vector_search import quantize, top_k_inner_products
from basketlake.session import create_small_dataframe
from tests.support import assert_matches_sql, assert_same_rows


def brute_force(
    query_id: int, query: list[int], vectors: list[tuple], k: int
) -> list[tuple]:
    candidates = [(vec_id, vector) for vec_id, vector in vectors if vec_id != query_id]
    scored = sorted(
        (-sum(x * y for x, y in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    )
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(scored[:k], start=1)
    ]


def create_embeddings_df(spark, rows: list[tuple]):
    schema = "vec_id long, embedding array<double>, vector string, score string"
    return create_small_dataframe(
        spark, [(*row, "mine", "mine") for row in rows], schema
    )


@pytest.mark.parametrize(("count", "largest"), [(1, 5), (9, 1), (257, 2), (300, 10**9)])
def test_kd_tree_is_exact_with_ties_and_scores_beyond_double_precision(count, largest):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count)
    points = rng.integers(-largest, largest + 1, (count, 4))
    tree = KdTree.from_bytes(KdTree.build(ids, points, leaf_size=2).to_bytes())
    scores, neighbor_ids = tree.search(
        ids[:20], points[:20], np.full(count, NO_SCORE)[:20], 10
    )
    vectors = list(zip(ids.tolist(), points.tolist()))
    for query, hit_scores, hit_ids in zip(vectors, scores, neighbor_ids):
        hits = [hit for hit in zip(hit_ids, hit_scores) if hit[1] != NO_SCORE]
        assert hits == [row[2:] for row in brute_force(*query, vectors, 10)]


def test_bounds_and_min_score_prune_most_leaves():
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    tree = KdTree.build(np.arange(4096), points, leaf_size=16)

    def count_scanned_leaves(min_score: int) -> int:
        offer = kd_tree._TopK.offer
        with mock.patch.object(
            kd_tree._TopK, "offer", autospec=True, side_effect=offer
        ) as mock_offer:
            tree.search(
                np.array([-1]), np.array([[3, -2, 5]]), np.array([min_score]), 10
            )
        return mock_offer.call_count

    assert 0 == count_scanned_leaves(10_000) < count_scanned_leaves(NO_SCORE) < 20


def test_top_k_matches_reference_sql_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "embeddings.parquet")).create_view(
        "embeddings"
    )
    actual_df = plans.kd_tree_top_k(spark, str(data_dir))
    assert_matches_sql(actual_df, connection, plans.TOP_INNER_PRODUCTS_SQL)


def test_matches_brute_force_across_shards_and_blocks_with_edge_cases(spark):
    valid_rows = list(enumerate(np.random.default_rng(1).normal(size=(90, 5)).tolist()))
    valid_rows += [(vec_id, [3.0] * 5) for vec_id in range(100, 150)] + [valid_rows[0]]
    valid_rows += [(200, []), (201, [9.0]), (202, [0.5] * 9), (202, [-0.0001] * 5)]
    invalid_rows = [(300, None), (None, [9.0] * 5)]
    invalid_rows += [(301, [1.0, value]) for value in (None, math.nan, math.inf, 1e300)]
    vectors_df = quantize(create_embeddings_df(spark, valid_rows + invalid_rows))
    actual_df = top_k_inner_products(
        vectors_df, vectors_df, k=7, shard_rows=30, block_rows=40, leaf_size=4
    )
    quantized = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in valid_rows
    ]
    expected = [
        row for query in set(quantized) for row in brute_force(*query, quantized, 7)
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [1.0]), (2, [-0.5])], [(1, 1, 2, -524_288), (2, 1, 1, -524_288)])],
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows, expected):
    vectors_df = quantize(create_embeddings_df(spark, rows))
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df, shard_rows=1), expected
    )
