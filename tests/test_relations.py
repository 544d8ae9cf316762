"""Check graph and similarity operators against brute-force results."""

import math
import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from basketlake.operators import families, substitutes
from basketlake.operators.graph import connected_components, distances_to_smallest
from basketlake.session import materialize, create_small_dataframe
from tests.builders import refined_row, table
from tests.support import assert_same_rows, collect_rows


def make_refined_history(spark, weights_by_index: dict[str, dict[str, float]]):
    rows = [
        refined_row(ticker, 2, f"{weight:.3f}", index=index)
        for index, weights in weights_by_index.items()
        for ticker, weight in weights.items()
    ]
    outdated_rows = [refined_row("OLD", 1, index=index) for index in weights_by_index]
    return table(
        spark, "refined_history", [*rows, *outdated_rows, rows[0], refined_row(None, 3)]
    )


def test_connected_components_finds_long_chain_star_and_pair(spark):
    groups = [list(range(300)), list(range(1000, 1200)), [2000, 2001]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((1100, node) for node in groups[1]),
        (2001, 2000),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "source int, target int")
    )
    nodes_by_label = {}
    for node, label in components_df.collect():
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == groups


def test_distances_use_shortest_path(spark):
    cycle = [0, 8, 1, 7, 2, 6, 3, 5, 4]
    edges_df = create_small_dataframe(
        spark, [*zip(cycle, cycle[1:] + cycle), (21, 20)], "source int, target int"
    )
    expected = [(node, 0, min(i, 9 - i)) for i, node in enumerate(cycle)]
    assert_same_rows(
        distances_to_smallest(edges_df), [*expected, (20, 20, 0), (21, 20, 1)]
    )


@pytest.mark.parametrize("bound", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_indexes_match_brute_force_jaccard(spark, bound):
    rng = random.Random(3)
    all_tickers = [f"T{n}" for n in range(12)]
    members = {
        f"I{n:03d}": {"EVERYWHERE", *rng.sample(all_tickers, rng.randrange(12))}
        for n in range(120)
    }
    history_df = make_refined_history(
        spark, {index: dict.fromkeys(tickers, 1) for index, tickers in members.items()}
    )
    expected = [
        (a, b, len(members[a] & members[b]), len(members[a] | members[b]))
        for a, b in combinations(members, 2)
        if len(members[a] & members[b]) >= bound * len(members[a] | members[b])
    ]
    with (
        mock.patch("basketlake.operators.overlap._HOLDERS_PER_SALT", 10),
        mock.patch("basketlake.operators.families._COPIES_PER_BLOCK", 2),
    ):
        assert_same_rows(
            families.similar_indexes(history_df, bound).drop("similarity"), expected
        )


def test_pairs_of_identical_indexes_are_distributed_across_partitions(spark):
    history_df = make_refined_history(
        spark, {f"COPY{n}": {"A": 1, "B": 1} for n in range(400)}
    )
    with mock.patch("basketlake.operators.families._COPIES_PER_BLOCK", 40):
        pairs_df = families.similar_indexes(history_df)
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 399 / 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_families_are_transitive_and_identical_indexes_are_one_hop_apart(spark):
    offsets = {"A": 0, "A2": 0, "B": 1, "C": 2, "C2": 2, "D": 3, "Z": 50}
    indexes = {
        name: {f"T{n}": 1 for n in range(offset, offset + 9)}
        for name, offset in offsets.items()
    }
    rows = collect_rows(families.index_families(make_refined_history(spark, indexes)))
    actual = {row[0]: row[1:] for row in rows}
    expected_distances = {"A": 0, "A2": 1, "B": 1, "C": 2, "C2": 2, "D": 3}
    assert actual == {
        "Z": ("Z", 1, 0),
        **{name: ("A", 6, n) for name, n in expected_distances.items()},
    }


@pytest.fixture
def variants(spark):
    """Build two groups of indexes, each index holding its group's core tickers plus a unique one.

    Only the indexes in the first group meet the similarity threshold with each other.
    """
    core_tickers = {
        "BIG": [f"B{n}" for n in range(8)],
        "SMALL": [f"S{n}" for n in range(4)],
    }
    indexes = {
        f"{name}{n:02d}": dict.fromkeys([*tickers, f"OWN-{name}{n}"], 1)
        for name, tickers in core_tickers.items()
        for n in range(30)
    }
    return make_refined_history(
        spark, {**indexes, "THE SMALL CORE": dict.fromkeys(core_tickers["SMALL"], 1)}
    )


def test_variant_similarity_accounts_for_unique_tickers(variants):
    counts_df = (
        families.similar_indexes(variants)
        .groupBy("shared_count", "union_count")
        .count()
    )
    assert_same_rows(counts_df, [(8, 10, 30 * 29 // 2), (4, 5, 30)])


def test_variants_form_family_without_pairwise_edges(variants):
    with mock.patch.object(
        families, "distances_to_smallest", wraps=distances_to_smallest
    ) as distances_spy:
        result = families.index_families(variants)
    assert distances_spy.call_args.args[0].count() == 30
    expected_big = [("BIG00", 30, 0, 1), ("BIG00", 30, 1, 29)]
    expected_small = [
        ("SMALL00", 31, 0, 1),
        ("SMALL00", 31, 1, 1),
        ("SMALL00", 31, 2, 29),
    ]
    assert_same_rows(
        result.groupBy(result.columns[1:]).count(), expected_big + expected_small
    )


def test_join_based_search_of_large_components_returns_same_distances(spark):
    cycle_edges = [(node, (node + 1) % 9) for node in range(9)]
    edges_df = create_small_dataframe(
        spark, [*cycle_edges, (21, 20)], "source long, target long"
    )
    expected = [(node, 0, min(node, 9 - node)) for node in range(9)] + [
        (20, 20, 0),
        (21, 20, 1),
    ]
    assert_same_rows(distances_to_smallest(edges_df, edges_per_task=4), expected)


def test_materialization_count_is_bounded_for_long_chain(spark):
    edges_df = create_small_dataframe(
        spark, [(n, n + 1) for n in range(400)], "source long, target long"
    )
    with mock.patch(
        "basketlake.operators.graph.materialize", wraps=materialize
    ) as materialize_spy:
        assert_same_rows(
            distances_to_smallest(edges_df), [(n, 0, n) for n in range(401)]
        )
    assert materialize_spy.call_count <= 6


def cosine_similarity(a: dict, b: dict) -> float:
    dot = sum(weight * b.get(ticker, 0) for ticker, weight in a.items())
    return dot / math.hypot(*a.values()) / math.hypot(*b.values())


def test_approximate_nearest_neighbor_is_within_tolerance_when_close_match_exists(
    spark,
):
    rng = random.Random(5)
    all_tickers = [f"T{n}" for n in range(30)]
    vectors = {}
    for family in range(60):
        base_weights = {
            t: rng.paretovariate(1.2)
            for t in ["EVERYWHERE", *rng.sample(all_tickers, 5)]
        }
        for variant in range(rng.randint(1, 4)):
            noisy_weights = {
                t: round(w * rng.uniform(0.55, 1.45), 3)
                for t, w in base_weights.items()
            }
            vectors[f"I{family}-{variant}"] = noisy_weights
    rows = collect_rows(
        substitutes.find_nearest_indexes(make_refined_history(spark, vectors))
    )
    similarity_by_index = {index: similarity for index, _, similarity in rows}

    assert len(similarity_by_index) == len(rows) > 60
    for index, neighbor, similarity in rows:
        assert index != neighbor and similarity >= 0.9
        assert similarity == pytest.approx(
            cosine_similarity(vectors[index], vectors[neighbor]), abs=1e-12
        )
    for index, vector in vectors.items():
        max_similarity = max(
            cosine_similarity(vector, other)
            for name, other in vectors.items()
            if name != index
        )
        assert (
            max_similarity < 0.95 or similarity_by_index[index] >= max_similarity - 0.03
        )


def test_near_duplicate_indexes_avoid_all_pairs_comparison(spark):
    vectors = {f"COPY{n}": {"A": 3, "B": 2, "C": 2 + n / 1000} for n in range(300)}
    vectors |= {f"LED{n}": {"GIANT": 50, f"OWN{n}": 1 + n / 20} for n in range(300)}
    with mock.patch.object(
        substitutes, "_scored", wraps=substitutes._scored
    ) as scoring_spy:
        assert (
            substitutes.find_nearest_indexes(
                make_refined_history(spark, vectors)
            ).count()
            == 600
        )
    assert sum(call.args[0].count() for call in scoring_spy.call_args_list) < 6 * 600
