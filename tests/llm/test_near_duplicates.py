"""Test near-duplicate classes against brute-force pairwise alignment."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlake.llm import order_minhash, plans
from basketlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    collect_records,
    words,
)
from tests.support import assert_same_rows


def similarity(a: list, b: list) -> Fraction:
    """Compute longest common subsequence similarity with standard dynamic programming."""
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[-1], prev_row[j + 1]))
    return Fraction(row[-1], len(a) + len(b) - row[-1])


def brute_force_classes(docs: list[dict]) -> list[tuple]:
    def extract_shingles(text: str | None) -> list[tuple]:
        tokens = (text or "").lower().split()
        return [
            tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
        ]

    sequences = [extract_shingles(doc["text"]) for doc in docs]
    sizes = [len(sequence) for sequence in sequences]
    shingle_counts, labels = [Counter(sequence) for sequence in sequences], list(
        range(len(docs))
    )
    for i, j in combinations(range(len(docs)), 2):
        smaller, larger = sorted((shingle_counts[i], shingle_counts[j]), key=len)
        is_candidate = 5 * (smaller & larger).total() >= 4 * max(sizes[i], sizes[j])
        if is_candidate and similarity(sequences[i], sequences[j]) >= Fraction(4, 5):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [(label, doc["doc_id"]) for label, doc in zip(labels, docs)]
    min_id_by_label = dict(
        sorted((pair for pair in labelled_ids if pair[1] is not None), reverse=True)
    )
    return [(doc_id, min_id_by_label.get(label)) for label, doc_id in labelled_ids]


def replace_words(original: list[str], positions, seed) -> list[str]:
    return [
        f"edit{seed}" if i in positions else word for i, word in enumerate(original)
    ]


SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=70)


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_is_exact_at_similarity_threshold(a, b):
    exact_similarity = float(similarity(a, b))
    pair = (np.array(a, np.uint64), np.array(b, np.uint64))
    assert order_minhash.meets_similarity_threshold(*pair, exact_similarity)
    assert not order_minhash.meets_similarity_threshold(*pair, exact_similarity + 1e-4)


def test_alignment_band_widens_for_moved_block():
    a = np.arange(2000, dtype=np.uint64)
    assert order_minhash.meets_similarity_threshold(a, np.roll(a, 200), 0.8)
    assert not order_minhash.meets_similarity_threshold(a, np.roll(a, 230), 0.8)


def test_sketch_collision_rate_reflects_similarity_order_and_repetition():
    def collision_rate(a: np.ndarray, b: np.ndarray) -> float:
        labelled = map(order_minhash.label_occurrences, (a, b))
        sketches_a, sketches_b = (
            order_minhash.compute_sketches(sequence, 2000, 4) for sequence in labelled
        )
        return (sketches_a == sketches_b).mean()

    shingles = np.arange(450, dtype=np.uint64)
    assert collision_rate(shingles, shingles + 50) == pytest.approx(0.8**4, abs=0.05)
    assert collision_rate(shingles, shingles[::-1]) == 0
    assert collision_rate(shingles, np.tile(shingles, 3)) < 0.05


def test_classes_match_brute_force_for_dense_clusters_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base_words = words("crowd", 104)
    boilerplate = words("boilerplate", 70)
    texts = [
        replace_words(base_words, rng.sample(range(104), rng.randrange(5)), n % 3)
        for n in range(60)
    ]
    texts += [boilerplate + words(n, rng.randrange(4, 40)) for n in range(30)]
    texts.append(words("chain", 104))
    for step in range(8):
        texts.append(replace_words(texts[-1], [10 + 10 * step], step))
    first = words("first half", 80)
    second = words("second half", 80)
    texts += [
        first + second,
        second + first,
        ["Two", "words"],
        ["two", " WORDS"],
        ["two"],
    ]
    texts += [["again"] * count for count in (50, 55, 90)] + [words("copied", 30)] * 40
    rng.shuffle(texts)
    docs = make_edge_case_docs() + [
        make_doc(n, " ".join(text)) for n, text in enumerate(texts)
    ]

    actual = collect_records(
        near_duplicate_classes(create_docs_df(spark, docs), SimilarityConfig(tile=8))
    )
    assert_same_rows(
        [(row["doc_id"], row["class_id"]) for row in actual], brute_force_classes(docs)
    )
    assert all(
        row["is_representative"] == (row["doc_id"] == row["class_id"]) for row in actual
    )


def test_finds_duplicate_pairs_missed_by_pivot_comparison(spark):
    # Texts that repeat a single shingle nearly always get the same sketch, regardless of length.
    loose_config = SimilarityConfig(sketches=1, picks=1, tile=2)
    texts = [
        "word " * count for count in (1000, 1010, 1400, 1410, 1900, 1910, 2500, 2510)
    ]
    sketches = [
        order_minhash.compute_sketches(order_minhash.label_occurrences(shingles), 1, 1)[
            0
        ]
        for shingles in (order_minhash.hash_shingles(text, 5) for text in texts)
    ]
    assert max(Counter(sketches).values()) >= 4 and sketches[::2] == sketches[1::2]
    classes_df = near_duplicate_classes(
        create_docs_df(spark, [make_doc(*pair) for pair in enumerate(texts)]),
        loose_config,
    )
    assert_same_rows(classes_df, [(n, n - n % 2, n % 2 == 0) for n in range(8)])


def test_keeps_exactly_one_unchanged_row_per_class(spark):
    text = generate_text("original", 200)
    other_text = generate_text("other", 50)
    expected = [
        make_doc(1, text, source="a"),
        make_doc(1, other_text),
        make_doc(None, generate_text("alone", 50)),
        make_doc(5, None),
    ]
    duplicates = [
        make_doc(1, text, source="b"),
        expected[0],
        make_doc(2, f"{text} more"),
    ]
    duplicates += [make_doc(None, other_text), make_doc(6, "")]
    actual = collect_records(
        drop_near_duplicates(create_docs_df(spark, duplicates + expected))
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_empty_result(spark, empty_dir):
    assert plans.order_minhash_dedup(spark, empty_dir).isEmpty()
