"""Test that packing follows the sum-of-squares heuristic, keeps all tokens and limits padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketlake.llm import plans
from basketlake.llm.packing import (
    Piece,
    pack_documents,
    pack_pieces,
    build_padded_sequences,
)
from basketlake.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    collect_records,
    write_documents,
)
from tests.llm.test_tokens import checksum, encode_token_ids
from tests.support import assert_same_rows, collect_rows


def make_pieces(sizes: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def sorted_token_counts(sequences) -> list[int]:
    return sorted(sum(len(piece.ids) for piece in sequence) for sequence in sequences)


@pytest.mark.parametrize("seed", range(10))
def test_each_placement_minimizes_sum_of_squares(seed):
    sizes, fill_levels = random.Random(seed).choices(range(1, 13), k=150), []

    def simulate_placement(level: int, size: int) -> list[int]:
        return list(
            (
                Counter(fill_levels) - Counter([level]) + Counter([level + size])
            ).elements()
        )

    def sum_of_squares(levels: list[int]) -> int:
        return sum(count**2 for level, count in Counter(levels).items() if level < 12)

    for size in sizes:
        candidates = sorted(
            (level for level in {0, *fill_levels} if level + size <= 12), reverse=True
        )
        fill_levels = min(
            (simulate_placement(level, size) for level in candidates),
            key=sum_of_squares,
        )
    assert sorted_token_counts(
        pack_pieces(make_pieces(sizes), 12, top_up=False, max_open=999)
    ) == sorted(fill_levels)


def test_splits_pieces_that_do_not_fit_to_fill_sequences_within_memory_limit():
    sequences = list(pack_pieces(make_pieces([7] * 25), 10, top_up=True, max_open=10))
    assert sorted_token_counts(sequences) == [5] + [10] * 17
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id in range(25) for token in range(7)
    ]


def test_packs_each_token_exactly_once_without_gaps(spark, tmp_path):
    docs = make_edge_case_docs() + [
        make_doc(n, generate_text(n, 7 * n, "fr")) for n in range(120)
    ]
    pieces = collect_records(
        plans.sum_of_squares_packing(spark, write_documents(tmp_path, docs))
    )

    unmatched_pieces = defaultdict(list)
    for piece in pieces:
        unmatched_pieces[piece["doc_id"], piece["doc_tokens"], piece["start"]].append(
            piece
        )
    for doc in docs:
        token_ids = encode_token_ids(doc["text"], plans.PACKING_TOKENIZER)
        start = 0
        while start < len(token_ids):
            candidates = unmatched_pieces[doc["doc_id"], len(token_ids), start]
            remaining_ids = token_ids[start:]
            piece = next(
                p
                for p in candidates
                if p["ids_crc32"] == checksum(remaining_ids[: p["length"]])
            )
            candidates.remove(piece)
            start += piece["length"]
        assert start == len(token_ids)
    assert not any(unmatched_pieces.values())

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 2048
    assert sum(length < 2048 for length in sequence_lengths.values()) <= 3


def test_packing_is_independent_of_row_order_within_partition(spark):
    def pack_single_partition(docs):
        docs_df = create_docs_df(spark, docs).coalesce(1)
        return pack_documents(
            docs_df, resolve_tokenizer_path(plans.PACKING_TOKENIZER), capacity=64
        )

    docs = [make_doc(n, generate_text(n, n)) for n in range(40)]
    assert_same_rows(pack_single_partition(docs), pack_single_partition(docs[::-1]))


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def serialize_ids(*token_ids) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    pieces = [
        (0, 2, 1, serialize_ids(7)),
        (0, 0, 2, serialize_ids(5, 6)),
        (1, 0, 2, serialize_ids(8, 1)),
    ]
    pieces_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    assert sorted(
        collect_rows(build_padded_sequences(pieces_df, capacity=5, pad_id=9))
    ) == [
        (0, 3, [0, 2], serialize_ids(5, 6, 7, 9, 9)),
        (1, 2, [0], serialize_ids(8, 1)),
    ]


def test_empty_input_returns_empty_result(spark, empty_dir):
    assert plans.sum_of_squares_packing(spark, empty_dir).isEmpty()
