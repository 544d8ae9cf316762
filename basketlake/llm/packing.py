"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

A histogram tracks the number of partially filled sequences at each fill level. Each incoming piece
is assigned to the level that minimises the sum of squared counts (Csirik et al., "On the
sum-of-squares algorithm for bin packing"). This keeps gaps of all sizes available, so later pieces
can fit exactly.

The algorithm is online, so each input partition is tokenized and packed as it is read. There is no
shuffle, and therefore no skew from hot keys.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from basketlake.llm.arrays import Batches, binary_array, map_batches, lengths_to_offsets
from basketlake.llm.documents import select_key_and_text
from basketlake.llm.tokens import ID_TYPE, Encoder, BroadcastEncoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_SEQUENCES_PER_BATCH = 256
_INFEASIBLE = 1 << 30


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class FillLevels:
    """Open sequences grouped by fill level, with each level's marginal sum-of-squares costs."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0
        self._cost_to_leave = np.full(capacity + 1, _INFEASIBLE, np.int32)
        self._cost_to_enter = np.ones(capacity + 1, np.int32)
        # Empty and full sequences do not contribute to the sum of squares.
        self._cost_to_leave[0] = self._cost_to_enter[capacity] = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the lowest-cost sequence, preferring the fullest on ties.

        Return the sequence if it is now full, otherwise ``None``.
        """
        size = len(piece.ids)
        max_level = self._capacity - size
        costs = self._cost_to_leave[: max_level + 1] + self._cost_to_enter[size:]
        level = max_level - int(costs[::-1].argmin())
        sequence = []
        if level:
            sequence = self._open[level].pop()
            self._recount(level, -1)
        sequence.append(piece)
        if level == max_level:
            return sequence
        self._open[level + size].append(sequence)
        self._recount(level + size, 1)
        return None

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._open[level])
        self._cost_to_enter[level] = 2 * count + 1
        self._cost_to_leave[level] = 1 - 2 * count if count else _INFEASIBLE
        self.n_open += delta

    def fullest_first(self) -> list[list[Piece]]:
        """Return the open sequences in descending order of fill level."""
        return [
            seq
            for level in sorted(self._open, reverse=True)
            for seq in self._open[level]
        ]


def _top_up_sequences(
    fullest_first: list[list[Piece]], capacity: int
) -> Iterator[list[Piece]]:
    """Fill the fullest sequences from the emptiest, splitting at most one piece per sequence."""
    remaining = deque(fullest_first)
    while remaining:
        sequence = remaining.popleft()
        free_space = capacity - sum(len(piece.ids) for piece in sequence)
        while free_space and remaining:
            head, tail = remaining[-1].pop().split(free_space)
            sequence.append(head)
            free_space -= len(head.ids)
            if len(tail.ids):
                remaining[-1].append(tail)
            elif not remaining[-1]:
                remaining.pop()
        yield sequence


def pack_pieces(
    pieces: Iterable[Piece], capacity: int, top_up: bool, max_open: int
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences, flushing when ``max_open`` are open and at end of input."""

    def flush(levels: FillLevels) -> Iterable[list[Piece]]:
        return (
            _top_up_sequences(levels.fullest_first(), capacity)
            if top_up
            else levels.fullest_first()
        )

    levels = FillLevels(capacity)
    for piece in pieces:
        if full_sequence := levels.place(piece):
            yield full_sequence
        if levels.n_open >= max_open:
            yield from flush(levels)
            levels = FillLevels(capacity)
    yield from flush(levels)


def _encode_and_split(
    batches: Batches, encoder: Encoder, eos_id: int, capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"], eos_id)
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            for start in range(doc_start, doc_end, capacity):
                # Copy the slice so a buffered piece does not keep its whole batch in memory.
                piece_ids = ids[start : min(start + capacity, doc_end)].copy()
                yield Piece(doc_id, doc_end - doc_start, start - doc_start, piece_ids)


def _pieces_to_batch(numbered: tuple[tuple[int, list[Piece]], ...]) -> pa.RecordBatch:
    sequence_ids, sequences = zip(*numbered)
    piece_counts = [len(sequence) for sequence in sequences]
    doc_ids, doc_tokens, starts, ids = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    offsets = lengths_to_offsets([len(piece_ids) for piece_ids in ids])
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "length": np.diff(offsets),
            "doc_tokens": pa.array(doc_tokens, pa.int64()),
            "sequence_id": np.repeat(sequence_ids, piece_counts),
            "offset": offsets[:-1]
            - np.repeat(offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts),
            "ids": binary_array(np.concatenate(ids), offsets),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_id: int = 1,
    top_up: bool = True,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, the
    document's total ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` within
    the sequence, and the token ``ids`` as little-endian uint32. Every document ends with
    ``eos_id``, so null or empty text produces only that token. Long documents are split at
    multiples of ``capacity``. Duplicate rows and rows with a null id are packed normally.

    With ``top_up``, open sequences are filled by splitting up the emptiest ones, which leaves one
    short sequence per partition. Without it, documents that fit in a sequence are never split.
    ``max_open`` bounds memory use per task. The output depends on the input partitioning but not
    on row order within a partition, so it is deterministic across task retries.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer)

    def pack_partition(batches: Batches) -> Batches:
        pieces = _encode_and_split(batches, encoder.get(), eos_id, capacity)
        sequences = pack_pieces(pieces, capacity, top_up, max_open)
        numbered = enumerate(sequences, start=TaskContext.get().partitionId() << 32)
        yield from map(_pieces_to_batch, batched(numbered, _SEQUENCES_PER_BATCH))

    return map_batches(
        select_key_and_text(docs).sortWithinPartitions("digest", "doc_id"),
        pack_partition,
        _PIECES_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
    )
