"""Wavelet matrix that stores one shard of tokens.

Plane 0 holds the most significant bit of every symbol. The symbols are then stably partitioned,
zeros first, and plane 1 holds their next bit, and so on. Traversing the planes downward with
``rank`` reads or counts a token; traversing upward with ``select`` locates one. Tokens get symbols
in order of descending frequency, which needs the fewest planes and keeps the upper ones sparse.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

WORD_TYPE = np.dtype("<u8")

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], WORD_TYPE)
_SYMBOLS_PER_PASS = 1 << 16


def words_per_plane(length: int) -> int:
    """Return a plane's 64-bit word count, in whole blocks that also cover position ``length``."""
    return (length // _BLOCK_BITS + 1) * len(_WORD_STARTS)


class BitPlane:
    """Packed bit vector with a prefix count of ones per 512-bit block (12.5% space overhead)."""

    def __init__(self, words: np.ndarray, length: int):
        self._blocks = words.reshape(-1, len(_WORD_STARTS))
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = length - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self._blocks.ravel().view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bits, positions: np.ndarray) -> np.ndarray:
        """Count the bits equal to ``bits`` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        prefix = (
            self._blocks[block]
            & _LOW_BIT_MASKS[np.clip(offset[:, None] - _WORD_STARTS, 0, 64)]
        )
        ones = self._ones_before[block] + np.bitwise_count(prefix).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given 0-based ranks."""
        block_starts = np.arange(len(self._blocks)) * _BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[block_ranks.searchsorted(ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bits, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        return self.rank(bits, positions) + bits * self.zeros


def _moves(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a plane's stable partition in cache-sized steps: (chunk, offsets, destination)."""
    cursors = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _SYMBOLS_PER_PASS):
        chunk = slice(start, start + _SYMBOLS_PER_PASS)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            offsets = np.flatnonzero(mask)
            yield chunk, offsets, slice(cursors[bit], cursors[bit] + len(offsets))
            cursors[bit] += len(offsets)


class WaveletMatrix:
    """A sequence of ``length`` token ids from ``alphabet``, stored as bit planes in ``words``."""

    def __init__(self, alphabet: np.ndarray, words: np.ndarray, length: int):
        self.alphabet = alphabet
        self.words = words.reshape(-1, words_per_plane(length))
        self.length = length

    @classmethod
    def build(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty array of token ids."""
        frequency = np.zeros(int(token_ids.max()) + 1, np.int64)
        np.add.at(frequency, token_ids, 1)
        alphabet = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
        token_to_symbol = np.zeros(
            len(frequency), np.min_scalar_type(len(alphabet) - 1)
        )
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = token_to_symbol[token_ids]
        reordered = np.empty_like(symbols)
        depth = (len(alphabet) - 1).bit_length()
        words = np.zeros((depth, words_per_plane(len(token_ids))), WORD_TYPE)
        for plane, shift in zip(words, reversed(range(depth))):
            bits = symbols & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            for chunk, offsets, destination in _moves(bits):
                symbols[chunk].take(offsets, out=reordered[destination], mode="clip")
            symbols, reordered = reordered, symbols
        return cls(alphabet.astype(token_ids.dtype), words, len(token_ids))

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's permutation, last plane first."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet) - 1))
        restored = np.empty_like(symbols)
        for shift, plane in enumerate(self.words[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            )
            symbols[self.length - np.count_nonzero(bits) :] |= 1 << shift
            for chunk, offsets, destination in _moves(bits.view(bool)):
                restored[chunk][offsets] = symbols[destination]
            symbols, restored = restored, symbols
        return self.alphabet[symbols]

    @cached_property
    def _planes(self) -> list[BitPlane]:
        return [BitPlane(words, self.length) for words in self.words]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            symbols = symbols << 1 | bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def _descend(self, token_id: int) -> tuple[list[int], range]:
        """Return a token's bit in each plane and its range of positions after the last plane."""
        symbols = np.flatnonzero(self.alphabet == token_id)
        if not len(symbols):
            return [], range(0)
        path = [
            int(symbols[0]) >> shift & 1 for shift in reversed(range(len(self.words)))
        ]
        bounds = np.array([0, self.length])
        for plane, bit in zip(self._planes, path):
            bounds = plane.descend(bit, bounds)
        return path, range(*bounds)

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token."""
        return len(self._descend(token_id)[1])

    def occurrences(self, token_id: int) -> Iterator[np.ndarray]:
        """Yield a token's positions in ascending order, in batches of bounded size."""
        path, leaf_range = self._descend(token_id)
        for start in leaf_range[::_SYMBOLS_PER_PASS]:
            positions = np.arange(
                start, min(start + _SYMBOLS_PER_PASS, leaf_range.stop)
            )
            for plane, bit in zip(self._planes[::-1], path[::-1]):
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions
