"""Order MinHash sketching (Marçais et al., 2019) and pairwise text alignment.

A text is represented as a sequence of word shingles. Similarity is the fraction of matching columns
in the optimal alignment of two sequences: ``m / (len(a) + len(b) - m)`` for ``m`` matches. It
equals Jaccard similarity when the shared shingles appear in the same order, and is lower otherwise.
"""

import math

import numpy as np
import xxhash

from basketlake.llm.arrays import differs_from_previous, mix_hashes

PARITY_WORDS = 32

# Prevents floating-point rounding from rejecting pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6

_HASHES_PER_PASS = 1 << 18
_MIN_BAND_WIDTH = 16


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` lowercased words. Shorter texts produce a single shingle."""
    words = text.lower().encode().split()
    words += [b""] * (width - len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, width):
        shingles = mix_hashes(shingles[:-1]) + hashes[offset:]
    return shingles


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index to distinguish repeated shingles."""
    order = shingles.argsort(kind="stable")
    positions = np.arange(len(shingles), dtype=np.uint64)
    prior_counts = np.empty_like(shingles)
    prior_counts[order] = positions - np.maximum.accumulate(
        positions * differs_from_previous(shingles[order])
    )
    return mix_hashes(mix_hashes(shingles) + prior_counts + 1)


def compute_sketches(labelled: np.ndarray, n_sketches: int, k: int) -> np.ndarray:
    """Compute one sketch per hash function by hashing its bottom ``k`` shingles in text order."""
    keys = mix_hashes(np.arange(1, n_sketches + 1, dtype=np.uint64)) | np.uint64(1)
    k = min(k, len(labelled))
    batch_size = max(1, _HASHES_PER_PASS // len(labelled))
    bottom_k_indices = [
        np.sort(
            (keys[start : start + batch_size, None] * labelled).argpartition(k - 1)[
                :, :k
            ]
        )
        for start in range(0, n_sketches, batch_size)
    ]
    for selected_shingles in labelled[np.concatenate(bottom_k_indices)].T:
        keys = mix_hashes(keys) + selected_shingles
    return keys.view(np.int64)


def parity_bits(labelled: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    n_bits = PARITY_WORDS * 64
    flip_counts = np.bincount(
        (labelled >> np.uint64(32)).astype(np.int64) % n_bits, minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    return int(np.append(a[:size] != b[:size], True).argmax())


def _count_banded_matches(a: np.ndarray, b: np.ndarray, band_width: int) -> int:
    """Return the length of the longest common subsequence within a diagonal band.

    The band covers alignments that skip up to ``band_width`` shingles of ``a``, the shorter input.
    """
    scores = np.zeros(len(b) + 1, np.int32)
    upper_offset = len(b) - len(a) + band_width + 1
    for row, shingle in enumerate(a):
        low = max(0, row - band_width)
        high = min(len(b), row + upper_offset)
        cells = scores[low + 1 : high + 1]
        diagonal_scores = scores[low:high] + (b[low:high] == shingle)
        np.maximum.accumulate(np.maximum(cells, diagonal_scores), out=cells)
    return int(scores.max())


def meets_similarity_threshold(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the exact similarity of two shingle sequences is at least ``threshold``.

    Shingles found in only one sequence never match, and a common prefix or suffix always does, so
    both are stripped before alignment. The band widens until it covers every alignment that could
    meet the threshold.
    """
    min_matches = math.ceil(
        threshold / (1 + threshold) * (len(a) + len(b)) - ROUNDING_TOLERANCE
    )
    a, b = sorted((a[np.isin(a, b)], b[np.isin(b, a)]), key=len)
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
        min_matches = min_matches - prefix_length
    if min_matches <= 0:
        return True
    if np.isin(label_occurrences(a), label_occurrences(b)).sum() < min_matches:
        return False
    band_width = _MIN_BAND_WIDTH
    max_band_width = len(a) - min_matches
    while _count_banded_matches(a, b, min(band_width, max_band_width)) < min_matches:
        if band_width >= max_band_width:
            return False
        band_width *= 8
    return True
