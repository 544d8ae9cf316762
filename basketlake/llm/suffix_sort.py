"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) and anchor-based sharding.

These steps of ``repeated_substrings`` run within a single task, on arrays of bounded size.
"""

import numpy as np

from basketlake.llm.arrays import differs_from_previous, mix_hashes

GRAM_BYTES = 8

_WINDOWS_PER_PASS = 1 << 15


def _pack_byte_grams(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64."""
    n_grams = len(data) - GRAM_BYTES + 1
    return np.ndarray(n_grams, f"{byte_order}u8", data, strides=1).astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted to ``depth`` bytes, and each suffix's bucket pointer.

    A bucket holds suffixes that share the prefix compared so far, and their pointer is the 1-based
    index of its first slot. Suffixes are initially bucketed by their leading q-gram. Buckets with
    multiple suffixes are refined by sorting on the pointers of the suffixes at a later offset. Those
    were refined in the previous pass, so each pass doubles the sorted depth. Two suffixes of at least
    ``depth`` bytes get the same final pointer if and only if their first ``depth`` bytes are equal.
    """
    keys = _pack_byte_grams(np.pad(data, (0, GRAM_BYTES - 1)), ">")
    suffixes = keys.argsort()
    keys = keys[suffixes]
    active_suffixes = suffixes
    slots = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)
    sorted_depth = GRAM_BYTES
    while True:
        is_bucket_start = differs_from_previous(keys)
        active_pointers = np.maximum.accumulate(slots * is_bucket_start) + 1
        pointers[active_suffixes] = active_pointers
        tied_indices = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        if sorted_depth == depth or not len(tied_indices):
            return suffixes, pointers[: len(data)]
        offset = min(sorted_depth, depth - sorted_depth)
        slots = slots[tied_indices]
        active_suffixes = active_suffixes[tied_indices]
        keys = active_pointers[tied_indices] << 32 | pointers[offset:][active_suffixes]
        order = keys.argsort(kind="stable")
        keys = keys[order]
        active_suffixes = active_suffixes[order]
        suffixes[slots] = active_suffixes
        sorted_depth += offset


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def find_anchor_runs(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, anchor position and anchor hash of each run of windows sharing an anchor.

    A window is ``length`` bytes, and its anchor (minimizer) is the leftmost quarter-length substring
    with the smallest hash. The anchor depends only on the window's content, so equal windows have
    equal anchors regardless of position.
    """
    anchor_bytes = max(GRAM_BYTES, length // 4)
    position_mask = (1 << (_WINDOWS_PER_PASS + length).bit_length()) - 1
    runs = []
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_PASS):
        grams = _pack_byte_grams(
            data[chunk_start : chunk_start + _WINDOWS_PER_PASS + length - 1], "<"
        )
        hashes = _widen_windows(
            grams,
            GRAM_BYTES,
            anchor_bytes,
            lambda left, right: mix_hashes(left) + right,
        )
        hashes = mix_hashes(hashes).view(np.int64)
        sort_keys = hashes & ~position_mask | np.arange(len(hashes))
        minimizers = _widen_windows(sort_keys, 1, length - anchor_bytes + 1, np.minimum)
        starts = np.flatnonzero(differs_from_previous(minimizers))
        anchors = minimizers[starts] & position_mask
        runs.append((chunk_start + starts, chunk_start + anchors, hashes[anchors]))
    return tuple(map(np.concatenate, zip(*runs)))
