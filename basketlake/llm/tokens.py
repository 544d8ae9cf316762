"""Tokenize text using a ``tokenizers`` file, caching the ids of each distinct word per worker.

A BPE tokenizer pre-tokenizes text with a pattern and never merges across those boundaries. Text can
therefore be split at any guaranteed boundary and the pieces looked up in a cache. This produces the
same ids as encoding the whole text, several times faster than calling the library directly.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from basketlake.llm.arrays import binary_array, byte_view, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_MEMO_WORDS = 500_000
_WORDS_PER_CALL = 256

# Configs for which the split points below are safe: byte-level BPE and BPE with end-of-word suffixes.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_KNOWN_SPLITTING = (
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
)
_CUT_BEFORE, _CUT_BETWEEN = 1, 2


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _build_split_point_table() -> np.ndarray:
    """Build a lookup table of whether text can be split before or within each pair of UTF-8 bytes.

    Non-ASCII whitespace starts with C2, E1, E2 or E3, so those bytes are not treated as visible.
    Neither is ``<``, since whitespace before a special token is split as if it ended the text.
    """
    visible = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    visible.remove(ord("<"))
    letters = list(string.ascii_letters.encode())
    punctuation = list(string.punctuation.replace("|", "").encode())
    split_flags = np.zeros((256, 256), np.uint8)
    split_flags[ord(" "), visible] = _CUT_BEFORE
    split_flags[ord("\n"), visible] = _CUT_BEFORE | _CUT_BETWEEN
    split_flags[np.ix_(letters, punctuation)] = _CUT_BETWEEN
    return split_flags.ravel()


class Encoder:
    """Encodes batches of texts, falling back to whole-text encoding for unknown splitting rules."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_split_point_table()
        self._memo: dict[bytes, bytes] = {}
        self._by_word = self._may_cut(json.loads(definition))

    def _may_cut(self, definition: dict) -> bool:
        def is_split_safe(token: dict) -> bool:
            bounds = self._word_bounds(*byte_view(pa.array([token["content"]])))
            depends_on_context = (
                token["single_word"] or token["lstrip"] or token["rstrip"]
            )
            return (
                len(bounds) == 2
                and token["content"].startswith("<")
                and not depends_on_context
            )

        split_config = definition["normalizer"], definition["pre_tokenizer"]
        return split_config in _KNOWN_SPLITTING and all(
            map(is_split_safe, definition["added_tokens"])
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return token ids and per-text offsets."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        ids = np.concatenate([np.array(ids, ID_TYPE) for ids in ids_per_text])
        return ids, lengths_to_offsets([len(ids) for ids in ids_per_text])

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_flags = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        # Ignore byte pairs that span two texts.
        split_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = split_flags & _CUT_BEFORE
        is_boundary[1:-1] |= split_flags >= _CUT_BETWEEN
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(texts)
        bounds = self._word_bounds(data, offsets)
        words = binary_array(data, bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids, word_offsets = byte_view(self._look_up(distinct_words).take(words.indices))
        return (
            ids.view(ID_TYPE),
            word_offsets[bounds.searchsorted(offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: np.ndarray) -> pa.Array:
        """Return each word's token ids as bytes, encoding and caching any cache misses."""
        encodings = np.fromiter(map(self._memo.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encodings, None))
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            encodings[indices] = self._encode_words(
                [word.decode() for word in words[indices]]
            )
        self._memo.update(zip(words[cache_misses], encodings[cache_misses]))
        if len(self._memo) > _MEMO_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(self._memo) - _MEMO_WORDS * 3 // 4):
                self._memo.popitem()
        return pa.array(encodings, pa.large_binary())

    def _encode_words(self, words: list[str]) -> np.ndarray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return binary_array(np.array(encoded.ids, ID_TYPE), offsets).to_numpy(
            zero_copy_only=False
        )


class BroadcastEncoder:
    """Broadcasts a tokenizer file so that executors do not need a local copy.

    Python workers keep broadcast values between tasks, so the encoder and its cache are reused.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def get(self) -> Encoder:
        """Return this worker's encoder, creating it on first use."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]
