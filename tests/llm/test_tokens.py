"""Token ids match the reference tokenizer and round-trip through wavelet-matrix files."""

import zlib
from functools import cache
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketlake.llm import plans, tokens
from basketlake.llm.token_store import Shard, TokenStore, write_token_store
from basketlake.llm.tokens import Encoder, resolve_tokenizer_path
from basketlake.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    collect_records,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\0",
        "\u0301",
    ),
    *(
        "a",
        "The",
        "é",
        "Σ",
        "İ",
        "字",
        "😀",
        "'s",
        "'",
        "ll",
        "12",
        ".",
        "!!",
        "<",
        "\u0338",
        "|",
    ),
    *("<|endoftext|>", "<|startoftext|>"),
)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def encode_token_ids(text: str | None, name: str) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids + [1]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [plans.STORE_TOKENIZER, plans.PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None)
@example(["a\n\n", "b", "\n\n<|endoftext|>"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    with mock.patch.object(tokens, "_MEMO_WORDS", 40):
        ids, offsets = encoder(name).encode(pa.array(texts), end_id=1)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_token_ids(text, name) for text in texts]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    custom_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(plans.PACKING_TOKENIZER)
    )
    custom_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(custom_tokenizer.to_str()).encode(
        pa.array(["one, two\nthree", ""]), end_id=1
    )
    assert ids.tolist() == custom_tokenizer.encode("one, two\nthree").ids + [1, 1]


@pytest.mark.parametrize(
    ("length", "distinct"),
    [(1, 1), (600, 1), (511, 2), (512, 3), (1024, 257), (150_000, 200_000)],
)
def test_wavelet_matrix_access_count_and_occurrences_match_numpy(length, distinct):
    rng = np.random.default_rng(length)
    ids = rng.integers(5, 5 + distinct, length).astype("<u4")
    shard = Shard(
        pa.array([None], pa.int64()), np.array([0, length]), WaveletMatrix.build(ids)
    )
    matrix = Shard.from_bytes(shard.to_bytes()).tokens
    positions = rng.integers(0, length, 500)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in (0, ids[0], ids[-1], ids.max()):
        occurrences = [
            position for batch in matrix.occurrences(token) for position in batch
        ]
        assert occurrences == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(occurrences)


def test_rejects_corrupt_shard():
    ids = np.arange(5000, dtype="<u4")
    content = Shard(
        pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.build(ids)
    ).to_bytes()
    # Simulate corruption by altering the last byte, then the first.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(ValueError, match="not a shard"):
        Shard.from_bytes(b"x" + content[1:])


def test_documents_round_trip_in_doc_id_order(spark, tmp_path):
    docs = make_edge_case_docs() + [
        make_doc(-n, generate_text(n, n, "fr")) for n in range(60)
    ]
    actual = collect_records(
        plans.wavelet_token_store(spark, write_documents(tmp_path, docs))
    )
    actual.sort(key=lambda row: row["start"])
    encoded = [
        (doc["doc_id"], encode_token_ids(doc["text"], plans.STORE_TOKENIZER))
        for doc in docs
    ]
    assert_same_rows(
        [(row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in actual],
        [(doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded],
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in encoded if doc_id is not None)
    assert [row["doc_id"] for row in actual] == [*non_null_doc_ids, None, None]
    end_offsets = np.cumsum([row["n_tokens"] for row in actual])
    assert [row["start"] for row in actual] == [0, *end_offsets[:-1]]


def test_store_searches_without_decoding_and_ignores_orphan_files(spark, tmp_path):
    docs = [make_doc(n, generate_text(n, 30)) for n in range(40)]
    location = str(tmp_path / "a store")
    tokenizer_path = resolve_tokenizer_path(plans.STORE_TOKENIZER)
    write_token_store(
        create_docs_df(spark, docs), location, tokenizer_path, shard_tokens=200
    )
    Path(location, "shards", "left-by-a-lost-task.wm").touch()
    store = TokenStore(spark, location)
    token_rows = [
        (token, doc["doc_id"], offset)
        for doc in docs
        for offset, token in enumerate(
            encode_token_ids(doc["text"], plans.STORE_TOKENIZER)
        )
    ]
    period_token = encode_token_ids(".", plans.STORE_TOKENIZER)[0]
    occurrences = [
        (pos, *doc_pos)
        for pos, (token, *doc_pos) in enumerate(token_rows)
        if token == period_token
    ]
    assert store.manifest().count() > 8
    assert_same_rows(store.occurrences(period_token), occurrences)
    assert dict(collect_rows(store.counts([1, period_token, 49_000]))) == {
        1: 40,
        period_token: 160,
        49_000: 0,
    }
    tokens_in_range = [(pos, token_rows[pos][0]) for pos in range(150, 900)]
    assert_same_rows(store.tokens_between(150, 900), tokens_in_range)
    with pytest.raises(FileExistsError):
        write_token_store(create_docs_df(spark, docs), location, tokenizer_path)


def test_empty_input_produces_empty_store(spark, empty_dir):
    assert plans.wavelet_token_store(spark, empty_dir).isEmpty()
