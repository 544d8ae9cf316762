"""Test suffix-array deduplication against brute-force sliding-window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlake.llm import plans, repeated_substrings
from basketlake.llm.documents import select_key_and_text, materialize
from basketlake.llm.excision import remove_byte_spans
from basketlake.llm.repeated_substrings import (
    remove_repeated_substrings,
    find_repeated_spans,
)
from basketlake.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    collect_records,
    load_sample_docs,
    write_documents,
)
from tests.support import assert_same_rows, get_executed_plan


def brute_force(docs: list[dict], length: int) -> list[tuple]:
    """Return each document's ID, its bytes and a mask of the bytes covered by repeated windows."""
    texts = [(doc["text"] or "").encode() for doc in docs]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for doc, text in zip(docs, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        results.append((doc["doc_id"], np.frombuffer(text, np.uint8), repeat_mask))
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), min_size=1),
    st.integers(8, 40),
)
def test_suffixes_are_sorted_and_share_pointer_only_if_prefixes_match(fragments, depth):
    text = b"".join(fragments)
    suffixes, pointers = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(text)))
    windows = [
        (text[i : i + depth], pointers[i]) for i in suffixes if i + depth <= len(text)
    ]
    assert windows == sorted(windows)
    assert (
        len(set(windows))
        == len(dict(windows))
        == len({pointer for _, pointer in windows})
    )


def test_report_matches_brute_force(spark, tmp_path, data_root):
    at_threshold, below_threshold, split_text, self_repeat = (
        generate_text(seed, 80) for seed in "abcd"
    )
    texts = [
        *(f"{delimiter}{at_threshold[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{below_threshold[:199]}{delimiter}" for delimiter in "34"),
        *(split_text[:150], "", "", split_text[150:300], split_text[:300]),
        f"{self_repeat} and again {self_repeat}",
        *("x" * 200, "y" * 201, "ab" * 100 + "a", "cd" * 101, "Der " * 12_000),
    ]
    docs = (
        make_edge_case_docs()
        + load_sample_docs(data_root)
        + [make_doc(1000 + n, t) for n, t in enumerate(texts)]
    )
    expected = [
        (
            doc_id,
            len(data),
            repeat_mask.sum(),
            (np.diff(repeat_mask.astype(int), prepend=0) == 1).sum(),
            hashlib.sha256(data[~repeat_mask]).hexdigest(),
        )
        for doc_id, data, repeat_mask in brute_force(docs, 200)
    ]
    assert_same_rows(
        plans.suffix_array_dedup(spark, write_documents(tmp_path, docs)), expected
    )


@pytest.mark.parametrize(("length", "slice_bytes"), [(8, 1 << 20), (14, 40), (45, 100)])
def test_slicing_skewed_buckets_preserves_results(
    spark, configure, length, slice_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(length)
    passage = generate_text("everywhere", 9)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    docs = [
        make_doc(n, generate_noise() + passage[rng.randrange(40) :] + generate_noise())
        for n in range(90)
    ]
    docs += [make_doc(99, generate_text("crowd", 12))] * 45
    docs_df = create_docs_df(spark, docs)
    trimmed_df = remove_byte_spans(
        docs_df, find_repeated_spans(docs_df, length, slice_bytes)
    )
    expected = [
        (doc_id, data[~repeat_mask].tobytes())
        for doc_id, data, repeat_mask in brute_force(docs, length)
    ]
    assert_same_rows(trimmed_df.select("doc_id", "kept_bytes"), expected)


def test_span_removal_preserves_character_boundaries_and_other_columns(spark):
    docs = [
        make_doc(1, "xĩ shared text éy"),
        make_doc(2, "zé shared text èw"),
        make_doc(3, None),
        make_doc(4, "own"),
    ]
    actual = collect_records(
        remove_repeated_substrings(create_docs_df(spark, docs), length=10).orderBy(
            "doc_id"
        )
    )
    removed_spans = [{"start": 1, "stop": 18}]
    expected_changes = zip(
        docs, ("xy", "zw", None, "own"), (removed_spans, removed_spans, [], [])
    )
    assert actual == [
        doc | {"text": text, "removed_spans": spans}
        for doc, text, spans in expected_changes
    ]


def test_fetching_segments_shuffles_each_join_side_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts_df = select_key_and_text(
        create_docs_df(spark, [make_doc(1, "a"), make_doc(2, "b")])
    )
    segments_df = texts_df.selectExpr(
        "doc_id", "digest", "0L bucket", "0 start", "1 size", "1 slices"
    )
    content_df = repeated_substrings._fetch_segment_content(
        texts_df, materialize(segments_df, "segments")
    )
    assert get_executed_plan(content_df).count("Exchange ") == 2


def test_empty_input_returns_empty_result(spark, empty_dir):
    assert plans.suffix_array_dedup(spark, empty_dir).isEmpty()
