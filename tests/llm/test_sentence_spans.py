"""Sentence span deduplication removes later occurrences and preserves all other text."""

import re
from itertools import groupby

from basketlake.llm import plans
from basketlake.llm.sentence_spans import remove_repeated_sentences
from tests.llm.corpora import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
    words,
)
from tests.support import assert_same_rows


def brute_force(docs: list[dict]) -> list[tuple]:
    seen, results = set(), []
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        pattern = r"""\S.*?(?:\n|[.!?]["')\]]*\s|(?<=[.!?])\s|\Z)\s*"""
        sentences = re.findall(pattern, doc["text"], re.S | re.A)
        duplicate_mask = [False] * len(sentences)
        for start in range(len(sentences)):
            for stop in range(start + 1, min(start + 3, len(sentences)) + 1):
                span = tuple(
                    tuple(sentence.split()) for sentence in sentences[start:stop]
                )
                if span in seen and (len(span) == 3 or sum(map(len, span)) >= 20):
                    duplicate_mask[start:stop] = [True] * len(span)
                seen.add(span)
        deduped_text = re.match(r"\s*", doc["text"])[0]
        n_spans = 0
        for is_duplicate, run in groupby(
            zip(duplicate_mask, sentences), key=lambda pair: pair[0]
        ):
            run_text = "".join(sentence for _, sentence in run)
            should_remove = is_duplicate and len(run_text.split()) >= 20
            deduped_text = deduped_text + ("" if should_remove else run_text)
            n_spans = n_spans + should_remove
        n_removed_bytes = len(doc["text"].encode()) - len(deduped_text.encode())
        results.append((doc["doc_id"], deduped_text, n_removed_bytes, n_spans))
    return results


def test_dedup_matches_brute_force_on_sample_data(spark, data_root):
    expected = brute_force(load_sample_docs(data_root, "sf0.01"))
    assert sum(n_spans > 0 for *_, n_spans in expected) > 50
    assert_same_rows(
        plans.sentence_span_dedup(spark, str(data_root / "sf0.01")), expected
    )


def test_removes_duplicate_passages_and_preserves_edge_case_rows(spark):
    passage = generate_text("passage", 56)
    long_sentence = " ".join(words("no stops", 55))
    unique_texts = [generate_text(n, 16) for n in range(8)]
    cases = [
        (1, f"{unique_texts[0]} {passage} {unique_texts[1]}", None),
        (
            2,
            f"{unique_texts[2]}\n{passage.replace(' ', '  ')}\n{unique_texts[3]}",
            f"{unique_texts[2]}\n{unique_texts[3]}",
        ),
        (None, f"{passage} {unique_texts[4]}", unique_texts[4]),
        (
            3,
            f"{long_sentence}\n{unique_texts[5]}\n{long_sentence}",
            f"{long_sentence}\n{unique_texts[5]}\n",
        ),
        (4, f"Yes. No. Maybe. {unique_texts[6]}", None),
        (5, f"Yes. No. Maybe. {unique_texts[7]}", None),
        *((n, passage, "") for n in range(10, 50)),
        *((doc["doc_id"], doc["text"], None) for doc in make_edge_case_docs()),
    ]
    deduped_df = remove_repeated_sentences(
        create_docs_df(spark, [make_doc(n, text) for n, text, _ in cases])
    )
    expected = [
        (n, text if deduped_text is None else deduped_text, "mine")
        for n, text, deduped_text in cases
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "digest"), expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert plans.sentence_span_dedup(spark, empty_dir).isEmpty()
