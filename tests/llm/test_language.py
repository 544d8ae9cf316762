"""Test that language identification uses only the text and is accurate on held-out documents."""

import zlib
from collections import Counter

import pytest

from basketlake.llm import plans
from basketlake.llm.language import (
    NgramHasher,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    collect_records,
    load_sample_docs,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_language_of_held_out_sample_documents(spark, data_root):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in load_sample_docs(data_root, "sf0.01")
    }
    rows = collect_records(plans.naive_bayes_language(spark, str(data_root / "sf0.01")))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: is_held_out(n) for n in labels
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.99


def test_ngrams_are_independent_of_adjacent_texts_and_block_boundaries():
    def count_ngrams(texts: list[str], row_index: int) -> Counter:
        counts = Counter()
        for row_range, pointers, buckets in NgramHasher(4, 12).sparse_rows(texts):
            if row_range.start <= row_index < row_range.stop:
                counts.update(
                    buckets[
                        slice(*pointers[row_index - row_range.start :][:2])
                    ].tolist()
                )
        return counts

    text = generate_text(0, 12_000, "fr")
    assert count_ngrams([text], 0) == count_ngrams(
        ["", generate_text(1, 5000), text.upper().replace(" ", " 1 "), "x"], 2
    )


def test_avoids_label_leakage_and_handles_edge_cases(spark, tmp_path):
    languages = list(SYLLABLES) * 20
    docs = [
        make_doc(n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(languages)
    ] + make_edge_case_docs()
    docs.append(
        make_doc(950, generate_text(0, 300) + generate_text(1, 9000, "ru"), None)
    )
    expected = {900: "und", 901: "und", 902: "und", 903: "und", 950: "ru"}
    expected = [
        (
            doc["doc_id"],
            is_held_out(doc["doc_id"]),
            expected.get(doc["doc_id"], doc["lang"] or "en"),
        )
        for doc in docs
    ]
    relabelled_docs = [
        doc | {"lang": "leaked"} if is_held_out(doc["doc_id"]) else doc for doc in docs
    ]
    rows = collect_rows(
        plans.naive_bayes_language(spark, write_documents(tmp_path, relabelled_docs))
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for *_, lang, score in rows
    )


def test_breaks_ties_alphabetically_and_splits_score_evenly(spark):
    docs_df = create_docs_df(
        spark, [make_doc(1, "same words", "zz"), make_doc(2, "same words", "aa")]
    )
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert (
        collect_rows(predictions_df.select("lang_pred", "score", "digest"))
        == [("aa", 0.5, "mine")] * 2
    )


def test_predicts_undetermined_without_training_labels(spark, empty_dir):
    docs_df = create_docs_df(spark, [make_doc(1, "some words", lang=None)])
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert collect_rows(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]
    assert plans.naive_bayes_language(spark, empty_dir).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many languages"):
        train_language_model(
            create_docs_df(spark, [make_doc(n, "text", f"lang{n}") for n in range(300)])
        )
