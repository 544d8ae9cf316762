"""Test that each pipeline stage's changes propagate to the next stage's input."""

from unittest import mock

import corpus_pipeline
from basketlake.llm import plans
from tests.llm.corpora import (
    SYLLABLES,
    make_doc,
    make_edge_case_docs,
    generate_text,
    collect_records,
    write_documents,
)
from tests.llm.test_tokens import encode_token_ids


def test_each_stage_handles_injected_cases(spark, tmp_path):
    clean_docs = [
        make_doc(n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5)
    ]
    passage = generate_text("passage", 60)
    unique_texts = [generate_text(seed, 100) for seed in ("ours", "theirs")]
    injected_docs = [
        make_doc(100, clean_docs[0]["text"]),
        make_doc(101, clean_docs[1]["text"] + " Fin.", "fr"),
        *(
            make_doc(102 + n, f"{text}{n}{passage}")
            for n, text in enumerate(unique_texts)
        ),
        make_doc(104, passage),
    ]
    stage_inputs = []

    def capture_input(stage):
        def run_stage(spark, docs_df, sf_dir):
            stage_inputs.append(collect_records(docs_df))
            return stage(spark, docs_df, sf_dir)

        return run_stage

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    data_dir = write_documents(
        tmp_path, clean_docs + injected_docs + make_edge_case_docs()
    )
    with mock.patch.object(corpus_pipeline, "STAGES", stages):
        pieces = collect_records(corpus_pipeline.run(spark, data_dir))

    def get_ids(docs: list[dict]) -> set:
        return {doc["doc_id"] for doc in docs}

    raw, identified, deduplicated, trimmed, mixed = stage_inputs
    assert all(list(docs[0]) == list(raw[0]) for docs in stage_inputs)
    assert all(
        doc["score"] == doc["copy"] == doc["removed_spans"] == "mine" for doc in mixed
    )
    assert get_ids(raw) - get_ids(identified) == {900, 901, 902, 903}
    assert all(doc["lang"] for doc in identified)
    assert (
        get_ids(identified) - get_ids(deduplicated) == {100, 101}
        and len(deduplicated) == len(identified) - 3
    )
    assert get_ids(deduplicated) - get_ids(trimmed) == {104}
    without_passage = [
        make_doc(102 + n, f"{text}{n}") for n, text in enumerate(unique_texts)
    ]
    assert all(doc in trimmed for doc in clean_docs + without_passage)
    assert mixed and all(doc in trimmed for doc in mixed)
    n_tokens = sum(
        len(encode_token_ids(doc["text"], plans.PACKING_TOKENIZER)) for doc in mixed
    )
    assert sum(piece["length"] for piece in pieces) == n_tokens and get_ids(
        pieces
    ) == get_ids(mixed)


def test_empty_input_returns_empty_result(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()
