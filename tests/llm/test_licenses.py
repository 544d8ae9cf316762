"""Test the suffix automaton against brute-force search, and license detection on edited texts."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlake.llm import plans
from basketlake.llm.license_templates import PASSAGES, TEMPLATES
from basketlake.llm.licenses import LicenseScanner
from basketlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    make_doc,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

SCANNER = LicenseScanner(TEMPLATES, min_coverage=0.75, max_gap=20)
WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)
BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def scan_labels(text: str) -> list[str]:
    return [label for *_, label, _ in SCANNER.scan(text.encode())[1]]


def brute_force(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = {
        i: label
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for i in range(len(tokens))
        if tokens[i : i + len(phrase.split())] == phrase.split()
    }
    match_bounds = min(matches, default=None), max(matches, default=None)
    return (
        len(tokens),
        len(matches),
        *match_bounds,
        ",".join(sorted(set(matches.values()))),
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(WORDS, max_size=4), WORDS, st.integers(1, 3))
def test_automaton_finds_all_maximal_matches(templates, text, min_length):
    expected = [
        (template_index, start, template_start, length)
        for template_index, template in enumerate(templates)
        for start in range(len(text))
        for template_start in range(len(template))
        if not (
            start and template_start and text[start - 1] == template[template_start - 1]
        )
        for length in [
            [*map(bytes.__eq__, text[start:], template[template_start:]), False].index(
                False
            )
        ]
        if length >= min_length
    ]
    assert SuffixAutomaton(templates, min_length).maximal_matches(text) == expected


@pytest.mark.parametrize("passage", PASSAGES, ids=lambda passage: passage.label)
def test_passage_matches_only_its_own_license(passage):
    as_comment = passage.text.upper().replace("\n", "\n * ")
    assert set(
        scan_labels(f"{generate_text(0, 30)} {as_comment} {generate_text(1, 30)}")
    ) == {passage.label}


def test_chains_matches_across_edits_but_not_long_gaps():
    mit_text = next(passage.text for passage in PASSAGES if passage.label == "mit")
    edited_text = mit_text.replace("any person", "ACME staff members").replace(
        "merge,", ""
    )
    _, ((start, stop, _, label, coverage),), score = SCANNER.scan(
        f"one two {edited_text}".encode()
    )
    assert (start, stop, label) == (2, 2 + len(re.findall(r"\w+", edited_text)), "mit")
    assert 0.9 < coverage == score < 1
    assert scan_labels(f"{mit_text} {edited_text}") == ["mit", "mit"]
    _, spans, score = SCANNER.scan(
        mit_text.replace("limitation", generate_text(0, 40)).encode()
    )
    assert not spans and 0.4 < score < 0.6


def test_report_matches_brute_force(spark, tmp_path, data_root):
    rng = random.Random(0)
    fragments = [
        "CC BY-NC",
        "cc by ",
        "Under the MIT License",
        "apache_license;version 2",
        "0",
        "é",
    ]
    fragments += [" ", " ", ".", "\n", "\xa0", "İ", "under the "]
    docs = [make_doc(2000 + n, "".join(rng.choices(fragments, k=n))) for n in range(60)]
    docs += make_edge_case_docs() + load_sample_docs(data_root)
    docs.append(
        make_doc(
            -1,
            "Under the MIT license, or else the GNU General Public License version 3.",
        )
    )
    rows = collect_rows(
        plans.suffix_automaton_licenses(spark, write_documents(tmp_path, docs))
    )
    expected = [(doc["doc_id"], *brute_force(doc["text"])) for doc in docs]
    assert_same_rows([row[:6] for row in rows], expected)
    assert (-1, 13, 1, 0, 0, "mit", "gpl-3,mit", 1.0) in rows
    assert (900, 0, 0, None, None, "", "", 0.0) in rows
    for *_, base_labels, labels, score in rows:
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_empty_input_returns_empty_result(spark, empty_dir):
    assert plans.suffix_automaton_licenses(spark, empty_dir).isEmpty()
