"""Single-pass license detection without a shuffle.

Each document's words are matched against a suffix automaton built from all templates. Matches
that occur in the same order in the document and a template are chained, so a passage is still
detected when names are filled in, clauses renumbered or words changed. The automaton's size
depends only on the templates.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, arrow_udf, col, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from basketlake.functions.evaluation import evaluate_once
from basketlake.llm.arrays import limit_batch_bytes
from basketlake.llm.documents import text_or_empty
from basketlake.llm.license_templates import TEMPLATES, Template
from basketlake.llm.suffix_automaton import Match, SuffixAutomaton

_MIN_MATCH_WORDS = 3
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "stop_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "licenses": pa.list_(_SPAN_TYPE), "score": pa.float64()}
)


def split_words(text: bytes) -> list[bytes]:
    """Tokenize into runs of ASCII alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class _MatchChain(NamedTuple):
    """Chained matches from word ``start`` to ``stop``, matching ``covered`` template words."""

    covered: int
    start: int
    stop: int
    template: int
    template_stop: int


def _chain_matches(matches: Iterable[Match], max_gap: int) -> Iterator[_MatchChain]:
    """Yield the best chain ending at each match, given one template's matches in text order."""
    active: list[_MatchChain] = []
    for template, start, template_start, length in matches:
        active = [chain for chain in active if start - chain.stop <= max_gap]
        options = [(length, start)]
        for chain in active:
            overlap = max(0, chain.stop - start, chain.template_stop - template_start)
            if overlap < length and template_start - chain.template_stop <= max_gap:
                options.append((chain.covered + length - overlap, chain.start))
        active.append(
            _MatchChain(
                *max(options), start + length, template, template_start + length
            )
        )
        yield active[-1]


class LicenseScanner:
    """Finds text spans that match a license template with sufficient coverage."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, max_gap: int
    ):
        self._templates = templates
        self._min_coverage = min_coverage
        self._max_gap = max_gap
        template_words = [split_words(template.text.encode()) for template in templates]
        self._sizes = [len(words) for words in template_words]
        if not all(self._sizes):
            raise ValueError("Every template needs a word")
        self._automaton = SuffixAutomaton(
            template_words, min([_MIN_MATCH_WORDS, *self._sizes])
        )

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]

    def _best_readings(self, chains: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield only the best non-overlapping chains, since related licenses share wording."""

        def rank_key(chain: _MatchChain) -> tuple:
            n_missing = self._sizes[chain.template] - chain.covered
            return n_missing - chain.covered, chain.stop - chain.start, chain

        matched: set[int] = set()
        for chain in sorted(chains, key=rank_key):
            positions = range(chain.start, chain.stop)
            if self._coverage(chain) >= self._min_coverage and matched.isdisjoint(
                positions
            ):
                matched.update(positions)
                yield chain

    def scan(self, text: bytes) -> tuple[int, list[tuple], float]:
        """Return the word count, sorted license spans and maximum template coverage of a text."""
        words = split_words(text)
        phrases = []
        passages = []
        matches = self._automaton.maximal_matches(words)
        for index, template_matches in groupby(
            matches, key=lambda match: match.sequence
        ):
            size = self._sizes[index]
            if self._templates[index].is_phrase:
                starts = [
                    match.start for match in template_matches if match.length == size
                ]
                phrases += [
                    _MatchChain(size, start, start + size, index, size)
                    for start in starts
                ]
            else:
                passages += _chain_matches(template_matches, self._max_gap)
        spans = sorted(map(self._span, [*phrases, *self._best_readings(passages)]))
        return (
            len(words),
            spans,
            max(map(self._coverage, phrases + passages), default=0.0),
        )

    def _span(self, chain: _MatchChain) -> tuple:
        label = self._templates[chain.template].label
        return chain.start, chain.stop, chain.template, label, self._coverage(chain)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    max_gap: int = 20,
) -> DataFrame:
    """Add ``n_words``, the detected ``licenses`` and a ``score`` to each document.

    Each span in ``licenses`` has zero-based ``first_word`` and ``stop_word`` offsets, the
    ``template`` index, its ``label`` and the fraction of template words matched. Every occurrence
    of a phrase produces a span. A passage must reach ``min_coverage`` with matches at most
    ``max_gap`` words apart; ties between passages go to the earlier template. ``score`` is the
    maximum coverage, even if it is too low for a span. Null or empty text has no words, no spans
    and a score of 0. Rows are scanned independently, so IDs and duplicates have no effect.
    """
    scanner = LicenseScanner(templates, min_coverage, max_gap)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in texts.to_pylist()], _RESULT_TYPE
        )

    limit_batch_bytes(docs.sparkSession)
    scanned = docs.withColumn(
        "licenses", evaluate_once(scan(text_or_empty().cast("binary")))
    )
    return scanned.withColumns(
        {name: col("licenses")[name] for name in _RESULT_TYPE.names}
    )


def join_labels(spans: Column) -> Column:
    """Return the distinct span labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(spans["label"])), ",")
