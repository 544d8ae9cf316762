"""Deduplicate passages using a sliding window of sentences, keeping the first occurrence.

Each span of a few consecutive sentences is hashed to 96 bits. Hashes are counted across the corpus,
and sentences covered by a later occurrence of a repeated span are removed. Occurrences are only
aggregated and joined, never collected, so there is no limit on how often a passage can repeat.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from basketlake.llm.arrays import Batches, map_batches, mix_hashes, lengths_to_offsets
from basketlake.llm.documents import (
    KEY,
    select_key_and_text,
    materialize,
    materialize_with_cleanup,
)
from basketlake.llm.excision import remove_text_spans
from basketlake.operators.joins import lookup_join

# A sentence ends at a newline, terminal punctuation followed by whitespace, or a CJK terminator.
_SENTENCE_END = re.compile(
    r"""(?:\n|\.["')\]]*\s|!["')\]]*\s|\?["')\]]*\s|。|！|？)\s*""".encode()
)
_SENTENCE_DTYPE = np.dtype(
    [("row", "i4"), ("start", "i4"), ("stop", "i4"), ("words", "i4"), ("hash", "V16")]
)
_SPANS_SCHEMA = "doc_id long, digest long, start int, stop int, hash long, check int"


def _split_sentences(texts: list[bytes]) -> Iterator[tuple]:
    """Yield each sentence's span, including trailing whitespace, and its whitespace-normalized hash."""
    for row, text in enumerate(texts):
        ends = [match.end() for match in _SENTENCE_END.finditer(text)]
        for start, stop in pairwise([0, *ends, len(text)]):
            if words := text[start:stop].split():
                yield row, start, stop, len(words), xxhash.xxh3_128_digest(
                    b" ".join(words)
                )


def _hash_spans(batches: Batches, span_sentences: int, min_words: int) -> Batches:
    for batch in batches:
        sentences = np.fromiter(
            _split_sentences(batch["text"].cast("binary").to_pylist()), _SENTENCE_DTYPE
        )
        word_offsets = lengths_to_offsets(sentences["words"])
        span_hashes = sentence_hashes = (
            sentences["hash"].copy().view("<u8").reshape(-1, 2)
        )
        for width in range(1, min(span_sentences, len(sentences)) + 1):
            first, last = sentences[: len(span_hashes)], sentences[width - 1 :]
            has_min_words = word_offsets[width:] - word_offsets[:-width] >= min_words
            is_valid = (first["row"] == last["row"]) & (
                has_min_words | (width == span_sentences)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(first["row"][is_valid]) for name in KEY},
                    "start": first["start"][is_valid],
                    "stop": last["stop"][is_valid],
                    "hash": span_hashes[is_valid, 0].astype(np.int64),
                    "check": span_hashes[is_valid, 1].astype(np.int32),
                }
            )
            span_hashes = mix_hashes(span_hashes[:-1]) + sentence_hashes[width:]


def find_duplicate_spans(
    docs: DataFrame, span_sentences: int = 3, min_words: int = 20
) -> DataFrame:
    """Return ``KEY`` and the byte offsets ``start`` and ``stop`` of spans with an earlier occurrence.

    A span is ``span_sentences`` consecutive sentences, or fewer with at least ``min_words`` words.
    """
    if span_sentences < 1:
        raise ValueError("A span needs at least one sentence")
    hash_spans = partial(
        _hash_spans, span_sentences=span_sentences, min_words=min_words
    )
    spans = map_batches(select_key_and_text(docs), hash_spans, _SPANS_SCHEMA)

    def find_duplicates() -> DataFrame:
        # Few spans repeat, so hashing the corpus twice is cheaper than materializing them all.
        duplicate_hashes = spans.groupBy("hash").count().filter("count > 1")
        candidates = materialize(
            lookup_join(spans, duplicate_hashes, ["hash"], "left_semi"), "repeated"
        )
        sort_key = struct(isnull("doc_id").alias("has_no_id"), *KEY, "start")
        first_occurrences = candidates.groupBy("hash", "check").agg(
            F.min(sort_key).alias("first")
        )
        duplicates = lookup_join(
            candidates, first_occurrences, ["hash", "check"]
        ).filter(sort_key != col("first"))
        return duplicates.select(*KEY, "start", "stop")

    return materialize_with_cleanup(docs.sparkSession, "spans", find_duplicates)


def remove_repeated_sentences(
    docs: DataFrame, span_sentences: int = 3, min_words: int = 20
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text`` and add ``removed_spans``.

    Sentences are compared after normalizing whitespace. The first occurrence is the leftmost in the
    document with the smallest ``doc_id``; null ids sort last, and ties are broken by text hash.
    Rows with the same id and text are treated as one document and get the same result. Duplicate
    passages of fewer than ``min_words`` words are kept, since short sentences repeat by chance.
    Null and empty texts are returned unchanged.
    """
    return remove_text_spans(
        docs, find_duplicate_spans(docs, span_sentences, min_words), min_words
    )
