"""Removal of byte spans from documents. Spans are rows of ``KEY``, ``start`` and ``stop``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_set,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from basketlake.functions.evaluation import evaluate_once
from basketlake.llm.arrays import limit_batch_bytes
from basketlake.llm.documents import KEY, annotate, text_or_empty

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_RESULT_TYPE = pa.struct({"kept": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


def _merged(starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    return zip(
        starts[np.append(True, gaps)].tolist(), stops[np.append(gaps, True)].tolist()
    )


def _align_to_char_boundary(
    text: bytes, positions: np.ndarray, step: int
) -> np.ndarray:
    is_continuation_byte = np.append(
        np.frombuffer(text, np.uint8) & 0xC0 == 0x80, False
    )
    is_continuation_byte[0] = False
    while (is_misaligned := is_continuation_byte[positions]).any():
        positions = positions + step * is_misaligned
    return positions


def _cut_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool, min_words: int
) -> DataFrame:
    """Add ``removed_spans`` as an intermediate struct of ``kept`` bytes and removed ``spans``."""

    def remove_spans(
        text: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[bytes, list]:
        if not len(starts):
            return text, []
        if whole_characters:
            starts = _align_to_char_boundary(text, starts, -1)
            stops = _align_to_char_boundary(text, stops, 1)
        removed = [
            (start, stop)
            for start, stop in _merged(starts, stops)
            if len(text[start:stop].split(maxsplit=min_words)) >= min_words
        ]
        span_pairs = pairwise([(0, 0), *removed, (len(text), len(text))])
        return (
            b"".join(text[stop:start] for (_, stop), (start, _) in span_pairs),
            removed,
        )

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        starts, stops = (
            span_lists.values.field(name).to_numpy() for name in ("start", "stop")
        )
        span_slices = (
            slice(*bounds) for bounds in pairwise(span_lists.offsets.to_pylist())
        )
        rows = zip(texts.to_pylist(), span_slices)
        return pa.array(
            [remove_spans(text, starts[s], stops[s]) for text, s in rows], _RESULT_TYPE
        )

    limit_batch_bytes(docs.sparkSession)
    collected_spans = collect_set(struct("start", "stop")).alias("removed_spans")
    annotated = annotate(docs, spans.groupBy(*KEY).agg(collected_spans))
    result = remove_spans_udf(text_or_empty().cast("binary"), "removed_spans")
    return annotated.withColumn("removed_spans", evaluate_once(result))


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``kept_bytes`` (the bytes outside the spans) and the merged ``removed_spans``."""
    result = col("removed_spans")
    cleaned = _cut_spans(docs, spans, whole_characters=False, min_words=0)
    return cleaned.withColumns(
        {"kept_bytes": result["kept"], "removed_spans": result["spans"]}
    )


def remove_text_spans(
    docs: DataFrame, spans: DataFrame, min_words: int = 0
) -> DataFrame:
    """Remove spans from ``text`` and add the merged ``removed_spans`` as original byte offsets.

    Spans are expanded to UTF-8 character boundaries. Merged spans with fewer than ``min_words``
    words are not removed. Null text stays null.
    """
    result = col("removed_spans")
    text = when(col("text").isNotNull(), result["kept"].cast("string"))
    cleaned = _cut_spans(docs, spans, whole_characters=True, min_words=min_words)
    return cleaned.withColumns({"text": text, "removed_spans": result["spans"]})


def removal_counts() -> list[Column]:
    """Return ``n_removed`` (in bytes) and ``n_spans`` columns computed from ``removed_spans``."""
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed_spans", zero, lambda acc, span: acc + span.stop - span.start
    )
    return [
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
    ]
