"""Exact substring deduplication: find all bytes covered by a long substring that occurs more than once.

A single suffix array would be many times larger than the corpus. Instead, suffixes are bucketed by
the anchor q-gram (minimizer) of their first window, so equal windows land in the same bucket.
Adjacent suffixes usually share an anchor and are shuffled together as one *segment* of text.

1. Shuffle only the anchors. A bucket whose anchor occurs once has no repeats and is pruned.
2. Fetch the segments of the remaining buckets and sort their suffixes bytewise using
   bucket-pointer refinement. Suffixes that still share a bucket at full depth are repeats.
3. Salt buckets that are too large for one sort into slices. Each slice emits a 128-bit fingerprint
   per distinct window, and windows whose fingerprint appears in multiple slices are also repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    first,
    pmod,
    struct,
    xxhash64,
)

from basketlake.llm.arrays import (
    Batches,
    byte_view,
    differs_from_previous,
    map_batches,
    concat_ranges,
)
from basketlake.llm.documents import (
    KEY,
    select_key_and_text,
    materialize,
    materialize_with_cleanup,
)
from basketlake.llm.excision import remove_text_spans
from basketlake.llm.suffix_sort import GRAM_BYTES, find_anchor_runs, sort_suffixes
from basketlake.operators.joins import lookup_join

_ANCHORS_SCHEMA = (
    "doc_id long, digest long, bucket long, start int, size int, anchors int"
)
_SEGMENTS_SCHEMA = (
    "doc_id long, digest long, bucket long, start int, slices int, content binary"
)
_FINDINGS_SCHEMA = "doc_id long, digest long, start int, stop int, fingerprint binary"

_WINDOWS_PER_SEGMENT = 4096
_BYTES_PER_SORT = 1 << 16


def _find_anchors(batches: Batches, length: int) -> Batches:
    """Yield each text's segments with their anchor occurrence count, capped at two."""
    for batch in batches:
        data, offsets = byte_view(batch["text"])
        if len(data) < length:
            continue
        run_starts, anchors, buckets = find_anchor_runs(data, length)
        window_stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        bucket_starts = run_starts[differs_from_previous(buckets)]
        bounds = np.unique(np.concatenate((bucket_starts, offsets, window_stops)))
        # Periodic text can keep the same anchor indefinitely, so cap the segment length.
        n_segments = -(np.diff(bounds) // -_WINDOWS_PER_SEGMENT)
        starts = (
            np.repeat(bounds[:-1], n_segments)
            + concat_ranges(0, n_segments) * _WINDOWS_PER_SEGMENT
        )
        stops = np.append(starts[1:], bounds[-1])
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts < window_stops[rows]
        starts, stops, rows = starts[in_bounds], stops[in_bounds], rows[in_bounds]
        first_run, last_run = run_starts.searchsorted([starts, stops - 1], "right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in KEY},
                "bucket": buckets[first_run],
                "start": (starts - offsets[rows]).astype(np.int32),
                "size": (stops - starts + length - 1).astype(np.int32),
                "anchors": (anchors[first_run] != anchors[last_run]).astype(np.int32)
                + 1,
            }
        )


def _find_candidate_segments(
    texts: DataFrame, length: int, slice_bytes: int
) -> DataFrame:
    segments = materialize(
        map_batches(texts, partial(_find_anchors, length=length), _ANCHORS_SCHEMA),
        "anchors",
    )
    n_slices = ceil(F.sum("size") / slice_bytes).cast("int").alias("slices")
    buckets = segments.groupBy("bucket").agg(
        F.sum("anchors").alias("anchors"), n_slices
    )
    candidate_buckets = buckets.filter("anchors > 1").drop("anchors")
    return lookup_join(segments.drop("anchors"), candidate_buckets, ["bucket"])


def _extract_segments(batches: Batches) -> Batches:
    for batch in batches:
        # Two copies of a duplicate row are enough to detect its repeats.
        copies = np.minimum(batch["copies"].to_numpy(), 2)
        batch = batch.take(np.repeat(np.arange(len(batch)), copies))
        rows, segments = (
            batch["wanted"].value_parent_indices(),
            batch["wanted"].flatten(),
        )
        data, offsets = byte_view(batch["text"])
        starts = offsets[rows.to_numpy()] + segments.field("start").to_numpy()
        stops = starts + segments.field("size").to_numpy()
        buffer = data.tobytes()
        contents = [
            buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        yield pa.record_batch(
            {
                **{name: batch["key"].field(name).take(rows) for name in KEY},
                **{
                    name: segments.field(name) for name in ("bucket", "start", "slices")
                },
                "content": pa.array(contents, pa.binary()),
            }
        )


def _fetch_segment_content(texts: DataFrame, segments: DataFrame) -> DataFrame:
    # The join key types must match, including nullability, or the texts are shuffled a second time.
    join_key = struct(*KEY).cast("struct<doc_id: long, digest: long>").alias("key")
    segment_set = collect_set(struct("bucket", "start", "size", "slices")).alias(
        "wanted"
    )
    distinct_texts = texts.groupBy(join_key).agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    texts_with_segments = distinct_texts.join(
        segments.groupBy(join_key).agg(segment_set), "key"
    )
    return map_batches(texts_with_segments, _extract_segments, _SEGMENTS_SCHEMA)


def _rebatch_for_sort(batches: Batches) -> Batches:
    """Regroup sorted segments into cache-sized batches. Only sliced buckets may span batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        is_sliced = pending["slices"].to_numpy() > 1
        bounds = np.flatnonzero(
            differs_from_previous(pending["bucket"].to_numpy()) | is_sliced
        )
        bounds = bounds[
            differs_from_previous(
                byte_view(pending["content"])[1][bounds] // _BYTES_PER_SORT
            )
        ]
        yield from (pending[start:stop] for start, stop in zip(bounds, bounds[1:]))
        pending = pending[bounds[-1] :]
    if pending is not None:
        yield pending


def _find_repeats_in_segments(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments' repeated spans, plus a fingerprint per distinct window in sliced buckets."""

    def build_findings(rows, starts, stops, fingerprints=None) -> pa.RecordBatch:
        segment_starts = segments["start"].to_numpy()[rows]
        return pa.record_batch(
            {
                **{name: segments[name].take(rows) for name in KEY},
                "start": (segment_starts + starts).astype(np.int32),
                "stop": (segment_starts + stops).astype(np.int32),
                "fingerprint": pa.array(
                    fingerprints or [None] * len(rows), pa.binary()
                ),
            }
        )

    # Duplicate segments are repeats in their entirety, so only the first copy needs sorting.
    contents = segments["content"].dictionary_encode()
    codes = contents.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    data, offsets = byte_view(contents.dictionary)
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    yield build_findings(duplicate_rows, 0, np.diff(offsets)[codes[duplicate_rows]])

    n_windows = np.diff(offsets) - length + 1
    windows = concat_ranges(offsets[:-1], n_windows)
    window_codes = np.repeat(np.arange(len(counts)), n_windows)
    pointers = sort_suffixes(data, length)[1][windows]
    repeats = np.flatnonzero(
        (np.bincount(pointers)[pointers] > 1) & (counts[window_codes] == 1)
    )
    is_run_start = differs_from_previous(windows[repeats] - np.arange(len(repeats)))
    run_starts = repeats[is_run_start]
    run_ends = repeats[np.roll(is_run_start, -1)]
    local_starts = windows - offsets[window_codes]
    yield build_findings(
        first_rows[window_codes[run_starts]],
        local_starts[run_starts],
        local_starts[run_ends] + length,
    )

    sliced_indices = np.flatnonzero(
        (segments["slices"].to_numpy() > 1)[first_rows][window_codes]
    )
    distinct_indices = sliced_indices[
        np.unique(pointers[sliced_indices], return_index=True)[1]
    ]
    buffer = data.tobytes()
    fingerprints = [
        xxhash.xxh3_128_digest(buffer[pos : pos + length])
        for pos in windows[distinct_indices].tolist()
    ]
    starts = local_starts[distinct_indices]
    yield build_findings(
        first_rows[window_codes[distinct_indices]],
        starts,
        starts + length,
        fingerprints,
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 200, slice_bytes: int = 1 << 20
) -> DataFrame:
    """Return byte spans covering every ``length``-byte substring that occurs more than once.

    Each row has ``KEY`` and the UTF-8 byte offsets ``start`` and ``stop``. Spans may overlap. All
    occurrences count, including the first, overlapping ones, and those in the same document.
    Matches never cross document boundaries. Duplicate rows count as repeats; null, empty and short
    texts have no spans. ``slice_bytes`` limits the input size per sort and does not affect the result.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"Repeats must be at least {GRAM_BYTES} bytes long")
    spark = docs.sparkSession
    texts = select_key_and_text(docs)

    def find_partition_repeats(batches: Batches) -> Batches:
        for segments in _rebatch_for_sort(batches):
            yield pa.concat_batches(_find_repeats_in_segments(segments, length))

    def compute_spans() -> DataFrame:
        find_candidates = partial(_find_candidate_segments, texts, length, slice_bytes)
        segments = _fetch_segment_content(
            texts, materialize_with_cleanup(spark, "segments", find_candidates)
        )
        salt = pmod(xxhash64(*KEY, "start"), "slices")
        bucketed = segments.repartition("bucket", salt).sortWithinPartitions("bucket")
        findings = materialize(
            map_batches(bucketed, find_partition_repeats, _FINDINGS_SCHEMA), "findings"
        )
        windows = findings.filter(col("fingerprint").isNotNull())
        duplicate_fingerprints = (
            windows.groupBy("fingerprint").count().filter("count > 1")
        )
        cross_slice_repeats = lookup_join(
            windows, duplicate_fingerprints, ["fingerprint"], "left_semi"
        )
        spans = findings.filter(col("fingerprint").isNull()).unionByName(
            cross_slice_repeats
        )
        return spans.drop("fingerprint")

    return materialize_with_cleanup(spark, "spans", compute_spans)


def remove_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``; see ``remove_text_spans``."""
    return remove_text_spans(docs, find_repeated_spans(docs, length))
