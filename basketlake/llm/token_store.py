"""Store a tokenized corpus as compressed wavelet matrices that support reads, counts and searches.

A store is a directory with ``shards/*.wm`` and a Parquet ``manifest`` listing them. Each task
attempt writes to unique file names, and a file belongs to the store only once Spark commits the
manifest. Output from failed or duplicate attempts is therefore never visible to readers.

A shard file is little-endian: the magic ``BLWM0001``, three 64-bit counts (documents, tokens,
distinct tokens), then one Zstandard frame with a checksum. The frame holds each document's id
(int64) and token count (int64), the bit planes (uint64), the alphabet (uint32), and a one-byte
null flag per document id.
"""

import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, spark_partition_id

from basketlake.llm.arrays import Batches, binary_array, map_batches, lengths_to_offsets
from basketlake.llm.documents import select_key_and_text, materialize
from basketlake.llm.tokens import ID_TYPE, Encoder, BroadcastEncoder
from basketlake.llm.wavelet import WORD_TYPE, WaveletMatrix, words_per_plane
from basketlake.session import get_shuffle_partitions, create_small_dataframe
from basketlake.sources import filesystem
from basketlake.sources.foreign_files import resolve_arrow_path

_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_MAGIC = b"BLWM0001"
_HEADER_FORMAT = "<8sQQQ"
_DOCUMENTS_PER_BATCH = 512


class Shard(NamedTuple):
    """The ids, token offsets and tokens of a range of consecutive documents."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.offsets).astype("<i8"),
            self.tokens.words.ravel(),
            self.tokens.alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        counts = len(self.doc_ids), self.tokens.length, len(self.tokens.alphabet)
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return struct.pack(_HEADER_FORMAT, _MAGIC, *counts) + compressor.compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard from the contents of a shard file."""
        magic, n_docs, n_tokens, n_symbols = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError("This is not a shard of a token store")
        reader = pa.BufferReader(
            zstandard.decompress(content[struct.calcsize(_HEADER_FORMAT) :])
        )

        def read_section(dtype, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
            )

        doc_ids = read_section("<i8", n_docs)
        lengths = read_section("<i8", n_docs)
        words = read_section(
            WORD_TYPE, (n_symbols - 1).bit_length() * words_per_plane(n_tokens)
        )
        tokens = WaveletMatrix(read_section(ID_TYPE, n_symbols), words, n_tokens)
        return cls(
            pa.array(doc_ids, mask=read_section(bool, n_docs)),
            lengths_to_offsets(lengths),
            tokens,
        )


def _build_shards(
    batches: Batches, encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Pack whole documents into shards, flushing each once it has at least ``shard_tokens`` tokens."""

    def flush_shard(documents: list[tuple]) -> Shard:
        doc_ids, ids = zip(*documents)
        documents.clear()
        offsets, ids = lengths_to_offsets(
            [len(doc_tokens) for doc_tokens in ids]
        ), np.concatenate(ids)
        return Shard(pa.array(doc_ids, pa.int64()), offsets, WaveletMatrix.build(ids))

    pending_docs, n_tokens = [], 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"], end_id)
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            pending_docs.append((doc_id, ids[start:stop]))
            n_tokens += stop - start
            if n_tokens >= shard_tokens:
                yield flush_shard(pending_docs)
                n_tokens = 0
    if pending_docs:
        yield flush_shard(pending_docs)


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int = 1,
    shard_tokens: int = 1 << 22,
) -> "TokenStore":
    """Tokenize the texts, append ``end_id`` to each, and write a new store ordered by ``doc_id``.

    A null or empty text is stored as ``end_id`` alone. Null ids sort last, ties are broken by text
    hash, and duplicate rows are preserved. Documents are never split across shards. ``location``
    must be empty and on a file system accessible to both Spark and Arrow (shared disk, HDFS, S3,
    GCS or Azure).
    """
    spark = docs.sparkSession
    if filesystem.list_names(spark, location):
        raise FileExistsError(f"{location} is not empty")
    store = TokenStore(spark, location)
    shards_uri = store.shards_uri
    encoder = BroadcastEncoder(spark, tokenizer_path)

    def write_shards(batches: Batches) -> Batches:
        fs, shards_dir = resolve_arrow_path(shards_uri)
        fs.create_dir(shards_dir)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        start = 0
        for shard_index, shard in enumerate(
            _build_shards(batches, encoder.get(), end_id, shard_tokens)
        ):
            name = f"{partition_id:06d}-{shard_index:04d}-{attempt_id}.wm"
            with fs.open_output_stream(f"{shards_dir}/{name}") as file:
                file.write(shard.to_bytes())
            entry = {
                "part": partition_id,
                "file": name,
                "start": start,
                "n_tokens": shard.tokens.length,
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += shard.tokens.length

    # Use the input partition id as the last sort key so large groups of identical rows can be split.
    sort_keys = asc_nulls_last("doc_id"), "digest", "origin"
    sorted_docs = (
        select_key_and_text(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    entries = map_batches(sorted_docs, write_shards, f"part long, {_MANIFEST_SCHEMA}")
    _with_global_starts(materialize(entries, "shards")).write.parquet(
        store.manifest_uri
    )
    return store


def _with_global_starts(entries: DataFrame) -> DataFrame:
    """Convert partition-local token offsets to global ones, collecting only one total per partition."""
    totals = sorted(entries.groupBy("part").sum("n_tokens").collect())
    offsets = lengths_to_offsets([n_tokens for _, n_tokens in totals]).tolist()
    rows = zip([partition_id for partition_id, _ in totals], offsets)
    partition_offsets = create_small_dataframe(
        entries.sparkSession, rows, "part long, before long"
    )
    global_start = (col("before") + col("start")).alias("start")
    return entries.join(broadcast(partition_offsets), "part").select(
        "file", global_start, "n_tokens"
    )


class TokenStore:
    """Query interface for a store. ``position`` and ``start`` are 0-based global token offsets."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.shards_uri = filesystem.qualify_path(spark, f"{location}/shards")
        self.manifest_uri = f"{location}/manifest"

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` and ``n_tokens``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_uri)

    def _per_shard(
        self,
        entries: DataFrame,
        query: Callable[[Shard, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        shards_uri = self.shards_uri

        def query_shards(batches: Batches) -> Batches:
            fs, shards_dir = resolve_arrow_path(shards_uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{shards_dir}/{entry['file']}") as file:
                    shard = Shard.from_bytes(file.read())
                yield from map(pa.record_batch, query(shard, entry["start"]))

        return map_batches(
            entries.repartition(get_shuffle_partitions(self.spark)),
            query_shards,
            schema,
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            ids = shard.tokens.decode()
            for batch_start in range(0, len(shard.doc_ids), _DOCUMENTS_PER_BATCH):
                bounds = shard.offsets[
                    batch_start : batch_start + _DOCUMENTS_PER_BATCH + 1
                ]
                yield {
                    "doc_id": shard.doc_ids.slice(batch_start, _DOCUMENTS_PER_BATCH),
                    "start": shard_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": binary_array(
                        ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                    ),
                }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._per_shard(self.manifest(), decode_documents, schema)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, stop)``, reading only overlapping shards."""

        def read_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
            requested_positions = np.arange(
                max(start, shard_start), min(stop, shard_start + shard.tokens.length)
            )
            for positions in np.array_split(
                requested_positions, len(requested_positions) // 65_536 + 1
            ):
                token_ids = shard.tokens.access(positions - shard_start)
                yield {"position": positions, "token_id": token_ids.astype(np.int64)}

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        entries = self.manifest().filter(overlaps)
        return self._per_shard(entries, read_tokens, "position long, token_id long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, using two rank queries per bit plane and shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _shard_start: int) -> Iterator[dict]:
            token_counts = np.array(
                [shard.tokens.count(token_id) for token_id in unique_ids], np.int64
            )
            yield {"token_id": unique_ids, "occurrences": token_counts}

        shard_counts = self._per_shard(
            self.manifest(), count_tokens, "token_id long, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and ``offset`` in that document."""

        def locate_token(shard: Shard, shard_start: int) -> Iterator[dict]:
            for positions in shard.tokens.occurrences(token_id):
                doc_indices = shard.offsets.searchsorted(positions, "right") - 1
                yield {
                    "position": shard_start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.offsets[doc_indices],
                }

        return self._per_shard(
            self.manifest(), locate_token, "position long, doc_id long, offset long"
        )
