"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per task, then aggregates the partial counts.
The model has a fixed number of buckets per language, so its size does not depend on the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when

from basketlake.functions.evaluation import evaluate_once
from basketlake.llm.arrays import (
    Batches,
    limit_batch_bytes,
    map_batches,
    lengths_to_offsets,
)
from basketlake.llm.documents import text_or_empty

UNDETERMINED = "und"

_MAX_MODEL_CELLS = 1 << 25
_CHARACTERS_PER_PASS = 1 << 16
_SPACE_CODE_POINT = ord(" ")
# All Unicode letters are in the first four planes.
_CODE_POINTS = 0x40000
# 2**32 divided by the golden ratio, adjusted to be odd.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramHasher:
    """Hashes the 1- to ``order``-grams of lowercased text, collapsing non-letters to one space."""

    def __init__(self, order: int, bucket_bits: int):
        self.n_buckets = 1 << bucket_bits
        self._order = order
        self._shift = np.uint32(32 - bucket_bits)
        characters = "".join(map(chr, range(_CODE_POINTS)))
        self._is_letter = np.zeros(_CODE_POINTS, bool)
        for match in regex.finditer(r"[\p{L}\p{M}]+", characters):
            self._is_letter[slice(*match.span())] = True

    def _code_points(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated code points and offsets, padded so no n-gram spans two texts."""
        padding = " " * self._order
        padded = [f"{padding}{text.lower()}{padding}" for text in texts]
        offsets = lengths_to_offsets([len(text) for text in padded])
        codes = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
        is_letter = self._is_letter.take(codes, mode="clip")
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:, None] + np.arange(-self._order, self._order)] = True
        indices = np.flatnonzero(keep_mask)
        return np.where(is_letter, codes, _SPACE_CODE_POINT)[
            indices
        ], indices.searchsorted(offsets)

    def sparse_rows(
        self, texts: list[str]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield CSR blocks (rows, row pointers, columns) that sum to the n-gram count matrix."""
        codes, offsets = self._code_points(texts)
        for start in range(0, offsets[-1], _CHARACTERS_PER_PASS):
            stop = min(start + _CHARACTERS_PER_PASS, offsets[-1])
            rows = slice(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
            )
            indptr = np.clip(offsets[rows.start : rows.stop + 1], start, stop) - start
            hashes = np.zeros(stop - start, np.uint32)
            for char_offset in range(self._order):
                hashes ^= hashes >> np.uint32(15)
                hashes += codes[start + char_offset : stop + char_offset]
                hashes *= _HASH_MULTIPLIER
                yield rows, indptr, (hashes >> self._shift).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, their log priors, and a log probability per language and bucket."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    order: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Rows are not deduplicated. If no rows qualify, the model has no languages. Raises ``ValueError``
    if the model would be too large to broadcast (over 256 languages with the default buckets).
    """
    hasher = NgramHasher(order, bucket_bits)
    examples = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    examples = examples.filter(col("lang").isNotNull())
    if examples.select("lang").distinct().count() * hasher.n_buckets > _MAX_MODEL_CELLS:
        raise ValueError("There are too many languages for this many buckets")

    def count_ngrams(batches: Batches) -> Batches:
        # The extra cell after the last bucket holds the document count.
        totals = defaultdict(lambda: np.zeros(hasher.n_buckets + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = (
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
                totals[language][-1] += len(texts)
                for _, _, buckets in hasher.sparse_rows(texts):
                    np.add.at(totals[language], buckets, 1)
        for language, cells in totals.items():
            nonzero = np.flatnonzero(cells)
            labels = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"lang": labels, "cell": nonzero, "n": cells[nonzero]}
            )

    with_letters = examples.filter(col("text").rlike(r"\p{L}"))
    partial_counts = map_batches(
        with_letters, count_ngrams, "lang string, cell long, n long"
    )
    cells = partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = cells["lang"].unique().sort()
    counts = np.zeros((len(languages), hasher.n_buckets + 1))
    counts[
        pc.index_in(cells["lang"], languages).to_numpy(), cells["cell"].to_numpy()
    ] = cells["n"]
    doc_counts = counts[:, -1]
    ngram_counts = counts[:, :-1] + smoothing
    return LanguageModel(
        hasher,
        languages.to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, both based only on ``text``.

    The score is the posterior after dividing the log odds by the square root of the n-gram count.
    N-grams overlap and are far from independent, so the unscaled posterior saturates at 1 even for
    bilingual text. Ties go to the language that sorts first. Text that is null or has no letters
    gets ``und`` and a score of 0, as does all text if the model has no languages.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    hasher = model.hasher
    languages = model.languages
    log_priors = model.log_priors
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_joint = np.tile(log_priors[:, None], len(texts))
        n_ngrams = np.zeros(len(texts))
        for rows, indptr, buckets in hasher.sparse_rows(texts.to_pylist()):
            n_ngrams[rows] += np.diff(indptr)
            for sums, weights in zip(log_joint, broadcast_weights.value):
                sums[rows] += np.add.reduceat(
                    weights.take(buckets, mode="clip"), indptr[:-1]
                )
        odds = np.exp((log_joint - log_joint.max(axis=0)) / np.sqrt(n_ngrams))
        label = pa.array(languages).take(log_joint.argmax(axis=0))
        score = 1 / odds.sum(axis=0)
        return pa.StructArray.from_arrays(
            [label, pa.array(score.round(9))], ["language", "score"]
        )

    limit_batch_bytes(docs.sparkSession)
    has_letter = text_or_empty().rlike(r"\p{L}")
    prediction = col("lang_pred")
    return docs.withColumn(
        "lang_pred", evaluate_once(predict(text_or_empty()))
    ).withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )
