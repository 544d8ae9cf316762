"""Mix sources to target weights with Poisson resampling, using only built-in Spark functions.

A source's sampling *rate* is the expected number of copies of each document needed to reach its
target share of the output. Each document draws a Poisson count with that mean by evaluating the
inverse CDF at the document's hash. This needs no ranking within a source, so large sources add no
overhead, and the counts are deterministic across runs and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from basketlake.llm.documents import (
    alias_columns,
    unpack_doc_columns,
    materialize,
    text_or_empty,
)
from basketlake.operators.joins import lookup_join
from basketlake.session import get_shuffle_partitions

_COPIES_PER_ROW = 1024
_UNIFORM_BITS = 53


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's ``size`` in characters, target ``weight`` and sampling ``rate``.

    ``weights`` are relative. Unlisted sources get zero weight, and sources with no documents are
    ignored. By default, a source is weighted by ``size ** smoothing``, which upsamples small
    sources. The expected output size is ``epochs`` times the input size. A null ``source`` forms
    its own group, and null or empty text counts as one character.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative")
    source = col("source").cast("string")
    size = F.sum(greatest(length(text_or_empty()), lit(1))).alias("size")
    if weights is None:
        raw_weight = F.pow("size", smoothing)
    else:
        weight_cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        raw_weight = coalesce(*weight_cases, lit(0.0))
    sizes = materialize(docs.groupBy(source.alias("source")).agg(size), "sizes")
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(raw_weight)).first()
    weight = raw_weight / total_weight if total_weight else lit(0.0)
    rate = weight * (epochs * (total_size or 0)) / col("size")
    return sizes.withColumns({"weight": weight, "rate": rate})


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, evaluated at counts ``lowest``, ``lowest + 1``, and so on.

    The table covers every count reachable by a 53-bit uniform draw. Each PMF term is the previous
    term times ``rate / count``. Starting near the mean and normalising avoids underflow at large
    rates.
    """
    rate, count = col("rate"), col("count")
    half_width = 9 * sqrt(rate) + 20
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = explode(sequence(min_count, ceil(rate + half_width))).alias("count")
    terms = rates.filter(rate > 0).select("source", "rate", counts)
    cumulative_window = Window.partitionBy("source").orderBy("count")
    log_ratio = when(count > 0, log(rate / count)).otherwise(0.0)
    terms = terms.withColumn("term", exp(F.sum(log_ratio).over(cumulative_window)))
    terms = terms.withColumn("mass", F.sum("term").over(cumulative_window))
    cumulative_prob = col("mass") / F.max("mass").over(Window.partitionBy("source"))
    cdf = sort_array(collect_list("share")).alias("at_most")
    by_source = terms.withColumn("share", cumulative_prob).groupBy("source")
    return by_source.agg(F.min("count").alias("lowest"), cdf)


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-resample documents at their source's ``rate`` and shuffle the result globally.

    Adds a zero-based ``copy`` index and the ``shuffle_key`` used to sort across partitions.
    Documents whose source has no positive rate are dropped. The count depends on ``seed`` and on
    the id, source and text, any of which may be null, so duplicate rows get the same count.
    """
    cdfs = materialize(_build_poisson_cdfs(rates), "distributions")
    source = col("source").cast("string")
    doc_hash = xxhash64(lit(seed), col("doc_id").cast("long"), source, text_or_empty())
    packed = docs.select(
        *alias_columns({"document": struct("*"), "source": source, "draw": doc_hash})
    )
    uniform = shiftrightunsigned("draw", 64 - _UNIFORM_BITS) / float(1 << _UNIFORM_BITS)
    count = col("lowest") + F.size(F.filter("at_most", lambda prob: prob <= uniform))
    sampled = (
        lookup_join(packed, cdfs, ["source"])
        .withColumn("count", count)
        .filter("count > 0")
    )

    chunk_starts = explode(sequence(lit(0), col("count") - 1, lit(_COPIES_PER_ROW)))
    chunks = sampled.select("document", "draw", "count", chunk_starts.alias("first"))
    if not rates.filter(col("rate") > _COPIES_PER_ROW).isEmpty():
        # Avoid skew: a small, heavily weighted source produces too many copies for one task.
        chunks = chunks.repartition(
            get_shuffle_partitions(docs.sparkSession), "draw", "first"
        )
    chunk_end = least(col("first") + _COPIES_PER_ROW, "count") - 1
    copies = chunks.select(
        "document", "draw", explode(sequence("first", chunk_end)).alias("copy")
    )

    # Break ties by input partition id so large groups of identical rows can span partitions.
    sort_keys = {
        "shuffle_key": xxhash64("draw", "copy"),
        "origin": spark_partition_id(),
    }
    shuffled = copies.select("document", "copy", *alias_columns(sort_keys)).orderBy(
        *sort_keys
    )
    added_columns = ["copy", "shuffle_key"]
    return shuffled.select(
        *unpack_doc_columns(docs, "document", added_columns), *added_columns
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample sources to their target weights; see ``compute_source_rates`` and ``replicate``."""
    return replicate(docs, compute_source_rates(docs, weights, smoothing, epochs), seed)
