"""Quality filtering by text statistics and robust outlier detection, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from basketlake.functions.evaluation import let
from basketlake.llm.documents import alias_columns, materialize, text_or_empty
from basketlake.llm.robust_covariance import fit_robust_models, squared_distance
from basketlake.operators.joins import lookup_join

GROUP_KEYS = ("lang", "source")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5

# The 99.99th percentile of the chi-squared distribution with six degrees of freedom.
_OUTLIER_DISTANCE = 27.856


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that occurs more than once."""

    def window_hash(first: Column) -> Column:
        return xxhash64(*(words[first + ahead] for ahead in range(_WINDOW_WORDS)))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                *(get(ordered, at + side)["hash"] for side in (-1, 1))
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def newly_covered(start: Column, at: Column) -> Column:
            return least(lit(_WINDOW_WORDS), start - get(starts, at - 1))

        return aggregate(
            transform(starts, newly_covered), lit(0), lambda n, more: n + more
        )

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, at: struct(h.alias("hash"), at.alias("start"))
        )
        in_repeats = let(let(sort_array(windows), repeated_starts), covered)
        return when(size(array_distinct(hashes)) < size(hashes), in_repeats).otherwise(
            0
        )

    hashes = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), window_hash)
    return when(size(words) > _WINDOW_WORDS, let(hashes, count)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of each row, with counts over its whole text.

    Words are separated by ASCII white space. The counts are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_capitals``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier line), ``n_stutters`` (words equal to the one before) and
    ``n_repeat_words``. All are 0 for a null or empty text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parts = {
        **{name: col(name).cast("string") for name in GROUP_KEYS},
        "text": text_or_empty(),
        "words": regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0),
        "lines": F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
        ),
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": size(
            F.filter(words, lambda word, at: word == get(words, at - 1))
        ),
    }
    as_long = [count.cast("long").alias(name) for name, count in counts.items()]
    return docs.select("doc_id", *alias_columns(parts)).select(
        "doc_id", *GROUP_KEYS, *as_long
    )


def _feature_specs() -> dict[str, tuple[Column, float]]:
    """Transformed statistics, each with the least standard deviation that a model assumes for it.

    Most clean texts have no symbol or repeat at all. Without that floor their covariance would be
    singular, and a single symbol would put a text infinitely far away.
    """

    def ratio(part: str, whole: str) -> Column:
        return try_divide(part, whole)

    return {
        "word_length": (log(ratio("word_chars", "n_words")), 0.12),
        "symbols": (sqrt(ratio("n_symbols", "word_chars")), 0.04),
        "capitals": (sqrt(ratio("n_capitals", "word_chars")), 0.06),
        "dup_lines": (log1p(ratio("n_dup_lines", "n_lines")), 0.08),
        "repeats": (log1p(ratio("n_repeat_words", "n_words")), 0.06),
        "stutters": (log1p(ratio("n_stutters", "n_words")), 0.04),
    }


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_squared_distance: float = _OUTLIER_DISTANCE,
) -> DataFrame:
    """Each row's ``text_statistics`` with ``base_failed``, a squared ``distance`` and ``kept``.

    A text fails the base rules if it has too few words, as null and empty ones do, or too many in
    repeats; it then has no distance. All others define a minimum-covariance-determinant model of
    their language and source, and are kept if their Mahalanobis distance from it is small enough.
    A null language or source is a group like any other. A repeated row counts and is returned as
    often as it occurs. A group of one or two texts, or of identical ones, has no outliers.
    """
    features = _feature_specs()
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < max(min_words, 1)) | too_repetitive
    statistics = materialize(text_statistics(docs), "statistics").withColumn(
        "base_failed", base_failed
    )
    points = statistics.withColumns(
        {name: value for name, (value, _) in features.items()}
    )
    floors = {name: floor for name, (_, floor) in features.items()}
    models = fit_robust_models(points.filter(~base_failed), GROUP_KEYS, floors)
    distance = when(~base_failed, F.round(squared_distance(list(features)), 6))
    judged = lookup_join(points, models, GROUP_KEYS, "left").withColumn(
        "distance", distance
    )
    kept = coalesce(col("distance") <= max_squared_distance, lit(False))
    return judged.select(*statistics.columns, "distance", kept.alias("kept"))
