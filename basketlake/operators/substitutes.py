"""Approximate nearest-neighbor search over index weights, using cosine similarity.

A first pass scores a few likely candidates per index. This resolves dense clusters, such as a
large group of identical indexes, in linear time. An exact second pass then searches only for
neighbors that would improve on the initial match by more than the tolerance, so the error bound
is guaranteed rather than probabilistic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    desc,
    explode,
    getbit,
    greatest,
    least,
    lit,
    sqrt,
    when,
    xxhash64,
)

from basketlake.operators.joins import lookup_join
from basketlake.operators.overlap import (
    PAIR_KEYS,
    candidate_pairs,
    shared_members,
    ticker_bit,
    with_remainder,
)
from basketlake.operators.positions import latest_snapshots, positions
from basketlake.operators.ranking import get_top_n_per_group
from basketlake.schemas import INDEX, SERIES_KEYS, TICKER, WEIGHT
from basketlake.session import materialize

_SIGNATURE_LENGTHS = (8, 16, 24, 32)
_FLOAT_SLACK = 1e-9


def find_nearest_indexes(
    history: DataFrame,
    min_similarity: float = 0.9,
    guarantee_threshold: float = 0.95,
    tolerance: float = 0.03,
) -> DataFrame:
    """Return at most one neighbor per index, with an exact similarity of at least ``min_similarity``.

    If the true nearest neighbor reaches ``guarantee_threshold``, the returned similarity is
    within ``tolerance`` of the optimum.
    """
    vectors = with_remainder(_build_unit_vectors(history), col("share") ** 2)
    candidates = _find_lsh_candidates(vectors).union(
        _find_dominant_ticker_candidates(vectors)
    )
    initial_matches = materialize(
        _select_best_matches(_scored(candidates.distinct(), vectors)), "first-finds"
    )
    extra_candidates = _find_improvement_candidates(
        vectors, initial_matches, guarantee_threshold, tolerance
    )
    best_matches = _select_best_matches(
        initial_matches.union(_scored(extra_candidates, vectors))
    )
    return best_matches.filter(col("similarity") >= min_similarity).toDF(
        INDEX, "nearest_index", "similarity"
    )


def _build_unit_vectors(history: DataFrame) -> DataFrame:
    holdings = history.filter(col(TICKER).isNotNull() & (col(WEIGHT) > 0))
    weights = materialize(
        positions(latest_snapshots(holdings)).select(*SERIES_KEYS, "weight"), "weights"
    )
    norms = weights.groupBy(INDEX).agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    normalized_weight = (col("weight") / col("length")).alias("share")
    return lookup_join(weights, norms, [INDEX]).select(*SERIES_KEYS, normalized_weight)


def _find_improvement_candidates(
    vectors: DataFrame, initial_matches: DataFrame, threshold: float, tolerance: float
) -> DataFrame:
    """Find all pairs that could reach ``threshold`` and improve on the initial match by ``tolerance``.

    Two rules prune the search. First, a pair's squared similarity is at most the product of the
    two remainders (squared suffix norms) at their first shared ticker. Second, if an index cannot
    reach ``threshold`` without a ticker, that ticker is required and any match must also hold it.
    """
    min_squared_similarity = threshold**2 - _FLOAT_SLACK
    is_required = 1 - col("share") ** 2 < min_squared_similarity
    bitmasks = vectors.groupBy(INDEX).agg(
        bit_or(ticker_bit()).alias("held"),
        bit_or(when(is_required, ticker_bit()).otherwise(0)).alias("vital"),
    )
    prefixes = lookup_join(
        vectors.filter(col("remainder") >= min_squared_similarity), bitmasks, [INDEX]
    )
    max_remainders = vectors.groupBy(TICKER).agg(F.max("remainder").alias("best_offer"))
    initial_scores = initial_matches.select(
        col(PAIR_KEYS[0]).alias(INDEX), "similarity"
    )
    improvement_bound = (col("similarity") + tolerance) ** 2 - _FLOAT_SLACK
    query_prefixes = (
        lookup_join(
            lookup_join(prefixes, max_remainders, [TICKER]),
            initial_scores,
            [INDEX],
            "left",
        )
        .withColumn("needed", greatest(improvement_bound, lit(min_squared_similarity)))
        .filter(col("remainder") * col("best_offer") >= col("needed"))
    )

    def has_required_tickers(side: str, other_side: str) -> Column:
        return col(f"held_{side}").bitwiseAND(col(f"vital_{other_side}")) == col(
            f"vital_{other_side}"
        )

    meets_bound = col("remainder_a") * col("remainder_b") >= col("needed_a")
    is_candidate = (
        meets_bound & has_required_tickers("a", "b") & has_required_tickers("b", "a")
    )
    return candidate_pairs(query_prefixes, prefixes, is_candidate)


def _find_lsh_candidates(vectors: DataFrame) -> DataFrame:
    """Pair each index with one candidate per bucket, using random-hyperplane LSH (SimHash)."""

    def compute_signature_bit(plane: int) -> Column:
        sign = 2 * getbit(xxhash64(TICKER), lit(plane)) - 1
        return when(F.sum(col("share") * sign) > 0, 1 << plane).otherwise(0)

    signature = sum(
        compute_signature_bit(plane).cast("long")
        for plane in range(max(_SIGNATURE_LENGTHS))
    )
    bucket_keys = [
        array(lit(bits), col("signature") % 2**bits) for bits in _SIGNATURE_LENGTHS
    ]
    bucketed = (
        vectors.groupBy(INDEX)
        .agg(signature.alias("signature"))
        .select(INDEX, explode(array(*bucket_keys)).alias("bucket"))
    )
    bucket_bounds = bucketed.groupBy("bucket").agg(
        F.min(INDEX).alias("first"), F.max(INDEX).alias("last")
    )
    candidate = when(col(INDEX) == col("first"), col("last")).otherwise(col("first"))
    return (
        lookup_join(bucketed, bucket_bounds, ["bucket"])
        .select(INDEX, candidate)
        .toDF(*PAIR_KEYS)
    )


def _find_dominant_ticker_candidates(vectors: DataFrame) -> DataFrame:
    """Pair each index that has a dominant ticker with the two indexes most concentrated in it."""
    dominant_holdings = vectors.filter(col("share") ** 2 > 0.5)
    top_indexes = get_top_n_per_group(
        dominant_holdings, [TICKER], [desc("share"), INDEX], 2
    )
    candidates = top_indexes.select(TICKER, col(INDEX).alias("partner"))
    return (
        lookup_join(dominant_holdings, candidates, [TICKER])
        .select(INDEX, "partner")
        .toDF(*PAIR_KEYS)
    )


def _scored(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    # Sum as decimals so that the result is order-independent and identical candidates always tie.
    cosine = F.sum((col("share_a") * col("share_b")).cast("decimal(18,17)")).cast(
        "double"
    )
    non_self_pairs = pairs.filter(col(PAIR_KEYS[0]) != col(PAIR_KEYS[1]))
    shared = shared_members(non_self_pairs, vectors.select(*SERIES_KEYS, "share"))
    return shared.groupBy(*PAIR_KEYS).agg(least(cosine, lit(1.0)).alias("similarity"))


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    ranked = get_top_n_per_group(
        scored_pairs, [PAIR_KEYS[0]], [desc("similarity"), PAIR_KEYS[1]], 1
    )
    return ranked.drop("ranking")
