"""Find pairs and families of indexes whose latest memberships are nearly identical.

Similar indexes of equal size that differ at most in tickers no other index holds are treated as
duplicates, since they have the same similarity to every other index. They are deduplicated to one
representative before comparison, so a large group of them costs no more than a single index.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from basketlake.operators.graph import distances_to_smallest
from basketlake.operators.joins import lookup_join, fan_out_join
from basketlake.operators.overlap import (
    PAIR_KEYS,
    candidate_pairs,
    shared_members,
    ticker_bit,
    with_remainder,
)
from basketlake.operators.positions import latest_snapshots
from basketlake.schemas import INDEX, SERIES_KEYS, TICKER
from basketlake.session import materialize

MIN_SIMILARITY = Fraction(4, 5)

_COPIES_PER_BLOCK = 500


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet a Jaccard similarity threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _distinct_memberships(
    history: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each index with its ``representative``, and the members of the representatives."""
    latest = latest_snapshots(history.filter(col(TICKER).isNotNull()))
    members = materialize(latest.select(*SERIES_KEYS).distinct(), "members")
    tickers = members.groupBy(TICKER).agg((count("*") > 1).alias("is_common"))
    # Two independent 64-bit hashes, summed so that the order of the members does not matter.
    hashes = [xxhash64(lit(seed), TICKER).cast("decimal(20,0)") for seed in (1, 2)]
    size = count("*")
    common_count = count_if("is_common")
    fingerprints = (
        lookup_join(members, tickers, [TICKER])
        .groupBy(INDEX)
        .agg(
            size.alias("size"),
            common_count.alias("common"),
            bit_xor(ticker_bit()).alias("bits"),
            struct(
                *(F.sum(when(col("is_common"), hash_col)) for hash_col in hashes)
            ).alias("hash"),
            when(
                ~_meets_jaccard_threshold(common_count, 2 * size, threshold), col(INDEX)
            ).alias("loner"),
        )
    )
    dedup_keys = ["size", "hash", "loner"]
    groups = fingerprints.groupBy(*dedup_keys).agg(
        F.min(INDEX).alias("representative"), count("*").alias("copies")
    )
    indexes = materialize(
        lookup_join(fingerprints, groups, dedup_keys).drop("hash", "loner"), "indexes"
    )
    representatives = indexes.filter(col(INDEX) == col("representative"))
    return indexes, lookup_join(
        members, representatives.drop("representative"), [INDEX]
    )


def _find_similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of representatives that meet the Jaccard similarity threshold."""
    members = with_remainder(members, lit(1))
    remainder = col("remainder")
    size = col("size")
    # Prefix filter: at best, a larger match has the same size and a smaller one is the remainder.
    smaller_prefixes = members.filter(
        _meets_jaccard_threshold(remainder, 2 * size, threshold)
    )
    larger_prefixes = members.filter(
        _meets_jaccard_threshold(remainder, size + remainder, threshold)
    )

    size_sum = col("size_a") + col("size_b")
    # Each differing signature bit implies at least one ticker held by only one of the two indexes.
    hamming_distance = bit_count(col("bits_a").bitwiseXOR(col("bits_b")))
    max_overlap = least(
        "remainder_a", "remainder_b", floor((size_sum - hamming_distance) / 2)
    )
    is_ordered = struct("size_a", PAIR_KEYS[0]) < struct("size_b", PAIR_KEYS[1])
    is_candidate = is_ordered & _meets_jaccard_threshold(
        max_overlap, size_sum, threshold
    )
    candidates = candidate_pairs(smaller_prefixes, larger_prefixes, is_candidate)
    return (
        shared_members(candidates, members.select(*SERIES_KEYS, "size", "copies"))
        .withColumnsRenamed(dict(zip(PAIR_KEYS, ("source", "target"))))
        .groupBy("source", "target", "copies_a", "copies_b")
        .agg(count("*").alias("shared_count"), F.max(size_sum).alias("both_sizes"))
        .filter(
            _meets_jaccard_threshold(col("shared_count"), col("both_sizes"), threshold)
        )
    )


def _expand_links_to_duplicates(links: DataFrame, indexes: DataFrame) -> DataFrame:
    """Expand each link to all pairs of source duplicate (``one``) and target duplicate (``other``).

    Duplicates are hashed into blocks, and each pair of blocks is joined within a single task.
    """

    def explode_block_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), floor(col(count_col) / _COPIES_PER_BLOCK)))

    tiles = links.withColumn("source_block", explode_block_ids("copies_a"))
    tiles = materialize(
        tiles.withColumn("target_block", explode_block_ids("copies_b")), "tiles"
    )
    block_id = pmod(xxhash64(INDEX), floor(col("copies") / _COPIES_PER_BLOCK) + 1)
    duplicates = indexes.select("representative", block_id, INDEX)
    source_keys = ("source", "source_block")
    target_keys = ("target", "target_block")
    sources = lookup_join(tiles, duplicates.toDF(*source_keys, "one"), source_keys)
    targets = lookup_join(
        tiles.select(*source_keys, *target_keys),
        duplicates.toDF(*target_keys, "other"),
        target_keys,
    )
    return fan_out_join(sources, targets, [*source_keys, *target_keys])


def similar_indexes(
    history: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all index pairs whose tickers have a Jaccard similarity of at least ``min_similarity``."""
    indexes, members = _distinct_memberships(history, min_similarity)
    duplicate_groups = indexes.filter(
        (col(INDEX) == col("representative")) & (col("copies") > 1)
    )
    self_links = duplicate_groups.select(
        INDEX, INDEX, "copies", "copies", "common", 2 * col("size")
    )
    union_count = col("both_sizes") - col("shared_count")
    return (
        _expand_links_to_duplicates(
            _find_similar_pairs(members, min_similarity).union(self_links), indexes
        )
        .filter((col("source") != col("target")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("index_a"),
            greatest("one", "other").alias("index_b"),
            "shared_count",
            union_count.alias("union_count"),
            (col("shared_count") / union_count).alias("similarity"),
        )
    )


def index_families(
    history: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return each index's family and its distance from the family's smallest index code.

    A family is a connected component of the similarity graph.
    """
    indexes, members = _distinct_memberships(history, min_similarity)
    distances = distances_to_smallest(_find_similar_pairs(members, min_similarity))
    assignments = lookup_join(
        indexes,
        distances.withColumnRenamed("node", "representative"),
        ["representative"],
        "left",
    ).withColumn("family_code", coalesce("smallest", "representative"))
    family_sizes = assignments.groupBy("family_code").agg(
        count("*").alias("family_size")
    )
    # A duplicate of the family's root index is one link away from it.
    min_distance = (col(INDEX) != col("family_code")).cast("int")
    return lookup_join(assignments, family_sizes, ["family_code"]).select(
        INDEX,
        "family_code",
        "family_size",
        greatest("distance", min_distance).alias("link_distance"),
    )
