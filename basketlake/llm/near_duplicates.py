"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them.

Two texts are connected by an edge if they share a sketch and meet the similarity threshold. Each
connected component is a duplicate class. The following steps avoid an all-pairs comparison within
each LSH bucket without capping bucket sizes:

1. Collapse exact duplicates into a single node.
2. Align each bucket's members only with its pivot, the most central member. This connects a cluster
   of near duplicates with one alignment per member.
3. Revisit buckets whose non-pivot members still span multiple components, since only those can
   change the result. Prune members with too many unique shingles to match anything, such as pages
   that only share boilerplate. Compare members outside the bucket's largest component with the rest
   in a tiled join using an exact bitmap bound, then align the few pairs that pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from basketlake.llm import order_minhash
from basketlake.llm.arrays import Batches, map_batches
from basketlake.llm.documents import (
    alias_columns,
    materialize,
    materialize_with_cleanup,
    text_or_empty,
)
from basketlake.llm.order_minhash import PARITY_WORDS, ROUNDING_TOLERANCE
from basketlake.operators.graph import connected_components
from basketlake.operators.joins import lookup_join, fan_out_join, semi_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Two texts share a given sketch with probability about ``similarity ** picks``. With the
    defaults, the false negative rate is 1 in 4,600 at a similarity of exactly 0.8, and 1 in
    26 million at 0.9. ``tile`` only affects task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 16
    picks: int = 4
    tile: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and at most at 1")

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle hashes of each text."""
        return [
            order_minhash.hash_shingles(text, self.shingle_words)
            for text in texts.to_pylist()
        ]

    def labelled(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the occurrence-labelled shingle hashes of each text."""
        return [
            order_minhash.label_occurrences(hashes) for hashes in self.shingles(texts)
        ]


def _identity_columns() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id").cast("long"),
        "fingerprint": unhex(md5(text_or_empty())),
    }


def _sketch_distinct_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its minimum document id and its sketches."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            sketches = [
                order_minhash.compute_sketches(labelled, config.sketches, config.picks)
                for labelled in config.labelled(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "sketches", pa.array(sketches)
            )

    schema = "doc_id long, fingerprint binary, sketches array<long>"
    sketched = map_batches(texts, sketch_batches, schema)
    nodes = sketched.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), first("sketches").alias("sketches")
    )
    # Sort so that node ids are deterministic across task retries.
    sorted_nodes = nodes.sortWithinPartitions("fingerprint")
    return sorted_nodes.withColumn("node", monotonically_increasing_id())


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` for every member of a multi-node bucket.

    The pivot is the member whose shared buckets have the largest combined size.
    """
    entries = nodes.select("node", explode("sketches").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    members = materialize(lookup_join(entries, shared_buckets, ["bucket"]), "members")
    centrality = members.groupBy("node").agg(F.sum("count").alias("mates"))
    pivot = max_by("node", struct("mates", "node")).alias("pivot")
    pivots = lookup_join(members, centrality, ["node"]).groupBy("bucket").agg(pivot)
    return lookup_join(members.drop("count"), pivots, ["bucket"])


def _build_profiles(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each node's ``text``, ``size`` in shingles and ``parity`` bitmap."""

    def profile_batches(batches: Batches) -> Batches:
        for batch in batches:
            labelled = config.labelled(batch["text"])
            with_size = batch.append_column(
                "size", pa.array(map(len, labelled), pa.int64())
            )
            yield with_size.append_column(
                "parity", pa.array(map(order_minhash.parity_bits, labelled))
            )

    distinct_texts = texts.select("fingerprint", "text").dropDuplicates(["fingerprint"])
    node_texts = distinct_texts.join(nodes, "fingerprint").select("node", "text")
    return map_batches(
        node_texts,
        profile_batches,
        "node long, text string, size long, parity array<long>",
    )


def _rename_for_endpoint(
    df: DataFrame, endpoint: str, join_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Rename ``node`` to ``endpoint`` and prefix other columns with it, except ``join_keys``."""
    renames = {
        name: f"{endpoint}_{name}" for name in df.columns if name not in join_keys
    }
    return df.withColumnsRenamed(renames | {"node": endpoint})


def _join_endpoints(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        pairs = lookup_join(
            pairs, _rename_for_endpoint(node_attributes, endpoint), [endpoint]
        )
    return pairs


def _could_align(threshold: float, *upper_bound_columns: str) -> Column:
    """Build a prefilter from the parity bitmaps and match count bounds, with no false negatives."""
    total_size = col("source_size") + col("target_size")
    min_matches = total_size * (threshold / (1 + threshold)) - ROUNDING_TOLERANCE
    hamming_distance = sum(
        bit_count(col("source_parity")[word].bitwiseXOR(col("target_parity")[word]))
        for word in range(PARITY_WORDS)
    )
    return (least(*upper_bound_columns) >= min_matches) & (
        (total_size - hamming_distance) / 2 >= min_matches
    )


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            endpoint_shingles = (
                config.shingles(batch[name]) for name in ("source_text", "target_text")
            )
            is_match = [
                order_minhash.meets_similarity_threshold(a, b, config.threshold)
                for a, b in zip(*endpoint_shingles)
            ]
            yield batch.select(["source", "target"]).filter(is_match)

    texts = _join_endpoints(
        pairs.select("source", "target"), profiles.select("node", "text")
    )
    return materialize(
        map_batches(texts, verify_batches, "source long, target long"), "links"
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = lookup_join(df, connected_components(edges), ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket size and largest component."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        count("*").alias("parts"),
        F.sum("count").alias("members"),
        max_by("component", struct("count", "component")).alias("largest"),
    )
    return lookup_join(
        members, bucket_stats.filter("parts > 1").drop("parts"), ["bucket"]
    )


def _filter_linkable_profiles(
    profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep profiles with enough shared shingles to reach the similarity threshold.

    The ``common`` column counts the shingles that also occur in at least one other profile.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            labelled = config.labelled(batch["text"])
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(hashes) for hashes in labelled]
            )
            yield pa.record_batch(
                {"node": nodes, "shingle": np.concatenate(labelled).view("i8")}
            )

    texts = profiles.select("node", "text")
    shingles = map_batches(texts, explode_shingles, "node long, shingle long")
    sole_node = when(count("*") == 1, F.min("node")).alias("node")
    unique_counts = (
        shingles.groupBy("shingle").agg(sole_node).dropna().groupBy("node").count()
    )
    shared_count = (col("size") - zeroifnull("count")).alias("common")
    with_counts = profiles.join(unique_counts, "node", "left").select(
        "node", "size", "parity", shared_count
    )
    return with_counts.filter(
        col("common") >= col("size") * config.threshold - ROUNDING_TOLERANCE
    )


def _find_remaining_candidates(
    members: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return same-bucket pairs from different components that pass the exact match count bounds."""
    unresolved = materialize(
        _filter_multi_component_buckets(members).select(members.columns), "undecided"
    )
    linkable = _filter_linkable_profiles(
        semi_join(profiles, unresolved, ["node"]), config
    )
    candidates = _filter_multi_component_buckets(
        materialize(lookup_join(unresolved, linkable, ["node"]), "hopeful")
    )
    n_tiles = ceil(col("members") / config.tile)
    node_tile = pmod(xxhash64("node"), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    node_columns = ("node", "component", "size", "common", "parity")
    tile_keys = ("bucket", "row", "column")
    outside_largest = candidates.filter("component != largest")
    sources = outside_largest.select(
        "bucket", node_tile.alias("row"), all_tiles.alias("column"), *node_columns
    )
    targets = candidates.select(
        "bucket", all_tiles.alias("row"), node_tile.alias("column"), *node_columns
    )
    tiled_pairs = fan_out_join(
        _rename_for_endpoint(sources, "source", tile_keys),
        _rename_for_endpoint(targets, "target", tile_keys),
        tile_keys,
    )
    pairs = tiled_pairs.filter(
        (col("source_component") != col("target_component"))
        & _could_align(config.threshold, "source_common", "target_common")
    )
    endpoints = least("source", "target"), greatest("source", "target")
    return pairs.select(*endpoints).toDF("source", "target").distinct()


def _compute_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each distinct text's ``fingerprint`` to the identity of its class ``representative``."""
    texts = docs.select(
        *alias_columns(_identity_columns()), text_or_empty().alias("text")
    )

    def build_classes() -> DataFrame:
        nodes = materialize(_sketch_distinct_texts(texts, config), "nodes")
        members = materialize(_find_bucket_members(nodes), "pivots")
        candidate_nodes = semi_join(
            nodes.select("node", "fingerprint"), members, ["node"]
        )
        profiles = materialize(
            _build_profiles(texts, candidate_nodes, config), "profiles"
        )

        non_pivots = members.filter("node != pivot")
        pivot_pairs = (
            non_pivots.select("node", "pivot").toDF("source", "target").distinct()
        )
        could_align = _could_align(config.threshold, "source_size", "target_size")
        candidate_pairs = _join_endpoints(pivot_pairs, profiles.drop("text")).filter(
            could_align
        )
        edges = _verify_pairs(candidate_pairs, profiles, config)

        member_components = materialize(
            _with_component(non_pivots.drop("pivot"), edges), "components"
        )
        remaining_pairs = _find_remaining_candidates(
            member_components, profiles, config
        )
        edges = edges.union(_verify_pairs(remaining_pairs, profiles, config))

        node_components = _with_component(nodes.drop("sketches"), edges)
        identity = struct(col("first_id").alias("doc_id"), "fingerprint")
        representative = min_by(identity, struct(isnull("first_id"), identity))
        representatives = node_components.groupBy("component").agg(
            representative.alias("representative")
        )
        return lookup_join(node_components, representatives, ["component"]).select(
            "fingerprint", "representative"
        )

    return materialize_with_cleanup(docs.sparkSession, "classes", build_classes)


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_representative`` for each document.

    The representative is the document with the smallest id, which is also the ``class_id``. Null
    ids sort last, and ties are broken by text fingerprint. Duplicate input rows are preserved.
    Matching ignores case and whitespace differences. Texts shorter than a shingle match only if
    their words are equal, and all null or blank texts form one class.
    """
    joined = lookup_join(
        docs.select(*alias_columns(_identity_columns())),
        _compute_duplicate_classes(docs, config),
        ["fingerprint"],
    )
    return joined.select(
        "doc_id",
        col("representative.doc_id").alias("class_id"),
        (struct("doc_id", "fingerprint") == col("representative")).alias(
            "is_representative"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified representative row per class from ``near_duplicate_classes``.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    identity = struct(*alias_columns(_identity_columns())).alias("representative")
    packed = docs.select(struct("*").alias("document"), identity)
    first_doc = min_by("document", to_json(col("document").dropFields("text")))
    deduplicated = packed.groupBy("representative").agg(first_doc.alias("document"))
    representatives = _compute_duplicate_classes(docs, config).filter(
        "fingerprint = representative.fingerprint"
    )
    return deduplicated.join(representatives, "representative", "left_semi").select(
        "document.*"
    )
