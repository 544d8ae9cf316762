"""Exact top-k inner product search, using one KD-tree per vector shard.

Vectors and queries are repartitioned round-robin into shards and blocks of bounded size. Each
query block first searches one primary shard. The k-th best scores from that pass are used as lower
bounds in all other shards, to prune the traversal and filter out rows that cannot make the top k.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
)

from basketlake.llm.arrays import Batches, map_batches
from basketlake.llm.documents import materialize
from basketlake.llm.kd_tree import NO_SCORE, KdTree
from basketlake.operators.joins import fan_out_join

_HITS_SCHEMA = "block int, slot long, query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if the
    vector is so large that its inner products could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Null, infinite and NaN components also fail this check.
    is_in_range = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 9e18
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_in_range)
    vector = transform(scaled, lambda x: floor(x)).alias("vector")
    return valid_df.select(col("vec_id").cast("long"), vector)


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _repartition_evenly(
    df: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    n_partitions = max(1, math.ceil(df.count() / rows_per_partition))
    return df.repartition(n_partitions), n_partitions


def _build_trees(shards: DataFrame, leaf_size: int) -> DataFrame:
    def build_tree(batches: Batches) -> Batches:
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            tree = KdTree.build(
                rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), leaf_size
            )
            shard = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch({"shard": shard, "tree": [tree.to_bytes()]})

    return map_batches(shards, build_tree, "shard int, tree binary")


def _search_trees(block_tree_pairs: DataFrame, k: int) -> DataFrame:
    """Search each ``tree`` with its paired block of ``queries`` and return the hits per query."""

    def search_tree(pair: pa.RecordBatch) -> pa.RecordBatch:
        tree = KdTree.from_bytes(pair["tree"][0].as_py())
        queries = pair["queries"].flatten()
        known_bounds = pair["floors"].flatten()
        query_ids = queries.field("vec_id").to_numpy()
        lower_bounds = np.full(len(queries), NO_SCORE)
        lower_bounds[known_bounds.field("slot").to_numpy()] = known_bounds.field(
            "floor"
        ).to_numpy()
        vectors = _to_padded_matrix(queries.field("vector"), tree.points.shape[1])
        scores, ids = tree.search(query_ids, vectors, lower_bounds, k)
        slots, _ = hit_indices = np.nonzero(scores != NO_SCORE)
        return pa.record_batch(
            {
                "block": pa.repeat(pair["block"][0], len(slots)),
                "slot": slots,
                "query_id": query_ids[slots],
                "vec_id": ids[hit_indices],
                "score": scores[hit_indices],
            }
        )

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from (search_tree(batch.slice(row, 1)) for row in range(len(batch)))

    return map_batches(block_tree_pairs, search_batches, _HITS_SCHEMA)


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be outputs of ``quantize``. Rows with the query's own id are excluded, and
    ties go to the smaller id. Queries are deduplicated, but candidates are not. Vectors of
    different lengths are zero-padded. With fewer than ``k`` candidates, all are returned.
    ``shard_rows``, ``block_rows`` and ``leaf_size`` do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shards, n_shards = _repartition_evenly(
        vectors.select("vec_id", "vector"), shard_rows
    )
    trees = materialize(_build_trees(shards, leaf_size), "trees")
    unique_queries, n_blocks = _repartition_evenly(
        queries.select("vec_id", "vector").distinct(), block_rows
    )
    query_list = collect_list(struct("vec_id", "vector")).alias("queries")
    queries_with_block = unique_queries.withColumn("block", spark_partition_id())
    blocks = materialize(queries_with_block.groupBy("block").agg(query_list), "blocks")

    def join_trees(blocks: DataFrame, is_primary: bool) -> DataFrame:
        def explode_join_key(df: DataFrame, key: str, count: int) -> DataFrame:
            exploded = df.withColumn(key, explode(sequence(lit(0), lit(count - 1))))
            return exploded.filter(
                (col("block") % n_shards == col("shard")) == is_primary
            )

        join_inputs = explode_join_key(blocks, "shard", n_shards), explode_join_key(
            trees, "block", n_blocks
        )
        return fan_out_join(*join_inputs, ["block", "shard"])

    no_bounds = lit(None).cast("array<struct<slot: long, floor: long>>")
    primary_hits = materialize(
        _search_trees(join_trees(blocks.withColumn("floors", no_bounds), True), k),
        "hits",
    )
    kth_score = when(F.count("*") == k, F.min("score")).alias("floor")
    query_bounds = primary_hits.groupBy("block", "slot").agg(kth_score).dropna()
    bound_list = collect_list(struct("slot", "floor")).alias("floors")
    block_bounds = query_bounds.groupBy("block").agg(bound_list)
    secondary_hits = _search_trees(
        join_trees(blocks.join(block_bounds, "block", "left"), False), k
    )
    rank_window = Window.partitionBy("block", "slot").orderBy(desc("score"), "vec_id")
    ranked = primary_hits.union(secondary_hits).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
