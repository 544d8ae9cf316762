"""Connected components and shortest-path distances over ``source``/``target`` edge lists.

Edges are loaded into a single task only after a count confirms that they fit. Otherwise, neighbours
are aggregated and joined, so high-degree nodes are not a bottleneck. Each iteration is materialized
to shared storage, which truncates the query plan and tolerates executor loss.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from basketlake.operators.joins import lookup_join, anti_join
from basketlake.session import materialize, register_module_by_value

register_module_by_value(__name__)

_EDGES_PER_TASK = 500_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return (
        edges.filter(col("source") != col("target")).select(both_directions).distinct()
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` in ``mapping``, if it has one."""
    joined = lookup_join(df, mapping.toDF(column, "_into"), [column], "left")
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with its connected ``component``.

    Uses randomized contraction: each iteration maps every node to the first of itself and its
    neighbours in a new pseudo-random order. On average this removes at least a quarter of the nodes
    of any graph (Bögeholz, Brand and Todor, "In-database connected component analysis").
    Once at most ``edges_per_task`` edges remain, a single task finishes with union-find.
    """
    edges = materialize(_symmetrize_edges(edges), "edges")
    mappings = []
    num_edges = math.inf
    while num_edges > edges_per_task:
        min_priority = least(
            _node_priority("source", len(mappings)),
            _node_priority("target", len(mappings)),
        )
        mapping = edges.groupBy(col("source").alias("node")).agg(
            F.min(min_priority)["node"].alias("component")
        )
        mappings.append(materialize(mapping, "merges"))
        contracted = _relabel(
            _relabel(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        remaining_edges = contracted.filter(col("source") != col("target")).distinct()
        edges = materialize(remaining_edges, "edges")
        num_edges = edges.count()
    if num_edges:
        final_mapping = edges.coalesce(1).mapInArrow(_union_find, mappings[-1].schema)
        mappings.append(materialize(final_mapping, "merges"))
    return reduce(
        lambda acc, prev_mapping: _relabel(prev_mapping, "component", acc),
        reversed(mappings),
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        min_root, max_root = sorted((find_root(source), find_root(target)))
        parents[max_root] = min_root
    nodes = list(parents)
    node_type = edges["source"].type
    roots = [find_root(node) for node in nodes]
    yield pa.record_batch(
        {"node": pa.array(nodes, node_type), "component": pa.array(roots, node_type)}
    )


def _node_priority(node_col: str, iteration: int) -> Column:
    return struct(
        xxhash64(lit(iteration), node_col).alias("lot"), col(node_col).alias("node")
    )


def distances_to_smallest(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with its component's ``smallest`` node and hop ``distance``.

    Runs a breadth-first search from each component's smallest node: in a single task if the
    component has at most ``edges_per_task`` edges, and otherwise with one join per level.
    """
    edges = materialize(_symmetrize_edges(edges), "edges")
    components = connected_components(edges, edges_per_task).withColumnRenamed(
        "node", "source"
    )
    labelled_edges = lookup_join(edges, components, ["source"])
    component_stats = labelled_edges.groupBy("component").agg(
        F.min("source").alias("smallest"),
        (count("*") <= edges_per_task).alias("fits_a_task"),
    )
    edges = materialize(
        lookup_join(labelled_edges, component_stats, ["component"]), "components"
    )
    large_components = edges.filter(~col("fits_a_task")).select(
        "source", "target", "smallest"
    )
    roots = large_components.select(
        col("smallest").alias("node"), "smallest", lit(0).alias("distance")
    )
    small_components = edges.filter("fits_a_task").groupBy("smallest")
    local_distances = small_components.applyInArrow(
        _bfs_component, roots.schema.toNullable()
    )
    return reduce(
        DataFrame.union,
        _bfs_frontiers(large_components, roots.distinct()),
        local_distances,
    )


def _bfs_component(edges: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        neighbours[source].append(target)
    root = edges["smallest"][0]
    distances = {root.as_py(): 0}
    queue = deque([root.as_py()])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return pa.table(
        {
            "node": pa.array(list(distances), root.type),
            "smallest": pa.repeat(root, len(distances)),
            "distance": pa.array(list(distances.values()), pa.int32()),
        }
    )


def _bfs_frontiers(edges: DataFrame, roots: DataFrame) -> Iterator[DataFrame]:
    """Yield each BFS frontier. A neighbour is unvisited unless it is in the last two frontiers."""
    prev_frontier = frontier = roots
    while not frontier.isEmpty():
        yield frontier
        sources = frontier.select(col("node").alias("source"), "distance")
        out_edges = lookup_join(edges, sources, ["source"])
        neighbours = out_edges.select("target", "smallest", col("distance") + 1).toDF(
            *roots.columns
        )
        unvisited = anti_join(
            neighbours.distinct(), frontier.union(prev_frontier), ["node"]
        )
        prev_frontier = frontier
        frontier = materialize(unvisited, "frontier")
