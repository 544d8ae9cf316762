"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
import io
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


class _TopK:
    """Tracks each query's top ``k`` results and the score threshold for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        meets_threshold = scores >= self.floors[queries, None]
        improved = meets_threshold.any(axis=1)
        queries = queries[improved]
        scores = np.where(meets_threshold, scores, NO_SCORE)[improved]
        ids = np.hstack((self.ids[queries], np.broadcast_to(ids, scores.shape)))
        scores = np.hstack((self.scores[queries], scores))
        order = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)
        self.floors[queries] = np.maximum(
            self.floors[queries], self.scores[queries, -1]
        )


@dataclass(frozen=True)
class KdTree:
    """An array-backed KD-tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Points are stored in tree order. ``spans`` holds each node's range of points, and ``boxes``
    holds its bounding box as the per-dimension maxima followed by the minima.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    boxes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Split at the median of the widest dimension until no leaf exceeds ``leaf_size``."""
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        boxes = []
        for node in range(2 * n_leaves - 1):
            start, stop = spans[node]
            node_points = points[order[start:stop]]
            high = node_points.max(axis=0)
            low = node_points.min(axis=0)
            boxes.append(np.concatenate((high, low)))
            if node < n_leaves - 1:
                middle = (start + stop) // 2
                split_order = node_points[:, (high - low).argmax()].argpartition(
                    middle - start
                )
                order[start:stop] = order[start:stop][split_order]
                spans += [(start, middle), (middle, stop)]
        return cls(ids[order], points[order], np.array(spans), np.array(boxes))

    def to_bytes(self) -> bytes:
        """Serialize the tree as a NumPy ``.npz`` archive."""
        np.savez(archive := io.BytesIO(), **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "KdTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and IDs of each query's top ``k`` points, excluding self-matches.

        Only scores at or above ``min_scores`` qualify; unused slots hold ``NO_SCORE``. A node's
        upper bound is the score of its bounding box corner in the direction of the query. Queries
        traverse the tree as a batch, visiting the node with the highest bound first. Each query
        prunes nodes whose bound is below its current k-th best score.
        """
        # Doubles are fast, and exact as long as all sums stay below 2**53. Otherwise, scores are
        # summed as integers and bounds are padded by more than their rounding error.
        max_abs_sum = np.abs(queries).sum(axis=1).max() * float(
            np.abs(self.boxes[0]).max()
        )
        exact_dtype = np.float64 if max_abs_sum < 2**53 else np.int64
        tolerance = 0.0 if max_abs_sum < 2**53 else max_abs_sum * 1e-9
        points = self.points.astype(exact_dtype)
        vectors = queries.astype(exact_dtype)
        directions = np.hstack((queries.clip(min=0), queries.clip(max=0))).astype(
            np.float64
        )
        boxes = self.boxes.astype(np.float64)
        top_k = _TopK(min_scores, k)

        heap = [(0.0, 0, np.arange(len(queries)), directions @ boxes[0] + tolerance)]
        while heap:
            _, node, active_queries, bounds = heapq.heappop(heap)
            active_queries = active_queries[bounds >= top_k.floors[active_queries]]
            if not len(active_queries):
                continue
            if node < len(boxes) // 2:
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = directions[active_queries] @ boxes[child] + tolerance
                    heapq.heappush(heap, (-bounds.max(), child, active_queries, bounds))
            else:
                leaf = slice(*self.spans[node])
                scores = (vectors[active_queries] @ points[leaf].T).astype(np.int64)
                scores[query_ids[active_queries, None] == self.ids[leaf]] = NO_SCORE
                top_k.offer(active_queries, scores, self.ids[leaf])
        return top_k.scores, top_k.ids
