"""Batched branch-and-bound maximum inner product search over one shard's ball tree.

The score of any point in a ball is at most query . center + |query| * radius. See Ram and Gray, "Maximum
Inner-Product Search Using Cone Trees" (2012).
"""

from __future__ import annotations

import heapq

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Bounds are widened by this fraction of the norms involved, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


class TopKResults:
    """The top-k (score, id) pairs per query, initialized with copies of the k-th best result from other shards."""

    def __init__(self, kth_scores: np.ndarray, kth_ids: np.ndarray, k: int) -> None:
        self.scores = np.repeat(kth_scores[:, None], k, axis=1)
        self.ids = np.repeat(kth_ids[:, None], k, axis=1)

    def beaten(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `scores` (queries by `ids`) that outrank the k-th result. Smaller ids win ties."""
        kth_scores = self.scores[queries, -1:]
        kth_ids = self.ids[queries, -1:]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge (query, score, id) candidates into the top-k results."""
        unique_queries = np.unique(queries)
        k = self.scores.shape[1]
        query_indices = np.concatenate((np.repeat(unique_queries, k), queries))
        scores = np.concatenate((self.scores[unique_queries].ravel(), scores))
        ids = np.concatenate((self.ids[unique_queries].ravel(), ids))
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], unique_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors.

    Products that may exceed float precision are recomputed with integers and clamped to 64 bits.
    """
    left = queries.astype(float)
    right = points.astype(float)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    if left_norms.max() * right_norms.max() < 2**52:
        return (left @ right.T).astype(np.int64)
    is_large = np.outer(left_norms, right_norms) >= 2**52
    products = np.where(is_large, 0, left @ right.T).astype(np.int64)
    for row in np.flatnonzero(is_large.any(axis=1)):
        exact = points[is_large[row]].astype(object) @ queries[row].astype(object)
        products[row, is_large[row]] = np.clip(exact, LOWEST + 1, HIGHEST)
    return products


class BallTree:
    """A complete binary ball tree. Node n has children 2n + 1 and 2n + 2 and covers a contiguous slice of the points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self.ids, self.points = ids.copy(), points.copy()
        self.first_leaf = (1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()) - 1
        self.spans = [slice(0, len(ids))]
        self.centers = []
        self.radii = []
        self.smallest_ids = []
        self.scored = 0
        for node in range(2 * self.first_leaf + 1):
            span = self.spans[node]
            node_points = self.points[span].astype(float)
            center = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - center, axis=1)
            self.centers.append(center)
            self.radii.append(
                distances.max() * (1 + _ROUNDING_TOLERANCE)
                + np.linalg.norm(center) * _ROUNDING_TOLERANCE
            )
            self.smallest_ids.append(self.ids[span].min())
            if node < self.first_leaf:
                self._halve(span, node_points, node_points[distances.argmax()])

    def _halve(
        self, span: slice, node_points: np.ndarray, farthest_point: np.ndarray
    ) -> None:
        """Split at the median along the line between two distant points. This stays balanced with duplicate points."""
        opposite_point = node_points[
            np.linalg.norm(node_points - farthest_point, axis=1).argmax()
        ]
        order = np.lexsort(
            (self.ids[span], node_points @ (farthest_point - opposite_point))
        )
        self.ids[span], self.points[span] = (
            self.ids[span][order],
            self.points[span][order],
        )
        middle = (span.start + span.stop) // 2
        self.spans += [slice(span.start, middle), slice(middle, span.stop)]

    def search(
        self, query_ids: np.ndarray, vectors: np.ndarray, top_k: TopKResults
    ) -> None:
        """Update `top_k` in place with higher-ranking points from this tree, excluding self-matches.

        Each query first descends greedily by upper bound to a leaf, which raises its k-th score early. Nodes
        are then visited in descending bound order, each only for the queries whose results it could improve.
        """
        float_vectors = vectors.astype(float)
        bounds = float_vectors @ np.array(self.centers).T + np.outer(
            np.linalg.norm(float_vectors, axis=1), self.radii
        )
        all_queries = np.arange(len(vectors))

        def prune_queries(node: int, queries: np.ndarray) -> np.ndarray:
            bound = bounds[queries, node, None]
            max_scores = np.where(
                bound < 2.0**62,
                np.floor(bound.clip(-(2.0**62), 2.0**62)).astype(np.int64),
                HIGHEST,
            )
            return queries[
                top_k.beaten(queries, max_scores, self.smallest_ids[node])[:, 0]
            ]

        def scan_leaf(leaf: int, queries: np.ndarray) -> None:
            if len(queries):
                ids = self.ids[self.spans[leaf]]
                scores = inner_products(vectors[queries], self.points[self.spans[leaf]])
                rows, columns = np.nonzero(
                    top_k.beaten(queries, scores, ids)
                    & (query_ids[queries, None] != ids)
                )
                top_k.admit(queries[rows], scores[rows, columns], ids[columns])
                self.scored += scores.size

        greedy_nodes = np.zeros(len(vectors), np.int64)
        for _ in range(self.first_leaf.bit_length()):
            left = 2 * greedy_nodes + 1
            greedy_nodes = left + (
                bounds[all_queries, left + 1] > bounds[all_queries, left]
            )
        for leaf in np.unique(greedy_nodes):
            scan_leaf(leaf, prune_queries(leaf, all_queries[greedy_nodes == leaf]))

        heap = [(0.0, 0, all_queries)]
        while heap:
            _, node, queries = heapq.heappop(heap)
            queries = prune_queries(node, queries)
            if node >= self.first_leaf:
                scan_leaf(node, queries[greedy_nodes[queries] != node])
            elif len(queries):
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(
                        heap, (-bounds[queries, child].max(), child, queries)
                    )
