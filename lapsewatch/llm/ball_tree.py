"""Exact maximum inner product search (MIPS) over one shard of vectors (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass

import numpy as np

from lapsewatch.llm.vectors import lengths_to_offsets

LEAF_SIZE = 256

# Pads every bound by far more than the floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """An array-backed complete binary tree. Node i has children 2i + 1 and 2i + 2 and covers a range of the vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    ranges: list[tuple[int, int]]
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "BallTree":
        """Build the tree, splitting each node at the median along the axis between two distant vectors."""
        ids, vectors = ids.copy(), vectors.copy()
        num_internal_nodes = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length() - 1
        ranges, centres, radii = [(0, len(ids))], [], []
        for node, (start, stop) in enumerate(ranges):
            points = vectors[start:stop].astype(np.float64)
            centres.append(points.mean(axis=0))
            distances = np.linalg.norm(points - centres[-1], axis=1)
            radii.append(
                distances.max() * (1 + _BOUND_TOLERANCE)
                + np.linalg.norm(centres[-1]) * _BOUND_TOLERANCE
            )
            if node < num_internal_nodes:
                pivot = points[distances.argmax()]
                order = start + np.argsort(
                    points
                    @ (pivot - points[np.linalg.norm(points - pivot, axis=1).argmax()])
                )
                ids[start:stop], vectors[start:stop] = ids[order], vectors[order]
                ranges += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        return cls(ids, vectors, ranges, np.array(centres), np.array(radii))

    def search(
        self, queries: np.ndarray, top_k: "TopK", excluded_ids: np.ndarray | None = None
    ) -> int:
        """Update `top_k` in place for a batch of queries and return the number of inner products computed.

        Nodes are visited best-first by their highest upper bound. A node is pruned for a query if its bound is
        below that query's current kth score. Each query skips its own entry in `excluded_ids`.
        """
        float_queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(float_queries, axis=1)
        # Prefer float64, the only fast option, but it represents integer products exactly only up to 2**53.
        may_lose_precision = (
            query_norms.max() * (np.linalg.norm(self.centres[0]) + self.radii[0])
            >= 2**53
        )
        score_dtype = (
            np.longdouble
            if may_lose_precision and queries.dtype.kind == "i"
            else np.float64
        )
        queries = queries.astype(score_dtype)
        num_products = 0
        frontier = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.ranges):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = (
                        float_queries[active] @ self.centres[child]
                        + query_norms[active] * self.radii[child]
                    )
                    heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
                continue
            leaf = slice(*self.ranges[node])
            scores = queries[active] @ self.vectors[leaf].astype(score_dtype).T
            rows, columns = np.nonzero(scores >= top_k.floors[active, None])
            ids = self.ids[leaf][columns]
            num_products = num_products + scores.size
            allowed = (
                slice(None)
                if excluded_ids is None
                else ids != excluded_ids[active[rows]]
            )
            top_k.offer(
                active[rows][allowed], scores[rows, columns][allowed], ids[allowed]
            )
        return num_products


class TopK:
    """The running top k (score, id) pairs for each query, sorted by descending score, then ascending id.

    All k slots are initialised to the query's threshold pair: the kth best result from other shards, if any.
    """

    def __init__(self, k: int, scores: np.ndarray, ids: np.ndarray):
        self.scores = np.repeat(scores[:, None], k, axis=1)
        self.ids = np.repeat(ids[:, None], k, axis=1)
        self.floors = _next_float_below(scores)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        if self.scores.dtype.kind == "i":
            scores = np.clip(scores, -(2**63 - 1), 2**63 - 1).astype(np.int64)
        kth_scores = self.scores[query_indices, -1]
        kth_ids = self.ids[query_indices, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        updated_queries, candidate_counts = np.unique(
            query_indices[is_better], return_counts=True
        )
        k = self.scores.shape[1]
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[is_better]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[is_better]])
        order = np.lexsort(
            (
                ids,
                -scores,
                np.concatenate(
                    [np.repeat(updated_queries, k), query_indices[is_better]]
                ),
            )
        )
        top_indices = order[
            lengths_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
        self.floors[updated_queries] = _next_float_below(
            self.scores[updated_queries, -1]
        )


def _next_float_below(scores: np.ndarray) -> np.ndarray:
    return np.nextafter(scores.astype(np.float64), -np.inf)
