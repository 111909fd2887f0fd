"""Cover trees over a block of integer vectors, and exact dual-tree maximum inner product search (MIPS).

Trees follow Beygelzimer, Kakade and Langford (2006); the search follows Curtin and Ram (2014).
"""

from dataclasses import dataclass, fields, replace
from io import BytesIO

import numpy as np

from finloom.llm.ragged import lengths_to_offsets, concat_ranges

LEAF_POINTS = 128
# In high dimensions, halving a radius takes almost as many centres as there are points. Cap the
# fan-out instead and accept whatever radius reduction this many children achieve.
MAX_CHILDREN = 16
POINTS_PER_PRODUCT = 2048
NO_SCORE = np.iinfo(np.int64).min
# Bounds are computed in doubles and padded by this relative tolerance so that rounding never prunes a tie.
BOUND_TOLERANCE = 1e-6


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _assign_children(
    points: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's child index and distance to that child's centre, given ``distances`` to the first point.

    The first point stays a centre (nesting) and the farthest point becomes the next one (separation), until
    all points lie within half the radius (covering) or ``MAX_CHILDREN`` is reached. If all points are
    identical, they are split evenly across the children.
    """
    target_radius = distances.max() / 2
    if target_radius == 0:
        return np.arange(len(points)) * MAX_CHILDREN // len(points), distances
    labels = np.zeros(len(points), np.int64)
    distances = distances.copy()
    for child_idx in range(1, MAX_CHILDREN):
        if distances.max() <= target_radius:
            break
        new_distances = _distances(points, points[distances.argmax()])
        labels[new_distances < distances] = child_idx
        np.minimum(distances, new_distances, out=distances)
    return labels, distances


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as flat arrays.

    Node ``n`` covers ``points[start[n]:start[n] + size[n]]``. These lie within ``radius[n]`` of the first one,
    and their norms are at most ``longest[n]``. Its ``children[n]`` children are indexed from ``first_child[n]``.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_POINTS
    ) -> "CoverTree":
        """Build a tree from a non-empty array of integer ``vectors``."""
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        distances = _distances(points, points[0])
        norms = np.linalg.norm(points, axis=1)
        spans, nodes = [(0, len(ids))], []
        for start, size in spans:
            members = order[start : start + size]
            first_child = len(spans)
            bounds = distances[members].max(), norms[members].max()
            if size > leaf_size:
                labels, distances[members] = _assign_children(
                    points[members], distances[members]
                )
                members[:] = members[np.lexsort((distances[members], labels))]
                sizes = np.bincount(labels)
                spans += [
                    (start + offset, count)
                    for offset, count in zip(lengths_to_offsets(sizes), sizes)
                    if count
                ]
            nodes.append((start, size, *bounds, first_child, len(spans) - first_child))
        min_dtype = np.min_scalar_type(-1 - int(np.abs(vectors).max(initial=0)))
        return cls(
            ids[order], vectors[order].astype(min_dtype), *map(np.array, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        buffer = BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points covered by ``nodes``."""
        return concat_ranges(self.start[nodes], self.size[nodes])

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.children == 0)

    def nearest_leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf with the nearest centre, and the distance to that centre, for each of ``points``."""
        leaves = self.leaves
        centres = self.points[self.start[leaves]].astype(np.float64)
        half_sq_norms = np.einsum("ij,ij->i", centres, centres) / 2
        batches = np.split(points, range(LEAF_POINTS, len(points), LEAF_POINTS))
        nearest = np.concatenate(
            [(batch @ centres.T - half_sq_norms).argmax(1) for batch in batches]
        )
        return leaves[nearest], _distances(points, centres[nearest])

    def widened(
        self, leaves: np.ndarray, radii: np.ndarray, max_norms: np.ndarray
    ) -> "CoverTree":
        """Return a copy with the bounds of ``leaves`` expanded to at least ``radii`` and ``max_norms``."""
        expanded = replace(self, radius=self.radius.copy(), longest=self.longest.copy())
        np.maximum.at(expanded.radius, leaves, radii)
        np.maximum.at(expanded.longest, leaves, max_norms)
        return expanded


class DualTreeSearch:
    """Top-``k`` inner product search for each query, with ties broken by smaller id. Equal ids never match.

    ``kth`` holds a lower bound on each query's kth best score. If it is seeded with ``kth_scores`` from a
    search of other data, only matches that score at least as high are returned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        kth_scores: np.ndarray | None = None,
    ):
        self.queries, self.data, self.k = queries, data, k
        self.products = 0
        self._query_centres, self._centres = (
            tree.points[tree.start].astype(np.float64) for tree in (queries, data)
        )
        self._centre_lengths = np.linalg.norm(self._centres, axis=1)
        self._exact_type = (
            np.float64 if queries.longest[0] * data.longest[0] < 2**52 else np.int64
        )
        self.kth = (
            np.full(len(queries.ids), NO_SCORE)
            if kth_scores is None
            else kth_scores.copy()
        )

    def run(self) -> np.ndarray:
        """Run the search and return rows of (query index, data id, score)."""
        leaves = self.data.leaves
        # Seed the kth scores from the most promising leaves so that pruning can start near the root.
        for node in self.queries.leaves:
            if self._worst_kth(node) == NO_SCORE:
                ranked_leaves = leaves[
                    np.argsort(-(self._centres[leaves] @ self._query_centres[node]))
                ]
                self._score(
                    node, ranked_leaves[: self._leaves_per_product(ranked_leaves)]
                )
        return np.concatenate(self._descend(0, np.array([0])))

    def may_matter(self, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate data nodes whose bound reaches the minimum kth score of any query leaf."""
        return np.any(
            [
                self._bounds(node, candidates) >= self._worst_kth(node)
                for node in self.queries.leaves
            ],
            axis=0,
        )

    def _descend(self, node: int, candidates: np.ndarray) -> list[np.ndarray]:
        """Prune candidate data nodes, expand those with at least the query node's radius, then recurse."""
        first_child = self.queries.first_child[node]
        num_children = self.queries.children[node]
        while True:
            candidates = candidates[
                self._bounds(node, candidates) >= self._worst_kth(node)
            ]
            is_wider = self.data.radius[candidates] >= (
                self.queries.radius[node] if num_children else 0
            )
            expand = is_wider & (self.data.children[candidates] > 0)
            if not expand.any():
                break
            children = concat_ranges(
                self.data.first_child[candidates[expand]],
                self.data.children[candidates[expand]],
            )
            candidates = np.concatenate([candidates[~expand], children])
        if not num_children:
            return [self._finish(node, candidates)]
        return [
            top_k
            for child in range(first_child, first_child + num_children)
            for top_k in self._descend(child, candidates)
        ]

    def _finish(self, node: int, leaves: np.ndarray) -> np.ndarray:
        """Score a query leaf against data leaves, highest bound first, until the rest can be pruned."""
        bounds = self._bounds(node, leaves)
        leaves = leaves[np.argsort(-bounds)]
        bounds = -np.sort(-bounds)
        top_k = np.empty((0, 3), np.int64)
        while len(leaves):
            batch_size = self._leaves_per_product(leaves)
            top_k = np.concatenate([top_k, self._score(node, leaves[:batch_size])])
            top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
            rank = 1 + np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0])
            np.maximum.at(self.kth, top_k[rank == self.k, 0], top_k[rank == self.k, 2])
            top_k = top_k[rank <= self.k]
            is_candidate = bounds[batch_size:] >= self._worst_kth(node)
            leaves = leaves[batch_size:][is_candidate]
            bounds = bounds[batch_size:][is_candidate]
        return top_k

    def _score(self, node: int, leaves: np.ndarray) -> np.ndarray:
        """Score a query node against data leaves, update ``kth`` and return the matches at or above it."""
        query_rows, data_rows = self.queries.rows(np.array([node])), self.data.rows(
            leaves
        )
        left, right = (
            points.astype(self._exact_type)
            for points in (self.queries.points[query_rows], self.data.points[data_rows])
        )
        scores = (left @ right.T).astype(np.int64)
        scores[self.queries.ids[query_rows, None] == self.data.ids[data_rows]] = (
            NO_SCORE
        )
        self.products += scores.size
        has_candidates = scores.max(1) >= self.kth[query_rows]
        query_rows, scores = query_rows[has_candidates], scores[has_candidates]
        if len(data_rows) >= self.k:
            self.kth[query_rows] = np.maximum(
                self.kth[query_rows], np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        query_idx, data_idx = np.nonzero(
            scores >= np.maximum(self.kth[query_rows, None], NO_SCORE + 1)
        )
        return np.column_stack(
            [
                query_rows[query_idx],
                self.data.ids[data_rows[data_idx]],
                scores[query_idx, data_idx],
            ]
        )

    def _bounds(self, node: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product between query ``node`` and each candidate data node."""
        centre = self._query_centres[node]
        radius = self.queries.radius[node]
        max_norm = self.queries.longest[node]
        centres = self._centres[candidates]
        radii = self.data.radius[candidates]
        norms = self.data.longest[candidates]
        ball_bound = (
            centres @ centre
            + radius * self._centre_lengths[candidates]
            + radii * max_norm
        )
        min_dist = np.maximum(0, _distances(centres, centre) - radius - radii)
        scale = max_norm**2 + norms**2
        return (
            np.minimum.reduce([ball_bound, (scale - min_dist**2) / 2, max_norm * norms])
            + BOUND_TOLERANCE * scale
        )

    def _worst_kth(self, node: int) -> int:
        start = self.queries.start[node]
        return self.kth[start : start + self.queries.size[node]].min()

    def _leaves_per_product(self, leaves: np.ndarray) -> int:
        return (
            int(np.searchsorted(np.cumsum(self.data.size[leaves]), POINTS_PER_PRODUCT))
            + 1
        )
