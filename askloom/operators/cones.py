"""Prune candidate pairs of floating-point vectors without computing most dot products.

Entries with similar directions form a *cone* around an axis. By the triangle inequality, the angle from a query to any
member is at least its angle to the axis minus the cone's radius. One dot product with the axis can therefore prune a
whole cone, and pruning improves as the query's top scores rise. The clustering affects performance, but never results.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

from askloom.operators.term_sums import IndexPairs, split_evenly

# Smaller cones give tighter bounds, but their matrix multiplications are too small to run efficiently.
ENTRIES_PER_CONE = 128
# The number of k-means iterations, and of sampled entries per centroid, used to fit the topic clusters.
FITTING_ROUNDS, FITTING_ENTRIES = 3, 32
# The number of vectors scored per batch against all centroids or cone axes.
ROW_BATCH_SIZE = 2_048


def _fit_topic_centroids(vectors: np.ndarray) -> np.ndarray:
    """Run spherical k-means with one centroid per ``FITTING_ENTRIES`` unit vectors."""
    centroids = vectors[::FITTING_ENTRIES].copy()
    for _ in range(FITTING_ROUNDS):
        sums = np.zeros_like(centroids)
        for batch in split_evenly(vectors, ROW_BATCH_SIZE):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = _normalize_sums(sums, centroids)
    return centroids


def _normalize_sums(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """L2-normalize sums of unit vectors, using ``fallback`` where they cancel out."""
    norms = np.linalg.norm(sums.astype(float), axis=1, keepdims=True)
    return np.divide(sums, norms, out=fallback.copy(), where=norms > 0.5)


def _group_into_cones(
    get_unit_vectors: Callable[[np.ndarray], np.ndarray], positions: np.ndarray
) -> list[np.ndarray]:
    """Cluster entries and split each cluster by angle to its centroid, so that outliers widen only its last cone."""
    stride = max(
        len(positions) // (FITTING_ENTRIES * math.isqrt(len(positions) // 2 + 1)), 1
    )
    centroids = _fit_topic_centroids(get_unit_vectors(positions[::stride]))
    cluster_ids = np.empty(len(positions), dtype=int)
    similarities = np.empty(len(positions))
    for batch in split_evenly(np.arange(len(positions)), ROW_BATCH_SIZE):
        cosines = get_unit_vectors(positions[batch]) @ centroids.T
        cluster_ids[batch], similarities[batch] = cosines.argmax(axis=1), cosines.max(
            axis=1
        )
    clusters = np.split(
        positions[np.lexsort([-similarities, cluster_ids])],
        np.bincount(cluster_ids).cumsum(),
    )
    return [
        cone for members in clusters for cone in split_evenly(members, ENTRIES_PER_CONE)
    ]


def _angle_upper_bound(cosines: np.ndarray, margin: float) -> np.ndarray:
    return np.arccos(np.clip(cosines - margin, -1, 1))


class ConeIndex:
    """A cone index over a block's entries at ``positions``. ``get_unit_vectors`` returns their float32 unit vectors."""

    def __init__(
        self,
        get_unit_vectors: Callable[[np.ndarray], np.ndarray],
        positions: np.ndarray,
    ):
        self.members = _group_into_cones(get_unit_vectors, positions)
        self.vectors = [get_unit_vectors(members) for members in self.members]
        sums, first_vectors = zip(
            *((vectors.sum(axis=0), vectors[0]) for vectors in self.vectors),
            strict=True,
        )
        self.axes = _normalize_sums(np.array(sums), np.array(first_vectors))
        self.rim_cosines = np.array(
            [
                (vectors @ axis).min()
                for vectors, axis in zip(self.vectors, self.axes, strict=True)
            ]
        )

    def __len__(self) -> int:
        return len(self.members)

    def _scores(
        self, queries: np.ndarray, probe_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probed cone, the indices of the queries probing it, and a score matrix with a column per query."""
        for cone in np.flatnonzero(probe_mask.any(axis=1)):
            (query_indices,) = probe_mask[cone].nonzero()
            yield cone, query_indices, self.vectors[cone] @ queries.take(
                query_indices, axis=0
            ).T

    def contenders(
        self, queries: np.ndarray, initial_thresholds: np.ndarray, k: int, margin: float
    ) -> Iterator[IndexPairs]:
        """Yield the candidate pairs for each unit query vector's top ``k``, allowing a score error of up to ``margin``.

        Requires at least ``k`` cones. A query without an initial score threshold derives one from its nearest cone.
        """
        cosines = self.axes @ queries.T
        thresholds = initial_thresholds.copy()
        for _, query_indices, scores in self._scores(
            queries, (cosines == cosines.max(axis=0)) & (thresholds < -1)
        ):
            if len(scores) >= k:
                thresholds[query_indices] = np.partition(scores, -k, axis=0)[-k]
        radii = _angle_upper_bound(self.rim_cosines, margin)
        max_angles = _angle_upper_bound(thresholds, margin)
        is_candidate = (
            cosines >= np.cos(np.minimum(radii[:, None] + max_angles, np.pi)) - margin
        )
        max_scores = np.full_like(cosines, -np.inf)
        for cone, query_indices, scores in self._scores(queries, is_candidate):
            max_scores[cone, query_indices] = scores.max(axis=0)
        can_tighten = np.count_nonzero(max_scores > thresholds, axis=0) >= k
        thresholds[can_tighten] = np.partition(max_scores[:, can_tighten], -k, axis=0)[
            -k
        ]
        cutoffs = thresholds - margin
        for cone, query_indices, scores in self._scores(queries, max_scores >= cutoffs):
            member_offsets, query_offsets = np.nonzero(scores >= cutoffs[query_indices])
            yield query_indices[query_offsets], self.members[cone][member_offsets]
