"""Cluster a tile's items into small cones, each of which bounds its members' dot products by norm and angle."""

import numpy as np

_PIVOT_ROUNDS = 16
_ROWS_PER_BATCH = 4096
# Pads the bounds to cover floating-point error, even after it is amplified by a square root.
_TOLERANCE = 1e-6


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms and unit vectors. An all-zero vector stays zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (max_abs * norms)[:, 0], scaled / np.maximum(norms, 1)


def _assign_to_pivots(directions: np.ndarray, n_pivots: int) -> np.ndarray:
    """Assign each direction to the nearest of about ``n_pivots`` pivots.

    Pivots are sampled in rounds, favoring the directions farthest from the existing pivots.
    """
    directions = directions.astype(np.float32)
    rng = np.random.default_rng(0)
    assignments = np.zeros(len(directions), int)
    similarity = np.where(directions.any(axis=1), -1.0, 1.0)
    for _ in range(_PIVOT_ROUNDS):
        priority = (1 - similarity) ** 2 / rng.exponential(size=len(directions))
        pivots = np.argsort(-priority)[: -(-n_pivots // _PIVOT_ROUNDS)]
        cosines = directions @ directions[pivots].T
        best_idx = cosines.argmax(axis=1)
        best_cosines = cosines[np.arange(len(best_idx)), best_idx]
        assignments = np.where(best_cosines > similarity, pivots[best_idx], assignments)
        similarity = np.maximum(best_cosines, similarity)
    return assignments


class ConeIndex:
    """Index that groups vectors into cones of about ``size`` members.

    ``members`` holds the original vector indices ordered by cone, and cone i begins at offset ``starts[i]``.
    """

    def __init__(self, vectors: np.ndarray, size: int):
        norms, directions = _norms_and_directions(vectors)
        assignments = _assign_to_pivots(directions, len(vectors) // size + 1)
        self.members = np.argsort(assignments, kind="stable")
        self.vectors, norms, directions = (
            vectors[self.members],
            norms[self.members],
            directions[self.members],
        )
        _, self.starts, cone_idx = np.unique(
            assignments[self.members], return_index=True, return_inverse=True
        )
        self.shortest, self.longest = (
            ufunc.reduceat(norms, self.starts) for ufunc in (np.minimum, np.maximum)
        )
        self.axes = _norms_and_directions(np.add.reduceat(directions, self.starts))[1]
        cosines = np.where(
            self.axes.any(axis=1)[cone_idx],
            np.einsum("ij,ij->i", directions, self.axes[cone_idx]),
            -1,
        )
        # Cosine of the largest angle between each cone's axis and any of its members.
        self.widths = np.clip(
            np.minimum.reduceat(np.where(norms > 0, cosines, 1), self.starts), -1, 1
        )

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the vectors selected by ``mask`` in each cone."""
        return np.add.reduceat(mask[self.members].astype(np.int32), self.starts)

    def outlook(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a score estimate and an upper bound for each query and cone.

        The estimate is the cone's largest norm times the cosine between the query and the cone's axis.
        """
        norms, directions = _norms_and_directions(queries)
        axis_cosines = np.clip(directions @ self.axes.T, -1, 1)
        edge_cosines = axis_cosines * self.widths + np.sqrt(
            (1 - axis_cosines**2) * (1 - self.widths**2)
        )
        max_cosines = (
            np.where(axis_cosines >= self.widths, 1, edge_cosines) + _TOLERANCE
        )
        return axis_cosines * self.longest, norms[:, None] * max_cosines * np.where(
            max_cosines > 0, self.longest, self.shortest
        )

    def score(
        self, queries: np.ndarray, probe_mask: np.ndarray, thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the query index, vector index and dot product of probed pairs that meet the query's threshold."""
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query_mask, start, end in zip(
            probe_mask.T.copy(), self.starts, [*self.starts[1:], len(self.members)]
        ):
            query_idx = np.flatnonzero(query_mask)
            for offset in range(start, end, _ROWS_PER_BATCH) if len(query_idx) else ():
                scores = (
                    queries[query_idx]
                    @ self.vectors[offset : min(offset + _ROWS_PER_BATCH, end)].T
                )
                row, column = np.nonzero(scores >= thresholds[query_idx, None])
                results.append(
                    (query_idx[row], self.members[offset + column], scores[row, column])
                )
        return [np.concatenate(arrays) for arrays in zip(*results)]
