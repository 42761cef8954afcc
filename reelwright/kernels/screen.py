"""Prefilter that uses float32 dot products with an error bound to prune most pairs at a fraction of the cost."""

from itertools import pairwise

import numpy as np

_GROUPS_PER_RESULT = 8
_MAX_GROUP_SIZE = 16
# If more than this fraction of groups pass for a query, a plain matrix product is faster.
_MAX_PASS_RATE = 0.25
# Scores closer than this may tie after rounding.
_TIE_TOLERANCE = 2e-9
_EPSILON, _SMALLEST, _LARGEST = (
    float(getattr(np.finfo(np.float32), name)) for name in ("eps", "tiny", "max")
)


def _scale_to_float32(
    matrix: np.ndarray, max_abs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix scaled to [-1, 1] as float32, along with the divisor used."""
    scale = np.where(max_abs > 0, max_abs, 1)
    return (
        np.divide(
            matrix, scale, out=np.empty(matrix.shape, np.float32), casting="same_kind"
        ),
        scale,
    )


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix), dtype=np.float64)


def _group_maxima(scores: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each row's maximum score per group, where a column's group is its index modulo ``n_groups``."""
    maxima = scores[:, :n_groups].copy()
    for offset in range(n_groups, scores.shape[1], n_groups):
        chunk = scores[:, offset : offset + n_groups]
        np.maximum(maxima[:, : chunk.shape[1]], chunk, out=maxima[:, : chunk.shape[1]])
    return maxima


class CandidatePrefilter:
    """Select candidates from a fixed ``items`` matrix for successive batches of queries."""

    def __init__(self, items: np.ndarray):
        self.items = items
        with np.errstate(invalid="ignore"):
            self.rough_items, self.item_scale = _scale_to_float32(
                items, np.maximum(items.max(initial=0), -items.min(initial=0))
            )
        self.longest = _row_norms(self.rough_items).max()
        self.buffer = np.empty((0, len(items)), np.float32)

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Compute approximate scores for ``queries`` in units of ``scale``, overwriting the previous batch's scores."""
        if len(queries) > len(self.buffer):
            self.buffer = np.empty((len(queries), len(self.items)), np.float32)
        with np.errstate(all="ignore"):
            scaled_queries, scale = _scale_to_float32(
                queries, np.abs(queries).max(axis=1, keepdims=True, initial=0)
            )
            self.queries, self.scale = queries, scale[:, 0] * self.item_scale
            # Twice the worst-case rounding error from the inputs, their products and summation in any order.
            self.error = (queries.shape[1] + 3) * (
                _EPSILON * _row_norms(scaled_queries) * self.longest + _SMALLEST
            )
            return np.matmul(
                scaled_queries, self.rough_items.T, out=self.buffer[: len(queries)]
            )

    def passing(
        self, scores: np.ndarray, limits: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row and column of approximate ``scores`` that may meet their row's threshold and be in its top k.

        ``limits`` gives k for each row. The third array lists the rows that were skipped because they have too many
        ties or values that cannot be scaled.
        """
        n_items = scores.shape[1]
        k = max(int(limits.max()), 1)
        n_groups = min(n_items, max(_GROUPS_PER_RESULT * k, n_items // _MAX_GROUP_SIZE))
        maxima = _group_maxima(scores, n_groups)
        # Each group maximum is a score in the row, so the k-th largest maximum is a lower bound on the k-th best score.
        kth_max = np.partition(maxima, -k, axis=1)[:, -k] if k <= n_groups else -np.inf
        with np.errstate(all="ignore"):
            cutoffs = np.maximum(
                thresholds / self.scale - self.error,
                kth_max - 2 * self.error - _TIE_TOLERANCE / self.scale,
            )
            cutoffs = np.clip(cutoffs, -_LARGEST, _LARGEST).astype(np.float32)
        group_mask = maxima >= cutoffs[:, None]
        is_skipped = ~(
            np.isfinite(self.error) & (self.scale > 1e-200) & (self.scale < 1e200)
        )
        is_skipped |= group_mask.sum(axis=1) > _MAX_PASS_RATE * n_groups
        group_mask[is_skipped] = False
        row_idx, group_idx = np.divmod(np.flatnonzero(group_mask), n_groups)
        columns = group_idx[:, None] + np.arange(0, n_items, n_groups)
        candidate_scores = scores.take(
            columns + (row_idx * n_items)[:, None], mode="clip"
        )
        entry_idx, member_idx = np.nonzero(
            (candidate_scores >= cutoffs[row_idx, None]) & (columns < n_items)
        )
        return (
            row_idx[entry_idx],
            columns[entry_idx, member_idx],
            np.flatnonzero(is_skipped),
        )

    def exact(self, query_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        """Compute float64 dot products for the given pairs, which must be sorted by ascending ``query_idx``."""
        scores = np.empty(len(query_idx))
        offsets = np.searchsorted(query_idx, np.arange(len(self.queries) + 1)).tolist()
        for query, (start, end) in zip(self.queries, pairwise(offsets)):
            scores[start:end] = self.items.take(item_idx[start:end], axis=0) @ query
        return scores
