"""Exact maximum inner product search over one block of integer vectors (LEMP: Teflioudi et al., 2015).

An inner product is the product of the two norms and the cosine similarity. Rows are bucketed by descending norm,
so a query's score threshold translates into a cosine threshold for each bucket. If that exceeds 1, the bucket
is pruned. Otherwise it bounds each coordinate of a normalised row to a range, which is narrowest where the query
has the largest magnitude. Each bucket keeps a sorted index per coordinate. The ranges of the query's *focus*
coordinates are looked up in these indexes and intersected, and only the resulting candidates are verified.
"""

from functools import cached_property

import numpy as np

# Score bounds. LOWEST is also the sentinel for an empty slot in a top-k list.
LOWEST = -np.iinfo(np.int64).max
HIGHEST = np.iinfo(np.int64).max
# Widens every bound enough to cover floating-point error, even after a square root.
_TOLERANCE = 1e-6
_FLOAT64_EXACT_LIMIT = 2.0**52
# At or above this candidate density, one matrix multiplication is faster than a dot product per pair.
_DENSE_FRACTION = 1 / 64
_QUERIES_PER_BATCH = 256


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_row_norms(vectors), 1)[:, None]


def feasible_range(
    coordinate: np.ndarray, min_cosine: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds on one coordinate of a unit vector whose similarity to a query is at least ``min_cosine``.

    ``coordinate`` is the unit query's value on that axis. The angles that the vector and the query make with the
    axis differ by at most the angle between the two.
    """
    axis_angle = np.arccos(np.clip(coordinate, -1, 1))
    max_angle = np.arccos(np.clip(min_cosine, -1, 1))
    return (
        np.cos(np.minimum(axis_angle + max_angle, np.pi)) - _TOLERANCE,
        np.cos(np.maximum(axis_angle - max_angle, 0)) + _TOLERANCE,
    )


class NormBucket:
    """A bucket of rows with similar norms, sorted by ascending id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.labels = labels[order]
        self.vectors = vectors[order]
        norms = _row_norms(vectors)
        self.shortest = norms.min()
        self.longest = norms.max()

    @cached_property
    def sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-coordinate index: the normalised rows' values in ascending order, and each row's rank in that order."""
        values = _normalize_rows(self.vectors).T
        order = np.argsort(values, axis=1)
        ranks = np.empty(order.shape, np.int32)
        np.put_along_axis(
            ranks, order, np.arange(len(self.ids), dtype=np.int32), axis=1
        )
        return np.take_along_axis(values, order, axis=1), ranks

    def needed_cosines(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the minimum cosine a row needs to reach each query's threshold; above 1 if no row can."""
        norm_products = _row_norms(queries) * np.where(
            thresholds > 0, self.longest, self.shortest
        )
        zero_norm_fallback = np.where(thresholds > 0, np.inf, -np.inf)
        return (
            np.divide(
                thresholds,
                norm_products,
                out=zero_norm_fallback,
                where=norm_products > 0,
            )
            - _TOLERANCE
        )

    def candidates(
        self, queries: np.ndarray, min_cosines: np.ndarray, n_focus: int
    ) -> np.ndarray:
        """Return a mask of the rows within the feasible range on all of each query's ``n_focus`` largest coordinates."""
        values, ranks = self.sorted_lists
        unit_queries = _normalize_rows(queries)
        # Values lie in [-1, 1], so offsetting each list by its coordinate index yields a single sorted array.
        shifted = (values + 4 * np.arange(len(values))[:, None]).ravel()
        feasible = np.ones((len(queries), len(self.ids)), bool)
        for focus in np.argsort(-np.abs(unit_queries), axis=1)[:, :n_focus].T:
            low, high = feasible_range(
                unit_queries[np.arange(len(queries)), focus], min_cosines
            )
            start, end = (
                np.searchsorted(shifted, bound + 4 * focus) - focus * len(self.ids)
                for bound in (low, high)
            )
            feasible &= (ranks[focus] >= start[:, None]) & (ranks[focus] < end[:, None])
        return feasible

    def verify(
        self, queries: np.ndarray, candidate_mask: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and exact score of each candidate pair that meets its query's threshold."""
        if np.count_nonzero(candidate_mask) < _DENSE_FRACTION * candidate_mask.size:
            query_idx, row_idx = np.nonzero(candidate_mask)
            scores = np.einsum("ij,ij->i", queries[query_idx], self.vectors[row_idx])
            meets_threshold = scores >= thresholds[query_idx]
            return (
                query_idx[meets_threshold],
                row_idx[meets_threshold],
                scores[meets_threshold],
            )
        dtype = (
            np.float64
            if _row_norms(queries).max() * self.longest < _FLOAT64_EXACT_LIMIT
            else np.int64
        )
        scores = (queries.astype(dtype) @ self.vectors.astype(dtype).T).astype(np.int64)
        query_idx, row_idx = np.nonzero(
            candidate_mask & (scores >= thresholds[:, None])
        )
        return query_idx, row_idx, scores[query_idx, row_idx]


def build_norm_buckets(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bucket_size: int
) -> list[NormBucket]:
    """Split the rows into buckets of ``bucket_size``, ordered by descending norm."""
    order = np.argsort(-_row_norms(vectors), kind="stable")
    chunks = (
        order[start : start + bucket_size]
        for start in range(0, len(order), bucket_size)
    )
    return [NormBucket(ids[chunk], labels[chunk], vectors[chunk]) for chunk in chunks]


class BandedTopK:
    """Tracks the top ``k`` rows for each query and score band, where bands range from ``lows`` to ``highs``.

    Rows are ranked by descending score, with ties broken by ascending id. A band with low > high is empty.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.lows = np.where(lows <= highs, lows, HIGHEST)
        self.highs = highs
        self.scores = np.full((*lows.shape, k), LOWEST)
        self.ids = np.zeros((*lows.shape, k), np.int64)

    def thresholds(self) -> np.ndarray:
        """Return the minimum score that can still enter any of each query's top-k lists. It rises as they fill."""
        return np.maximum(self.lows, self.scores[:, :, -1]).min(axis=1, initial=HIGHEST)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        _, n_bands, k = self.scores.shape
        min_scores = np.maximum(self.lows, self.scores[:, :, -1])
        pair_idx, band_idx = np.nonzero(
            (scores[:, None] >= min_scores[query_idx])
            & (scores[:, None] <= self.highs[query_idx])
        )
        affected_lists, candidate_list_idx = np.unique(
            query_idx[pair_idx] * n_bands + band_idx, return_inverse=True
        )
        top_scores = self.scores.reshape(-1, k)
        top_ids = self.ids.reshape(-1, k)
        list_idx = np.concatenate(
            [np.repeat(np.arange(len(affected_lists)), k), candidate_list_idx]
        )
        scores = np.concatenate([top_scores[affected_lists].ravel(), scores[pair_idx]])
        ids = np.concatenate([top_ids[affected_lists].ravel(), ids[pair_idx]])
        order = np.lexsort((ids, -scores, list_idx))
        top_idx = order[
            np.searchsorted(list_idx[order], np.arange(len(affected_lists)))[:, None]
            + np.arange(k)
        ]
        top_scores[affected_lists], top_ids[affected_lists] = (
            scores[top_idx],
            ids[top_idx],
        )


def search(
    buckets: list[NormBucket],
    queries: np.ndarray,
    excluded_labels: np.ndarray | None,
    top_k: BandedTopK,
    n_focus: int,
) -> int:
    """Update ``top_k`` in place, skipping rows with the query's excluded label, and return the candidate count."""
    n_candidates = 0
    for bucket in buckets:
        thresholds = top_k.thresholds()
        min_cosines = bucket.needed_cosines(queries, thresholds)
        active = np.flatnonzero(min_cosines <= 1)
        for start in range(0, len(active), _QUERIES_PER_BATCH):
            batch = active[start : start + _QUERIES_PER_BATCH]
            candidate_mask = bucket.candidates(
                queries[batch], min_cosines[batch], n_focus
            )
            if excluded_labels is not None:
                candidate_mask &= excluded_labels[batch, None] != bucket.labels
            query_idx, row_idx, scores = bucket.verify(
                queries[batch], candidate_mask, thresholds[batch]
            )
            top_k.offer(batch[query_idx], bucket.ids[row_idx], scores)
            n_candidates += np.count_nonzero(candidate_mask)
    return n_candidates
