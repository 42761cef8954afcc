"""Inverted index over a tile's sparse items, for top-k search without materializing the full score matrix."""

from itertools import islice

import numpy as np
import pyarrow as pa

from reelwright.kernels.scorers import l2_normalized_entries

# Scores closer than this may tie after rounding.
_TIE_TOLERANCE = 2e-9


class InvertedIndex:
    """Per-dimension posting lists holding the L2-normalized weights of positive sparse ``items``."""

    def __init__(self, items: pa.Table):
        self.count = len(items)
        item_idx, dims, weights = l2_normalized_entries(items)
        order = np.argsort(dims, kind="stable")
        self.item = item_idx[order]
        self.dimension = dims[order]
        self.weight = weights[order]

    def best(
        self, queries: pa.Table, thresholds: np.ndarray, limits: np.ndarray
    ) -> list[np.ndarray]:
        """Return the query index, item index and cosine of pairs that share a dimension and meet the query's threshold.

        Each query keeps only its top k items, including ties, with k taken from ``limits``. Scores are accumulated
        in a single small array that stays in the CPU cache.
        """
        query_idx, query_dims, weights = l2_normalized_entries(queries)
        starts, ends = (
            np.searchsorted(self.dimension, query_dims, side).tolist()
            for side in ("left", "right")
        )
        entries = zip(starts, ends, weights.tolist())
        lengths = np.bincount(query_idx, minlength=len(queries))
        scores = np.empty(self.count)
        matches = []
        cosines = []
        for length, threshold, k in zip(
            lengths.tolist(),
            np.maximum(thresholds, np.finfo(float).tiny),
            limits.tolist(),
        ):
            scores.fill(0)
            for start, end, query_weight in islice(entries, length):
                np.add.at(
                    scores, self.item[start:end], query_weight * self.weight[start:end]
                )
            candidates = np.flatnonzero(scores >= threshold)
            if len(candidates) > k > 0:
                candidate_scores = scores[candidates]
                candidates = candidates[
                    candidate_scores
                    >= np.partition(candidate_scores, -k)[-k] - _TIE_TOLERANCE
                ]
            matches.append(candidates)
            cosines.append(scores[candidates])
        match_query_idx = np.repeat(np.arange(len(queries)), list(map(len, matches)))
        return [match_query_idx, np.concatenate(matches), np.concatenate(cosines)]
