"""Champion list index: sparse vectors are retrieved only through the dimensions in which they rank highest."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.kernels.scorers import l2_normalized_entries

# Partial scores are summed as whole numbers so that the result doesn't depend on entry order.
_PARTIAL_SCALE = 1e12


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class ChampionListIndex:
    """Index of positive sparse ``items``, with postings only for entries flagged in the parallel ``leads`` array."""

    def __init__(self, items: pa.Table):
        self.count = len(items)
        item_idx, self.dimension, self.weight = l2_normalized_entries(items)
        self.lengths = np.bincount(item_idx, minlength=self.count)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.dimensions, self.slot = np.unique(self.dimension, return_inverse=True)
        champion_idx = np.flatnonzero(pc.list_flatten(items["leads"]).to_numpy())
        champion_idx = champion_idx[
            np.argsort(self.dimension[champion_idx], kind="stable")
        ]
        self.posted = (
            item_idx[champion_idx],
            self.dimension[champion_idx],
            self.weight[champion_idx],
        )

    def work(self, queries: pa.Table) -> np.ndarray:
        """Estimate the memory needed to search each query, as a number of array elements."""
        query_idx, query_dims, _ = l2_normalized_entries(queries)
        return np.bincount(
            query_idx, self._postings(query_dims)[1], len(queries)
        ) + len(self.dimensions)

    def proposals(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, item index and partial score of each candidate pair, sorted by query and item.

        An item is a candidate if it is in the champion list of one of the query's dimensions.
        """
        query_idx, query_dims, weights = l2_normalized_entries(queries)
        starts, lengths = self._postings(query_dims)
        posting_idx = _concat_ranges(starts, lengths)
        pair_keys, pair_idx = np.unique(
            np.repeat(query_idx * self.count, lengths) + self.posted[0][posting_idx],
            return_inverse=True,
        )
        products = np.floor(
            np.repeat(weights, lengths) * self.posted[2][posting_idx] * _PARTIAL_SCALE
        )
        return *np.divmod(pair_keys, self.count), np.bincount(
            pair_idx, products, len(pair_keys)
        )

    def cosines(
        self, queries: pa.Table, query_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity over all dimensions for each (``query_idx``, ``item_idx``) pair."""
        query_rows, query_dims, weights = l2_normalized_entries(queries)
        is_indexed = np.isin(query_dims, self.dimensions)
        dense = np.zeros((len(queries), len(self.dimensions)))
        dense[
            query_rows[is_indexed],
            np.searchsorted(self.dimensions, query_dims[is_indexed]),
        ] = weights[is_indexed]
        lengths = self.lengths[item_idx]
        entry_idx = _concat_ranges(self.starts[item_idx], lengths)
        pair_idx = np.repeat(np.arange(len(query_idx)), lengths)
        return np.bincount(
            pair_idx,
            dense[query_idx[pair_idx], self.slot[entry_idx]] * self.weight[entry_idx],
            len(query_idx),
        ).astype(float)

    def _postings(self, dims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = (
            np.searchsorted(self.posted[1], dims, side) for side in ("left", "right")
        )
        return starts, ends - starts
