"""Scorer factories. Each takes a block of items and returns a function mapping a block of queries to a score matrix."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.kernels.arrow import as_matrix

_ROWS_PER_BATCH = 512


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def unit_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors)
    normalized = np.empty(matrix.shape, np.result_type(matrix, 1.0))
    for offset in range(0, len(matrix), _ROWS_PER_BATCH):
        rows = matrix[offset : offset + _ROWS_PER_BATCH]
        max_abs = np.abs(rows).max(axis=1, keepdims=True)
        rows = rows / np.where(max_abs > 0, max_abs, 1)
        normalized[offset : offset + len(rows)] = rows / np.where(
            max_abs > 0, np.linalg.norm(rows, axis=1, keepdims=True), 1
        )
    return normalized


def dot_scorer(items: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Score by the dot product of ``vector``."""
    item_matrix = as_matrix(items["vector"]).T
    return lambda queries: as_matrix(queries["vector"]) @ item_matrix


def cosine_scorer(items: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Score by the cosine similarity of ``vector``. All-zero vectors score 0."""
    item_matrix = unit_matrix(items["vector"]).T
    return lambda queries: unit_matrix(queries["vector"]) @ item_matrix


def distance_scorer(items: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Score so that the nearest item by Euclidean distance ranks first."""
    item_matrix = as_matrix(items["vector"]).T
    squared_norms = (item_matrix**2).sum(axis=0)
    return (
        lambda queries: 2 * as_matrix(queries["vector"]) @ item_matrix - squared_norms
    )


def l2_normalized_entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_idx = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["indices"]).to_numpy()
    )
    values = _flatten_to_numpy(rows["vals"])
    return (
        row_idx,
        _flatten_to_numpy(rows["indices"]),
        values / np.sqrt(np.bincount(row_idx, values**2))[row_idx],
    )


def sparse_cosine_scorer(items: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Score positive sparse vectors by cosine using the tile's posting lists. Pairs sharing no dimension score 0."""
    item_idx, item_dims, item_weights = l2_normalized_entries(items)
    order = np.argsort(item_dims, kind="stable")
    item_idx, item_dims, item_weights = (
        item_idx[order],
        item_dims[order],
        item_weights[order],
    )

    def score(queries: pa.Table) -> np.ndarray:
        query_idx, query_dims, query_weights = l2_normalized_entries(queries)
        starts = np.searchsorted(item_dims, query_dims, "left")
        lengths = np.searchsorted(item_dims, query_dims, "right") - starts
        posting_idx = np.arange(lengths.sum()) + np.repeat(
            starts - (np.cumsum(lengths) - lengths), lengths
        )
        flat_idx = np.repeat(query_idx * len(items), lengths) + item_idx[posting_idx]
        scores = np.bincount(
            flat_idx,
            np.repeat(query_weights, lengths) * item_weights[posting_idx],
            len(queries) * len(items),
        )
        return scores.astype(np.float64, copy=False).reshape(len(queries), len(items))

    return score
