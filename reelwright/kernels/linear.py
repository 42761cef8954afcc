"""Per-task aggregations for many linear models at once, over rows of ``fold``, ``label``, ``indices`` and ``vals``."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.kernels.arrow import matrix_to_list_array

_ROWS_PER_BATCH = 1024


def _iter_fold_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield single-fold slices as the fold number, labels, and features in COO format (rows, dimensions, values)."""
    for batch in batches:
        for fold in pc.unique(batch["fold"]):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            for chunk in (
                fold_batch.slice(offset, _ROWS_PER_BATCH)
                for offset in range(0, len(fold_batch), _ROWS_PER_BATCH)
            ):
                row_idx = np.repeat(
                    np.arange(len(chunk)),
                    pc.list_value_length(chunk["indices"]).to_numpy(),
                )
                entries = (
                    chunk[column].flatten().to_numpy() for column in ("indices", "vals")
                )
                yield fold.as_py(), chunk["label"].to_numpy(), row_idx, *entries


def compute_cross_products(
    batches: Iterable[pa.RecordBatch], n_dims: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero rows of each fold's Gram matrix over the features, the label and the constant 1."""
    gram_by_fold: dict[int, np.ndarray] = {}
    for fold, labels, row_idx, dims, values in _iter_fold_slices(batches):
        active_dims, column_idx = np.unique(dims, return_inverse=True)
        dense = np.column_stack(
            [np.zeros((len(labels), len(active_dims))), labels, np.ones(len(labels))]
        )
        dense[row_idx, column_idx] = values
        gram_idx = np.append(active_dims, [n_dims, n_dims + 1])
        if fold not in gram_by_fold:
            gram_by_fold[fold] = np.zeros((n_dims + 2, n_dims + 2))
        gram_by_fold[fold][np.ix_(gram_idx, gram_idx)] += dense.T @ dense
    for fold, gram in gram_by_fold.items():
        nonzero_rows = np.flatnonzero(gram.any(axis=1))
        yield pa.record_batch(
            {
                "fold": np.full(len(nonzero_rows), fold),
                "row": nonzero_rows,
                "sums": matrix_to_list_array(gram[nonzero_rows]),
            }
        )


def compute_error_sums(
    batches: Iterable[pa.RecordBatch], models: Mapping[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of squared and absolute errors for each fold's models on that fold's rows.

    Each model is a column of coefficients with the intercept last.
    """
    for fold, labels, row_idx, dims, values in _iter_fold_slices(batches):
        if fold in models:
            predictions = [
                np.bincount(row_idx, values * model[dims], len(labels)) + model[-1]
                for model in models[fold].T
            ]
            errors = np.abs(np.array(predictions) - labels)
            sums = {"squared": (errors**2).sum(axis=1), "absolute": errors.sum(axis=1)}
            yield pa.record_batch(
                {
                    "fold": np.full(len(errors), fold),
                    "model": np.arange(len(errors)),
                    **sums,
                }
            )
