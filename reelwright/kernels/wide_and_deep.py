"""Per-task mini-batch training and prediction for the wide models.

``weights`` has one row per feature: its linear weight, then its embedding. Two more rows follow: the intercept
with the hidden layer's biases, and the hidden layer's output weights. A *head* takes a mini-batch's dense feature
values, the weight rows of its active features and the output weights. It returns the predictions and a backward
function that maps prediction errors to the gradients of the input and output weights.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.kernels.arrow import matrix_to_list_array

_MINI_BATCH_SIZE = 64

Head = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, Callable]]


def _iter_mini_batches(
    batch: pa.RecordBatch, n_dims: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each mini-batch with its active dimensions and their dense values; the last column is a bias of 1."""
    for offset in range(0, len(batch), _MINI_BATCH_SIZE):
        mini_batch = batch.slice(offset, _MINI_BATCH_SIZE)
        active_dims, column = np.unique(
            mini_batch["indices"].flatten().to_numpy(), return_inverse=True
        )
        row = np.repeat(
            np.arange(len(mini_batch)),
            pc.list_value_length(mini_batch["indices"]).to_numpy(),
        )
        values = np.zeros((len(mini_batch), len(active_dims) + 1), np.float32)
        values[row, column] = mini_batch["vals"].flatten().to_numpy()
        values[:, -1] = 1
        yield mini_batch, np.append(active_dims, n_dims), values


def rectified_layer(
    values: np.ndarray, inputs: np.ndarray, output: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Compute the linear term plus one ReLU layer over the weighted sum of the embeddings."""
    pre_activations = values @ inputs
    hidden = np.maximum(pre_activations[:, 1:], 0)

    def backward(error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            values.T @ np.column_stack([error, np.outer(error, output) * (hidden > 0)]),
            error @ hidden,
        )

    return pre_activations[:, 0] + hidden @ output, backward


def pairwise_products(
    values: np.ndarray, inputs: np.ndarray, output: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Compute a factorization machine: the linear term plus ``x_i * x_j * dot(v_i, v_j)`` for every feature pair.

    Pairs are never materialized: their total is half of (square of sum - sum of squares) of the weighted embeddings.
    """
    features = values[:, :-1]
    embeddings = inputs[:-1, 1:]
    embedding_sums = features @ embeddings
    squared_features = features**2
    interactions = (
        np.sum(embedding_sums**2, axis=1)
        - squared_features @ np.sum(embeddings**2, axis=1)
    ) / 2

    def backward(error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedding_grad = (
            features.T @ (error[:, None] * embedding_sums)
            - (error @ squared_features)[:, None] * embeddings
        )
        return np.column_stack(
            [error @ values, np.pad(embedding_grad, ((0, 1), (0, 0)))]
        ), np.zeros_like(output)

    return values @ inputs[:, 0] + interactions, backward


def predict(
    batch: pa.RecordBatch, weights: np.ndarray, head: Head = rectified_layer
) -> np.ndarray:
    """Return the model's prediction for every row."""
    predictions = [
        head(values.astype(np.float64), weights[active_dims], weights[-1, 1:])[0]
        for _, active_dims, values in _iter_mini_batches(batch, len(weights) - 2)
    ]
    return np.concatenate([[], *predictions])


def run_adagrad_epoch(
    batches: Iterable[pa.RecordBatch],
    initial_weights: np.ndarray,
    learning_rate: float,
    head: Head = rectified_layer,
) -> pa.RecordBatch:
    """Run one AdaGrad epoch on the squared error of ``label``; return the ``change`` of each updated weight ``row``."""
    weights = initial_weights.copy()
    squared_grad_sums = np.ones_like(initial_weights)

    def apply_gradient(rows, gradient: np.ndarray) -> None:
        squared_grad_sums[rows] = updated_sums = squared_grad_sums[rows] + gradient**2
        weights[rows] -= learning_rate * gradient / np.sqrt(updated_sums)

    for batch in batches:
        for mini_batch, active_dims, values in _iter_mini_batches(
            batch, len(weights) - 2
        ):
            prediction, backward = head(values, weights[active_dims], weights[-1, 1:])
            input_grad, output_grad = backward(
                prediction - mini_batch["label"].to_numpy().astype(np.float32)
            )
            apply_gradient(active_dims, input_grad)
            apply_gradient(-1, np.append(0, output_grad))
    updated_rows = np.flatnonzero((weights != initial_weights).any(axis=1))
    return pa.record_batch(
        {
            "row": updated_rows,
            "change": matrix_to_list_array(
                weights[updated_rows] - initial_weights[updated_rows]
            ),
        }
    )
