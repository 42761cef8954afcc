"""Regression on high-dimensional sparse vectors: a linear term plus a term based on per-dimension embeddings.

The embedding term is one ReLU layer in the wide-and-deep model (Cheng et al., 2016), and all pairwise
interactions in the factorisation machine (Rendle, 2010). Spark ML lacks the former, and its implementation of the
latter touches every parameter for every row, which is too slow at 150,000 dimensions. Training uses iterative
parameter mixing (McDonald, Hall and Mann, 2010): in each pass every task runs gradient descent on its partition
from the same weights, and Spark averages the updates per dimension. Model size depends only on the dimensions,
and is validated before training.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.draws import random_sort_key
from reelwright.functions.vectors import mean_vector, norm
from reelwright.kernels.arrow import as_matrix, matrix_to_list_array
from reelwright.kernels.wide_and_deep import (
    run_adagrad_epoch,
    pairwise_products,
    predict,
    rectified_layer,
)
from reelwright.operators.sparse import VECTOR_COLUMNS
from reelwright.sources.scratch import checkpoint_root

_MAX_MODEL_BYTES = 256 << 20


class WideAndDeep:
    """A trained wide-and-deep model; see ``kernels.wide_and_deep`` for the layout of ``weights``."""

    head = staticmethod(rectified_layer)

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        keys: Sequence[str],
        n_dims: int,
        seed: int,
        width: int = 64,
        passes: int = 4,
        learning_rate: float = 0.15,
        num_local_models: int = 8,
        rows_per_model: tuple[int, int] = (4000, 1_000_000),
    ) -> Self | None:
        """Fit ``label`` with squared-error loss and embeddings of size ``width``; return None for empty input.

        Rows are partitioned and sorted in a pseudo-random order derived from the identifying columns ``keys``.
        The step size is ``learning_rate`` divided by the mean vector norm, since a large vector updates many
        weights at once. Each pass averages ``num_local_models`` models regardless of cluster size; that number
        is adjusted to keep partition sizes within ``rows_per_model``.
        """
        if (n_dims + 2) * (width + 1) * 4 > _MAX_MODEL_BYTES:
            raise ValueError(
                f"{n_dims} dimensions of width {width} are too many to broadcast"
            )
        stats_exprs = (
            "count(*)",
            "round(coalesce(avg(label), 0), 6)",
            "round(greatest(avg(length), 1), 6)",
        )
        row_count, mean_label, mean_norm = (
            vectors.withColumn("length", norm("vals")).selectExpr(*stats_exprs).first()
        )
        if row_count == 0:
            return None
        weights = np.random.default_rng(seed).normal(0, 0.01, (n_dims + 2, width + 1))
        weights[-1] *= 5
        weights[:, 0] = 0
        weights[n_dims, 0] = mean_label
        model = cls(weights)
        min_rows, max_rows = rows_per_model
        num_partitions = max(
            math.ceil(row_count / max_rows),
            min(math.ceil(row_count / min_rows), num_local_models),
        )
        with_sort_key = vectors.select(
            "label", "indices", "vals", random_sort_key(seed, *keys).alias("draw")
        )
        checkpoint_root(vectors.sparkSession)
        train_df = (
            with_sort_key.repartition(num_partitions, "draw")
            .sortWithinPartitions("draw")
            .checkpoint()
        )
        for _ in range(passes):
            model._mix(train_df, learning_rate / mean_norm)
        return model

    def _mix(self, train_df: DataFrame, learning_rate: float) -> None:
        broadcast_weights = train_df.sparkSession.sparkContext.broadcast(self.weights)
        head = self.head

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield run_adagrad_epoch(
                batches, broadcast_weights.value, learning_rate, head
            )

        updates = train_df.mapInArrow(
            train_partition, "row bigint, change array<double>"
        )
        mean_updates = (
            updates.groupBy("row")
            .agg(mean_vector("change", self.weights.shape[1]).alias("change"))
            .toArrow()
        )
        broadcast_weights.destroy()
        self.weights[mean_updates["row"].to_numpy()] += as_matrix(
            mean_updates["change"]
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Replace the vector columns with ``prediction``, rounded so that equal vectors score the same in any batch."""
        broadcast_weights = vectors.sparkSession.sparkContext.broadcast(self.weights)
        head = self.head
        passthrough_cols = [
            column for column in vectors.columns if column not in VECTOR_COLUMNS
        ]

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = predict(batch, broadcast_weights.value, head).round(9)
                yield batch.select(passthrough_cols).append_column(
                    "prediction", pa.array(predictions)
                )

        return vectors.mapInArrow(
            predict_partition,
            vectors.select(
                *passthrough_cols, F.expr("double(NULL) AS prediction")
            ).schema,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with columns ``row`` and ``weights``."""
        table = pa.table(
            {
                "row": np.arange(len(self.weights)),
                "weights": matrix_to_list_array(self.weights),
            }
        )
        return spark.createDataFrame(table)

    @classmethod
    def from_frame(cls, weights_df: DataFrame) -> Self:
        return cls(as_matrix(weights_df.toArrow().sort_by("row")["weights"]))


class FactorisationMachine(WideAndDeep):
    """A pairwise interaction model. It has no hidden layer, so the hidden-layer weights are unused."""

    head = staticmethod(pairwise_products)
