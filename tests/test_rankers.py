from datetime import date

import numpy as np
import pytest
from reelwright.operators.factorization import factorize
from reelwright.operators.sparse import with_ml_features
from reelwright.operators.wide_model import WideAndDeep
from tests.support import make_df, collect_sorted_tuples

VECTOR_SCHEMA = "uid string, title_id string, split string, label double, n_dims int, indices array<int>, vals array<double>"


def relative_rmse(predictions, split, label_col="label"):
    """Return the RMSE on a split, relative to a baseline that predicts the mean label of the 'fit' split."""
    rows = predictions[predictions.part == split]
    train_mean = predictions[predictions.part == "fit"][label_col].mean()
    return np.sqrt(
        ((rows.prediction - rows[label_col]) ** 2).mean()
        / ((train_mean - rows[label_col]) ** 2).mean()
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows with labels linear in dimensions 0 and 1; dimension 2 is noise, 3 is constant and 4 is never set."""
    features = np.random.default_rng(0).random((1500, 3))
    rows = [
        (
            f"u{n % 10}",
            f"t{n}",
            "test" if n < 100 else "train",
            0.3 + x[0] + x[1] / 2,
            5,
            [0, 1, 2, 3],
            [*x, 1],
        )
        for n, x in enumerate(features)
    ]
    return make_df(
        spark, VECTOR_SCHEMA, [*rows, ("u0", "empty", "test", 0.3, 5, [], [])]
    )


def test_models_are_independent_of_default_parallelism(spark, monkeypatch):
    ratings_df = spark.range(30_000).selectExpr(
        "id % 997 AS uid", "id % 31 AS title_id", "double(id % 5) AS label"
    )
    vectors_df = ratings_df.filter("uid < 200").selectExpr(
        "*", "array(int(title_id)) AS indices", "array(1D) AS vals"
    )

    def train_models(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        _, title_factors_df = factorize(
            ratings_df, "uid", "title_id", "label", rank=2, iterations=1, penalty=0.1
        )
        wide_model = WideAndDeep.fit(
            vectors_df, ["uid", "title_id"], 31, seed=0, width=2, passes=1
        )
        return [
            factors for _, factors in collect_sorted_tuples(title_factors_df)
        ], wide_model.weights

    for serial_weights, parallel_weights in zip(
        train_models(1), train_models(4), strict=True
    ):
        np.testing.assert_allclose(serial_weights, parallel_weights, atol=1e-4)


def test_model_too_large_to_broadcast_is_rejected(planted):
    with pytest.raises(ValueError, match="too many to broadcast"):
        WideAndDeep.fit(planted, ["title_id"], 10_000_000, seed=0)
