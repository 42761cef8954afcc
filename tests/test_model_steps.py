"""Tests for cluster merging, elastic net grid search and the factorisation machine."""

from itertools import combinations

import numpy as np
import pytest

from reelwright.domain import EMBEDDING_SIZE
from reelwright.kernels.wide_and_deep import pairwise_products
from reelwright.operators import elastic_net
from reelwright.operators.elastic_net import Penalty
from reelwright.operators.sparse import with_ml_features
from reelwright.operators.wide_model import FactorisationMachine
from reelwright.plans.models.clusters import merge_clusters
from tests import plain
from tests.support import cosines, make_df, collect_sorted_tuples

TITLE_SCHEMA = (
    "title_id string, content_type string, cluster_id int, vector array<double>"
)
TRAINING_SCHEMA = (
    "id int, fold int, label double, n_dims int, indices array<int>, vals array<double>"
)
PENALTIES = [Penalty(0.01, 1.0), Penalty(0.3, 0.5), Penalty(0.1, 0.0)]


def run_merge_clusters(
    spark, vectors: np.ndarray, initial_ids: list[int], content_types: list[str]
) -> list:
    padded = np.pad(vectors, ((0, 0), (0, EMBEDDING_SIZE - vectors.shape[1]))).tolist()
    titles_df = make_df(
        spark,
        TITLE_SCHEMA,
        [
            (f"t{n:03d}", *row)
            for n, row in enumerate(zip(content_types, initial_ids, padded))
        ],
    )
    return merge_clusters(titles_df, titles_df).orderBy("title_id").collect()


def test_merge_clusters_matches_all_pairs_reference(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(120, 3))
    initial_ids = rng.integers(200, size=120).tolist()
    vectors[:3], vectors[3:5], initial_ids[:5] = (
        vectors[0],
        0,
        [303, 301, 302, 304, 305],
    )
    rows = run_merge_clusters(spark, vectors, initial_ids, ["tv"] * 90 + ["kids"] * 30)
    for type_slice in (slice(0, 90), slice(90, 120)):
        final_ids = np.array(
            plain.reference_merge_clusters(vectors[type_slice], initial_ids[type_slice])
        )
        centroids = np.array(
            [
                vectors[type_slice][final_ids == cluster_id].mean(axis=0)
                for cluster_id in final_ids
            ]
        )
        similarity = cosines(vectors[type_slice], centroids).diagonal()
        expected_kept = [
            score >= 0.9 and sum(similarity[final_ids == cluster_id] >= 0.9) > 1
            for cluster_id, score in zip(final_ids, similarity)
        ]
        actual = [
            (row.start_id, row.cluster_id, row.n_members, row.kept)
            for row in rows[type_slice]
        ]
        assert actual == list(
            zip(
                initial_ids[type_slice],
                final_ids,
                [sum(final_ids == cluster_id) for cluster_id in final_ids],
                expected_kept,
            )
        )
        np.testing.assert_allclose(
            [row.similarity for row in rows[type_slice]], similarity, atol=1e-9
        )


def test_merge_clusters_recovers_split_synthetic_clusters(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(3, 32)), 8, axis=0) + rng.normal(
        0, 0.1, (24, 32)
    )
    rows = run_merge_clusters(
        spark, vectors, [n // 2 for n in range(24)], ["movie"] * 24
    )
    assert [(row.cluster_id, row.kept) for row in rows] == [
        (n // 8 * 4, True) for n in range(24)
    ]


def make_training_df(
    spark, features: np.ndarray, labels: np.ndarray, folds: np.ndarray
):
    vectors = (
        (len(row), np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for row in features
    )
    rows = [
        (n, int(folds[n]), float(labels[n]), *vector)
        for n, vector in enumerate(vectors)
    ]
    return make_df(spark, TRAINING_SCHEMA, rows).repartition(3)


@pytest.fixture(scope="module")
def regression():
    """Return features, labels and folds. The sparse features vary in scale and include all-zero, constant and nearly collinear columns."""
    rng = np.random.default_rng(0)
    features = (
        rng.lognormal(size=(400, 12))
        * (rng.random((400, 12)) < 0.4)
        * np.geomspace(0.01, 10, 12)
    )
    features[:, 0], features[:, 1], features[:, 2] = (
        0,
        0.3,
        features[:, 3] + rng.normal(0, 0.02, 400),
    )
    labels = 20 * features[:, 3] - features[:, 9] + rng.normal(5, 2, 400)
    return features, labels, rng.integers(-1, 2, 400)


@pytest.mark.parametrize(
    "room", [elastic_net.MAX_GRAM_BYTES, 0], ids=["from sums", "one by one"]
)
def test_cross_validation_matches_reference_for_every_fold_and_penalty(
    spark, regression, room
):
    features, labels, folds = regression
    report = elastic_net.cross_validate(
        make_training_df(spark, *regression), 3, PENALTIES, room
    ).collect()
    assert len(report) == 12
    for row in report:
        train_mask = (folds != row.fold) & (folds >= 0)
        holdout_mask = folds == row.fold
        model = plain.reference_elastic_net(
            features[train_mask], labels[train_mask], row.strength, row.mix
        )
        errors = np.abs(
            features[holdout_mask] @ model[:-1] + model[-1] - labels[holdout_mask]
        )
        assert (row.n_fit, row.n_held, row.n_coefficients) == (
            sum(train_mask),
            sum(holdout_mask),
            np.count_nonzero(model[:-1]),
        )
        expected_metrics = (
            pytest.approx((np.sqrt(np.mean(errors**2)), errors.mean()), rel=1e-4)
            if holdout_mask.any()
            else (None, None)
        )
        assert (row.rmse, row.mae) == expected_metrics


def test_pairwise_term_and_gradient_match_explicit_sum():
    rng = np.random.default_rng(0)
    values = np.column_stack([rng.normal(size=(4, 6)), np.ones(4)])
    weights = rng.normal(size=(7, 4))

    def predict_reference(params: np.ndarray) -> np.ndarray:
        interactions = (
            values[:, i] * values[:, j] * (params[i, 1:] @ params[j, 1:])
            for i, j in combinations(range(6), 2)
        )
        return values @ params[:, 0] + sum(interactions)

    predictions, gradient_fn = pairwise_products(values, weights, np.zeros(3))
    np.testing.assert_allclose(predictions, predict_reference(weights))
    errors = rng.normal(size=4)
    steps = 1e-6 * np.eye(28).reshape(28, 7, 4)
    numerical_gradient = [
        errors
        @ (predict_reference(weights + step) - predict_reference(weights - step))
        / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        gradient_fn(errors)[0].ravel(), numerical_gradient, atol=1e-6
    )


def test_factorisation_machine_learns_interaction_that_linear_model_cannot(spark):
    preferences, genres = np.random.default_rng(0).integers(6, size=(2, 6000))
    features = np.hstack([np.eye(6)[preferences], np.eye(6)[genres]])
    labels = (preferences + genres) % 2
    df = make_training_df(spark, features, labels, np.arange(6000) % 6 - 1)
    train_df = df.filter("fold >= 0")
    test_df = df.filter("fold < 0")
    linear_predictions_df = elastic_net.fit_ml_model(
        with_ml_features(train_df), Penalty(0.001, 0.5)
    ).transform(with_ml_features(test_df))
    fm_model = FactorisationMachine.fit(train_df, ["id"], 12, seed=0, width=4)
    fm_predictions_df = FactorisationMachine.from_frame(
        fm_model.to_frame(spark)
    ).transform(test_df)
    rmses = [
        predictions_df.selectExpr("sqrt(avg(pow(prediction - label, 2)))").first()[0]
        for predictions_df in (linear_predictions_df, fm_predictions_df)
    ]
    assert rmses[0] > 0.49 and rmses[1] < 0.05
