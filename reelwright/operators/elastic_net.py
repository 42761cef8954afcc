"""Cross-validation of elastic-net regression over a grid of penalties, in two passes over the data.

Each model minimises half the mean squared error plus ``strength * (mix * sum|b| + (1 - mix) * sum(b^2) / 2)``, where
b is each coefficient times its feature's standard deviation; the intercept is not penalised. This objective depends
on the data only through its Gram matrix. The first pass computes one Gram matrix per fold, each model is solved from
the sum over its training folds, and the second pass evaluates all models on their held-out rows. If the Gram matrices
would not fit in driver memory, the models are fitted one at a time with Spark ML instead.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.vectors import vector_sum
from reelwright.kernels.arrow import as_matrix
from reelwright.kernels.linear import compute_cross_products, compute_error_sums
from reelwright.operators.sparse import with_ml_features

# Fold id of the test set, which is never used for training. The models evaluated on it are fitted on all other rows.
TEST_FOLD = -1
MAX_GRAM_BYTES = 256 << 20

_INPUT_COLUMNS = ("fold", "label", "indices", "vals")
_REPORT_SCHEMA = """strength double, mix double, fold int, n_fit bigint, n_held bigint, rmse double, mae double,
    n_coefficients int"""
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 20_000


class Penalty(NamedTuple):
    strength: float
    mix: float


def solve_elastic_net(gram: np.ndarray, penalties: Sequence[Penalty]) -> np.ndarray:
    """Return one column of coefficients and intercept per penalty, given the Gram matrix of [features, label, 1].

    All penalties are solved together, using accelerated proximal gradient descent with adaptive restart.
    """
    moments = gram / gram[-1, -1]
    means = moments[-1, :-1]
    covariance = moments[:-1, :-1] - np.outer(means, means)
    non_constant = np.flatnonzero(
        np.diag(covariance)[:-1] > 1e-12 * np.diag(moments)[:-2]
    )
    stddevs = np.sqrt(np.diag(covariance)[non_constant])[:, None]
    correlation = covariance[np.ix_(non_constant, non_constant)] / stddevs / stddevs.T
    target = covariance[non_constant, -1:] / stddevs
    strength, mix = np.array(penalties, float).T
    l1, l2 = strength * mix, strength * (1 - mix)
    step_size = 1 / np.linalg.eigvalsh(correlation).max(initial=1)
    beta = lookahead = np.zeros((len(non_constant), len(penalties)))
    n_steps = np.zeros(len(penalties))
    for _ in range(_MAX_ITERATIONS):
        grad_update = lookahead - step_size * (correlation @ lookahead - target)
        new_beta = (
            np.sign(grad_update)
            * np.maximum(np.abs(grad_update) - step_size * l1, 0)
            / (1 + step_size * l2)
        )
        n_steps = np.where(
            np.sum((lookahead - new_beta) * (new_beta - beta), axis=0) > 0,
            0,
            n_steps + 1,
        )
        converged = np.abs(new_beta - lookahead).max(
            initial=0
        ) <= _TOLERANCE * step_size * np.abs(target).max(initial=0)
        beta, lookahead = new_beta, new_beta + n_steps / (n_steps + 3) * (
            new_beta - beta
        )
        if converged:
            break
    coefficients = np.zeros((len(means) - 1, len(penalties)))
    coefficients[non_constant] = beta / stddevs
    return np.vstack([coefficients, means[-1] - means[:-1] @ coefficients])


def fit_ml_model(examples: DataFrame, penalty: Penalty) -> LinearRegressionModel:
    """Minimise the same objective with Spark ML, given a ``label`` column and an ML ``features`` column.

    Spark divides its L2 penalty by the label's standard deviation, so the parameters are rescaled to compensate.
    """
    l1 = penalty.strength * penalty.mix
    reg_param = (
        l1
        + penalty.strength
        * (1 - penalty.mix)
        * examples.selectExpr("stddev_pop(label)").first()[0]
    )
    l1_ratio = l1 / reg_param if reg_param else 0.0
    return LinearRegression(
        regParam=reg_param, elasticNetParam=l1_ratio, maxIter=1000, tol=_TOLERANCE
    ).fit(examples)


def _fit_from_gram_matrices(
    train: DataFrame, n_dims: int, folds: Sequence[int], penalties: Sequence[Penalty]
) -> dict:
    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compute_cross_products(batches, n_dims)

    partial_sums = train.select(*_INPUT_COLUMNS).mapInArrow(
        compute_gram, "fold bigint, row bigint, sums array<double>"
    )
    gram_rows = (
        partial_sums.groupBy("fold", "row")
        .agg(vector_sum("sums").alias("sums"))
        .toArrow()
    )
    # Fix the summation order so that floating-point results are reproducible across runs.
    gram_rows = gram_rows.sort_by("fold")

    def sum_other_folds(fold: int) -> np.ndarray:
        others = gram_rows.filter(gram_rows["fold"].to_numpy() != fold)
        gram = np.zeros((n_dims + 2, n_dims + 2))
        np.add.at(gram, others["row"].to_numpy(), as_matrix(others["sums"]))
        return gram

    return {fold: solve_elastic_net(sum_other_folds(fold), penalties) for fold in folds}


def _fit_with_mllib(
    train: DataFrame, folds: Sequence[int], penalties: Sequence[Penalty]
) -> dict:
    examples = with_ml_features(train)
    models_by_fold = {
        fold: map(partial(fit_ml_model, examples.filter(f"fold != {fold}")), penalties)
        for fold in folds
    }
    return {
        fold: np.column_stack(
            [
                np.append(model.coefficients.toArray(), model.intercept)
                for model in models
            ]
        )
        for fold, models in models_by_fold.items()
    }


def _compute_error_sums(
    df: DataFrame, models: dict[int, np.ndarray]
) -> dict[tuple[int, int], list[float]]:
    broadcast_models = df.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compute_error_sums(batches, broadcast_models.value)

    errors = df.select(*_INPUT_COLUMNS).mapInArrow(
        score, "fold bigint, model bigint, squared double, absolute double"
    )
    totals = (
        errors.groupBy("fold", "model")
        .agg(F.sum("squared"), F.sum("absolute"))
        .collect()
    )
    broadcast_models.destroy()
    return {(fold, model): sums for fold, model, *sums in totals}


def cross_validate(
    df: DataFrame,
    n_folds: int,
    penalties: Sequence[Penalty],
    max_gram_bytes: int = MAX_GRAM_BYTES,
) -> DataFrame:
    """Return ``n_fit``, ``n_held``, held-out ``rmse`` and ``mae``, and ``n_coefficients`` for each penalty and fold.

    ``df`` holds materialized sparse vectors with a ``label`` and a ``fold`` (zero-based, or ``TEST_FOLD``). The error
    metrics are null for folds with no training rows or no held-out rows.
    """
    stats = df.groupBy("fold").agg(F.count("*"), F.max("n_dims")).collect()
    sizes = {fold: size for fold, size, _ in stats}
    n_dims = max((width for *_, width in stats), default=0)
    folds = range(TEST_FOLD, n_folds)
    n_train = {
        fold: sum(
            size for other, size in sizes.items() if other not in (fold, TEST_FOLD)
        )
        for fold in folds
    }
    train = df.filter(f"fold != {TEST_FOLD}")
    trainable_folds = [fold for fold in folds if n_train[fold]]
    if 8 * n_folds * (n_dims + 2) ** 2 <= max_gram_bytes:
        models = _fit_from_gram_matrices(train, n_dims, trainable_folds, penalties)
    else:
        models = _fit_with_mllib(train, trainable_folds, penalties)
    errors = _compute_error_sums(df, models)
    report = []
    for penalty_idx, penalty in enumerate(penalties):
        for fold in folds:
            error_sums = errors.get((fold, penalty_idx))
            n_held_out = sizes.get(fold, 0)
            metrics = (
                ((error_sums[0] / n_held_out) ** 0.5, error_sums[1] / n_held_out)
                if error_sums
                else (None, None)
            )
            n_nonzero = (
                int(np.count_nonzero(models[fold][:-1, penalty_idx]))
                if fold in models
                else None
            )
            report.append(
                (
                    *map(float, penalty),
                    fold,
                    n_train[fold],
                    n_held_out,
                    *metrics,
                    n_nonzero,
                )
            )
    return df.sparkSession.createDataFrame(report, _REPORT_SCHEMA)


def select_best_penalty(report: DataFrame) -> Penalty | None:
    """Return the penalty with the lowest mean RMSE, ignoring the test fold. Ties go to higher strength, then mix."""
    by_penalty = report.filter(f"fold != {TEST_FOLD} AND rmse IS NOT NULL").groupBy(
        "strength", "mix"
    )
    mean_errors = by_penalty.agg(F.expr("round(avg(rmse), 12) AS error"))
    best = mean_errors.orderBy("error", F.desc("strength"), F.desc("mix")).first()
    return best and Penalty(best.strength, best.mix)
