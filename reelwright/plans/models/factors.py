"""Viewer and title latent factors, whose dot product predicts preference.

A *factor model* is a single table of ``side`` ('viewer' or 'title'), ``id`` and ``factors``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import EMBEDDING_SIZE, LONG_FORM_TYPES
from reelwright.functions.dates import in_last_n_days
from reelwright.operators.factorization import factorize
from reelwright.operators.frames import union_with_label
from reelwright.operators.means import average_linked_vectors

TRAINING_DAYS = 300


def get_viewer_factors(model_df: DataFrame) -> DataFrame:
    return model_df.filter("side = 'viewer'").selectExpr("id AS uid", "factors")


def get_title_factors(model_df: DataFrame) -> DataFrame:
    return model_df.filter("side = 'title'").selectExpr("id AS title_id", "factors")


def _build_factor_model(viewers_df: DataFrame, titles_df: DataFrame) -> DataFrame:
    return union_with_label(
        {
            "viewer": viewers_df.toDF("id", "factors"),
            "title": titles_df.toDF("id", "factors"),
        },
        "side",
    )


def build_ratings(
    totals_df: DataFrame,
    end_day: date,
    days: int = TRAINING_DAYS,
    content_types: Sequence[str] = LONG_FORM_TYPES,
) -> DataFrame:
    """Return one ``rating`` per viewer and title whose last interaction was in the ``days`` days before ``end_day``."""
    recent_df = totals_df.filter(F.col("content_type").isin(*content_types)).filter(
        in_last_n_days("optime", end_day, days)
    )
    return recent_df.groupBy("uid", "title_id").agg(F.expr("sum(score) AS rating"))


def train_factors(
    ratings_df: DataFrame,
    seed: int,
    rank: int = 32,
    iterations: int = 10,
    reg_param: float = 1.0,
    confidence: float = 10.0,
) -> DataFrame:
    """Train a factor model on implicit feedback.

    Ratings are log-transformed because a series accumulates a score per episode and would otherwise carry
    fifty times the weight of a movie.
    """
    viewers_df, titles_df = factorize(
        ratings_df.withColumn("rating", F.log1p("rating")),
        "uid",
        "title_id",
        "rating",
        rank=rank,
        iterations=iterations,
        penalty=reg_param,
        confidence=confidence,
        seed=seed,
    )
    return _build_factor_model(viewers_df, titles_df)


def build_embedding_factors(ratings_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Build a factor model without training: titles use their embedding, viewers the mean of their rated titles."""
    viewers_df = average_linked_vectors(
        ratings_df, "uid", vectors_df, "title_id", EMBEDDING_SIZE
    )
    return _build_factor_model(viewers_df, vectors_df.select("title_id", "vector"))
