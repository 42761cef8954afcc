"""Viewing histories used for feature engineering and model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_MOVIE
from reelwright.operators.lists import explode_lists
from reelwright.operators.ranking import rank_short_lists, top_n
from reelwright.plans.charts.popularity import MIN_VIEW_SCORE

TRAIN_SIZE = 50
MIN_MOVIES = 5
# Devices with at least this many movies are assumed to be shop displays or bots.
MAX_MOVIES_EXCLUSIVE = 500
LABEL_CAP = 2
SERVING_HISTORY_SIZE = 2000
PADDED_HISTORY_SIZE = 20


def train_test_split(
    totals_df: DataFrame,
    active_viewers_df: DataFrame,
    train_size: int = TRAIN_SIZE,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Assign each active viewer's latest movies to the 'train' ``split``, holding out the most recent as 'test'.

    The held-out movie is dropped if it was watched more than once.
    """
    watched_df = totals_df.filter(f"{IS_MOVIE} AND score >= {MIN_VIEW_SCORE}")
    valid_viewers_df = (
        watched_df.groupBy("uid")
        .count()
        .filter(f"count >= {min_movies} AND count < {MAX_MOVIES_EXCLUSIVE}")
    )
    latest_df = top_n(
        watched_df, ["uid"], [F.desc("optime"), F.desc("title_id")], train_size + 1
    )
    samples_df = latest_df.join(
        valid_viewers_df.join(active_viewers_df, "uid", "left_semi"), "uid", "left_semi"
    )
    return samples_df.filter("rank > 1 OR score <= 1").selectExpr(
        "uid",
        "title_id",
        "if(rank = 1, 'test', 'train') AS split",
        "optime",
        f"least(score, {LABEL_CAP}D) AS label",
    )


def _with_recency(history_df: DataFrame) -> DataFrame:
    ranked_df = rank_short_lists(
        history_df, ["uid"], [F.desc("optime"), "title_id"], "recency"
    )
    return ranked_df.select("uid", "title_id", "score", "recency")


def build_train_history(samples_df: DataFrame) -> DataFrame:
    """Convert training rows to a history of ``uid``, ``title_id``, ``score`` and ``recency`` (1 for the latest)."""
    return _with_recency(
        samples_df.filter("split = 'train'").withColumnRenamed("label", "score")
    )


def build_serving_history(
    totals_df: DataFrame, active_viewers_df: DataFrame, size: int = SERVING_HISTORY_SIZE
) -> DataFrame:
    """Build a history of each active viewer's highest-scoring movies, with no holdout."""
    watched_df = totals_df.filter(f"{IS_MOVIE} AND score > {MIN_VIEW_SCORE}")
    top_movies_df = top_n(watched_df, ["uid"], [F.desc("score"), "title_id"], size)
    return _with_recency(top_movies_df.join(active_viewers_df, "uid", "left_semi"))


def build_history_padding(
    samples_df: DataFrame, factor_recs_df: DataFrame, size: int = PADDED_HISTORY_SIZE
) -> DataFrame:
    """Return top recommendations that pad short training histories to ``size``, excluding the viewer's test movie."""
    lengths_df = (
        samples_df.filter("split = 'train'")
        .groupBy("uid")
        .agg(F.expr("int(count(*)) AS n_train"))
    )
    # At most n_train + 1 candidates are skipped and size - n_train taken, so only the first size + 1 are needed.
    to_pad_df = factor_recs_df.join(lengths_df.filter(f"n_train < {size}"), "uid")
    candidates_df = explode_lists(to_pad_df, "title_id", first=size + 1, score="scores")
    unseen_df = candidates_df.join(samples_df, ["uid", "title_id"], "left_anti")
    padding_df = rank_short_lists(unseen_df, ["uid"], ["rank"]).filter(
        f"rank <= {size} - n_train"
    )
    return padding_df.select("uid", "title_id", "score", "n_train")
