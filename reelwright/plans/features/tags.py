"""Tag features for titles, viewers and viewer-title pairs, in long format: one row per entity and dimension ``idx``."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.vectors import dot
from reelwright.operators.factorization import factorize
from reelwright.operators.ranking import top_n
from reelwright.operators.scaling import scale_by_idf
from reelwright.plans.catalogue.titles import with_title_id
from reelwright.sources.scratch import materialize


class ProfileConfig(NamedTuple):
    """Tag profile settings: decay per recency rank, threshold for a tag to count as liked, and aggregate function."""

    decay: float
    threshold: float
    aggregate: Literal["avg", "sum", "max"] = "avg"


# Weights for tag levels 0 (unclassified), 1 (core), 2, 3 and 4 (minor).
LEVEL_WEIGHTS = (0.125, 1.0, 0.5, 0.375, 0.25)
UNRELIABLE_SOURCE = 3
DICTIONARY_SIZE = 50_000

TRAIN_PROFILE = ProfileConfig(decay=0.999, threshold=0.00001)
SERVING_PROFILE = ProfileConfig(decay=0.99, threshold=0.15)
RECENCY_FLOOR = 0.9
MIN_DEVIATION = 0.1


def title_tag_features(
    program_tags_df: DataFrame,
    current_df: DataFrame,
    titles_df: DataFrame,
    dictionary_size: int = DICTIONARY_SIZE,
    level_weights: Sequence[float] = LEVEL_WEIGHTS,
) -> DataFrame:
    """Return each valid title's ``weight`` for the most frequent tags, with a 1-based ``idx`` in tag id order.

    The dictionary is bounded by ``dictionary_size``, so it is safe to index in a single row and broadcast.
    """
    valid_tags_df = program_tags_df.filter(
        f"status = 1 AND tag_id IS NOT NULL AND tag_source != {UNRELIABLE_SOURCE} AND tag_level BETWEEN 0 AND 4"
    )
    weights_df = materialize(
        with_title_id(valid_tags_df, current_df)
        .join(titles_df.select("title_id", "content_type"), "title_id")
        .groupBy("title_id", "tag_id", "content_type")
        .agg(F.max(F.get(F.lit(list(level_weights)), "tag_level")).alias("weight"))
    )
    top_tags_df = top_n(
        weights_df.groupBy("tag_id").count(),
        [],
        [F.desc("count"), "tag_id"],
        dictionary_size,
    )
    dictionary_df = top_tags_df.agg(
        F.expr("sort_array(collect_list(tag_id)) AS tags")
    ).selectExpr("posexplode(tags)")
    return weights_df.join(
        F.broadcast(dictionary_df.toDF("place", "tag_id")), "tag_id"
    ).selectExpr("title_id", "tag_id", "content_type", "place + 1 AS idx", "weight")


def build_viewer_tag_profile(
    history_df: DataFrame, features_df: DataFrame, config: ProfileConfig
) -> DataFrame:
    """Compute tag preferences per viewer: ``mean_val`` over their movies, IDF-scaled ``idf_val``, ``val`` in [0, 1]."""
    agg_expr = f"{config.aggregate}(weight * score * greatest(pow({config.decay}D, recency), {RECENCY_FLOOR}D))"
    means_df = (
        history_df.join(features_df, "title_id")
        .groupBy("uid", "idx")
        .agg(F.expr(f"{agg_expr} AS mean_val"))
    )
    return scale_by_idf(
        materialize(means_df), "uid", "idx", "mean_val", config.threshold
    )


def compute_viewer_strengths(
    samples_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Compute ``strength`` per viewer and tag from training rows only; squaring the label favours completed movies."""
    tagged_df = samples_df.filter("split = 'train'").join(features_df, "title_id")
    return tagged_df.groupBy("uid", "idx").agg(
        F.expr("sum(weight * label * label) AS strength")
    )


def build_tag_interactions(
    samples_df: DataFrame, features_df: DataFrame, strengths_df: DataFrame
) -> DataFrame:
    """Compute strength times weight for each viewer-movie pair and each tag they share."""
    shared_tags_df = samples_df.join(features_df, "title_id").join(
        strengths_df, ["uid", "idx"]
    )
    return shared_tags_df.selectExpr(
        "uid", "title_id", "idx", "split", "label", "strength * weight AS val"
    )


def impute_profiles(
    profiles_df: DataFrame, seed: int, rank: int = 16, iterations: int = 8
) -> DataFrame:
    """Add a low-rank ``estimate`` of each value, and ``filled``, which imputes zeros with non-negative estimates."""
    viewers_df, tags_df = factorize(
        profiles_df,
        "uid",
        "idx",
        "val",
        rank=rank,
        iterations=iterations,
        penalty=0.02,
        seed=seed,
    )
    return (
        profiles_df.join(tags_df.toDF("idx", "tag_factors"), "idx")
        .join(viewers_df, "uid")
        .select("uid", "idx", "val", dot("factors", "tag_factors").alias("estimate"))
        .selectExpr("*", "if(val = 0 AND estimate >= 0, estimate, val) AS filled")
    )
