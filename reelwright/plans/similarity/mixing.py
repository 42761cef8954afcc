"""Merge candidates from several sources into the similar-title lists that are served."""

from pyspark.sql import DataFrame

from reelwright.domain import IS_MOVIE
from reelwright.functions.vectors import mean_vector
from reelwright.operators.lists import (
    fold,
    take_head_and_safe_tail,
    join_source_lists,
    concat_lists,
    explode_lists,
)
from reelwright.plans.similarity.neighbours import SIMILAR_LIST_SIZE

EXIT_HEAD_SIZE = 20
EXIT_SAFE_TAIL_SIZE = 10


def merge_similar_lists(
    vector_lists: DataFrame,
    tag_lists: DataFrame,
    fallback_lists: DataFrame,
    size: int = SIMILAR_LIST_SIZE,
) -> DataFrame:
    """Concatenate embedding neighbours, tag neighbours and the fallback, in that order, so every title has a list."""
    sources = {"vectors": vector_lists, "tags": tag_lists, "fallback": fallback_lists}
    return concat_lists(
        join_source_lists(["content_type", "title_id"], sources), list(sources), size
    ).drop(*sources)


def compute_audience_factors(
    totals: DataFrame, viewer_factors: DataFrame, titles: DataFrame
) -> DataFrame:
    """Compute the mean ``factors`` of the distinct viewers of each title in ``titles``."""
    audience = (
        totals.join(titles, "title_id", "left_semi")
        .select("uid", "title_id")
        .distinct()
    )
    return (
        audience.join(viewer_factors, "uid")
        .groupBy("title_id")
        .agg(mean_vector("factors").alias("factors"))
    )


def people_also_like(
    behaviour_lists: DataFrame,
    vector_lists: DataFrame,
    tag_lists: DataFrame,
    titles: DataFrame,
) -> DataFrame:
    """Build the recommendations for each movie's exit screen. The tail of each source's list excludes risk 1 movies."""
    movies = titles.filter(IS_MOVIE).selectExpr("title_id AS item", "risk")

    def truncate_lists(lists: DataFrame) -> DataFrame:
        items_with_risk = explode_lists(lists.filter(IS_MOVIE)).join(movies, "item")
        return fold(
            take_head_and_safe_tail(
                items_with_risk,
                "title_id",
                "risk != 1",
                EXIT_HEAD_SIZE,
                EXIT_SAFE_TAIL_SIZE,
            ),
            ["title_id"],
            "item",
        )

    sources = {
        "behaviour": truncate_lists(behaviour_lists),
        "vectors": truncate_lists(vector_lists),
        "tags": truncate_lists(tag_lists),
    }
    return concat_lists(
        join_source_lists(["title_id"], sources),
        list(sources),
        EXIT_HEAD_SIZE + EXIT_SAFE_TAIL_SIZE,
    ).drop(*sources)
