"""Personalized candidates from clusters, unfinished series, the last watched movie and search clicks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_MOVIE
from reelwright.functions.dates import in_last_n_days, since_days_ago
from reelwright.operators.joins import shuffled_join
from reelwright.operators.lists import reweight, explode_lists
from reelwright.operators.ranking import (
    first_per_key,
    number_rows,
    rank_short_lists,
    top_n,
)
from reelwright.plans.catalogue.titles import with_title_id
from reelwright.plans.charts.popularity import MIN_VIEW_SCORE
from reelwright.plans.models.clusters import CLUSTER_KEYS
from reelwright.plans.recommend.by_factors import EDITOR_PICK_WEIGHT
from reelwright.sources.scratch import materialize

MAX_FAVOURITE_CLUSTERS = 80
CLUSTER_LIST_SIZE = 50
CONTINUE_WATCHING_DAYS = 8
CLICK_DAYS = 7
CLICK_LIST_SIZE = 20
SEEN_WEIGHT = 0.5


def recommend_from_clusters(
    affinity_df: DataFrame, closeness_df: DataFrame, seen_df: DataFrame
) -> DataFrame:
    """Recommend the unblocked title closest to the centroid in each of a viewer's top clusters.

    Members are ranked by closeness (``seat``). The first unblocked rank follows the consecutive run of blocked ranks
    starting at 1, so the cost scales with the viewer's history rather than with cluster size.
    """
    viewer_cluster_keys = ["uid", *CLUSTER_KEYS]
    member_ranks_df = materialize(
        number_rows(
            closeness_df, CLUSTER_KEYS, [F.desc("closeness"), "title_id"], "seat"
        ).drop("closeness")
    )
    top_clusters_df = top_n(
        affinity_df,
        ["uid"],
        [F.round("affinity", 9).desc(), *CLUSTER_KEYS],
        MAX_FAVOURITE_CLUSTERS,
        "place",
    )
    blocked_df = (
        seen_df.filter("blocked")
        .join(member_ranks_df, "title_id")
        .select(*viewer_cluster_keys, "seat")
    )
    blocked_prefix = "filter(sort_array(collect_set(seat)), (number, earlier) -> number = earlier + 1)"
    first_unblocked_df = (
        blocked_df.groupBy(*viewer_cluster_keys)
        .agg(F.expr(f"size({blocked_prefix}) + 1L AS first_free"))
        .filter("first_free > 1")
    )
    candidates_df = top_clusters_df.join(
        first_unblocked_df, viewer_cluster_keys, "left"
    ).selectExpr(*viewer_cluster_keys, "place", "coalesce(first_free, 1) AS seat")
    ranked_df = top_n(
        candidates_df.join(member_ranks_df, [*CLUSTER_KEYS, "seat"]),
        ["uid"],
        ["place"],
        CLUSTER_LIST_SIZE,
    )
    return ranked_df.select("uid", "rank", "title_id", *CLUSTER_KEYS)


def recommend_continue_watching(
    episode_scores_df: DataFrame, current_df: DataFrame, run_day: date
) -> DataFrame:
    """Recommend each viewer's recently watched series that have later episodes online, newest first."""
    recent_df = episode_scores_df.filter(
        f"episode_index > 0 AND {in_last_n_days('day_p', run_day, CONTINUE_WATCHING_DAYS)}"
    )
    progress_df = (
        with_title_id(recent_df, current_df)
        .groupBy("uid", "title_id")
        .agg(F.expr("max(episode_index) AS watched_index"))
    )
    episodes_df = current_df.filter(
        "video_type = 2 AND status = 1 AND feature_type = 1"
    )
    latest_episodes_df = (
        with_title_id(
            episodes_df.select("parent_sid", "episode_index", "create_time").dropna(),
            current_df,
            "parent_sid",
        )
        .groupBy("title_id")
        .agg(
            F.expr("max(episode_index) AS newest_index"),
            F.expr("max(create_time) AS newest_time"),
        )
    )
    unfinished_df = progress_df.join(latest_episodes_df, "title_id").filter(
        "newest_index > watched_index"
    )
    return number_rows(
        unfinished_df, ["uid"], [F.desc("newest_time"), "title_id"]
    ).selectExpr(
        "uid",
        "title_id",
        "int(rank) AS rank",
        "watched_index",
        "newest_index",
        "newest_time",
    )


def recommend_from_last_watched(
    totals_df: DataFrame, similar_df: DataFrame, seen_df: DataFrame
) -> DataFrame:
    """Recommend unblocked titles similar to each viewer's latest movie with a qualified view.

    Blocked titles are joined as an array, so the similar-title list is exploded only after the last shuffle.
    """
    watched_df = totals_df.filter(f"{IS_MOVIE} AND score >= {MIN_VIEW_SCORE}")
    anchors_df = first_per_key(
        watched_df, ["uid"], [F.desc("optime"), "title_id"]
    ).select("uid", "title_id")
    blocked_df = (
        seen_df.filter("blocked")
        .groupBy("uid")
        .agg(F.collect_set("title_id").alias("blocked"))
    )
    joined_df = shuffled_join(
        shuffled_join(anchors_df, blocked_df, ["uid"], "left"), similar_df, ["title_id"]
    )
    unblocked_df = joined_df.selectExpr(
        "uid",
        "title_id AS anchor",
        "array_except(items, nvl(blocked, array())) AS items",
    )
    return explode_lists(unblocked_df, "title_id").select(
        "uid", "rank", "title_id", "anchor"
    )


def get_anchor_candidates(
    anchors_df: DataFrame, similar_df: DataFrame, first: int | None = None
) -> DataFrame:
    """Return titles similar to each viewer's anchors (``uid``, ``title_id``), with ``best_rank`` and ``n_anchors``."""
    exploded_df = explode_lists(
        anchors_df.select("uid", "title_id").distinct().join(similar_df, "title_id"),
        first=first,
    )
    return exploded_df.groupBy("uid", F.expr("item AS title_id")).agg(
        F.expr("min(rank) AS best_rank"), F.expr("int(count(*)) AS n_anchors")
    )


def get_search_click_candidates(
    client_log_df: DataFrame,
    current_df: DataFrame,
    titles_df: DataFrame,
    similar_df: DataFrame,
    run_day: date,
) -> DataFrame:
    """Return movies similar to those each device clicked in search results in the last week."""
    clicks_df = client_log_df.filter(
        f"log_type = 'search_click' AND {since_days_ago('day_p', run_day, CLICK_DAYS)}"
    )
    clicked_titles_df = with_title_id(
        clicks_df.selectExpr("user_id AS uid", "sid").dropna(), current_df
    )
    anchors_df = clicked_titles_df.join(
        titles_df.filter(IS_MOVIE), "title_id", "left_semi"
    )
    # Truncating each list is safe: any later item is already outranked by at least CLICK_LIST_SIZE others.
    candidates_df = get_anchor_candidates(anchors_df, similar_df, first=CLICK_LIST_SIZE)
    ranked_df = top_n(
        candidates_df, ["uid"], ["best_rank", "title_id"], CLICK_LIST_SIZE
    )
    return ranked_df.selectExpr("uid", "rank", "title_id", "1D / best_rank AS score")


def reweight_candidates(
    candidates_df: DataFrame, picks_df: DataFrame, seen_df: DataFrame
) -> DataFrame:
    """Rerank short scored lists, boosting editor picks and demoting titles the viewer has seen."""
    weighted_df = reweight(
        reweight(candidates_df, picks_df, EDITOR_PICK_WEIGHT),
        seen_df.select("uid", "title_id"),
        SEEN_WEIGHT,
    )
    rescored_df = weighted_df.selectExpr(
        "uid", "title_id", "rank AS old_rank", "round(score, 9) AS score"
    )
    ranked_df = rank_short_lists(
        rescored_df, ["uid"], [F.desc("score"), "old_rank"], "new_rank"
    )
    return ranked_df.select("uid", "title_id", "old_rank", "new_rank", "score")
