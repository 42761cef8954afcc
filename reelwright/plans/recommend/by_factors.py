"""Recommendation lists (``items`` and ``scores``) ranked by the dot product of viewer and title factors."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_MOVIE
from reelwright.functions.arrays import lookup
from reelwright.functions.dates import since_days_ago
from reelwright.functions.draws import Seed
from reelwright.operators.lists import sample_by_score
from reelwright.operators.neighbour_index import search
from reelwright.plans.behaviour.exposure import WATCHED_DAYS, recently_seen_condition
from reelwright.plans.catalogue.titles import eligible_programs
from reelwright.plans.models.factors import get_title_factors, get_viewer_factors
from reelwright.sources.scratch import materialize


class FactorListConfig(NamedTuple):
    """Personalized list settings: length, SQL filter on valid titles, and days to exclude watched titles."""

    size: int
    titles: str
    watched_days: int


class ChannelConfig(NamedTuple):
    """Channel settings: title filters, viewer activity window and candidate pool size."""

    content_type: str | None
    source: str | None = None
    paid_only: bool = False
    active_days: int = 72
    pool_size: int = 300


FACTOR_LISTS = {
    "home": FactorListConfig(300, "true", WATCHED_DAYS),
    "vip": FactorListConfig(100, "vip", WATCHED_DAYS),
    "movie": FactorListConfig(300, IS_MOVIE, 60),
}
CHANNELS = {
    "movie": ChannelConfig("movie"),
    "tv": ChannelConfig("tv"),
    "movie_src_b": ChannelConfig("movie", "src_b", active_days=120),
    "tv_src_b": ChannelConfig("tv", "src_b"),
    "vip": ChannelConfig(None, paid_only=True, pool_size=72),
}
CHANNEL_LIST_SIZE = 72
EDITOR_PICK_WEIGHT = 1.1


def _explode_scopes_expr(conditions: Mapping[str, str]) -> str:
    """Build SQL that explodes a row into each ``scope`` whose condition it meets, so one scan serves all lists."""
    scope_arrays = ", ".join(
        f"if({condition}, array('{name}'), array())"
        for name, condition in conditions.items()
    )
    return f"explode(concat({scope_arrays})) AS scope"


def _cuts_bitmask_expr(conditions: Iterable[str]) -> str:
    """Build SQL for the ``cuts`` bitmask, where bit n is set if a row meets the n-th condition."""
    return (
        " + ".join(
            f"if({condition}, {1 << bit}, 0)"
            for bit, condition in enumerate(conditions)
        )
        + " AS cuts"
    )


def factor_recommendations(
    model_df: DataFrame,
    titles_df: DataFrame,
    picks_df: DataFrame,
    seen_df: DataFrame,
    run_day: date,
    list_names: Sequence[str] = tuple(FACTOR_LISTS),
    recall: float = 1.0,
    seed: Seed = 0,
) -> DataFrame:
    """Return each viewer's top unseen titles per list in a single scoring pass, with a small boost for editor picks."""
    configs = [FACTOR_LISTS[name] for name in list_names]
    candidates_df = (
        get_title_factors(model_df)
        .join(titles_df, "title_id")
        .join(picks_df.selectExpr("*", "true AS pick"), "title_id", "left")
    )
    items_df = candidates_df.selectExpr(
        "'all' AS scope",
        "title_id AS item",
        f"if(pick, transform(factors, x -> x * {EDITOR_PICK_WEIGHT}D), factors) AS vector",
        _cuts_bitmask_expr(config.titles for config in configs),
    ).filter("cuts > 0")
    queries_df = get_viewer_factors(model_df).selectExpr(
        "'all' AS scope", "uid AS query", "factors AS vector"
    )
    exclusion_mask = _cuts_bitmask_expr(
        recently_seen_condition(run_day, config.watched_days) for config in configs
    )
    excluded_df = seen_df.selectExpr(
        "'all' AS scope", "uid AS query", "title_id AS item", exclusion_mask
    ).filter("cuts > 0")
    sizes = [config.size for config in configs]
    results_df = search(
        queries_df,
        materialize(items_df),
        sizes,
        "dot",
        excluded=excluded_df,
        recall=recall,
        seed=seed,
    )
    name = F.lit(list(list_names))[F.col("cut")]
    return results_df.select(
        name.alias("list_name"), F.col("query").alias("uid"), "items", "scores"
    )


def _content_type_condition(channel: ChannelConfig) -> str:
    return (
        f"content_type = '{channel.content_type}'" if channel.content_type else "true"
    )


def _channel_title_condition(channel: ChannelConfig) -> str:
    source_condition = (
        f"array_contains(sources, '{channel.source}')" if channel.source else "true"
    )
    return f"{_content_type_condition(channel)} AND {source_condition} AND {'vip' if channel.paid_only else 'true'}"


def _channel_activity_condition(channel: ChannelConfig, run_day: date) -> str:
    return f"{_content_type_condition(channel)} AND {since_days_ago('optime', run_day, channel.active_days)}"


def channel_pools(
    model_df: DataFrame,
    titles_df: DataFrame,
    current_df: DataFrame,
    totals_df: DataFrame,
    run_day: date,
    channels: Mapping[str, ChannelConfig] = CHANNELS,
    recall: float = 1.0,
) -> DataFrame:
    """Build a candidate pool of the top unwatched titles for each channel's active viewers."""
    source_filter = F.col("copyright_code").isin(
        [channel.source for channel in channels.values() if channel.source]
    )
    programs_df = eligible_programs(current_df).filter(source_filter)
    sources_df = programs_df.groupBy("title_id").agg(
        F.expr("collect_set(copyright_code) AS sources")
    )
    candidates_df = (
        get_title_factors(model_df)
        .join(titles_df, "title_id")
        .join(sources_df, "title_id", "left")
    )
    title_scopes = _explode_scopes_expr(
        {name: _channel_title_condition(channel) for name, channel in channels.items()}
    )
    items_df = materialize(
        candidates_df.selectExpr(title_scopes, "title_id AS item", "factors AS vector")
    )

    viewer_scopes = _explode_scopes_expr(
        {
            name: _channel_activity_condition(channel, run_day)
            for name, channel in channels.items()
        }
    )
    active_viewers_df = (
        totals_df.selectExpr(viewer_scopes, "uid")
        .distinct()
        .join(get_viewer_factors(model_df), "uid")
    )
    queries_df = materialize(
        active_viewers_df.selectExpr("scope", "uid AS query", "factors AS vector")
    )

    watched_df = totals_df.filter(
        since_days_ago("optime", run_day, WATCHED_DAYS)
    ).selectExpr("uid AS query", "title_id AS item")
    excluded_df = watched_df.join(items_df.select("scope", "item"), "item")
    pool_sizes = lookup(
        {name: channel.pool_size for name, channel in channels.items()}, "scope"
    )
    results_df = search(
        queries_df, items_df, pool_sizes, "dot", excluded=excluded_df, recall=recall
    )
    return results_df.selectExpr("scope AS channel", "query AS uid", "items", "scores")


def sample_channel_lists(
    pools_df: DataFrame, seed: Seed, size: int = CHANNEL_LIST_SIZE
) -> DataFrame:
    """Sample each list from its pool, weighted by positive score, so that results vary with the seed."""
    return sample_by_score(
        pools_df.filter("get(scores, 0) > 0"), ["channel", "uid"], size, seed
    )


def recommend_unrated_movies(
    model_df: DataFrame,
    titles_df: DataFrame,
    ratings_df: DataFrame,
    recall: float = 1.0,
) -> DataFrame:
    """Return each viewer's top unrated movies among the valid titles in the model."""
    movies_df = get_title_factors(model_df).join(
        titles_df.filter(IS_MOVIE), "title_id", "left_semi"
    )
    results_df = search(
        get_viewer_factors(model_df).selectExpr(
            "'movie' AS scope", "uid AS query", "factors AS vector"
        ),
        movies_df.selectExpr(
            "'movie' AS scope", "title_id AS item", "factors AS vector"
        ),
        FACTOR_LISTS["movie"].size,
        "dot",
        excluded=ratings_df.selectExpr(
            "'movie' AS scope", "uid AS query", "title_id AS item"
        ),
        recall=recall,
    )
    return results_df.selectExpr("query AS uid", "items", "scores")
