"""Candidate generation jobs, one for each type of personalised candidate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.arrays import lookup
from reelwright.jobs import datasets
from reelwright.jobs.run import Run
from reelwright.operators.lists import explode_lists
from reelwright.operators.neighbour_index import DEFAULT_RECALL
from reelwright.plans.recommend import by_factors, candidates, shaping
from reelwright.sources import documents


def factor_recommendations(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish each viewer's 'home', 'vip' and 'movie' lists, using the model given by the ``factors`` setting."""
    run = Run(spark, tables, **settings)
    list_datasets = (
        datasets.factor_home_lists,
        datasets.factor_paid_lists,
        datasets.factor_movie_lists,
    )
    parts = dict(zip(("home", "vip", "movie"), list_datasets, strict=True))
    return explode_lists(
        run.publish_parts(datasets.factor_lists, "list_name", parts),
        "title_id",
        score="scores",
    )


def factor_recommendations_approx(
    spark: SparkSession, tables: str, recall: float = DEFAULT_RECALL, **settings
) -> DataFrame:
    """Approximate the 'home' lists with a nearest-neighbour index instead of scoring every viewer-title pair."""
    lists = datasets.factor_lists(
        Run(spark, tables, recall=recall, **settings), ["home"]
    )
    return explode_lists(lists.drop("list_name"), "title_id", score="scores")


def channel_recommendations(
    spark: SparkSession,
    tables: str,
    channels: Sequence[str] = tuple(by_factors.CHANNELS),
    active_days: int | None = None,
    pool_size: int | None = None,
    list_size: int = by_factors.CHANNEL_LIST_SIZE,
    **settings,
) -> DataFrame:
    """Serve each channel's active viewers a score-weighted sample of their top unwatched titles.

    ``active_days`` and ``pool_size`` override the per-channel defaults.
    """
    run = Run(spark, tables, **settings)
    options = {"active_days": active_days, "pool_size": pool_size}
    overrides = {name: value for name, value in options.items() if value is not None}
    channel_configs = {
        name: by_factors.CHANNELS[name]._replace(**overrides) for name in channels
    }
    inputs = run.gather(
        datasets.factor_model,
        datasets.valid_titles,
        datasets.current_programs,
        datasets.total_scores,
    )
    pools = by_factors.channel_pools(
        *inputs, run.day, channel_configs, run.setting("recall")
    )
    lists = run.publish(
        "channel_recommendations",
        by_factors.sample_channel_lists(pools, run.seed, list_size),
    )
    key = F.concat(lookup(documents.CHANNEL_PREFIXES, "channel"), "uid")
    document = documents.build_list_document("items", "factor", run.day)
    run.serve(
        "channels", documents.build_keyed_documents(lists, key, document, run.day)
    )
    return explode_lists(lists, "title_id", score="scores")


def cluster_recommendations(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish one unseen title from each of a viewer's top clusters."""
    return Run(spark, tables, **settings).publish(datasets.cluster_recommendations)


def series_chasing(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish continue-watching candidates: series watched in the last eight days that have episodes remaining."""
    return Run(spark, tables, **settings).publish(datasets.series_chasing)


def similar_to_last_watched(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish unseen movies similar to the last movie each viewer watched with significant engagement."""
    return Run(spark, tables, **settings).publish(datasets.similar_to_last_watched)


def search_click_candidates(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Return movies similar to those that each device clicked in search results this week."""
    return datasets.search_click_candidates(Run(spark, tables, **settings))


def candidate_reweighting(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Rerank the search-click candidates, boosting editor picks and demoting titles the viewer has seen."""
    run = Run(spark, tables, **settings)
    inputs = run.gather(
        datasets.search_click_candidates, datasets.editor_picks, datasets.seen_titles
    )
    return candidates.reweight_candidates(*inputs)


def list_shaping(
    spark: SparkSession, tables: str, size: int = 20, min_length: int = 5, **settings
) -> DataFrame:
    """Truncate and shuffle each viewer's play history with the four strategies that serving jobs use."""
    run = Run(spark, tables, **settings)
    return shaping.shape_histories(
        run.latest(datasets.play_history), run.seed, size, min_length
    )


def panel_history_match(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Match an external panel's viewing history to our programs and devices, and publish the matches and devices."""
    run = Run(spark, tables, **settings)
    matches = run.publish(datasets.panel_matches)
    run.publish(datasets.panel_devices)
    return matches


def panel_recommendations(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish a ranked list of paid titles for each panel viewer, based on similarity to their panel history."""
    run = Run(spark, tables, **settings)
    recommendations = run.publish(datasets.panel_recommendations)
    run.publish(datasets.panel_lists)
    return recommendations
