"""The end-to-end nightly pipeline: process raw logs, train factors and clusters, and build all serving documents."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.concurrency import side_by_side
from reelwright.functions.dates import days_before
from reelwright.jobs import (
    behaviour,
    candidates,
    charts,
    home,
    models,
    rankers,
    search,
    search_text,
    similarity,
)
from reelwright.jobs.progress import current_attempt, run_stages
from reelwright.jobs.run import Run
from reelwright.operators.frames import union_all
from reelwright.sources import files
from reelwright.sources.scratch import cleanup_shuffle_files, short_lived_scratch
from reelwright.streaming.search_index import prepare_live_index

Job = Callable[..., DataFrame]

_DAILY_JOBS = (
    behaviour.daily_play_scores,
    behaviour.daily_action_scores,
    behaviour.daily_episode_scores,
    behaviour.daily_exposures,
)


def _stages(run: Run) -> dict[str, list[Job]]:
    """Return the recommendation stages in order. Jobs in a stage write to separate outputs and run concurrently."""
    yesterday = days_before(run.day, 1)
    return {
        "days": [
            partial(job, first_day=yesterday, last_day=yesterday) for job in _DAILY_JOBS
        ],
        "totals": [behaviour.total_scores],
        "models": [models.factor_model_training, models.title_clustering],
        "lists": [
            similarity.similar_mix,
            similarity.similar_mix_vip,
            similarity.people_also_like,
            candidates.factor_recommendations,
            candidates.channel_recommendations,
            models.viewer_groups,
            charts.cold_start_lists,
            charts.new_viewer_hot_ranking,
            charts.partner_quota_sample,
            charts.detail_default_lists,
            charts.score_feed_export,
        ],
        "pages": [
            home.home_recommendations,
            similarity.detail_documents,
            partial(models.group_page_order, centres=models.LEARNED_CENTRES),
            partial(rankers.two_stage_rerank, refit=True),
        ],
        "home": [home.interest_documents, home.home_documents_with_arms],
    }


def _search_stages(
    run: Run, mine_words: bool | None, **ranking_options
) -> dict[str, list[Job]]:
    """Return the search stages. Options that are None default to the values used for the latest index."""
    previous_index = run.store.find(search.search_index.__name__)
    options = previous_index.manifest.get("options", {}) if previous_index else {}
    options |= {
        name: value for name, value in ranking_options.items() if value is not None
    }
    mined_sources, word_sources = [
        search_text.SUFFIX_WORDS,
        search_text.KEYWORD_WORDS,
    ], options.pop("words", [])
    mining_enabled = (
        set(mined_sources) <= set(word_sources) if mine_words is None else mine_words
    )
    word_sources = [name for name in word_sources if name not in mined_sources] + (
        mined_sources if mining_enabled else []
    )
    entity_sources = [search_text.ENTITY_WORDS] if mining_enabled else []
    mining_stages = {
        "words": [search_text.title_segmentation],
        "terms": [search_text.clip_keywords, search_text.title_entities],
    }
    return {
        **(mining_stages if mining_enabled else {}),
        "indexes": [
            partial(search.search_index, words=word_sources, **options),
            partial(search.word_title_index, words=entity_sources),
            partial(search.suggestion_index, words=entity_sources),
        ],
        "export": [search.search_bulk_export, prepare_live_index],
    }


def served_summary(run: Run) -> DataFrame:
    """Count the documents and distinct keys that each output serves at the start of the run day."""
    return union_all(
        run.in_service(name, datetime.combine(run.day, time.min)).selectExpr(
            f"'{name}' AS output",
            "count(*) AS n_documents",
            "count(DISTINCT doc_key) AS n_keys",
        )
        for name in files.list_directory(run.spark, run.store.path("served"))
    )


def nightly_serving_run(
    spark: SparkSession,
    tables: str,
    weights: Sequence[float] | None = None,
    pins: str | None = None,
    mine_words: bool | None = None,
    **settings,
) -> DataFrame:
    """Run all nightly stages using the models trained in this run, and return a summary of the served documents.

    After a failure, the same call on the same store resumes and skips completed stages. After a success, it
    reruns the whole pipeline and reuses nothing from the previous attempt.

    ``weights`` and ``pins`` are passed to ``search_index``. With ``mine_words``, words, keywords and named entities
    are also extracted from the titles and indexed. All three default to the values used for the latest index.
    """
    run = Run(
        spark,
        tables,
        **{
            "factors": models.TRAINED_FACTORS,
            "clusters": models.LEARNED_CLUSTERS,
            **settings,
        },
    )
    run_id = f"night_{run.day:%Y%m%d}"
    stages = _stages(run) | _search_stages(run, mine_words, weights=weights, pins=pins)
    revision = f"{run.settings.revision}/{run_id}/attempt_{current_attempt(run, run_id, stages)}"

    def run_job(job: Job) -> None:
        # Jobs share data only through published outputs, so only running jobs need intermediate results on disk.
        with short_lived_scratch(spark):
            job(spark, tables, **asdict(replace(run.settings, revision=revision)))
        cleanup_shuffle_files(spark)

    run_stages(
        run,
        run_id,
        {
            name: partial(side_by_side, spark, run_job, jobs)
            for name, jobs in stages.items()
        },
    )
    return served_summary(run)
