"""Definitions of the datasets shared between jobs, and their upstream dependencies.

This module only wires inputs to plans; see ``Run.latest`` for how a dataset is loaded or built.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import EMBEDDING_SIZE, IS_MOVIE
from reelwright.functions.dates import days_before
from reelwright.jobs.run import Dataset, Run
from reelwright.jobs.warehouse import (
    DayPartitions,
    MonthlyRollup,
    month_tag,
    outside_months,
    get_warehouse_table,
)
from reelwright.operators import sparse
from reelwright.operators.frames import union_all
from reelwright.operators.lists import fold
from reelwright.plans.behaviour import activity, exposure, scores
from reelwright.plans.catalogue import titles, vectors
from reelwright.plans.charts import popularity
from reelwright.plans.features import clusters as cluster_features
from reelwright.plans.features import metadata, samples, tags
from reelwright.plans.models import clusters, factors, groups
from reelwright.plans.recommend import (
    by_factors,
    candidates,
    evaluation,
    home,
    panel,
    recall,
)
from reelwright.plans.search import entries, index, keys, suggestions, words
from reelwright.plans.similarity import detail, mixing, neighbours
from reelwright.sources.tables import read_vector_files, require_columns

# Catalogue


def current_programs(run: Run) -> DataFrame:
    return titles.current_programs(run.table("programs"))


def valid_titles(run: Run) -> DataFrame:
    return titles.valid_titles(titles.eligible_programs(run.latest(current_programs)))


def editor_picks(run: Run) -> DataFrame:
    return titles.get_editor_picks(
        run.table("program_tags"), run.latest(current_programs)
    )


def partner_titles(run: Run) -> DataFrame:
    return titles.get_partner_titles(run.table("other_programs"))


def parsed_vector_lines(run: Run) -> DataFrame:
    vector_dir = run.setting("vector_files")
    if vector_dir is None:
        return vectors.parse_vector_lines(run.table("vector_lines"))
    run.depend_on(f"stored:{vector_dir}")
    return vectors.parse_vector_lines(read_vector_files(run.spark, vector_dir))


def title_vectors(run: Run) -> DataFrame:
    return vectors.title_vectors(
        parsed_vector_lines(run), *run.gather(current_programs, valid_titles)
    )


# Behaviour


def play_score_partitions(run: Run) -> DayPartitions:
    def compute(date_filter: str) -> DataFrame:
        play_scores = scores.daily_play_scores(
            run.table("play_log").filter(date_filter), run.table("programs")
        )
        return play_scores.selectExpr("*", "'play' AS score_source")

    return DayPartitions(run, get_warehouse_table(run, "raw_scores"), compute, ["play"])


def action_score_partitions(run: Run) -> DayPartitions:
    def compute(date_filter: str) -> DataFrame:
        return scores.daily_action_scores(
            run.table("client_log").filter(date_filter), run.latest(current_programs)
        )

    return DayPartitions(
        run, get_warehouse_table(run, "raw_scores"), compute, ["collect", "detail"]
    )


def episode_score_partitions(run: Run) -> DayPartitions:
    def compute(date_filter: str) -> DataFrame:
        return scores.daily_episode_scores(
            run.table("play_log").filter(date_filter), run.table("programs")
        )

    return DayPartitions(run, get_warehouse_table(run, "episode_scores"), compute)


def exposure_partitions(run: Run) -> DayPartitions:
    def compute(date_filter: str) -> DataFrame:
        return exposure.daily_exposures(run.table("client_log").filter(date_filter))

    return DayPartitions(run, get_warehouse_table(run, "exposures"), compute)


def recent_plays(run: Run, days: int) -> DataFrame:
    """Return the play scores for the last ``days`` days, reading only those partitions."""
    return play_score_partitions(run).rows(
        days_before(run.day, days), days_before(run.day, 1)
    )


def score_sources(run: Run) -> list[DayPartitions]:
    return [play_score_partitions(run), action_score_partitions(run)]


def daily_scores(
    run: Run, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    return union_all(source.rows(start_date, end_date) for source in score_sources(run))


def all_time_scores(run: Run, sources: Sequence[DayPartitions]) -> DataFrame:
    """Union the rollups of complete months with the daily scores of all other months, covering each day once."""
    rollup = MonthlyRollup(run)
    cutoff_date = min(
        filter(None, (days_before(run.day, 1), run.setting("last_log_day")))
    )
    rollup_months = [
        month for month in rollup.complete() if month < month_tag(cutoff_date)
    ]
    daily_df = union_all(source.rows() for source in sources).filter(
        outside_months(rollup_months)
    )
    if not rollup_months:
        return daily_df
    source_filter = F.col("score_source").isin(
        [name for source in sources for name in source.sources]
    )
    return union_all(
        [
            daily_df,
            rollup.read().filter(
                source_filter & F.col("month_tag").isin(rollup_months)
            ),
        ]
    )


def total_scores(run: Run) -> DataFrame:
    return scores.total_scores(
        all_time_scores(run, score_sources(run)), run.latest(current_programs)
    )


def play_history(run: Run) -> DataFrame:
    return scores.build_play_history(
        all_time_scores(run, [play_score_partitions(run)]), run.latest(current_programs)
    )


def viewer_activity(run: Run) -> DataFrame:
    return activity.compute_activity_counters(
        activity.count_daily_operations(run.latest(total_scores)), run.day
    )


def seen_titles(run: Run) -> DataFrame:
    totals, programs = run.gather(total_scores, current_programs)
    return exposure.build_seen_titles(
        totals, exposure_partitions(run).rows(None, run.day), programs, run.day
    )


# Popularity rankings


def popular_titles(run: Run) -> DataFrame:
    return popularity.rank_popular_titles(
        run.table("video_scores"), *run.gather(current_programs, valid_titles), run.day
    )


def hot_rankings(run: Run) -> DataFrame:
    return popularity.build_hot_rankings(
        recent_plays(run, popularity.LONG_CHART_DAYS),
        run.latest(current_programs),
        run.day,
    )


def weekly_heat(run: Run) -> DataFrame:
    return popularity.compute_weekly_heat(
        recent_plays(run, popularity.HEAT_DAYS), run.day
    )


# Clusters and factors


def cluster_table(run: Run) -> DataFrame:
    if run.setting("clusters") is None:
        return clusters.cluster_by_dominant_axis(run.latest(title_vectors))
    schema = "title_id string, content_type string, cluster_id int"
    return require_columns(
        run.stored(run.setting("clusters")), schema, run.setting("clusters")
    )


def cluster_means(run: Run) -> DataFrame:
    return clusters.compute_centroids(*run.gather(cluster_table, title_vectors))


def title_closeness(run: Run) -> DataFrame:
    return clusters.closeness(*run.gather(cluster_table, title_vectors, cluster_means))


def viewer_cluster_affinity(run: Run) -> DataFrame:
    return clusters.compute_viewer_affinity(
        *run.gather(total_scores, cluster_table), run.day
    )


def factor_model(run: Run) -> DataFrame:
    if run.setting("factors") is None:
        totals, embeddings = run.gather(total_scores, title_vectors)
        return factors.build_embedding_factors(
            factors.build_ratings(totals, run.day), embeddings
        )
    if run.setting("last_log_day") is not None:
        # The stored model was trained on data after this run's cutoff, so retrain to avoid data leakage.
        return factors.train_factors(
            factors.build_ratings(run.latest(total_scores), run.day), run.seed
        )
    schema = "side string, id string, factors array<double>"
    return require_columns(
        run.stored(run.setting("factors")), schema, run.setting("factors")
    )


def channel_viewers(run: Run) -> DataFrame:
    totals, model = run.gather(total_scores, factor_model)
    return groups.channel_viewers(totals, factors.get_viewer_factors(model), run.day)


# Similar titles


def similar_by_vectors(run: Run) -> DataFrame:
    return neighbours.find_similar_by_vectors(
        run.latest(title_vectors), recall=run.setting("recall"), seed=run.seed
    )


def similar_by_tags(run: Run) -> DataFrame:
    return neighbours.find_similar_by_tags(
        run.latest(title_tag_vectors), recall=run.setting("recall"), seed=run.seed
    )


def similar_fallback(run: Run) -> DataFrame:
    return neighbours.build_fallback_lists(
        *run.gather(valid_titles, hot_rankings, editor_picks, current_programs)
    )


def similar_mix(run: Run) -> DataFrame:
    return mixing.merge_similar_lists(
        *run.gather(similar_by_vectors, similar_by_tags, similar_fallback)
    )


def _filter_paid_titles(run: Run, df: DataFrame) -> DataFrame:
    return df.join(run.latest(valid_titles).filter("vip"), "title_id", "left_semi")


def paid_similar_by_vectors(run: Run) -> DataFrame:
    paid_vectors = _filter_paid_titles(run, run.latest(title_vectors))
    return neighbours.find_similar_by_vectors(
        paid_vectors, recall=run.setting("recall"), seed=run.seed
    )


def paid_similar_by_tags(run: Run) -> DataFrame:
    paid_vectors = _filter_paid_titles(run, run.latest(title_tag_vectors))
    return neighbours.find_similar_by_tags(
        paid_vectors, recall=run.setting("recall"), seed=run.seed
    )


def paid_similar_fallback(run: Run) -> DataFrame:
    eligible_titles, *other_inputs = run.gather(
        valid_titles, hot_rankings, editor_picks, current_programs
    )
    return neighbours.build_fallback_lists(eligible_titles.filter("vip"), *other_inputs)


def similar_mix_vip(run: Run) -> DataFrame:
    return mixing.merge_similar_lists(
        *run.gather(
            paid_similar_by_vectors, paid_similar_by_tags, paid_similar_fallback
        )
    )


def behaviour_vectors(run: Run) -> DataFrame:
    """Return a trained model's movie factors, or else mean audience factors, as embeddings lack behavioural signal."""
    model, eligible_titles = run.gather(factor_model, valid_titles)
    movies = eligible_titles.filter(IS_MOVIE)
    if run.setting("factors") is None:
        movie_factors = mixing.compute_audience_factors(
            run.latest(total_scores), factors.get_viewer_factors(model), movies
        )
    else:
        movie_factors = factors.get_title_factors(model).join(
            movies, "title_id", "left_semi"
        )
    return movie_factors.selectExpr(
        "title_id", "'movie' AS content_type", "factors AS vector"
    )


def similar_by_behaviour(run: Run) -> DataFrame:
    return neighbours.find_similar_by_vectors(
        run.latest(behaviour_vectors), recall=run.setting("recall"), seed=run.seed
    )


def relevant_subjects(run: Run) -> DataFrame:
    embeddings, programs = run.gather(title_vectors, current_programs)
    return neighbours.relevant_subjects(
        embeddings, run.table("subjects"), programs, recall=run.setting("recall")
    )


def detail_popular_lists(run: Run) -> DataFrame:
    return detail.detail_popular_lists(
        *run.gather(valid_titles, similar_mix, popular_titles)
    )


def theme_lists(run: Run) -> DataFrame:
    return detail.theme_lists(*run.gather(valid_titles, cluster_table), run.seed)


# Personalised lists


def factor_lists(
    run: Run, list_names: Sequence[str] = tuple(by_factors.FACTOR_LISTS)
) -> DataFrame:
    inputs = run.gather(factor_model, valid_titles, editor_picks, seen_titles)
    return by_factors.factor_recommendations(
        *inputs, run.day, list_names, run.setting("recall"), run.seed
    )


def _get_factor_lists(run: Run, list_name: str) -> DataFrame:
    """Read one list type from ``factor_lists`` if that dataset is up to date; otherwise compute only that type."""
    if run.current(factor_lists.__name__):
        return run.latest(factor_lists).filter(f"list_name = '{list_name}'")
    return factor_lists(run, [list_name])


def factor_home_lists(run: Run) -> DataFrame:
    return _get_factor_lists(run, "home")


def factor_paid_lists(run: Run) -> DataFrame:
    return _get_factor_lists(run, "vip")


def factor_movie_lists(run: Run) -> DataFrame:
    return _get_factor_lists(run, "movie")


def cluster_recommendations(run: Run) -> DataFrame:
    return candidates.recommend_from_clusters(
        *run.gather(viewer_cluster_affinity, title_closeness, seen_titles)
    )


def series_chasing(run: Run) -> DataFrame:
    episode_scores = episode_score_partitions(run).rows(
        days_before(run.day, candidates.CONTINUE_WATCHING_DAYS), days_before(run.day, 1)
    )
    return candidates.recommend_continue_watching(
        episode_scores, run.latest(current_programs), run.day
    )


def similar_to_last_watched(run: Run) -> DataFrame:
    return candidates.recommend_from_last_watched(
        *run.gather(total_scores, similar_mix, seen_titles)
    )


def search_click_candidates(run: Run) -> DataFrame:
    inputs = run.gather(current_programs, valid_titles, similar_mix)
    return candidates.get_search_click_candidates(
        run.table("client_log"), *inputs, run.day
    )


def home_recommendations(run: Run) -> DataFrame:
    sources = (
        cluster_recommendations,
        series_chasing,
        similar_to_last_watched,
        factor_home_lists,
        factor_paid_lists,
    )
    return home.home_recommendations(
        *run.gather(*sources, valid_titles), run.table("devices")
    )


def portal_modules(run: Run) -> DataFrame:
    return home.portal_module(run.latest(factor_home_lists), run.seed)


def paid_modules(run: Run) -> DataFrame:
    return home.paid_module(run.latest(home_recommendations), run.seed)


def hot_modules(run: Run) -> DataFrame:
    return home.hot_module(run.latest(series_chasing))


def panel_matches(run: Run) -> DataFrame:
    return panel.match_panel(
        run.table("panel_history"), run.latest(current_programs), run.table("devices")
    )


def panel_devices(run: Run) -> DataFrame:
    return run.latest(panel_matches).select("user_id").distinct()


def panel_recommendations(run: Run) -> DataFrame:
    return panel.panel_recommendations(
        *run.gather(panel_matches, current_programs, similar_mix_vip)
    )


def panel_lists(run: Run) -> DataFrame:
    return fold(run.latest(panel_recommendations), ["uid"], "title_id")


def panel_arms(run: Run) -> DataFrame:
    return panel.split_into_arms(run.latest(panel_recommendations))


# Movie candidates


def general_movie_pool(
    run: Run, quotas: recall.PoolQuotas = recall.LIVE_QUOTAS
) -> DataFrame:
    return recall.general_pool(
        *run.gather(valid_titles, current_programs), weekly_heat(run), run.day, quotas
    )


def backtest_movie_pool(run: Run) -> DataFrame:
    return general_movie_pool(run, recall.BACKTEST_QUOTAS)


def movie_recall(run: Run, pool_dataset: Dataset = general_movie_pool) -> DataFrame:
    sources = (
        total_scores,
        cluster_recommendations,
        similar_to_last_watched,
        factor_movie_lists,
    )
    *source_dfs, eligible_titles, activity_df, pool, seen_df = run.gather(
        *sources, valid_titles, viewer_activity, pool_dataset, seen_titles
    )
    personal_candidates = recall.personal_sources(*source_dfs, eligible_titles, run.day)
    return recall.movie_recall(
        activity_df,
        personal_candidates,
        pool,
        seen_df,
        eligible_titles,
        run.table("devices"),
        run.day,
    )


def backtest_candidates(run: Run) -> DataFrame:
    return movie_recall(
        run.as_of(days_before(run.day, evaluation.BACKTEST_DAYS)), backtest_movie_pool
    )


def watched_since_backtest(run: Run) -> DataFrame:
    return evaluation.movies_watched_since(
        run.latest(total_scores), days_before(run.day, evaluation.BACKTEST_DAYS)
    )


# Features


def train_test_split(run: Run) -> DataFrame:
    return samples.train_test_split(*run.gather(total_scores, viewer_activity))


def serving_history(run: Run) -> DataFrame:
    return samples.build_serving_history(*run.gather(total_scores, viewer_activity))


def movie_metadata(run: Run) -> DataFrame:
    return metadata.clean_movie_metadata(run.latest(current_programs))


def title_tag_features(run: Run) -> DataFrame:
    return tags.title_tag_features(
        run.table("program_tags"), *run.gather(current_programs, valid_titles)
    )


def count_tag_dimensions(run: Run) -> int:
    return sparse.count_dimensions(run.latest(title_tag_features))


def title_tag_vectors(run: Run) -> DataFrame:
    features = run.latest(title_tag_features)
    return sparse.to_sparse(
        features, ["title_id", "content_type"], count_tag_dimensions(run), val="weight"
    )


def train_tag_profiles(run: Run, aggregate: str = "avg") -> DataFrame:
    split, features = run.gather(train_test_split, title_tag_features)
    profile_config = tags.TRAIN_PROFILE._replace(aggregate=aggregate)
    return tags.build_viewer_tag_profile(
        samples.build_train_history(split), features, profile_config
    )


def serving_tag_profiles(run: Run, aggregate: str = "avg") -> DataFrame:
    profile_config = tags.SERVING_PROFILE._replace(aggregate=aggregate)
    return tags.build_viewer_tag_profile(
        *run.gather(serving_history, title_tag_features), profile_config
    )


def viewer_tag_strengths(run: Run) -> DataFrame:
    return tags.compute_viewer_strengths(
        *run.gather(train_test_split, title_tag_features)
    )


def tag_projection(run: Run) -> DataFrame:
    return tags.build_tag_interactions(
        *run.gather(train_test_split, title_tag_features, viewer_tag_strengths)
    )


def tag_ranking_features(run: Run) -> DataFrame:
    split, profiles, movie_vectors = run.gather(
        train_test_split, train_tag_profiles, title_tag_vectors
    )
    viewer_vectors = sparse.to_sparse(profiles, ["uid"], count_tag_dimensions(run))
    return sparse.build_pair_vectors(
        split.drop("optime"), viewer_vectors, "uid", movie_vectors, "title_id"
    )


def cluster_links(run: Run) -> DataFrame:
    return cluster_features.cluster_links(run.latest(cluster_means))


def count_cluster_dimensions(run: Run) -> int:
    if run.setting("clusters") is None:
        return EMBEDDING_SIZE
    return sparse.count_dimensions(
        run.latest(cluster_table).filter(IS_MOVIE), "cluster_id"
    )


def title_cluster_features(run: Run) -> DataFrame:
    return cluster_features.title_cluster_features(
        *run.gather(title_closeness, cluster_links)
    )


def viewer_cluster_features(run: Run) -> DataFrame:
    return cluster_features.viewer_cluster_features(
        *run.gather(serving_history, title_closeness, cluster_links)
    )


def title_cluster_vectors(run: Run) -> DataFrame:
    return sparse.to_sparse(
        run.latest(title_cluster_features),
        ["title_id"],
        count_cluster_dimensions(run),
        "cluster_id",
    )


def viewer_cluster_vectors(run: Run) -> DataFrame:
    return sparse.to_sparse(
        run.latest(viewer_cluster_features),
        ["uid"],
        count_cluster_dimensions(run),
        "cluster_id",
    )


def cluster_ranking_features(run: Run) -> DataFrame:
    split, viewer_vectors, movie_vectors = run.gather(
        train_test_split, viewer_cluster_vectors, title_cluster_vectors
    )
    return sparse.build_pair_vectors(
        split.drop("optime"), viewer_vectors, "uid", movie_vectors, "title_id"
    )


# Search


def search_entries(run: Run) -> DataFrame:
    eligible_titles, programs = run.gather(valid_titles, current_programs)
    return entries.build_search_entries(
        eligible_titles, programs, run.table("subjects"), partner_titles(run), run.day
    )


def search_demand(run: Run) -> DataFrame:
    return index.demand(run.table("video_scores"), run.table("client_log"), run.day)


def build_search_keys(
    run: Run,
    weighted_words: DataFrame,
    id_cols: Sequence[str] = tuple(entries.ENTRY_KEYS),
) -> DataFrame:
    return keys.search_keys(
        weighted_words, run.table("char_readings"), id_cols, run.settings.most_spellings
    )


def build_search_postings(
    run: Run,
    weights: index.Weights = index.DEFAULT_WEIGHTS,
    mined_words: DataFrame | None = None,
) -> DataFrame:
    entries_df, demand_df = run.gather(search_entries, search_demand)
    return index.scored(
        build_search_keys(
            run,
            entries.extract_search_words(
                index.with_demand(entries_df, demand_df), mined_words
            ),
        ),
        weights,
    )


def search_index(run: Run) -> DataFrame:
    return index.search_index(build_search_postings(run))


def suggested_words(run: Run, stored_words: Sequence[str] = ()) -> DataFrame:
    schema = "kind string, entry_id string, word string"
    extra_word_dfs = [
        require_columns(run.stored(name), schema, name) for name in stored_words
    ]
    return suggestions.entry_words(
        *run.gather(search_entries, current_programs, search_demand), *extra_word_dfs
    )


def title_lexicon(run: Run) -> DataFrame:
    return words.title_lexicon(run.latest(search_entries))


def title_words(run: Run) -> DataFrame:
    return words.title_words(*run.gather(search_entries, title_lexicon))


def clip_terms(run: Run) -> DataFrame:
    return words.clip_terms(run.latest(title_words))


def term_frequencies(run: Run) -> DataFrame:
    return words.term_frequencies(run.latest(clip_terms))


def clip_keywords(run: Run) -> DataFrame:
    return words.clip_keywords(*run.gather(clip_terms, term_frequencies))
