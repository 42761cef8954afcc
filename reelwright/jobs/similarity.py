"""Jobs for item-to-item recommendations and the detail page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.domain import IS_MOVIE
from reelwright.jobs import datasets
from reelwright.jobs.run import Dataset, Run
from reelwright.operators.lists import explode_lists
from reelwright.operators.neighbour_index import DEFAULT_RECALL
from reelwright.plans.catalogue.titles import expand_to_sids
from reelwright.plans.charts.popularity import compute_daily_popularity
from reelwright.plans.models import factors
from reelwright.plans.similarity import detail, mixing, neighbours
from reelwright.sources import documents

DETAIL_RETENTION_DAYS = 100
# Maps each detail document module to its (id column, method label).
DETAIL_MODULES = {
    "similar": ("similar_ids", "mix"),
    "subject": ("subject_codes", "relevant_subjects"),
    "hot": ("hot_ids", "mix_hot"),
    "vip": ("vip_ids", "mix_vip"),
    "theme": ("theme_ids", "random_clusters"),
}


def _publish_by_content_type(run: Run, dataset: Dataset) -> DataFrame:
    return run.publish(dataset, by=["content_type"]).drop("content_type")


def _serve_scored_sets(run: Run, name: str, lists_df: DataFrame) -> None:
    """Serve each title's list as a scored set, keyed by each real sid of the title."""
    run.serve(
        name,
        documents.build_scored_sets(
            expand_to_sids(lists_df, run.latest(datasets.current_programs)), "sid"
        ),
    )


def similar_by_vectors(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish each valid title's 60 nearest neighbours of the same content type by embedding similarity."""
    return explode_lists(
        _publish_by_content_type(
            Run(spark, tables, **settings), datasets.similar_by_vectors
        ),
        similarity="scores",
    )


def similar_by_vectors_approx(
    spark: SparkSession, tables: str, recall: float = DEFAULT_RECALL, **settings
) -> DataFrame:
    """Return approximate nearest neighbours from an embedding index, for catalogues too large for exact search."""
    lists_df = datasets.similar_by_vectors(
        Run(spark, tables, recall=recall, **settings)
    )
    return explode_lists(lists_df.drop("content_type"), similarity="scores")


def similar_by_tags(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish each valid title's 60 nearest neighbours of the same content type by weighted tag similarity."""
    return explode_lists(
        _publish_by_content_type(
            Run(spark, tables, **settings), datasets.similar_by_tags
        ),
        similarity="scores",
    )


def similar_by_tags_approx(
    spark: SparkSession, tables: str, recall: float = DEFAULT_RECALL, **settings
) -> DataFrame:
    """Return approximate tag neighbours, using only as many titles per frequent tag as needed to reach ``recall``."""
    lists_df = datasets.similar_by_tags(Run(spark, tables, recall=recall, **settings))
    return explode_lists(lists_df.drop("content_type"), similarity="scores")


def similar_by_factors(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish each valid movie's 60 nearest neighbours by collaborative filtering factors trained on movies only.

    Requires neither embeddings nor tags. The model is published as 'movie_factors'.
    """
    run = Run(spark, tables, **settings)
    totals_df, valid_titles_df = run.gather(
        datasets.total_scores, datasets.valid_titles
    )
    ratings_df = factors.build_ratings(totals_df, run.day, content_types=["movie"])
    model_df = run.publish(
        "movie_factors", factors.train_factors(ratings_df, run.seed), by=["side"]
    )
    movies_df = (
        factors.get_title_factors(model_df)
        .toDF("title_id", "vector")
        .join(valid_titles_df.filter(IS_MOVIE), "title_id")
    )
    lists_df = neighbours.find_similar_by_vectors(
        movies_df, recall=run.setting("recall"), seed=run.seed
    )
    return explode_lists(
        run.publish("similar_by_factors", lists_df.drop("content_type")),
        similarity="scores",
    )


def similar_fallback(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish a fallback list of popular titles and editor picks for every valid title, even without vector or tags."""
    return explode_lists(
        _publish_by_content_type(
            Run(spark, tables, **settings), datasets.similar_fallback
        )
    )


def similar_by_cluster(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish a list of other titles in the same cluster for each title, based on the ``clusters`` setting."""
    run = Run(spark, tables, **settings)
    lists_df = neighbours.similar_by_cluster(run.latest(datasets.cluster_table))
    return run.publish("similar_by_cluster", lists_df, by=["content_type"])


def similar_mix(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish and serve each title's final similar-titles list, merging embedding, tag and fallback candidates."""
    run = Run(spark, tables, **settings)
    lists_df = _publish_by_content_type(run, datasets.similar_mix)
    _serve_scored_sets(run, "similar", lists_df)
    return explode_lists(lists_df, source="sources")


def similar_mix_vip(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish and serve similar-titles lists for paid titles, restricted to paid candidates."""
    run = Run(spark, tables, **settings)
    lists_df = _publish_by_content_type(run, datasets.similar_mix_vip)
    _serve_scored_sets(run, "similar_vip", lists_df)
    return explode_lists(lists_df, source="sources")


def people_also_like(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish and serve 30 exit screen recommendations per movie, using ``factors`` for behavioural similarity."""
    run = Run(spark, tables, **settings)
    inputs = run.gather(
        datasets.similar_by_behaviour,
        datasets.similar_by_vectors,
        datasets.similar_by_tags,
        datasets.valid_titles,
    )
    lists_df = run.publish("people_also_like", mixing.people_also_like(*inputs))
    _serve_scored_sets(run, "people_also_like", lists_df)
    sid_lists_df = expand_to_sids(lists_df, run.latest(datasets.current_programs))
    return explode_lists(sid_lists_df, source="sources").select(
        "sid", "rank", "title_id", "item", "source"
    )


def detail_popular_lists(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish each title's candidates for the hot and paid modules of its detail page."""
    lists_df = _publish_by_content_type(
        Run(spark, tables, **settings), datasets.detail_popular_lists
    )
    return explode_lists(lists_df, score="scores", popular="charted")


def theme_lists(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish a diversified browsing list per title, with one title from each of many clusters in ``clusters``."""
    return _publish_by_content_type(
        Run(spark, tables, **settings), datasets.theme_lists
    )


def relevant_subjects(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish the ten editorial collections most similar to each title."""
    return _publish_by_content_type(
        Run(spark, tables, **settings), datasets.relevant_subjects
    )


def detail_documents(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Assemble the latest versions of the five detail page modules into one serving document per real sid."""
    run = Run(spark, tables, **settings)
    inputs = run.gather(
        datasets.similar_mix,
        datasets.relevant_subjects,
        datasets.detail_popular_lists,
        datasets.theme_lists,
        datasets.valid_titles,
    )
    modules_df = detail.detail_modules(
        *inputs, compute_daily_popularity(run.table("video_scores"), run.day), run.seed
    )
    pages_df = run.publish(
        "detail_pages",
        expand_to_sids(modules_df, run.latest(datasets.current_programs)),
    )
    document = documents.build_module_document(DETAIL_MODULES, run.day)
    run.serve_night(
        "detail",
        documents.build_keyed_documents(
            pages_df, F.col("sid"), document, run.day, DETAIL_RETENTION_DAYS
        ),
    )
    return pages_df
