"""Similar-title lists for each individual source, keyed by ``content_type`` and ``title_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.draws import Seed
from reelwright.functions.vectors import mean_vector
from reelwright.operators.frames import repartition_by_keys
from reelwright.operators.lists import fold, explode_lists
from reelwright.operators.neighbour_bounds import nearest_by_bounds
from reelwright.operators.neighbour_index import nearest_by_champions, search
from reelwright.operators.neighbours import build_self_search_inputs
from reelwright.operators.ranking import number_rows, top_n
from reelwright.plans.catalogue.titles import with_title_id
from reelwright.plans.charts.popularity import CHART_SIZE, LONG_CHART_DAYS
from reelwright.sources.scratch import materialize

SIMILAR_LIST_SIZE = 60
FALLBACK_LIST_SIZE = 70
SUBJECTS_PER_TITLE = 10


def _as_similar_lists(neighbours: DataFrame) -> DataFrame:
    return neighbours.selectExpr(
        "scope AS content_type", "query AS title_id", "items", "scores"
    )


def find_similar_by_vectors(
    vectors: DataFrame,
    size: int = SIMILAR_LIST_SIZE,
    recall: float = 1.0,
    seed: Seed = 0,
) -> DataFrame:
    """Find the nearest titles of the same type by cosine similarity of ``vector``; approximate if ``recall`` < 1."""
    queries, items, self_pairs = build_self_search_inputs(
        vectors.selectExpr("content_type AS scope", "title_id AS id", "vector")
    )
    return _as_similar_lists(
        search(queries, items, size, excluded=self_pairs, recall=recall, seed=seed)
    )


def find_similar_by_tags(
    tag_vectors: DataFrame,
    size: int = SIMILAR_LIST_SIZE,
    recall: float = 1.0,
    seed: Seed = 0,
) -> DataFrame:
    """Rank titles of the same type that share a tag by tag cosine similarity; approximate if ``recall`` < 1."""
    vectors = tag_vectors.selectExpr(
        "content_type AS scope", "title_id AS id", "indices", "vals"
    )
    if recall < 1:
        return _as_similar_lists(nearest_by_champions(vectors, size, recall, seed))
    queries, items, self_pairs = build_self_search_inputs(vectors)
    return _as_similar_lists(
        nearest_by_bounds(queries, items, size, excluded=self_pairs)
    )


def build_fallback_lists(
    titles: DataFrame,
    charts: DataFrame,
    editor_picks: DataFrame,
    current_catalogue: DataFrame,
    size: int = FALLBACK_LIST_SIZE,
) -> DataFrame:
    """Build each title's fallback list from its content type's 30-day chart, followed by editor picks for movies.

    Lists contain only other members of ``titles``. The candidate pools are broadcast because they are just one
    short array for each of six content types.
    """
    chart_titles = with_title_id(
        charts.filter(f"window_days = {LONG_CHART_DAYS}"), current_catalogue
    )
    candidates = chart_titles.selectExpr(
        "scope AS content_type", "title_id", "rank AS place"
    ).unionByName(
        editor_picks.selectExpr(
            "'movie' AS content_type", "title_id", f"{CHART_SIZE + 1} AS place"
        )
    )
    eligible = candidates.join(titles, ["content_type", "title_id"], "left_semi")
    best_ranks = eligible.groupBy("content_type", "title_id").agg(
        F.expr("min(place) AS place")
    )
    pools = fold(
        top_n(best_ranks, ["content_type"], ["place", "title_id"], size + 1),
        ["content_type"],
        "title_id",
        "pool",
    )
    return titles.join(F.broadcast(pools), "content_type").selectExpr(
        "content_type",
        "title_id",
        f"slice(array_remove(pool, title_id), 1, {size}) AS items",
    )


def similar_by_cluster(
    clusters: DataFrame, size: int = FALLBACK_LIST_SIZE
) -> DataFrame:
    """Return other members of each title's cluster as ranked rows.

    Each member is paired with the next ``size`` members in ``title_id`` order, wrapping around at the end. This is
    linear in the cluster size and gives every member the same exposure.
    """
    cluster_keys = ["content_type", "cluster_id"]
    members = number_rows(
        clusters.select(*cluster_keys, "title_id"),
        cluster_keys,
        ["title_id"],
        "seat",
        "seats",
    )
    neighbour_positions = (
        repartition_by_keys(members.filter("seats > 1"), "title_id")
        .selectExpr("*", f"explode(sequence(1, int(least(seats - 1, {size})))) AS rank")
        .withColumn("seat", F.expr("(seat + rank - 1) % seats + 1"))
    )
    items_by_position = members.selectExpr(*cluster_keys, "seat", "title_id AS item")
    return neighbour_positions.join(items_by_position, [*cluster_keys, "seat"]).select(
        "title_id", "rank", *cluster_keys, "item"
    )


def relevant_subjects(
    vectors: DataFrame,
    subjects: DataFrame,
    current_catalogue: DataFrame,
    size: int = SUBJECTS_PER_TITLE,
    recall: float = 1.0,
) -> DataFrame:
    """For each title, rank the promotable subjects of its content type by similarity to their members' mean vector."""
    promotable = subjects.filter(
        "status = 1 AND recommend = 1 AND code IS NOT NULL AND content_type IS NOT NULL"
    )
    subject_titles = with_title_id(
        promotable.selectExpr(
            "subject_id", "content_type", "explode(item_sids) AS sid"
        ),
        current_catalogue,
    )
    centroids = (
        subject_titles.select("subject_id", "content_type", "title_id")
        .distinct()
        .join(vectors, ["title_id", "content_type"])
        .groupBy(F.expr("content_type AS scope"), F.expr("subject_id AS item"))
        .agg(mean_vector("vector").alias("vector"))
    )
    queries = vectors.selectExpr("content_type AS scope", "title_id AS query", "vector")
    nearest_subjects = _as_similar_lists(
        search(queries, materialize(centroids), size, recall=recall)
    )
    return (
        explode_lists(nearest_subjects, "subject_id", similarity="scores")
        .join(promotable.select("subject_id", "code"), "subject_id")
        .select("content_type", "title_id", "rank", "subject_id", "code", "similarity")
    )
