"""Title clustering and viewer-cluster affinity.

A *cluster table* has one row of ``title_id``, ``content_type`` and ``cluster_id`` per clustered title.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import EMBEDDING_SIZE, IS_LONG_FORM, IS_MOVIE
from reelwright.functions.dates import in_last_n_days
from reelwright.functions.vectors import cosine, distance, argmax, mean_vector, norm
from reelwright.operators.agglomeration import merge_mutually_nearest
from reelwright.operators.clustering import (
    Effort,
    assign,
    fit_centres,
    tighten,
    with_cluster_mean,
)
from reelwright.operators.joins import salted_join
from reelwright.operators.ranking import number_rows
from reelwright.sources.scratch import materialize

CLUSTER_KEYS = ["content_type", "cluster_id"]

# Maximum clusters per content type. Key order determines the order in which cluster ids are assigned.
MAX_CLUSTERS = {
    "movie": 1024,
    "tv": 1024,
    "zongyi": 1024,
    "jilu": 256,
    "comic": 512,
    "kids": 512,
}
TITLES_PER_CLUSTER = 6
MIN_SIMILARITY = 0.9
MIN_MEMBERS = 2

MAX_CLUSTER_GROUPS = 200
CLUSTERS_PER_GROUP = 5
AFFINITY_DAYS = 400


def cluster_by_dominant_axis(vectors_df: DataFrame) -> DataFrame:
    """Build a cluster table without training by grouping titles on the argmax of their embedding."""
    return vectors_df.select(
        "title_id", "content_type", argmax("vector").alias("cluster_id")
    )


def train_clusters(
    vectors_df: DataFrame,
    seed: int,
    titles_per_cluster: float = TITLES_PER_CLUSTER,
    effort: Effort = Effort(),
) -> DataFrame:
    """Run k-means on L2-normalized vectors per content type, prune outliers and assign globally unique cluster ids.

    A type with n titles starts with n / ``titles_per_cluster`` centroids, plus sqrt(n) to absorb outliers,
    capped at its limit in ``MAX_CLUSTERS``.
    """
    points_df = vectors_df.selectExpr(
        "content_type AS scope", "title_id AS id", "vector"
    )
    normalized_df = materialize(
        points_df.withColumn("length", norm("vector"))
        .filter("length > 0")
        .selectExpr(
            "scope",
            "id",
            "zip_with(vector, array_repeat(length, size(vector)), (x, y) -> x / y) AS vector",
        )
    )

    def get_cluster_count(content_type: str, n_titles: int) -> int:
        return min(
            MAX_CLUSTERS[content_type],
            math.ceil(n_titles / titles_per_cluster + math.sqrt(n_titles)),
        )

    centres = fit_centres(normalized_df, get_cluster_count, effort, seed)
    pruned_df = tighten(
        assign(normalized_df, centres).join(points_df, ["scope", "id"]),
        MIN_SIMILARITY,
        MIN_MEMBERS,
    )
    clusters_df = pruned_df.groupBy("scope", "cluster").agg(
        F.expr("min(id) AS first_member")
    )
    type_order = F.expr(f"array_position(array{tuple(MAX_CLUSTERS)}, scope)")
    return pruned_df.join(
        number_rows(clusters_df, [], [type_order, "first_member"]), ["scope", "cluster"]
    ).selectExpr(
        "id AS title_id",
        "scope AS content_type",
        "int(rank - 1) AS cluster_id",
        "similarity",
    )


def _join_member_vectors(clusters_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    return clusters_df.select("title_id", *CLUSTER_KEYS).join(
        vectors_df.select("title_id", "vector"), "title_id"
    )


def compute_centroids(clusters_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Compute each cluster's size (``n_members``) and mean vector (``centroid``)."""
    grouped_members = _join_member_vectors(clusters_df, vectors_df).groupBy(
        *CLUSTER_KEYS
    )
    return grouped_members.agg(
        F.expr("int(count(*)) AS n_members"), mean_vector("vector").alias("centroid")
    )


def collect_member_lists(clusters_df: DataFrame) -> DataFrame:
    """Collect each cluster's ``members`` into a sorted array. For export only; jobs use one row per member."""
    return clusters_df.groupBy(*CLUSTER_KEYS).agg(
        F.expr("sort_array(collect_list(title_id)) AS members")
    )


def closeness(
    clusters_df: DataFrame, vectors_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Return the cluster table with ``closeness``, each title's cosine similarity to its cluster's centroid."""
    members_df = _join_member_vectors(clusters_df, vectors_df).join(
        centroids_df, CLUSTER_KEYS
    )
    return members_df.select(
        "title_id",
        *CLUSTER_KEYS,
        F.round(cosine("vector", "centroid"), 9).alias("closeness"),
    )


def merge_clusters(
    clusters_df: DataFrame,
    vectors_df: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Merge mutually nearest clusters, returning each title's original ``start_id`` and merged ``cluster_id``.

    ``similarity`` is the title's cosine similarity to the merged cluster's centroid, and ``n_members`` is that
    cluster's size. ``kept`` is true if the title and at least one other member reach ``min_similarity``.
    Titles without a vector are dropped.
    """
    agg_exprs = F.expr("count(*) AS n_members"), mean_vector(
        "vector", EMBEDDING_SIZE
    ).alias("centroid")
    members_df = materialize(_join_member_vectors(clusters_df, vectors_df))
    initial_df = (
        members_df.groupBy(*CLUSTER_KEYS)
        .agg(*agg_exprs)
        .toDF("scope", "id", "size", "vector")
    )
    id_mapping_df = merge_mutually_nearest(initial_df, min_similarity).toDF(
        *CLUSTER_KEYS, "merged_id"
    )
    merged_df = salted_join(members_df, id_mapping_df, CLUSTER_KEYS, ["title_id"])
    merged_df = materialize(
        merged_df.withColumnsRenamed(
            {"cluster_id": "start_id", "merged_id": "cluster_id"}
        )
    )
    joined_df = salted_join(
        merged_df,
        merged_df.groupBy(*CLUSTER_KEYS).agg(*agg_exprs),
        CLUSTER_KEYS,
        ["title_id"],
    )
    similarity = F.round(cosine("vector", "centroid"), 9).alias("similarity")
    scored_df = materialize(
        joined_df.select(
            "title_id",
            "content_type",
            "start_id",
            "cluster_id",
            "n_members",
            similarity,
        )
    )
    is_inlier = f"similarity >= {min_similarity}D"
    inlier_counts_df = scored_df.groupBy(*CLUSTER_KEYS).agg(
        F.expr(f"count_if({is_inlier}) AS n_fit")
    )
    with_counts_df = salted_join(
        scored_df, inlier_counts_df, CLUSTER_KEYS, ["title_id"]
    )
    return with_counts_df.selectExpr(
        *scored_df.columns, f"{is_inlier} AND n_fit >= {MIN_MEMBERS} AS kept"
    )


def group_clusters(
    centroids_df: DataFrame, seed: int, iterations: int = 100
) -> DataFrame:
    """Combine movie clusters into broader groups, with each centroid's ``distance`` to its group's mean."""
    points_df = centroids_df.filter(IS_MOVIE).selectExpr(
        "content_type AS scope", "cluster_id AS id", "centroid AS vector"
    )
    centres = fit_centres(
        points_df,
        lambda _, n: min(MAX_CLUSTER_GROUPS, math.ceil(n / CLUSTERS_PER_GROUP)),
        Effort(iterations),
        seed,
    )
    grouped_df = with_cluster_mean(
        materialize(assign(points_df, centres).join(points_df, ["scope", "id"]))
    )
    return grouped_df.select(
        F.expr("id AS cluster_id"),
        F.expr("cluster AS group_id"),
        distance("vector", "mean").alias("distance"),
    )


def compute_viewer_affinity(
    totals_df: DataFrame, clusters_df: DataFrame, run_day: date
) -> DataFrame:
    """Compute the best score, fraction of members watched and ``affinity`` per viewer and cluster.

    Affinity is the best score divided by the cluster's exact 99th percentile, capped at 1. This makes clusters
    of long series comparable with clusters of movies.
    """
    watched_df = totals_df.filter(
        f"{IS_LONG_FORM} AND score > 0.5 AND {in_last_n_days('optime', run_day, AFFINITY_DAYS)}"
    )
    viewer_stats_df = (
        watched_df.drop("content_type")
        .join(clusters_df, "title_id")
        .groupBy("uid", *CLUSTER_KEYS)
        .agg(
            F.expr("max(score) AS best_score"),
            F.expr("count(DISTINCT title_id) AS n_watched"),
        )
    )
    ranked_df = number_rows(
        viewer_stats_df, CLUSTER_KEYS, [F.desc("best_score"), "uid"], total="n"
    )
    p99_df = ranked_df.filter(
        "rank = least(greatest(2, n - (99 * n) div 100 + 1), n - 1)"
    )
    sizes_df = clusters_df.groupBy(*CLUSTER_KEYS).agg(F.expr("count(*) AS n_members"))
    cluster_stats_df = sizes_df.join(
        p99_df.selectExpr(*CLUSTER_KEYS, "best_score AS high"), CLUSTER_KEYS, "left"
    )
    return ranked_df.join(materialize(cluster_stats_df), CLUSTER_KEYS).selectExpr(
        "uid",
        *CLUSTER_KEYS,
        "best_score",
        "n_watched / n_members AS watched_ratio",
        "if(high IS NULL, best_score, least(1D, best_score / high)) AS affinity",
    )
