"""Order-independent agglomerative clustering that merges all reciprocal nearest neighbour pairs in each round."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.frames import union_all
from reelwright.operators.joins import salted_join
from reelwright.operators.neighbours import nearest
from reelwright.sources.scratch import materialize

_CLUSTER_KEYS = ["scope", "id"]
_NULL_NEAREST_EXPR = "cast(NULL AS struct<distance double, id int>) AS pick"


def _update_nearest_clusters(clusters: DataFrame, min_similarity: float) -> DataFrame:
    """Update each materialized cluster's nearest neighbour (``pick``), which is null if none reaches ``min_similarity``.

    Only clusters flagged ``unsure`` (those that are ``new`` or whose neighbour was merged) need a full search.
    The rest are compared with new clusters only, since no other distances have changed.
    """
    queries = clusters.selectExpr("scope", "unsure", "id AS query", "vector")
    search_group_expr = "explode(if(new, array(true, false), array(true))) AS unsure"
    items = clusters.selectExpr("scope", search_group_expr, "id AS item", "vector")
    self_pairs = clusters.filter("unsure").selectExpr(
        "scope", "unsure", "id AS query", "id AS item"
    )
    neighbours = nearest(
        queries,
        items,
        1,
        excluded=self_pairs,
        floor=min_similarity,
        within=["scope", "unsure"],
    )
    candidates = neighbours.selectExpr(
        "scope",
        "query AS id",
        "struct(-scores[0] AS distance, items[0] AS id) AS found",
    )
    return clusters.join(candidates, _CLUSTER_KEYS, "left").selectExpr(
        *_CLUSTER_KEYS, "size", "vector", "least(pick, found) AS pick"
    )


def _find_mutual_pairs(clusters: DataFrame) -> DataFrame:
    """Return both clusters of each mutual nearest neighbour pair, with the smaller id as the merge target (``heir``)."""
    pair_keys = F.expr("least(id, pick.id) AS heir"), F.expr(
        "greatest(id, pick.id) AS other"
    )
    mutual_pairs = (
        clusters.filter("pick IS NOT NULL")
        .groupBy("scope", *pair_keys)
        .count()
        .filter("count = 2")
    )
    return mutual_pairs.selectExpr("scope", "explode(array(heir, other)) AS id", "heir")


def _apply_merges(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge the given pairs and return the next round's clusters. Scopes with no merges have converged and are dropped."""
    weighted_mean_expr = "zip_with(a.vector, b.vector, (x, y) -> x * (a.size / size) + y * (b.size / size))"
    merged = (
        clusters.join(merges, _CLUSTER_KEYS)
        .groupBy("scope", F.expr("heir AS id"))
        .agg(
            F.expr("sort_array(collect_list(struct(size, vector))) AS pair"),
            F.expr("sum(size) AS size"),
        )
        .selectExpr("*", "pair[0] AS a", "pair[1] AS b")
        .selectExpr(
            *_CLUSTER_KEYS,
            "size",
            f"{weighted_mean_expr} AS vector",
            _NULL_NEAREST_EXPR,
            "true AS new",
            "true AS unsure",
        )
    )
    stale_neighbours = merges.selectExpr("scope", "id AS picked", "true AS lost")
    unmerged = clusters.join(merges, _CLUSTER_KEYS, "left_anti").join(
        merges.select("scope").distinct(), "scope", "left_semi"
    )
    unmerged = unmerged.withColumn("picked", F.col("pick.id")).join(
        stale_neighbours, ["scope", "picked"], "left"
    )
    state_exprs = (
        "if(lost, NULL, pick) AS pick",
        "false AS new",
        "lost IS NOT NULL AS unsure",
    )
    return merged.unionByName(
        unmerged.selectExpr(*_CLUSTER_KEYS, "size", "vector", *state_exprs)
    )


def _resolve_merge_roots(parents: DataFrame) -> DataFrame:
    """Resolve each cluster's merge target (``heir``) to its root by pointer jumping, doubling the hops with each join."""
    while True:
        next_hops = parents.selectExpr("scope", "id AS heir", "heir AS later")
        joined = materialize(
            salted_join(parents, next_hops, ["scope", "heir"], ["id"], "left")
        )
        if joined.filter("later IS NOT NULL").isEmpty():
            return parents
        parents = joined.selectExpr(*_CLUSTER_KEYS, "nvl(later, heir) AS heir")


def merge_mutually_nearest(centroids: DataFrame, min_similarity: float) -> DataFrame:
    """Map each cluster (``scope``, int ``id``, ``size``, mean ``vector``) to its final cluster id, ``merged_id``.

    Each round finds every cluster's nearest neighbour within its scope by centroid cosine similarity, rounded to
    9 decimals with ties broken by id. Mutual nearest neighbours with at least ``min_similarity`` are merged and
    keep the smaller id. Rounds repeat until no pairs merge. The first round compares all centroids of a scope in
    tiles, and later rounds recompute only what has changed.
    """
    initial_clusters = materialize(
        centroids.selectExpr(*_CLUSTER_KEYS, "bigint(size)", "vector")
    )
    clusters = initial_clusters.selectExpr(
        "*", _NULL_NEAREST_EXPR, "true AS new", "true AS unsure"
    )
    merges_by_round = []
    while True:
        with_nearest = materialize(_update_nearest_clusters(clusters, min_similarity))
        merges_by_round.append(materialize(_find_mutual_pairs(with_nearest)))
        if merges_by_round[-1].isEmpty():
            break
        clusters = materialize(_apply_merges(with_nearest, merges_by_round[-1]))
    roots = _resolve_merge_roots(
        materialize(union_all(merges_by_round).filter("id != heir"))
    )
    return initial_clusters.join(roots, _CLUSTER_KEYS, "left").selectExpr(
        *_CLUSTER_KEYS, "nvl(heir, id) AS merged_id"
    )
