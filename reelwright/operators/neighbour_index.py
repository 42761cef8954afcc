"""Approximate top-k search for catalogues too large to score every pair. Returned scores are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.draws import Seed
from reelwright.functions.vectors import mean_vector, norm
from reelwright.operators.frames import union_all
from reelwright.operators.joins import shuffled_join
from reelwright.operators.lists import draw, explode_lists
from reelwright.operators.neighbours import (
    MIN_POSITIVE_SCORE,
    ListSizes,
    build_self_search_inputs,
    nearest,
)
from reelwright.operators.ranking import top_n
from reelwright.sources.scratch import materialize

DEFAULT_RECALL = 0.95
_CALIBRATION_QUERIES = 256
_CELLS_PER_SQRT_ITEMS = 0.5


def nearest_by_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int | Column,
    metric: str = "cosine",
    *,
    excluded: DataFrame | None = None,
    recall: float = DEFAULT_RECALL,
    seed: Seed = 0,
) -> DataFrame:
    """Approximate ``nearest`` for dense vectors with an inverted file (IVF) index, probing only the closest cells.

    Each scope's n items are clustered into about sqrt(n)/2 cells. The number of cells to probe is calibrated by
    running an exact search on a sample of queries and choosing the depth that reaches the target ``recall``.
    Queries whose cells contain fewer than ``k`` candidates fall back to exact search, so the lists are as long
    as the exact ones.
    """
    queries = queries.withColumn("k", F.lit(k))
    k_col = F.col("k")
    members, centres = _build_cells(items, seed)
    item_cells = members.select("scope", "item", "cell")

    sample = materialize(
        draw(queries, ["scope"], "query", _CALIBRATION_QUERIES, f"{seed}/sample").drop(
            "rank"
        )
    )
    ground_truth = explode_lists(
        nearest(
            sample, items, k_col, metric, excluded=_filter_exclusions(excluded, sample)
        )
    )
    depths = _calibrate_probe_depths(
        sample,
        ground_truth.join(item_cells, ["scope", "item"]),
        centres,
        metric,
        recall,
    )

    # Attach the cells to probe as an array, to avoid shuffling a query vector and a result list per probed cell.
    closest_cells = nearest(
        queries.join(depths, "scope"), centres, F.col("depth"), metric
    )
    probes = materialize(closest_cells.selectExpr("scope", "query", "items AS visits"))
    queries_with_probes = shuffled_join(
        queries, probes, ["scope", "query"]
    ).dropDuplicates(["scope", "query"])
    results = materialize(
        nearest(queries_with_probes, members, k_col, metric, excluded=excluded)
    )

    result_sizes = results.selectExpr("scope", "query", "size(items) AS k")
    incomplete = materialize(
        queries.join(result_sizes, ["scope", "query", "k"], "left_anti")
    )
    if incomplete.isEmpty():
        return results
    exact_results = nearest(
        incomplete,
        items,
        k_col,
        metric,
        excluded=_filter_exclusions(excluded, incomplete),
    )
    return results.join(incomplete, ["scope", "query"], "left_anti").unionByName(
        exact_results
    )


def search(
    queries: DataFrame,
    items: DataFrame,
    k: ListSizes,
    metric: str = "cosine",
    *,
    excluded: DataFrame | None = None,
    recall: float = 1.0,
    seed: Seed = 0,
) -> DataFrame:
    """Run an exact search if ``recall`` is 1, otherwise a separate IVF search for each list size in ``k``."""
    if recall >= 1:
        return nearest(queries, items, k, metric, excluded=excluded)

    def search_ivf(cut: int, size: int | Column) -> DataFrame:
        options = {
            "excluded": excluded and _filter_by_cut(excluded, cut),
            "recall": recall,
            "seed": seed,
        }
        return nearest_by_cells(
            queries, _filter_by_cut(items, cut), size, metric, **options
        )

    if not isinstance(k, list):
        return search_ivf(0, k)
    return union_all(
        search_ivf(cut, size).withColumn("cut", F.lit(cut))
        for cut, size in enumerate(k)
    )


def _filter_by_cut(df: DataFrame, cut: int) -> DataFrame:
    return (
        df.filter(f"bit_get(cuts, {cut}) = 1").drop("cuts")
        if "cuts" in df.columns
        else df
    )


def _filter_exclusions(
    excluded: DataFrame | None, queries: DataFrame
) -> DataFrame | None:
    return (
        None
        if excluded is None
        else excluded.join(queries, ["scope", "query"], "left_semi")
    )


def _build_cells(items: DataFrame, seed: Seed) -> tuple[DataFrame, DataFrame]:
    """Return the items with the ``cell`` of their nearest random pivot, and the cell centroids in the item schema."""
    counts = materialize(
        items.groupBy("scope").agg(
            F.expr(f"ceil(sqrt(count(*)) * {_CELLS_PER_SQRT_ITEMS}) AS cells")
        )
    )
    max_cells = counts.selectExpr("coalesce(max(cells), 1)").first()[0]
    sampled = (
        draw(items, ["scope"], "item", max_cells, f"{seed}/pivots")
        .join(counts, "scope")
        .filter("rank <= cells")
    )
    pivots = materialize(sampled.selectExpr("scope", "rank AS item", "vector"))
    closest_pivots = nearest(
        items.selectExpr("scope", "item AS query", "vector"), pivots, 1
    )
    item_cells = closest_pivots.selectExpr("scope", "query AS item", "items[0] AS cell")
    members = materialize(items.join(item_cells, ["scope", "item"]))
    centres = members.groupBy("scope", F.col("cell").alias("item")).agg(
        mean_vector("vector").alias("vector")
    )
    return members, materialize(centres)


def _calibrate_probe_depths(
    sample: DataFrame,
    ground_truth: DataFrame,
    centres: DataFrame,
    metric: str,
    recall: float,
) -> DataFrame:
    """Return, per scope, the number of closest cells to probe to reach the target ``recall`` on the sample."""
    cell_counts = centres.groupBy("scope").agg(F.expr("count(*) AS cells"))
    ranked_cells = explode_lists(
        nearest(sample.join(cell_counts, "scope"), centres, F.col("cells"), metric),
        "cell",
    )
    probe_ranks = ground_truth.join(
        ranked_cells.withColumnRenamed("rank", "visit"), ["scope", "query", "cell"]
    )
    return materialize(
        probe_ranks.groupBy("scope").agg(
            F.expr(f"int(ceil(percentile(visit, {recall}))) AS depth")
        )
    )


def nearest_by_champions(
    vectors: DataFrame, k: int, recall: float = DEFAULT_RECALL, seed: Seed = 0
) -> DataFrame:
    """Find approximate cosine neighbours among positive sparse vectors (``scope``, ``id``, ``indices``, ``vals``).

    Candidates come from each dimension's champion list: the vectors with the highest weight in that dimension. The
    list depth is calibrated against an exact search on a sample of each scope, and doubles until every scope reaches
    the target ``recall``. This always terminates, as the search is exact once the champion lists hold every vector.
    """
    sample = materialize(
        draw(vectors, ["scope"], "id", _CALIBRATION_QUERIES, f"{seed}/sample").drop(
            "rank"
        )
    )
    (queries, _, self_pairs), items = build_self_search_inputs(
        sample
    ), vectors.withColumnRenamed("id", "item")
    exact = nearest(
        queries,
        items,
        k,
        "sparse_cosine",
        excluded=self_pairs,
        floor=MIN_POSITIVE_SCORE,
    )
    ground_truth = materialize(
        exact.selectExpr(
            "scope", "query", "size(scores) AS wanted", "array_min(scores) AS lowest"
        )
    )
    recall_expr = F.expr(
        "sum(size(filter(nvl(scores, array()), score -> score >= lowest - 2e-9))) / sum(wanted) AS share"
    )
    depth = 4 * k
    while True:
        comparison = ground_truth.join(
            search_champion_lists(sample, vectors, k, depth), ["scope", "query"], "left"
        )
        if (
            comparison.groupBy("scope")
            .agg(recall_expr)
            .filter(f"share < {min(recall, 1)}")
            .isEmpty()
        ):
            return search_champion_lists(vectors, vectors, k, depth)
        depth *= 2


def search_champion_lists(
    queries: DataFrame, vectors: DataFrame, k: int, depth: int
) -> DataFrame:
    """Search ``depth`` champions per dimension, fully scoring the top ``depth`` candidates by partial score.

    Candidate generation and scoring run within the tiles of ``nearest``, so each tile selects its own top ``depth``.
    """
    columns = ("scope", "id", "indices", "vals")
    exploded = vectors.select(*columns, norm("vals").alias("norm")).selectExpr(
        "scope", "id", "norm", "inline(arrays_zip(indices, vals)) AS (idx, val)"
    )
    entries = exploded.selectExpr("scope", "id", "idx", "val / norm AS share")
    top_entries = top_n(entries, ["scope", "idx"], [F.desc("share"), "id"], depth)
    champion_dims = top_entries.groupBy("scope", "id").agg(
        F.collect_set("idx").alias("led")
    )
    champions = shuffled_join(
        vectors.select(*columns), champion_dims, ["scope", "id"]
    ).selectExpr(
        "scope",
        "id AS item",
        "indices",
        "vals",
        "transform(indices, idx -> array_contains(led, idx)) AS leads",
    )
    query_df, _, self_pairs = build_self_search_inputs(queries.select(*columns))
    query_df = query_df.withColumn("depth", F.lit(depth))
    return nearest(
        query_df, materialize(champions), k, "sparse_cosine", excluded=self_pairs
    )
