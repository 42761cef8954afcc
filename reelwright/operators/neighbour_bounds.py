"""Exact top-k search over sparse vectors, pruning dimensions that provably cannot affect the result.

Items are grouped into one cell (posting list) per dimension. Each query first searches its most promising cells. The
k-th score found is a lower bound on the true k-th score, so the query then probes only the remaining cells whose upper
bound reaches it. Results are identical to those of ``nearest``.

Each probe shuffles a vector and a result list, which costs far more than reading the cell within a task. Cells are
therefore shuffled only when a scope is too large for one task to score its queries against all items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.vectors import norm
from reelwright.operators.joins import salted_join, shuffled_join
from reelwright.operators.neighbours import (
    DEFAULT_TILE,
    MIN_POSITIVE_SCORE,
    format_result_lists,
    merge_tiles,
    nearest,
)
from reelwright.sources.scratch import materialize

_CELLS_PER_SWEEP = 4
CELL_SIZE = DEFAULT_TILE.items * DEFAULT_TILE.band // _CELLS_PER_SWEEP
# Allows for rounding error in both the scores and the bounds.
_BOUND_TOLERANCE = 1e-7
# Oversampling factor: the number of candidates per requested neighbour that a query aims for in its first pass.
_CHOICE = 8


class PostingCells:
    """Inverted index of positive sparse vectors, with one cell per dimension.

    An item that shares only some of a query's dimensions scores at most the norm of the normalised query over those
    dimensions. A query can therefore skip its most frequent dimensions while their norm stays below its ``floor``.
    """

    def __init__(self, items: DataFrame):
        self.members = items.selectExpr("*", "explode(indices) AS cell")
        self.sizes = materialize(self.members.groupBy("scope", "cell").count())

    def _commonest_first(self, queries: DataFrame, *extra_cols: str) -> DataFrame:
        entries = queries.withColumn("length", norm("vals")).selectExpr(
            "scope",
            "query",
            "length",
            *extra_cols,
            "inline(arrays_zip(indices, vals)) AS (cell, val)",
        )
        # Spark estimates the size of the exploded entries from the queries, and would broadcast them without the hint.
        with_sizes = salted_join(
            entries.hint("merge"), self.sizes, ["scope", "cell"], ["query"]
        )
        entry = "struct(count, cell, pow(val / length, 2) AS square)"
        sorted_entries = F.expr(f"sort_array(collect_list({entry}), false) AS entries")
        return with_sizes.groupBy("scope", "query", *extra_cols).agg(sorted_entries)

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Return each query's rarest dimensions, up to the first with enough candidates for a good initial top-k."""
        size_cutoff = f"try_element_at(filter(entries.count, size -> size > {_CHOICE} * k), -1) AS enough"
        entries = self._commonest_first(queries, "k").selectExpr(
            "scope", "query", size_cutoff, "inline(entries)"
        )
        return entries.filter("enough IS NULL OR count <= enough").select(
            "scope", "query", "cell"
        )

    def needed_visits(self, queries: DataFrame) -> DataFrame:
        prefix_norm = "sqrt(aggregate(slice(entries.square, 1, place + 1), 0D, (total, square) -> total + square))"
        cells = f"filter(entries.cell, (cell, place) -> {prefix_norm} >= floor - {_BOUND_TOLERANCE})"
        return self._commonest_first(queries, "floor").selectExpr(
            "scope", "query", f"explode({cells}) AS cell"
        )


def nearest_by_bounds(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    excluded: DataFrame | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the same lists as ``nearest`` with 'sparse_cosine', limited to items sharing a dimension with the query.

    If no scope has more than a few times ``cell_size`` items, tasks read postings directly from stored blocks, and
    only the vectors and the final lists are written.
    """
    if (
        items.groupBy("scope")
        .count()
        .filter(f"count > {_CELLS_PER_SWEEP * cell_size}")
        .isEmpty()
    ):
        return nearest(
            queries,
            items,
            k,
            "sparse_cosine",
            excluded=excluded,
            floor=MIN_POSITIVE_SCORE,
        )
    keys = ["scope", "query"]
    index = PostingCells(items)
    item_cells = index.members.select("scope", "item", "cell")
    cell_exclusions = excluded and materialize(
        shuffled_join(excluded, item_cells, ["scope", "item"])
    )

    def search_cells(query_df: DataFrame, probes: DataFrame) -> DataFrame:
        options = {
            "excluded": cell_exclusions,
            "floor": F.col("floor"),
            "within": ["scope", "cell"],
        }
        return nearest(
            shuffled_join(query_df, probes, keys),
            index.members,
            [k],
            "sparse_cosine",
            **options,
        )

    queries = queries.withColumns({"k": F.lit(k), "floor": F.lit(MIN_POSITIVE_SCORE)})
    probed = materialize(index.first_visits(queries))
    first_pass = materialize(search_cells(queries, probed))
    kth_scores = materialize(
        first_pass.filter("size(scores) = k").select(
            *keys, F.array_min("scores").alias("last")
        )
    )
    bounded = (
        shuffled_join(queries, kth_scores, keys, "left")
        .withColumn("floor", F.nvl("last", "floor"))
        .drop("last")
    )
    remaining = materialize(
        shuffled_join(
            index.needed_visits(bounded), probed, [*keys, "cell"], "left_anti"
        )
    )
    return format_result_lists(
        merge_tiles(
            first_pass.unionByName(search_cells(bounded, remaining)),
            2 * k * queries.count(),
        ),
        k,
    )
