"""Exact top-k search between two tables of vectors, in tiles of bounded size.

Queries (``scope``, ``query``, vector columns) are matched against items (``scope``, ``item``, vector columns) in
the same scope. Both sides are hash-partitioned into blocks. Each pair of blocks (a tile) is multiplied in a task
that keeps only the top k per query, so pairs are never materialized as rows and no vector is broadcast. Small
scopes shuffle their tiles. In large scopes each task streams materialized item blocks against one query block,
which avoids writing replicated blocks or per-tile results.

Dense vectors that cannot reach the top k are pruned by ``kernels.cones`` in small scopes and ``kernels.screen`` in
large ones. Sparse vectors with no shared dimension are pruned by ``kernels.postings``. ``neighbour_bounds`` prunes
whole dimensions in very large scopes, and ``neighbour_index`` trades a little recall for even fewer comparisons.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelwright.kernels import scorers
from reelwright.kernels.arrow import (
    serialize_table,
    as_matrix,
    release_memory,
    unpacked,
)
from reelwright.kernels.tiles import (
    ENTRIES_PER_MERGE,
    merge_top_k_lists,
    screen_blocks,
    search_blocks,
    search_champions,
    search_tile,
    search_visited,
)
from reelwright.operators.frames import get_task_count, union_all
from reelwright.sources.scratch import materialize

# The size of one top-k list, or the sizes of several lists computed from the same scores.
ListSizes = int | Column | list[int | Column]

SCORERS: dict[str, Callable] = {
    "cosine": scorers.cosine_scorer,
    "dot": scorers.dot_scorer,
    "distance": scorers.distance_scorer,
    "sparse_cosine": scorers.sparse_cosine_scorer,
}
_MATRIX_BUILDERS = {"cosine": scorers.unit_matrix, "dot": as_matrix}
MIN_POSITIVE_SCORE = 1e-9
NO_MIN_SCORE = -sys.float_info.max
_LIST_SCHEMA = "scope {scope}, query {query}, cut int, k int, items array<{item}>, scores array<double>"
_ALL_CUTS_MASK = -1
_MIN_QUERIES_PER_TILE = 256
_ENTRIES_PER_SWEEP = 4_000_000
_REPARTITION_MIN_COPIES = 16
_TASKS_PER_CORE = 3
_ROWS_PER_TASK = 250_000
_MAX_TASKS = 100_000
_IDS_PER_PARTITION = 1 << 33
_CARTESIAN_JOIN_HINT = "shuffle_replicate_nl"
_GRID_STATS_EXPRS = (
    "sum(query_blocks * item_blocks) AS tiles",
    *(
        f"sum({column}) AS {column}"
        for column in ("query_blocks", "item_blocks", "dealt", "entries", "listed")
    ),
    *(f"max({column}) AS most_{column}" for column in ("query_blocks", "item_blocks")),
)
_SINGLE_TILE_STATS = Row(
    tiles=1, dealt=1, entries=1, most_query_blocks=1, most_item_blocks=1
)


@dataclass(frozen=True)
class TileSize:
    """Tile sizing: maximum expected rows per side, items per ``cone``, and item blocks read per task (``band``).

    With 128 dimensions a tile is about 40 MB.
    """

    queries: int = 8192
    items: int = 32768
    cone: int = 32
    band: int = 32


DEFAULT_TILE = TileSize()


def nearest(
    queries: DataFrame,
    items: DataFrame,
    k: ListSizes,
    metric: str = "cosine",
    *,
    excluded: DataFrame | None = None,
    floor: float | Column = NO_MIN_SCORE,
    within: Sequence[str] = ("scope",),
    tile: TileSize = DEFAULT_TILE,
) -> DataFrame:
    """Return the top ``k`` items per query as ``scope``, ``query``, ``items`` and ``scores``, omitting empty results.

    Scores are rounded to 9 decimals and ties are broken by item. Pairs in ``excluded`` and scores below ``floor``
    are filtered out before the top k are selected. A query is compared with the items that match it on the
    ``within`` columns, and may appear once per combination of their values. Both sides are read twice, so pass
    materialized DataFrames.

    If ``k`` is a list, each pair is still scored once, and a query gets one row per size, with the list index
    ``cut`` and the size ``k``. In the optional bitmask column ``cuts``, bit n makes an item eligible for list n, or
    applies an exclusion to list n. Dense queries with a ``visits`` array score only items whose ``cell`` is in it.
    Sparse items with a ``leads`` array are retrieved only through the dimensions it marks; see ``search_champions``.
    """
    within = list(within)
    queries = queries.withColumns(
        {"sizes": F.array(*to_size_columns(k)), "floor": F.lit(floor)}
    )
    items = _with_default_cuts(items)
    excluded = excluded and _with_default_cuts(excluded)
    grid = _compute_block_counts(queries, items, within, tile)
    stats_by_strategy = {
        row.swept: row
        for row in grid.groupBy("swept").agg(*map(F.expr, _GRID_STATS_EXPRS)).collect()
    }
    search = partial(
        search_tile,
        scorer=SCORERS[metric],
        points=_MATRIX_BUILDERS.get(metric),
        cone_size=tile.cone,
    )
    if "visits" in queries.columns:
        search = partial(search_visited, scorer=SCORERS[metric])
    if "leads" in items.columns:
        search = search_champions
    inputs = (queries, items, excluded and excluded.dropna())
    results = []
    if cartesian_stats := stats_by_strategy.pop(True, None):
        block_search = partial(search_blocks, search=search)
        if metric in _MATRIX_BUILDERS and "visits" not in queries.columns:
            block_search = partial(screen_blocks, points=_MATRIX_BUILDERS[metric])
        results.append(
            _search_cartesian_blocks(
                *inputs, grid.filter("swept"), cartesian_stats, block_search, tile
            )
        )
    if stats_by_strategy or not cartesian_stats:
        results.append(
            _search_shuffled_tiles(
                *inputs,
                grid.filter("NOT swept"),
                stats_by_strategy.get(False, _SINGLE_TILE_STATS),
                search,
                within,
            )
        )
    return format_result_lists(union_all(results).filter("size(items) > 0"), k)


def to_size_columns(k: ListSizes) -> list[Column]:
    """Convert ``k`` to one int column per requested list size."""
    return [F.lit(size).cast("int") for size in (k if isinstance(k, list) else [k])]


def format_result_lists(lists: DataFrame, k: ListSizes) -> DataFrame:
    """Drop the ``cut`` and ``k`` columns unless a list of sizes was requested."""
    return lists if isinstance(k, list) else lists.drop("cut", "k")


def merge_tiles(lists: DataFrame, entries: int) -> DataFrame:
    """Merge partial lists into the top ``k`` per query and cut; their total length ``entries`` sets the block count."""
    num_blocks = entries // ENTRIES_PER_MERGE + 1

    def merge_block(block: pa.Table) -> pa.Table:
        return merge_top_k_lists(block)

    bucketed = lists.selectExpr("*", f"pmod(xxhash64(query), {num_blocks}) AS block")
    grouped = bucketed.repartition(
        min(num_blocks, _MAX_TASKS), "scope", "cut", "block"
    ).groupBy("scope", "cut", "block")
    return grouped.applyInArrow(merge_block, lists.schema)


def build_self_search_inputs(
    vectors: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the queries, items and excluded self-pairs to search ``vectors`` (``scope``, ``id``, ...) against itself."""
    self_pairs = vectors.selectExpr("scope", "id AS query", "id AS item")
    return (
        vectors.withColumnRenamed("id", "query"),
        vectors.withColumnRenamed("id", "item"),
        self_pairs,
    )


def _with_default_cuts(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "cuts" in rows.columns
        else rows.withColumn("cuts", F.lit(_ALL_CUTS_MASK))
    )


def _compute_block_counts(
    queries: DataFrame, items: DataFrame, within: list[str], tile: TileSize
) -> DataFrame:
    """Compute the number of query and item blocks per group. Small query sets use smaller blocks to keep all cores busy.

    ``swept`` flags the scopes that use the Cartesian strategy: those whose replicated items would outnumber their
    queries, or that have several item blocks.
    """
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    total_k = F.expr("aggregate(sizes, 0, (total, size) -> total + size) AS k")
    counts = (
        union_all([queries.select(*within, total_k), items.select(*within)])
        .groupBy(*within)
        .agg(
            F.expr("count(k) AS n_queries"),
            F.expr("count(*) - count(k) AS n_items"),
            F.expr("max(k) AS longest"),
        )
    )
    use_cartesian = (
        f"n_items > {min(tile.queries, tile.items)}" if within == ["scope"] else "false"
    )
    item_blocks = f"ceil(n_items / {tile.items})"
    result_entries = "n_queries * least(n_items, longest)"
    target_parallelism = (
        f"if({use_cartesian}, {num_cores}, ceil({num_cores} / {item_blocks}))"
    )
    blocks_for_cores = (
        f"least(ceil(n_queries / {_MIN_QUERIES_PER_TILE}), {target_parallelism})"
    )
    blocks_for_results = (
        f"if({use_cartesian}, ceil({result_entries} / {_ENTRIES_PER_SWEEP}), 1)"
    )
    query_blocks = f"greatest(ceil(n_queries / {tile.queries}), {blocks_for_cores}, {blocks_for_results})"
    return materialize(
        counts.filter("n_queries > 0 AND n_items > 0").selectExpr(
            *within,
            f"{use_cartesian} AS swept",
            f"{query_blocks} AS query_blocks",
            f"{item_blocks} AS item_blocks",
            f"n_queries * {item_blocks} + n_items * {query_blocks} AS dealt",
            f"n_queries * least(n_items, longest * {item_blocks}) AS entries",
            f"{result_entries} AS listed",
        )
    )


def _search_shuffled_tiles(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    grid: DataFrame,
    grid_stats: Row,
    search: Callable,
    within: list[str],
) -> DataFrame:
    """Compute top-k lists for many small groups by shuffling each tile to a task."""
    # Scale tasks with the row count: most tiles of rare tags are tiny, and every task adds driver overhead.
    target_tasks = max(
        _TASKS_PER_CORE * get_task_count(grid.sparkSession),
        grid_stats.dealt // _ROWS_PER_TASK,
    )
    num_tasks = min(grid_stats.tiles, target_tasks, _MAX_TASKS)
    # The small side is replicated once per block of the large side, which is slow unless it is repartitioned first.
    if grid_stats.most_query_blocks > _REPARTITION_MIN_COPIES:
        items = items.repartition(num_tasks, "item")
    if grid_stats.most_item_blocks > _REPARTITION_MIN_COPIES:
        queries = queries.repartition(num_tasks, "query")
    rows = _assign_to_tiles(queries, items, excluded, grid, within)

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search(pa.Table.from_batches(list(batches)))

    schema = _LIST_SCHEMA.format(**dict(rows.dtypes))
    tile_key = [*within, "query_block", "item_block"]
    lists = (
        rows.repartition(num_tasks, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(search_group, schema)
    )
    return lists if within == ["scope"] else merge_tiles(lists, grid_stats.entries)


def _assign_to_tiles(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    grid: DataFrame,
    within: list[str],
) -> DataFrame:
    """Replicate queries across item blocks and items across query blocks; assign each excluded pair to one tile."""

    def block_expr(side: str, rows: DataFrame) -> str:
        hashed_block = f"pmod(xxhash64({side}), {side}_blocks)"
        all_blocks = f"explode(sequence(0L, {side}_blocks - 1))"
        return f"{hashed_block if side in rows.columns else all_blocks} AS {side}_block"

    inputs = [queries, items] if excluded is None else [queries, items, excluded]
    return union_all(
        rows.join(grid, within).selectExpr(
            *rows.columns, block_expr("query", rows), block_expr("item", rows)
        )
        for rows in inputs
    )


def _search_cartesian_blocks(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    grid: DataFrame,
    grid_stats: Row,
    block_search: Callable,
    tile: TileSize,
) -> DataFrame:
    """Compute top-k lists for large scopes. Each task holds one query block and streams a band of item blocks.

    Blocks are paired by a Cartesian join, which rereads its inputs instead of writing copies as a shuffle would.
    """
    inputs = [queries, items] if excluded is None else [queries, items, excluded]
    # Union with an empty DataFrame of all columns so that both sides have the same schema.
    empty_df = union_all(inputs).limit(0)
    query_blocks = _pack_blocks(
        union_all([empty_df, queries, *inputs[2:]]),
        "query",
        grid,
        grid_stats.query_blocks,
    )
    item_blocks = materialize(
        _pack_blocks(union_all([empty_df, items]), "item", grid, grid_stats.item_blocks)
    )
    bands_for_cores = (
        grid.sparkSession.sparkContext.defaultParallelism // grid_stats.query_blocks
    )
    num_bands = min(
        max(math.ceil(grid_stats.item_blocks / tile.band), bands_for_cores),
        grid_stats.item_blocks,
    )
    tiles = (
        item_blocks.coalesce(num_bands)
        .hint(_CARTESIAN_JOIN_HINT)
        .join(query_blocks.hint(_CARTESIAN_JOIN_HINT), "scope")
    )

    def search_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = unpacked(batches)
        if first := list(islice(blocks, 1)):
            yield from block_search(first.pop(), blocks)
        release_memory()

    schema = _LIST_SCHEMA.format(**dict(empty_df.dtypes))
    # All rows in a partition share the same query block, so send it only with the first row.
    is_first_row = f"monotonically_increasing_id() % {_IDS_PER_PARTITION} = 0"
    lists = tiles.selectExpr(
        f"if({is_first_row}, query_block, NULL) AS query_block", "item_block"
    )
    lists = lists.mapInArrow(search_band, schema)
    if num_bands == 1 or grid_stats.most_item_blocks == 1:
        return lists
    return merge_tiles(lists, min(grid_stats.entries, num_bands * grid_stats.listed))


def _pack_blocks(rows: DataFrame, side: str, grid: DataFrame, count: int) -> DataFrame:
    """Serialize one ``side`` into ``count`` blocks, each a row of ``scope`` and bytes in its own partition."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            scope = buffered[0]["scope"].take([0])
            block = serialize_table(pa.Table.from_batches(buffered))
            buffered.clear()
            yield pa.record_batch({"scope": scope, f"{side}_block": pa.array([block])})
            # Free memory now: this worker stays alive, idle or alongside the search worker, for the whole search.
            del block
            release_memory()

    # Safe to broadcast: the grid has at most one row per few thousand items.
    block_offsets = grid.selectExpr(
        "scope",
        f"{side}_blocks AS blocks",
        f"sum({side}_blocks) OVER (ORDER BY scope) AS ends",
    )
    block_id = F.expr(f"int(ends - 1 - pmod(xxhash64({side}), blocks)) AS block")
    partitioned = (
        rows.join(F.broadcast(block_offsets), "scope")
        .select(*rows.columns, block_id)
        .repartitionById(count, "block")
    )
    return partitioned.mapInArrow(
        serialize_partition, f"scope {dict(rows.dtypes)['scope']}, {side}_block binary"
    )
