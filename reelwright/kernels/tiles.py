"""Per-task top-k search over a tile of queries and items: matrix products, then top-k selection for each list.

In a large tile of dense vectors, a query first scores its most promising ``cones``. The k-th score of each list
becomes a threshold, and the remaining cones are scored only if their upper bound reaches a threshold. For sparse
vectors, a query reads only the ``postings`` of its own dimensions. A task that searches several tiles carries the
top-k lists and their thresholds across tiles; dense vectors then go through a single-precision prefilter (``screen``).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.kernels.arrow import release_memory
from reelwright.kernels.champions import ChampionListIndex
from reelwright.kernels.cones import ConeIndex
from reelwright.kernels.postings import InvertedIndex
from reelwright.kernels.scorers import sparse_cosine_scorer
from reelwright.kernels.screen import CandidatePrefilter

_CELLS_PER_STEP = 1 << 20
_PAIRS_PER_STEP = 1 << 21
_QUERIES_PER_CONE_SEARCH = 1024
# A dense matmul reads every item in the tile, so it is memory-bound with fewer queries than this.
_QUERIES_PER_MATMUL = 128
_QUERIES_PER_PREFILTER = 192
_VECTORS_PER_CHUNK = 1024
ENTRIES_PER_MERGE = 500_000
# Brute-force scoring is faster for a query that needs more than this fraction of a tile's items.
_MAX_PRUNED_FRACTION = 0.25
_LIST_HEADER_COLUMNS = ["scope", "query", "cut", "k"]
_ROUNDING_SCALE = 1e9
# Products of short decimals often land exactly on a rounding tie; the epsilon keeps float error from deciding it.
_ROUNDING_OFFSET = 0.5 + 2e-7


def _round_scores(scores: np.ndarray) -> np.ndarray:
    return (
        np.copysign(
            np.floor(np.abs(scores) * _ROUNDING_SCALE + _ROUNDING_OFFSET), scores
        )
        / _ROUNDING_SCALE
        + 0.0
    )


def _relax_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Lower the thresholds so that any raw score that would meet them after rounding also passes."""
    return thresholds - (
        2 / _ROUNDING_SCALE + np.abs(np.clip(thresholds, -1e100, 1e100)) * 1e-15
    )


def _position_in_row(row: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its row. ``row`` must be sorted ascending."""
    counts = np.bincount(row)
    return np.arange(len(row)) - (np.cumsum(counts) - counts)[row]


def top_k_per_row(
    scores: np.ndarray, limits: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, column and score of each row's top k, ranked by score rounded to 9 decimals, then by column."""
    cutoffs = thresholds
    is_candidate = scores >= _relax_thresholds(thresholds)[:, None]
    # If the thresholds alone leave few candidates, sorting them is cheaper than finding each row's k-th score.
    if np.count_nonzero(is_candidate) > limits.sum():
        kth = max(scores.shape[1] - int(limits.max()), 0)
        cutoffs = np.maximum(
            _round_scores(np.partition(scores, kth, axis=1)[:, kth]), thresholds
        )
        is_candidate = scores >= _relax_thresholds(cutoffs)[:, None]
    row, column = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
    rounded = _round_scores(scores[row, column])
    # Thousands of duplicates may tie at the cutoff; only the first k per row need sorting.
    tied = np.flatnonzero(rounded == cutoffs[row])
    keep_mask = rounded > cutoffs[row]
    keep_mask[tied] = _position_in_row(row[tied]) < limits[row[tied]]
    row = row[keep_mask]
    column = column[keep_mask]
    rounded = rounded[keep_mask]
    top_k = np.lexsort((-rounded, row))[_position_in_row(row) < limits[row]]
    return row[top_k], column[top_k], rounded[top_k]


def _build_list_table(
    queries: pa.Table, row: np.ndarray, items: pa.Array, scores: np.ndarray
) -> pa.Table:
    """Return the query headers with ``items`` and ``scores`` list columns. Entries must be sorted by ``row``."""
    offsets = pa.array(np.searchsorted(row, np.arange(len(queries) + 1)), pa.int32())
    table = queries.select(_LIST_HEADER_COLUMNS).append_column(
        "items", pa.ListArray.from_arrays(offsets, items)
    )
    return table.append_column(
        "scores", pa.ListArray.from_arrays(offsets, pa.array(scores))
    )


def _lookup_positions(
    ids: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return pc.index_in(ids, value_set).fill_null(-1).to_numpy()


class _CandidateFilter:
    """The eligible items and excluded query-item pairs for one cut (list type) within a tile."""

    def __init__(
        self, cut_index: int, queries: pa.Table, items: pa.Table, excluded: pa.Table
    ):
        self.number = cut_index
        self.admitted = items["cuts"].to_numpy() >> cut_index & 1 == 1
        self.columns = np.flatnonzero(self.admitted)
        self.items = items["item"].take(self.columns).combine_chunks()
        exclusions = excluded.take(
            np.flatnonzero(excluded["cuts"].to_numpy() >> cut_index & 1)
        )
        row = _lookup_positions(exclusions["query"], queries["query"])
        column = _lookup_positions(exclusions["item"], self.items)
        self.barred_row = row[column >= 0]
        self.barred_column = column[column >= 0]

    def lists(self, queries: pa.Table, offset: int, all_scores: np.ndarray) -> pa.Table:
        """Return top-k lists for the queries starting at ``offset``, given their scores for every item in the tile."""
        scores = (
            all_scores.take(self.columns, axis=1)
            if len(self.columns) < all_scores.shape[1]
            else all_scores.copy()
        )
        return self._listed(
            queries,
            *top_k_per_row(
                self.bar(scores, offset), self.limits(queries), self.given(queries)
            ),
        )

    def bar(self, scores: np.ndarray, offset: int) -> np.ndarray:
        """Mask excluded pairs in place in the eligible items' ``scores``, for the queries starting at ``offset``."""
        in_batch = (self.barred_row >= offset) & (
            self.barred_row < offset + len(scores)
        )
        scores[self.barred_row[in_batch] - offset, self.barred_column[in_batch]] = (
            -np.inf
        )
        return scores

    def given(self, queries: pa.Table) -> np.ndarray:
        """Return each query's threshold for this cut from earlier tiles, falling back to its initial ``floor``."""
        threshold_col = f"floor_{self.number}"
        return queries[
            threshold_col if threshold_col in queries.column_names else "floor"
        ].to_numpy()

    def limits(self, queries: pa.Table) -> np.ndarray:
        return pc.list_element(queries["sizes"], self.number).to_numpy()

    def packed(
        self, num_queries: int, offset: int, pairs: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack the allowed scored pairs into padded score and item-index matrices, one row per query in item order."""
        row, column, scores = (part[self.admitted[pairs[1]]] for part in pairs)
        keys = row * len(self.items) + (np.cumsum(self.admitted) - 1)[column]
        order = np.argsort(keys)
        keys, scores = keys[order], scores[order]
        excluded_keys = (self.barred_row - offset) * len(
            self.items
        ) + self.barred_column
        starts, ends = (
            np.searchsorted(keys, excluded_keys, side) for side in ("left", "right")
        )
        scores[starts[starts < ends]] = -np.inf
        row, column = np.divmod(keys, len(self.items))
        slot = _position_in_row(row)
        shape = num_queries, slot.max(initial=0) + 1
        matrix = np.full(shape, -np.inf)
        columns = np.zeros(shape, np.int32)
        matrix[row, slot], columns[row, slot] = scores, column
        return matrix, columns

    def floors(self, queries: pa.Table, scores: np.ndarray) -> np.ndarray:
        """Return the minimum score needed to enter each query's list, given a subset of its allowed scores."""
        kth = scores.shape[1] - max(self.limits(queries).max(), 1)
        kth_scores = np.partition(scores, kth, axis=1)[:, kth] if kth >= 0 else -np.inf
        return _relax_thresholds(np.maximum(kth_scores, self.given(queries)))

    def packed_lists(
        self, queries: pa.Table, scores: np.ndarray, columns: np.ndarray
    ) -> pa.Table:
        row, slot, top_scores = top_k_per_row(
            scores, self.limits(queries), self.given(queries)
        )
        return self._listed(queries, row, columns[row, slot], top_scores)

    def _listed(
        self, queries: pa.Table, row: np.ndarray, column: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        cut = np.full(len(queries), self.number, np.int32)
        headers = pa.table(
            [queries["scope"], queries["query"], cut, self.limits(queries)],
            _LIST_HEADER_COLUMNS,
        )
        return _build_list_table(headers, row, self.items.take(column), scores)


def _build_candidate_filters(
    queries: pa.Table, items: pa.Table, excluded: pa.Table
) -> list[_CandidateFilter]:
    filters = (
        _CandidateFilter(cut_index, queries, items, excluded)
        for cut_index in range(len(queries["sizes"][0]) if queries else 0)
    )
    return [cut_filter for cut_filter in filters if len(cut_filter.items)]


def _select_top_cones(
    order: np.ndarray, counts: np.ndarray, min_items: np.ndarray
) -> np.ndarray:
    """Return a per-query mask of the first non-empty cones in ``order`` needed to cover ``min_items`` items."""
    sorted_counts = counts[order]
    selected = np.zeros(order.shape, bool)
    np.put_along_axis(
        selected,
        order,
        (sorted_counts > 0)
        & (np.cumsum(sorted_counts, axis=1) - sorted_counts < min_items[:, None]),
        axis=1,
    )
    return selected


def _search_cones(
    cones: ConeIndex,
    filters: list[_CandidateFilter],
    queries: pa.Table,
    offset: int,
    vectors: np.ndarray,
) -> tuple[list, pa.Table]:
    """Return top-k lists for the queries where cone pruning eliminates most items, and the remaining queries."""
    priorities, bounds = cones.outlook(vectors)
    order = np.argsort(-priorities, axis=1)
    counts = [cones.counts(cut_filter.admitted) for cut_filter in filters]
    sizes = np.diff(cones.starts, append=len(cones.members))
    initial_thresholds = _relax_thresholds(
        np.min([cut_filter.given(queries) for cut_filter in filters], axis=0)
    )
    max_items = _MAX_PRUNED_FRACTION * len(cones.members)

    probe_mask = np.any(
        [
            _select_top_cones(order, cut_counts, 2 * cut_filter.limits(queries))
            for cut_filter, cut_counts in zip(filters, counts)
        ],
        axis=0,
    )
    probe_mask &= ~(bounds < initial_thresholds[:, None])
    probe_mask &= (probe_mask @ sizes <= max_items)[:, None]
    probe_pairs = cones.score(vectors, probe_mask, initial_thresholds)

    thresholds = [
        cut_filter.floors(
            queries, cut_filter.packed(len(queries), offset, probe_pairs)[0]
        )
        for cut_filter in filters
    ]
    required_mask = np.any(
        [
            ~(bounds < threshold[:, None]) & (cut_counts > 0)
            for threshold, cut_counts in zip(thresholds, counts)
        ],
        axis=0,
    )
    prunable = required_mask @ sizes <= max_items
    min_thresholds = np.min(thresholds, axis=0)
    if not prunable.any():
        return [], queries
    is_candidate = prunable[probe_pairs[0]] & (
        probe_pairs[2] >= min_thresholds[probe_pairs[0]]
    )
    extra_pairs = cones.score(
        vectors, required_mask & ~probe_mask & prunable[:, None], min_thresholds
    )
    pairs = [
        np.concatenate([probed[is_candidate], extra])
        for probed, extra in zip(probe_pairs, extra_pairs)
    ]
    completed = queries.filter(prunable)
    matrices = (
        cut_filter.packed(len(queries), offset, pairs) for cut_filter in filters
    )
    lists = [
        cut_filter.packed_lists(completed, scores[prunable], columns[prunable])
        for cut_filter, (scores, columns) in zip(filters, matrices)
    ]
    return lists, queries.filter(~prunable)


def _search_inverted_index(
    filters: list[_CandidateFilter], queries: pa.Table, items: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield top-k lists for sparse queries with positive thresholds, which can only match items in their postings."""

    def get_search_depths(cut_filter: _CandidateFilter) -> np.ndarray:
        """Return the deepest rank among all items that each query's filtered list can reach."""
        excluded_counts = np.bincount(
            cut_filter.barred_row[cut_filter.barred_row >= 0], minlength=len(queries)
        )
        return (
            cut_filter.limits(queries)
            + excluded_counts
            + len(items)
            - len(cut_filter.items)
        )

    index = InvertedIndex(items)
    max_depths = np.max(
        [get_search_depths(cut_filter) for cut_filter in filters], axis=0
    )
    thresholds = _relax_thresholds(
        np.min([cut_filter.given(queries) for cut_filter in filters], axis=0)
    )
    # Size batches for the worst case, where all items tie for a query's k-th score.
    batch_size = max(1, _PAIRS_PER_STEP // len(items))
    for offset in range(0, len(queries), batch_size):
        query_batch = queries.slice(offset, batch_size)
        pairs = index.best(
            query_batch,
            thresholds[offset : offset + batch_size],
            max_depths[offset : offset + batch_size],
        )
        for cut_filter in filters:
            yield from cut_filter.packed_lists(
                query_batch, *cut_filter.packed(len(query_batch), offset, pairs)
            ).to_batches()


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table, pa.Table]:
    has_query = pc.is_valid(tile["query"])
    has_item = pc.is_valid(tile["item"])
    queries = tile.filter(pc.invert(has_item)).combine_chunks()
    items = tile.filter(pc.invert(has_query)).sort_by("item")
    return (
        queries,
        items,
        tile.select(["query", "item", "cuts"]).filter(pc.and_(has_query, has_item)),
    )


def search_tile(
    tile: pa.Table, scorer: Callable, points: Callable | None, cone_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k lists for a tile whose rows are queries, items, or excluded pairs (both ids set).

    ``points``, if the metric provides it, converts vectors to a matrix whose dot products are the scores.
    """
    queries, items, excluded = _split_tile(tile)
    if not (filters := _build_candidate_filters(queries, items, excluded)):
        return
    if scorer is sparse_cosine_scorer and pc.min(queries["floor"]).as_py() > 0:
        yield from _search_inverted_index(filters, queries, items)
        return
    # Building a cone costs about as much as one brute-force query, and k must be small enough to allow pruning.
    min_scan_size = max(
        cone_size, *(cut_filter.limits(queries).max() for cut_filter in filters)
    )
    if (
        points
        and 4 * min_scan_size < _MAX_PRUNED_FRACTION * len(items)
        and len(items) < cone_size * len(queries)
    ):
        cones = ConeIndex(points(items["vector"]), cone_size)
        fallback_batches = []
        for offset in range(0, len(queries), _QUERIES_PER_CONE_SEARCH):
            query_batch = queries.slice(offset, _QUERIES_PER_CONE_SEARCH)
            lists, remaining = _search_cones(
                cones, filters, query_batch, offset, points(query_batch["vector"])
            )
            yield from (batch for table in lists for batch in table.to_batches())
            fallback_batches.append(remaining)
        queries = pa.concat_tables(fallback_batches).combine_chunks()
        filters = _build_candidate_filters(queries, items, excluded)
    score_fn = scorer(items)
    batch_size = max(1, _CELLS_PER_STEP // len(items))
    scoring_batch_size = max(batch_size, _QUERIES_PER_MATMUL) if points else batch_size
    for start in range(0, len(queries), scoring_batch_size):
        scoring_batch = queries.slice(start, scoring_batch_size)
        scores = score_fn(scoring_batch)
        for offset in range(0, len(scoring_batch), batch_size):
            query_batch = scoring_batch.slice(offset, batch_size)
            for cut_filter in filters:
                yield from cut_filter.lists(
                    query_batch, start + offset, scores[offset : offset + batch_size]
                ).to_batches()


def search_visited(tile: pa.Table, scorer: Callable) -> Iterator[pa.RecordBatch]:
    """Like ``search_tile``, but each query scores only items whose ``cell`` is in its probe list (``visits``)."""
    queries, items, excluded = _split_tile(tile)
    if not (filters := _build_candidate_filters(queries, items, excluded)):
        return
    cells, item_cells, sizes = np.unique(
        items["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    items_by_cell = np.split(
        np.argsort(item_cells, kind="stable"), np.cumsum(sizes)[:-1]
    )
    scorers = [scorer(items.take(item_indices)) for item_indices in items_by_cell]
    probe_rows = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["visits"]).to_numpy()
    )
    probe_cells = _lookup_positions(
        pc.list_flatten(queries["visits"]), pa.chunked_array([cells])
    )
    probe_mask = np.zeros((len(queries), len(cells)), bool)
    probe_mask[probe_rows[probe_cells >= 0], probe_cells[probe_cells >= 0]] = True
    batch_size = max(1, _PAIRS_PER_STEP // int((probe_mask @ sizes).max(initial=1)))
    for offset in range(0, len(queries), batch_size):
        query_batch, candidates = queries.slice(offset, batch_size), [
            (np.empty(0, int), np.empty(0, int), np.empty(0))
        ]
        vectors = query_batch.select(["vector"])
        thresholds = _relax_thresholds(
            np.min([cut_filter.given(query_batch) for cut_filter in filters], axis=0)
        )
        for query_mask, score_fn, item_indices in zip(
            probe_mask[offset : offset + batch_size].T, scorers, items_by_cell
        ):
            if len(rows := np.flatnonzero(query_mask)):
                scores = score_fn(vectors.take(rows))
                row, column = np.nonzero(scores >= thresholds[rows, None])
                candidates.append(
                    (rows[row], item_indices[column], scores[row, column])
                )
        pairs = [np.concatenate(part) for part in zip(*candidates)]
        for cut_filter in filters:
            yield from cut_filter.packed_lists(
                query_batch, *cut_filter.packed(len(query_batch), offset, pairs)
            ).to_batches()


def search_champions(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Like ``search_tile``, but each query scores only its top ``depth`` champion-list candidates by partial score."""
    queries, items, excluded = _split_tile(tile)
    if not (filters := _build_candidate_filters(queries, items, excluded)):
        return
    index = ChampionListIndex(items)
    batch_size = max(1, _CELLS_PER_STEP // int(index.work(queries).max(initial=1)))
    for offset in range(0, len(queries), batch_size):
        query_batch = queries.slice(offset, batch_size)
        candidates = index.proposals(query_batch)
        depths = query_batch["depth"].to_numpy()
        for cut_filter in filters:
            partial_scores, columns = cut_filter.packed(
                len(query_batch), offset, candidates
            )
            row, slot, _ = top_k_per_row(
                partial_scores, depths, np.zeros(len(query_batch))
            )
            item_indices = cut_filter.columns[columns[row, slot]]
            pairs = [row, item_indices, index.cosines(query_batch, row, item_indices)]
            yield from cut_filter.packed_lists(
                query_batch, *cut_filter.packed(len(query_batch), offset, pairs)
            ).to_batches()


def _merge_sort_order(
    row: np.ndarray, scores: np.ndarray, item_ranks: np.ndarray
) -> np.ndarray:
    """Argsort by row, descending score, then item. One stable sort on complex keys merges the presorted runs."""
    keys = np.stack([row, -scores], axis=1).view(complex)[:, 0]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    key_ranks = np.cumsum(keys != np.roll(keys, 1))
    return order[
        np.argsort(
            key_ranks * (item_ranks.max(initial=0) + 1) + item_ranks[order],
            kind="stable",
        )
    ]


def merge_top_k_lists(lists: pa.Table) -> pa.Table:
    """Merge the per-tile lists of one scope and cut into a single top-k list per query, deduplicating items."""
    _, first_indices, query_indices = np.unique(
        pc.rank(lists["query"], tiebreaker="dense"),
        return_index=True,
        return_inverse=True,
    )
    queries = lists.select(_LIST_HEADER_COLUMNS).take(first_indices)
    row = np.repeat(query_indices, pc.list_value_length(lists["items"]).to_numpy())
    scores = pc.list_flatten(lists["scores"]).to_numpy()
    items = pc.list_flatten(lists["items"]).combine_chunks()
    encoded = items.dictionary_encode()
    item_ranks = (
        pc.rank(encoded.dictionary).take(encoded.indices).to_numpy().astype(np.int64)
    )
    order = _merge_sort_order(row, scores, item_ranks)
    order = order[
        (np.diff(item_ranks[order], prepend=0) != 0)
        | (np.diff(row[order], prepend=-1) != 0)
    ]
    top_k = order[_position_in_row(row[order]) < queries["k"].to_numpy()[row[order]]]
    return _build_list_table(queries, row[top_k], items.take(top_k), scores[top_k])


def _merge_lists_in_batches(lists: pa.Table) -> pa.Table:
    """Run ``merge_top_k_lists`` on batches of queries, since it needs several times the memory of its input."""
    num_batches = (
        pc.sum(pc.list_value_length(lists["items"])).as_py() // ENTRIES_PER_MERGE + 1
    )
    batch_ids = pc.rank(lists["query"], tiebreaker="dense").to_numpy() % num_batches
    return pa.concat_tables(
        merge_top_k_lists(lists.filter(batch_ids == batch_id))
        for batch_id in np.unique(batch_ids)
    )


def _tighten_thresholds(queries: pa.Table, lists: pa.Table) -> np.ndarray:
    """Return each query's threshold, raised to its k-th score if its list is full."""
    lengths = pc.list_value_length(lists["scores"]).to_numpy()
    full_rows = np.flatnonzero((lengths == lists["k"].to_numpy()) & (lengths > 0))
    kth_scores = np.append(
        pc.list_flatten(lists["scores"]).to_numpy()[np.cumsum(lengths)[full_rows] - 1],
        -np.inf,
    )
    return np.maximum(
        queries["floor"].to_numpy(),
        kth_scores[_lookup_positions(queries["query"], lists["query"].take(full_rows))],
    )


def search_blocks(
    asking: pa.Table, blocks: Iterable[pa.Table], search: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield top-k lists across all item ``blocks``. ``asking`` holds the queries and their excluded pairs.

    ``search`` computes the lists for one tile. Only one block and the running top-k lists are in memory at a time.
    """
    is_pair = pc.is_valid(asking["item"])
    queries = asking.filter(pc.invert(is_pair))
    excluded = asking.filter(is_pair)
    top_k_by_cut = {}
    for items in blocks:
        block_queries, batches_by_cut = queries, {}
        for cut, lists in top_k_by_cut.items():
            block_queries = block_queries.append_column(
                f"floor_{cut}", pa.array(_tighten_thresholds(queries, lists))
            )
        block_exclusions = excluded.filter(
            pc.is_in(excluded["item"], items["item"].combine_chunks())
        )
        for batch in search(
            pa.concat_tables(
                [block_queries, items, block_exclusions], promote_options="default"
            )
        ):
            if len(batch):
                batches_by_cut.setdefault(batch["cut"][0].as_py(), []).append(batch)
        while batches_by_cut:
            cut, batches = batches_by_cut.popitem()
            lists = pa.Table.from_batches(batches)
            top_k_by_cut[cut] = (
                _merge_lists_in_batches(
                    pa.concat_tables([top_k_by_cut.pop(cut), lists])
                )
                if cut in top_k_by_cut
                else lists
            )
    for lists in top_k_by_cut.values():
        yield from lists.to_batches()


class _TopKAccumulator:
    """The running top-k items of a batch of queries, for one cut.

    Each entry is a complex number (real: negated score, imaginary: rank of the item id), so a single sort orders
    by both. Empty slots are infinite.
    """

    def __init__(self, queries: pa.Table, cut: int):
        self.queries, self.cut = queries, cut
        self.limits = pc.list_element(queries["sizes"], cut).to_numpy()
        self.entries = np.full((len(queries), 1), np.inf, complex)

    def floors(self) -> np.ndarray:
        """Return each query's threshold, raised to its k-th score if its list is full."""
        width = self.entries.shape[1]
        kth_scores = -self.entries.real[
            np.arange(len(self.entries)), np.clip(self.limits, 1, width) - 1
        ]
        return np.maximum(
            self.queries["floor"].to_numpy(),
            np.where(self.limits <= width, kth_scores, -np.inf),
        )

    def add(self, row: np.ndarray, item_ranks: np.ndarray, scores: np.ndarray) -> None:
        slot = _position_in_row(row) + self.entries.shape[1]
        entries = np.full(
            (len(self.entries), slot.max(initial=self.entries.shape[1] - 1) + 1),
            np.inf,
            complex,
        )
        entries[:, : self.entries.shape[1]] = self.entries
        entries.real[row, slot], entries.imag[row, slot] = -scores, item_ranks
        entries.sort(axis=1, kind="stable")
        self.entries = entries[:, : max(self.limits.max(), 1)].copy()

    def places(self) -> np.ndarray:
        return self.entries.imag.astype(np.int32)

    def lists(self, ids: pa.Array) -> pa.Table:
        filled = (self.entries.real < np.inf) & (
            np.arange(self.entries.shape[1]) < self.limits[:, None]
        )
        cut = np.full(len(self.queries), self.cut, np.int32)
        headers = pa.table(
            [self.queries["scope"], self.queries["query"], cut, self.limits],
            _LIST_HEADER_COLUMNS,
        )
        return _build_list_table(
            headers,
            np.nonzero(filled)[0],
            ids.take(self.places()[filled]),
            -self.entries.real[filled],
        )


def _reindex_items(
    accumulators: list[_TopKAccumulator], ids: pa.Array, new_ids: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Merge the still-referenced ``ids`` with ``new_ids``; return the sorted ids and the ranks of ``new_ids``."""
    is_referenced = np.zeros(len(ids) + 1, bool)
    for accumulator in accumulators:
        is_referenced[accumulator.places()] = True
    retained = np.flatnonzero(is_referenced[:-1])
    merged_ids = pa.concat_arrays([ids.take(retained), new_ids])
    order = pc.sort_indices(merged_ids).to_numpy()
    ranks = np.empty(len(merged_ids), int)
    old_to_new = np.zeros(len(is_referenced))
    ranks[order] = np.arange(len(merged_ids))
    old_to_new[retained] = ranks[: len(retained)]
    for accumulator in accumulators:
        accumulator.entries.imag = old_to_new[accumulator.places()]
    return merged_ids.take(order), ranks[len(retained) :]


def _select_candidates(
    prefilter: CandidatePrefilter,
    cut: _CandidateFilter,
    accumulator: _TopKAccumulator,
    offset: int,
    approx_scores: np.ndarray,
) -> list[np.ndarray]:
    """Return the row, column and rounded score of each top-k candidate, given the prefilter's ``approx_scores``."""
    thresholds = accumulator.floors()
    row, column, fallback_rows = prefilter.passing(
        cut.bar(approx_scores, offset),
        accumulator.limits,
        _relax_thresholds(thresholds),
    )
    scores = _round_scores(prefilter.exact(row, cut.columns[column]))
    candidates = [
        tuple(part[scores >= thresholds[row]] for part in (row, column, scores))
    ]
    batch_size = max(1, _CELLS_PER_STEP // len(prefilter.items))
    for rows in (
        fallback_rows[start : start + batch_size]
        for start in range(0, len(fallback_rows), batch_size)
    ):
        scores = (prefilter.queries[rows] @ prefilter.items.T).take(cut.columns, axis=1)
        for row_scores, row_index in zip(scores, rows):
            cut.bar(row_scores[None], offset + row_index)
        row, column, top_scores = top_k_per_row(
            scores, accumulator.limits[rows], thresholds[rows]
        )
        candidates.append((rows[row], column, top_scores))
    row, column, scores = map(np.concatenate, zip(*candidates))
    order = np.argsort(row, kind="stable")
    return [row[order], column[order], scores[order]]


def _reorder_points(
    vectors: pa.ChunkedArray, order: np.ndarray, points: Callable
) -> np.ndarray:
    """Return the ``points`` matrix with rows permuted by ``order``, built in chunks to avoid a second full copy."""
    matrix = np.empty((len(vectors), len(vectors[0])))
    inverse_order = np.argsort(order)
    for offset in range(0, len(vectors), _VECTORS_PER_CHUNK):
        matrix[inverse_order[offset : offset + _VECTORS_PER_CHUNK]] = points(
            vectors.slice(offset, _VECTORS_PER_CHUNK)
        )
    return matrix


def screen_blocks(
    asking: pa.Table, blocks: Iterable[pa.Table], points: Callable
) -> Iterator[pa.RecordBatch]:
    """Like ``search_blocks``, for dense vectors that ``points`` converts to a matrix whose dot products are the scores.

    All pairs are prefiltered, and only top-k candidates are rescored in full precision. The lists are kept
    as numeric arrays until the last block has been processed.
    """
    is_pair = pc.is_valid(asking["item"])
    queries, excluded = asking.filter(pc.invert(is_pair)), asking.select(
        ["query", "item", "cuts"]
    ).filter(is_pair)
    if not queries:
        return
    vectors = points(queries["vector"])
    offsets = range(0, len(queries), _QUERIES_PER_PREFILTER)
    queries, ids = queries.drop_columns("vector").combine_chunks(), pa.array(
        [], asking["item"].type
    )
    del asking
    accumulators = {
        (offset, cut): _TopKAccumulator(
            queries.slice(offset, _QUERIES_PER_PREFILTER), cut
        )
        for offset in offsets
        for cut in range(len(queries["sizes"][0]))
    }
    for items in blocks:
        order = pc.sort_indices(items["item"]).to_numpy()
        prefilter = CandidatePrefilter(_reorder_points(items["vector"], order, points))
        items = items.select(["item", "cuts"]).take(order)
        release_memory()
        filters = _build_candidate_filters(
            queries,
            items,
            excluded.filter(pc.is_in(excluded["item"], items["item"].combine_chunks())),
        )
        ids, item_ranks = _reindex_items(
            list(accumulators.values()), ids, items["item"].combine_chunks()
        )
        for offset in offsets:
            approx_scores = prefilter.scores(
                vectors[offset : offset + _QUERIES_PER_PREFILTER]
            )
            for cut_filter in filters:
                accumulator = accumulators[offset, cut_filter.number]
                can_skip_copy = len(filters) == 1 and cut_filter.admitted.all()
                eligible_scores = (
                    approx_scores
                    if can_skip_copy
                    else approx_scores.take(cut_filter.columns, axis=1)
                )
                row, column, scores = _select_candidates(
                    prefilter, cut_filter, accumulator, offset, eligible_scores
                )
                accumulator.add(row, item_ranks[cut_filter.columns[column]], scores)
        # Release these now; otherwise they stay in memory while the next block is loaded.
        prefilter = approx_scores = eligible_scores = None
    while accumulators:
        yield from accumulators.popitem()[1].lists(ids).to_batches()
