import numpy as np
import pyarrow as pa

from reelwright.kernels import scorers, tiles
from reelwright.kernels.arrow import as_matrix, matrix_to_list_array


def test_large_dense_tile_scores_queries_in_batches():
    rng, batch_sizes = np.random.default_rng(1), []
    query_vectors = rng.integers(-3, 4, (150, 4)).astype(float)
    item_vectors = rng.integers(-3, 4, (30000, 4)).astype(float)

    def make_recording_scorer(items):
        score = scorers.dot_scorer(items)
        return lambda queries: batch_sizes.append(len(queries)) or score(queries)

    query_params = {
        "scope": [0] * 150,
        "sizes": pa.array([[3]] * 150, pa.list_(pa.int32())),
        "floor": [-1e9] * 150,
    }
    excluded_items = (query_vectors @ item_vectors.T).argmax(axis=1)
    tile_inputs = [
        {
            "query": range(150),
            "vector": matrix_to_list_array(query_vectors),
            **query_params,
        },
        {
            "item": range(30000),
            "vector": matrix_to_list_array(item_vectors),
            "cuts": [1] * 30000,
        },
        {"query": range(150), "item": excluded_items, "cuts": [1] * 150},
    ]
    tile = pa.concat_tables(map(pa.table, tile_inputs), promote_options="default")
    results = pa.Table.from_batches(
        tiles.search_tile(tile, make_recording_scorer, as_matrix, 32)
    ).sort_by("query")
    assert batch_sizes == [128, 22]
    assert (
        results["items"].to_pylist()
        == np.argsort(-query_vectors @ item_vectors.T, axis=1, kind="stable")[
            :, 1:4
        ].tolist()
    )


def test_merge_top_k_lists_breaks_ties_by_item_and_deduplicates():
    rows = [
        (1, ["c", "d"], [2.0, 0.0]),
        (2, [], []),
        (1, ["b", "c", "a"], [2.0, 2.0, 0.0]),
        (2, ["z"], [np.inf]),
    ]
    partial_lists = [
        {"scope": 0, "query": query, "cut": 0, "k": 3, "items": items, "scores": scores}
        for query, items, scores in rows
    ]
    assert tiles.merge_top_k_lists(pa.Table.from_pylist(partial_lists))[
        "items"
    ].to_pylist() == [["b", "c", "a"], ["z"]]
    assert tiles.merge_top_k_lists(pa.Table.from_pylist(partial_lists).slice(1, 1))[
        "items"
    ].to_pylist() == [[]]
