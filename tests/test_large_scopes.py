import numpy as np
import pytest

from reelwright.operators import neighbours
from reelwright.operators.lists import explode_lists
from reelwright.operators.neighbours import TileSize, build_self_search_inputs, nearest
from tests.support import collect_ranked_lists, collect_sorted_tuples
from tests.test_neighbours import brute_force_top_k, make_dense_df


@pytest.fixture(scope="module")
def tied():
    """Return integer-valued vectors, so that many scores tie across blocks."""
    return np.random.default_rng(3).integers(-2, 3, (400, 4)).astype(float)


def test_large_scope_search_avoids_replicating_blocks_and_merging_tiles(
    spark, tied, monkeypatch, capsys
):
    monkeypatch.delattr(neighbours, "merge_tiles")
    queries, items, self_pairs = build_self_search_inputs(make_dense_df(spark, tied))
    result_df = nearest(
        queries,
        items,
        7,
        "dot",
        excluded=self_pairs,
        tile=TileSize(queries=100, items=60),
    )
    result_df.explain()
    assert "explode(sequence" not in capsys.readouterr().out
    assert collect_ranked_lists(
        explode_lists(result_df), "query", "item"
    ) == brute_force_top_k(tied @ tied.T, 7, lambda q, i: q != i)


@pytest.mark.parametrize("band", [1, 32])
def test_score_threshold_is_tracked_per_list_across_blocks(spark, tied, band):
    queries, items, self_pairs = build_self_search_inputs(make_dense_df(spark, tied))
    items = items.selectExpr("*", "if(item % 9 = 0, 3, 1) AS cuts")
    tile = TileSize(100, 200, cone=4, band=band)
    rows = collect_sorted_tuples(
        nearest(queries, items, [2, 5], "dot", excluded=self_pairs, tile=tile),
        "cut",
        "query",
        "items",
    )
    for cut, (size, stride) in enumerate([(2, 1), (5, 9)]):
        expected = brute_force_top_k(
            tied @ tied.T, size, lambda q, i, stride=stride: q != i and i % stride == 0
        )
        assert {
            query: item_ids for row_cut, query, item_ids in rows if row_cut == cut
        } == expected
