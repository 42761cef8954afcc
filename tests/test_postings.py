import pytest

from reelwright.operators import neighbour_bounds
from reelwright.operators.lists import explode_lists
from reelwright.operators.neighbours import (
    MIN_POSITIVE_SCORE,
    TileSize,
    build_self_search_inputs,
    nearest,
)
from tests.support import cosines, collect_ranked_lists, collect_sorted_tuples
from tests.test_neighbours import brute_force_top_k, make_sparse_df
from tests.test_postings_kernel import make_tied_tag_weights


def test_large_sparse_scope_is_searched_without_shuffling_posting_cells(
    spark, monkeypatch
):
    monkeypatch.delattr(neighbour_bounds, "PostingCells")
    vectors_df = spark.range(17_000).selectExpr(
        "'all' AS scope", "id", "array(int(id / 2)) AS indices", "array(1D) AS vals"
    )
    queries, items, self_pairs = build_self_search_inputs(vectors_df)
    result_df = neighbour_bounds.nearest_by_bounds(
        queries, items, 3, excluded=self_pairs
    )
    assert collect_sorted_tuples(result_df, "query", "items") == [
        (query, [query ^ 1]) for query in range(17_000)
    ]


@pytest.mark.parametrize("tile", [TileSize(), TileSize(queries=60, items=70)])
def test_posting_list_search_handles_ties_exclusions_and_multiple_lists(spark, tile):
    matrix = make_tied_tag_weights(200)
    queries, items, _ = build_self_search_inputs(make_sparse_df(spark, matrix))
    pairs_df = queries.select("scope", "query").crossJoin(items.select("item"))
    options = {
        "excluded": pairs_df.filter("(query + item) % 3 = 0"),
        "floor": MIN_POSITIVE_SCORE,
        "tile": tile,
    }
    items = items.selectExpr("*", "if(item % 4 = 0, 3, 1) AS cuts")
    result_df = nearest(queries, items, [5, 3], "sparse_cosine", **options)
    result_df = explode_lists(result_df).cache()
    scores = cosines(matrix, matrix)
    for cut, (size, stride) in enumerate([(5, 1), (3, 4)]):
        expected = brute_force_top_k(
            scores,
            size,
            lambda q, i, stride=stride: (q + i) % 3
            and i % stride == 0
            and scores[q, i] > 0,
        )
        assert (
            collect_ranked_lists(
                result_df.filter(result_df.cut == cut), "query", "item"
            )
            == expected
        )
