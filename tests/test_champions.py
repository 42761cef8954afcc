import numpy as np

from reelwright.operators.lists import explode_lists
from reelwright.operators.neighbour_index import search_champion_lists
from reelwright.operators.neighbours import TileSize, build_self_search_inputs, nearest
from tests.support import cosines, collect_ranked_lists
from tests.test_neighbours import brute_force_top_k, make_sparse_df

RNG = np.random.default_rng(5)
WEIGHTS = (
    RNG.random((150, 12)) * (RNG.random((150, 12)) < 0.3)
    + np.eye(12)[np.arange(150) % 12] * 0.1
)


def test_champion_list_search_scores_candidates_without_materialising_pairs(
    spark, capsys
):
    vectors_df = make_sparse_df(spark, WEIGHTS)
    depth = 9
    result_df = search_champion_lists(vectors_df, vectors_df, 5, depth)
    result_df.explain()
    assert "item_share" not in capsys.readouterr().out
    unit_vectors = WEIGHTS / np.linalg.norm(WEIGHTS, axis=1, keepdims=True)
    champion_mask = (
        np.argsort(np.argsort(-unit_vectors, axis=0, kind="stable"), axis=0) < depth
    )
    partial_scores = unit_vectors @ (unit_vectors * champion_mask).T
    candidates = brute_force_top_k(
        partial_scores, depth, lambda q, i: q != i and partial_scores[q, i] > 0
    )
    expected = brute_force_top_k(
        cosines(WEIGHTS, WEIGHTS), 5, lambda q, i: i in candidates[q]
    )
    assert collect_ranked_lists(explode_lists(result_df), "query", "item") == expected


def test_multi_block_search_is_exact_when_all_items_are_champions(spark):
    queries_df, items_df, self_exclusions = build_self_search_inputs(
        make_sparse_df(spark, WEIGHTS)
    )
    items_df = items_df.selectExpr("*", "transform(indices, idx -> true) AS leads")
    options = {"excluded": self_exclusions, "tile": TileSize(queries=40, items=40)}
    result_df = nearest(
        queries_df.selectExpr("*", "150 AS depth"),
        items_df,
        5,
        "sparse_cosine",
        **options
    )
    scores = cosines(WEIGHTS, WEIGHTS)
    assert collect_ranked_lists(
        explode_lists(result_df), "query", "item"
    ) == brute_force_top_k(scores, 5, lambda q, i: q != i and scores[q, i] > 0)
