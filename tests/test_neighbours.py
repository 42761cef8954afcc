from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from reelwright.kernels import scorers
from reelwright.kernels.arrow import as_matrix, matrix_to_list_array
from reelwright.kernels.cones import ConeIndex
from reelwright.kernels.tiles import search_tile
from reelwright.operators import neighbour_bounds
from reelwright.operators.lists import explode_lists
from reelwright.operators.neighbour_bounds import nearest_by_bounds
from reelwright.operators.neighbour_index import (
    search_champion_lists,
    nearest_by_cells,
    nearest_by_champions,
    search,
)
from reelwright.operators.neighbours import (
    NO_MIN_SCORE,
    MIN_POSITIVE_SCORE,
    TileSize,
    build_self_search_inputs,
    nearest,
)
from reelwright.plans.recommend.by_factors import factor_recommendations
from tests.support import (
    RUN_DAY,
    cosines,
    make_df,
    collect_ranked_lists,
    collect_sorted_tuples,
)

DENSE_SCHEMA = "scope string, id int, vector array<double>"
SPARSE_SCHEMA = "scope string, id int, indices array<int>, vals array<double>"
TILE_SIZES = [TileSize(), TileSize(queries=16, items=11), TileSize(queries=2, items=2)]


def make_dense_df(spark, matrix, scopes=None):
    scopes = scopes or ["all"] * len(matrix)
    return make_df(
        spark,
        DENSE_SCHEMA,
        [(scopes[row_id], row_id, list(row)) for row_id, row in enumerate(matrix)],
    )


def make_sparse_df(spark, matrix):
    rows = [
        ("all", row_id, np.flatnonzero(row).tolist(), list(row[row > 0]))
        for row_id, row in enumerate(matrix)
    ]
    return make_df(spark, SPARSE_SCHEMA, rows)


def brute_force_top_k(scores, k, is_allowed):
    ranked_items = {
        query: sorted(
            (item for item in range(len(row)) if is_allowed(query, item)),
            key=lambda item: -round(row[item], 9),
        )
        for query, row in enumerate(scores)
    }
    return {query: items[:k] for query, items in ranked_items.items() if items}


def assert_scores_match(result_df, expected_scores):
    query_ids, item_ids, actual_scores = zip(
        *collect_sorted_tuples(
            explode_lists(result_df, score="scores"), "query", "item", "score"
        ),
        strict=True,
    )
    np.testing.assert_allclose(
        actual_scores, expected_scores[query_ids, item_ids], atol=1e-9
    )


def compute_recall(actual, expected):
    hits = sum(
        len(set(actual.get(query, [])) & set(items))
        for query, items in expected.items()
    )
    return hits / sum(map(len, expected.values()))


@pytest.fixture(scope="module")
def awkward():
    """Return random vectors with edge cases: duplicates, a scaled duplicate and zero vectors."""
    matrix = np.random.default_rng(0).normal(size=(50, 6))
    matrix[[7, 8, 30]] = matrix[3]
    matrix[9] = 4 * matrix[3]
    matrix[[11, 12]] = 0
    return matrix


@pytest.fixture(scope="module")
def tagged():
    """Return a tag weight matrix where most rows have the first tag and the last row shares no tags."""
    rng = np.random.default_rng(1)
    matrix = rng.choice([0.25, 0.5, 1.0], (300, 60)) * (
        rng.random((300, 60)) < 0.7 / np.arange(1, 61) ** 0.7
    )
    matrix[~matrix[:, :-1].any(axis=1), 0] = 1
    matrix[:, -1], matrix[-1] = 0, np.eye(60)[-1]
    return matrix


@pytest.mark.parametrize("tile", TILE_SIZES)
def test_cosine_search_matches_brute_force_within_each_scope(spark, awkward, tile):
    scopes = ["large"] * 45 + ["small"] * 4 + ["alone"]
    queries, items, self_pairs = build_self_search_inputs(
        make_dense_df(spark, awkward, scopes)
    )
    result_df = nearest(queries, items, 8, excluded=self_pairs, tile=tile)
    scores = cosines(awkward, awkward)
    expected = brute_force_top_k(
        scores, 8, lambda q, i: q != i and scopes[q] == scopes[i]
    )
    assert collect_ranked_lists(explode_lists(result_df), "query", "item") == expected
    assert_scores_match(result_df, scores)


@pytest.mark.parametrize("tile", TILE_SIZES)
def test_exclusions_and_min_score_are_applied_before_top_k(spark, awkward, tile):
    excluded_pairs = {
        (q, i) for q in range(50) for i in range(50) if q == 0 or (q + i) % 3 == 0
    }
    unmatched_rows = [
        ("all", 99, 1),
        ("all", 1, 99),
        ("all", None, 1),
        ("elsewhere", 1, 1),
    ]
    excluded_df = make_df(
        spark,
        "scope string, query int, item int",
        [("all", *pair) for pair in excluded_pairs] * 2 + unmatched_rows,
    )
    queries, items, _ = build_self_search_inputs(make_dense_df(spark, awkward))
    result_df = nearest(
        queries, items, 12, "dot", excluded=excluded_df, floor=0.5, tile=tile
    )
    scores = awkward @ awkward.T
    expected = brute_force_top_k(
        scores, 12, lambda q, i: (q, i) not in excluded_pairs and scores[q, i] >= 0.5
    )
    assert collect_ranked_lists(explode_lists(result_df), "query", "item") == expected


def test_cosine_is_numerically_stable_for_extreme_norms(spark):
    queries, items, self_pairs = build_self_search_inputs(
        make_dense_df(spark, np.array([[3e200, 4e200], [3e-200, 4e-200]]))
    )
    assert collect_sorted_tuples(
        nearest(queries, items, 5, excluded=self_pairs), "scores"
    ) == [([1.0],), ([1.0],)]


def test_search_without_items_returns_empty_result(spark, awkward):
    queries, items, _ = build_self_search_inputs(make_dense_df(spark, awkward))
    assert nearest(queries, items.limit(0), 3).isEmpty()
    assert nearest_by_cells(queries, items.limit(0), 3).isEmpty()


@pytest.mark.parametrize("tile", [TileSize(), TileSize(queries=120, items=70)])
def test_sparse_search_matches_brute_force(spark, tagged, tile):
    queries, items, self_pairs = build_self_search_inputs(make_sparse_df(spark, tagged))
    result_df = nearest(
        queries,
        items,
        10,
        "sparse_cosine",
        excluded=self_pairs,
        floor=MIN_POSITIVE_SCORE,
        tile=tile,
    )
    scores = cosines(tagged, tagged)
    assert collect_ranked_lists(
        explode_lists(result_df), "query", "item"
    ) == brute_force_top_k(scores, 10, lambda q, i: q != i and scores[q, i] > 0)


@pytest.mark.parametrize("noise", [0.2, 50.0])
def test_cell_index_meets_target_recall_on_clustered_and_unclustered_data(spark, noise):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(25, 12))[rng.integers(25, size=600)] + noise * rng.normal(
        size=(600, 12)
    )
    matrix[5] = 0
    queries, items, self_pairs = build_self_search_inputs(make_dense_df(spark, matrix))
    result_df = nearest_by_cells(queries, items, 20, excluded=self_pairs)
    scores = cosines(matrix, matrix)
    actual = collect_ranked_lists(explode_lists(result_df), "query", "item")
    assert [len(set(actual[query]) - {query}) for query in range(600)] == [20] * 600
    assert (
        compute_recall(actual, brute_force_top_k(scores, 20, lambda q, i: q != i))
        >= 0.9
    )
    assert_scores_match(result_df, scores)


def test_champion_lists_find_most_sparse_neighbours(spark, tagged):
    result_df = nearest_by_champions(make_sparse_df(spark, tagged), 10)
    scores = cosines(tagged, tagged)
    expected = brute_force_top_k(scores, 10, lambda q, i: q != i and scores[q, i] > 0)
    assert (
        compute_recall(
            collect_ranked_lists(explode_lists(result_df), "query", "item"), expected
        )
        >= 0.85
    )
    assert_scores_match(result_df, scores)


def test_champion_list_depth_increases_when_recall_is_low(spark):
    rng = np.random.default_rng(5)
    matrix = rng.uniform(0.1, 1, (400, 6)) * (rng.random((400, 6)) < 0.7)
    matrix[:, 0] += 0.1
    vectors_df = make_sparse_df(spark, matrix)
    expected = brute_force_top_k(cosines(matrix, matrix), 8, lambda q, i: q != i)
    shallow_df = search_champion_lists(vectors_df, vectors_df, 8, depth=32)
    tuned_df = nearest_by_champions(vectors_df, 8, recall=0.9)
    assert (
        compute_recall(
            collect_ranked_lists(explode_lists(shallow_df), "query", "item"), expected
        )
        < 0.6
    )
    assert (
        compute_recall(
            collect_ranked_lists(explode_lists(tuned_df), "query", "item"), expected
        )
        >= 0.85
    )


@pytest.fixture
def pairs_scored(monkeypatch):
    """Record the number of pairs scored in each step of `nearest_by_bounds`, including pairs with centroids."""
    counts = []

    def nearest_spy(queries, items, *args, within=("scope",), **kwargs):
        counts.append(
            queries.select(*within).join(items.select(*within), list(within)).count()
        )
        return nearest(queries, items, *args, within=within, **kwargs)

    monkeypatch.setattr(neighbour_bounds, "nearest", nearest_spy)
    return counts


@pytest.fixture(scope="module")
def many_awkward(awkward):
    """Return enough vectors to use the cone index: the edge-case vectors, noisy rescaled copies and exact duplicates."""
    rng = np.random.default_rng(5)
    noisy = (
        np.tile(awkward, (4, 1)) + 0.05 * rng.normal(size=(200, 6))
    ) * rng.lognormal(0, 0.3, (200, 1))
    return np.vstack([awkward, noisy, awkward])


@pytest.mark.parametrize("metric", ["cosine", "dot"])
def test_cone_pruning_is_exact_with_duplicates_zeros_and_exclusions(
    spark, many_awkward, metric
):
    scopes = ["large"] * 295 + ["small"] * 4 + ["alone"]
    excluded_pairs = {
        (q, i) for q in range(300) for i in range(300) if q == 0 or (q + i) % 3 == 0
    }
    excluded_df = make_df(
        spark,
        "scope string, query int, item int",
        [(scopes[q], q, i) for q, i in excluded_pairs],
    )
    queries, items, _ = build_self_search_inputs(
        make_dense_df(spark, many_awkward, scopes)
    )
    result_df = nearest(
        queries, items, 3, metric, excluded=excluded_df, tile=TileSize(cone=4)
    )
    scores = (
        cosines(many_awkward, many_awkward)
        if metric == "cosine"
        else many_awkward @ many_awkward.T
    )
    expected = brute_force_top_k(
        scores, 3, lambda q, i: (q, i) not in excluded_pairs and scopes[q] == scopes[i]
    )
    assert collect_ranked_lists(explode_lists(result_df), "query", "item") == expected


@pytest.mark.parametrize(
    ("count", "tile"),
    [(50, TileSize()), (50, TileSize(16, 11)), (300, TileSize(cone=4))],
    ids=["one", "many", "cones"],
)
def test_multi_list_search_applies_item_filters_exclusions_and_sizes_per_list(
    spark, many_awkward, count, tile
):
    matrix = many_awkward[:count]
    search_fn = partial(nearest, tile=tile)
    exclusion_masks = {
        (q, i): (q + 3 * i) % 8
        for q in range(count)
        for i in range(count)
        if (q + i) % 2
    }
    excluded_df = make_df(
        spark,
        "scope string, query int, item int, cuts int",
        [("all", *pair, mask) for pair, mask in exclusion_masks.items()],
    )
    queries, items, _ = build_self_search_inputs(make_dense_df(spark, matrix))
    sizes = [3, 1, 2]
    result_df = explode_lists(
        search_fn(
            queries,
            items.selectExpr("*", "item % 8 AS cuts"),
            sizes,
            "dot",
            excluded=excluded_df,
        )
    ).cache()
    for cut, size in enumerate(sizes):
        expected = brute_force_top_k(
            matrix @ matrix.T,
            size,
            lambda q, i, bit=1 << cut: i & ~exclusion_masks.get((q, i), 0) & bit,
        )
        assert (
            collect_ranked_lists(
                result_df.filter(result_df.cut == cut), "query", "item"
            )
            == expected
        )


@pytest.mark.parametrize("recall", [1.0, 0.9])
def test_list_without_eligible_items_does_not_affect_other_lists(
    spark, awkward, recall
):
    queries, items, self_pairs = build_self_search_inputs(make_dense_df(spark, awkward))
    items = items.selectExpr("*", "if(item < 4, 2, 0) AS cuts")
    result_df = search(
        queries, items, [5, 5], "dot", excluded=self_pairs, recall=recall
    )
    expected = {
        (1, query, item) for query in range(50) for item in range(4) if item != query
    }
    assert (
        set(collect_sorted_tuples(explode_lists(result_df), "cut", "query", "item"))
        == expected
    )


def test_fraction_of_pairs_scored_decreases_as_clustered_catalogue_grows(monkeypatch):
    rng = np.random.default_rng(6)
    pair_counts = []
    scored_fractions = []
    original_score = ConeIndex.score

    def cone_score_spy(cones, queries, visits, floors):
        pair_counts.append(
            np.sum(visits @ np.diff(cones.starts, append=len(cones.members)))
        )
        return original_score(cones, queries, visits, floors)

    def dot_scorer_spy(items):
        return lambda queries: pair_counts.append(
            len(queries) * len(items)
        ) or scorers.dot_scorer(items)(queries)

    monkeypatch.setattr(ConeIndex, "score", cone_score_spy)
    centroids = rng.normal(size=(200, 128))
    viewers = centroids[rng.integers(200, size=(1100, 3))].mean(axis=1)
    query_columns = {
        "query": range(1100),
        "vector": matrix_to_list_array(viewers),
        "sizes": [[300]] * 1100,
        "floor": [NO_MIN_SCORE] * 1100,
    }
    for size in (6000, 30_000):
        titles = centroids[rng.integers(200, size=size)] + 0.1 * rng.normal(
            size=(size, 128)
        )
        item_columns = {
            "scope": [0] * size,
            "item": range(size),
            "vector": matrix_to_list_array(titles),
            "cuts": [1] * size,
        }
        tile = pa.concat_tables(
            [pa.table(query_columns), pa.table(item_columns)], promote_options="default"
        )
        result = pa.Table.from_batches(
            search_tile(tile, dot_scorer_spy, as_matrix, TileSize().cone)
        ).sort_by("query")
        expected = np.argsort(
            -(viewers[::10] @ titles.T).round(9), axis=1, kind="stable"
        )[:, :300]
        assert (as_matrix(result["items"])[::10] == expected).all()
        scored_fractions.append(sum(pair_counts) / size / 1100)
        pair_counts.clear()
    assert scored_fractions[1] < min(0.35, 0.6 * scored_fractions[0])


def test_sparse_pruning_skips_most_frequent_tag_and_stays_exact(
    spark, tagged, pairs_scored
):
    queries, items, self_pairs = build_self_search_inputs(make_sparse_df(spark, tagged))
    result_df = nearest_by_bounds(queries, items, 3, excluded=self_pairs, cell_size=10)
    scores = cosines(tagged, tagged)
    assert collect_ranked_lists(
        explode_lists(result_df), "query", "item"
    ) == brute_force_top_k(scores, 3, lambda q, i: q != i and scores[q, i] > 0)
    assert sum(pairs_scored) < 0.6 * ((tagged > 0).sum(axis=0) ** 2).sum()


def test_factor_recommendations_enforce_list_size_limits_on_large_catalogue(spark):
    rng = np.random.default_rng(7)
    viewer_factors = rng.normal(size=(6, 8))
    title_factors = rng.normal(size=(900, 8))
    factors_by_side = {"viewer": viewer_factors, "title": title_factors}
    rows = [
        (side, f"{n:03d}", list(row))
        for side, matrix in factors_by_side.items()
        for n, row in enumerate(matrix)
    ]
    model_df = make_df(spark, "side string, id string, factors array<double>", rows)
    titles_df = spark.range(900).selectExpr(
        "format_string('%03d', id) AS title_id",
        "if(id % 2 = 0, 'movie', 'tv') AS content_type",
        "id % 3 = 0 AS vip",
    )
    seen_df = titles_df.selectExpr(
        "title_id",
        "'' AS uid",
        "date(NULL) AS last_watched",
        "date(NULL) AS last_shown",
    )
    inputs = (
        model_df,
        titles_df,
        titles_df.select("title_id").limit(0),
        seen_df,
        RUN_DAY,
    )
    result_df = (
        explode_lists(factor_recommendations(*inputs))
        .selectExpr("list_name", "int(uid)", "rank", "int(item)")
        .cache()
    )
    for list_name, size, stride in (
        ("vip", 100, 3),
        ("movie", 300, 2),
        ("home", 300, 1),
    ):
        expected = brute_force_top_k(
            viewer_factors @ title_factors.T,
            size,
            lambda _, item, stride=stride: item % stride == 0,
        )
        assert (
            collect_ranked_lists(
                result_df.filter(result_df.list_name == list_name), "uid", "item"
            )
            == expected
        )
    approximate_df = explode_lists(
        factor_recommendations(*inputs, ["home"], recall=0.93)
    ).selectExpr("int(uid)", "rank", "int(item)")
    assert (
        0.9
        <= compute_recall(collect_ranked_lists(approximate_df, "uid", "item"), expected)
        < 1
    )
