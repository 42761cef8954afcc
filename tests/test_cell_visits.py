import numpy as np
import pytest

from reelwright.operators.lists import explode_lists
from reelwright.operators.neighbours import TileSize, build_self_search_inputs, nearest
from tests.support import collect_ranked_lists
from tests.test_neighbours import brute_force_top_k, make_dense_df


@pytest.mark.parametrize("tile", [TileSize(), TileSize(queries=20, items=15)])
def test_query_probes_only_cells_listed_in_visits_column(spark, tile):
    matrix = np.random.default_rng(4).integers(-2, 3, (80, 4)).astype(float)
    queries_df, items_df, self_exclusions = build_self_search_inputs(
        make_dense_df(spark, matrix)
    )
    queries_df = queries_df.selectExpr(
        "*", "if(query = 0, array(99), array(query % 7, 3, 99)) AS visits"
    )
    result_df = nearest(
        queries_df,
        items_df.selectExpr("*", "item % 7 AS cell"),
        6,
        "dot",
        excluded=self_exclusions,
        tile=tile,
    )
    expected = brute_force_top_k(
        matrix @ matrix.T, 6, lambda q, i: q not in (0, i) and i % 7 in (q % 7, 3)
    )
    assert collect_ranked_lists(explode_lists(result_df), "query", "item") == expected
