import pytest

from reelwright.llm.components import connected_components, contract_edges
from tests.support import make_df, collect_sorted_tuples


@pytest.mark.parametrize("links_per_block", [5, 1000])
def test_edge_contraction_preserves_connected_components(spark, links_per_block):
    path_edges = [(n + 1, n) for n in range(8)]
    star_edges = [(30, n) for n in range(20, 30)]
    edges_df = make_df(
        spark,
        "one bigint, other bigint",
        [*path_edges, *star_edges, (1, 0), (50, 50), (None, 3)],
    )
    expected = [(n, 0) for n in range(1, 9)] + [(n, 20) for n in range(21, 31)]
    assert (
        collect_sorted_tuples(
            connected_components(contract_edges(edges_df, links_per_block))
        )
        == expected
    )
