import numpy as np

from reelwright.domain import EMBEDDING_SIZE
from reelwright.operators import means
from reelwright.plans.models.factors import build_embedding_factors, get_viewer_factors
from tests.support import make_df, collect_sorted_tuples


def test_viewer_vector_sums_are_not_shuffled(spark, capsys):
    vectors_df = make_df(
        spark, "title_id string, vector array<double>", [("a", [1.0] * EMBEDDING_SIZE)]
    )
    viewers_df = get_viewer_factors(
        build_embedding_factors(
            make_df(spark, "uid string, title_id string", [("u", "a")]), vectors_df
        )
    )
    viewers_df.explain()
    assert "hashpartitioning(uid" not in capsys.readouterr().out
    assert collect_sorted_tuples(viewers_df, "uid", "factors") == [
        ("u", [1.0] * EMBEDDING_SIZE)
    ]


def test_means_include_every_link_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(means, "_LINKS_PER_BLOCK", 20)
    rng = np.random.default_rng(0)
    points = rng.integers(-9, 9, (12, 3)).astype(float)
    links = [
        (int(key) or None, int(item)) for key, item in rng.integers(0, 15, (200, 2))
    ] + [(99, 14), (99, None)]
    vectors_df = make_df(
        spark, "item int, vector array<double>", list(enumerate(points.tolist()))
    )
    result_df = means.average_linked_vectors(
        make_df(spark, "key int, item int", links), "key", vectors_df, "item", 3
    )
    matched_links = [(key, item) for key, item in links if item in range(12)]
    expected = {
        key: points[[item for link_key, item in matched_links if link_key == key]]
        .mean(axis=0)
        .tolist()
        for key, _ in matched_links
    }
    assert result_df.count() == len(expected)
    assert {row.key: row.vector for row in result_df.collect()} == expected
