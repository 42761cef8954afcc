import numpy as np
import pyarrow as pa

from reelwright.kernels import scorers, tiles
from tests.support import cosines


def make_tied_tag_weights(num_rows: int) -> np.ndarray:
    """Return a tag weight matrix with few distinct tags and weights, so that many scores tie."""
    rng = np.random.default_rng(4)
    matrix = rng.choice([0.5, 1.0], (num_rows, 12)) * (
        rng.random((num_rows, 12)) < 0.5 / np.arange(1, 13)
    )
    matrix[~matrix.any(axis=1), -1] = 1
    return matrix


def test_sparse_tile_search_avoids_dense_score_matrix(monkeypatch):
    monkeypatch.delattr(tiles._CandidateFilter, "lists")
    matrix = make_tied_tag_weights(300)
    ids = range(300)
    vectors = {
        "indices": [np.flatnonzero(row) for row in matrix],
        "vals": [row[row > 0] for row in matrix],
    }
    tile_inputs = [
        {
            "scope": [0] * 300,
            "query": ids,
            "sizes": [[7]] * 300,
            "floor": [1e-9] * 300,
            **vectors,
        },
        {"item": ids, "cuts": [1] * 300, **vectors},
        {"query": ids, "item": ids, "cuts": [1] * 300},
    ]
    tile = pa.concat_tables(map(pa.table, tile_inputs), promote_options="default")
    result = pa.Table.from_batches(
        tiles.search_tile(tile, scorers.sparse_cosine_scorer, None, 32)
    ).sort_by("query")
    scores = (cosines(matrix, matrix) * (1 - np.eye(300))).round(9)
    expected = [
        [item for item in np.argsort(-row, kind="stable")[:7] if row[item] > 0]
        for row in scores
    ]
    assert result["items"].to_pylist() == expected
