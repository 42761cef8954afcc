import tracemalloc

import numpy as np
import pyarrow as pa

from reelwright.kernels import scorers
from reelwright.kernels.arrow import matrix_to_list_array
from reelwright.operators import neighbours
from reelwright.operators.neighbours import TileSize, build_self_search_inputs, nearest
from tests.test_neighbours import make_dense_df


def test_unit_matrix_normalizes_vectors_without_extra_copies():
    matrix = np.random.default_rng(0).normal(size=(20000, 64))
    vectors = pa.chunked_array([matrix_to_list_array(matrix)])
    tracemalloc.start()
    unit_vectors = scorers.unit_matrix(vectors)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.5 * matrix.nbytes
    np.testing.assert_allclose(
        unit_vectors, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )


def test_task_receives_queries_once_regardless_of_block_count(spark, monkeypatch):
    block_count = spark.sparkContext.accumulator(0)
    original_unpacked = neighbours.unpacked

    def unpack_and_count(batches):
        for index, block in enumerate(original_unpacked(batches)):
            block_count.add(1)
            assert (block["query"].null_count == 0) == (index == 0)
            yield block

    monkeypatch.setattr(neighbours, "unpacked", unpack_and_count)
    queries_df, items_df, _ = build_self_search_inputs(
        make_dense_df(spark, np.random.default_rng(1).normal(size=(400, 4)))
    )
    results = nearest(
        queries_df, items_df, 1, tile=TileSize(queries=100, items=50)
    ).collect()
    assert sorted((row.query, *row["items"]) for row in results) == [
        (index, index) for index in range(400)
    ]
    assert block_count.value == 4 * (1 + 8)
