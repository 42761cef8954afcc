import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelwright.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

METADATA_SCHEMA = "doc_id bigint, source string, size bigint, rating double"


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("weight", [None, "size"])
def test_shards_are_balanced_and_contiguous_despite_edge_cases_and_skew(spark, weight):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["a", "é", "", None]), rng.randrange(100), rng.random())
        for n in range(600)
    ]
    rows += [(7, "hot", 50, 0.5)] * 400 + [
        (None, None, None, None),
        (1, "a", -5, float("inf")),
        (2, "a", 0, np.nan),
    ]
    input_df = with_conflicting_columns(
        make_df(spark, METADATA_SCHEMA, rows)
    ).selectExpr("*", "'old' AS shard")
    sharded_df = assign_hilbert_shards(
        input_df, ["source", "size", "rating"], 8, weight
    )
    results = sharded_df.orderBy("shard", "slot").collect()
    assert set(sharded_df.columns) == {*input_df.columns, "slot", "curve_index"}
    assert Counter((row.doc_id, row.size) for row in results) == Counter(
        (row[0], row[2]) for row in rows
    )
    assert [row.curve_index for row in results] == sorted(
        row.curve_index for row in results
    )
    shards = [[row for row in results if row.shard == shard] for shard in range(8)]
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    loads = [
        sum(max(row.size or 0, 0) for row in shard_rows) if weight else len(shard_rows)
        for shard_rows in shards
    ]
    assert max(abs(load - np.mean(loads)) for load in loads) < (100 if weight else 1)


def test_shards_match_reference_quantize_sort_and_split(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["a", "b", "é", None]), 7 * n % 160, None) for n in range(160)
    ]

    def quantize(values: list) -> list[int]:
        """Map each value to one of 1024 cells by its midrank; nulls sort first and map to cell 0."""
        min_ranks = [
            sum(
                other is None or value is not None and other < value for other in values
            )
            for value in values
        ]
        return [
            0 if v is None else int((rank + values.count(v) / 2) / 160 * 1024)
            for v, rank in zip(values, min_ranks)
        ]

    curve_indices = hilbert_index(
        np.array([quantize([row[axis] for row in rows]) for axis in (1, 2)]), 10
    )
    expected = {
        int(doc_id): divmod(position, 20)
        for position, doc_id in enumerate(np.argsort(curve_indices))
    }
    results = assign_hilbert_shards(
        make_df(spark, METADATA_SCHEMA, rows), ["source", "size"], 8
    ).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in results} == expected


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    points_df = spark.range(1024).selectExpr(
        "pow(2, id % 32) AS x", "format_string('%02d', id div 32) AS y"
    )
    sharded_df = assign_hilbert_shards(points_df, ["x", "y"], 16)
    bounds = compute_shard_bounds(sharded_df, ["x", "y"]).collect()
    assert sum(row.x.min <= 4 <= row.x.max for row in bounds) == 4
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = [
        pq.read_table(path).to_pydict()
        for path in (tmp_path / "shards").rglob("*.parquet")
    ]
    assert sum(len(file["y"]) for file in files) == 1024
    assert (
        sum(min(file["y"]) <= "20" <= max(file["y"]) for file in files)
        <= len(files) / 3
    )


def test_handles_fewer_rows_than_shards(spark):
    assert (
        assign_hilbert_shards(
            make_df(spark, METADATA_SCHEMA, []), ["source", "size"], 8
        ).collect()
        == []
    )
    results = assign_hilbert_shards(
        make_df(spark, METADATA_SCHEMA, [(None, None, None, None)] * 3),
        ["source", "size"],
        8,
    ).collect()
    assert len({row.shard for row in results}) == 3 and {
        row.slot for row in results
    } == {0}
