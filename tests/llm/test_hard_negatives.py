import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from reelwright.llm import lemp
from reelwright.llm.hard_negatives import (
    BlockingSettings,
    MiningSettings,
    mine_hard_negatives,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
SMALL_BLOCKING = BlockingSettings(
    anchors_per_task=16, rows_per_task=100, rows_per_bucket=16
)


def reference_triples(
    rows: list[tuple], anchor_stride: int, mining: MiningSettings = MiningSettings()
) -> list[tuple]:
    """Mine triples by brute force, scoring every anchor against every row with exact Python integers."""
    vectors = {
        vec_id: [math.floor(mining.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triples = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_stride == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[anchor], vector))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked_ids if labels[vec_id] == labels[anchor]
        ][: mining.positives]:
            low, high = (
                mining.low_percent * scores[positive],
                mining.high_percent * scores[positive],
            )
            candidates = [
                vec_id
                for vec_id in ranked_ids
                if labels[vec_id] != labels[anchor]
                and low <= 100 * scores[vec_id] <= high
            ]
            ranked_negatives = enumerate(candidates[: mining.negatives], 1)
            triples += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in ranked_negatives
            ]
    return sorted(triples)


def mine_triples(
    spark,
    rows: list[tuple],
    anchor_stride: int,
    mining: MiningSettings = MiningSettings(),
    blocking: BlockingSettings = SMALL_BLOCKING,
) -> list[tuple]:
    embeddings_df = with_conflicting_columns(
        make_df(spark, EMBEDDING_SCHEMA, rows).repartition(3)
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(["id", "vector", "anchor", "length", "x"], F.lit("extra"))
    )
    return collect_sorted_tuples(
        mine_hard_negatives(
            embeddings_df, F.col("vec_id") % anchor_stride == 0, mining, blocking
        )
    )


def random_embedding_rows(n_rows: int, dim: int = 6) -> list[tuple]:
    """Generate embeddings with widely varying norms; a third are identical and at least half share a label."""
    rng = np.random.default_rng(n_rows)
    vectors = rng.normal(size=(n_rows, dim)) * rng.lognormal(0, 1, (n_rows, 1))
    vectors[::3] = vectors[0]
    return [
        (n - 50, vector.tolist(), n % 2 * int(rng.integers(5)))
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    "mining, blocking",
    [
        (MiningSettings(), SMALL_BLOCKING),
        (MiningSettings(), BlockingSettings()),
        (MiningSettings(2, 3, 7, -50, 130), SMALL_BLOCKING),
    ],
)
def test_triples_match_brute_force(spark, mining, blocking):
    rows = random_embedding_rows(600)
    assert (
        mine_triples(spark, rows, 10, mining, blocking)
        == reference_triples(rows, 10, mining)
        != []
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        *((n, [0.0, 0.0], n % 2) for n in range(4)),
        (4, [], 1),
        (5, [1.0], 0),
        (6, [0.9, 0.5, -3.0], 1),
        (7, [-1.0, 0.0], 0),
        (8, [1.0, 1.0], 7),
        # These scores exceed the range of integers that a double can represent exactly.
        *((10 + n, [4e6 + n / 256, 4e6 - n / 256], n % 2) for n in range(5)),
    ]
    invalid_rows = [(20, None, 0), (21, [1.0], None), (None, [1.0], 1)]
    invalid_rows += [
        (22 + n, [1.0, x], n % 2)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf, 3e38, 1e300])
    ]
    assert (
        mine_triples(
            spark, [*valid_rows, *valid_rows[:6], (5, [2.0], 1), *invalid_rows], 1
        )
        == reference_triples(valid_rows, 1)
        != []
    )


def test_handles_empty_input_and_no_anchors(spark):
    assert mine_triples(spark, [], 1) == mine_triples(spark, [(1, [1.0], 0)], 2) == []


@settings(database=None, deadline=None)
@given(arrays(np.int64, (12, 3), elements=st.integers(-4, 4)), st.integers(-50, 50))
def test_pruning_has_no_false_negatives(vectors, threshold):
    bucket = lemp.NormBucket(np.arange(12), np.zeros(12), vectors)
    thresholds = np.full(12, threshold)
    min_cosines = bucket.needed_cosines(vectors, thresholds)
    candidate_mask = (
        bucket.candidates(vectors, min_cosines, 3) & (min_cosines <= 1)[:, None]
    )
    assert candidate_mask[vectors @ vectors.T >= threshold].all()


def test_coordinate_pruning_outperforms_norm_pruning_on_normalized_vectors():
    directions = np.random.default_rng(0).normal(size=(20_000, 4))
    vectors = np.floor(
        256 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    buckets = lemp.build_norm_buckets(
        np.arange(len(vectors)), np.zeros(len(vectors)), vectors, 256
    )
    queries = vectors[:50]

    def run_search(n_focus: int) -> tuple[float, np.ndarray]:
        top_k = lemp.BandedTopK(
            np.full((50, 1), lemp.LOWEST), np.full((50, 1), lemp.HIGHEST), 5
        )
        return (
            lemp.search(buckets, queries, None, top_k, n_focus) / (50 * len(vectors)),
            top_k.ids[:, 0],
        )

    (norm_scan_ratio, _), (coord_scan_ratio, top_ids) = run_search(0), run_search(3)
    assert norm_scan_ratio > 0.5 and coord_scan_ratio < norm_scan_ratio / 10
    assert (
        top_ids == np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :5]
    ).all()
