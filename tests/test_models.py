"""Test models on synthetic data with known structure, and their jobs on the sample tables."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from reelwright.jobs.run import Run
from reelwright.plans.features.tags import impute_profiles
from reelwright.plans.models import clusters, factors
from tests.support import (
    RUN_DAY,
    TOTALS_SCHEMA,
    cosines,
    make_df,
    movie,
    sample_tables_path,
    collect_sorted_tuples,
)


def collect_matrix(df, key_col, vector_col):
    keys, vectors = zip(*collect_sorted_tuples(df, key_col, vector_col), strict=True)
    return list(keys), np.array(vectors)


def nearest_centroid_accuracy(points, labels):
    labels = np.unique(labels, return_inverse=True)[1]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return np.mean(
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-12
    )


@pytest.fixture(scope="module")
def tastes(spark):
    """Return history for three segments whose viewers each watch 8 of the segment's 12 titles, plus an isolated viewer and a future-dated row."""
    rng = np.random.default_rng(0)
    rows = [
        (
            f"{segment}/{viewer}",
            f"{segment}/{title}",
            "movie",
            datetime(2024, 6, 20) + timedelta(hours=hour),
            1.0,
        )
        for segment in "abc"
        for viewer in range(30)
        for hour, title in enumerate(rng.permutation(12)[:8])
    ]
    outliers = [
        ("loner", "z/0", "tv", datetime(2024, 6, 20), 500),
        ("wrong clock", "z/1", "tv", datetime(2031, 1, 1), 1),
    ]
    return make_df(spark, TOTALS_SCHEMA, rows + outliers)


def test_top_unwatched_title_belongs_to_viewer_segment(tastes):
    model = factors.train_factors(
        factors.build_ratings(tastes, RUN_DAY), seed=1, rank=4, iterations=5
    )
    viewers, viewer_factors = collect_matrix(
        factors.get_viewer_factors(model), "uid", "factors"
    )
    titles, title_factors = collect_matrix(
        factors.get_title_factors(model), "title_id", "factors"
    )
    assert (len(viewers), len(titles)) == (91, 37)
    watched = set(collect_sorted_tuples(tastes, "uid", "title_id"))
    for uid, scores in zip(
        viewers[:-1], viewer_factors @ title_factors.T, strict=False
    ):
        best = max(
            (score, title)
            for score, title in zip(scores, titles, strict=True)
            if (uid, title) not in watched
        )
        assert best[1][0] == uid[0]


def test_empty_history_produces_empty_model(tastes):
    model = factors.train_factors(
        factors.build_ratings(tastes.limit(0), RUN_DAY), seed=1
    )
    assert (model.columns, model.count()) == (["side", "id", "factors"], 0)


def test_trained_clusters_are_pure_cohesive_and_numbered_by_content_type(spark):
    rng = np.random.default_rng(3)
    centroids = {
        (content_type, theme): rng.normal(size=24)
        for content_type in ("tv", "movie")
        for theme in range(4)
    }
    rows = [
        (
            f"{content_type}/{theme}/{n}",
            content_type,
            list((centroid + 0.15 * rng.normal(size=24)) * rng.uniform(0.5, 2)),
        )
        for (content_type, theme), centroid in centroids.items()
        for n in range(12)
    ]
    outliers = [
        ("zero", "movie", [0] * 24),
        ("stray", "movie", list(rng.normal(size=24))),
        ("only", "kids", [1] * 24),
    ]
    vectors_df = make_df(
        spark,
        "title_id string, content_type string, vector array<double>",
        rows + outliers,
    )
    assignments = clusters.train_clusters(vectors_df, seed=0).toPandas()
    vector_by_title = {title: vector for title, _, vector in rows}

    assert len(assignments) >= 0.75 * len(rows)
    assert sorted(set(assignments.cluster_id)) == list(
        range(assignments.cluster_id.nunique())
    )
    assert assignments.sort_values("cluster_id").content_type.is_monotonic_increasing
    for _, cluster in assignments.groupby("cluster_id"):
        members = np.array([vector_by_title[title] for title in cluster.title_id])
        assert len(members) >= 2
        assert len({title.rsplit("/", 1)[0] for title in cluster.title_id}) == 1
        np.testing.assert_allclose(
            cluster.similarity, cosines(members, members.mean(axis=0)[None])[:, 0]
        )
        assert cluster.similarity.min() >= 0.9


def test_imputation_fills_only_zeros_from_low_rank_structure(spark):
    rows = [
        (f"u{u}", i, 0.0 if (u, i) == (19, 9) else (u + 1) * (i + 1) / 200)
        for u in range(20)
        for i in range(10)
    ]
    imputed = impute_profiles(
        make_df(spark, "uid string, idx int, val double", rows), seed=0, rank=1
    ).toPandas()
    changed = imputed[imputed.filled != imputed.val]
    assert (len(imputed), list(zip(changed.uid, changed.idx, strict=True))) == (
        200,
        [("u19", 9)],
    )
    assert changed.filled.item() > 0.5
    assert (
        np.sqrt(((imputed.estimate - imputed.val) ** 2).mean()) < imputed.val.std() / 2
    )


@pytest.fixture(scope="module")
def larger(spark, tmp_path_factory):
    """Return a run over a sample with enough viewers to evaluate model quality."""
    return Run(
        spark, sample_tables_path("sf0.1"), store=str(tmp_path_factory.mktemp("larger"))
    )


def test_profile_completion_job_changes_only_zeros_and_beats_mean_baseline(
    job, expected
):
    imputed = job("profile_completion").toPandas()
    train_sql = "SELECT uid, idx FROM viewer_tag_profiles WHERE profile = 'train'"
    assert sorted(zip(imputed.uid, imputed.idx)) == sorted(
        expected.need("viewer_tag_profiles").rows(train_sql)
    )
    assert (imputed.filled == imputed.val)[imputed.val != 0].all()
    assert np.sqrt(((imputed.estimate - imputed.val) ** 2).mean()) < imputed.val.std()
