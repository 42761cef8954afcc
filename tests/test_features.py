import math
from datetime import datetime, timedelta

import pytest
from pyspark.ml.linalg import Vectors

from reelwright.jobs import datasets
from reelwright.jobs.features import viewer_tag_profiles
from reelwright.jobs.run import Run
from reelwright.operators import scaling, sparse
from reelwright.plans.features import metadata, samples
from reelwright.sources.tables import SCHEMAS
from tests.support import TOTALS_SCHEMA, make_df, movie, collect_sorted_tuples

VECTOR_SCHEMA = "n_dims int, indices array<int>, vals array<double>"
CELL_SCHEMA = "owner int, idx int, raw double"


def cells(spark, *columns):
    rows = [
        (owner, idx, x)
        for idx, values in enumerate(columns)
        for owner, x in enumerate(values)
    ]
    return make_df(spark, CELL_SCHEMA, rows)


def test_train_test_split_holds_out_last_movie_within_limits(spark):
    counts = {"four": 4, "five": 5, "rewatched": 5, "many": 52, "robot": 500, "idle": 9}
    last_scores = {**dict.fromkeys(counts, 1), "rewatched": 2.5}
    rows = [
        (
            uid,
            f"m{n}",
            "movie",
            datetime(2024, 1, 1) + timedelta(hours=n),
            last_scores[uid] if n == count - 1 else 3,
        )
        for uid, count in counts.items()
        for n in range(count)
    ]
    active_df = make_df(
        spark, "uid string", [(uid,) for uid in last_scores if uid != "idle"]
    )
    split_df = samples.train_test_split(make_df(spark, TOTALS_SCHEMA, rows), active_df)
    assert collect_sorted_tuples(
        split_df.filter("split = 'test'"), "uid", "title_id"
    ) == [("five", "m4"), ("many", "m51")]
    train_counts_df = split_df.filter("split = 'train'").groupBy("uid", "label").count()
    assert collect_sorted_tuples(train_counts_df) == [
        ("five", 2, 4),
        ("many", 2, 50),
        ("rewatched", 2, 4),
    ]


def test_low_variance_and_single_value_dimensions_are_not_standardised(spark):
    scaled_df = scaling.scale_by_max_and_deviation(
        cells(spark, [1, 2, 3], [2, 2.1], [5]), ["idx"], "raw", 0.1
    )
    rows = collect_sorted_tuples(scaled_df, "idx", "owner", "max_scaled", "z_scaled")
    assert [row[2] for row in rows] == pytest.approx([1 / 3, 2 / 3, 1, 2 / 2.1, 1, 1])
    assert [row[3] for row in rows] == [-1, 0, 1, 2, 2.1, 5]


def test_idf_scaling(spark):
    scaled_df = scaling.scale_by_idf(
        cells(spark, [1, 2, 3, 4], [0.1, 2], [0.1, 0.3]), "owner", "idx", "raw", 0.5
    )
    rows = collect_sorted_tuples(scaled_df, "idx", "owner", "idf_val", "val")
    assert [row[2] for row in rows] == pytest.approx(
        [0, 0, 0, 0, 0.1 * math.log(4), 2 * math.log(4), 0.1, 0.3]
    )
    assert [row[3] for row in rows] == [0, 0, 0, 0, 0, 1, 0, 1]


def test_tied_values_are_trimmed_together(spark):
    cells_df = cells(spark, [1, 1, 1, 1, 2, 3, 4, 6, 6, 6, 9], [7], [1, 5, 5])
    trimmed_df = scaling.trim_and_scale(cells_df, "owner", "idx", "raw", 0.2, 0.7)
    expected = [
        (0, 2, 0),
        (0, 3, 0.25),
        (0, 4, 0.5),
        *[(0, 6, 1)] * 3,
        *[(2, 5, 0)] * 2,
    ]
    assert collect_sorted_tuples(trimmed_df, "idx", "raw", "val") == expected


def test_pair_vectors_have_three_segments_and_convert_to_ml_vectors(spark):
    viewers_df = sparse.to_sparse(
        cells(spark, [0.25, 0], [0.5], [0]), ["owner"], 4, val="raw"
    )
    movies_df = make_df(
        spark, f"title_id string, {VECTOR_SCHEMA}", [("m", 4, [0, 3], [1, 0.7])]
    )
    pairs_df = make_df(
        spark,
        "owner int, title_id string",
        [(0, "m"), (1, "m"), (2, "m"), (0, "unknown")],
    )
    combined_df = sparse.build_pair_vectors(
        pairs_df, viewers_df, "owner", movies_df, "title_id"
    )
    assert collect_sorted_tuples(sparse.with_ml_features(combined_df)) == [
        (0, "m", Vectors.sparse(12, {0: 0.25, 1: 0.5, 4: 1, 7: 0.7, 8: 0.5})),
        (1, "m", Vectors.sparse(12, {4: 1, 7: 0.7})),
    ]
    reduced_df = sparse.select_dimensions(combined_df, [8, 1, 2])
    assert collect_sorted_tuples(reduced_df) == [
        (0, "m", 3, [0, 2], [0.5, 0.5]),
        (1, "m", 3, [], []),
    ]


def test_vectors_of_different_sizes_are_rejected(spark):
    left_df, right_df = (
        make_df(spark, f"{key} int, {VECTOR_SCHEMA}", [(1, size, [0], [1])])
        for key, size in (("a", 4), ("b", 5))
    )
    with pytest.raises(Exception, match="vectors differ in size: 4 and 5"):
        sparse.build_pair_vectors(
            make_df(spark, "a int, b int", [(1, 1)]), left_df, "a", right_df, "b"
        ).collect()


def test_quadratic_expansion_of_large_vector_does_not_overflow(spark):
    size = 2_000_000_000
    entries = {n * 13_000_000: n + 1.0 for n in range(150)}
    vectors_df = make_df(
        spark,
        f"id int, {VECTOR_SCHEMA}",
        [(1, size, list(entries), list(entries.values())), (2, size, [], [])],
    )
    products = [
        ((i + 1) * size + j - i * (i + 1) // 2, entries[i] * entries[j])
        for i in entries
        for j in entries
        if i <= j
    ]
    assert collect_sorted_tuples(
        sparse.expand_quadratic_terms(vectors_df, ["id"]), "new_idx", "val"
    ) == sorted([*entries.items(), *products])


def test_malformed_metadata_is_cleaned(spark):
    # The data entry errors below are synthetic.
    people = [{"name": "B"}, None, {"name": ""}, {"name": "A"}, {"name": "B"}]
    malformed_fields = {
        "areas": '["a b"，c]&nbsp;/c;',
        "languages": "null",
        "directors": "x||x",
        "people": people,
    }
    rows = [
        movie(
            1,
            "a",
            release_year=209,
            duration_min=7200,
            rating=float("nan"),
            risk_flag=1,
            **malformed_fields,
        )
    ]
    assert collect_sorted_tuples(
        metadata.clean_movie_metadata(make_df(spark, SCHEMAS["programs"], rows))
    ) == [
        (
            "a",
            2019,
            90,
            0,
            ["B", "A"],
            ["x"],
            ["missing"],
            ["ab", "c"],
            ["missing"],
            0,
            0.5,
        )
    ]


def test_field_without_configured_slots_is_rejected(spark):
    with pytest.raises(ValueError, match="no number of slots is configured for rating"):
        metadata.build_slot_profiles(
            spark.range(0), spark.range(0), spark.range(0), ["genres", "rating"]
        )


def test_published_vectors_match_long_format_features(job, run):
    features_df = job("title_tag_features")
    vectors_df = run.store.read("title_tag_vectors")
    assert collect_sorted_tuples(
        vectors_df.selectExpr("title_id", "inline(arrays_zip(indices, vals))")
    ) == collect_sorted_tuples(features_df, "title_id", "idx", "weight")
    assert collect_sorted_tuples(vectors_df.select("n_dims").distinct()) == [
        (run.store.read("tag_dictionary").count() + 1,)
    ]


def test_tag_profiles_support_sum_and_max_aggregation(spark, tmp_path):
    run = Run(spark, "unused", store=str(tmp_path))
    history_df = make_df(
        spark,
        "uid string, title_id string, score double",
        [("u", "a", 1.0), ("u", "b", 0.5)],
    )
    run.publish(datasets.serving_history, history_df.selectExpr("*", "0 AS recency"))
    split_df = history_df.selectExpr(
        "uid", "title_id", "'train' AS split", "score AS label", "0 AS optime"
    )
    run.publish(datasets.train_test_split, split_df)
    tag_features_df = make_df(
        spark, "title_id string, idx int, weight double", [("a", 1, 1.0), ("b", 1, 0.5)]
    )
    run.publish(datasets.title_tag_features, tag_features_df)
    for aggregate, expected in (("sum", 1.25), ("max", 1.0)):
        profiles_df = viewer_tag_profiles(
            spark, "unused", aggregate, store=str(tmp_path)
        )
        assert collect_sorted_tuples(
            profiles_df.filter("profile = 'serving'"), "mean_val"
        ) == [(expected,)]
