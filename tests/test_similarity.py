import random
from collections import Counter
from datetime import date

import numpy as np

from reelwright.jobs.run import Run
from reelwright.jobs.similarity import similar_by_factors
from reelwright.plans.models.factors import get_title_factors
from reelwright.plans.similarity.neighbours import similar_by_cluster
from tests.support import (
    cosines,
    make_df,
    collect_ranked_lists,
    movie,
    play,
    collect_sorted_tuples,
    write_tables,
)

CLUSTER_SCHEMA = "title_id string, content_type string, cluster_id int"
TITLE_SCHEMA = "title_id string, content_type string"


def test_cluster_lists_exclude_self_and_give_members_equal_exposure(spark):
    member_rows = [(f"m{index}", "movie", 0) for index in range(9)] + [
        ("s0", "tv", 0),
        ("s1", "tv", 0),
        ("x", "tv", 1),
    ]
    lists = collect_ranked_lists(
        similar_by_cluster(make_df(spark, CLUSTER_SCHEMA, member_rows), size=4),
        "title_id",
        "item",
    )
    assert (lists.pop("s0"), lists.pop("s1")) == (["s1"], ["s0"])
    assert all(len(set(items) - {title}) == 4 for title, items in lists.items())
    assert Counter(item for items in lists.values() for item in items) == {
        f"m{index}": 4 for index in range(9)
    }


def test_custom_cluster_table_overrides_default(spark, job, tmp_path):
    make_df(spark, CLUSTER_SCHEMA, [("a", "tv", 7), ("b", "tv", 7)]).write.parquet(
        str(tmp_path / "clusters")
    )
    lists_df = job(
        "similar_by_cluster",
        clusters=str(tmp_path / "clusters"),
        product="own_clusters",
    )
    assert collect_sorted_tuples(lists_df) == [
        ("a", 1, "tv", 7, "b"),
        ("b", 1, "tv", 7, "a"),
    ]


def test_similar_by_factors_ranks_movies_with_same_audience_first(spark, tmp_path):
    rng = random.Random(0)
    programs = [
        movie(key, f"{'ab'[key // 20]}{key}", status=int(key != 0)) for key in range(40)
    ]
    plays = [
        play(date(2024, 6, 1), f"u{viewer}", viewer % 2 * 20 + key)
        for viewer in range(200)
        for key in rng.sample(range(20), 12)
    ]
    tables = write_tables(
        tmp_path / "tables", programs=[*programs, movie(99, "unseen")], play_log=plays
    )
    run = Run(spark, tables, store=str(tmp_path / "store"))
    lists = collect_ranked_lists(
        similar_by_factors(spark, run.tables, store=run.settings.store),
        "title_id",
        "item",
    )
    assert all(
        item[0] == title[0] for title, items in lists.items() for item in items[:10]
    )

    titles, vectors = zip(
        *collect_sorted_tuples(
            get_title_factors(run.store.read("movie_factors")).filter(
                "title_id != 'a0'"
            )
        ),
        strict=True,
    )
    scores = cosines(np.array(vectors), np.array(vectors)).round(9) - 9 * np.eye(
        len(titles)
    )
    rankings = np.argsort(-scores, kind="stable")
    assert lists == {
        title: [titles[i] for i in ranking[:-1]]
        for title, ranking in zip(titles, rankings, strict=True)
    }
