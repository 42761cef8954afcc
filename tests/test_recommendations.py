import re
from datetime import date, datetime

import pytest
from reelwright.plans.recommend import candidates
from reelwright.plans.recommend.shaping import shape_histories
from tests.support import (
    TOTALS_SCHEMA,
    make_df,
    collect_ranked_lists,
    movie,
    read_served_json,
    collect_sorted_tuples,
)

PAIR_SCHEMA = "uid string, title_id string"


def test_recommend_from_clusters_picks_closest_unblocked_title(spark):
    blocked_by_uid = {
        "none": "",
        "first": "a",
        "gap": "abd",
        "later": "bc",
        "all": "abcd",
    }
    seen_rows = [
        (uid, title, True) for uid, titles in blocked_by_uid.items() for title in titles
    ] + [("none", "a", False)]
    cluster_schema = "content_type string, cluster_id int"
    member_rows = [
        (title, "tv", 1, closeness)
        for title, closeness in zip("abcd", [0.9, 0.8, 0.8, -0.1], strict=True)
    ]
    recommendations_df = candidates.recommend_from_clusters(
        make_df(
            spark,
            f"uid string, {cluster_schema}, affinity double",
            [(uid, "tv", 1, 1.0) for uid in blocked_by_uid],
        ),
        make_df(
            spark, f"title_id string, {cluster_schema}, closeness double", member_rows
        ),
        make_df(spark, f"{PAIR_SCHEMA}, blocked boolean", seen_rows),
    )
    assert dict(collect_sorted_tuples(recommendations_df, "uid", "title_id")) == {
        "none": "a",
        "first": "b",
        "gap": "c",
        "later": "a",
    }


def test_shape_histories_builds_all_four_list_shapes(spark):
    lengths = {"long": 30, "short": 3, "too short": 2}
    rows = [
        (uid, f"t{n:02d}", "tv", datetime(2024, 1, 31 - n), 1)
        for uid in lengths
        for n in range(lengths[uid])
    ]
    history_df = make_df(
        spark,
        TOTALS_SCHEMA,
        [*rows, ("too short", "t00", "comic", datetime(2020, 1, 1), 1.0)],
    )
    shaped_rows = collect_sorted_tuples(
        shape_histories(history_df, seed=1, size=8, min_length=3)
    )
    assert shaped_rows == collect_sorted_tuples(
        shape_histories(history_df.repartition(3), seed=1, size=8, min_length=3)
    )
    lists = {(uid, shape): items for uid, shape, items, _ in shaped_rows}
    titles = [f"t{n:02d}" for n in range(30)]
    assert [sorted(items) for (uid, _), items in lists.items() if uid != "long"] == [
        titles[:3]
    ] * 4
    assert (
        lists["long", "take"]
        == sorted(lists["long", "take_random"])
        == titles[:8]
        != lists["long", "take_random"]
    )
    assert sorted(lists["long", "random"]) == titles != lists["long", "random"]
    assert len(set(lists["long", "random_take"])) == 8
    assert set(lists["long", "random_take"]) & set(titles[8:])


def test_channel_lists_are_sampled_from_exact_candidate_pools(job, run, expected):
    lists_df = job("channel_recommendations")
    expected.need("factor_scores").define(
        "channel_pools",
        """SELECT channel, f.uid, t.title_id, round(list_dot_product(factors, vector), 9) AS true_score
        FROM (VALUES ('movie', 'movie', '2024-04-20'), ('tv', 'tv', '2024-04-20'), ('vip', NULL, '2024-04-20'),
            ('movie_src_b', 'movie', '2024-03-03'), ('tv_src_b', 'tv', '2024-04-20')) c(channel, kind, active)
        JOIN (title_vectors JOIN valid_titles USING (title_id, content_type)) t ON coalesce(t.content_type = kind, vip)
        JOIN viewer_factors f ON true
        WHERE true_score > 0
          AND (channel NOT LIKE '%src_b'
            OR t.title_id IN (SELECT title_id FROM eligible_programs WHERE copyright_code = 'src_b'))
          AND EXISTS (FROM total_scores s
            WHERE s.uid = f.uid AND optime >= active::DATE AND s.content_type = coalesce(kind, s.content_type))
          AND NOT EXISTS (FROM total_scores s
            WHERE s.uid = f.uid AND s.title_id = t.title_id AND optime >= '2023-09-05')
        QUALIFY row_number() OVER (PARTITION BY channel, f.uid ORDER BY true_score DESC, t.title_id)
            <= if(channel = 'vip', 72, 300)""",
    )
    mismatch_query = """SELECT channel, uid FROM channel_pools FULL JOIN lists USING (channel, uid, title_id) GROUP BY ALL
        HAVING count(true_score) < count(*) OR count(DISTINCT rank) <> least(count(*), 72)
            OR max(rank) <> count(rank) OR max(abs(score - true_score)) > 2e-9"""
    assert expected.rows(mismatch_query, lists=lists_df) == []
    served_payloads = read_served_json(run, "channels")
    for uid, titles in collect_ranked_lists(
        lists_df.filter("channel = 'tv'"), "uid", "title_id"
    ).items():
        assert served_payloads[f"c:t:{uid}"]["id"] == titles


def test_factor_lists_are_published_from_same_source_version(job, run):
    job("factor_recommendations")
    source_version = run.store.latest("factor_lists").label
    for dataset, list_name in (
        ("factor_home_lists", "home"),
        ("factor_paid_lists", "vip"),
        ("factor_movie_lists", "movie"),
    ):
        assert (
            run.store.latest(dataset).manifest["inputs"]["dataset:factor_lists"]
            == source_version
        )
        assert collect_sorted_tuples(
            run.store.read(dataset).select("list_name").distinct()
        ) == [(list_name,)]
