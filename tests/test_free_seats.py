import re

from reelwright.plans.recommend import candidates
from tests.support import make_df, collect_ranked_lists

CLUSTER_SCHEMA = "content_type string, cluster_id int"


def test_finds_first_unblocked_title_without_shuffling_by_position(spark, capsys):
    blocked_titles = {
        "none": "",
        "later": "bc",
        "gap": "abd",
        "twice": "aa",
        "all": "abcd",
    }
    affinity_df = make_df(
        spark,
        f"uid string, {CLUSTER_SCHEMA}, affinity double",
        [(uid, "movie", 0, 1.0) for uid in blocked_titles],
    )
    members = [(title, "movie", 0, 1 - rank / 10) for rank, title in enumerate("abcd")]
    closeness_df = make_df(
        spark, f"title_id string, {CLUSTER_SCHEMA}, closeness double", members
    )
    rows = [
        (uid, title, True) for uid, titles in blocked_titles.items() for title in titles
    ]
    seen_df = make_df(spark, "uid string, title_id string, blocked boolean", rows)
    result_df = candidates.recommend_from_clusters(affinity_df, closeness_df, seen_df)
    result_df.explain()
    assert not re.search(r"hashpartitioning\(uid#[^)]*seat#", capsys.readouterr().out)
    assert collect_ranked_lists(result_df, "uid", "title_id") == {
        "none": ["a"],
        "later": ["a"],
        "gap": ["c"],
        "twice": ["b"],
    }
