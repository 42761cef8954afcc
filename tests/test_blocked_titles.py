from reelwright.plans.recommend import candidates
from tests.support import make_df, collect_ranked_lists

SEEN_SCHEMA = "uid string, title_id string, blocked boolean"


def test_similar_titles_are_exploded_after_the_last_shuffle(spark, capsys):
    watched_rows = [(uid, "m", "movie", 1.0, 1) for uid in ("fresh", "picky", "sated")]
    totals_df = make_df(
        spark,
        "uid string, title_id string, content_type string, score double, optime int",
        watched_rows,
    )
    similar_df = make_df(
        spark, "title_id string, items array<string>", [("m", ["c", "a", "b"])]
    )
    seen_rows = [
        ("picky", "a", True),
        ("picky", "b", False),
        *(("sated", title, True) for title in "abc"),
    ]
    result_df = candidates.recommend_from_last_watched(
        totals_df, similar_df, make_df(spark, SEEN_SCHEMA, seen_rows)
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out.split("Generate")[0]
    assert collect_ranked_lists(result_df, "uid", "title_id") == {
        "fresh": ["c", "a", "b"],
        "picky": ["c", "b"],
    }
    assert sorted(
        row["rank"] for row in result_df.filter("uid = 'picky'").collect()
    ) == [1, 2]
