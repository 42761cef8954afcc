import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwright.operators import lists
from reelwright.operators.joins import salted_join
from reelwright.operators.matching import cascade_match
from reelwright.operators.ranges import compute_equal_count_ranges
from reelwright.operators.ranking import number_rows, add_running_totals, top_n
from reelwright.sources.jdbc import range_predicates
from tests.support import make_df, collect_ranked_lists, collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key, null keys and many tied scores, plus the expected id order per key."""
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randrange(20), row_id)
        for row_id in range(3000)
    ]
    sorted_ids: dict = {}
    for key, _, row_id in sorted(rows, key=lambda row: (-row[1], row[2])):
        sorted_ids.setdefault(key, []).append(row_id)
    return make_df(spark, "key string, score int, id int", rows), sorted_ids


def make_ranked_df(spark, **items):
    rows = [
        (key, rank, item)
        for key, key_items in items.items()
        for rank, item in enumerate(key_items, 1)
    ]
    return make_df(spark, "key string, rank int, item string", rows)


@pytest.mark.parametrize("n", [1, 7, 1500])
def test_top_n_matches_full_sort(skewed, n):
    df, sorted_ids = skewed
    top_df = top_n(df, ["key"], [F.desc("score"), "id"], n)
    assert collect_ranked_lists(top_df, "key", "id") == {
        key: ids[:n] for key, ids in sorted_ids.items()
    }


def test_top_n_limits_groups_before_shuffle(skewed, capsys):
    top_n(skewed[0], ["key"], ["id"], 5).explain()
    assert "row_number(), 5, Partial" in capsys.readouterr().out


def test_number_rows_matches_full_sort(skewed):
    df, sorted_ids = skewed
    numbered_df = number_rows(df, ["key"], [F.desc("score"), "id"], total="n")
    assert collect_ranked_lists(numbered_df, "key", "id") == sorted_ids
    assert dict(collect_sorted_tuples(numbered_df, "key", "n")) == {
        key: len(ids) for key, ids in sorted_ids.items()
    }


def test_number_rows_continues_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "id", "id % 10 = 0 AS rare", "md5(string(id)) AS ballast"
    )
    numbered_df = number_rows(df, ["rare"], ["id"])
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter(
        "rank != if(rare, id div 10 + 1, id - id div 10)"
    ).isEmpty()
    assert number_rows(df.limit(0), [], ["id"]).isEmpty()


def combine_ranked_sources(spark, **sources):
    list_dfs = {
        name: lists.fold(make_ranked_df(spark, **items), ["key"], "item")
        for name, items in sources.items()
    }
    return lists.join_source_lists(["key"], list_dfs)


def test_concat_lists_deduplicates_keeping_first_occurrence(spark):
    sources_df = combine_ranked_sources(
        spark, one={"u": "ab"}, two={"u": "bcde", "v": "z"}, three={}
    )
    assert collect_sorted_tuples(
        lists.explode_lists(
            lists.concat_lists(sources_df, ["one", "two", "three"], 4), source="sources"
        )
    ) == [
        ("u", 1, "a", "one"),
        ("u", 2, "b", "one"),
        ("u", 3, "c", "two"),
        ("u", 4, "d", "two"),
        ("v", 1, "z", "two"),
    ]


def test_interleave_lists_round_robins_until_sources_are_exhausted(spark):
    sources_df = combine_ranked_sources(
        spark, p={"u": "abcdefg"}, q={"u": "XaYZ"}, r={"u": "e"}
    )
    for size in (99, 6):
        interleaved_df = lists.interleave_lists(
            sources_df, {"p": 3, "q": 1, "r": 1}, size
        )
        assert collect_sorted_tuples(interleaved_df, "items", "sources") == [
            (list("abcXedfgYZ"[:size]), list("pppqrpppqq"[:size]))
        ]


def test_join_modules_returns_one_row_per_key_with_nulls_for_missing_modules(spark):
    module_dfs = [
        lists.fold(make_ranked_df(spark, **items), ["key"], "item", name)
        for name, items in {
            "one": {"u": "ba"},
            "two": {"v": "c"},
            "three": {"v": "d"},
        }.items()
    ]
    assert collect_sorted_tuples(lists.join_modules(["key"], *module_dfs)) == [
        ("u", ["b", "a"], None, None),
        ("v", None, ["c"], ["d"]),
    ]


def test_sample_by_score_follows_weights_and_skips_non_positive_scores(spark):
    candidates_df = spark.range(6000).selectExpr(
        "id", "split('abcde', '') AS items", "array(3D, 2, 1, 0, -1) AS scores"
    )
    samples = dict(
        collect_sorted_tuples(
            lists.sample_by_score(candidates_df, ["id"], 5, seed=3), "id", "items"
        )
    )
    frequencies = {
        order: count / 6000
        for order, count in Counter(map("".join, samples.values())).items()
    }
    probabilities = {
        "abc": 1 / 3,
        "acb": 1 / 6,
        "bac": 1 / 4,
        "bca": 1 / 12,
        "cab": 1 / 10,
        "cba": 1 / 15,
    }
    assert frequencies == pytest.approx(probabilities, abs=0.02)


def test_sample_by_quota_depends_on_seed_not_row_order(spark):
    df = make_ranked_df(spark, u="abcdefghij", v="xy", w="z")

    def sample(candidates_df, seed):
        return collect_ranked_lists(
            lists.sample_by_quota(candidates_df, "key", "item", {"u": 4, "v": 3}, seed),
            "key",
            "item",
        )

    assert {key: len(items) for key, items in sample(df, 1).items()} == {"u": 4, "v": 2}
    assert sample(df, 1) == sample(df.repartition(3), 1) != sample(df, 2)


def test_jitter_reorders_only_close_scores(spark):
    candidates_df = spark.range(200).selectExpr(
        "id", "split('abcd', '') AS items", "array(5D, 1.1, 1, -5) AS scores"
    )
    orderings = dict(
        collect_sorted_tuples(
            lists.top_n_with_jitter(candidates_df, ["id"], 3, seed=0), "id", "items"
        )
    )
    assert set(map("".join, orderings.values())) == {"abc", "acb"}


def test_list_tail_contains_only_safe_items(spark):
    truncated_df = lists.take_head_and_safe_tail(
        make_ranked_df(spark, u="AbCdEfg", v="AB"), "key", "item = lower(item)", 2, 2
    )
    assert collect_ranked_lists(truncated_df, "key", "item") == {
        "u": list("Abdf"),
        "v": list("AB"),
    }


def test_reweight_applies_weight_once_for_duplicate_members(spark):
    scored_df = make_df(spark, "item string, score double", [("a", 1), ("b", 1)])
    members_df = make_df(spark, "item string", [("a",), ("a",), (None,)])
    assert collect_sorted_tuples(lists.reweight(scored_df, members_df, 0.5)) == [
        ("a", 0.5),
        ("b", 1),
    ]


def test_cascade_match_prefers_strictest_level_then_smallest_target_id(spark):
    schema = "sid string, title string, kind string"
    source_df = make_df(
        spark,
        schema,
        [("5", "A", "m"), ("6", "A", "m"), ("1", None, "m"), ("7", "A", "other")],
    )
    target_df = make_df(
        spark, schema, [("1", None, "m"), ("3", "A", "m"), ("5", "A", "m")]
    )
    matched_df = cascade_match(
        source_df,
        target_df,
        "sid",
        [["sid", "title", "kind"], ["title", "kind"], ["kind"]],
    )
    assert collect_sorted_tuples(matched_df, "sid", "partner", "match_level") == [
        ("1", "1", 3),
        ("5", "5", 1),
        ("6", "3", 2),
    ]


@pytest.mark.parametrize(
    ("count", "sizes"), [(3, [3]), (20, [2] * 10), (19, [1] * 10 + [9])]
)
def test_equal_count_ranges_have_expected_sizes_and_cover_every_key_once(
    spark, count, sizes
):
    ranges_df = compute_equal_count_ranges(
        spark.range(count).selectExpr("id * id * id AS key"), "key"
    )
    assert collect_sorted_tuples(ranges_df, "range_no", "n_rows") == list(
        enumerate(sizes, 1)
    )
    match_count_expr = " + ".join(
        f"if({predicate}, 1, 0)" for predicate in range_predicates(ranges_df, "key")
    )
    assert (
        spark.range(-5, 8000)
        .selectExpr("nullif(id, 77) AS key")
        .filter(f"{match_count_expr} != 1")
        .isEmpty()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS key", "id AS _salt"
    )
    right_df = make_df(
        spark,
        "key bigint, value string",
        [(0, "hot"), (0, "twice"), (1, "rare"), (9, "unused"), (None, "")],
    )
    assert collect_sorted_tuples(
        salted_join(left_df, right_df, ["key"], ["_salt"], how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


def test_running_totals_sum_all_preceding_rows(spark):
    totals_df = add_running_totals(
        spark.range(500).repartition(3), ["id"], {"place": F.lit(1), "sum": F.col("id")}
    )
    assert collect_sorted_tuples(totals_df) == [
        (n, n, n * (n - 1) // 2) for n in range(500)
    ]


def test_exclude_items_filters_before_truncating_and_keeps_sources_aligned(spark):
    rows = [(uid, list("abcd"), list("ABCD")) for uid in ("some", "none")]
    lists_df = make_df(
        spark, "uid string, items array<string>, sources array<string>", rows
    )
    exclusions_df = make_df(
        spark,
        "uid string, item string",
        [("some", "a"), ("some", "c"), ("some", "x"), ("other", "b")],
    )
    actual = collect_sorted_tuples(lists.exclude_items(lists_df, exclusions_df, 2))
    assert actual == [
        ("none", list("ab"), list("AB")),
        ("some", list("bd"), list("BD")),
    ]
