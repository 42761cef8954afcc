import re

from reelwright.jobs import datasets
from reelwright.jobs.run import Run
from tests.support import movie, collect_sorted_tuples, write_tables


def entry_id_join_strategies(plan: str) -> set[str]:
    return set(re.findall(r"(\w+Join) \[entry_id#\d+\]", plan))


def test_demand_is_joined_to_entries_before_search_key_expansion(
    spark, tmp_path, capsys
):
    run = Run(
        spark, write_tables(tmp_path / "tables", programs=[movie(1, "m", title="ab")])
    )
    postings_df = datasets.build_search_postings(run)
    postings_df.explain()
    plan = capsys.readouterr().out
    assert entry_id_join_strategies(plan) == {"SortMergeJoin"}
    assert plan.index("Join [word#") < plan.index("Join [entry_id#")
    assert {key for (key,) in collect_sorted_tuples(postings_df, "search_key")} == {
        "a",
        "ab",
    }
