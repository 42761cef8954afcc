from reelwright.operators.lists import collapse_runs
from tests.support import make_df, collect_sorted_tuples

PAIR_SCHEMA = "uid string, title_id string"


def test_collapse_runs_groups_consecutive_keys_and_preserves_nulls(spark):
    df = make_df(
        spark,
        PAIR_SCHEMA,
        [("a", "x"), ("a", None), (None, "y"), (None, "z"), ("a", "x")],
    ).coalesce(1)
    collapsed_rows = [
        tuple(row) for row in collapse_runs(df, "uid", "title_id").collect()
    ]
    assert collapsed_rows == [("a", ["x", None]), (None, ["y", "z"]), ("a", ["x"])]
