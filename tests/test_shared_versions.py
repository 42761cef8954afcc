from pathlib import Path

from reelwright.jobs.run import Run
from tests.support import make_df, collect_sorted_tuples, write_tables


def numbers(run):
    return make_df(
        run.spark,
        "parity string, n int",
        [("even", 2 * run.seed), ("odd", 2 * run.seed + 1)],
    )


def evens(run):
    raise AssertionError("published as a part, and so never built")


def test_publish_parts_does_not_copy_data_and_retains_previous_versions(
    spark, tmp_path
):
    tables = write_tables(tmp_path / "tables")
    runs = [
        Run(spark, tables, store=str(tmp_path / "store"), seed=seed)
        for seed in range(4)
    ]
    for run in runs[:3]:
        assert run.publish_parts(numbers, "parity", {"even": evens}).count() == 2
    store = runs[3].store
    assert not list(Path(store.path("evens")).rglob("*.parquet"))
    assert collect_sorted_tuples(runs[3].latest(evens), "parity", "n") == [("even", 4)]
    assert store.superseded("evens") == [] and len(store.superseded("numbers")) == 1
    store.withdraw("evens")
    assert collect_sorted_tuples(store.read("evens"), "parity", "n") == [("even", 2)]
