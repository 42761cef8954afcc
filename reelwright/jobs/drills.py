"""Recovery drills: test failures and reruns on real data to validate a storage system before relying on it.

Each drill runs in an isolated environment within the store, so it never modifies production results.
"""

import uuid
from contextlib import suppress
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.dates import days_before
from reelwright.jobs.behaviour import behaviour_backfill
from reelwright.jobs.run import Run
from reelwright.jobs.warehouse import get_warehouse_table
from reelwright.operators.frames import union_all
from reelwright.sources.partitioned import catalog_name


def _create_drill_run(spark: SparkSession, tables: str, settings: dict) -> Run:
    return Run(
        spark, tables, **{**settings, "environment": f"drill_{uuid.uuid4().hex[:8]}"}
    )


def behaviour_backfill_restart(
    spark: SparkSession, tables: str, late_days: int = 15, **settings
) -> DataFrame:
    """Backfill in batches, with an interruption and a rerun, and summarise the resulting catalog tables.

    The history is loaded first. The backfill of the last ``late_days`` days is then interrupted after the daily
    scores and restarted, and finally yesterday is rerun. Row counts and score sums per partition must match those
    of a single uninterrupted run.
    """
    run = _create_drill_run(spark, tables, settings)
    drill_settings = asdict(run.settings)
    first_late_day = days_before(run.day, late_days)
    yesterday = days_before(run.day, 1)
    behaviour_backfill(
        spark, tables, None, days_before(first_late_day, 1), **drill_settings
    )
    behaviour_backfill(
        spark, tables, first_late_day, None, stop_after="days", **drill_settings
    )
    behaviour_backfill(spark, tables, first_late_day, None, **drill_settings)
    behaviour_backfill(spark, tables, yesterday, yesterday, **drill_settings)

    table_name_expr = """CASE WHEN startswith(partition_tag, 'M') THEN 'monthly_score_rollup'
        WHEN score_source = 'play' THEN 'daily_play_scores' ELSE 'daily_action_scores' END AS table_name"""
    raw_df = (
        get_warehouse_table(run, "raw_scores")
        .read()
        .selectExpr(table_name_expr, "partition_tag", "score")
    )
    totals_df = spark.table(catalog_name(run.store.path("total_scores")))
    scores_df = raw_df.unionByName(
        totals_df.selectExpr(
            "'total_scores' AS table_name", "'V1' AS partition_tag", "score"
        )
    )
    return scores_df.groupBy("table_name", "partition_tag").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(score) AS score_sum")
    )


def versioned_publish(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish three days of popularity scores with two injected failures, and report what is read after each step.

    The steps are two successful publishes, an interrupted publish, its retry, and the loss of the latest
    version. Readers must always get one full day of data: the latest that is complete and available.
    """
    run = _create_drill_run(spark, tables, settings)
    store, name = run.store, "popularity_scores"

    def read_daily_scores(days_ago: int) -> DataFrame:
        return run.table("video_scores").filter(
            f"day_p = DATE'{days_before(run.day, days_ago)}'"
        )

    def simulate_interrupted_publish() -> None:
        with suppress(InterruptedError), store.new_version(name) as version_path:
            read_daily_scores(1).write.parquet(version_path)
            raise InterruptedError("stopped before the manifest was written")

    steps = [
        lambda: store.publish(name, read_daily_scores(3)),
        lambda: store.publish(name, read_daily_scores(2)),
        simulate_interrupted_publish,
        lambda: store.publish(name, read_daily_scores(1)),
        lambda: store.withdraw(name),
    ]
    metric_exprs = (
        "max(day_p) AS served_day",
        "count(*) AS n_rows",
        "count(DISTINCT sid) AS n_sids",
    )
    metric_dfs = []
    for step_no, step in enumerate(steps, 1):
        step()
        metric_dfs.append(
            store.read(name).selectExpr(f"{step_no} AS step_no", *metric_exprs)
        )
    return union_all(metric_dfs)
