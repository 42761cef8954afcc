from datetime import date, datetime

import pytest

from reelwright.jobs import drills
from reelwright.plans.behaviour import activity, scores
from reelwright.sources.tables import SCHEMAS
from tests.support import (
    RUN_DAY,
    Expected,
    assert_same_rows,
    make_df,
    movie,
    play,
    collect_sorted_tuples,
    write_tables,
)

MAY_31 = date(2024, 5, 31)
JUNE_10 = date(2024, 6, 10)
JUNE_20 = date(2024, 6, 20)
JUNE_30 = date(2024, 6, 30)
PROGRAMS = [
    movie(1, "a", virtual_sid="work"),
    movie(2, "b", virtual_sid="work"),
    movie(3, "c", content_type=""),
]
PLAYS = [
    play(MAY_31, "u", 1),
    play(JUNE_10, "u", 2),
    play(JUNE_10, "u", 1, account_id=7),
    play(JUNE_20, "u", 3),
    play(JUNE_30, "v", 1, duration=1500),
]
BASE_ACTION = {
    "user_id": "u",
    "log_time": datetime(2024, 6, 1),
    "sid": "a",
    "collect_class": "video",
}
ACTIONS = [
    {**BASE_ACTION, "day_p": day, "log_type": log_type}
    for day in (JUNE_10, JUNE_30)
    for log_type in ("collect", "detail")
]


@pytest.fixture
def small_tables(spark, tmp_path):
    return write_tables(
        tmp_path / "tables", programs=PROGRAMS, play_log=PLAYS, client_log=ACTIONS
    )


def test_play_scores_are_deduplicated_and_capped_per_play_and_per_day(spark):
    plays = [
        play(JUNE_10, "repeated", 1, duration=1500),
        play(JUNE_10, "repeated", 1, duration=1500, end_event="userExit"),
        play(JUNE_10, "overlong", 1, duration=2**31 - 1),
        play(JUNE_10, "unknown length", 1, episode_program_sk=2, duration=2700),
        *(play(JUNE_10, "binge", 1, duration=6000 + extra) for extra in range(7)),
        play(JUNE_10, "unended", 1, end_event="noEnd"),
        play(JUNE_10, "unknown program", 9),
        play(JUNE_10, None, 1),
    ]
    programs_df = make_df(
        spark, SCHEMAS["programs"], [movie(1, "a"), movie(2, "b", duration_min=0)]
    )
    daily_scores_df = scores.daily_play_scores(
        make_df(spark, SCHEMAS["play_log"], plays), programs_df
    )
    assert dict(collect_sorted_tuples(daily_scores_df, "uid", "score")) == {
        "repeated": 0.25,
        "overlong": 1,
        "unknown length": 0.5,
        "binge": 5,
    }


def test_restarted_backfill_matches_uninterrupted_run(spark, small_tables):
    report_df = drills.behaviour_backfill_restart(spark, small_tables)
    assert_same_rows(
        report_df, Expected(small_tables).table("behaviour_backfill_restart")
    )


def test_counters_are_clamped_at_zero_and_inactive_viewers_are_dropped(spark):
    counters_schema = "uid string, ops_1 long, ops_7 long, ops_30 long, ops_90 long, days_7 int, days_30 int, days_90 int"
    previous_df = make_df(
        spark,
        counters_schema,
        [("drifted", 0, 1, 9, 9, 1, 2, 2), ("idle", 0, 0, 0, 2, 0, 0, 1)],
    )
    daily_activity = [
        (date(2024, 6, 23), "drifted", 5),
        (date(2024, 4, 1), "idle", 2),
        (JUNE_30, "new", 3),
        (JUNE_20, "new", 8),
    ]
    updated_df = activity.update_activity_counters(
        previous_df,
        make_df(spark, "day date, uid string, ops bigint", daily_activity),
        RUN_DAY,
    )
    assert collect_sorted_tuples(updated_df) == [
        ("drifted", 0, 0, 9, 9, 0, 2, 2),
        ("new", 3, 3, 3, 3, 1, 1, 1),
    ]
