"""Aggregate raw logs into daily, monthly and total scores.

A viewer's ``uid`` is their account ID when signed in, and their device ID otherwise. Rows are partitioned by
arrival date (``day_p``) rather than by the device's event time, so a completed day never changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_LONG_FORM
from reelwright.plans.catalogue.titles import with_title_id

DAILY_PLAY_CAP = 5
DAILY_EPISODE_CAP = 10
DEFAULT_DURATION_MINUTES = 90
FAVOURITE_WEIGHT = 0.5

MONTH_NUMBER_EXPR = "year(day_p) * 100 + month(day_p)"
SIGNED_IN_UID_EXPR = "if(account_id > 0, string(account_id), user_id) AS uid"
_UID_AND_KIND_EXPRS = (
    "coalesce(string(account_id), user_id) AS uid",
    "int(account_id IS NULL) AS id_kind",
)
_FINISHED_PLAY_CONDITION = (
    "duration > 0 AND end_event != 'noEnd' AND play_time IS NOT NULL"
)
_PLAY_DEDUP_KEYS = (
    "day_p",
    "play_time",
    "duration",
    "program_sk",
    "episode_program_sk",
)


def _compute_watch_ratios(plays: DataFrame, programs: DataFrame) -> DataFrame:
    """Deduplicate plays, join them to programs and add ``worth``, the fraction of the program watched, capped at 1."""
    valid_programs = programs.filter(
        "dim_invalid_time IS NULL AND parent_sid IS NOT NULL AND content_type IS NOT NULL"
    )
    deduplicated_plays = plays.distinct().withColumn(
        "program_sk", F.coalesce("episode_program_sk", "program_sk")
    )
    duration_minutes = f"if(duration_min > 0, duration_min, {DEFAULT_DURATION_MINUTES})"
    return deduplicated_plays.join(valid_programs, "program_sk").selectExpr(
        "*", f"least(1D, duration / (60D * {duration_minutes})) AS worth"
    )


def _aggregate_capped_scores(plays: DataFrame, keys: list[str], cap: int) -> DataFrame:
    return plays.groupBy(*map(F.expr, keys)).agg(
        F.expr("max(play_time) AS optime"),
        F.expr(f"round(least({cap}D, sum(worth)), 9) AS score"),
    )


def _sum_scores(scores: DataFrame, *keys: str) -> DataFrame:
    return scores.groupBy(*keys).agg(
        F.expr("max(optime) AS optime"), F.expr("round(sum(score), 9) AS score")
    )


def daily_play_scores(play_log: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute a score per day, viewer and film or series, capped so that one binge doesn't outweigh regular viewing."""
    plays = play_log.filter(
        f"play_type = 'positive' AND {_FINISHED_PLAY_CONDITION}"
    ).selectExpr(*_UID_AND_KIND_EXPRS, *_PLAY_DEDUP_KEYS)
    watch_ratios = _compute_watch_ratios(plays.filter("uid IS NOT NULL"), programs)
    return _aggregate_capped_scores(
        watch_ratios,
        ["day_p", "uid", "id_kind", "parent_sid AS sid", "content_type"],
        DAILY_PLAY_CAP,
    )


def daily_episode_scores(play_log: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute a capped score per day, viewer and episode or film, from plays of any type."""
    plays = play_log.filter(_FINISHED_PLAY_CONDITION).select(
        "user_id", "account_id", *_PLAY_DEDUP_KEYS
    )
    watch_ratios = _compute_watch_ratios(
        plays, programs.filter("sid IS NOT NULL AND video_type != 1")
    ).selectExpr(
        "day_p",
        SIGNED_IN_UID_EXPR,
        "parent_sid AS sid",
        "sid AS episode_sid",
        "coalesce(episode_index, 0) AS episode_index",
        "content_type",
        "play_time",
        "worth",
    )
    keys = ["day_p", "uid", "sid", "episode_sid", "episode_index", "content_type"]
    return _aggregate_capped_scores(
        watch_ratios.filter("uid IS NOT NULL"), keys, DAILY_EPISODE_CAP
    )


def daily_action_scores(
    client_log: DataFrame, current_programs: DataFrame
) -> DataFrame:
    """Assign a score of 1 per day, viewer and program for a favourite ('collect') or a detail page view ('detail')."""
    actions = client_log.filter(
        """log_time IS NOT NULL
        AND (log_type = 'detail' OR (log_type = 'collect' AND collect_class = 'video' AND user_id IS NOT NULL))"""
    ).selectExpr(
        "day_p", "log_type AS score_source", *_UID_AND_KIND_EXPRS, "sid", "log_time"
    )
    keys = ["day_p", "score_source", "uid", "id_kind", "sid"]
    latest_actions = (
        actions.filter("uid IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr("max(log_time) AS optime"))
    )
    return (
        latest_actions.join(current_programs.filter("content_type IS NOT NULL"), "sid")
        .filter("score_source = 'detail' OR status = 1")
        .selectExpr(*keys, "content_type", "optime", "1D AS score")
    )


def build_monthly_rollup(daily_scores: DataFrame) -> DataFrame:
    """Sum the daily scores of each ``score_source`` by ``month_tag``, such as M202406."""
    with_month = daily_scores.selectExpr("*", f"{MONTH_NUMBER_EXPR} AS month_tag")
    monthly_scores = _sum_scores(
        with_month, "month_tag", "score_source", "uid", "id_kind", "sid", "content_type"
    )
    return monthly_scores.withColumn(
        "month_tag", F.expr("concat('M', lpad(string(month_tag), 6, '0'))")
    )


def total_scores(scores: DataFrame, current_programs: DataFrame) -> DataFrame:
    """Build the viewer-by-title matrix from daily or monthly scores, weighting plays by 1 and favourites by 0.5."""
    weighted_scores = scores.filter("score_source IN ('play', 'collect')").withColumn(
        "score", F.expr(f"score * if(score_source = 'play', 1D, {FAVOURITE_WEIGHT}D)")
    )
    return _sum_scores(
        with_title_id(weighted_scores, current_programs),
        "uid",
        "title_id",
        "content_type",
    )


def build_play_history(
    play_scores: DataFrame, current_programs: DataFrame
) -> DataFrame:
    """Return the all-time play score per viewer and long-form title, including titles that are no longer online."""
    return _sum_scores(
        with_title_id(play_scores.filter(IS_LONG_FORM), current_programs),
        "uid",
        "title_id",
        "content_type",
    )
