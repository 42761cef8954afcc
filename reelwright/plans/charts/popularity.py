"""Popularity metrics computed from the reporting team's scores and the play log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import LONG_FORM_TYPES
from reelwright.functions.dates import in_last_n_days, since_days_ago
from reelwright.operators.ranking import number_rows, top_n
from reelwright.plans.catalogue.titles import eligible_programs

POPULAR_SIZES = {"hot": 150, "vip": 300}
CHART_SIZE = 200
SHORT_CHART_DAYS = 15
LONG_CHART_DAYS = 30
HEAT_DAYS = 7
HEAT_HALF_LIFE_DAYS = 7
NEW_DEVICE_DAYS = 3
NEW_DEVICE_CHART_SIZE = 100
MIN_VIEW_SCORE = 0.5

# Spark orders NaN above infinity, so this also rejects NaN.
_FINITE_SCORE_CONDITION = "abs(video_score) < double('Infinity')"


def compute_daily_popularity(
    video_scores_df: DataFrame, run_day: date, days: int = 1
) -> DataFrame:
    """Return the highest finite score per sid and day as ``popularity``, for the last ``days`` days."""
    recent_df = video_scores_df.filter(
        f"{in_last_n_days('day_p', run_day, days)} AND {_FINITE_SCORE_CONDITION}"
    )
    return recent_df.groupBy("day_p", "sid").agg(
        F.expr("max(video_score) AS popularity")
    )


def build_score_messages(video_scores_df: DataFrame, run_day: date) -> DataFrame:
    """Serialize yesterday's scores to a JSON ``message``, omitting non-finite values, which JSON cannot represent."""
    return video_scores_df.filter(in_last_n_days("day_p", run_day, 1)).selectExpr(
        f"to_json(struct(sid, if({_FINITE_SCORE_CONDITION}, video_score, NULL) AS video_score)) AS message"
    )


def rank_popular_titles(
    video_scores_df: DataFrame,
    current_df: DataFrame,
    titles_df: DataFrame,
    run_day: date,
) -> DataFrame:
    """Rank the 'hot' and 'vip' lists per content type by yesterday's scores.

    A list with no scores for yesterday falls back to the day before.
    """
    candidates_df = eligible_programs(current_df).selectExpr(
        "sid",
        "title_id",
        "explode(if(supply_type = 'vip', array('hot', 'vip'), array('hot'))) AS list_name",
    )
    scored_df = candidates_df.join(
        compute_daily_popularity(video_scores_df, run_day, 2), "sid"
    )
    latest_day_df = F.broadcast(
        scored_df.groupBy("list_name").agg(F.expr("max(day_p) AS day_p"))
    )
    max_scores_df = (
        scored_df.join(latest_day_df, ["list_name", "day_p"])
        .groupBy("list_name", "title_id", "day_p")
        .agg(F.expr("max(popularity) AS score"))
        .join(titles_df, "title_id")
    )
    ranked_df = top_n(
        max_scores_df,
        ["list_name", "content_type"],
        [F.desc("score"), "title_id"],
        max(POPULAR_SIZES.values()),
    )
    return ranked_df.filter(
        f"rank <= if(list_name = 'hot', {POPULAR_SIZES['hot']}, {POPULAR_SIZES['vip']})"
    ).selectExpr(
        "list_name", "content_type", "rank", "title_id", "score", "day_p AS score_day"
    )


def compute_weekly_heat(play_scores_df: DataFrame, run_day: date) -> DataFrame:
    """Compute each program's ``heat``: the sum of its last week of play scores, decayed with a one-week half-life."""
    decay_expr = f"pow(0.5D, datediff(DATE'{run_day}', day_p) / {HEAT_HALF_LIFE_DAYS})"
    recent_df = play_scores_df.filter(in_last_n_days("day_p", run_day, HEAT_DAYS))
    return recent_df.groupBy("sid", "content_type").agg(
        F.expr(f"round(sum(score * {decay_expr}), 9) AS heat")
    )


def rank_by_heat(heat_df: DataFrame) -> DataFrame:
    """Add ``overall_rank`` and ``type_rank`` without applying a top-N limit."""
    ranked_df = number_rows(
        heat_df, [], [F.desc("heat"), "sid", "content_type"], "overall_rank"
    )
    return number_rows(ranked_df, ["content_type"], ["overall_rank"], "type_rank")


def build_hot_rankings(
    play_scores_df: DataFrame, current_df: DataFrame, run_day: date
) -> DataFrame:
    """Rank programs by qualified views: over 15 days for all, paid, movie and tv; over 30 for each long-form type."""
    views_df = play_scores_df.filter(
        f"score > {MIN_VIEW_SCORE} AND {in_last_n_days('day_p', run_day, LONG_CHART_DAYS)}"
    )
    counts_df = views_df.groupBy("sid", "content_type").agg(
        F.expr(
            f"count_if({since_days_ago('day_p', run_day, SHORT_CHART_DAYS)}) AS lately"
        ),
        F.expr("count(*) AS in_all"),
    )
    paid_df = (
        eligible_programs(current_df, paid_only=True)
        .filter("risk_flag = 0")
        .selectExpr("sid", "true AS paid")
    )
    unpivot_expr = f"""stack(4,
        'all', {SHORT_CHART_DAYS}, lately,
        'vip', {SHORT_CHART_DAYS}, if(paid, lately, 0),
        content_type, {SHORT_CHART_DAYS}, if(content_type IN ('movie', 'tv'), lately, 0),
        content_type, {LONG_CHART_DAYS}, if(content_type IN {LONG_FORM_TYPES}, in_all, 0)) AS (scope, window_days, n)"""
    entries_df = (
        counts_df.join(paid_df, "sid", "left")
        .selectExpr("sid", unpivot_expr)
        .filter("n > 0")
    )
    view_totals_df = entries_df.groupBy("scope", "window_days", "sid").agg(
        F.expr("sum(n) AS n_views")
    )
    ranked_df = top_n(
        view_totals_df, ["scope", "window_days"], [F.desc("n_views"), "sid"], CHART_SIZE
    )
    return ranked_df.select("scope", "window_days", "rank", "sid", "n_views")


def build_new_device_chart(
    play_scores_df: DataFrame, devices_df: DataFrame, run_day: date
) -> DataFrame:
    """Rank programs by qualified first-day viewers among devices activated in the last three days."""
    activations_df = devices_df.filter(
        in_last_n_days("open_time", run_day, NEW_DEVICE_DAYS)
    ).selectExpr("user_id AS uid", "date(open_time) AS day_p")
    counts_df = (
        play_scores_df.filter(
            f"score >= {MIN_VIEW_SCORE} AND {in_last_n_days('day_p', run_day, NEW_DEVICE_DAYS)}"
        )
        .join(activations_df.distinct(), ["uid", "day_p"], "left_semi")
        .groupBy("sid")
        .agg(F.expr("count(DISTINCT day_p, uid) AS n_viewers"))
    )
    return top_n(
        counts_df, [], [F.desc("n_viewers"), "sid"], NEW_DEVICE_CHART_SIZE
    ).select("rank", "sid", "n_viewers")
