"""Titles that viewers have been shown or have watched, used to avoid repeat recommendations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_LONG_FORM
from reelwright.functions.dates import in_date_range, since_days_ago
from reelwright.operators.frames import union_all
from reelwright.plans.behaviour.scores import SIGNED_IN_UID_EXPR
from reelwright.plans.catalogue.titles import with_title_id

# Cursor positions indicating that the viewer scrolled down to the recommendation row.
FOCUS_POSITIONS = ("9", "10", "11", "12", "13")
MAX_TILE_ID_LENGTH = 15

# A title is blocked if it was watched in the last 300 days, or shown on the run day or the six days before it.
WATCHED_DAYS = 300
SHOWN_DAYS = 6


def daily_exposures(client_log: DataFrame) -> DataFrame:
    """Return the distinct tiles shown per home-page module (``biz``), day and viewer, excluding banners."""
    modules_expr = f"""CASE WHEN access_area = 'memberArea' THEN array('memberArea')
        WHEN arrays_overlap(focus_list, array{FOCUS_POSITIONS}) THEN array('portalRecommend', 'portalRecommend_ex')
        ELSE array('portalRecommend') END"""
    return (
        client_log.filter(
            "log_type = 'exposure' AND access_area IN ('recommendation', 'memberArea')"
        )
        .selectExpr(
            f"explode({modules_expr}) AS biz",
            "day_p",
            SIGNED_IN_UID_EXPR,
            "recommend_list",
        )
        .selectExpr("biz", "day_p", "uid", "inline(recommend_list)")
        .filter(
            f"uid IS NOT NULL AND location_index > 1 AND length(content_id) BETWEEN 1 AND {MAX_TILE_ID_LENGTH}"
        )
        .selectExpr("biz", "day_p", "uid", "content_id AS sid")
        .distinct()
    )


def recently_seen_condition(run_day: date, watched_days: int = WATCHED_DAYS) -> str:
    """Return a SQL predicate on ``build_seen_titles`` rows that matches titles to exclude from recommendations."""
    return f"({since_days_ago('last_watched', run_day, watched_days)} OR {since_days_ago('last_shown', run_day, SHOWN_DAYS)})"


def build_seen_titles(
    total_scores: DataFrame,
    exposures: DataFrame,
    current_programs: DataFrame,
    run_day: date,
) -> DataFrame:
    """Return the ``last_watched`` and ``last_shown`` dates and a ``blocked`` flag per viewer and title."""
    watched = total_scores.filter(IS_LONG_FORM).selectExpr(
        "uid", "title_id", "date(optime) AS last_watched"
    )
    shown = with_title_id(
        exposures.filter(in_date_range("day_p", None, run_day)), current_programs
    )
    return (
        union_all([watched, shown.selectExpr("uid", "title_id", "day_p AS last_shown")])
        .groupBy("uid", "title_id")
        .agg(
            F.expr("max(last_watched) AS last_watched"),
            F.expr("max(last_shown) AS last_shown"),
        )
        .selectExpr(
            "*", f"coalesce({recently_seen_condition(run_day)}, false) AS blocked"
        )
    )
