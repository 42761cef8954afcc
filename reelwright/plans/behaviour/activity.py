"""Viewer activity counters over rolling windows of 1, 7, 30 and 90 days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_LONG_FORM
from reelwright.functions.dates import days_before, in_last_n_days, since_days_ago

OPERATION_HORIZONS = (1, 7, 30, 90)
DAY_HORIZONS = (7, 30, 90)
ACTIVE_WINDOW_DAYS = 90

# Counter name -> (window length in days, increment per daily row, SQL type).
_COUNTERS = {
    **{f"ops_{days}": (days, "ops", "bigint") for days in OPERATION_HORIZONS},
    **{f"days_{days}": (days, "1", "int") for days in DAY_HORIZONS},
}


def count_daily_operations(total_scores: DataFrame) -> DataFrame:
    """Count as ``ops``, per ``day`` and ``uid``, the long-form titles the viewer last interacted with on that day."""
    return (
        total_scores.filter(IS_LONG_FORM)
        .groupBy(F.expr("date(optime) AS day"), "uid")
        .agg(F.expr("count(*) AS ops"))
    )


def _sum_counters(contributions: DataFrame) -> DataFrame:
    sums = [
        F.expr(f"{sql_type}(greatest(sum({name}), 0)) AS {name}")
        for name, (_, _, sql_type) in _COUNTERS.items()
    ]
    return (
        contributions.groupBy("uid").agg(*sums).filter(f"ops_{ACTIVE_WINDOW_DAYS} > 0")
    )


def compute_activity_counters(operations: DataFrame, run_day: date) -> DataFrame:
    """Count operations and active days per viewer and window. Any viewer in the result is an *active viewer*."""
    increment_exprs = [
        f"if({since_days_ago('day', run_day, days)}, {increment}, 0) AS {name}"
        for name, (days, increment, _) in _COUNTERS.items()
    ]
    return _sum_counters(
        operations.filter(
            in_last_n_days("day", run_day, ACTIVE_WINDOW_DAYS)
        ).selectExpr("uid", *increment_exprs)
    )


def get_window_boundary_days(run_day: date) -> list[date]:
    """Return the day that enters all windows on ``run_day``, followed by the day that drops out of each."""
    return [days_before(run_day, days + 1) for days in (0, *OPERATION_HORIZONS)]


def update_activity_counters(
    previous_counters: DataFrame, operations: DataFrame, run_day: date
) -> DataFrame:
    """Incrementally update the previous day's counters to ``run_day``.

    Only five days of ``operations`` are read: the day that enters the windows and the day that drops out of each.
    """

    def date_literal(days_ago: int) -> str:
        return f"DATE'{days_before(run_day, days_ago)}'"

    boundary_operations = operations.filter(
        F.col("day").isin(get_window_boundary_days(run_day))
    )
    delta_exprs = [
        f"CASE day WHEN {date_literal(1)} THEN {increment} WHEN {date_literal(days + 1)} THEN -{increment} ELSE 0 END AS {name}"
        for name, (days, increment, _) in _COUNTERS.items()
    ]
    return _sum_counters(
        previous_counters.unionByName(
            boundary_operations.selectExpr("uid", *delta_exprs)
        )
    )
