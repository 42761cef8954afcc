"""Date arithmetic relative to the run date, and SQL date filters that support predicate pushdown."""

from datetime import date, timedelta


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def month_end(day: date) -> date:
    next_month = day.replace(day=28) + timedelta(days=4)
    return next_month - timedelta(days=next_month.day)


def since_days_ago(column: str, run_day: date, days: int) -> str:
    """Build a predicate for dates or timestamps on or after ``run_day`` minus ``days``, with no upper bound."""
    return f"{column} >= DATE'{days_before(run_day, days)}'"


def before(column: str, run_day: date, days: int = 0) -> str:
    """Build a predicate for dates or timestamps before the start of ``run_day`` minus ``days``."""
    return f"{column} < DATE'{days_before(run_day, days)}'"


def in_last_n_days(column: str, run_day: date, days: int) -> str:
    """Build a predicate for dates or timestamps within the ``days`` full days before ``run_day``."""
    return f"({since_days_ago(column, run_day, days)} AND {before(column, run_day)})"


def in_date_range(column: str, start_date: date | None, end_date: date | None) -> str:
    """Build a predicate for dates from ``start_date`` to ``end_date``, inclusive; None means unbounded."""
    bounds = [
        f"{column} {op} DATE'{day}'"
        for op, day in ((">=", start_date), ("<=", end_date))
        if day
    ]
    return f"({' AND '.join(bounds) or 'true'})"
