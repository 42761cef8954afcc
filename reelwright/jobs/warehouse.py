"""Day-partitioned warehouse tables for scores and exposures.

``partition_tag`` is a date in yyyyMMdd format. The raw score table also holds monthly rollups under tags such as
M202406, which sort after all day tags and therefore never match a range of days.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.dates import days_before, in_date_range, month_end
from reelwright.jobs.run import Run
from reelwright.plans.behaviour import scores
from reelwright.sources import files
from reelwright.sources.partitioned import Partition, PartitionedTable
from reelwright.sources.scratch import materialize

_TABLE_LAYOUTS = {
    "raw_scores": (
        """uid string, sid string, content_type string, optime timestamp_ntz, score double,
        partition_tag string, score_source string, id_kind int""",
        ("partition_tag", "score_source", "id_kind"),
    ),
    "episode_scores": (
        """uid string, sid string, episode_sid string, episode_index int, content_type string,
        optime timestamp_ntz, score double, partition_tag string""",
        ("partition_tag",),
    ),
    "exposures": (
        "uid string, sid string, biz string, partition_tag string",
        ("biz", "partition_tag"),
    ),
    "arm_devices": (
        "user_id string, run_day date, arm string, partition_tag string",
        ("arm", "partition_tag"),
    ),
}
SCORE_COLUMNS = ("uid", "id_kind", "sid", "content_type", "optime", "score")
_PARTITION_TAG_EXPR = "replace(string(day_p), '-', '') AS partition_tag"


def get_warehouse_table(run: Run, name: str) -> PartitionedTable:
    return PartitionedTable(
        run.spark, run.live_store.path(f"warehouse/{name}"), *_TABLE_LAYOUTS[name]
    )


def format_day_tag(day: date | None) -> str | None:
    return day and f"{day:%Y%m%d}"


def month_tag(day: date | None) -> str | None:
    return day and f"M{day:%Y%m}"


def _get_tag_bounds(first_day: date | None, last_day: date | None) -> tuple[str, str]:
    return (
        format_day_tag(first_day) or "00000000",
        format_day_tag(last_day) or "99999999",
    )


def _is_partition_in_range(
    partition: Partition, start_tag: str, end_tag: str, sources: Sequence[str]
) -> bool:
    return start_tag <= partition["partition_tag"] <= end_tag and (
        not sources or partition["score_source"] in sources
    )


def overwrite_partition_range(
    table: PartitionedTable,
    df: DataFrame,
    start_tag: str | None,
    end_tag: str | None,
    sources: Sequence[str] = (),
) -> None:
    """Overwrite the partitions from ``start_tag`` to ``end_tag`` with ``df``, restricted to ``sources`` if given.

    A missing bound defaults to the min or max tag in ``df``, which preserves history whose logs have expired.
    """
    has_partitions = any(
        _is_partition_in_range(partition, start_tag or "", end_tag or "~", sources)
        for partition in table.partitions()
    )
    if has_partitions and not (start_tag and end_tag):
        df = materialize(df)
        min_tag, max_tag = df.selectExpr(
            "min(partition_tag)", "max(partition_tag)"
        ).first()
        start_tag, end_tag = start_tag or min_tag, end_tag or max_tag
    table.load(
        df,
        lambda partition: bool(start_tag and end_tag)
        and _is_partition_in_range(partition, start_tag, end_tag, sources),
    )


@dataclass(frozen=True)
class DayPartitions:
    """The daily partitions that one job owns in a table. A bound of None makes a date range open-ended.

    ``compute`` returns the job's rows for a SQL predicate on ``day_p``. In the raw score table, which several
    jobs share, ``sources`` lists the job's score sources.
    """

    run: Run
    table: PartitionedTable
    compute: Callable[[str], DataFrame]
    sources: Sequence[str] = ()

    def load(self, first_day: date | None = None, last_day: date | None = None) -> None:
        """Compute the date range from the logs and overwrite its partitions."""
        if self.sources:
            MonthlyRollup(self.run).note_reload(first_day, last_day)
        df = self.compute(in_date_range("day_p", first_day, last_day)).selectExpr(
            "*", _PARTITION_TAG_EXPR
        )
        overwrite_partition_range(
            self.table,
            df,
            format_day_tag(first_day),
            format_day_tag(last_day),
            self.sources,
        )
        files.write_text(self.run.spark, f"{self._loads}/{uuid.uuid4().hex}", "")

    def load_missing(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> None:
        """Backfill the days in the range that have no partition yet."""
        missing_df = self._unstored(
            first_day, last_day, self._stored_days(first_day, last_day)
        )
        self.table.load(
            missing_df.selectExpr("*", _PARTITION_TAG_EXPR), lambda _: False
        )

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the stored rows with a ``day_p`` column, pruning partitions outside the date range."""
        df = self.table.read()
        df = df.filter(
            df["partition_tag"].between(*_get_tag_bounds(first_day, last_day))
        )
        if self.sources:
            df = df.filter(df["score_source"].isin(*self.sources))
        return df.selectExpr(
            "try_to_date(partition_tag, 'yyyyMMdd') AS day_p", "*"
        ).drop("partition_tag")

    def rows(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Return rows up to the run's log cutoff, reading stored partitions and computing other days from the logs."""
        self.run.depend_on(f"stored:{self._loads}")
        last_day = min(
            filter(None, (last_day, self.run.setting("last_log_day"))), default=None
        )
        stored_days = self._stored_days(first_day, last_day)
        missing_df = self._unstored(first_day, last_day, stored_days)
        return (
            missing_df.unionByName(self.read(first_day, last_day))
            if stored_days
            else missing_df
        )

    @property
    def _loads(self) -> str:
        """Directory where each load writes a marker file, invalidating results built from the previous data."""
        return f"{self.table.path}_loads"

    def _stored_days(self, first_day: date | None, last_day: date | None) -> list[date]:
        start_tag, end_tag = _get_tag_bounds(first_day, last_day)
        tags = {
            part["partition_tag"]
            for part in self.table.partitions()
            if _is_partition_in_range(part, start_tag, end_tag, self.sources)
        }
        return [datetime.strptime(tag, "%Y%m%d").date() for tag in sorted(tags)]

    def _unstored(
        self, first_day: date | None, last_day: date | None, stored_days: Sequence[date]
    ) -> DataFrame:
        date_literals = ", ".join(f"DATE'{day}'" for day in stored_days)
        return self.compute(
            in_date_range("day_p", first_day, last_day)
            + (f" AND day_p NOT IN ({date_literals})" if stored_days else "")
        )


def outside_months(month_tags: Sequence[str]) -> Column:
    """Return a predicate that is true when ``day_p`` is in none of the given months."""
    return ~F.expr(scores.MONTH_NUMBER_EXPR).isin([int(tag[1:]) for tag in month_tags])


class MonthlyRollup:
    """The monthly partitions of the raw score table, with a journal of the days they cover.

    The journal is a directory of empty files whose names record, in order, which days were aggregated or reloaded.
    A rollup can substitute for a month's daily rows only if it was computed after both the end of the month and
    the last reload of those days.
    """

    def __init__(self, run: Run):
        self.run = run
        self.table = get_warehouse_table(run, "raw_scores")
        self.journal = run.live_store.path("warehouse/raw_scores_journal")

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the stored rollups from the month of ``first_day`` to the month of ``last_day``."""
        in_range = F.col("partition_tag").between(
            month_tag(first_day) or "M000000", month_tag(last_day) or "M999999"
        )
        return (
            self.table.read()
            .filter(in_range)
            .selectExpr("partition_tag AS month_tag", "score_source", *SCORE_COLUMNS)
        )

    def replace(
        self, daily_df: DataFrame, first_day: date | None, last_day: date | None
    ) -> None:
        """Recompute and overwrite the rollups for the full months from ``first_day`` to ``last_day``."""
        overwrite_partition_range(
            self.table,
            self._summed(daily_df),
            month_tag(first_day),
            month_tag(last_day),
        )
        self._note_sum(first_day, last_day)

    def replace_all_but(
        self, daily_df: DataFrame, retained_tags: Sequence[str]
    ) -> None:
        """Recompute and overwrite the rollup for every month not in ``retained_tags``."""
        stale_tags = {tag for tag in self._tags() if tag > "M"} - set(retained_tags)
        rollup_df = self._summed(daily_df.filter(outside_months(retained_tags)))
        self.table.load(
            rollup_df, lambda partition: partition["partition_tag"] in stale_tags
        )
        self._note_sum(None, None)

    def note_reload(self, first_day: date | None, last_day: date | None) -> None:
        self._note("reloaded", first_day, last_day)

    def complete(self) -> list[str]:
        """Return the tags of the months whose stored rollup covers all their days and is up to date."""
        tags = self._tags()
        entries = [
            name.split("_")[1:4]
            for name in files.list_directory(self.run.spark, self.journal)
        ]

        def is_complete(month: str) -> bool:
            month_start = datetime.strptime(month, "M%Y%m").date()
            first_day_tag, last_day_tag = _get_tag_bounds(
                month_start, month_end(month_start)
            )
            for event, start_tag, end_tag in reversed(entries):
                if (
                    event == "summed"
                    and start_tag <= first_day_tag
                    and last_day_tag <= end_tag
                ):
                    return True
                if event == "reloaded" and any(
                    max(start_tag, first_day_tag) <= tag <= min(end_tag, last_day_tag)
                    for tag in tags
                ):
                    return False
            return False

        return sorted(tag for tag in tags if tag > "M" and is_complete(tag))

    def position(self) -> int:
        """Return the current journal offset, i.e. the number of entries."""
        return len(files.list_directory(self.run.spark, self.journal))

    def earliest_reload(self, offset: int) -> str:
        """Return the tag of the earliest day reloaded since the given journal offset, or '~' if there is none."""
        entries = (
            name.split("_")[1:3]
            for name in files.list_directory(self.run.spark, self.journal)[offset:]
        )
        return min(
            (start_tag for event, start_tag in entries if event == "reloaded"),
            default="~",
        )

    def _tags(self) -> set[str]:
        return {partition["partition_tag"] for partition in self.table.partitions()}

    @staticmethod
    def _summed(daily_df: DataFrame) -> DataFrame:
        return scores.build_monthly_rollup(daily_df).withColumnRenamed(
            "month_tag", "partition_tag"
        )

    def _note_sum(self, first_day: date | None, last_day: date | None) -> None:
        # Cap the range at yesterday, since rows for the run day and later may still arrive.
        self._note(
            "summed",
            first_day,
            min(filter(None, (last_day, days_before(self.run.day, 1)))),
        )

    def _note(self, event: str, first_day: date | None, last_day: date | None) -> None:
        name = "_".join(
            [
                f"{self.position():010d}",
                event,
                *_get_tag_bounds(first_day, last_day),
                uuid.uuid4().hex,
            ]
        )
        files.write_text(self.run.spark, f"{self.journal}/{name}", "")
