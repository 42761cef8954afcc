"""Daily snapshots of the activity counters, updated incrementally across versions of the total scores."""

from datetime import date

from pyspark.sql import DataFrame

from reelwright.functions.dates import days_before
from reelwright.jobs import datasets
from reelwright.jobs.run import Run
from reelwright.jobs.warehouse import MonthlyRollup, format_day_tag
from reelwright.plans.behaviour import activity
from reelwright.sources import files
from reelwright.sources.scratch import materialize


class ActivityStateStore:
    """Reads and writes one state snapshot per run date.

    A title is counted on the date of its latest interaction, so rewatching it removes an operation from a past date.
    A snapshot built from older totals is therefore corrected on read, by recomputing only the viewers whose rows
    may have changed: those with newly arrived scores, or with a title whose catalogue merge mapping has changed.
    """

    def __init__(self, run: Run):
        self.run = run
        self.totals, self.programs = run.gather(
            datasets.total_scores, datasets.current_programs
        )
        totals_version, programs_version = map(
            run.store.latest, ("total_scores", "current_programs")
        )
        self.basis = {
            "totals": totals_version.label,
            "totals_day": totals_version.manifest["run_day"],
            "programs": programs_version.data,
            "journal": MonthlyRollup(run).position(),
            "revision": run.settings.revision,
        }
        self._corrections: dict[str, tuple[DataFrame, DataFrame]] = {}

    def write(self, day: date, counters: DataFrame) -> DataFrame:
        return self.run.store.publish(
            f"activity_state/{format_day_tag(day)}", counters, basis=self.basis
        )

    def read(self, day: date) -> DataFrame | None:
        """Return a run date's counters, corrected to the current totals, or None if they must be recomputed."""
        version = self.run.store.find(f"activity_state/{format_day_tag(day)}")
        lineage = version and version.manifest.get("basis")
        if not lineage or not self._can_carry(lineage):
            return None
        snapshot = self.run.store.load(version)
        if lineage["totals"] == self.basis["totals"]:
            return snapshot
        if lineage["totals"] not in self._corrections:
            viewers = materialize(self._changed_viewers(lineage))
            operations = materialize(
                activity.count_daily_operations(
                    self.totals.join(viewers, "uid", "left_semi")
                )
            )
            self._corrections[lineage["totals"]] = viewers, operations
        viewers, operations = self._corrections[lineage["totals"]]
        return snapshot.join(viewers, "uid", "left_anti").unionByName(
            activity.compute_activity_counters(operations, day)
        )

    @staticmethod
    def _first_unsure_day(lineage: dict) -> date:
        return days_before(date.fromisoformat(lineage["totals_day"]), 1)

    def _can_carry(self, lineage: dict) -> bool:
        """Check that a snapshot is reusable: same revision, its catalogue still exists, and no counted day was reloaded."""
        return (
            lineage["revision"] == self.basis["revision"]
            and files.exists(self.run.spark, lineage["programs"])
            and MonthlyRollup(self.run).earliest_reload(lineage["journal"])
            > format_day_tag(self._first_unsure_day(lineage))
        )

    def _changed_viewers(self, lineage: dict) -> DataFrame:
        scored_viewers = datasets.daily_scores(
            self.run, self._first_unsure_day(lineage)
        ).select("uid")
        if lineage["programs"] == self.basis["programs"]:
            return scored_viewers.distinct()
        old_programs = self.run.spark.read.parquet(lineage["programs"]).selectExpr(
            "sid", "title_id AS former"
        )
        id_pairs = old_programs.join(self.programs, "sid", "full").selectExpr(
            "nvl(former, sid) AS a", "nvl(title_id, sid) AS b"
        )
        remapped_titles = id_pairs.filter("a != b").selectExpr(
            "explode(array(a, b)) AS title_id"
        )
        return scored_viewers.union(
            self.totals.join(remapped_titles, "title_id", "left_semi").select("uid")
        ).distinct()
