"""Finalize search update windows as the watermark advances, and record late changes separately."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import datasets
from reelwright.jobs.run import Run
from reelwright.operators.frames import union_all
from reelwright.plans.search.entries import has_words, extract_search_words
from reelwright.sources.scratch import materialize
from reelwright.streaming.catalogue_changes import catalogue_changes, spellable
from reelwright.streaming.event_time import (
    StreamJournal,
    StreamProgress,
    micros_to_timestamp,
    timedelta_to_micros,
    timestamp_to_micros,
    with_event_time,
)
from reelwright.streaming.feed import Feed
from reelwright.streaming.search_windows import UPDATE_SET, WINDOW_SECONDS

LATENESS_SECONDS = 600

_WINDOW_MICROS = timedelta_to_micros(timedelta(seconds=WINDOW_SECONDS))
_TITLE_GROUP_COLUMNS = ["window_start", "content_type", "kind", "title", "action"]
_TITLE_COUNTS_SCHEMA = """window_start timestamp_ntz, content_type string, kind string, title string, action string,
    count bigint"""
_KEY_COUNTS_SCHEMA = "window_start timestamp_ntz, search_key string, content_type string, n_added bigint, n_deleted bigint"
_ACTION_BY_COUNT_COLUMN = {"n_added": "add", "n_deleted": "delete", "n_late": "late"}


def windowed_changes(messages: DataFrame) -> DataFrame:
    """Return the changes that have at least one search key, with their ``window_start``."""
    changes = (
        catalogue_changes(messages)
        .filter(has_words())
        .withColumn("time", timestamp_to_micros("msg_time"))
    )
    return changes.withColumn(
        "window_start", micros_to_timestamp(f"time - pmod(time, {_WINDOW_MICROS})")
    ).drop("time")


def count_changes_by_title(changes: DataFrame, lateness: timedelta) -> DataFrame:
    """Count on-time changes per window, title and action. Counts are emitted and evicted when the window closes.

    State is keyed by title rather than search key, since each title has dozens of keys that can be derived from it.
    """
    watermarked_df = with_event_time(changes, "msg_time", "event_time", lateness)
    return (
        watermarked_df.groupBy(
            F.window("event_time", f"{WINDOW_SECONDS} seconds"), *_TITLE_GROUP_COLUMNS
        )
        .count()
        .drop("window")
    )


def count_changes_by_key(run: Run, title_counts: DataFrame) -> DataFrame:
    """Re-aggregate materialized ``count_changes_by_title`` output by search key, with one count column per action."""
    keyed_df = datasets.build_search_keys(
        run,
        spellable(
            run,
            extract_search_words(
                title_counts.withColumn("own", F.struct(*_TITLE_GROUP_COLUMNS))
            ),
        ),
        ["own"],
    )
    agg_exprs = (
        F.expr(f"sum(if(action = '{action}', count, 0)) AS {name}")
        for name, action in _ACTION_BY_COUNT_COLUMN.items()
    )
    return keyed_df.groupBy(*UPDATE_SET).agg(*agg_exprs)


def _is_window_closed(watermark: Column | int | None) -> Column:
    return timestamp_to_micros("window_start") + _WINDOW_MICROS <= F.lit(watermark)


def _build_window_report(run: Run, journal: StreamJournal) -> DataFrame:
    """Combine closed windows, open windows and late changes, adding the batch after which each window closed."""
    open_counts = journal.state(
        _TITLE_COUNTS_SCHEMA,
        lambda state: state.select("key.*", "value.count").drop("window"),
    )
    late_counts = (
        journal.read("late_changes", _TITLE_COUNTS_SCHEMA)
        .withColumn("action", F.lit("late"))
        .groupBy(*_TITLE_GROUP_COLUMNS)
        .count()
    )
    open_and_late_counts = count_changes_by_key(
        run, materialize(open_counts.unionByName(late_counts))
    )
    all_windows = union_all(
        [journal.read("closed_windows", _KEY_COUNTS_SCHEMA), open_and_late_counts]
    ).groupBy(*UPDATE_SET)
    counts = all_windows.agg(
        *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in _ACTION_BY_COUNT_COLUMN)
    )
    # Pair each distinct watermark with the earliest batch that reached it.
    watermark_history = sorted(
        {
            progress.clock: progress.batch
            for progress in reversed(journal.history())
            if progress.clock is not None
        }.items()
    )
    watermarks, batches = (
        F.expr(f"array({', '.join(f'{pair[i]}L' for pair in watermark_history)})")
        for i in (0, 1)
    )
    closing_index = F.size(
        F.filter(watermarks, lambda watermark: ~_is_window_closed(watermark))
    )
    return counts.withColumn("closed_after", F.get(batches, closing_index).cast("int"))


def search_window_closing_stream(
    spark: SparkSession,
    tables: str,
    source: DataFrame | str | None = None,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    checkpoint: str | None = None,
    **settings,
) -> DataFrame:
    """Count catalogue changes per three-minute tumbling window and search key, finalizing windows by watermark.

    The watermark is the latest change time minus ``lateness_seconds``. Once it reaches a window's end, the window's
    counts are appended to ``closed_windows`` and its state is evicted. Changes for that window in later batches
    are appended to ``late_changes``. Returns all windows with ``n_added``, ``n_deleted``, ``n_late`` and
    ``closed_after``, the batch after which the window closed (null if still open).
    """
    run = Run(spark, tables, **settings)
    lateness = timedelta(seconds=lateness_seconds)
    feed = Feed(run, "window_closing", source, interval, checkpoint)
    journal = StreamJournal(run.store, "window_closing", checkpoint)
    changes = windowed_changes(feed.messages)

    def finalize_batch(
        batch: dict[str, DataFrame], before: StreamProgress
    ) -> dict[str, DataFrame]:
        outputs = {}
        if "closed" in batch:
            outputs["closed_windows"] = count_changes_by_key(run, batch["closed"]).drop(
                "n_late"
            )
        if "changes" in batch:
            outputs["late_changes"] = batch["changes"].filter(
                _is_window_closed(before.clock)
            )
        return outputs

    streams = {"closed": count_changes_by_title(changes, lateness), "changes": changes}
    journal.follow(feed, streams, {"changes": "msg_time"}, lateness, finalize_batch)
    return _build_window_report(run, journal)
