"""Event-time helpers and an output journal for streams that use Spark's state store.

A stream's watermark (``clock``) is its maximum event time minus the allowed lateness. Spark evicts state by the
watermark, but silently drops late rows and does not expose the watermark to sinks. These streams therefore emit
their input rows alongside their results, and ``StreamJournal`` recomputes the same watermark from those rows.
"""

import json
from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelwright.operators.frames import union_with_label
from reelwright.sources import files
from reelwright.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_scratch,
)
from reelwright.sources.store import Store, Version
from reelwright.streaming.feed import Feed, default_checkpoint

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# The initial watermark is 1970. Shifting event times forward by 2,000 years keeps earlier dates from starting out late.
_EVENT_TIME_OFFSET = timedelta(days=730_485)
# Unless this is disabled, the watermark Spark uses to filter late rows lags the eviction watermark by one batch.
_GLOBAL_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
_ARRIVAL = "arrival"


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_to_micros(timestamp_sql: str) -> Column:
    """Convert a ``timestamp_ntz`` expression to epoch microseconds."""
    return F.expr(f"({timestamp_sql} - {_EPOCH}) div INTERVAL 1 MICROSECOND")


def micros_to_timestamp(micros_sql: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, {micros_sql}, {_EPOCH})")


def with_event_time(
    df: DataFrame, time_column: str, name: str, lateness: timedelta
) -> DataFrame:
    """Add the watermarked column ``name`` at a fixed offset from ``time_column``, regardless of session time zone."""
    event_time = F.timestamp_micros(
        timestamp_to_micros(time_column) + timedelta_to_micros(_EVENT_TIME_OFFSET)
    )
    return df.withColumn(name, event_time).withWatermark(
        name, f"{timedelta_to_micros(lateness)} microseconds"
    )


class StreamProgress(NamedTuple):
    """The progress of a stream after a micro-batch.

    Attributes:
        batch: Zero-based index of the last batch that contained messages.
        latest: Maximum event time so far, in microseconds, for each input that has received rows.
        clock: Watermark in microseconds, or None until every input has received a row.
    """

    batch: int = -1
    latest: Mapping[str, int] = {}
    clock: int | None = None


# Takes a batch's non-empty DataFrames by stream name and the previous progress; returns the rows to append by table.
BatchFinalizer = Callable[
    [dict[str, DataFrame], StreamProgress], Mapping[str, DataFrame]
]


class StreamJournal:
    """Append-only output tables of a stateful stream. Each batch's rows and progress commit atomically, exactly once.

    The tables are scoped to the stream's checkpoint: a new checkpoint starts with new state and new tables.
    """

    def __init__(self, store: Store, name: str, checkpoint: str | None = None):
        self.spark = store.spark
        self.store = store
        self.name = name
        self.checkpoint = checkpoint or default_checkpoint(store, name)

    def follow(
        self,
        feed: Feed,
        streams: Mapping[str, DataFrame],
        time_columns: Mapping[str, str],
        lateness: timedelta,
        finalize_batch: BatchFinalizer,
    ) -> None:
        """Run ``streams`` as one query. ``time_columns`` maps those that advance the watermark to their time column."""
        columns = {name: df.columns for name, df in streams.items()}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            prev_progress = (
                _read_progress(self.store.latest(self._entry(batch_id - 1)))
                if batch_id
                else StreamProgress()
            )
            with short_lived_scratch(self.spark):
                # Even a replayed batch must be computed, or Spark would not update its state.
                staged_df, max_times = self._store(
                    batch_df, [*streams, _ARRIVAL], time_columns
                )
                if self.store.find(self._entry(batch_id)):
                    return
                stream_dfs = {
                    name: staged_df.filter(F.col("stream") == name).select(
                        *columns[name]
                    )
                    for name in streams
                }
                tables = finalize_batch(
                    {name: df for name, df in stream_dfs.items() if name in max_times},
                    prev_progress,
                )
                self._append(
                    batch_id,
                    tables,
                    _advance_progress(prev_progress, max_times, time_columns, lateness),
                )

        combined_df = union_with_label(
            {**streams, _ARRIVAL: feed.messages.select()}, "stream"
        )
        feed.run(
            combined_df.writeStream.foreachBatch(process_batch), _GLOBAL_WATERMARK_CONF
        )

    def read(self, table: str, schema: str) -> DataFrame:
        """Read all committed rows of ``table`` with the DDL ``schema``."""
        paths = (f"{entry.data}/table={table}" for entry in self._entries())
        return self.spark.read.schema(schema).parquet(
            *(path for path in paths if files.exists(self.spark, path))
        )

    def history(self) -> list[StreamProgress]:
        return [_read_progress(entry) for entry in self._entries()]

    def state(
        self, schema: str, transform: Callable[[DataFrame], DataFrame], **options: str
    ) -> DataFrame:
        """Read the current state store contents and apply ``transform``, which must produce the DDL ``schema``."""
        if not files.list_directory(self.spark, f"{self.checkpoint}/commits"):
            return self.spark.read.schema(schema).parquet()
        return materialize(
            transform(
                self.spark.read.format("statestore")
                .options(**options)
                .load(self.checkpoint)
            )
        )

    def _folder(self) -> str:
        query_id = json.loads(
            files.read_text(self.spark, f"{self.checkpoint}/metadata")
        )["id"]
        return f"live/{self.name}/{query_id}"

    def _entry(self, batch_id: int) -> str:
        return f"{self._folder()}/{batch_id:010d}"

    def _entries(self) -> list[Version]:
        folder = self._folder()
        versions = (
            self.store.find(f"{folder}/{entry}")
            for entry in files.list_directory(self.spark, self.store.path(folder))
        )
        return [entry for entry in versions if entry]

    def _store(
        self,
        batch_df: DataFrame,
        stream_names: list[str],
        time_columns: Mapping[str, str],
    ) -> tuple[DataFrame, dict]:
        """Materialize the batch and return it with each non-empty stream's maximum event time (0 if it has none)."""
        event_times = {
            name: (
                timestamp_to_micros(time_columns[name])
                if name in time_columns
                else F.lit(0)
            )
            for name in stream_names
        }
        metrics = (
            F.max(F.when(F.col("stream") == name, event_time)).alias(name)
            for name, event_time in event_times.items()
        )
        observation = Observation()
        staging_dir = new_scratch_path(self.spark)
        batch_df.observe(observation, *metrics).filter(
            F.col("stream") != _ARRIVAL
        ).write.parquet(staging_dir)
        staged_df = self.spark.read.schema(batch_df.schema).parquet(staging_dir)
        return staged_df, {
            name: max_time
            for name, max_time in observation.get.items()
            if max_time is not None
        }

    def _append(
        self, batch_id: int, tables: Mapping[str, DataFrame], progress: StreamProgress
    ) -> None:
        with self.store.new_version(self._entry(batch_id), progress=progress) as folder:
            if tables:
                union_with_label(tables, "table").write.partitionBy("table").parquet(
                    folder
                )
            else:
                files.ensure_directory(self.spark, folder)


def _read_progress(entry: Version) -> StreamProgress:
    return StreamProgress(*entry.manifest["progress"])


def _advance_progress(
    prev_progress: StreamProgress,
    max_times: Mapping[str, int],
    time_columns: Mapping[str, str],
    lateness: timedelta,
) -> StreamProgress:
    updated_times = {
        name: max(max_times[name], prev_progress.latest.get(name, max_times[name]))
        for name in time_columns.keys() & max_times.keys()
    }
    latest = {**prev_progress.latest, **updated_times}
    watermark = (
        min(latest.values()) - timedelta_to_micros(lateness)
        if time_columns and len(latest) == len(time_columns)
        else None
    )
    return StreamProgress(
        prev_progress.batch + (_ARRIVAL in max_times), latest, watermark
    )
