"""Emit serving-store removals for home documents whose TTL has expired. Viewing activity extends the TTL."""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelwright.jobs import datasets
from reelwright.jobs.run import Run
from reelwright.kernels.lifetimes import update_ttl_state
from reelwright.operators.frames import union_all
from reelwright.sources import documents
from reelwright.sources.tables import require_columns
from reelwright.streaming.event_time import (
    StreamJournal,
    StreamProgress,
    micros_to_timestamp,
    timedelta_to_micros,
    timestamp_to_micros,
)
from reelwright.streaming.feed import Feed
from reelwright.streaming.list_refresh import (
    REFRESHED_KEEP_DAYS,
    paid_watches,
    refreshing_watches,
)
from reelwright.streaming.play_events import play_events

TTL_SECONDS = REFRESHED_KEEP_DAYS * 86_400
LATENESS_SECONDS = 600

_DOCUMENT_SCHEMA = "uid string, written_at timestamp_ntz"
_STATE_SCHEMA = "written bigint, n_refreshes bigint"
_OUTPUT_SCHEMA = "uid string, expires_at timestamp_ntz, n_refreshes bigint"
# The largest Spark timestamp, in epoch milliseconds.
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def detect_expired_documents(
    refreshes: DataFrame,
    initial_documents: DataFrame,
    ttl: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Emit each document as it expires, given streams of refreshes (uid, msg_time) and documents (uid, written_at).

    The state holds two numbers per live document. An event-time timeout expires it even if its user is inactive.
    """
    # Watermarks have millisecond precision, so encode each microsecond as a millisecond to keep them exact.
    scaled_time = F.timestamp_millis(
        F.expr(f"least(greatest(time, 0), {_MAX_TIMESTAMP_MS})")
    )
    refresh_events = refreshes.select(
        "uid",
        timestamp_to_micros("msg_time").alias("time"),
        F.lit(False).alias("creates"),
    )
    refresh_events = refresh_events.withColumn("clock", scaled_time).withWatermark(
        "clock", f"{timedelta_to_micros(lateness)} milliseconds"
    )
    create_events = initial_documents.select(
        "uid",
        timestamp_to_micros("written_at").alias("time"),
        F.lit(True).alias("creates"),
    )
    # Late refreshes must still be processed, and Spark never drops a row whose event time is null.
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("clock", metadata=refresh_events.schema["clock"].metadata)
    )
    events = (
        refresh_events.drop("clock")
        .unionByName(create_events)
        .select("*", null_event_time)
    )
    ttl_micros = timedelta_to_micros(ttl)

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return update_ttl_state(key, batches, state, ttl_micros)

    timeout = GroupStateTimeout.EventTimeTimeout
    return events.groupBy("uid").applyInPandasWithState(
        update_state, f"uid string, {_STATE_SCHEMA}", _STATE_SCHEMA, "append", timeout
    )


def _initial_documents_stream(
    run: Run, feed: Feed, initial_documents: DataFrame | str | None
) -> DataFrame:
    """Stream all initial documents in the first micro-batch. A resumed job reuses its original snapshot."""
    snapshot_dir = f"{feed.checkpoint}/starting_documents"
    if not feed.has_begun():
        if initial_documents is None:
            uid_sql = f"substring(doc_key, {len(documents.HOME_PREFIX) + 1}) AS uid"
            initial_documents = (
                run.served("home").read().selectExpr(uid_sql, "written_at")
            )
        df = (
            initial_documents
            if isinstance(initial_documents, DataFrame)
            else run.stored(initial_documents)
        )
        require_columns(df, _DOCUMENT_SCHEMA, "starting documents").dropna().write.mode(
            "append"
        ).parquet(snapshot_dir)
    return run.spark.readStream.schema(_DOCUMENT_SCHEMA).parquet(snapshot_dir)


def document_removal_stream(
    spark: SparkSession,
    tables: str,
    source: DataFrame | str | None = None,
    starting: DataFrame | str | None = None,
    lifetime_seconds: int = TTL_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    checkpoint: str | None = None,
    **settings,
) -> DataFrame:
    """Append one row to ``removals`` for each home document whose TTL expires. Paid watches extend the TTL.

    ``starting`` is a DataFrame or stored table name with columns ``uid`` and ``written_at``, and defaults to the
    served home pages. A watch that would refresh the paid module resets the TTL of a document that is still
    stored, unless it precedes the last write or follows the expiry. The watermark is the time of the latest such
    watch minus ``lateness_seconds``. A document is removed permanently once the watermark reaches its expiry.

    Returns each document's ``expires_at``, ``n_refreshes`` and ``removed_after``, the batch after which it was
    removed (null if still live). The catalogue and the paid lists are read as of job start.
    """
    run = Run(spark, tables, **settings)
    ttl = timedelta(seconds=lifetime_seconds)
    lateness = timedelta(seconds=lateness_seconds)
    programs, similar_lists, panel_devices = run.gather(
        datasets.current_programs, datasets.similar_mix_vip, datasets.panel_devices
    )
    feed = Feed(run, "document_removal", source, interval, checkpoint)
    paid_events = paid_watches(play_events(feed.messages))
    refreshes = refreshing_watches(
        paid_events, programs, similar_lists.where("size(items) > 0"), panel_devices
    )

    def select_output_columns(state_df: DataFrame) -> DataFrame:
        return state_df.select(
            "uid",
            micros_to_timestamp(f"written + {timedelta_to_micros(ttl)}").alias(
                "expires_at"
            ),
            "n_refreshes",
        )

    def finalize_batch(
        batch: dict[str, DataFrame], before: StreamProgress
    ) -> dict[str, DataFrame]:
        removal_columns = {
            "removed_after": F.lit(before.batch),
            "doc_key": documents.add_prefix(documents.HOME_PREFIX, "uid"),
        }
        return (
            {
                "removals": select_output_columns(batch["lapsed"]).withColumns(
                    removal_columns
                )
            }
            if batch
            else {}
        )

    journal = StreamJournal(run.store, "document_removal", checkpoint)
    expired_df = detect_expired_documents(
        refreshes, _initial_documents_stream(run, feed, starting), ttl, lateness
    )
    journal.follow(feed, {"lapsed": expired_df}, {}, lateness, finalize_batch)
    live_df = journal.state(
        _OUTPUT_SCHEMA,
        lambda state: select_output_columns(
            state.select("key.uid", "value.groupState.*")
        ),
    )
    return union_all(
        [journal.read("removals", f"{_OUTPUT_SCHEMA}, removed_after int"), live_df]
    )
