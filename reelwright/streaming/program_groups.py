"""Join program updates to the source-group announcements that follow them within an hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.payloads import json_object, strict_timestamp
from reelwright.jobs.run import Run
from reelwright.sources.periods import PeriodFolders, PeriodResults, periods_of
from reelwright.streaming.catalogue_changes import sort_catalogue_messages
from reelwright.streaming.feed import Feed

_UPDATE_SCHEMA = "msg_offset bigint, sid string, update_time timestamp_ntz"
_GROUP_SCHEMA = "group_offset bigint, virtual_sid string"


def program_updates(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``msg_offset``, ``sid``, ``update_time`` and ``extra_columns`` from valid long-form program messages."""
    changes = sort_catalogue_messages(messages.filter("topic = 'program'"))
    long_program_changes = changes.filter("outcome = 'kept' AND kind = 'long'")
    return long_program_changes.selectExpr(
        "msg_offset", "entry_id AS sid", "update_time", *extra_columns
    )


def group_announcements(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode announcements into one row per ``member`` sid, with ``group_offset``, ``virtual_sid`` and ``group_time``.

    ``extra_columns`` may reference the parsed ``body``.
    """
    payload_schema = "virtualSid string, updateTime string, contents array<string>"
    members_sql = "array_distinct(transform(body.contents, member -> from_json(member, 'sid string').sid))"
    parsed_df = messages.filter("topic = 'virtual'").select(
        "msg_offset", json_object("payload", payload_schema).alias("body")
    )
    announcements = parsed_df.select(
        F.expr("msg_offset AS group_offset"),
        F.expr("body.virtualSid AS virtual_sid"),
        strict_timestamp("body.updateTime").alias("group_time"),
        F.expr(f"{members_sql} AS member"),
        *extra_columns,
    )
    return announcements.withColumn("member", F.explode("member")).dropna()


def _epoch_hour_sql(column: str) -> str:
    return f"24L * unix_date(date({column})) + hour({column})"


def join_within_hour(
    updates: DataFrame, announcements: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each update to the announcements for its sid from the update time to one hour later, inclusive.

    The join key includes the hour bucket, which reduces skew from frequently updated sids.
    """
    left = updates.selectExpr("*", f"{_epoch_hour_sql('update_time')} AS hour")
    group_hour_sql = _epoch_hour_sql("group_time")
    right = announcements.selectExpr(
        "*", f"explode(array({group_hour_sql}, {group_hour_sql} - 1)) AS update_hour"
    )
    join_condition = "sid = member AND hour = update_hour AND group_time BETWEEN update_time AND update_time + INTERVAL 1 HOUR"
    return left.join(right, F.expr(join_condition), how).drop(
        "hour", "update_hour", "member", "group_time"
    )


def program_group_stream_join(
    spark: SparkSession,
    tables: str,
    source: DataFrame | str | None = None,
    interval: str | None = None,
    checkpoint: str | None = None,
    **settings,
) -> DataFrame:
    """Incrementally maintain a left join of program updates to their announcements.

    Unlike in a watermarked join, an update is visible immediately and is rejoined whenever a match arrives.
    All three tables are partitioned by hour, and a batch touches only the partitions that its messages can affect.
    """
    run = Run(spark, tables, **settings)
    updates = PeriodFolders(
        spark, run.store.path("live/program_updates"), _UPDATE_SCHEMA
    )
    announcements = PeriodFolders(
        spark,
        run.store.path("live/group_announcements"),
        f"{_GROUP_SCHEMA}, group_time timestamp_ntz, member string",
    )
    join_results = PeriodResults(
        spark,
        run.store.path("live/program_groups"),
        f"{_UPDATE_SCHEMA}, {_GROUP_SCHEMA}",
    )

    def merge_batch(messages: DataFrame) -> None:
        new_updates = program_updates(messages).withColumn(
            "period", F.expr(_epoch_hour_sql("update_time"))
        )
        new_announcements = group_announcements(messages).withColumn(
            "period", F.expr(_epoch_hour_sql("group_time"))
        )
        updates.append(new_updates)
        announcements.append(new_announcements)
        affected_hours = periods_of(new_updates) | {
            hour - offset for hour in periods_of(new_announcements) for offset in (0, 1)
        }
        candidates = announcements.read(
            {hour + offset for hour in affected_hours for offset in (0, 1)}
        )
        join_results.replace(
            affected_hours,
            join_within_hour(
                updates.read(affected_hours).distinct(),
                candidates.drop("period").distinct(),
            ),
        )

    feed = Feed(run, "program_groups", source, interval, checkpoint)
    feed.merge(feed.messages.filter("topic IN ('program', 'virtual')"), merge_batch)
    return join_results.read()
