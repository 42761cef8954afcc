"""Decide which copies of a program to add to or delete from search when one of them changes.

A program update waits up to an hour for announcements of its source group. If the group has an online copy from the
preferred source, search shows only that source; otherwise the update's action applies to every copy in the group.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.payloads import strict_int
from reelwright.jobs.run import Run
from reelwright.operators.frames import union_all, union_with_label
from reelwright.streaming.event_time import (
    StreamJournal,
    StreamProgress,
    timedelta_to_micros,
    timestamp_to_micros,
    with_event_time,
)
from reelwright.streaming.feed import Feed
from reelwright.streaming.program_groups import group_announcements, program_updates

PREFERRED_SOURCE = "src_a"
LATENESS_SECONDS = 3600

_JOIN_WINDOW_MICROS = timedelta_to_micros(timedelta(hours=1))
_COPY_SCHEMA = (
    "sid string, contentType string, title string, status string, copyrightCode string"
)
_CHANGE_SCHEMA = "msg_offset bigint, sid string, action string"
_DECISION_SCHEMA = (
    "msg_offset bigint, group_offset bigint, sid string, action string, reason string"
)


def _parse_group_members(contents_column: str, preferred_source: str) -> Column:
    """Parse a group's valid members into structs of ``sid`` and the ``preferred`` and ``online`` flags."""

    def is_valid(member: Column) -> Column:
        required_fields = (
            member["sid"],
            member["contentType"],
            member["title"],
            strict_int(member["status"]).cast("string"),
        )
        return F.concat(*required_fields).isNotNull()

    def to_member_struct(member: Column) -> Column:
        is_preferred = member["copyrightCode"].eqNullSafe(preferred_source)
        is_online = strict_int(member["status"]) == 1
        return F.struct(
            member["sid"].alias("sid"),
            is_preferred.alias("preferred"),
            is_online.alias("online"),
        )

    return F.transform(
        F.filter(
            F.transform(
                contents_column, lambda member: F.from_json(member, _COPY_SCHEMA)
            ),
            is_valid,
        ),
        to_member_struct,
    )


def join_updates_to_groups(
    updates: DataFrame, groups: DataFrame, lateness: timedelta
) -> DataFrame:
    """Left-join each on-time update to the groups announced for its sid within the following hour.

    Spark keeps a message in state only while an on-time match is possible, then emits unmatched updates with nulls.
    The join key includes the hour bucket, which reduces skew from frequently updated sids.
    """
    left = with_event_time(updates, "update_time", "changed", lateness)
    left = left.withColumn(
        "hour", F.expr(f"unix_micros(changed) div {_JOIN_WINDOW_MICROS}")
    )
    group_hour_sql = f"unix_micros(announced) div {_JOIN_WINDOW_MICROS}"
    right = with_event_time(groups, "group_time", "announced", lateness)
    right = right.withColumn(
        "update_hour", F.expr(f"explode(array({group_hour_sql}, {group_hour_sql} - 1))")
    )
    range_condition = "announced >= changed AND announced <= changed + INTERVAL 1 HOUR"
    joined_df = left.join(
        right,
        F.expr(f"sid = member AND hour = update_hour AND {range_condition}"),
        "left",
    )
    return joined_df.select("msg_offset", "sid", "action", "group_offset", "copies")


def build_standalone_decisions(updates: DataFrame, reason: str) -> DataFrame:
    return updates.selectExpr(
        "msg_offset",
        "bigint(NULL) AS group_offset",
        "sid",
        "action",
        f"'{reason}' AS reason",
    )


def decisions(joined_df: DataFrame) -> DataFrame:
    """Return the ``action`` and ``reason`` for each copy in a matched group. Unmatched updates keep their own action."""
    action_sql = "if(switched, if(copy.preferred, 'add', 'delete'), action)"
    group_decisions = joined_df.selectExpr(
        "*", "exists(copies, copy -> copy.preferred AND copy.online) AS switched"
    ).selectExpr(
        "msg_offset",
        "group_offset",
        f"inline(array_distinct(transform(copies, copy -> struct(copy.sid AS sid, {action_sql} AS action))))",
        "if(switched, 'preferred', 'follows') AS reason",
    )
    return group_decisions.unionByName(
        build_standalone_decisions(joined_df.filter("group_offset IS NULL"), "alone")
    )


def _finalize_batch(
    batch: dict[str, DataFrame], before: StreamProgress
) -> dict[str, DataFrame]:
    decision_dfs, late_by_topic, outputs = [], {}, {}
    if "pairs" in batch:
        decision_dfs.append(decisions(batch["pairs"]))
        outputs["paired_updates"] = (
            batch["pairs"].filter("group_offset IS NOT NULL").select("msg_offset")
        )
    if "updates" in batch:
        late_by_topic["program"] = batch["updates"].filter(
            timestamp_to_micros("update_time") <= F.lit(before.clock)
        )
        decision_dfs.append(
            build_standalone_decisions(late_by_topic["program"], "late")
        )
    if "groups" in batch:
        late_groups = batch["groups"].filter(
            timestamp_to_micros("group_time") <= F.lit(before.clock)
        )
        late_by_topic["virtual"] = late_groups.selectExpr(
            "group_offset AS msg_offset", "member AS sid", "group_time AS update_time"
        )
    if decision_dfs:
        outputs["decisions"] = union_all(decision_dfs)
    if late_by_topic:
        outputs["late_messages"] = union_with_label(late_by_topic, "topic")
    return outputs


def source_switch_stream(
    spark: SparkSession,
    tables: str,
    source: DataFrame | str | None = None,
    preferred: str = PREFERRED_SOURCE,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    checkpoint: str | None = None,
    **settings,
) -> DataFrame:
    """Append to ``decisions`` which copies of a program to add to or delete from search when one of them changes.

    A decision's ``reason`` is 'preferred' or 'follows' if a group matched, 'alone' if none did, and 'late' if the
    update itself arrived too late to join. The watermark is the earlier of the two topics' latest update times minus
    ``lateness_seconds``. Messages at or before the watermark are never joined and are appended to ``late_messages``.
    Returns all decisions, plus the updates still waiting for their first group, reported as 'alone'.
    """
    run = Run(spark, tables, **settings)
    lateness = timedelta(seconds=lateness_seconds)
    feed = Feed(run, "source_switch", source, interval, checkpoint)
    updates = program_updates(feed.messages, "action")
    groups = group_announcements(
        feed.messages, _parse_group_members("body.contents", preferred).alias("copies")
    )
    streams = {
        "pairs": join_updates_to_groups(updates, groups, lateness),
        "updates": updates,
        "groups": groups.drop("copies"),
    }
    journal = StreamJournal(run.store, "source_switch", checkpoint)
    journal.follow(
        feed,
        streams,
        {"updates": "update_time", "groups": "group_time"},
        lateness,
        _finalize_batch,
    )

    buffered_updates = journal.state(
        _CHANGE_SCHEMA, lambda state: state.select("value.*"), joinSide="left"
    )
    unmatched_updates = buffered_updates.join(
        journal.read("paired_updates", "msg_offset bigint"), "msg_offset", "left_anti"
    )
    return journal.read("decisions", _DECISION_SCHEMA).unionByName(
        build_standalone_decisions(unmatched_updates, "alone")
    )
