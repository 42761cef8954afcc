"""Map program IDs between the live catalogue and its staging copy, which has drifted out of sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.matching import cascade_match
from reelwright.operators.ranking import first_per_key

SID_LENGTH = 12
MATCH_LEVELS = (
    ("sid", "title", "content_type"),
    ("title", "content_type"),
    ("content_type",),
)


def _normalize_for_matching(programs: DataFrame, type_col: str) -> DataFrame:
    trimmed = programs.selectExpr(
        "sid", "trim(title) AS title", f"trim({type_col}) AS content_type"
    )
    return trimmed.filter(f"length(sid) = {SID_LENGTH} AND content_type != ''")


def prepare_live_programs(current_programs: DataFrame) -> DataFrame:
    """Return the live films, series and clips, normalized for matching. Episodes are not mapped."""
    return _normalize_for_matching(
        current_programs.filter("video_type != 2"), "content_type"
    )


def prepare_staging_programs(other_programs: DataFrame) -> DataFrame:
    latest_programs = first_per_key(
        other_programs.filter("origin = 'staging'"), ["sid"], [F.desc("row_id")]
    )
    return _normalize_for_matching(latest_programs, "program_type")


def map_ids(source: DataFrame, target: DataFrame) -> DataFrame:
    """Map each source sid to a target sid: an exact match, else one with the same title and type, else the same type.

    The last fallback keeps lists computed in one environment playable in the other, even if they are not relevant.
    """
    matched = cascade_match(source, target, "sid", MATCH_LEVELS)
    return matched.selectExpr(
        "sid AS from_sid", "partner AS to_sid", "content_type", "match_level"
    )
