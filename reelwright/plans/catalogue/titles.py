"""Programs and titles.

A *sid* identifies one program from one source. Copies of the same content from several sources share a virtual
sid. Recommendations use that canonical *title_id*, so a viewer is never recommended duplicate content.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_LONG_FORM, LONG_FORM_TYPES
from reelwright.operators.ranking import first_per_key

PREFERRED_SOURCE = "src_a"


def current_programs(programs_df: DataFrame) -> DataFrame:
    """Return the current dimension row with the highest surrogate key for each sid, adding ``title_id``."""
    active_df = programs_df.filter("dim_invalid_time IS NULL AND sid IS NOT NULL").drop(
        "dim_invalid_time"
    )
    current_df = first_per_key(active_df, ["sid"], [F.desc("program_sk")])
    return current_df.selectExpr("*", "coalesce(virtual_sid, sid) AS title_id")


def with_title_id(
    df: DataFrame, current_df: DataFrame, sid_col: str = "sid"
) -> DataFrame:
    """Add the ``title_id`` for ``sid_col``, falling back to the sid itself if it is not in the catalogue."""
    mapping_df = current_df.filter("virtual_sid IS NOT NULL").selectExpr(
        f"sid AS {sid_col}", "virtual_sid AS _merged"
    )
    return df.join(mapping_df, sid_col, "left").selectExpr(
        *df.columns, f"coalesce(_merged, {sid_col}) AS title_id"
    )


def expand_to_sids(df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Expand each row to every ``sid`` of its ``title_id``, online or not, because players query by source sid."""
    return df.join(current_df.select("sid", "title_id"), "title_id").select(
        "sid", *df.columns
    )


def eligible_programs(
    current_df: DataFrame,
    content_types: Sequence[str] | None = None,
    paid_only: bool = False,
    source: str | None = None,
    risk_flag: int | None = None,
) -> DataFrame:
    """Return recommendable programs, optionally filtered by content type, paid supply, source or risk flag."""
    eligible_df = current_df.filter(
        f"""status = 1 AND feature_type = 1 AND title IS NOT NULL AND {IS_LONG_FORM}
        AND video_type = if(content_type = 'movie', 0, 1) AND (content_type != 'kids' OR episode_count > 0)"""
    )
    if content_types is not None:
        eligible_df = eligible_df.filter(F.col("content_type").isin(*content_types))
    if paid_only:
        eligible_df = eligible_df.filter("supply_type = 'vip'")
    if source is not None:
        eligible_df = eligible_df.filter(F.col("copyright_code") == source)
    if risk_flag is not None:
        eligible_df = eligible_df.filter(F.expr("coalesce(risk_flag, 0)") == risk_flag)
    return eligible_df


def valid_titles(eligible_df: DataFrame) -> DataFrame:
    """Deduplicate programs to one row per title, prioritizing the preferred source and then the smallest sid."""
    is_other_source = (
        f"NOT coalesce(startswith(copyright_code, '{PREFERRED_SOURCE}'), true)"
    )
    merged_df = eligible_df.groupBy("title_id").agg(
        F.expr(
            f"min(struct({is_other_source}, sid, title, content_type, coalesce(risk_flag, 0) AS risk)) AS best"
        ),
        F.expr("bool_or(supply_type <=> 'vip') AS vip"),
        F.expr("int(count(*)) AS n_sources"),
    )
    return merged_df.select(
        "title_id",
        "best.sid",
        "best.title",
        "best.content_type",
        "best.risk",
        "vip",
        "n_sources",
    )


def get_editor_picks(program_tags_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the distinct ``title_id`` values tagged as editor picks."""
    picks_df = program_tags_df.filter(
        "status = 1 AND tag_name = 'editor_pick' AND sid IS NOT NULL"
    ).select("sid")
    return with_title_id(picks_df, current_df).select("title_id").distinct()


def get_partner_titles(other_programs_df: DataFrame) -> DataFrame:
    """Return ``sid``, ``title`` and ``program_type`` from the latest released row of each long-form partner title."""
    released_df = other_programs_df.filter(
        f"origin = 'partner' AND status = 1 AND sid IS NOT NULL AND title IS NOT NULL AND program_type IN {LONG_FORM_TYPES}"
    )
    return first_per_key(released_df, ["sid"], [F.desc("row_id")]).select(
        "sid", "title", "program_type"
    )
