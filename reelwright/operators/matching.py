"""Matching of two tables on progressively less specific join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cascade_match(
    df: DataFrame,
    targets: DataFrame,
    target_id: str,
    key_levels: Sequence[Sequence[str]],
) -> DataFrame:
    """Add ``partner`` and a 1-based ``match_level`` from the first key set in ``key_levels`` that matches a target.

    If several targets match, the smallest id is used. Targets are deduplicated per join key before each join, so
    even a key that is heavily skewed on both sides yields one row per input row. Unmatched rows are dropped.
    """
    matched = df
    for level, keys in enumerate(key_levels, 1):
        min_target_ids = targets.groupBy(*keys).agg(
            F.min(target_id).alias(f"_partner_{level}")
        )
        matched = matched.join(min_target_ids, list(keys), "left")
    levels = range(1, len(key_levels) + 1)
    return matched.selectExpr(
        *df.columns,
        f"coalesce({', '.join(f'_partner_{level}' for level in levels)}) AS partner",
        f"CASE {' '.join(f'WHEN _partner_{level} IS NOT NULL THEN {level}' for level in levels)} END AS match_level",
    ).filter("partner IS NOT NULL")
