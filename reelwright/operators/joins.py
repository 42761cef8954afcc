"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.frames import get_task_count, unique_column_name


def shuffled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, keys, how)`` as a sort-merge join, so that neither side is broadcast.

    Spark estimates the size of exploded data from its input, and of stored data from its compressed files, so it
    may broadcast a side that is hundreds of times larger than estimated once in driver memory.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Run ``left.join(right, keys, how)``, salting ``left`` by ``salt_by`` to spread each key across all tasks.

    Rows of ``right`` are replicated only for the salts that occur with their key, so a rare key costs one copy
    and a hot key one per task. ``how`` must be inner, left, left_semi or left_anti. The keys and ``salt_by`` of
    ``left`` are read twice, so it should be a plain scan or a materialized result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    salt_col = unique_column_name("_salt", left, right)
    salted = left.withColumn(
        salt_col, F.pmod(F.xxhash64(*salt_by), F.lit(get_task_count(left.sparkSession)))
    )
    replicated = salted.select(*keys, salt_col).distinct().join(right, list(keys))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)
