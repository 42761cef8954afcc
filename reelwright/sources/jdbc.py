"""Partitioned JDBC reads and full-table overwrites for the content system's database."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame


def range_predicates(ranges: DataFrame, partition_column: str) -> list[str]:
    """Build one SQL predicate per row of ``compute_equal_count_ranges``, which returns at most 1,001 rows.

    The ranges are contiguous and the first and last are unbounded, so rows inserted after the ranges
    were computed are still read exactly once.
    """
    boundaries = sorted(row.low for row in ranges.select("low").collect())[1:]
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{partition_column} >= {low} AND {partition_column} < {high}"
        for low, high in pairwise(boundaries)
    ]
    return [
        f"{partition_column} < {boundaries[0]} OR {partition_column} IS NULL",
        *inner_predicates,
        f"{partition_column} >= {boundaries[-1]}",
    ]


def read_by_ranges(
    ranges: DataFrame,
    url: str,
    table: str,
    partition_column: str,
    properties: Mapping[str, str],
) -> DataFrame:
    """Read a table with one partition per range, keeping tasks balanced even if its numeric keys are skewed."""
    predicates = range_predicates(ranges, partition_column)
    return ranges.sparkSession.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties)
    )


def replace_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str]
) -> None:
    """Truncate and reload a table, preserving its schema and indexes."""
    df.write.option("truncate", "true").jdbc(
        url, table, mode="overwrite", properties=dict(properties)
    )
