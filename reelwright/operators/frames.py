"""Small structural helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide, case-insensitively, with any column of ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of ``df``, including map columns and those with special characters in their names."""
    columns = (
        (F.col("`" + name.replace("`", "``") + "`"), dtype) for name, dtype in df.dtypes
    )
    return F.xxhash64(
        *(F.to_json(column) if "map<" in dtype else column for column, dtype in columns)
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all tasks before a step that greatly increases the row count.

    Adaptive query execution coalesces partitions by input size, so it would run such a step on very few tasks.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys)


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], split_by: str
) -> DataFrame:
    """Range-partition rows for writing, so small output partitions get one file and large ones span several tasks."""
    return df.repartitionByRange(
        get_task_count(df.sparkSession), *partition_cols, split_by
    )
