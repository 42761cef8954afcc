"""Ranking and top-N operators that tolerate heavily skewed keys.

Every ``order_by`` should end with a tie-breaker column, so that results are deterministic across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelwright.operators.frames import unique_column_name
from reelwright.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Up to this limit Spark truncates each group before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
_MAP_SIDE_LIMIT = 1000
_NUM_SALTS = 256


def rank_short_lists(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per key. Use only on groups of bounded size; otherwise see ``number_rows``."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based rank, or the global top ``n`` if ``keys`` is empty.

    A partial top-N runs first, so no task receives all rows of a hot key.
    """
    if n > _MAP_SIDE_LIMIT:
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), _NUM_SALTS)
        ).repartition(*keys, "_salt")
        ranked_by_salt = rank_short_lists(salted, [*keys, "_salt"], order_by, "_place")
        df = ranked_by_salt.filter(f"_place <= {n}").select(*df.columns)
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    return rank_short_lists(df, keys, order_by, rank_col).filter(f"{rank_col} <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    rank_col = unique_column_name("_first", df)
    return top_n(df, keys, order_by, 1, rank_col).drop(rank_col)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    rank_col: str = "rank",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per key, for groups of any size; ``total`` names an optional group size column.

    Rows are range-partitioned by the keys and sort order, which spreads a large group over many tasks, and
    materialized with their position in the partition. The window that computes each group's offset from
    earlier partitions processes only one count per key and partition.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    partition_counts = indexed.groupBy(*keys, "_part").agg(
        F.expr("min(_id) AS _start"), F.expr("count(*) AS _rows")
    )
    offsets = partition_counts.selectExpr(
        *(f"{key} AS _key_{key}" for key in keys),
        "_part AS _piece",
        f"sum(_rows) OVER ({partition_clause} ORDER BY _part) - _rows - _start + 1 AS _shift",
        f"sum(_rows) OVER ({partition_clause}) AS _total",
    )
    if not keys:
        # Safe to broadcast: one row per partition.
        offsets = F.broadcast(offsets)
    join_condition = " AND ".join(
        ["_part = _piece", *(f"{key} <=> _key_{key}" for key in keys)]
    )
    new_columns = [
        f"_id + _shift AS {rank_col}",
        *([f"_total AS {total}"] if total else []),
    ]
    return indexed.join(offsets, F.expr(join_condition)).selectExpr(
        *df.columns, *new_columns
    )


def add_running_totals(
    df: DataFrame, order_by: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, excluding the current row, for each named integer expression in ``amounts``.

    Rows are range-partitioned and materialized. Each partition is summed independently, so the global window
    processes only one total per partition.
    """
    partition_col = unique_column_name("_part", df)
    offsets_col = unique_column_name("_starts", df)
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )

    def sum_preceding(amount: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partition_totals = partitioned.groupBy(partition_col).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_totals = F.struct(
        *(
            sum_preceding(F.col(name), Window.orderBy(partition_col)).alias(name)
            for name in amounts
        )
    )
    partition_window = Window.partitionBy(partition_col).orderBy(*order_by)
    running_totals = {
        name: F.col(offsets_col)[name] + sum_preceding(amount, partition_window)
        for name, amount in amounts.items()
    }
    # Safe to broadcast: one row per partition.
    offsets = F.broadcast(
        partition_totals.select(partition_col, preceding_totals.alias(offsets_col))
    )
    return (
        partitioned.join(offsets, partition_col)
        .withColumns(running_totals)
        .drop(partition_col, offsets_col)
    )
