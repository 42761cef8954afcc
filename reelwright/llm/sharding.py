"""Shard data along a Hilbert curve so that a filter on any of several columns can skip most files.

Each dimension is quantised by rank, which spreads skewed values evenly and works for both strings and numbers.
Rows are sorted by the Hilbert index of their cell and then split into contiguous shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelwright.operators.frames import row_hash, unique_column_name
from reelwright.operators.ranking import add_running_totals
from reelwright.sources.scratch import materialize

_MAX_BITS = 16


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point. ``cells`` has one row per dimension, with values below ``2**bits``.

    This is a vectorised version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_bits)
            axis ^= swap_bits
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> level) & 1
    # The interleaved bits form a Gray code; decode it to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        index ^= index >> shift
    return index


def _to_comparable(df: DataFrame, dimension: str) -> tuple[str, Column]:
    """Cast a dimension to double if numeric and to string otherwise; return the type name and the cast column."""
    dtype = (
        "double" if isinstance(df.schema[dimension].dataType, NumericType) else "string"
    )
    return dtype, F.col(dimension).cast(dtype)


def _compute_cell_lower_bounds(
    df: DataFrame, dimensions: Sequence[str], n_rows: int, bits: int
) -> list[tuple]:
    """Return the lower bounds and ids of each dimension's non-empty cells, computed from exact ranks over all rows."""
    dtypes, values = zip(*(_to_comparable(df, dimension) for dimension in dimensions))
    axis_structs = [
        F.struct(
            F.lit(axis).alias("axis"),
            *(
                (value if dtype == axis_dtype else F.lit(None).cast(dtype)).alias(dtype)
                for dtype in ("double", "string")
            ),
        )
        for axis, (axis_dtype, value) in enumerate(zip(dtypes, values))
    ]
    counts = materialize(
        df.select(F.inline(F.array(*axis_structs)))
        .groupBy("axis", "double", "string")
        .count()
    )
    ranked = add_running_totals(
        counts, ["axis", "double", "string"], {"before": F.col("count")}
    )
    mid_rank = (
        F.col("before") - F.col("axis").cast("bigint") * n_rows + F.col("count") / 2
    )
    cells = ranked.filter("double IS NOT NULL OR string IS NOT NULL").groupBy(
        "axis", F.floor(mid_rank / n_rows * (1 << bits)).alias("cell")
    )
    # Safe to collect: at most one row per dimension and cell.
    lower_bounds = sorted(
        cells.agg(
            F.min("double").alias("double"), F.min("string").alias("string")
        ).collect()
    )
    return [
        (
            np.array(
                [row[dtype] for row in lower_bounds if row.axis == axis],
                float if dtype == "double" else object,
            ),
            np.array([0, *(row.cell for row in lower_bounds if row.axis == axis)]),
        )
        for axis, dtype in enumerate(dtypes)
    ]


def _curve_index(
    df: DataFrame, dimensions: Sequence[str], n_rows: int, bits: int
) -> Column:
    lower_bounds = _compute_cell_lower_bounds(df, dimensions, n_rows, bits)

    @F.arrow_udf("bigint")
    def compute_index(*columns: pa.Array) -> pa.Array:
        cells = np.zeros((len(columns), len(columns[0])), np.int64)
        for row, values, (bounds, cell_ids) in zip(cells, columns, lower_bounds):
            non_null = values.drop_null().to_numpy(zero_copy_only=False)
            row[values.is_valid().to_numpy(zero_copy_only=False)] = cell_ids[
                np.searchsorted(bounds, non_null, side="right")
            ]
        return pa.array(hilbert_index(cells, bits))

    return compute_index(
        *(_to_comparable(df, dimension)[1] for dimension in dimensions)
    )


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight_col: str | None = None,
    bits: int = 10,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the gapless zero-based position within the shard.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. If ``weight_col`` names an
    integer column, each shard's total weight instead differs from an equal share by at most the largest row weight.
    Null and negative weights count as 0. Null dimension values map to that dimension's first cell.

    Ties within a cell are broken by a hash of all columns, so even a heavily skewed cell is spread across tasks
    and shards. Duplicate rows get consecutive slots. Existing columns with the three output names are replaced.
    All columns are sorted and materialized, so it is cheaper to shard ids and metadata and join long texts back
    afterwards. Empty input produces empty output.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= _MAX_BITS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"need a shard, and dimensions of 1 to {_MAX_BITS} bits each and at most 63 in all"
        )
    tiebreak_col, rank_col, cum_weight_col, min_rank_col = (
        unique_column_name(name, df) for name in ("_tie", "_rank", "_before", "_first")
    )
    materialized = materialize(
        df.withColumn(
            tiebreak_col, F.struct(row_hash(df), F.monotonically_increasing_id())
        )
    )
    row_weight = (
        F.greatest(F.col(weight_col).cast("bigint"), F.lit(0))
        if weight_col
        else F.lit(1)
    )
    n_rows, total_weight = materialized.agg(F.count("*"), F.sum(row_weight)).first()
    indexed = materialized.withColumn(
        "curve_index", _curve_index(materialized, dimensions, max(n_rows, 1), bits)
    )
    ordered = add_running_totals(
        indexed,
        ["curve_index", tiebreak_col],
        {rank_col: F.lit(1), cum_weight_col: row_weight},
    )

    shard_id = F.expr(
        f"cast({cum_weight_col} AS decimal(38)) * {n_shards} div {total_weight or 1}"
    )
    sharded = materialize(
        ordered.withColumn(
            "shard", F.least(shard_id, F.lit(n_shards - 1)).cast("int")
        ).drop(tiebreak_col)
    )
    # Safe to broadcast: one row per shard.
    min_ranks = F.broadcast(
        sharded.groupBy("shard").agg(F.min(rank_col).alias(min_rank_col))
    )
    with_slots = sharded.join(min_ranks, "shard").withColumn(
        "slot", F.col(rank_col) - F.col(min_rank_col)
    )
    return with_slots.drop(rank_col, cum_weight_col, min_rank_col)


def write_shards(
    sharded: DataFrame, folder: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet to a new folder, partitioned by shard, with each file covering a contiguous range of the curve."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(folder)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's n_rows and per-dimension ``min`` and ``max``, which readers can use for data skipping."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)
