"""Matrix factorisation for ids of any type."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from reelwright.concurrency import side_by_side
from reelwright.operators.ranking import number_rows
from reelwright.sources.scratch import materialize


def factorize(
    entries: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    *,
    rank: int,
    iterations: int,
    penalty: float,
    confidence: float | None = None,
    seed: int = 0,
    default_blocks: int = 8,
    entries_per_block: tuple[int, int] = (25_000, 5_000_000),
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return (``row_key``, ``factors``) and (``column_key``, ``factors``), keyed by the original ids.

    If ``confidence`` is set, the values are treated as implicit feedback (Hu, Koren and Volinsky, 2008); otherwise
    dot products approximate the values. ALS requires 32-bit ids, so ids are indexed rather than hashed to avoid
    collisions. Each side uses ``default_blocks`` blocks, adjusted to stay within the ``entries_per_block`` range.
    """
    spark = entries.sparkSession
    entries = materialize(entries.select(row_key, column_key, value_col))
    n_entries = entries.count()
    if n_entries == 0:
        return tuple(
            entries.selectExpr(key, "cast(NULL AS array<double>) AS factors")
            for key in (row_key, column_key)
        )

    def build_id_mapping(key: str) -> DataFrame:
        indexed = number_rows(entries.select(key).distinct(), [], [key], "id")
        return materialize(indexed.selectExpr(key, "int(id) AS id"))

    row_ids, column_ids = side_by_side(spark, build_id_mapping, (row_key, column_key))
    ratings = entries.join(row_ids.toDF(row_key, "user"), row_key).join(
        column_ids.toDF(column_key, "item"), column_key
    )
    # ALS initialises factors per block, so for reproducibility the block count must depend on the data, not the cluster.
    min_per_block, max_per_block = entries_per_block
    n_blocks = max(
        math.ceil(n_entries / max_per_block),
        min(math.ceil(n_entries / min_per_block), default_blocks),
    )
    model = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=penalty,
        implicitPrefs=confidence is not None,
        alpha=confidence or 1.0,
        ratingCol=value_col,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=5,
        seed=seed,
    ).fit(ratings)

    def restore_ids(factors: DataFrame, id_mapping: DataFrame, key: str) -> DataFrame:
        return factors.join(id_mapping, "id").selectExpr(
            key, "cast(features AS array<double>) AS factors"
        )

    return restore_ids(model.userFactors, row_ids, row_key), restore_ids(
        model.itemFactors, column_ids, column_key
    )
