"""Averaging of vectors referenced by a link table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.vectors import mean_vector
from reelwright.operators.joins import shuffled_join
from reelwright.sources.scratch import materialize

_LINKS_PER_BLOCK = 2_000_000


def average_linked_vectors(
    links: DataFrame, key: str, vectors: DataFrame, item: str, size: int
) -> DataFrame:
    """Return the mean ``vector`` (of length ``size``) of each ``key``'s linked items, skipping items without a vector.

    Keys are hash-partitioned into blocks, and each vector is shuffled once per block that references it. A plain join
    would shuffle a vector-sized partial sum for nearly every link.
    """
    links = materialize(links.select(key, item))
    n_blocks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / _LINKS_PER_BLOCK),
    )
    blocked_links = links.selectExpr(
        "*", f"int(pmod(xxhash64({key}), {n_blocks})) AS block"
    )
    # Wrap the key in a struct so that collect_list keeps null keys.
    block_items = blocked_links.groupBy("block", item).agg(
        F.collect_list(F.struct(key)).alias("keys")
    )
    block_vectors = shuffled_join(
        block_items, vectors.select(item, "vector"), [item]
    ).repartitionById(n_blocks, "block")
    linked_vectors = block_vectors.selectExpr("block", "vector", "inline(keys)")
    return (
        linked_vectors.groupBy("block", key)
        .agg(mean_vector("vector", size).alias("vector"))
        .drop("block")
    )
