"""Multi-hop key lookups from many blocks to many shards, without creating a row for every (block, shard) pair.

Each block sends its keys to a bounded number of coarse shards. There, requests from the same number of blocks are
merged, deduplicating shared keys, and repartitioned into finer shards. This repeats until a single task sees all
requests for its keys. Responses follow the same route in reverse. Each hop shuffles a fixed number of rows per
block, and each task holds about one block of data, even for a hot key that occurs in every block.
"""

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.llm.arrays import encode_varint_lists, decode_varint_lists
from reelwright.sources.scratch import materialize

# Takes requests, a block id and a shard count. Returns that block's merged requests sorted by shard, the offsets
# delimiting each input request's keys, and the index of each input key among the merged keys.
MergeFn = Callable[[pa.Table, int, int], tuple[pa.Table, np.ndarray, np.ndarray]]


def plan_fanouts(n_blocks: int, max_fanout: int) -> list[int]:
    """Return the fan-out of each hop, using the fewest hops that end with at least one shard per block."""
    n_hops = next(n for n in count(1) if max_fanout**n >= n_blocks)
    return [next(fanout for fanout in count(1) if fanout**n_hops >= n_blocks)] * n_hops


def route_requests(
    requests: DataFrame,
    fanouts: Sequence[int],
    merge_fn: MergeFn,
    lookup_fn: Callable[[DataFrame], DataFrame],
    n_parent_shards: int = 1,
) -> DataFrame:
    """Route each request row (``block``, ``shard`` and keys) through the hops and return its response.

    A key's shard is its hash modulo ``n_parent_shards * fanouts[0]``. ``lookup_fn`` serves the final hop's requests,
    returning rows of block, shard and varint-encoded lists with one value per key.
    """
    if len(fanouts) == 1:
        return lookup_fn(requests)
    n_shards = n_parent_shards * fanouts[0]
    grouped_requests = (
        materialize(requests)
        .selectExpr("*", f"block div {fanouts[0]} AS group")
        .groupBy("group", "shard")
    )

    def merge_group(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        return merge_fn(rows, rows["group"][0].as_py(), n_shards * fanouts[1])

    def forward_requests(rows: pa.Table) -> pa.Table:
        return merge_group(rows)[0]

    def scatter_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        _, offsets, key_indices = merge_group(rows)
        payload = responses.sort_by("shard").drop_columns(["block", "shard", "coarser"])
        columns = {
            name: encode_varint_lists(
                offsets, decode_varint_lists(payload[name])[1][key_indices]
            )
            for name in payload.column_names
        }
        return pa.table({"block": rows["block"], "shard": rows["shard"], **columns})

    responses = route_requests(
        grouped_requests.applyInArrow(forward_requests, requests.schema),
        fanouts[1:],
        merge_fn,
        lookup_fn,
        n_shards,
    )
    grouped_responses = responses.selectExpr(
        "*", f"shard % {n_shards} AS coarser"
    ).groupBy("block", "coarser")
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        scatter_responses, responses.schema
    )
