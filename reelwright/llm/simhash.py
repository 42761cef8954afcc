"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints follow Charikar (2002). The search follows Manku et al. (2007): when split into ``b`` bit blocks, two
fingerprints within Hamming distance ``k`` match on at least ``b - k``, so they share the bucket keyed by those blocks.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.components import connected_components, union_find
from reelwright.llm.text import map_texts
from reelwright.operators.frames import (
    row_hash,
    repartition_by_keys,
    union_all,
    unique_column_name,
)
from reelwright.operators.joins import salted_join
from reelwright.operators.ranking import first_per_key
from reelwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def _fingerprint(text: str, shingle_words: int) -> bytes:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint, by bitwise majority over the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` forms a single shingle; null texts and texts without words hash to zero.
    """

    def compute_fingerprints(texts: Sequence[str]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(text, "bigint", compute_fingerprints)


def _refine_masks(mask: int, num_blocks: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into blocks and extend the mask with each combination of all but ``max_distance``."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    block_masks = [sum(free_bits[block::num_blocks]) for block in range(num_blocks)]
    extensions = {
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    }
    return sorted(
        mask | int.from_bytes(bits.to_bytes(8, "big"), "big", signed=True)
        for bits in extensions
    )


def _iter_candidate_buckets(
    fingerprints_df: DataFrame, max_distance: int, num_blocks: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate buckets, each a ``members`` array of at most ``max_bucket_size`` fingerprints.

    Every pair within ``max_distance`` shares a bucket. Oversized buckets are split recursively by applying the
    pigeonhole principle to the unmasked bits. This terminates because each round leaves fewer free bits, and
    ``n`` free bits allow only ``2**n`` fingerprints.
    """
    pending_df, masks = fingerprints_df.withColumn("mask", F.lit(0).cast("bigint")), [0]
    while masks:
        refinements = {
            str(mask): _refine_masks(mask, num_blocks, max_distance) for mask in masks
        }
        refined_masks = F.from_json(
            F.lit(json.dumps(refinements)), "map<string, array<bigint>>"
        )[F.col("mask").cast("string")]
        keyed_df = repartition_by_keys(pending_df, "fingerprint").select(
            "fingerprint", F.explode(refined_masks).alias("mask")
        )
        keyed_df = keyed_df.withColumn("bits", F.expr("fingerprint & mask"))
        oversized_df = materialize(
            keyed_df.groupBy("mask", "bits")
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        # The collect is bounded: the set of possible masks depends only on the parameters, not on the data.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            flagged_df = materialize(
                salted_join(
                    keyed_df, oversized_df, ["mask", "bits"], ["fingerprint"], "left"
                )
            )
            keyed_df = flagged_df.filter("count IS NULL")
            pending_df = flagged_df.filter("count IS NOT NULL").distinct()
        # Nearly all buckets are singletons, so map-side aggregation would not reduce the shuffle.
        grouped = keyed_df.repartition("mask", "bits").groupBy("mask", "bits")
        buckets_df = grouped.agg(F.collect_list("fingerprint").alias("members"))
        yield buckets_df.filter("size(members) > 1").select("members")
        num_blocks = max_distance + 1


def _emit_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within buckets and emit one edge per non-root member instead of all pairs."""
    for batch in batches:
        members = pc.list_flatten(batch["members"]).to_numpy()
        bucket_ids = np.append(pc.list_parent_indices(batch["members"]).to_numpy(), -1)
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))
        left = np.arange(len(members))
        offset = 1
        while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
            matches = left[
                np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            roots = union_find(roots, node_ids[matches], node_ids[matches + offset])
            offset += 1
        is_non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {
                "one": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )


def hamming_components(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    blocks: int = 6,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``root``, the smallest fingerprint in its connected component.

    ``blocks`` and ``bucket_size`` affect only performance. More blocks produce more, sparser buckets; six give
    twenty tables of about four billion buckets each.
    """
    if not 0 <= max_distance < blocks <= 64 or bucket_size < 1 << max_distance:
        raise ValueError(
            "blocks must exceed max_distance, and bucket_size must be at least 2**max_distance"
        )
    fingerprints_df = materialize(df.select("fingerprint").distinct())
    buckets_df = union_all(
        _iter_candidate_buckets(fingerprints_df, max_distance, blocks, bucket_size)
    )
    edges_df = buckets_df.mapInArrow(
        partial(_emit_spanning_edges, max_distance=max_distance),
        "one bigint, other bigint",
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    return fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _assign_representatives(
    df: DataFrame, key_col: str, max_distance: int
) -> DataFrame:
    """Map each ``fingerprint`` of a materialized DataFrame to ``leader``, the smallest key in its component."""
    min_keys_df = df.groupBy("fingerprint").agg(F.min(key_col).alias("first"))
    components_df = materialize(
        hamming_components(df, max_distance, max_distance + 3).join(
            min_keys_df, "fingerprint"
        )
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    return salted_join(
        components_df, representatives_df, ["root"], ["fingerprint"]
    ).select("fingerprint", "leader")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the component's smallest id) for each (doc_id, text) row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits; texts without words
    get no special treatment. Fingerprints are deduplicated before the search and no text is shuffled. Duplicate
    rows are preserved, and component_id is null only if all ids in the component are null. Other columns are
    ignored, and empty input gives empty output.
    """
    fingerprints_df = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    components_df = salted_join(
        fingerprints_df,
        _assign_representatives(fingerprints_df, "doc_id", max_distance),
        ["fingerprint"],
        ["doc_id"],
    )
    return components_df.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest doc_id, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    key_col = unique_column_name("_key", documents)
    key_struct = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Cast to nullable fields to match the materialized key, so the join below can reuse the window's shuffle.
    keyed_df = documents.withColumn(
        key_col,
        key_struct.cast("struct<nameless boolean, doc_id bigint, text_hash bigint>"),
    )
    fingerprints_df = materialize(
        keyed_df.select(key_col, simhash("text", shingle_words).alias("fingerprint"))
    )
    representatives_df = (
        _assign_representatives(fingerprints_df, key_col, max_distance)
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    deduplicated_df = first_per_key(
        keyed_df, [key_col], [row_hash(documents.drop("text"))]
    )
    return deduplicated_df.join(representatives_df, key_col).drop(key_col)
