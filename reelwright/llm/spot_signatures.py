"""Near-duplicate detection on natural-language text using SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A signature is an anchor stopword plus a chain of the content words that follow it. Texts are compared by the
multiset Jaccard similarity of their signatures. Sets of very different sizes cannot be similar, so they are
partitioned by length. Candidates come only from the same or adjacent partitions, matched on their rarest signatures.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    sizes_to_offsets,
    mix,
    parent_indices,
    positions_in_runs,
)
from reelwright.llm.components import connected_components, contract_edges
from reelwright.llm.text import map_texts, extract_words
from reelwright.operators.joins import salted_join
from reelwright.operators.ranking import top_n
from reelwright.sources.scratch import materialize

# Stopwords: articles, auxiliaries and the most common linking words in English, German, French and Spanish.
COMMON_WORDS = """
    a an the is are was were be has have and of to in that for with
    der die das den dem des ein eine ist sind war hat und von zu mit
    le la les un une du est sont et de que dans pour
    el los las una es son y en del por con para
"""
_MAX_PIVOTS = 512
# Hot signature detection: sample one in N sets, minimum count in the sample, maximum signatures to broadcast.
_PROBE_ONE_IN = 64
_CROWDED_FROM = 16
_MOST_CROWDED = 200_000


@dataclass(frozen=True)
class SpotSignatureSettings:
    """Settings for signature extraction.

    A chain takes every ``distance``-th content word, up to ``chain_length`` words, and is truncated at the end
    of the text. The first word and any word more than ``max_gap`` past the last stopword are also anchors, so
    that lists and text in other languages still produce signatures.
    """

    common_words: str = COMMON_WORDS
    chain_length: int = 3
    distance: int = 1
    max_gap: int = 16

    def signatures(self, texts: Sequence[str]) -> pa.ListArray:
        words = extract_words(texts)
        word_text_ids = parent_indices(words.bounds)
        is_stopword = pd.Index(words.hashes).isin(
            extract_words([self.common_words]).hashes
        )
        is_anchor = is_stopword | (np.diff(word_text_ids, prepend=-1) != 0)
        anchors = np.flatnonzero(
            is_anchor | (positions_in_runs(is_anchor) > self.max_gap)
        )
        chain_hashes = words.hashes[anchors]
        chain_text_ids = word_text_ids[anchors]
        # Append a sentinel content word, belonging to no text, to terminate the last text's chains.
        content_hashes = np.append(words.hashes[~is_stopword], np.uint64(0))
        content_text_ids = np.append(word_text_ids[~is_stopword], -1)
        content_idx = np.cumsum(~is_stopword)[anchors] - 1
        for _ in range(self.chain_length):
            content_idx = np.minimum(
                content_idx + self.distance, len(content_hashes) - 1
            )
            chain_hashes = chain_hashes * HASH_MULTIPLIER + content_hashes[
                content_idx
            ] * (content_text_ids[content_idx] == chain_text_ids)

        wordless_text_ids = [
            i for i in np.flatnonzero(np.diff(words.bounds) == 0) if texts[i]
        ]
        fallback_hashes = np.array(
            [xxhash.xxh64_intdigest(texts[i].encode()) for i in wordless_text_ids],
            np.uint64,
        )
        chain_hashes = np.append(chain_hashes, fallback_hashes)
        chain_text_ids = np.append(chain_text_ids, np.array(wordless_text_ids, int))
        order = np.lexsort((chain_hashes, chain_text_ids))
        chain_hashes = chain_hashes[order]
        chain_text_ids = chain_text_ids[order]
        # Numbering each occurrence turns the multiset into a set while preserving Jaccard similarity.
        occurrence_idx = positions_in_runs(
            (chain_hashes != np.roll(chain_hashes, 1))
            | (np.diff(chain_text_ids, prepend=-1) != 0)
        )
        signature_hashes = mix(
            chain_hashes * HASH_MULTIPLIER + occurrence_idx.astype(np.uint64)
        )
        return to_list_array(
            sizes_to_offsets(np.bincount(chain_text_ids, minlength=len(texts))),
            signature_hashes.view(np.int64),
        )


def spot_signatures(
    text: Column | str, settings: SpotSignatureSettings = SpotSignatureSettings()
) -> Column:
    """Return the full text's signatures as an array of distinct hashes; equal multisets give equal arrays.

    Case, whitespace and punctuation are ignored. A null or empty text has no signatures, and any other text
    without words has a single signature derived from its entire content.
    """
    return map_texts(text, "array<bigint>", settings.signatures)


def signature_digest(signatures: Column | str) -> Column:
    """Return a 32-character hex digest of a signature set."""
    return F.format_string(
        "%016x%016x", F.xxhash64(signatures), F.xxhash64(F.lit(1), signatures)
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the exact Jaccard similarity of two signature sets, or 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return F.when(total_size == 0, 1.0).otherwise(
        F.round(total_size / F.size(F.array_union(left, right)) - 1, 12)
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a geometrically widening partition, so similar sets are at most one partition apart."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (1e-9 - math.log(threshold)))


def _passes_size_filter(
    left_size: Column, right_size: Column, threshold: float
) -> Column:
    within_one_partition = (
        F.abs(
            length_partition(left_size, threshold)
            - length_partition(right_size, threshold)
        )
        <= 1
    )
    return within_one_partition & (
        F.least(left_size, right_size)
        >= threshold * F.greatest(left_size, right_size) - 1e-9
    )


def meets_jaccard_threshold(
    left: Column | str, right: Column | str, threshold: float = 0.8
) -> Column:
    """Check whether two sets meet the Jaccard threshold, skipping the comparison if their sizes rule it out."""
    sizes_compatible = _passes_size_filter(F.size(left), F.size(right), threshold)
    return F.when(sizes_compatible, jaccard(left, right) >= threshold).otherwise(False)


def _explode_signatures(sets_df: DataFrame) -> DataFrame:
    return sets_df.select("set_id", F.explode("signatures").alias("signature"))


def _find_hot_signatures(sets_df: DataFrame) -> DataFrame:
    """Return a bounded number of signatures too frequent for a single task, each with an estimated ``count``.

    Estimates are sufficient: counts only order the signatures, and any order yields the same matches.
    """
    sample_counts_df = (
        _explode_signatures(sets_df.where(F.xxhash64("set_id") % _PROBE_ONE_IN == 0))
        .groupBy("signature")
        .count()
    )
    hot_df = (
        sample_counts_df.where(F.col("count") >= _CROWDED_FROM)
        .orderBy(F.desc("count"), "signature")
        .limit(_MOST_CROWDED)
    )
    return materialize(hot_df.withColumn("count", F.col("count") * _PROBE_ONE_IN))


def _select_candidate_sets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return sets with enough shared signatures to have a match, listing those in ``shared``, most frequent first.

    Each signature is shuffled at most once to check whether another set contains it. Hot signatures are already
    known to be shared and skip that shuffle, so no task receives a hot key.
    """
    exploded_df = _explode_signatures(sets_df).join(
        F.broadcast(_find_hot_signatures(sets_df)), "signature", "left"
    )
    counted_df = exploded_df.where("count IS NULL").withColumn(
        "count", F.count("*").over(Window.partitionBy("signature"))
    )
    shared_df = counted_df.where("count > 1").unionByName(
        exploded_df.where("count IS NOT NULL")
    )
    # A set's rows are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    sorted_signatures = F.sort_array(
        F.collect_list(F.struct("count", "signature")), asc=False
    )["signature"]
    aggregated_df = (
        shared_df.repartition("set_id")
        .groupBy("set_id")
        .agg(sorted_signatures.alias("shared"))
    )
    with_size_df = aggregated_df.join(sets_df.select("set_id", "size"), "set_id")
    return with_size_df.where(F.size("shared") >= threshold * F.col("size") - 1e-6)


def _postings(contenders: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index by length partition, in which any two similar sets share a ``bucket``.

    This is prefix filtering: two sets are paired on their rarest shared signature, so their overlap is bounded
    by the signatures from that position on. A set is indexed, in its own partition and the next, under each
    signature where that bound still allows a match; ``reach`` is the largest set size it could match there. A
    text with enough original content is therefore never indexed under boilerplate.
    """
    exploded_df = contenders.select(
        "set_id", "size", F.posexplode("shared").alias("n_commoner", "signature")
    )
    size = F.col("size")
    max_overlap = F.col("n_commoner") + 1
    max_match_size = F.floor(max_overlap * (1 + 1 / threshold) - size + 1e-6)
    buckets = F.array(
        *(
            F.xxhash64("signature", length_partition(size, threshold) + offset)
            for offset in (0, 1)
        )
    )
    return exploded_df.where(max_overlap >= threshold * size - 1e-6).select(
        F.explode(buckets).alias("bucket"),
        "set_id",
        "size",
        max_match_size.alias("reach"),
        F.col("set_id").alias("root"),
    )


def _filter_unresolved_postings(postings_df: DataFrame) -> DataFrame:
    """Filter materialized postings to those whose bucket has another component and a compatible set size."""
    bucket_stats_df = postings_df.groupBy("bucket").agg(
        F.expr("min(root) <> max(root) AS mixed"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    joined_df = salted_join(
        postings_df, bucket_stats_df.where("mixed"), ["bucket"], ["set_id"]
    )
    return joined_df.where("reach >= smallest AND size <= farthest").select(
        *postings_df.columns
    )


def _verified(pairs: DataFrame, contenders: DataFrame, threshold: float) -> DataFrame:
    """Filter materialized (``set_id``, ``pivot``) pairs to those that meet the Jaccard threshold."""
    pair_sets_df = salted_join(pairs, contenders, ["set_id"], ["pivot"])
    pivots_df = contenders.selectExpr(
        "set_id AS pivot", "size AS pivot_size", "shared AS pivot_shared"
    )
    overlap = F.size(F.array_intersect("shared", "pivot_shared"))
    total_size = F.col("size") + F.col("pivot_size")
    joined_df = salted_join(pair_sets_df, pivots_df, ["pivot"], ["set_id"])
    return joined_df.where(
        overlap * (1 + threshold) >= threshold * total_size - 1e-6
    ).select("set_id", "pivot")


def _find_component_roots(contenders: DataFrame, threshold: float) -> DataFrame:
    """Map each non-root ``set_id`` to ``root``, the smallest id in its connected component of similar sets.

    Each iteration compares a few pivots per bucket with the members of other components, then removes those
    pivots. A bucket is resolved once all its members are in one component, so a large group of near-duplicates
    costs a few comparisons per member instead of all pairs, without missing any edge between components.
    """
    roots_df = contenders.selectExpr("set_id", "set_id AS root").limit(0)
    postings_df = materialize(_postings(contenders, threshold))
    n_pivots = 1
    while True:
        unresolved_df = materialize(_filter_unresolved_postings(postings_df))
        if unresolved_df.isEmpty():
            return roots_df
        # Pick pivots from small components first: once they are removed, a large one needs no comparisons.
        component_sizes_df = unresolved_df.groupBy("bucket", "root").count()
        with_counts_df = salted_join(
            unresolved_df, component_sizes_df, ["bucket", "root"], ["set_id"]
        )
        selected_df = top_n(
            with_counts_df, ["bucket"], ["count", "size", "set_id"], n_pivots
        )
        pivot_exprs = (f"{name} AS pivot_{name}" for name in ("size", "reach", "root"))
        pivots_df = materialize(
            selected_df.selectExpr("bucket", "set_id AS pivot", *pivot_exprs)
        )
        cross_component_df = salted_join(
            unresolved_df, pivots_df, ["bucket"], ["set_id"]
        ).where("root <> pivot_root")
        pairs_df = cross_component_df.where(
            "size <= pivot_reach AND pivot_size <= reach"
        ).select("set_id", "pivot")
        edges_df = materialize(
            _verified(materialize(pairs_df.distinct()), contenders, threshold)
        )
        if not edges_df.isEmpty():
            roots_df = connected_components(
                contract_edges(roots_df.union(edges_df))
            ).withColumnRenamed("node", "set_id")

        processed_df = pivots_df.selectExpr("bucket", "pivot AS set_id")
        remaining_df = (
            unresolved_df.join(processed_df, ["bucket", "set_id"], "left_anti")
            .drop("root")
            .join(roots_df, "set_id", "left")
        )
        postings_df = materialize(
            remaining_df.withColumn("root", F.coalesce("root", "set_id"))
        )
        n_pivots = min(8 * n_pivots, _MAX_PIVOTS)


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    settings: SpotSignatureSettings = SpotSignatureSettings(),
) -> DataFrame:
    """Return doc_id and class_id (the smallest id in its connected component) for each (doc_id, text) row.

    Documents with identical signatures, such as all null and empty texts, are deduplicated before the search.
    Duplicate rows are preserved in the output, and class_id is null only if all ids in the component are null.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    signatures_df = documents.select(
        "doc_id", spot_signatures("text", settings).alias("signatures")
    )
    derived_cols = {
        "digest": signature_digest("signatures"),
        "size": F.size("signatures"),
    }
    # Materialize the generated ids before use so that a task retry cannot change them.
    sets_df = materialize(
        signatures_df.withColumns(
            {**derived_cols, "set_id": F.monotonically_increasing_id()}
        )
    )
    distinct_sets_df = materialize(
        sets_df.groupBy("digest").agg(
            F.min("set_id").alias("set_id"), F.min("doc_id").alias("first")
        )
    )
    candidates_df = materialize(
        _select_candidate_sets(
            sets_df.join(distinct_sets_df, "set_id", "left_semi"), threshold
        )
    )
    components_df = distinct_sets_df.join(
        _find_component_roots(candidates_df, threshold), "set_id", "left"
    )
    components_df = materialize(
        components_df.selectExpr("digest", "first", "coalesce(root, set_id) AS root")
    )
    classes_df = salted_join(
        components_df,
        components_df.groupBy("root").agg(F.min("first").alias("class_id")),
        ["root"],
        ["digest"],
    )
    return salted_join(sets_df, classes_df, ["digest"], ["set_id"]).select(
        "doc_id", "class_id"
    )
