"""Find benchmark items inside documents, also where case, punctuation, spacing or a few words differ.

Windows as long as an item slide over each document and get a SimHash of their shingles, weighted by their
letters. A multi-index of Hamming blocks (Norouzi et al., 2012) returns every item of that length whose
fingerprint is within a radius. The exact similarity then decides: the share of the item's shingle weight that
the window holds, with repeats counted.

Windows with too little benchmark material to reach the threshold for any item are skipped before they are
fingerprinted. That bound is exact, so it saves nearly all the work and changes no result.

A window can reach the threshold and still lie outside the radius, as when one long foreign token dominates its
fingerprint. For what the fingerprints leave open, an index of each item's rarest shingles therefore supplies every
window that could do better, so the result is that of comparing all windows with all items.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find_matching_indices,
    parent_indices,
)
from reelwright.llm.text import (
    Shingles,
    Words,
    map_texts,
    build_shingles,
    extract_words,
)
from reelwright.operators.frames import row_hash, union_all, unique_column_name
from reelwright.operators.joins import salted_join
from reelwright.operators.ranking import add_running_totals
from reelwright.sources.scratch import materialize

MATCHES_TYPE = "array<struct<item_id bigint, similarity double, start bigint, end bigint, within_radius boolean>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "within_radius": pa.bool_(),
    }
)
_FINGERPRINT_BLOCKS = 8
_FILTER_BITS = 23
_SHINGLES_PER_BATCH = 1 << 14
# Keeps rounding in the bound from hiding a window that lies exactly on the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchSettings:
    """What counts as a match.

    Every item with a window at or above ``threshold`` is found. Windows whose fingerprint is within ``radius``
    bits of an item's are verified first; the radius changes only a match's ``within_radius``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 23


def weighted_simhash(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row of shingle hashes, the bits that are set in more than half of the row's weight."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8)).reshape(
        *hashes.shape, 64
    )
    votes = np.einsum("ws,wsb->wb", weights, bits)
    return np.packbits(2 * votes > weights.sum(axis=1, keepdims=True)).view(np.uint64)


class HammingIndex:
    """Finds all fingerprints of a group that lie within a radius.

    If 64 bits differ in at most ``radius`` places, one of their eight bytes differs in at most ``radius // 8``.
    Looking up each byte under all such changes therefore misses nothing.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.changes = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // _FINGERPRINT_BLOCKS
        )
        keys = self._keys(fingerprints, groups[:, None]).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.members = order // _FINGERPRINT_BLOCKS

    @staticmethod
    def _keys(fingerprints: np.ndarray, group: np.ndarray | int) -> np.ndarray:
        return (
            group * _FINGERPRINT_BLOCKS + np.arange(_FINGERPRINT_BLOCKS)
        ) << 8 | fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BLOCKS)

    def near(self, fingerprint: np.uint64, group: int) -> np.ndarray:
        """The positions of the group's fingerprints within the radius of this one."""
        probes = self._keys(np.array([fingerprint]), group).T ^ self.changes
        met = self.members[find_matching_indices(self.keys, probes.ravel())[1]]
        return np.unique(
            met[np.bitwise_count(self.fingerprints[met] ^ fingerprint) <= self.radius]
        )


class _ShingledItems:
    """Items that are cut into shingles of the same number of words. An item's size is its shingle count."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        shingle_words: int,
        matching: MatchSettings,
    ):
        self.item_ids = item_ids
        self.shingle_words = shingle_words
        self.matching = matching
        self.items = items = build_shingles(extract_words(texts), shingle_words)
        sizes = np.diff(items.bounds)
        owners = parent_indices(items.bounds)
        self.weights = np.bincount(owners, items.letters, len(texts))
        spans = map(slice, items.bounds[:-1], items.bounds[1:])
        fingerprints = [
            weighted_simhash(items.hashes[None, span], items.letters[None, span])
            for span in spans
        ]
        self.index = HammingIndex(np.concatenate(fingerprints), sizes, matching.radius)

        # The most that each shingle can add to the similarity with any item of each size.
        shares = (
            pd.Series(items.letters / self.weights[owners])
            .groupby([items.hashes, sizes[owners]])
            .max()
        )
        self.known, self.known_sizes = (
            shares.index.get_level_values(level).to_numpy() for level in (0, 1)
        )
        self.known_shares = shares.to_numpy()
        self.maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe_known[items.hashes >> np.uint64(64 - _FILTER_BITS)] = True

        # An item's anchors are its rarest shingles, so many that no window reaches the threshold without one.
        _, codes, counts = np.unique(
            items.hashes, return_inverse=True, return_counts=True
        )
        order = np.lexsort((counts[codes], owners))
        totals = sizes_to_offsets(items.letters[order])
        before = totals[:-1] - totals[items.bounds[owners]]
        anchors = order[
            before <= (1 - matching.threshold + _TOLERANCE) * self.weights[owners]
        ]
        anchors = anchors[np.argsort(items.hashes[anchors])]
        self.sizes = sizes
        self.anchors = items.hashes[anchors]
        self.anchor_items = owners[anchors]

    def _promising_windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Text, item size, window width, and the first shingles of the windows that may reach the threshold."""
        suspects = np.flatnonzero(
            self.maybe_known[shingles.hashes >> np.uint64(64 - _FILTER_BITS)]
        )
        found, entries = find_matching_indices(self.known, shingles.hashes[suspects])
        places = suspects[found]
        sizes = self.known_sizes[entries]
        shares = self.known_shares[entries]
        texts = np.searchsorted(shingles.bounds, places, side="right") - 1
        order = np.lexsort((places, sizes, texts))
        needed = self.matching.threshold - _TOLERANCE
        for hits in np.split(
            order, np.flatnonzero(np.diff(texts[order]) | np.diff(sizes[order])) + 1
        ):
            totals = np.concatenate([[0], np.cumsum(shares[hits])])
            if totals[-1] >= needed:
                text = texts[hits[0]]
                size = sizes[hits[0]]
                at = places[hits]
                first, end = shingles.bounds[text : text + 2]
                width = min(size, end - first)
                starts = np.arange(
                    max(first, at[0] - width + 1), min(at[-1], end - width) + 1
                )
                reach = (
                    totals[np.searchsorted(at, starts + width)]
                    - totals[np.searchsorted(at, starts)]
                )
                if reach.max() >= needed:
                    yield text, size, width, starts[reach >= needed]

    def _candidates(
        self, shingles: Shingles, size: int, width: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Pairs of a window's first shingle and an item of this size within the radius."""
        hashes, letters = (
            sliding_window_view(values, width)
            for values in (shingles.hashes, shingles.letters)
        )
        step = max(1, _SHINGLES_PER_BATCH // width)
        near = cache(lambda own: self.index.near(own, size).tolist())
        for some in np.split(starts, range(step, len(starts), step)):
            for start, fingerprint in zip(
                some.tolist(), weighted_simhash(hashes[some], letters[some])
            ):
                yield from ((start, item) for item in near(fingerprint))

    def _anchored(
        self,
        shingles: Shingles,
        size: int,
        width: int,
        starts: np.ndarray,
        settled: list[int],
    ) -> Iterator[tuple[int, int, float]]:
        """First shingle, item and an upper bound, wherever an item that is not ``settled`` may reach the threshold."""
        hashes = shingles.hashes[starts[0] : starts[-1] + width]
        offsets = starts - starts[0]
        order = np.argsort(hashes)
        ordered = hashes[order]
        items = np.setdiff1d(
            self.anchor_items[
                find_matching_indices(self.anchors, np.unique(ordered))[1]
            ],
            settled,
        )
        for item in items[self.sizes[items] == size].tolist():
            span = slice(*self.items.bounds[item : item + 2])
            own, firsts = np.unique(self.items.hashes[span], return_index=True)
            entries, found = find_matching_indices(ordered, own)
            by_place = np.argsort(order[found])
            at = order[found[by_place]]
            totals = sizes_to_offsets(
                self.items.letters[span][firsts[entries[by_place]]]
            )
            held = (
                totals[np.searchsorted(at, offsets + width)]
                - totals[np.searchsorted(at, offsets)]
            )
            reach = np.minimum(held / self.weights[item], 1)
            yield from (
                (int(starts[n]), item, reach[n])
                for n in np.flatnonzero(reach >= self.matching.threshold)
            )

    def _similarity(self, window: np.ndarray, item: int) -> float:
        span = slice(*self.items.bounds[item : item + 2])
        own = self.items.hashes[span].tolist()
        weight = dict(zip(own, self.items.letters[span].tolist()))
        shared = Counter(own) & Counter(window.tolist())
        return (
            sum(weight[shingle] * times for shingle, times in shared.items())
            / self.weights[item]
        )

    def _best_windows(
        self, shingles: Shingles, size: int, width: int, starts: np.ndarray
    ) -> dict[int, tuple]:
        """For each item that these windows match: the best similarity, minus its first start, and how it was found."""
        best: dict[int, tuple[float, int, bool]] = {}

        def verify(start: int, item: int, reach: float, within_radius: bool) -> None:
            to_beat = best.get(item, (self.matching.threshold, -np.inf))[:2]
            if (reach, -start) > to_beat:
                similarity = self._similarity(
                    shingles.hashes[start : start + width], item
                )
                if (similarity, -start) > to_beat:
                    best[item] = similarity, -start, within_radius

        for start, item in self._candidates(shingles, size, width, starts):
            verify(start, item, 1.0, True)
        # A window with all of an item's shingles has its very fingerprint, so the index has seen every such one.
        whole = [item for item, (similarity, _, _) in best.items() if similarity == 1]
        for start, item, reach in self._anchored(shingles, size, width, starts, whole):
            verify(start, item, reach, False)
        return best

    def matches(self, words: Words) -> Iterator[tuple]:
        """The number of a text and the fields of a match, for each item that it matches."""
        shingles = build_shingles(words, self.shingle_words)
        for text, size, width, starts in self._promising_windows(shingles):
            for item, (similarity, negated, within_radius) in self._best_windows(
                shingles, size, width, starts
            ).items():
                start = shingles.starts[-negated]
                end = shingles.ends[-negated + width - 1]
                yield text, self.item_ids[item], similarity, start, end, within_radius


class BenchmarkIndex:
    """One block of benchmark items, prepared for matching inside tasks.

    An item with fewer words than a shingle is one shingle, and is sought among shingles of its own length.
    """

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        matching: MatchSettings,
    ):
        lengths = np.minimum(
            np.diff(extract_words(texts).bounds), matching.shingle_words
        )
        groups = {
            length: np.flatnonzero(lengths == length)
            for length in np.unique(lengths).tolist()
            if length
        }
        self.groups = [
            _ShingledItems(
                [item_ids[n] for n in own], [texts[n] for n in own], length, matching
            )
            for length, own in groups.items()
        ]

    def matches(self, texts: Sequence[str]) -> pa.ListArray:
        """For each text, the earliest of the best windows for each item that it matches."""
        words = extract_words(texts)
        found = sorted(
            (match for group in self.groups for match in group.matches(words)),
            key=lambda match: match[0],
        )
        counts = np.bincount(
            np.array([match[0] for match in found], int), minlength=len(texts)
        )
        return to_list_array(
            sizes_to_offsets(counts),
            pa.array([match[1:] for match in found], _MATCH_ARROW_TYPE),
        )


def _build_indexes(
    benchmark: DataFrame, matching: MatchSettings, block_chars: int
) -> Iterator[BenchmarkIndex]:
    """The items in blocks of at most ``block_chars`` characters and one more item."""
    items = benchmark.select("item_id", "text").where("text <> ''").distinct()
    placed = add_running_totals(
        items, ["item_id", "text"], {"before": F.length("text")}
    )
    blocks = materialize(
        placed.select(
            "item_id", "text", F.floor(F.col("before") / block_chars).alias("block")
        )
    )
    for block in sorted(
        row.block for row in blocks.select("block").distinct().collect()
    ):
        item_ids, texts = zip(
            *blocks.where(F.col("block") == block).select("item_id", "text").collect()
        )
        yield BenchmarkIndex(item_ids, texts, matching)


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    output: str = "matches",
    block_chars: int = 8 << 20,
) -> DataFrame:
    """The documents with a column that lists the benchmark items (item_id, text) found in their whole text.

    A match has item_id, similarity, the code points from ``start`` to ``end`` of the best window, counted from 0,
    and whether that was found ``within_radius``. The corpus is scanned once for each block of ``block_chars`` of the
    benchmark, which bounds what is broadcast and does not change the result. With one block it is never shuffled;
    of further blocks only the matches are stored, and joined to it by a digest of the text.

    Null and wordless texts, on either side, match nothing, and an empty table has no matches. A document shorter
    than an item is one window. Repeated documents stay repeated, and repeated items count once. All columns are
    kept, except that an existing one named ``output`` is replaced.
    """
    if not 0 < matching.threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    found = (
        map_texts("text", MATCHES_TYPE, index.matches)
        for index in _build_indexes(benchmark, matching, block_chars)
    )
    matches = next(found, F.array().cast(MATCHES_TYPE))
    digest, more = (
        unique_column_name(name, documents) for name in ("_digest", "_more")
    )
    digested = documents.withColumn(digest, F.sha2("text", 256))
    further = [
        materialize(digested.select(digest, F.explode(block).alias(more)))
        for block in found
    ]
    if further:
        by_text = (
            union_all(further).groupBy(digest).agg(F.collect_set(more).alias(more))
        )
        documents = salted_join(
            digested, by_text, [digest], [row_hash(documents)], "left"
        )
        matches = F.concat(matches, F.coalesce(more, F.array()))
    return documents.withColumn(output, F.sort_array(matches)).drop(digest, more)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """The rows whose text matches no benchmark item, with all their columns; repeated rows stay repeated."""
    matches = unique_column_name("_matches", documents)
    return (
        with_benchmark_matches(documents, benchmark, matching, matches)
        .where(F.size(matches) == 0)
        .drop(matches)
    )
