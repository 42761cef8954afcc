"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Vectors are quantised to integers so that scores and ties are exact on any machine. Spark sorts all rows by norm
and splits them into blocks. Each task takes one block and one group of anchors, runs the search described in
``lemp``, and emits only the top k per anchor. Blocks whose norms are too small to reach an anchor's score band are
pruned before the shuffle. Nothing is broadcast, and skew (say, a label or vector shared by a third of the rows)
just fills more blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm import lemp
from reelwright.operators.frames import get_task_count
from reelwright.operators.ranking import first_per_key, number_rows, top_n
from reelwright.sources.scratch import materialize

_SEARCH_RESULT_SCHEMA = "anchor_id bigint, band int, id bigint, score bigint"
_MAX_NORM_STEPS = 256
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class MiningSettings:
    """Settings for selecting positives and negatives.

    Each component x is quantised to ``floor(scale * x)``. An anchor's positives are the top ``positives`` other rows
    with the same label. Each is paired with the top ``negatives`` rows with a different label that score between
    ``low_percent`` and ``high_percent`` of the positive's score. The upper bound excludes likely mislabelled positives.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100


@dataclass(frozen=True)
class BlockingSettings:
    """Partitioning and tuning settings for the search. They never affect the result."""

    anchors_per_task: int = 8192
    rows_per_task: int = 16384
    rows_per_bucket: int = 1024
    focus_coordinates: int = 3


def quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return valid rows deduplicated by ``id``, with label, anchor, the integer ``vector`` and its norm, ``length``."""
    # Before converting any component, check that the row's norm is finite and small enough for 64-bit scores.
    squared_norm = F.expr(
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale}D * x, 2))"
    )
    valid_embeddings = embeddings.filter(
        F.expr("vec_id IS NOT NULL AND label IS NOT NULL") & (squared_norm < 2.0**62)
    )
    rows = valid_embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("bigint").alias("label"),
        is_anchor.eqNullSafe(True).alias("anchor"),
        F.expr(f"transform(embedding, x -> floor({scale}D * x))").alias("vector"),
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return first_per_key(
        rows, ["id"], ["label", "vector", F.desc("anchor")]
    ).withColumn("length", norm)


def _pad_lists(lists: pa.ChunkedArray, width: int, fill_value: int = 0) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _max_list_length(*columns: pa.ChunkedArray) -> int:
    return max(1, *(pc.max(pc.list_value_length(lists)).as_py() for lists in columns))


def _search_rows(
    anchors: pa.Table,
    rows: pa.Table,
    k: int,
    same_label: bool,
    blocking: BlockingSettings,
) -> pa.RecordBatch:
    width = _max_list_length(anchors["vector"], rows["vector"])
    n_bands = _max_list_length(anchors["lows"])
    row_arrays = (
        rows["id"].to_numpy(),
        rows["label"].to_numpy(),
        _pad_lists(rows["vector"], width),
    )
    buckets = lemp.build_norm_buckets(*row_arrays, blocking.rows_per_bucket)
    top_k = lemp.BandedTopK(
        _pad_lists(anchors["lows"], n_bands, lemp.HIGHEST),
        _pad_lists(anchors["highs"], n_bands),
        k,
    )
    excluded_labels = None if same_label else anchors["label"].to_numpy()
    lemp.search(
        buckets,
        _pad_lists(anchors["vector"], width),
        excluded_labels,
        top_k,
        blocking.focus_coordinates,
    )
    is_filled = top_k.scores != lemp.LOWEST
    anchor_indices, band_indices, _ = np.nonzero(is_filled)
    columns = [
        anchors["id"].to_numpy()[anchor_indices],
        band_indices.astype(np.int32),
        top_k.ids[is_filled],
        top_k.scores[is_filled],
    ]
    return pa.record_batch(columns, ["anchor_id", "band", "id", "score"])


def _search_tile(
    tile: pa.Table, same_label: bool, **options
) -> Iterator[pa.RecordBatch]:
    anchors = tile.filter(pc.is_valid(tile["lows"]))
    rows = tile.filter(pc.is_null(tile["lows"]))
    if not len(anchors) or not len(rows):
        return
    if not same_label:
        yield _search_rows(anchors, rows, same_label=False, **options)
        return
    sorted_tables = [table.sort_by("label") for table in (anchors, rows)]
    label_arrays = [table["label"].to_numpy() for table in sorted_tables]
    for label in np.intersect1d(*label_arrays):
        spans = (
            slice(
                np.searchsorted(labels, label), np.searchsorted(labels, label, "right")
            )
            for labels in label_arrays
        )
        yield _search_rows(
            *(table[span] for table, span in zip(sorted_tables, spans)),
            same_label=True,
            **options,
        )


class NormSortedBlocks:
    """All rows, sorted by descending norm and stored in fixed-size blocks."""

    def __init__(self, rows: DataFrame, blocking: BlockingSettings):
        self.blocking = blocking
        block_size = blocking.rows_per_task
        ranked = number_rows(rows, [], [F.desc("length"), "id"])
        self.rows = ranked.withColumn("block", F.expr(f"(rank - 1) div {block_size}"))
        self.count = -(-self.rows.count() // block_size)
        self.stride = self.count // _MAX_NORM_STEPS + 1
        # Maximum norm of every ``stride``-th block, which also bounds all later blocks.
        self.steps = [
            row.length
            for row in self.rows.filter(
                f"(rank - 1) % {block_size * self.stride} = 0"
            ).collect()
        ]

    def _blocks_in_reach(self) -> Column:
        """Count the leading blocks that may contain a norm large enough to reach an anchor's lowest band."""
        max_norms = F.lit(self.steps).cast("array<double>")
        min_score = F.array_min("lows")
        qualifying_norms = F.filter(
            max_norms,
            lambda max_norm: max_norm * F.col("length") * (1 + 1e-9) >= min_score,
        )
        return F.least(
            F.size(qualifying_norms).cast("bigint") * self.stride, F.lit(self.count)
        )

    def best_in_bands(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Rank the top ``k`` rows per anchor and ``band``, given materialized anchors with ``lows`` and ``highs`` arrays."""
        n_groups = anchors.count() // self.blocking.anchors_per_task + 1
        routed_anchors = anchors.withColumn("reach", self._blocks_in_reach()).filter(
            "reach > 0"
        )
        group_expr = f"pmod(xxhash64(id), {n_groups}) AS group"
        routed_anchors = routed_anchors.selectExpr(
            "*", group_expr, "explode(sequence(0, reach - 1)) AS block"
        )
        rows = self.rows.selectExpr(
            "id",
            "label",
            "vector",
            "block",
            f"explode(sequence(0L, {n_groups - 1})) AS group",
        )
        tiles = rows.unionByName(
            routed_anchors.select(*rows.columns, "lows", "highs"),
            allowMissingColumns=True,
        )
        search_tile = partial(
            _search_tile, k=k, same_label=same_label, blocking=self.blocking
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return search_tile(pa.Table.from_batches(list(batches)))

        n_partitions = min(
            max(n_groups * self.count, get_task_count(anchors.sparkSession)), _MAX_TASKS
        )
        candidates = (
            tiles.repartition(n_partitions, "group", "block")
            .groupBy("group", "block")
            .applyInArrow(search, _SEARCH_RESULT_SCHEMA)
        )
        return top_n(candidates, ["anchor_id", "band"], [F.desc("score"), "id"], k)


def _band_bound(percent: int, rounding: str) -> Column:
    """Return ``percent`` percent of each positive's score, rounded to an integer and clamped to the score range."""
    bound_expr = f"{rounding}(cast(positive.score AS decimal(19, 0)) * {percent} / 100)"
    return F.expr(
        f"transform(positives, positive -> bigint(greatest(least({bound_expr}, {lemp.HIGHEST}), {lemp.LOWEST})))"
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningSettings = MiningSettings(),
    blocking: BlockingSettings = BlockingSettings(),
) -> DataFrame:
    """Mine exact (anchor, positive, negative) triples from rows with vec_id, embedding and an integer label.

    Each result row has anchor_id, positive_id, the negative's 1-based ``rank``, negative_id, and the inner products
    with the anchor, positive_score and negative_score. Ranking is by descending score, with ties broken by smaller id.

    A row is skipped if its id, label or vector is null, if a component is null or not finite, or if its
    quantised norm is 2**31 or more, where scores could overflow. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest label and vector. Other columns are ignored. Anchors without
    positives, positives without negatives and empty input produce no rows.
    """
    if min(mining.positives, mining.negatives) < 1:
        raise ValueError("at least one positive and one negative must be asked for")
    rows = materialize(quantise_embeddings(embeddings, is_anchor, mining.scale))
    blocks = NormSortedBlocks(rows, blocking)
    anchors = rows.filter("anchor")

    unbounded_anchors = anchors.selectExpr(
        "*", f"array({lemp.LOWEST}L) AS lows", f"array({lemp.HIGHEST}L) AS highs"
    )
    # Fetch one extra candidate because the anchor may match itself.
    positive_candidates = blocks.best_in_bands(
        unbounded_anchors, mining.positives + 1, same_label=True
    ).filter("id != anchor_id")
    top_positives = F.expr(
        f"slice(sort_array(collect_list(struct(rank, id, score))), 1, {mining.positives}) AS positives"
    )
    with_positives = anchors.join(
        positive_candidates.groupBy("anchor_id").agg(top_positives),
        F.expr("id = anchor_id"),
    )
    band_bounds = {
        "lows": _band_bound(mining.low_percent, "ceil"),
        "highs": _band_bound(mining.high_percent, "floor"),
    }
    with_positives = materialize(with_positives.withColumns(band_bounds))

    negatives = blocks.best_in_bands(with_positives, mining.negatives, same_label=False)
    return negatives.join(
        with_positives.select("anchor_id", "positives"), "anchor_id"
    ).selectExpr(
        "anchor_id",
        "positives[band].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[band].score AS positive_score",
        "score AS negative_score",
    )
