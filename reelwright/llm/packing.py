"""Pack document pieces into fixed-capacity sequences using bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson (2001): each piece goes into the fullest open bin it fits in. If a new
bin is needed and the open-bin limit has been reached, the fullest bin is closed.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.frames import row_hash
from reelwright.sources.scratch import materialize

# sequence_id = stream id * _IDS_PER_STREAM + the sequence's index within the stream.
_IDS_PER_STREAM = 1 << 32


class OpenBins:
    """Tracks at most ``limit`` open bins, assigning sequential ids from ``first_id`` as they are opened.

    ``rooms`` is a bitset in which bit ``n`` is set if some bin has a remaining capacity of exactly ``n``, so both
    the best fit and the fullest bin can be found with a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity = capacity
        self.limit = limit
        self.next_id = first_id
        self.rooms = 0
        self.by_room: dict[int, list[int]] = {}
        self.n_open = 0

    def _take_tightest(self, min_free_space: int) -> tuple[int, int]:
        """Remove the fullest bin with at least ``min_free_space`` available; return its id and free space."""
        fit_mask = self.rooms >> min_free_space
        free_space = min_free_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self.by_room[free_space].pop()
        if not self.by_room[free_space]:
            self.rooms ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece's length must be from 1 to {self.capacity}, not {length}"
            )
        if self.rooms >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.n_open == self.limit:
                self._take_tightest(1)
            bin_id, free_space = self.next_id, self.capacity
            self.next_id += 1
        if remaining := free_space - length:
            self.by_room.setdefault(remaining, []).append(bin_id)
            self.rooms |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space


def _pack_streams(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    current_stream = bins = None
    for batch in batches:
        placements = []
        for stream_id, length in zip(
            batch["stream"].to_pylist(), batch["length"].to_pylist()
        ):
            if stream_id != current_stream:
                current_stream = stream_id
                bins = OpenBins(capacity, open_bins, stream_id * _IDS_PER_STREAM)
            placements.append(bins.place(length))
        sequence_ids, offsets = (
            pa.array([placement[i] for placement in placements], pa.int64())
            for i in (0, 1)
        )
        yield batch.select(["piece"]).append_column(
            "sequence_id", sequence_ids
        ).append_column("offset", offsets)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = 256,
    bucket_size: int = 2048,
    buckets_per_stream: int = 4,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it; ``length`` must be from 1 to ``capacity``.

    Rows are hashed on all columns into buckets of about ``bucket_size``, and every ``buckets_per_stream`` buckets
    form an independently packed stream. Each bucket is sorted by descending length so that short pieces fill the
    remaining gaps. The result depends only on the rows, not on the cluster or input partitioning, and a task keeps
    only its open bins as state. All columns are preserved, except that any existing sequence_id and offset are
    replaced. Duplicate rows are each packed, and empty input produces empty output.
    """
    if min(capacity, open_bins, bucket_size, buckets_per_stream) < 1:
        raise ValueError(
            "capacity, open_bins, lot_size and lots_per_stream must be positive"
        )
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    bucket = F.pmod(
        row_hash(materialized), F.lit(max(1, -(-materialized.count() // bucket_size)))
    )
    bucketed = materialized.select(
        F.floor(bucket / buckets_per_stream).alias("stream"),
        F.struct(bucket, -F.col("length"), row_hash(materialized)).alias("order"),
        "length",
        F.struct("*").alias("piece"),
    )
    sorted_pieces = (
        bucketed.repartition("stream")
        .sortWithinPartitions("stream", "order")
        .drop("order")
    )
    schema = sorted_pieces.selectExpr(
        "piece", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    packed = sorted_pieces.mapInArrow(
        partial(_pack_streams, capacity=capacity, open_bins=open_bins), schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``length``, token ``ids`` and piece ``offsets``.

    The offsets mark the document boundaries for attention masking. Group size is bounded by the sequence capacity.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
