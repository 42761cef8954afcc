"""Read and write a tokenized corpus as framed record files, with an offset index for random access.

    <folder>/records/   record files, sorted by ascending doc_id across files
    <folder>/index/     Parquet, one row per record: its file, offset and size
    <folder>/files/     Parquet, one row per file: record and token counts, and their totals over preceding files

Each task attempt writes uniquely named record files, and Spark commits the index rows of only one attempt.
Orphaned files from a lost executor are therefore never read. ``files`` is written last and serves as the
dataset's completion marker.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.llm.arrays import sizes_to_offsets
from reelwright.llm.task_files import resolve_filesystem
from reelwright.llm.token_files import frames
from reelwright.llm.tokens import EncodedBatch, make_document_encoder, sanitize_text
from reelwright.operators.frames import get_task_count
from reelwright.operators.ranking import add_running_totals
from reelwright.sources.files import ensure_directory

_INDEX_SCHEMA = "doc_id bigint, file string, place bigint, offset bigint, size bigint, tokens_before bigint, n_tokens bigint"
_BYTES_PER_READ = 2 << 20


def _write_file(
    encoded_batches: Iterator[EncodedBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Write a task's sequences to one file, and yield their index rows."""
    first_batch = next(encoded_batches, None)
    if first_batch is None:
        return
    filesystem, path = resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.records"
    record_offset = byte_offset = token_offset = 0
    with filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as file:
        for doc_ids, token_ids, bounds in chain([first_batch], encoded_batches):
            sequences = zip(doc_ids.to_pylist(), np.split(token_ids, bounds[1:-1]))
            sizes = [
                file.write(frames.encode_frame(frames.serialize_sequence(*sequence)))
                for sequence in sequences
            ]
            positions, offsets = record_offset + np.arange(
                len(sizes)
            ), byte_offset + sizes_to_offsets(sizes)
            columns = [
                doc_ids,
                [file_name] * len(sizes),
                positions,
                offsets[:-1],
                sizes,
                token_offset + bounds[:-1],
                np.diff(bounds),
            ]
            yield pa.record_batch(columns, schema)
            record_offset, byte_offset, token_offset = (
                record_offset + len(sizes),
                offsets[-1],
                token_offset + bounds[-1],
            )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_file: int = 32 << 20,
    special_strings_as_text: bool = False,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write one record per row to a new dataset.

    Texts are shuffled once, into doc_id range partitions averaging ``text_bytes_per_file``. A null or empty
    text is encoded as just ``end_id``, and long texts are never split across records. Null ids sort first, ties
    are broken by a hash of the text, and duplicate rows each get a record. Other columns are ignored. Empty
    input produces an empty dataset. Fails if the folder already contains a dataset.
    """
    spark = documents.sparkSession
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    total_bytes = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned_df = texts_df.repartitionByRange(
        max(get_task_count(spark), total_bytes // text_bytes_per_file), *sort_keys
    )
    encode = make_document_encoder(
        spark, tokenizer_path, end_id, special_strings_as_text
    )
    records_dir = ensure_directory(spark, f"{folder}/records")
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(encode(batches), records_dir, schema)

    partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    files_df = index_df.groupBy("file").agg(
        F.count("*").alias("n_records"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("size").alias("size"),
    )
    running_totals = {
        "first_record": F.col("n_records"),
        "first_token": F.col("n_tokens"),
    }
    add_running_totals(files_df, ["file"], running_totals).write.parquet(
        f"{folder}/files"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record: zero-based ``record`` number, doc_id, ``start``, n_tokens, file, offset and size.

    ``start`` is the total token count of all preceding records.
    """
    files_df = spark.read.parquet(f"{folder}/files").select(
        "file", "first_record", "first_token"
    )
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .join(files_df, "file")
    )
    record_exprs = (
        "first_record + place AS record",
        "doc_id",
        "first_token + tokens_before AS start",
    )
    return index_df.selectExpr(*record_exprs, "n_tokens", "file", "offset", "size")


def _read_contiguous_records(
    file: pa.NativeFile, entries: pa.RecordBatch
) -> list[bytes]:
    """Fetch the token ids of contiguous records in a single read, validating the records against the index."""
    offset = entries["offset"][0].as_py()
    size = int(entries["size"].to_numpy().sum())
    try:
        sequences = [
            frames.deserialize(payload)
            for payload in frames.iter_payloads(file.read_at(size, offset))
        ]
        expected = zip(entries["doc_id"].to_pylist(), entries["n_tokens"].to_pylist())
        if [(doc_id, len(token_ids)) for doc_id, token_ids in sequences] != list(
            expected
        ):
            raise frames.CorruptRecordError("the records are not those of the index")
    except frames.CorruptRecordError as error:
        raise frames.CorruptRecordError(
            f"{entries['file'][0]}, bytes {offset} to {offset + size}: {error}"
        ) from None
    return [token_ids.astype("<u4").tobytes() for _, token_ids in sequences]


def _split_at_breaks(
    batch: pa.RecordBatch, breaks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices, starting a new slice at row ``i + 1`` wherever ``breaks[i]`` is true."""
    bounds = [0, *(np.flatnonzero(breaks) + 1), len(batch)]
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]) if start < end)


def _read_entries(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    for batch in batches:
        file_names = batch["file"].to_numpy(zero_copy_only=False)
        chunk_ids = sizes_to_offsets(batch["size"].to_numpy())[:-1] // _BYTES_PER_READ
        for entries in _split_at_breaks(
            batch,
            (file_names[1:] != file_names[:-1]) | (chunk_ids[1:] != chunk_ids[:-1]),
        ):
            is_noncontiguous = (
                np.diff(entries["offset"].to_numpy()) != entries["size"].to_numpy()[:-1]
            )
            with filesystem.open_input_file(f"{path}/{entries['file'][0]}") as file:
                token_ids = [
                    ids
                    for run in _split_at_breaks(entries, is_noncontiguous)
                    for ids in _read_contiguous_records(file, run)
                ]
            yield entries.append_column("ids", pa.array(token_ids, pa.binary()))


def read_records(
    index_df: DataFrame, folder: str, bytes_per_task: int = 32 << 20
) -> DataFrame:
    """Read only the records for the given ``read_index`` rows and add their tokens as ``ids`` (little-endian uint32).

    Each task is assigned byte ranges of files and seeks to its records, coalescing adjacent reads. Both checksums
    of every record are verified, and a corrupt record raises an error with its file and byte range. Extra columns
    are preserved, an existing ``ids`` column is replaced, and duplicate rows are each read.
    """
    spark = index_df.sparkSession
    total_bytes = (
        spark.read.parquet(f"{folder}/files").select(F.sum("size")).first()[0] or 0
    )
    block_id = F.expr(f"offset div {_BYTES_PER_READ}")
    partitioned_df = index_df.drop("ids").repartition(
        max(get_task_count(spark), total_bytes // bytes_per_task), "file", block_id
    )
    read_partition = partial(
        _read_entries, folder=ensure_directory(spark, f"{folder}/records")
    )
    schema = partitioned_df.withColumn("ids", F.lit(None).cast("binary")).schema
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )


def read_shuffled(
    spark: SparkSession,
    folder: str,
    seed: int,
    first: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Read records with their zero-based ``position`` in a seeded random order.

    Returns ``count`` records starting at position ``first``, or all remaining ones if ``count`` is None. Only the
    index is shuffled, so starting or resuming an epoch rewrites no data and never reads skipped records.
    """
    sort_keys = [F.xxhash64("record", F.lit(seed)), "record"]
    shuffled_df = add_running_totals(
        read_index(spark, folder), sort_keys, {"position": F.lit(1)}
    ).where(f"position >= {first}")
    return read_records(
        (
            shuffled_df
            if count is None
            else shuffled_df.where(f"position < {first + count}")
        ),
        folder,
    )
