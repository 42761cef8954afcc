"""Convert Arrow vector columns to and from NumPy matrices, and serialize Arrow tables."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    # Disable threading: a task has one core, and each extra thread would retain its own heap.
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Lazily deserialize each non-null ``serialize_table`` payload, column by column within each batch."""
    for batch in batches:
        for payload in (
            cell for column in batch.columns for cell in column if cell.is_valid
        ):
            release_memory()
            yield deserialize_table(payload)


def release_memory() -> None:
    """Release unused buffers to the OS. Spark reuses Python workers, which would otherwise stay at peak memory."""
    pa.default_memory_pool().release_unused()
