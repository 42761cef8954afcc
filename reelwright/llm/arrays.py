"""NumPy helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_matching_indices(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` where ``keys[i] == sorted_values[j]``, as two arrays."""
    starts = np.searchsorted(sorted_values, keys)
    match_counts = np.searchsorted(sorted_values, keys, side="right") - starts
    return np.repeat(np.arange(len(keys)), match_counts), concat_ranges(
        starts, match_counts
    )


def positions_in_runs(run_starts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, given a boolean mask of run starts."""
    positions = np.arange(len(run_starts))
    return positions - np.maximum.accumulate(np.where(run_starts, positions, 0))


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def encode_varint_lists(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode lists of non-negative integers as LEB128 varints, so that small values are cheap to shuffle."""
    byte_counts = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << shift
    byte_offsets = sizes_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[:-1]
    while len(values):
        has_more = values >= 128
        data[write_positions] = (
            values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        write_positions = write_positions[has_more] + 1
        values = values[has_more] >> 7
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varint_lists(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varint_lists`` into offsets and values."""
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    byte_counts = np.diff(end_positions, prepend=-1)
    pending = np.flatnonzero(byte_counts > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[byte_counts[pending] > bytes_read]
    return (
        np.searchsorted(
            end_positions, sizes_to_offsets(pc.binary_length(encoded).to_numpy())
        ),
        values,
    )
