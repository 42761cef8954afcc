"""Binary record format. A file is a concatenation of frames, and all integers are little-endian.

    frame    = length: u64, length checksum: u32, payload, payload checksum: u32
    payload  = doc_id: i64, has_id: u8, bytes per token: u8, token ids

The length has its own checksum so that a corrupt length is detected before it is used to read the payload.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_FRAME_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_SEQUENCE_HEADER_FORMAT = "<q?B"
# The constant that the LevelDB and Snappy framing formats add to a rotated checksum.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or does not match what was written."""


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return a rotated and offset CRC-32. A plain CRC is weak on data with embedded CRCs, such as a record file."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def encode_frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def _read_verified_bytes(
    data: memoryview, start: int, size: int, field_name: str
) -> memoryview:
    """Read ``size`` bytes at ``start`` and verify them against the checksum that follows."""
    end = start + size
    if end + _CHECKSUM_BYTES > len(data):
        raise CorruptRecordError(f"a record ends within its {field_name}")
    field_bytes = data[start:end]
    if masked_checksum(field_bytes) != data[end : end + _CHECKSUM_BYTES]:
        raise CorruptRecordError(f"a record's {field_name} fails its checksum")
    return field_bytes


def iter_payloads(frames: bytes) -> Iterator[memoryview]:
    """Yield the verified payloads of consecutive frames, such as a whole file. No index is required."""
    data, offset = memoryview(frames), 0
    while offset < len(data):
        length = int.from_bytes(
            _read_verified_bytes(data, offset, _LENGTH_BYTES, "length"), "little"
        )
        yield _read_verified_bytes(
            data, offset + _FRAME_HEADER_BYTES, length, "payload"
        )
        offset += _FRAME_HEADER_BYTES + length + _CHECKSUM_BYTES


def serialize_sequence(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a token sequence to a payload, using two bytes per token if all ids fit and four otherwise."""
    bytes_per_token = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    return (
        struct.pack(
            _SEQUENCE_HEADER_FORMAT, doc_id or 0, doc_id is not None, bytes_per_token
        )
        + token_ids.astype(f"<u{bytes_per_token}").tobytes()
    )


def deserialize(payload: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, bytes_per_token = struct.unpack_from(
        _SEQUENCE_HEADER_FORMAT, payload
    )
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_SEQUENCE_HEADER_FORMAT)
    )
