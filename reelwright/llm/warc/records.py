"""Serialize and parse WARC records. Headers are parsed eagerly, and content blocks are read on demand."""

import io
import re
from collections.abc import Iterator, Mapping
from http.client import responses
from typing import BinaryIO
from urllib.parse import quote

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_HEADER_NAME_PATTERN = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
# Characters that must be escaped in header values: control characters and leading or trailing spaces.
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x1f\x7f]|\A +| +\Z")


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed, or a row cannot be serialized as a record."""


def _serialize_headers(start_line: str, fields: list[tuple[str, object]]) -> bytes:
    lines = [start_line]
    for name, value in fields:
        if not _HEADER_NAME_PATTERN.fullmatch(name):
            raise WarcError(f"{name!r} is not a header name")
        if value is not None:
            lines.append(
                f"{name}: {_UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
            )
    return "\r\n".join([*lines, "", ""]).encode()


def serialize_record(row: Mapping) -> bytes:
    """Serialize a row as a WARC record. If http_status is set, the payload is wrapped in an HTTP response.

    Null headers are omitted, a null payload is written as empty, and line breaks in values are percent-encoded.
    """
    if missing := [column for column in _REQUIRED_COLUMNS if row.get(column) is None]:
        raise WarcError(f"a record needs {', '.join(missing)}")
    block = row.get("payload") or b""
    warc_headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
    if (status := row.get("http_status")) is not None:
        length = None if row["record_type"] == "revisit" else len(block)
        http_headers = [
            ("Content-Type", row.get("http_content_type")),
            ("Content-Length", length),
        ]
        block = (
            _serialize_headers(
                f"HTTP/1.1 {status} {responses.get(status, '')}", http_headers
            )
            + block
        )
        warc_headers["Content-Type"] = HTTP_RESPONSE_CONTENT_TYPE
    warc_headers["Content-Length"] = len(block)
    reserved_names = {name.lower() for name in warc_headers}
    extra_headers = [
        (name, value)
        for name, value in row.get("headers") or []
        if name.lower() not in reserved_names
    ]
    return (
        _serialize_headers("WARC/1.1", [*warc_headers.items(), *extra_headers])
        + block
        + b"\r\n\r\n"
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line, keyed by lowercase name. Folded lines and repeated names are joined."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class Record:
    """A lazily read WARC record. Construction parses the headers and leaves the stream at the start of the block."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        headers = _read_header_fields(stream)
        length = headers.pop("content-length", "")
        if not length.isdecimal():
            raise WarcError("a record has no valid Content-Length")
        self._unread = int(length)
        self.columns = {
            column: headers.pop(name.lower(), None)
            for column, name in HEADER_COLUMNS.items()
        }
        self.columns |= {"content_length": self._unread, "headers": headers}

    def content(self) -> dict:
        """Read the block and return its raw payload, plus the status and content type if it is an HTTP message."""
        block = self._stream.read(self._unread)
        self._unread -= len(block)
        if (
            not (self.columns["content_type"] or "")
            .lower()
            .startswith("application/http")
        ):
            return {"payload": block}
        message = io.BytesIO(block)
        status_match = re.match(rb"HTTP/\S+ +(\d{3})", message.readline())
        content_type = _read_header_fields(message).get("content-type")
        return {
            "http_status": status_match and int(status_match[1]),
            "http_content_type": content_type,
            "payload": message.read(),
        }

    def finish(self) -> None:
        """Advance the stream past this record, skipping the block if it was not read."""
        if self._unread:
            self._stream.seek(self._unread, io.SEEK_CUR)
        if self._stream.read(4) != b"\r\n\r\n":
            raise WarcError(
                f"the record {self.columns['record_id']} does not end where its Content-Length says"
            )


def iter_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable stream. A record's content is only readable until the iterator advances."""
    while line := stream.readline(64):
        if line.startswith(b"WARC/"):
            yield (record := Record(stream))
            record.finish()
        elif line.strip():
            raise WarcError(f"a record should start at {line!r}")
