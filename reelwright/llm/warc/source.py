"""The ``warc`` data source, for any filesystem that PyArrow supports (local, HDFS, S3, GCS).

The reader plans partitions from file sizes, evaluates pushed-down filters on record headers, and skips decoding
the blocks of filtered-out records. The writer commits only the files of successful task attempts, along with
an index of record boundaries at which later reads can split them.
"""

import gzip
import io
import json
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.llm.task_files import resolve_filesystem
from reelwright.llm.warc import records

SCHEMA = """record_type string, record_id string, date string, target_uri string, payload_digest string,
    refers_to string, content_type string, content_length bigint, headers map<string, string>, file string,
    http_status int, http_content_type string, payload binary"""
_BLOCK_COLUMNS = {"http_status", "http_content_type", "payload"}
_PUSHDOWN_COLUMNS = {*records.HEADER_COLUMNS, "content_length", "file"}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, options: value in options
    or (None if None in options else False),
}
_SPLITS_PREFIX = "_splits-"
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024


def _is_pushable(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_pushable(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _PUSHDOWN_COLUMNS
    )


def _evaluate_filter(condition: api.Filter, columns: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, columns)
        return None if child_result is None else not child_result
    value = columns[condition.attribute[0]]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


@dataclass
class WarcInputPartition(api.InputPartition):
    """The file splits read by one task, as (path, start, end) byte ranges aligned to record boundaries."""

    stretches: list[tuple[str, int, int]]


class _BoundedStream(io.RawIOBase):
    """A read-only view of a file from its current position up to an end offset."""

    def __init__(self, file: pa.NativeFile, end: int):
        self.file, self.end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        return self.file.readinto(memoryview(buffer)[: self.end - self.file.tell()])

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self.file.seek(
            min(offset + (self.file.tell() if whence == io.SEEK_CUR else 0), self.end)
        )


class WarcReader(api.DataSourceReader):
    """WARC reader. Options: ``path`` (a file or directory tree) and ``partitionBytes`` (target bytes per task)."""

    def __init__(self, schema: StructType, options: dict):
        self.schema = to_arrow_schema(schema)
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self.conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.conditions = [
            condition for condition in filters if _is_pushable(condition)
        ]
        return [condition for condition in filters if not _is_pushable(condition)]

    def _stretches(self) -> Iterator[tuple[str, int, int]]:
        """Yield the splits of each non-hidden archive. Files without a split index entry form a single split."""
        filesystem, root = resolve_filesystem(self.path)
        root_info = filesystem.get_file_info(root)
        file_infos = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
        split_offsets = {}
        for index_file in (
            file for file in file_infos if file.base_name.startswith(_SPLITS_PREFIX)
        ):
            with filesystem.open_input_stream(index_file.path) as stream:
                split_offsets |= json.loads(stream.read())
        for file in sorted(file_infos, key=lambda file: file.path):
            is_hidden = any(
                name.startswith(("_", "."))
                for name in file.path[len(root) :].split("/")
            )
            if (
                file.is_file
                and file.size
                and (
                    root_info.is_file
                    or not is_hidden
                    and file.path.endswith((".warc", ".warc.gz"))
                )
            ):
                offsets = [0, *split_offsets.get(file.base_name, []), file.size]
                yield from (
                    (file.path, start, end) for start, end in zip(offsets, offsets[1:])
                )

    def partitions(self) -> Sequence[WarcInputPartition]:
        input_partitions = [WarcInputPartition([])]
        current_bytes = 0
        for path, start, end in self._stretches():
            if current_bytes and current_bytes + end - start > self.partition_bytes:
                input_partitions.append(WarcInputPartition([]))
                current_bytes = 0
            input_partitions[-1].stretches.append((path, start, end))
            current_bytes += end - start
        return input_partitions

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_blocks = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        with filesystem.open_input_file(path) as file:
            file.seek(start)
            stream = io.BufferedReader(_BoundedStream(file, end), 1 << 16)
            try:
                for record in records.iter_records(
                    gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
                ):
                    row = record.columns | {"file": path}
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        yield row | record.content() if needs_blocks else row
            except (records.WarcError, EOFError, gzip.BadGzipFile) as error:
                raise records.WarcError(f"{path}: {error}") from error

    def read(self, partition: WarcInputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self.path)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, *split) for split in partition.stretches
        ):
            rows.append(row)
            batch_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """Maps the name of each file written by a task attempt to its split offsets."""

    splits: dict[str, list[int]]


class WarcWriter(api.DataSourceArrowWriter):
    """WARC writer. Options: ``path``, ``compression`` (per-record gzip or none), ``fileBytes`` and ``splitBytes``.

    Each task attempt writes to unique hidden files that are renamed on commit, so failed, retried and speculative
    attempts never add duplicate records.
    """

    def __init__(self, options: dict):
        self.path = options["path"]
        self.compressed = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.file_bytes = int(options.get("fileBytes", 1 << 30))
        self.split_bytes = int(options.get("splitBytes", 16 << 20))

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        compress: Callable[[bytes], bytes] = (
            (lambda data: gzip.compress(data, 4, mtime=0)) if self.compressed else bytes
        )
        for batch in batches:
            rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), rows_per_slice):
                yield from (
                    compress(records.serialize_record(row))
                    for row in batch.slice(start, rows_per_slice).to_pylist()
                )

    def _fill(self, file: pa.NativeFile, encoded_records: Iterator[bytes]) -> list[int]:
        """Write records until the file reaches its size limit or the input is exhausted, and return the split offsets."""
        bytes_written, split_offsets = 0, [0]
        for record in encoded_records:
            if bytes_written - split_offsets[-1] >= self.split_bytes:
                split_offsets.append(bytes_written)
            bytes_written += file.write(record)
            if bytes_written >= self.file_bytes:
                break
        return split_offsets[1:]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self.path)
        encoded_records = self._encoded(iterator)
        message = WarcCommitMessage({})
        for first_record in encoded_records:
            name = f"part-{uuid.uuid4().hex}.warc{'.gz' * self.compressed}"
            filesystem.create_dir(output_dir)
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}", compression=None, buffer_size=1 << 20
            ) as file:
                message.splits[name] = self._fill(
                    file, chain([first_record], encoded_records)
                )
        return message

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = resolve_filesystem(self.path)
        splits = {
            name: offsets
            for message in messages
            for name, offsets in message.splits.items()
        }
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(
            f"{output_dir}/{_SPLITS_PREFIX}{uuid.uuid4().hex}.json"
        ) as index_file:
            index_file.write(json.dumps(splits).encode())
        for name in splits:
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")


class WarcSource(api.DataSource):
    """Provides ``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")`` after ``register``.

    Spark 4.1 caches the last pushed-down filters on a loaded Python source and also applies them to other queries
    on the same DataFrame. Reload the source for each filter, or use ``read_warc``, whose result is safe to reuse.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the calling thread's active session, which is unset in new threads.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the archives at a path as one row per record, with the columns of ``SCHEMA``. Missing headers are null.

    ``where`` is pushed down to the headers where possible, before any block is decoded. If ``columns`` excludes
    payload and the HTTP columns, no blocks are decoded. ``headers`` holds the headers that have no dedicated
    column, keyed by lowercase name. A directory without archives yields no rows. A corrupt archive raises an
    error that includes its path.
    """
    register(spark)
    full_schema = StructType.fromDDL(SCHEMA)
    schema = StructType(
        [full_schema[column] for column in columns or full_schema.names]
    )
    filtered_df = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(path)
        .where(where)
    )
    # This filter is a pushdown barrier, so every query on the DataFrame pushes down the same predicates.
    return filtered_df.where(F.spark_partition_id() >= 0)


def write_warc(df: DataFrame, path: str, **options) -> None:
    """Append one WARC record per row to a directory. Columns that are not in ``SCHEMA`` are ignored.

    record_type, record_id and date are required; the rest may be null or absent. Empty input writes no archives
    but still creates the directory.
    """
    register(df.sparkSession)
    fields = [field for field in StructType.fromDDL(SCHEMA) if field.name in df.columns]
    typed_df = df.select(*(df[field.name].cast(field.dataType) for field in fields))
    typed_df.write.format("warc").mode("append").options(**options).save(path)
