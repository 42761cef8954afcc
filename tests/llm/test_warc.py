import base64
import gzip
import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from reelwright.llm.warc import records
from reelwright.llm.warc.pages import read_archived_pages, build_page_records
from reelwright.llm.warc.source import (
    SCHEMA,
    WarcReader,
    WarcWriter,
    read_warc,
    write_warc,
)
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import make_df

DATE = "2024-07-01T00:00:00Z"
PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic payload that mimics a WARC record boundary.
FAKE_RECORD_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n\xff\x00"
ROWS = [
    {
        "record_type": "metadata" if n % 3 else "response",
        "record_id": f"<urn:test:{n:02d}>",
        "date": DATE,
        "target_uri": None if n % 5 == 0 else f"http://host{n % 2}.example/{n}",
        "http_status": None if n % 3 else 404,
        "payload": FAKE_RECORD_PAYLOAD * n,
    }
    for n in range(30)
]


def write(folder, **options) -> str:
    writer = WarcWriter({"path": str(folder), **options})
    writer.commit([writer.write(iter([pa.RecordBatch.from_pylist(ROWS)]))])
    return str(folder)


@pytest.fixture
def reader(spark):
    return lambda path, **options: WarcReader(
        StructType.fromDDL(SCHEMA), {"path": str(path), **options}
    )


def read_all(reader: WarcReader) -> list[dict]:
    rows = [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    return sorted(rows, key=lambda row: row["record_id"])


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_with_file_rolling_and_splitting(reader, tmp_path, compression):
    write(tmp_path, compression=compression, fileBytes=4000, splitBytes=500)
    split_reader = reader(tmp_path, partitionBytes=1500)
    assert (
        len(split_reader.partitions())
        > len(list(tmp_path.glob("part-*")))
        > len(reader(tmp_path).partitions())
        == 1
    )
    assert [
        {column: row[column] for column in ROWS[0]} for row in read_all(split_reader)
    ] == ROWS


def test_header_filter_pushdown_skips_decoding_excluded_blocks(
    reader, tmp_path, monkeypatch
):
    pushdown_reader = reader(write(tmp_path))
    decoded_records = []
    original_content = records.Record.content
    monkeypatch.setattr(
        records.Record,
        "content",
        lambda record: decoded_records.append(record) or original_content(record),
    )
    block_filter = api.EqualTo(("http_status",), 404)
    header_filters = [
        api.EqualTo(("record_type",), "response"),
        api.StringContains(("target_uri",), "host1"),
    ]
    assert pushdown_reader.pushFilters([*header_filters, block_filter]) == [
        block_filter
    ]
    assert len(read_all(pushdown_reader)) == len(decoded_records) == 4


def test_predicate_pushdown_matches_spark_and_keeps_dataframe_reusable(spark, tmp_path):
    archive_df = read_warc(
        spark,
        write(tmp_path),
        ["record_id", "record_type", "target_uri", "content_length"],
    )
    in_memory_df = spark.createDataFrame(archive_df.toArrow())
    for condition in (
        "NOT (target_uri LIKE 'http://host1%') AND content_length >= 500 AND record_type IN ('metadata', 'x')",
        "NOT (target_uri <=> 'http://host1.example/1') AND (record_type = 'response' OR content_length < 400)",
        "target_uri IS NULL",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), archive_df.columns, condition)
        assert (
            sorted(pushdown_df.collect())
            == sorted(in_memory_df.filter(condition).collect())
            != []
        )
    # The rows are correct without a filter in the physical plan, so the source applied the predicate.
    assert "isnull" not in pushdown_df._jdf.queryExecution().executedPlan().toString()
    assert archive_df.filter("target_uri IS NULL").union(
        archive_df.filter("target_uri IS NOT NULL")
    ).count() == len(ROWS)
    assert archive_df.count() == len(ROWS)


def test_uncommitted_write_adds_no_records(reader, tmp_path):
    WarcWriter({"path": str(tmp_path)}).write(iter([pa.RecordBatch.from_pylist(ROWS)]))
    assert len(read_all(reader(write(tmp_path)))) == len(ROWS)


def test_reads_third_party_archive(reader, tmp_path):
    block = b"HTTP/1.0 301 Moved\r\ncontent-type: text/plain\r\n\r\nbody"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nX-Note: one\r\n\ttwo\r\nX-Note: three\r\n"
    )
    header += (
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(header + block + b"\r\n\r\n")
    )
    (row,) = read_all(reader(tmp_path / "crawl.warc.gz"))
    assert (row["record_type"], row["headers"]) == (
        "response",
        [("x-note", "one two, three")],
    )
    assert (row["http_status"], row["http_content_type"], row["payload"]) == (
        301,
        "text/plain",
        b"body",
    )


@pytest.mark.parametrize(
    "name, pack", [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_archive_raises_error_with_file_name(reader, tmp_path, name, pack):
    # Deliberately truncate the archive.
    (tmp_path / name).write_bytes(pack(records.serialize_record(ROWS[9]))[:-20])
    with pytest.raises(records.WarcError, match=name):
        read_all(reader(tmp_path))


def test_pages_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    rows = [(n, f"http://example.com/{n}", "<p>é same</p>") for n in range(20)]
    rows += [
        (None, None, "<p>é same</p>"),
        (30, "http://a\r\nWARC-Type: x", None),
        (31, None, ""),
        (32, "", LONG_TEXT),
    ]
    rows += [(33, "http://twice", FAKE_RECORD_PAYLOAD[:-2].decode())] * 2
    write_warc(
        build_page_records(
            with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)),
            DATE,
            min_bytes=1,
        ),
        str(tmp_path),
    )
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record = (
            ("revisit", 19)
            if b"same" in payload and page_id != 19
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record,
        ] += 1
    assert (
        Counter(row[:5] for row in read_archived_pages(spark, str(tmp_path)).collect())
        == expected
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"same</p>")
            for file in tmp_path.glob("part-*")
        )
        == 1
    )


def test_empty_table(spark, tmp_path):
    write_warc(
        build_page_records(make_df(spark, PAGE_SCHEMA, []), DATE), str(tmp_path / "new")
    )
    assert read_warc(spark, str(tmp_path / "new")).count() == 0


def test_round_trip_works_from_worker_thread_and_deduplicates_empty_payloads(
    spark, tmp_path
):
    def round_trip() -> list[tuple]:
        write_warc(
            build_page_records(
                make_df(spark, PAGE_SCHEMA, [(1, "u", ""), (2, "v", None)]), DATE
            ),
            str(tmp_path),
        )
        return sorted(
            map(
                tuple,
                read_archived_pages(spark, str(tmp_path))
                .select("page_id", "refers_to")
                .collect(),
            )
        )

    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(round_trip).result() == [(1, 2), (2, None)]
