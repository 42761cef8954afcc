import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwright.llm.byte_level import ByteLevelWordEncoder
from reelwright.llm.token_files import frames
from reelwright.llm.token_files.dataset import (
    read_index,
    read_records,
    read_shuffled,
    write_token_files,
)
from reelwright.llm.tokens import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
WORDS = ByteLevelWordEncoder(TOKENIZER)
EDGE_CASE_TEXTS = [
    "It's  ΟΔΟΣ İ e \u0301\x1c1,5\u2003x \u00a0y",
    "a  <|endoftext|> b",
    "ends \n ",
    " \n\n starts",
]
ROWS = [
    *((-n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n, generate_text(n, n)) for n in range(1, 60)),
    *EDGE_CASE_ROWS,
]


def ids_of(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


EXPECTED_TOKEN_IDS = [
    (n, ids_of(text))
    for n, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
]


def write(spark, folder, rows=ROWS) -> str:
    write_token_files(documents(spark, rows), str(folder), TOKENIZER_PATH, 2)
    return str(folder)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("token files")
    write(spark, folder)
    return folder


def test_frame_contains_length_payload_and_masked_checksums():
    def masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack("<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 5)
    assert frames.encode_frame(b"hello") == length + masked_crc(
        length
    ) + b"hello" + masked_crc(b"hello")


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.lists(st.integers(0, 2**32 - 1)),
        )
    )
)
def test_arbitrary_sequences_round_trip_through_framing(sequences):
    data = b"".join(
        frames.encode_frame(frames.serialize_sequence(n, np.array(ids, np.uint32)))
        for n, ids in sequences
    )
    assert [
        (n, ids.tolist())
        for n, ids in map(frames.deserialize, frames.iter_payloads(data))
    ] == sequences


def test_detects_corruption_and_truncation_at_every_byte():
    data = frames.encode_frame(b"some payload")
    bit_flipped_frames = [
        data[:n] + bytes([data[n] ^ 0x10]) + data[n + 1 :] for n in range(len(data))
    ]
    for corrupt_frame in bit_flipped_frames + [data[:n] for n in range(1, len(data))]:
        with pytest.raises(frames.CorruptRecordError):
            list(frames.iter_payloads(corrupt_frame))


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2003\u3000\u1680'sé語1.", max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_texts_are_split_only_at_pre_token_boundaries(texts):
    def pre_tokenize(text: str) -> list[str]:
        return [
            token
            for token, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        ]

    for text, words in zip(
        texts, WORDS.cut(pa.array(["skipped", *texts])[1:]).to_pylist(), strict=True
    ):
        assert [
            token for word in words for token in pre_tokenize(word)
        ] == pre_tokenize(text)
        assert WORDS.ids_of(pa.array(words[::-1], pa.string())).to_pylist() == [
            ids_of(w)[:-1] for w in words[::-1]
        ]


def test_record_files_contain_all_documents_in_order(dataset):
    data = b"".join(
        file.read_bytes() for file in sorted((dataset / "records").iterdir())
    )
    assert len(list((dataset / "records").iterdir())) > 1
    assert [
        (n, ids.tolist())
        for n, ids in map(frames.deserialize, frames.iter_payloads(data))
    ] == EXPECTED_TOKEN_IDS


def test_indexed_read_returns_token_ids_and_start_offsets(spark, dataset):
    actual = (
        read_records(read_index(spark, str(dataset)), str(dataset))
        .orderBy("record")
        .collect()
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == EXPECTED_TOKEN_IDS
    assert [row.record for row in actual] == list(range(len(ROWS)))
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in EXPECTED_TOKEN_IDS[:-1]),
    ]


def test_shuffled_epoch_is_a_resumable_permutation(spark, dataset):
    def read_epoch(seed: int, **kwargs) -> list[tuple]:
        rows = (
            read_shuffled(spark, str(dataset), seed, **kwargs)
            .select("position", "record", "ids")
            .collect()
        )
        return [
            (row.record, np.frombuffer(row.ids, "<u4").tolist()) for row in sorted(rows)
        ]

    first_epoch = read_epoch(1)
    assert (
        sorted(first_epoch)
        == [(record, ids) for record, (_, ids) in enumerate(EXPECTED_TOKEN_IDS)]
        != first_epoch
        != read_epoch(2)
    )
    assert read_epoch(1, first=20, count=7) == first_epoch[20:27]


def test_corrupt_record_fails_only_reads_that_include_it(spark, tmp_path):
    folder = write(spark, tmp_path, [(n, generate_text(n)) for n in range(40)])
    index_df = read_index(spark, folder)
    entry = index_df.filter("doc_id = 17").first()
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.size // 2)
        # Deliberately corrupt the record.
        file.write(b"\xff\xff\xff")
    assert len(read_records(index_df.filter("doc_id != 17"), folder).collect()) == 39
    with pytest.raises(PythonException, match=f"{entry.file}.*checksum"):
        read_records(index_df, folder).collect()


def test_orphaned_files_are_ignored_and_overwrite_is_rejected(spark, tmp_path):
    folder = write(spark, tmp_path, [(1, "one"), (1, "one"), (2, None)])
    (tmp_path / "records" / "part-0000000-lost.records").write_bytes(b"half a record")
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, tmp_path, [(3, "three")])
    assert Counter(
        row.doc_id for row in read_records(read_index(spark, folder), folder).collect()
    ) == {1: 2, 2: 1}


def test_empty_table(spark, tmp_path):
    assert read_shuffled(spark, write(spark, tmp_path, []), 0).collect() == []
