"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwright.llm.arrays import (
    to_list_array,
    to_string_array,
    sizes_to_offsets,
    to_byte_buffer,
    parent_indices,
    concat_ranges,
)
from reelwright.llm.byte_level import ByteLevelWordEncoder, is_byte_level
from reelwright.llm.text import limit_batch_bytes, slice_by_size

_MAX_BATCH_BYTES = 5 << 20
_WORD_BATCH_SIZE = 256
_MAX_CACHE_BYTES = 16 << 20
_SEPARATOR_WORD = "~"
_IS_LETTER, _IS_CLOSING_MARK = (
    np.isin(np.arange(256), list(chars.encode())) for chars in (ascii_letters, ".,;:!?")
)
# Encoding this text reveals whether a tokenizer preserves whitespace or merges across whitespace or punctuation.
_WHITESPACE_PROBE_TEXT = (
    " of the  In\tthe\nit's\r\n1 2 e.g. so, no; to: oh! why? . ,\x0b\x0cé \n\n"
)

# (document ids, flattened token ids, per-document offsets into the token ids)
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class _WhitespaceWordEncoder:
    """Word splitter and encoder for tokenizers that drop whitespace and separate letters from punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.parting = tokenizer.encode(_SEPARATOR_WORD, add_special_tokens=False).ids

    def cut(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        punct_positions = np.flatnonzero(_IS_CLOSING_MARK[data[1:]]) + 1
        punct_positions = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
        spaced = to_string_array(
            np.insert(data, punct_positions, ord(" ")),
            offsets + np.searchsorted(punct_positions, offsets),
        )
        return pc.ascii_split_whitespace(spaced)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words.slice(start, _WORD_BATCH_SIZE).to_pylist()
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [pa.array([], pa.list_(pa.uint32())), *map(self._together, batches)]
        )

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string, falling back to pretokenized input if the separator is ambiguous."""
        text = f" {_SEPARATOR_WORD} ".join([*words, ""])
        ids = np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        sep_positions = np.flatnonzero(np.isin(ids, self.parting))
        if len(self.parting) == 1 and len(sep_positions) == len(words):
            return to_list_array(
                np.append(0, sep_positions - np.arange(len(sep_positions))),
                np.delete(ids, sep_positions),
            )
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_list_array(offsets, np.array(encoding.ids, np.uint32))


class _Encoder:
    """Text encoder local to one Python worker.

    For byte-level tokenizers and those that drop whitespace, a text's token ids are the concatenation of its
    words' ids. Each distinct word is then encoded once and cached, which is several times faster. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, special_strings_as_text: bool):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_strings_as_text
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self.splitter = (
            ByteLevelWordEncoder
            if is_byte_level(self.tokenizer)
            else _WhitespaceWordEncoder
        )(self.tokenizer)
        probe = pa.array([_WHITESPACE_PROBE_TEXT])
        self.encode = (
            self._by_word
            if np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])
            else self._whole
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts and return the flattened token ids and per-text offsets."""
        ids = [
            np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                np.uint32,
            )
            for text in texts
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. Only cache misses are encoded, and they are cached if they fit."""
        positions = pc.index_in(self.words, distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self.splitter.ids_of(new_words)
        word_ids = pa.concat_arrays([self.ids.filter(positions.is_valid()), new_ids])
        if self.words.nbytes + new_words.nbytes < _MAX_CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, new_ids])
        return word_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = self.splitter.cut(texts)
        dict_encoded = pc.list_flatten(word_lists).cast(pa.string()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            word_lists.offsets.to_numpy()
        ].astype(np.int64)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for tokenization: nulls become empty strings and invalid UTF-8 becomes the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def make_document_encoder(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int,
    special_strings_as_text: bool = False,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return an executor-side function that encodes batches of doc_id and text, appending ``end_id`` to each document.

    The text must be prepared with ``sanitize_text``. Only the driver needs the tokenizer file.
    """
    limit_batch_bytes(spark)
    # Workers reuse their copy of a broadcast across tasks, so storing the encoder in it preserves the word cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"], special_strings_as_text
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            start = 0
            for texts in slice_by_size(batch["text"], _MAX_BATCH_BYTES):
                ids, offsets = encoder.encode(texts)
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield batch["doc_id"][
                    start : start + len(texts)
                ], terminated_ids, offsets + np.arange(len(offsets))
                start += len(texts)
            pa.default_memory_pool().release_unused()

    return encode


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = parent_indices(sizes_to_offsets(chunk_counts))
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(chunk_lengths)).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
        }
    )


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    special_strings_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split documents longer than ``max_length`` into chunks.

    Returns one row per chunk: doc_id, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length``, and ``ids`` (packed little-endian uint32). Null or empty text yields only ``end_id``.
    Duplicate rows yield duplicate chunks, other columns are ignored, and empty input yields no chunks. A special
    token's string inside a text is encoded as that token unless ``special_strings_as_text`` is set.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    encode = make_document_encoder(
        documents.sparkSession, tokenizer_path, end_id, special_strings_as_text
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_into_chunks(*encoded, max_length) for encoded in encode(batches))

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
