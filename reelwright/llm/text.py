"""Executor-side text processing: chunk texts and tokenize them into hashed words and shingles.

A word is a lowercased run of letters, marks and digits. Ideographs and kana are written without spaces, so
each character counts as a word. Punctuation and whitespace never affect a word's hash.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelwright.llm.arrays import HASH_MULTIPLIER, sizes_to_offsets, mix, concat_ranges

# Intermediate arrays use tens of bytes per character, so limit how much text a task processes at a time.
CHUNK_SIZE = 1 << 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_WORD_BREAK_PATTERN = re.compile(r"[\s.,。、]")
# Code point range covering kana and the CJK unified ideographs.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since each batch is copied several times."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_by_size(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes``. Texts are never split, and each adds a fixed overhead."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 64)[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // target_bytes, prepend=-1))
    for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
        yield texts[start:end]


def iter_decoded_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode the output of ``to_utf8_bytes`` in chunks. Invalid bytes become the replacement character."""
    for chunk in slice_by_size(texts, CHUNK_SIZE):
        yield [text.decode(errors="replace") for text in chunk.to_pylist()]


def map_texts(
    text: Column | str, return_type: str, func: Callable[[list[str]], pa.Array]
) -> Column:
    """Apply ``func`` to chunks of whole texts, producing a column of ``return_type``. Null is treated as empty.

    Spark broadcasts everything that ``func`` captures, so its closure must be bounded in size.
    """
    limit_batch_bytes(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(chunk).cast(arrow_type) for chunk in iter_decoded_chunks(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return apply_in_chunks(to_utf8_bytes(text))


def text_offsets(texts: Sequence[str]) -> np.ndarray:
    """Return each text's start offset in the newline-terminated concatenation, followed by the total length."""
    return sizes_to_offsets([len(text) + 1 for text in texts])


def iter_code_points(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, code points) chunks of the concatenated, newline-terminated texts, split at word boundaries."""
    joined = "\n".join(texts) + "\n"
    start = 0
    while start < len(joined):
        end = _WORD_BREAK_PATTERN.search(
            joined, min(start + CHUNK_SIZE, len(joined) - 1)
        ).end()
        yield start, np.frombuffer(
            joined[start:end].encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        start = end


def fold_case_and_mask(points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase the code points in the given Unicode categories and replace all others with zero."""
    counts = np.bincount(points)
    lookup_table = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(points)


@dataclass(frozen=True)
class Words:
    """The words of several texts as flat arrays. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are code point offsets within the word's own text. ``stems`` has one row of hashes
    per requested stem length; a word shorter than that length is its own stem.
    """

    hashes: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def _find_word_boundaries(
    in_word: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_spaced_script = (letters != 0) & (
        (letters < _FIRST_UNSPACED) | (letters > _LAST_UNSPACED)
    )
    continues_word = np.concatenate(
        [[False], is_spaced_script[:-1] & is_spaced_script[1:], [False]]
    )
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def extract_words(
    texts: Sequence[str], stem_lengths: Sequence[int] = (), punctuation: bool = False
) -> Words:
    """Tokenize texts and compute vectorized polynomial word hashes as differences of prefix sums.

    If ``punctuation`` is true, each punctuation mark and symbol also counts as a word.
    """
    inverse_multiplier = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    chunk_results = []
    for offset, points in iter_code_points(texts):
        letters = fold_case_and_mask(points, "LMN")
        word_chars = fold_case_and_mask(points, "LMNPS") if punctuation else letters
        starts, ends = _find_word_boundaries(word_chars != 0, letters)
        prefix_sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(
            word_chars * np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(letters))),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.broadcast_to(inverse_multiplier, len(letters)))[
            starts
        ]
        span_ends = np.stack(
            [ends, *(np.minimum(starts + length, ends) for length in stem_lengths)]
        )
        chunk_results.append(
            (
                mix((prefix_sums[span_ends] - prefix_sums[starts]) * inverse_powers),
                starts + offset,
                ends + offset,
            )
        )
    hashes, starts, ends = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*chunk_results)
    )
    text_starts = text_offsets(texts)
    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(
        hashes[0], hashes[1:], starts - base_offsets, ends - base_offsets, bounds
    )


@dataclass(frozen=True)
class Shingles:
    """The word shingles of several texts, laid out like ``Words``. ``letters`` is each shingle's letter count."""

    hashes: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def build_shingles(words: Words, size: int) -> Shingles:
    """Build all shingles of ``size`` consecutive words. A shorter text yields one, or none if it has no words."""
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    start_idx = concat_ranges(words.bounds[:-1], n_shingles)
    end_idx = start_idx + np.repeat(np.minimum(n_words, size), n_shingles)
    hashes = np.zeros(len(start_idx), np.uint64)
    for step in range(size):
        hashes = hashes * HASH_MULTIPLIER + words.hashes.take(
            start_idx + step, mode="clip"
        ) * (start_idx + step < end_idx)
    letter_offsets = sizes_to_offsets(words.ends - words.starts)
    return Shingles(
        mix(hashes),
        letter_offsets[end_idx] - letter_offsets[start_idx],
        words.starts[start_idx],
        words.ends[end_idx - 1],
        sizes_to_offsets(n_shingles),
    )
