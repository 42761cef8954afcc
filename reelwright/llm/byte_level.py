"""Word splitting for byte-level tokenizers, where a word is a span that encodes the same way in any context.

Such a tokenizer splits text into runs of letters, digits, other symbols and whitespace, and attaches a leading
space to the run that follows it. There is therefore always a token boundary before the last whitespace character
preceding a run, after that character unless it is a space, and between an ASCII letter and an ASCII non-letter.
"""

from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwright.llm.arrays import (
    to_list_array,
    to_string_array,
    sizes_to_offsets,
    to_byte_buffer,
)

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BEFORE, _BETWEEN = 1, 2
_WORDS_PER_BATCH = 256


def is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits as described above, without altering the text or consuming whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_unsafe_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or token.content.split() != [token.content]
        for token in added_tokens
    )
    has_standard_split = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return has_standard_split and tokenizer.normalizer is None and not has_unsafe_tokens


class ByteLevelWordEncoder:
    """Splits texts into words and encodes them. The tokenizer must satisfy ``is_byte_level``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # The vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        letters = list(ascii_letters.encode())
        non_whitespace = np.setdiff1d(np.arange(ord("!"), 256), _WHITESPACE_LEAD_BYTES)
        # Lookup table of split flags for each pair of adjacent bytes.
        self.rules = np.zeros((256, 256), np.uint8)
        self.rules[ord(" "), non_whitespace] = _BEFORE
        self.rules[ord("\n"), non_whitespace] = _BEFORE | _BETWEEN
        self.rules[np.ix_(letters, np.setdiff1d(np.arange(128), letters))] = _BETWEEN
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content = list(token.content.encode())
            self.rules[:, content[0]] = self.rules[content[:-1], content[1:]] = 0
            self.token_bytes[token_id] = len(content)

    def _rules_at(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split flags for each byte and its successor in the same text, plus a trailing zero."""
        rules = np.zeros(len(data) + 1, np.uint8)
        rules[: len(data[1:])] = self.rules.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        rules[offsets[1:] - 1] = 0
        return rules

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words that concatenate back to the original text."""
        data, offsets = to_byte_buffer(texts)
        rules = self._rules_at(data, offsets)
        is_boundary = (rules & _BEFORE | np.roll(rules, 1) & _BETWEEN) != 0
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_list_array(
            np.searchsorted(word_offsets, offsets), to_string_array(data, word_offsets)
        )

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Words are concatenated at safe boundaries, then ids are split by byte offset."""
        data, offsets = to_byte_buffer(words)
        is_segment_start = self._rules_at(data, offsets)[offsets] & _BEFORE == 0
        is_segment_start[::_WORDS_PER_BATCH] = True
        segments = to_string_array(data, offsets[is_segment_start]).to_pylist()
        batch_starts = np.cumsum(is_segment_start)[:-1:_WORDS_PER_BATCH] - 1
        ids = []
        for start, end in zip(batch_starts, [*batch_starts[1:], len(segments)]):
            options = {"is_pretokenized": True, "add_special_tokens": False}
            ids += self.tokenizer.encode_batch_fast([segments[start:end]], **options)[
                0
            ].ids
        ids = np.array(ids, np.uint32)
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets), ids
        )
