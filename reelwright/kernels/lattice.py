"""Per-task prefix matching of each word's readings against the sorted typed texts in a tile."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

_WORDS_PER_BATCH = 1024


def match_spelling_prefixes(
    readings: Sequence[Sequence[str]], texts: Sequence[str]
) -> dict[int, int]:
    """Map the index of each text that matches a key of the word to the maximum number of units it covers.

    ``texts`` must be sorted and distinct. A spelling is pruned once no text starts with it, and identical prefixes
    are deduplicated, so the cost depends on the matching texts rather than on the number of possible spellings.
    """

    def extend_prefixes(
        prefixes: Iterable[str], suffixes: Iterable[str]
    ) -> dict[str, int]:
        positions = {
            key: bisect_left(texts, key)
            for key in (prefix + suffix for prefix in prefixes for suffix in suffixes)
        }
        return {
            key: idx
            for key, idx in positions.items()
            if idx < len(texts) and texts[idx].startswith(key)
        }

    matches = {}
    full_prefixes = [""]
    initial_prefixes = [""]
    for units, unit_readings in enumerate(readings, 1):
        initials = {reading[0] for reading in unit_readings}
        partial_prefixes = extend_prefixes(full_prefixes, initials)
        full_prefixes = extend_prefixes(full_prefixes, unit_readings)
        initial_prefixes = extend_prefixes(initial_prefixes, initials)
        keys = partial_prefixes | full_prefixes | initial_prefixes
        matches.update({idx: units for key, idx in keys.items() if texts[idx] == key})
        if not full_prefixes and not initial_prefixes:
            break
    return matches


def match_tile(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the matches in a tile where each row holds either a ``word`` with its ``readings`` or a ``request``."""
    words = tile.filter(pc.is_valid(tile["word"]))
    requests = tile["request"].drop_null().combine_chunks()
    requests = requests.take(pc.sort_indices(requests.field("typed")))
    texts = requests.field("typed").to_pylist()
    for batch in words.to_batches(_WORDS_PER_BATCH):
        matches_per_word = (
            match_spelling_prefixes(readings, texts)
            for readings in batch["readings"].to_pylist()
        )
        if matches := [
            (row, *match)
            for row, word_matches in enumerate(matches_per_word)
            for match in word_matches.items()
        ]:
            word_idx, request_idx, units = (
                pa.array(column, pa.int32()) for column in zip(*matches)
            )
            n_units = pc.list_value_length(batch["readings"]).take(word_idx)
            columns = [
                batch["word"].take(word_idx),
                requests.take(request_idx),
                units,
                n_units,
            ]
            yield pa.record_batch(columns, ["word", "request", "units", "n_units"])
