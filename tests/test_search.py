import base64
import json
from itertools import product
from pathlib import Path

import pytest
from reelwright.plans.search.entries import extract_search_words
from reelwright.plans.search.keys import search_keys, generate_prefix_keys
from reelwright.sources.tables import SCHEMAS
from tests.support import make_df, collect_sorted_tuples

ENTRY_SCHEMA = (
    "kind string, entry_id string, content_type string, title string, risk int"
)
SCORED_KEY_SCHEMA = "search_key string, highlight string, score double"
POSTING_SCHEMA = (
    f"kind string, entry_id string, content_type string, risk int, {SCORED_KEY_SCHEMA}"
)
READINGS = {"长": ["chang", "zhang"], "乐": ["le", "yue", "yao"], "大": ["da"]}


def make_readings_df(spark):
    rows = [
        (char, reading) for char, readings in READINGS.items() for reading in readings
    ]
    return make_df(
        spark,
        SCHEMAS["char_readings"],
        [*rows, ("大", "DA"), ("无", ""), ("a", "never")],
    )


def test_extract_search_words_applies_rules_per_entry_kind(spark):
    titles = {
        "long": "大片 Two！",
        "subject": "abcdefgh-ijkl-mn",
        "clip": "go-1-go 大片",
        "person": "A. Lee",
    }
    entries_df = make_df(
        spark, "kind string, title string", [*titles.items(), ("partner", "……")]
    )
    assert collect_sorted_tuples(extract_search_words(entries_df)) == [
        ("clip", "go", 0.5),
        ("clip", "大片", 0.5),
        ("long", "Two", 1 - 2 / 5),
        ("long", "大片Two", 1),
        ("person", "ALee", 1),
        ("subject", "abcdefghij", 1),
        ("subject", "ij", 1 - 8 / 10),
    ]


def test_prefix_keys_cover_every_spelling_of_highly_ambiguous_word(spark):
    units = [*"长乐长乐大无长乐长乐", "Ab", "7"]
    unit_readings = [READINGS.get(unit, [unit.lower()]) for unit in units]
    expected_keys = {
        (prefix_length, key)
        for prefix_length in range(1, len(units) + 1)
        for parts in product(*unit_readings[:prefix_length])
        for key in (
            "".join(parts),
            "".join(parts[:-1]) + parts[-1][0],
            "".join(part[0] for part in parts),
        )
    }
    words_df = make_df(spark, "word string", [("".join(units),)] * 2)
    assert (
        set(
            collect_sorted_tuples(
                generate_prefix_keys(words_df, make_readings_df(spark)),
                "typed",
                "search_key",
            )
        )
        == expected_keys
    )
    truncated_df = generate_prefix_keys(words_df, make_readings_df(spark), key_length=4)
    assert set(collect_sorted_tuples(truncated_df, "search_key")) == {
        (key[:4],) for _, key in expected_keys
    }


def test_word_with_too_many_spellings_fails_fast_with_entry_id(spark):
    words_df = make_df(
        spark,
        "kind string, entry_id string, word string, weight double",
        [("person", "p7", "乐" * 40, 1.0)],
    )
    with pytest.raises(Exception, match="of p7 has over"):
        search_keys(words_df, make_readings_df(spark)).count()


def test_search_keys_keep_highest_scoring_word_per_key(spark):
    rows = [
        ("long", "x", "大A", 1.0),
        ("long", "x", "Da", 0.9),
        ("long", "x", "a", 0.5),
    ]
    words_df = make_df(
        spark, "kind string, entry_id string, word string, weight double", rows
    )
    keys_df = search_keys(words_df, make_readings_df(spark))
    expected = [("a", "a", 0.65), ("d", "D", 0.93), ("da", "大A", 1), ("daa", "大A", 1)]
    assert (
        collect_sorted_tuples(keys_df, "search_key", "highlight", "match_score")
        == expected
    )


def read_exported_documents(run, name: str) -> dict[tuple[int, str], dict]:
    """Parse a bulk export into the documents the search engine would index, keyed by (tier, document id)."""
    documents = {}
    for file in Path(run.store.latest(f"bulk/{name}").data).glob("tier=*/*.txt"):
        lines = [json.loads(line) for line in file.read_bytes().splitlines()]
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            documents[
                int(action["index"]["_index"].removeprefix(f"{name}_")),
                action["index"]["_id"],
            ] = document
    return documents
