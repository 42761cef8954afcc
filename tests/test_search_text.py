import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from reelwright.jobs.run import Run
from reelwright.kernels.lattice import match_spelling_prefixes
from reelwright.plans.search import answers
from reelwright.sources.tables import SCHEMAS
from tests import plain
from tests.messages import program
from tests.support import make_df, movie, collect_sorted_tuples, write_tables

ENTRY_SCHEMA = "kind string, entry_id string, title string"
LEXICON_SCHEMA = "word string, cost int"
REQUEST_SCHEMA = "tier int, typed string"
READINGS = {
    "长": ["chang", "zhang"],
    "乐": ["le", "yao", "yue"],
    "大": ["da"],
    "西": ["xi"],
    "安": ["a", "an"],
}
READING_ROWS = [
    (char, reading) for char, readings in READINGS.items() for reading in readings
]


def random_texts(alphabet: str, count: int, max_length: int) -> list[str]:
    rng = random.Random(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def column(spark, name: str, values: list):
    return make_df(spark, f"{name} string", [(value,) for value in values])


def enumerate_segmentations(text: str, costs: dict[str, int]) -> list[list[str]]:
    prefixes = (text[:size] for size in range(1, len(text) + 1) if text[:size] in costs)
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :], costs)
        ]
        if text
        else [[]]
    )


@settings(database=None, deadline=None)
@given(
    st.text("长乐西安无aN7", min_size=1, max_size=6),
    st.sets(st.text("anxilezc7", max_size=4)),
    st.randoms(),
)
def test_match_spelling_prefixes_finds_exactly_the_reference_keys(
    word, extra_texts, rng
):
    keys = plain.reference_search_keys(word, READINGS)
    texts = sorted({*rng.sample(sorted(keys), min(len(keys), 5)), *extra_texts})
    matches = match_spelling_prefixes(plain.unit_readings(word, READINGS), texts)
    assert matches == {
        index: keys[text] for index, text in enumerate(texts) if text in keys
    }


def test_small_tiles_do_not_drop_or_duplicate_matches(spark):
    words = sorted(
        {f"长{text}" for text in random_texts("长乐西安aB1", 40, 4)} | {"西安", "无"}
    )
    keys_by_word = {word: plain.reference_search_keys(word, READINGS) for word in words}
    queries = sorted({key for word_keys in keys_by_word.values() for key in word_keys})[
        ::2
    ] + ["", "zhangq", "Z"]
    readings_df = make_df(spark, SCHEMAS["char_readings"], READING_ROWS)
    matches_df = answers.match_words_to_requests(
        column(spark, "word", words),
        column(spark, "typed", queries),
        readings_df,
        tile=9,
    )
    expected = [
        (word, text, word_keys[text])
        for word, word_keys in keys_by_word.items()
        for text in queries
        if text in word_keys
    ]
    assert collect_sorted_tuples(matches_df, "word", "typed", "units") == sorted(
        expected
    )


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Return a Run over a catalogue with 西安 as a word, a title with 3^40 spellings, and later updates to two titles."""
    base_dir = tmp_path_factory.mktemp("search_text")
    titles = {"m1": "大西安", "m2": "长西安", "m3": "乐" * 40}
    programs = [
        movie(key, sid, title=title) for key, (sid, title) in enumerate(titles.items())
    ]
    updates = [
        program(1, "10:00", "m1", "大西安", riskFlag=1),
        program(2, "10:00", "m2", "Other"),
    ]
    tags = [{"mapping_id": 1, "tag_name": "西安", "status": 1}]
    rows_by_table = {
        "programs": programs,
        "char_readings": READING_ROWS,
        "program_tags": tags,
        "topic_messages": updates,
    }
    return Run(
        spark,
        write_tables(base_dir / "tables", **rows_by_table),
        store=str(base_dir / "store"),
    )
