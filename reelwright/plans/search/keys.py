"""Expand words into the romanized search keys that a viewer may type for them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import collect_sorted_list
from reelwright.functions.text import units
from reelwright.operators.frames import repartition_by_keys
from reelwright.operators.joins import shuffled_join
from reelwright.operators.ranking import first_per_key
from reelwright.plans.search.entries import ENTRY_KEYS

# A key's match score combines the word's position in the title with the fraction of the word that the key covers.
WORD_SCORE_WEIGHT = 0.7
COVERAGE_SCORE_WEIGHT = 0.3

# Above this limit, one word would take more index space than a whole catalogue; twenty ambiguous ideographs can be
# enough. The ``answers`` module matches such words without enumerating their spellings.
MAX_SPELLINGS = 1 << 24
_SPELLINGS_PER_CHUNK = 512
_SPELLING_COUNT_EXPR = (
    "aggregate(readings, 1D, (product, options) -> product * size(options))"
)


def get_word_readings(
    words: DataFrame, char_readings: DataFrame, max_units: int | None = None
) -> DataFrame:
    """Return each distinct ``word`` with its ``readings`` (the ways to type each unit) and an ``example`` entry."""
    # Safe to broadcast: one row per ideograph, so the size is bounded by the character set, not the catalogue.
    readings_lookup = (
        char_readings.filter(
            "reading != '' AND length(glyph) = 1 AND octet_length(glyph) > 1"
        )
        .groupBy(F.expr("glyph AS unit"))
        .agg(F.expr("sort_array(collect_set(lower(reading))) AS known"))
    )
    example_entry = (
        F.min("entry_id") if "entry_id" in words.columns else F.lit("an entry")
    )
    distinct_words = words.groupBy("word").agg(example_entry.alias("example"))
    word_units = distinct_words.select(
        "*", F.posexplode(units("word")).alias("place", "unit")
    )
    if max_units:
        word_units = word_units.filter(f"place < {max_units}")
    unit_readings = word_units.join(F.broadcast(readings_lookup), "unit", "left")
    readings = collect_sorted_list("coalesce(known, array(lower(unit)))", "place")
    return unit_readings.groupBy("word", "example").agg(readings.alias("readings"))


def find_words_over_spelling_limit(
    words: DataFrame, char_readings: DataFrame, most_spellings: int
) -> DataFrame:
    """Return each distinct ``word`` that has more than ``most_spellings`` spellings."""
    return (
        get_word_readings(words, char_readings)
        .filter(f"{_SPELLING_COUNT_EXPR} > {most_spellings}")
        .select("word")
    )


def generate_prefix_keys(
    words: DataFrame,
    char_readings: DataFrame,
    key_length: int | None = None,
    most_spellings: int | None = MAX_SPELLINGS,
) -> DataFrame:
    """Generate a ``search_key`` for every prefix and reading of each distinct ``word``.

    A key covers the first ``typed`` of the word's ``n_units`` units, spelled in full, in full with the last unit
    reduced to its initial, or as initials only. Spellings multiply with every ambiguous ideograph and all are kept:
    they are enumerated in mixed radix and split into chunks, so a word with millions of them is spread across many
    tasks instead of forming one large row. Each prefix is emitted by the first spelling that contains it.

    If ``key_length`` is set, keys are truncated to that many characters and units that cannot affect them are not
    expanded. Unless ``most_spellings`` is None, a word over that limit raises an error naming its entry before
    any word is expanded.
    """
    error_expr = f"raise_error('the word ' || word || ' of ' || example || ' has over {most_spellings} spellings')"
    checked_readings_expr = (
        "readings"
        if most_spellings is None
        else f"if({_SPELLING_COUNT_EXPR} > {most_spellings}, {error_expr}, readings)"
    )
    spelling_counts = get_word_readings(words, char_readings, key_length).selectExpr(
        "*",
        f"""aggregate({checked_readings_expr}, array(1L),
            (counts, options) -> array_append(counts, element_at(counts, -1) * size(options))) AS counts""",
    )
    last_index_expr = "element_at(counts, -1) - 1"
    chunks = spelling_counts.selectExpr(
        "*",
        f"explode(sequence(0L, {last_index_expr}, {_SPELLINGS_PER_CHUNK})) AS first",
    )
    parts_expr = "transform(readings, (options, i) -> options[int(spelling div counts[i] % size(options))])"
    spellings = (
        repartition_by_keys(chunks, "word", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_SPELLINGS_PER_CHUNK - 1}, {last_index_expr}))) AS spelling",
        )
        .selectExpr("*", f"{parts_expr} AS parts")
        .selectExpr(
            "*", "array_join(transform(parts, part -> left(part, 1)), '') AS initials"
        )
    )
    prefixes = spellings.selectExpr(
        "*", "explode(sequence(1, size(parts))) AS typed"
    ).filter("spelling < counts[typed]")
    keys_expr = """array_distinct(array(
        array_join(slice(parts, 1, typed), ''),
        concat(array_join(slice(parts, 1, typed - 1), ''), substring(initials, typed, 1)),
        left(initials, typed)))"""
    prefix_keys = prefixes.selectExpr(
        "word", "typed", "size(parts) AS n_units", f"explode({keys_expr}) AS search_key"
    )
    return (
        prefix_keys.withColumn("search_key", F.expr(f"left(search_key, {key_length})"))
        if key_length
        else prefix_keys
    )


def match_score(matched_units: str, n_units: str) -> str:
    """Return SQL that scores a key covering ``matched_units`` of a word's ``n_units``, using its ``weight`` column."""
    return f"round({WORD_SCORE_WEIGHT}D * weight + {COVERAGE_SCORE_WEIGHT}D * {matched_units} / {n_units}, 9)"


def select_best_matches(keyed_words: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Keep the highest ``match_score`` and its ``highlight`` per ``group_keys`` and ``search_key``.

    ``keyed_words`` holds weighted words joined to the output of ``generate_prefix_keys``. Extra columns are preserved.
    """
    passthrough_columns = [
        column
        for column in keyed_words.columns
        if column not in ("word", "weight", "typed", "n_units")
    ]
    matches = keyed_words.selectExpr(
        *passthrough_columns,
        "left(word, typed) AS highlight",
        f"{match_score('typed', 'n_units')} AS match_score",
    )
    return first_per_key(
        matches, [*group_keys, "search_key"], [F.desc("match_score"), "highlight"]
    )


def search_keys(
    words: DataFrame,
    char_readings: DataFrame,
    group_keys: Sequence[str] = tuple(ENTRY_KEYS),
    most_spellings: int | None = MAX_SPELLINGS,
) -> DataFrame:
    """Return the best matches for all prefix keys of the weighted words. Each distinct word is expanded only once."""
    prefix_keys = generate_prefix_keys(
        words, char_readings, most_spellings=most_spellings
    )
    return select_best_matches(shuffled_join(words, prefix_keys, ["word"]), group_keys)
