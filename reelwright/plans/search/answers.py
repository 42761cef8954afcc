"""Typeahead search that matches queries against word readings without enumerating spellings.

Results equal those of the prefix index, and also cover words that are too ambiguous to index. Queries are sorted
and range-partitioned. Each word is routed only to the ranges containing a query that shares a prefix with one of
its keys, and is matched there as described in ``kernels.lattice``. Non-matching word-query pairs are never
produced, and skewed ranges are sharded across several tasks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import RISK_LIMIT
from reelwright.functions.text import cleaned
from reelwright.kernels.lattice import match_tile
from reelwright.operators.frames import repartition_by_keys, union_all
from reelwright.operators.joins import salted_join
from reelwright.operators.ranking import number_rows, top_n
from reelwright.plans.search import index
from reelwright.plans.search.entries import ENTRY_KEYS
from reelwright.plans.search.keys import (
    select_best_matches,
    generate_prefix_keys,
    get_word_readings,
)
from reelwright.sources.scratch import materialize

TILE_SIZE = 50_000

_ROUTING_PREFIX_LENGTH = 4


def get_full_title_words(entries: DataFrame) -> DataFrame:
    """Return each entry's cleaned, untruncated title as a single word with weight 1."""
    return entries.select(
        *ENTRY_KEYS, cleaned("title").alias("word"), F.lit(1.0).alias("weight")
    ).filter("word != ''")


def match_words_to_requests(
    words: DataFrame,
    requests: DataFrame,
    char_readings: DataFrame,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Pair each distinct stored ``word`` with the requests whose query is one of its prefix keys.

    A match covers ``units`` of the word's ``n_units``. ``requests`` must have one row per ``typed`` query; its other
    columns are preserved. Each task handles at most ``tile`` requests and roughly as many words.
    """
    request_expr = f"struct({', '.join(requests.columns)}) AS request"
    ranged_requests = number_rows(requests, [], ["typed"]).selectExpr(
        f"(rank - 1) div {tile} AS range", request_expr
    )
    routes = ranged_requests.selectExpr(
        f"left(request.typed, {_ROUTING_PREFIX_LENGTH}) AS search_key", "range"
    ).distinct()
    routing_keys = generate_prefix_keys(
        words, char_readings, _ROUTING_PREFIX_LENGTH, most_spellings=None
    )
    routed_words = salted_join(
        materialize(routing_keys.select("word", "search_key")),
        routes,
        ["search_key"],
        ["word"],
    )
    word_ranges = materialize(routed_words.select("word", "range").distinct())
    shard_counts = word_ranges.groupBy("range").agg(
        F.expr(f"ceil(count(*) / {tile}) AS shares")
    )
    words_to_shard = salted_join(word_ranges, shard_counts, ["range"], ["word"]).join(
        get_word_readings(word_ranges, char_readings), "word"
    )
    sharded_inputs = [
        words_to_shard.selectExpr(
            "range", "pmod(xxhash64(word), shares) AS share", "word", "readings"
        ),
        ranged_requests.join(shard_counts, "range").selectExpr(
            "range", "explode(sequence(0L, shares - 1)) AS share", "request"
        ),
    ]

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return match_tile(pa.Table.from_batches(list(batches)))

    tiles = repartition_by_keys(union_all(sharded_inputs), "range", "share")
    schema = (
        f"word string, request {dict(tiles.dtypes)['request']}, units int, n_units int"
    )
    return (
        tiles.groupBy("range", "share")
        .applyInArrow(match_batches, schema)
        .select("word", "request.*", "units", "n_units")
    )


def build_typeahead_results(
    requests: DataFrame,
    entries: DataFrame,
    words: DataFrame,
    char_readings: DataFrame,
    demand: DataFrame,
    weights: index.Weights = index.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the top entries within the risk limit for each requested ``tier``, ``typed`` query and content type.

    ``words`` holds the entries' stored weighted words and ``demand`` their demand. Entries are scored, ranked and
    truncated as in the index; ``n_matches`` is the count before truncation. Requests are deduplicated, and those
    with a null tier or query, or with no match, produce no rows.
    """
    queries = (
        requests.dropna(subset=["tier", "typed"])
        .groupBy("typed")
        .agg(F.expr("collect_set(tier) AS tiers"))
    )
    matched_keys = match_words_to_requests(words, queries, char_readings).selectExpr(
        "word", "typed AS search_key", "tiers", "units AS typed", "n_units"
    )
    matches = select_best_matches(
        salted_join(words, matched_keys, ["word"], ENTRY_KEYS), ENTRY_KEYS
    )
    scored = index.with_score(
        matches.join(entries.drop("title"), ENTRY_KEYS), demand, weights
    )
    tiered = scored.selectExpr("*", "explode(tiers) AS tier").withColumnRenamed(
        "search_key", "typed"
    )
    allowed = materialize(
        tiered.filter(f"bigint(risk) + tier <= {RISK_LIMIT}").drop("tiers", "risk")
    )
    group_keys = ["tier", "typed", "content_type"]
    match_counts = allowed.groupBy(*group_keys).agg(F.expr("count(*) AS n_matches"))
    top_matches = top_n(allowed, group_keys, index.best_first(), index.LIST_SIZE).join(
        match_counts, group_keys
    )
    return top_matches.select(
        *group_keys, "rank", *ENTRY_KEYS, "highlight", "score", "n_matches"
    )
