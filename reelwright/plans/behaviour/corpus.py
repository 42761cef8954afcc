"""Viewing histories as text corpora, for training embeddings with external tools."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from reelwright.domain import IS_LONG_FORM, IS_MOVIE
from reelwright.functions.arrays import collect_sorted_list
from reelwright.functions.dates import before
from reelwright.plans.catalogue.titles import with_title_id

# Hold out the most recent days so that embeddings can be evaluated on unseen data.
HOLDOUT_DAYS = 40
MIN_SCORE = 0.5
CORPUS_TAG_TYPES = (301, 303)


def _filter_before_holdout(total_scores: DataFrame, run_day: date) -> DataFrame:
    return total_scores.filter(
        f"score > {MIN_SCORE} AND {before('optime', run_day, HOLDOUT_DAYS)}"
    )


def _build_corpus_lines(
    df: DataFrame,
    keys: Sequence[str],
    token_col: str,
    order_by: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Build one line per key. Scores are already aggregated per title, so line length is bounded by catalogue size."""
    aggregated = df.groupBy(*keys).agg(
        collect_sorted_list(token_col, *order_by).alias("tokens")
    )
    return aggregated.selectExpr(
        *keys, "array_join(tokens, ',') AS line", f"size(tokens) AS {count_col}"
    )


def build_watch_sequences(total_scores: DataFrame, run_day: date) -> DataFrame:
    """Return titles in viewing order per content type and viewer, keeping sequences of at least two titles."""
    watched = _filter_before_holdout(total_scores.filter(IS_LONG_FORM), run_day)
    return _build_corpus_lines(
        watched, ["content_type", "uid"], "title_id", ["optime"], "n_titles"
    ).filter("n_titles >= 2")


def build_tag_sequences(
    total_scores: DataFrame,
    program_tags: DataFrame,
    current_programs: DataFrame,
    run_day: date,
) -> DataFrame:
    """Return the tag names of each viewer's movies in viewing order."""
    valid_tags = program_tags.filter(
        f"status = 1 AND tag_type IN {CORPUS_TAG_TYPES} AND tag_name IS NOT NULL"
    )
    title_tags = (
        with_title_id(valid_tags, current_programs)
        .select("title_id", "tag_name")
        .distinct()
    )
    watched_tags = _filter_before_holdout(total_scores.filter(IS_MOVIE), run_day).join(
        title_tags, "title_id"
    )
    return _build_corpus_lines(
        watched_tags, ["uid"], "tag_name", ["optime", "title_id"], "n_tags"
    )
