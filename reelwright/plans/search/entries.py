"""Searchable entries and the words they are indexed by. An *entry* is keyed by ``kind`` and ``entry_id``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.domain import SHORT_FORM_TYPES
from reelwright.functions.dates import since_days_ago
from reelwright.functions.text import segments
from reelwright.operators.frames import union_with_label

ENTRY_KEYS = ["kind", "entry_id"]
PARTNER_RISK = 2
TIME_SENSITIVE_TYPES = ("hot", "sports")
FRESH_DAYS = 180

# Viewers don't type more characters of a title than this on a remote control.
MAX_PREFIX_LENGTHS = {"long": 20, "partner": 20, "subject": 10}
MAX_PREFIX_LENGTH_EXPR = (
    "CASE kind "
    + " ".join(
        f"WHEN '{kind}' THEN {max_length}"
        for kind, max_length in MAX_PREFIX_LENGTHS.items()
    )
    + " END"
)
KEYWORD_WEIGHT = 0.5
MIN_KEYWORD_LENGTH = 2


def build_search_entries(
    titles: DataFrame,
    current_catalogue: DataFrame,
    subjects: DataFrame,
    partners: DataFrame,
    run_day: date,
) -> DataFrame:
    """Union long-form titles, fresh clips, subjects, people and partner titles into one table of entries.

    Each entry has a ``content_type``, ``title`` and ``risk``.
    """
    is_fresh = since_days_ago("update_time", run_day, FRESH_DAYS)
    clips = current_catalogue.filter(
        f"""content_type IN {SHORT_FORM_TYPES} AND status = 1 AND title IS NOT NULL AND risk_flag IS NOT NULL
        AND update_time IS NOT NULL AND (content_type NOT IN {TIME_SENSITIVE_TYPES} OR {is_fresh})"""
    )
    online_subjects = (
        subjects.filter("status = 1 AND code IS NOT NULL AND title IS NOT NULL")
        .groupBy("code")
        .agg(F.expr("max_by(struct(title, copyright), subject_id) AS newest"))
    )
    people = (
        current_catalogue.selectExpr("inline(people)")
        .dropna()
        .groupBy("person_sid")
        .agg(F.expr("min(name) AS name"))
    )
    entries_by_kind = {
        "long": titles.select("sid", "content_type", "title", "risk"),
        "clip": clips.select("sid", "content_type", "title", "risk_flag"),
        "subject": online_subjects.selectExpr(
            "code", "'subject'", "newest.title", "if(newest.copyright = 1, 0, 1)"
        ),
        "person": people.selectExpr("person_sid", "'person'", "name", "0"),
        "partner": partners.selectExpr(
            "sid", "program_type", "title", str(PARTNER_RISK)
        ),
    }
    columns = ("entry_id", "content_type", "title", "risk")
    return union_with_label(
        {kind: df.toDF(*columns) for kind, df in entries_by_kind.items()}, "kind"
    )


def has_words() -> Column:
    """Return whether ``extract_search_words`` finds a word in the row's ``title``, i.e. the row has a search key."""
    min_length = F.when(F.col("kind") == "clip", MIN_KEYWORD_LENGTH).otherwise(1)
    return (
        F.array_max(F.transform(segments("title"), lambda segment: F.length(segment)))
        >= min_length
    )


def extract_search_words(
    entries: DataFrame, mined_words: DataFrame | None = None
) -> DataFrame:
    """Explode each ``title`` into ``word`` and ``weight`` rows, tokenizing according to the entry's ``kind``.

    Titles yield the suffix starting at each segment, with lower weights for later starts. Clip titles are
    sentences, so each segment becomes a keyword. A person's name is a single word. Any ``mined_words`` with
    the same entry key and title are appended.
    """
    passthrough_columns = [column for column in entries.columns if column != "title"]
    segmented = entries.select(
        *passthrough_columns, segments("title").alias("segments")
    ).selectExpr(
        "*", f"left(array_join(segments, ''), {MAX_PREFIX_LENGTH_EXPR}) AS text"
    )
    offsets_expr = f"""aggregate(slice(segments, 1, {max(MAX_PREFIX_LENGTHS.values())}), array(0),
        (starts, segment) -> array_append(starts, element_at(starts, -1) + length(segment)))"""
    words_expr = f"""CASE WHEN size(segments) = 0 THEN NULL
        WHEN kind = 'person' THEN array(struct(array_join(segments, '') AS word, 1D AS weight))
        WHEN kind = 'clip' THEN transform(array_distinct(filter(segments, run -> length(run) >= {MIN_KEYWORD_LENGTH})),
            segment -> struct(segment AS word, {KEYWORD_WEIGHT}D AS weight))
        ELSE transform(filter({offsets_expr}, start -> start < length(text)),
            start -> struct(substring(text, start + 1) AS word, 1 - start / length(text) AS weight)) END"""
    title_words = segmented.selectExpr(*passthrough_columns, f"inline({words_expr})")
    return (
        title_words
        if mined_words is None
        else title_words.union(
            entries.join(mined_words, [*ENTRY_KEYS, "title"]).select(
                *title_words.columns
            )
        )
    )
