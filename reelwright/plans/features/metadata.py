"""Features derived from editorial movie metadata."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.domain import IS_MOVIE
from reelwright.functions.arrays import lookup
from reelwright.operators.ranking import number_rows, top_n

MISSING = "missing"
LIST_FIELDS = ("cast_names", "directors", "genres", "areas", "languages")
VECTOR_FIELDS = (
    "release_year",
    "cast_names",
    "directors",
    "duration_min",
    "genres",
    "areas",
    "rating",
    "languages",
    "vip",
    "risk",
)
SLOTS_PER_FIELD = dict.fromkeys(LIST_FIELDS, 5)

# Longer durations were entered in seconds or by mistake, and are replaced with the default.
MAX_MOVIE_MINUTES = 220
DEFAULT_MOVIE_MINUTES = 90
UNRATED_VALUE = 0.45
# Delimiters that editors use for areas and languages, including the full-width comma and full stop.
_PLACE_SEPARATORS = "[|/,;，。]"


def _clean_list_expr(array_expr: str) -> str:
    """Build SQL that drops duplicate, empty and null elements in order, returning ``[MISSING]`` if none remain."""
    deduped_expr = f"array_except({array_expr}, array('', NULL))"
    return f"if(array_size({deduped_expr}) > 0, {deduped_expr}, array('{MISSING}'))"


def _split_places_expr(column: str) -> str:
    stripped_expr = (
        f"""translate(replace(nullif({column}, 'null'), '&nbsp;', ''), ' "[]', '')"""
    )
    return _clean_list_expr(f"split({stripped_expr}, '{_PLACE_SEPARATORS}')")


def clean_movie_metadata(current_df: DataFrame) -> DataFrame:
    """Normalize online movies' metadata to typed values and arrays, fixing known entry errors and filling nulls."""
    return current_df.filter(
        f"{IS_MOVIE} AND video_type = 0 AND feature_type = 1 AND status = 1"
    ).selectExpr(
        "sid",
        "if(release_year = 209, 2019, coalesce(release_year, 0)) AS release_year",
        f"if(duration_min > {MAX_MOVIE_MINUTES}, {DEFAULT_MOVIE_MINUTES}, coalesce(duration_min, 0)) AS duration_min",
        "if(rating < 10 AND rating > double('-Infinity'), rating, 0D) AS rating",
        _clean_list_expr("people.name") + " AS cast_names",
        _clean_list_expr("split(directors, '[|]')") + " AS directors",
        _clean_list_expr("split(genres, '[|]')") + " AS genres",
        _split_places_expr("areas") + " AS areas",
        _split_places_expr("languages") + " AS languages",
        "if(supply_type = 'vip', 1, 0) AS vip",
        "CASE risk_flag WHEN 1 THEN 0.5D WHEN 2 THEN 1D ELSE 0D END AS risk",
    )


def encode_metadata(metadata_df: DataFrame) -> DataFrame:
    """Encode metadata as long-format vectors: numeric fields scaled to at most 1, list fields multi-hot encoded."""
    bounds = metadata_df.selectExpr(
        """struct(double(min(nullif(release_year, 0))) AS first_year, double(max(nullif(release_year, 0))) AS last_year,
            max(duration_min) AS longest)"""
    ).scalar()
    numeric_exprs = {
        "release_year": """CASE WHEN release_year = 0 THEN 0D WHEN bounds.first_year = bounds.last_year THEN 1D
            ELSE 0.1D + 0.9D * (release_year - bounds.first_year) / (bounds.last_year - bounds.first_year) END""",
        "duration_min": "if(bounds.longest > 0, duration_min / bounds.longest, 0D)",
        "rating": f"if(rating = 0, {UNRATED_VALUE}D, rating / 10)",
        "vip": "double(vip)",
        "risk": "risk",
    }
    token_exprs = dict.fromkeys(numeric_exprs, "array('')")
    field_structs = ", ".join(
        f"""struct({field_no} AS field_no, '{name}' AS field_name,
            {token_exprs.get(name, name)} AS tokens, {numeric_exprs.get(name, "1D")} AS val)"""
        for field_no, name in enumerate(VECTOR_FIELDS)
    )
    entries_df = (
        metadata_df.withColumn("bounds", bounds)
        .selectExpr("sid", f"inline(array({field_structs}))")
        .selectExpr("sid", "field_no", "field_name", "explode(tokens) AS token", "val")
    )
    vocabulary_df = number_rows(
        entries_df.select("field_no", "token").distinct(), [], ["field_no", "token"]
    )
    return entries_df.join(vocabulary_df, ["field_no", "token"]).selectExpr(
        "sid", "int(rank - 1) AS idx", "field_name", "token", "val"
    )


def _get_slot_counts(fields: Sequence[str], slots: Mapping[str, int]) -> dict[str, int]:
    unconfigured_fields = [field for field in fields if slots.get(field, 0) < 1]
    if unconfigured_fields:
        raise ValueError(
            f"no number of slots is configured for {', '.join(unconfigured_fields)}"
        )
    return {field: slots[field] for field in fields}


def _build_movie_slots(
    titles_df: DataFrame, metadata_df: DataFrame, slots: Mapping[str, int]
) -> DataFrame:
    """Return each title's first values per field as ``field_name``, ``slot`` and ``token``, using its preferred sid."""
    slice_entries = ", ".join(
        f"'{field}', slice({field}, 1, {count})" for field, count in slots.items()
    )
    return (
        titles_df.select("title_id", "sid")
        .join(metadata_df, "sid")
        .selectExpr(
            "title_id", f"explode(map({slice_entries})) AS (field_name, tokens)"
        )
        .selectExpr("title_id", "field_name", "posexplode(tokens) AS (place, token)")
        .filter(f"token != '{MISSING}'")
        .selectExpr("title_id", "field_name", "place + 1 AS slot", "token")
    )


def build_slot_profiles(
    samples_df: DataFrame,
    titles_df: DataFrame,
    metadata_df: DataFrame,
    fields: Sequence[str] = LIST_FIELDS,
    slots: Mapping[str, int] = SLOTS_PER_FIELD,
) -> DataFrame:
    """Return each training viewer's top values per field in a fixed number of slots, padded with 'missing'."""
    slot_counts = _get_slot_counts(fields, slots)
    train_df = samples_df.filter("split = 'train'")
    strengths_df = (
        train_df.join(
            _build_movie_slots(titles_df, metadata_df, slot_counts), "title_id"
        )
        .groupBy("uid", "field_name", "token")
        .agg(F.expr("round(sum(label * label), 9) AS strength"))
    )
    top_tokens_df = top_n(
        strengths_df,
        ["uid", "field_name"],
        [F.desc("strength"), "token"],
        max(slot_counts.values()),
        "slot",
    )
    count_entries = ", ".join(
        f"'{field}', {count}" for field, count in slot_counts.items()
    )
    all_slots_df = (
        train_df.select("uid")
        .distinct()
        .selectExpr("uid", f"explode(map({count_entries})) AS (field_name, slots)")
        .selectExpr("uid", "field_name", "explode(sequence(1, slots)) AS slot")
    )
    padded_df = all_slots_df.join(top_tokens_df, ["uid", "field_name", "slot"], "left")
    return padded_df.fillna({"token": MISSING, "strength": 0.0})


def build_slot_features(
    samples_df: DataFrame,
    titles_df: DataFrame,
    metadata_df: DataFrame,
    profiles_df: DataFrame,
    slots: Mapping[str, int] = SLOTS_PER_FIELD,
) -> DataFrame:
    """Build a dense ``features`` vector per viewer-movie pair, holding the viewer's strength for each slot's value.

    The vector has a small fixed size regardless of cardinality, such as the number of actors. A slot is 0 if it is
    empty or its value is not among the viewer's top values in ``profiles_df``.
    """
    offsets = dict(zip(slots, accumulate(slots.values(), initial=0), strict=False))
    slots_df = _build_movie_slots(titles_df, metadata_df, slots).withColumn(
        "idx", lookup(offsets, "field_name") + F.col("slot")
    )
    matches_df = (
        samples_df.join(slots_df.drop("slot"), "title_id")
        .join(profiles_df, ["uid", "field_name", "token"])
        .groupBy("uid", "title_id")
        .agg(F.expr("map_from_entries(collect_list(struct(idx, strength))) AS met"))
    )
    feature_exprs = ", ".join(
        f"coalesce(met[{idx + 1}], 0D)" for idx in range(sum(slots.values()))
    )
    joined_df = samples_df.join(matches_df, ["uid", "title_id"], "left")
    return joined_df.selectExpr(
        "uid", "title_id", "split", "label", f"array({feature_exprs}) AS features"
    )
