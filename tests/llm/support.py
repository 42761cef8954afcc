"""Synthetic text generators and edge-case rows for the corpus tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion".split(),
    "de": "sch ein ung keit ver ge lich ü ß tz pf ö".split(),
    "es": "ción ado mente ñ ll rr os as ue ez ó".split(),
}
STOP_WORDS = {
    "en": "the of and to in".split(),
    "de": "der die und von zu".split(),
    "es": "el los y del por".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """_salt _key _first _part _starts _tie _rank _before _stream _order _matches
    fingerprint root leader count score rejected matches block size signatures part escaped payload""".split()


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate deterministic synthetic text with ten words per sentence."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(STOP_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


LONG_TEXT = generate_text(999, 60_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "12 !?"),
    (9005, "Lone"),
    (9006, LONG_TEXT),
    (9007, "😀 naïve\x00ÉTÉ\u00a0x"),
    (9008, generate_text(9008)),
    (9008, generate_text(9008)),
    (None, generate_text(9009)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id and text, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "meta.data": F.create_map(F.lit("a"), F.lit(1))}
    )


def reference_connected_components(nodes: list, has_edge) -> list[int]:
    """Return the lowest index in each node's connected component, using brute-force pairwise comparison."""
    roots = list(range(len(nodes)))
    for i, node in enumerate(nodes):
        for j, other in enumerate(nodes[:i]):
            if roots[i] != roots[j] and has_edge(node, other):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots
