"""Format conversations as training text that parses back to the original turns, using only built-in functions.

Each turn is rendered, parsed and compared with its source. The escape level is raised until the two match:

0. No escaping. This is enough for nearly all text and leaves existing backslashes unchanged.
1. Insert a backslash before the last character of each control string, so that none appears inside a turn.
2. Also add a backslash to text that already looks like an escaped control string.

The parser does not need to know the level: it removes one backslash from anything that looks escaped.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.ranking import number_rows
from reelwright.sources.scratch import materialize

TURNS_PER_PART = 1024
# DuckDB SQL equivalent of compute_conversation_digests, run against the ``turns`` table.
CONVERSATION_DIGESTS_SQL = r"""
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256, formatted_chars, true AS round_trip
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained,
        sum(14 + length(role || text) + len(regexp_extract_all(text, '###\\* |</turn\\*>')))::BIGINT AS formatted_chars
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns)
    GROUP BY conv_id)
"""

_ESCAPE_LEVELS = (0, 1, 2)
_SPANS_TYPE = "array<struct<start bigint, length bigint>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it several times."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _marker_prefix_pattern(
    markers: Sequence[str], suffix: str, lookahead: str = ""
) -> str:
    """Build a regex that captures any marker up to, but excluding, its last character, followed by ``suffix``."""
    return (
        "("
        + "|".join(
            f"{re.escape(m[:-1])}{suffix}(?={lookahead}{re.escape(m[-1])})"
            for m in markers
        )
        + ")"
    )


def _escape(text: Column, markers: Sequence[str], level: int) -> Column:
    if level == 0:
        return text
    return F.regexp_replace(
        text, _marker_prefix_pattern(markers, r"\\*+" if level == 2 else ""), r"$1\\"
    )


def _unescape(text: Column, markers: Sequence[str]) -> Column:
    return F.regexp_replace(
        text, _marker_prefix_pattern(markers, r"\\*", r"\\") + r"\\", "$1"
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Renderer and parser for the grammar ``turn = opening role separator text closing newline``."""

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = self._role_markers
        if any(len(m) < 2 or "\\" in m for m in markers) or any(
            a in b for a, b in permutations(markers, 2)
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and must not contain each other"
            )

    @property
    def _text_markers(self) -> tuple[str, ...]:
        return self.opening, self.closing

    @property
    def _role_markers(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing

    def unescape(self, text: Column) -> Column:
        """Restore a turn's original text from its escaped form."""
        return _unescape(text, self._text_markers)

    def render(self, escaped_turn: Column) -> Column:
        """Render a single turn whose role and text are already escaped."""
        markers = F.lit(self.opening), F.lit(self.separator), F.lit(self.closing + "\n")
        return F.concat(
            markers[0],
            escaped_turn["role"],
            markers[1],
            escaped_turn["text"],
            markers[2],
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse rendered text into an array of (role, text) structs, with null for each malformed turn."""

        def build_turn(fields: Column, trailer: Column) -> Column:
            role = _unescape(F.get(fields, 0), self._role_markers)
            text = self.unescape(F.get(fields, 1))
            return F.when(
                (F.size(fields) == 2) & (trailer == "\n"),
                F.struct(role.alias("role"), text.alias("text")),
            )

        def parse_body(parts: Column) -> Column:
            return _let(
                F.split(parts[0], re.escape(self.separator), 2),
                lambda fields: build_turn(fields, F.get(parts, 1)),
            )

        def parse_chunk(chunk: Column) -> Column:
            return _let(F.split(chunk, re.escape(self.closing), 2), parse_body)

        def parse_turns(chunks: Column) -> Column:
            parsed = F.transform(
                chunks, lambda chunk, i: F.when(i > 0, parse_chunk(chunk))
            )
            return F.filter(parsed, lambda _, i: (i > 0) | (chunks[0] != ""))

        return _let(F.split(formatted, re.escape(self.opening)), parse_turns)

    def escape(self, turn: Column) -> Column:
        """Escape a turn's role and text at the lowest ``level`` that round-trips."""

        def escape_at(level: int) -> Column:
            role = _escape(turn["role"], self._role_markers, level)
            text = _escape(turn["text"], self._text_markers, level)
            return F.struct(
                role.alias("role"), text.alias("text"), F.lit(level).alias("level")
            )

        def keep_if_lossless(escaped: Column) -> Column:
            return F.when(self.parse(self.render(escaped)) == F.array(turn), escaped)

        return F.coalesce(
            *(
                _let(escape_at(level), keep_if_lossless)
                for level in _ESCAPE_LEVELS[:-1]
            ),
            escape_at(_ESCAPE_LEVELS[-1]),
        )

    def text_spans(self, escaped_turns: Column) -> Column:
        """Return the (start, length) span of each escaped turn's text within the concatenated rendered turns."""
        prefix_len = len(self.opening + self.separator)
        suffix_len = len(self.closing) + 1

        def append_span(spans: Column, turn: Column) -> Column:
            prev = F.try_element_at(spans, F.lit(-1))
            start = (
                F.coalesce(prev["start"] + prev["length"] + suffix_len, F.lit(0))
                + prefix_len
                + F.length(turn["role"])
            )
            return F.concat(
                spans,
                F.array(F.struct(start, F.length(turn["text"]))).cast(_SPANS_TYPE),
            )

        return F.aggregate(escaped_turns, F.array().cast(_SPANS_TYPE), append_span)


def part_of(turn: Column, turns_per_part: int) -> Column:
    """Return the conversation part number for a turn. Null turn numbers go in the last part."""
    return F.coalesce(
        F.call_function("div", turn.cast("bigint"), F.lit(turns_per_part)),
        F.lit((1 << 63) - 1),
    )


def _assign_sections(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part`` and ``section``, splitting parts that are oversized due to duplicate turn numbers."""
    source = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    rows = turns.select(
        "conv_id",
        part_of(F.col("turn"), turns_per_part).alias("part"),
        "turn",
        source.alias("source"),
    )
    part_sizes = rows.groupBy(
        F.expr("conv_id AS full_id"), F.expr("part AS full_part")
    ).count()
    oversized_parts = materialize(part_sizes.filter(f"count > {turns_per_part}"))
    if oversized_parts.isEmpty():
        return rows.selectExpr("*", "0L AS section")
    same_part = F.expr("conv_id <=> full_id AND part = full_part")
    regular_rows, skewed_rows = (
        rows.join(oversized_parts, same_part, how) for how in ("left_anti", "left_semi")
    )
    # Rows that still tie are identical, so breaking ties by position keeps the result deterministic.
    ranked = number_rows(
        materialize(skewed_rows.withColumn("copy", F.monotonically_increasing_id())),
        ["conv_id", "part"],
        ["turn", "source", "copy"],
    )
    sectioned = ranked.selectExpr(
        *rows.columns, f"(rank - 1) div {turns_per_part} AS section"
    )
    return sectioned.union(regular_rows.selectExpr("*", "0L"))


def _format_sections(
    sections: DataFrame, template: ChatTemplate, trained_roles: Sequence[str]
) -> DataFrame:
    grouped = sections.groupBy("conv_id", "part", "section").agg(
        F.sort_array(F.collect_list(F.struct("turn", "source")))["source"].alias(
            "source"
        )
    )
    escaped = grouped.withColumn(
        "escaped", F.transform("source", lambda turn: template.escape(turn))
    )
    loss_spans = F.filter(
        template.text_spans(F.col("escaped")),
        lambda _, i: F.col("source")[i]["role"].isin(*trained_roles),
    )
    rendered = escaped.withColumns(
        {
            "formatted": F.array_join(
                F.transform("escaped", lambda turn: template.render(turn)), ""
            ),
            "loss_spans": loss_spans,
            "n_escaped": F.size(F.array_remove("escaped.level", 0)),
        }
    )
    round_trip = template.parse("formatted") == F.col("source")
    return rendered.withColumn("round_trip", round_trip).drop("source", "escaped")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as training text, shuffling the text only once.

    Each output row is one ``part`` of a conversation, covering ``turns_per_part`` turn numbers. If duplicate turn
    numbers give a part more rows than that, it is split into one ``section`` per ``turns_per_part`` rows. Most
    conversations have only part 0 and section 0. A very long one is spread across tasks, and concatenating its
    rows gives the full text.

    The other output columns are conv_id, ``formatted``, ``loss_spans`` (zero-based start and length, in code
    points, of each text from ``trained_roles``), ``n_escaped`` (the number of escaped turns) and ``round_trip``
    (whether all of ``formatted`` parses back to the source). ``round_trip`` is always true with the default
    template; check it when using a custom one.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then role and text, and
    duplicates are kept. Rows with a null conv_id form a single conversation. Extra columns are ignored, and
    empty input produces empty output.
    """
    return _format_sections(
        _assign_sections(turns, turns_per_part), template, trained_roles
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Unescape the text covered by a formatted row's loss_spans and concatenate it in order, with no separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substring(
                "formatted", (span["start"] + 1).cast("int"), span["length"].cast("int")
            )
        )

    return F.array_join(F.transform("loss_spans", extract_span), "")


def _round_trip_sections(sections: DataFrame) -> DataFrame:
    """Format the turns, then rebuild the digest inputs using only the formatted text and its loss mask."""
    parsed = _format_sections(sections, ChatTemplate(), ["assistant"]).withColumn(
        "turns", ChatTemplate().parse("formatted")
    )
    return parsed.select(
        "conv_id",
        "part",
        "section",
        F.size("turns").alias("n_turns"),
        F.expr(
            r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
        ).alias("transcript"),
        extract_loss_text().alias("trained"),
        F.length("formatted").alias("formatted_chars"),
        "round_trip",
    )


def compute_conversation_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Compute per-conversation digests of the formatted and re-parsed text, for auditing an export.

    turns_sha256 covers the role and text of all n_turns, each followed by a line feed. loss_sha256 and loss_chars
    cover the text under the loss mask. Nulls and duplicates are handled as in ``format_conversations``. SHA-256
    digests cannot be merged, so conversations with several parts or sections are parsed piece by piece and then
    concatenated before hashing. All other conversations skip that aggregation.
    """
    sections = _assign_sections(turns, turns_per_part)
    long_ids = materialize(
        sections.filter("part != 0 OR section != 0")
        .selectExpr("conv_id AS long_id")
        .distinct()
    )
    short_df, long_df = (
        sections.join(long_ids, F.expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    concat_exprs = (
        f"listagg({name}) WITHIN GROUP (ORDER BY part, section) AS {name}"
        for name in ("transcript", "trained")
    )
    concatenated = (
        _round_trip_sections(long_df)
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            *map(F.expr, concat_exprs),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.bool_and("round_trip").alias("round_trip"),
        )
    )
    return concatenated.unionByName(
        _round_trip_sections(short_df).drop("part", "section")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "round_trip",
    )
