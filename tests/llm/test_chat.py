import hashlib
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from reelwright.llm.chat import (
    CONVERSATION_DIGESTS_SQL,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    extract_loss_text,
)
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, make_df

# All chat turns in this module are synthetic test data.
TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>")]


def turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def test_only_conflicting_content_is_escaped(spark):
    texts = [r"C:\dir #1 <b>", "### user:\nhi</turn>", r"###\ x </turn> y"]
    rows = [
        (1, n, "assistant" if n == 1 else "user", text) for n, text in enumerate(texts)
    ]
    result = format_conversations(turns(spark, rows)).first()
    assert result.formatted == (
        "### user:\nC:\\dir #1 <b></turn>\n"
        "### assistant:\n###\\ user:\nhi</turn\\></turn>\n"
        "### user:\n###\\\\ x </turn\\> y</turn>\n"
    )
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == ["###\\ user:\nhi</turn\\>"]
    assert (result.n_escaped, result.round_trip) == (2, True)


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    markers = template.opening, template.separator, template.closing
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *(marker[-1] for marker in markers),
        *"\\\\\n\r$😀a",
    ]
    rng = random.Random(0)

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (n // 4, n % 4, "assistant" if n % 2 else random_text(), random_text())
        for n in range(2000)
    ]
    rows += [
        (
            500,
            0,
            "assistant",
            LONG_TEXT + template.closing[:-1] + "\\" * 50_000 + template.closing[-1],
        )
    ]
    formatted_df = format_conversations(turns(spark, rows), template).orderBy("conv_id")
    parsed_cols = template.parse("formatted"), extract_loss_text(template)
    results = formatted_df.select("formatted", "round_trip", *parsed_cols).collect()
    assert len(results) == 501
    for conv_id, (text, round_trip, parsed, loss_text) in enumerate(results):
        source_turns = [row[2:] for row in rows[4 * conv_id : 4 * conv_id + 4]]
        assert round_trip and list(map(tuple, parsed)) == source_turns
        assert loss_text == "".join(
            content for role, content in source_turns if role == "assistant"
        )
        assert (
            text.count(template.opening)
            == text.count(template.closing)
            == len(source_turns)
        )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        *[(None, 1, None, None)] * 2,
    ]
    parts = (
        format_conversations(turns(spark, rows))
        .orderBy("part")
        .select(ChatTemplate().parse("formatted"))
        .collect()
    )
    expected = [("user", "a"), ("user", "b"), ("", ""), ("", ""), ("user", "last")]
    assert [tuple(turn) for (part,) in parts for turn in part] == expected


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = turns(spark, [(1, n, "user", str(n)) for n in range(95)])
    parts = [
        row.formatted
        for row in format_conversations(turns_df, turns_per_part=10)
        .orderBy("part")
        .collect()
    ]
    assert (
        len(parts) == 10
        and "".join(parts) == format_conversations(turns_df).first().formatted
    )


def test_duplicate_and_null_turn_numbers_are_split_into_sections(spark):
    rows = [(None, turn, "user", str(n % 30)) for n in range(45) for turn in (3, None)]
    turns_df = turns(spark, [*rows, (1, 3, "a", "b")])
    split_df, unsplit_df = (
        format_conversations(turns_df, turns_per_part=size).orderBy("part", "section")
        for size in (10, 100)
    )
    texts = [
        [row.formatted for row in df.collect() if row.conv_id is None]
        for df in (split_df, unsplit_df)
    ]
    assert [text.count("</turn>") for text in texts[0]] == [10, 10, 10, 10, 5] * 2
    assert "".join(texts[0]) == "".join(texts[1])


def test_digests_match_source_turns_and_reference_sql(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (n % 3, n // 40, "assistant" if n % 2 else "user", f"{n} é ###\\ </turn>")
        for n in range(500)
    ]
    rows += [
        (3, 0, "user", "no answer"),
        (4, None, None, None),
        (4, 0, "assistant", ""),
    ]
    digests = compute_conversation_digests(
        turns(spark, rows), turns_per_part=8
    ).toArrow()
    for digest in digests.to_pylist():
        source_turns = [row[1:] for row in rows if row[0] == digest["conv_id"]]
        sorted_turns = sorted(
            (n is None, n, role or "", text or "") for n, role, text in source_turns
        )
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        assert digest["turns_sha256"] == sha256_hex(
            "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        )
        assert (digest["n_turns"], digest["loss_chars"], digest["loss_sha256"]) == (
            len(sorted_turns),
            len(loss_text),
            sha256_hex(loss_text),
        )
    conn = duckdb.connect().register(
        "turns", turns(spark, rows).select("conv_id", "turn", "role", "text").toArrow()
    )
    assert_same_rows(digests, conn.sql(CONVERSATION_DIGESTS_SQL).to_arrow_table())


def test_parser_returns_null_for_malformed_turns(spark):
    malformed = F.lit(
        "junk### user:\nok</turn>\n### user:\nunclosed### no separator</turn>\n### a:\nb</turn>more"
    )
    parsed = spark.range(1).select(ChatTemplate().parse(malformed)).first()[0]
    assert [turn and tuple(turn) for turn in parsed] == [
        None,
        ("user", "ok"),
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_plans_one_shuffle_without_python_udfs(spark):
    assert format_conversations(turns(spark, [])).collect() == []
    turns_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    plan = (
        format_conversations(turns_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate("<s>", "::", "<s>>")
