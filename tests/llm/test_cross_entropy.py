import math
import re
from collections import Counter

import pytest

from reelwright.llm import cross_entropy
from reelwright.llm.cross_entropy import NGramSettings, cross_entropy_difference
from reelwright.llm.relay import plan_fanouts
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_df


def reference_losses(
    rows: list[tuple], target_ids: set[int], settings: NGramSettings
) -> list[tuple]:
    """Return (doc_id, n_tokens, target loss, background loss) for each row, using in-memory n-gram counts."""
    tokenized = [re.findall(r"\w+|[^\s\0]", (text or "").lower()) for _, text in rows]
    word_counts = Counter(word for words in tokenized for word in words)
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    padded = [
        ["$", "$", *(word if word in vocabulary else "?" for word in words), "$"]
        for words in tokenized
    ]
    orders = range(1, settings.order + 1)
    doc_ngram_counts = [
        Counter(
            tuple(tokens[end - n : end])
            for end in range(3, len(tokens) + 1)
            for n in orders
        )
        for tokens in padded
    ]

    def compute_losses(train_mask: list[bool]) -> list[float]:
        total_counts, losses = Counter(), []
        for counts, in_train in zip(doc_ngram_counts, train_mask):
            total_counts.update(counts if in_train else {})
        n_train_tokens = sum(
            len(tokens) - 2 for tokens, in_train in zip(padded, train_mask) if in_train
        )
        scale = (
            sum(
                len(tokens) - 2
                for tokens, (doc_id, _) in zip(padded, rows)
                if doc_id in target_ids
            )
            / n_train_tokens
        )
        for tokens, counts, in_train in zip(padded, doc_ngram_counts, train_mask):
            bits = 0
            for end in range(3, len(tokens) + 1):
                for n in orders:
                    ngram = tuple(tokens[end - n : end])
                    context = ("$",) if end == 3 else ngram[:-1]
                    ngram_count, context_count = (
                        scale * (total_counts[key] - in_train * counts[key])
                        for key in (ngram, context)
                    )
                    if n == 1:
                        prob = (ngram_count + 1) / (
                            scale * (n_train_tokens - in_train * (len(tokens) - 2))
                            + len(vocabulary)
                            + 2
                        )
                    else:
                        prob = (ngram_count + settings.prior * prob) / (
                            context_count + settings.prior
                        )
                bits -= math.log2(prob)
            losses.append(bits / (len(tokens) - 2))
        return losses

    model_losses = compute_losses(
        [doc_id in target_ids for doc_id, _ in rows]
    ), compute_losses([True] * len(rows))
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            (len(tokens) - 2 for tokens in padded),
            *model_losses,
        )
    )


def ids(spark, doc_ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


@pytest.mark.parametrize(
    "order, block_tokens", [(1, 1_000_000), (2, 9000), (3, 20_000)]
)
def test_losses_match_reference_including_edge_cases(spark, order, block_tokens):
    rows = [
        (n, generate_text(n % 50, 40, "de" if n % 2 else "en")) for n in range(60)
    ] + EDGE_CASE_ROWS
    target_ids = {1, 3, 5, 7, 9002, 9008}
    settings = NGramSettings(order, 3e-4, 20.0, block_tokens)
    scored_df = cross_entropy_difference(
        documents(spark, rows), ids(spark, [*target_ids, 1, None]), settings
    )
    results = scored_df.orderBy(scored_df.doc_id.asc_nulls_last()).collect()
    for row, (doc_id, n_tokens, *losses) in zip(
        results, reference_losses(rows, target_ids, settings), strict=True
    ):
        assert row[:3] == (doc_id, doc_id in target_ids, n_tokens)
        assert row[3:] == pytest.approx((*losses, losses[0] - losses[1]))


def test_vocabulary_includes_words_seen_twice_regardless_of_relative_frequency(spark):
    rows = [
        (1, "the heron"),
        (2, "the heron"),
        (3, "the gasket"),
        (4, "the gasket"),
        (5, "once"),
        (6, "the " * 999),
    ]
    settings = NGramSettings(2, 0.01, 20.0, 100)
    results = (
        cross_entropy_difference(documents(spark, rows), ids(spark, [1]), settings)
        .orderBy("doc_id")
        .collect()
    )
    assert results[1].score < results[2].score
    for row, (_, _, *losses) in zip(
        results, reference_losses(rows, {1}, settings), strict=True
    ):
        assert row[3:5] == pytest.approx(losses)


@pytest.mark.parametrize("order", [2, 3])
def test_losses_match_reference_without_broadcast_or_bit_packing(
    spark, monkeypatch, order
):
    monkeypatch.setattr(cross_entropy, "_PACKED_BITS", 7 * order)
    rows = [(n, generate_text(n % 20, 40)) for n in range(30)]
    settings = NGramSettings(order, 1.0, 20.0, 400)
    results = (
        cross_entropy_difference(documents(spark, rows), ids(spark, [1, 2]), settings)
        .orderBy("doc_id")
        .collect()
    )
    for row, (_, _, *losses) in zip(
        results, reference_losses(rows, {1, 2}, settings), strict=True
    ):
        assert row[3:5] == pytest.approx(losses)


def test_unlabelled_documents_similar_to_target_score_lowest(spark):
    corpus_df = documents(
        spark,
        [(n, generate_text(n, 100, "es" if n % 4 == 0 else "en")) for n in range(200)],
    )
    scored_df = cross_entropy_difference(
        corpus_df, ids(spark, range(0, 100, 4))
    ).filter("doc_id >= 100")
    assert {row.doc_id for row in scored_df.orderBy("score").take(25)} == set(
        range(100, 200, 4)
    )


def test_handles_empty_inputs(spark):
    assert (
        cross_entropy_difference(documents(spark, []), ids(spark, [1])).collect() == []
    )
    assert (
        cross_entropy_difference(documents(spark, [(1, "a b a b")]), ids(spark, []))
        .first()
        .target_loss
        == 2
    )


@pytest.mark.parametrize("fan_out", [3, 6])
def test_multi_hop_relay_preserves_scores(spark, fan_out):
    corpus_df = documents(
        spark, [(n, generate_text(n % 50, n)) for n in range(70)] + [(None, None)] * 30
    )
    target_df = spark.range(0, 70, 3).toDF("doc_id")
    multi_hop_settings = NGramSettings(
        broadcast_share=0.01, block_tokens=120, fan_out=fan_out
    )
    assert_same_rows(
        *(
            cross_entropy_difference(corpus_df, target_df, settings)
            for settings in (multi_hop_settings, NGramSettings())
        )
    )


def test_fanout_stays_bounded_as_block_count_grows():
    assert [plan_fanouts(n_blocks, 512) for n_blocks in (1, 293, 29_300, 10**8)] == [
        [1],
        [293],
        [172] * 2,
        [465] * 3,
    ]
