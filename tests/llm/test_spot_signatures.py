from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwright.llm import spot_signatures as spots
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    generate_text,
    reference_connected_components,
    replace_word,
)
from tests.support import make_df

STOP_WORDS = set(spots.COMMON_WORDS.split())


def reference_signatures(text: str | None) -> Counter:
    words = plain_words(text)
    signatures = Counter()
    last_anchor = 0
    content_words = [word for word in words if word not in STOP_WORDS]
    content_pos = 0
    for pos, word in enumerate(words):
        content_pos += word not in STOP_WORDS
        last_anchor = pos if word in STOP_WORDS else last_anchor
        if pos == last_anchor or pos - last_anchor > 16:
            signatures[word, *content_words[content_pos : content_pos + 3]] += 1
    return signatures if words or not text else Counter([text])


def reference_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total() if left or right else 1.0


def test_similarities_match_brute_force_and_pruning_is_lossless(spark):
    menu = " | ".join(f"item{n}" for n in range(60))
    texts = [generate_text(1, n) for n in (60, 78, 80, 95, 200)] + [
        generate_text(1) + " " + generate_text(1),
        menu,
        menu[:400],
        "?!",
        "!?",
    ]
    texts += [text for _, text in EDGE_CASE_ROWS[:5]]
    pairs = [(left, right) for left in texts for right in texts] + [
        (EDGE_CASE_ROWS[5][1], EDGE_CASE_ROWS[5][1][:-2000])
    ]
    signatures_df = make_df(spark, "one string, other string", pairs).withColumns(
        {"a": spots.spot_signatures("one"), "b": spots.spot_signatures("other")}
    )
    digests_match = spots.signature_digest("a") == spots.signature_digest("b")
    comparison_df = signatures_df.select(
        "one",
        "other",
        spots.jaccard("a", "b"),
        spots.meets_jaccard_threshold("a", "b"),
        digests_match,
    )
    for (
        left,
        right,
        similarity,
        meets_threshold,
        same_digest,
    ) in comparison_df.collect():
        expected = reference_jaccard(
            reference_signatures(left), reference_signatures(right)
        )
        assert (similarity, meets_threshold, same_digest) == (
            pytest.approx(expected),
            expected >= 0.8,
            expected == 1,
        )


def test_compatible_lengths_are_at_most_one_partition_apart(spark):
    partition_gap = spots.length_partition(
        F.floor(F.col("id") / 0.8), 0.8
    ) - spots.length_partition(F.col("id"), 0.8)
    assert spark.range(1, 200_000).agg(F.max(partition_gap)).first()[0] == 1


def assert_clusters_match_brute_force(spark, rows, threshold=0.8):
    signatures = [reference_signatures(text) for _, text in rows]
    roots = reference_connected_components(
        signatures, lambda left, right: reference_jaccard(left, right) >= threshold
    )
    actual = spots.near_duplicate_classes(documents(spark, rows), threshold).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, rows[root][0]) for (doc_id, _), root in zip(rows, roots)
    )


def test_clusters_match_brute_force_with_many_near_duplicates_and_edge_cases(spark):
    near_duplicates = [
        (n, replace_word(generate_text(1, 200), n, "edit")) for n in range(80)
    ]
    chain = [
        (100 + n, generate_text(2, size))
        for n, size in enumerate((100, 115, 130, 150, 260))
    ]
    assert_clusters_match_brute_force(spark, near_duplicates + chain + EDGE_CASE_ROWS)


def test_clusters_do_not_depend_on_frequent_signature_settings(spark, monkeypatch):
    for name, value in {
        "_PROBE_ONE_IN": 2,
        "_CROWDED_FROM": 1,
        "_MOST_CROWDED": 30,
    }.items():
        monkeypatch.setattr(spots, name, value)
    spans = [
        (0, 20),
        (1, 21),
        (3, 23),
        (8, 28),
        (9, 28),
        (14, 34),
        (0, 40),
        (2, 44),
        (30, 50),
        (31, 52),
        (60, 70),
    ]
    assert_clusters_match_brute_force(
        spark,
        [(n, make_text_with_signatures(range(*span))) for n, span in enumerate(spans)],
    )


def make_text_with_signatures(signature_ids) -> str:
    """Build a text with exactly one signature per ID."""
    return " ".join(f"the x{signature_id} y z" for signature_id in signature_ids)


def test_similarity_threshold_is_inclusive(spark):
    overlaps = [
        (4, 0, 1),
        (8, 1, 1),
        (8, 0, 2),
        (12, 1, 2),
        (28, 3, 4),
        (3, 0, 1),
        (8, 1, 2),
        (27, 3, 4),
    ]
    texts = [
        make_text_with_signatures(f"{case}n{number}" for number in numbers)
        for case, (shared, left_only, right_only) in enumerate(overlaps)
        for numbers in (range(-left_only, shared), range(shared + right_only))
    ]
    assert_clusters_match_brute_force(spark, list(enumerate(texts)))


def test_documents_that_share_only_boilerplate_are_not_compared(spark, monkeypatch):
    pair_counts, original_verify = [], spots._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(spots, "_verified", verify_spy)
    texts = [
        make_text_with_signatures(
            [*range(34), *(f"{n}n{i}" for i in range(6 + n % 30))]
        )
        for n in range(200)
    ]
    assert_clusters_match_brute_force(
        spark, [*enumerate(texts), (200, f"{texts[0]} the end")]
    )
    assert sum(pair_counts) == 1


def test_empty_table(spark):
    assert spots.near_duplicate_classes(documents(spark, [])).collect() == []
