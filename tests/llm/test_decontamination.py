import random
from collections import Counter

import numpy as np
import pytest

from reelwright.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchSettings,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    generate_text,
    with_conflicting_columns,
    replace_word,
)
from tests.support import make_df

BENCHMARK_ITEMS = [
    generate_text(-n, size) for n, size in enumerate((14, 30, 30, 45, 60), 1)
]


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def best_similarity(text: str, item: str) -> float:
    item_shingles, text_shingles = (
        [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
        for words in map(plain_words, (item, text))
    )

    def total_weight(shingles: Counter) -> int:
        return sum(len("".join(shingle)) * count for shingle, count in shingles.items())

    windows = (
        Counter(text_shingles[start : start + len(item_shingles)])
        for start in range(max(1, len(text_shingles) - len(item_shingles) + 1))
    )
    return max(
        total_weight(window & Counter(item_shingles)) for window in windows
    ) / total_weight(Counter(item_shingles))


@pytest.mark.parametrize("radius", [0, 7, 8, 23, 30])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    query = rng.getrandbits(64)
    fingerprints = [
        query ^ sum(1 << bit for bit in rng.sample(range(64), n % 37))
        for n in range(2000)
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), np.arange(2000) % 2, radius)
    assert index.near(np.uint64(query), 1).tolist() == [
        n for n in range(1, 2000, 2) if n % 37 <= radius
    ]


def test_matches_equal_brute_force_over_all_windows():
    rng, texts = random.Random(0), []
    for n in range(300):
        passage = " ".join(
            rng.choice(BENCHMARK_ITEMS).split()[rng.choice((0, 0, 2, 7)) :]
        )
        for _ in range(rng.choice((0, 1, 1, 2))):
            passage = replace_word(
                passage, rng.randrange(len(passage.split())), "changed"
            )
        texts.append(
            f"{generate_text(n, n % 3 * 20)} {passage} {generate_text(n + 500, n % 2 * 20)}"
        )
    similarities = {
        (n, item_id): best_similarity(text, BENCHMARK_ITEMS[item_id])
        for n, text in enumerate(texts)
        for item_id in range(5)
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    matches = (
        BenchmarkIndex(range(5), BENCHMARK_ITEMS, MatchSettings())
        .matches(texts)
        .to_pylist()
    )
    assert 100 < len(expected) < 250
    assert {
        (n, match["item_id"]): match["similarity"]
        for n, doc_matches in enumerate(matches)
        for match in doc_matches
    } == expected
    assert (
        np.mean(
            [match["within_radius"] for doc_matches in matches for match in doc_matches]
        )
        >= 0.9
    )


def test_finds_items_shorter_than_a_shingle_in_long_texts():
    items = ["Who wrote Moby Dick?", "Call me Ishmael", "Queequeg", BENCHMARK_ITEMS[0]]
    texts = [
        f"{LONG_TEXT} who wrote MOBY-DICK {BENCHMARK_ITEMS[0]}",
        "They call me Queequeg. Who wrote Moby?",
        "Moby",
    ]
    matches = (
        BenchmarkIndex(range(4), items, MatchSettings()).matches(texts).to_pylist()
    )
    matched_spans = [
        {match["item_id"]: text[match["start"] : match["end"]] for match in doc_matches}
        for text, doc_matches in zip(texts, matches)
    ]
    assert matched_spans == [
        {0: "who wrote MOBY-DICK", 3: BENCHMARK_ITEMS[0][:-1]},
        {2: "Queequeg"},
        {},
    ]


def test_repeated_item_queries_index_once_per_fingerprint(monkeypatch):
    index = BenchmarkIndex([7], BENCHMARK_ITEMS[:1], MatchSettings())
    original_near = HammingIndex.near
    calls = []
    monkeypatch.setattr(
        HammingIndex, "near", lambda *args: calls.append(1) or original_near(*args)
    )
    ((match,),) = index.matches([" ".join([BENCHMARK_ITEMS[0]] * 3000)]).to_pylist()
    assert (match["item_id"], match["start"]) == (7, 0) and len(calls) <= 14


@pytest.mark.parametrize("length", [64, 200])
def test_long_unrelated_token_does_not_prevent_match(length):
    # The hexadecimal tokens are synthetic test data.
    rng = random.Random(length)
    texts = [
        replace_word(BENCHMARK_ITEMS[4], 30, rng.randbytes(length // 2).hex())
        for _ in range(200)
    ]
    matches = (
        BenchmarkIndex(range(5), BENCHMARK_ITEMS, MatchSettings())
        .matches(texts)
        .to_pylist()
    )
    actual = [
        [(match["item_id"], match["similarity"]) for match in doc_matches]
        for doc_matches in matches
    ]
    assert actual.count([]) == 0 and not all(
        doc_matches[0]["within_radius"] for doc_matches in matches
    )
    assert actual == [
        [(4, best_similarity(text, BENCHMARK_ITEMS[4]))] for text in texts
    ]


def test_window_near_one_item_also_matches_items_outside_radius():
    items = [
        BENCHMARK_ITEMS[4],
        *(
            replace_word(BENCHMARK_ITEMS[4], position, "changed")
            for position in (0, 30, 59)
        ),
    ]
    texts = [
        f"{generate_text(1, 20)} {item} {generate_text(2, 20)} {item}" for item in items
    ]
    narrow_matches, wide_matches = (
        BenchmarkIndex(range(4), items, MatchSettings(radius=radius)).matches(texts)
        for radius in (0, 64)
    )
    for actual, expected in zip(
        narrow_matches.to_pylist(), wide_matches.to_pylist(), strict=True
    ):
        assert len(actual) == 4 and all(
            [match.pop("within_radius") for match in expected]
        )
        assert not all([match.pop("within_radius") for match in actual])
        assert {match["item_id"]: match for match in actual} == {
            match["item_id"]: match for match in expected
        }


@pytest.mark.parametrize("block_chars", [1 << 20, 500])
def test_handles_edge_case_rows_across_block_sizes(spark, block_chars):
    reformatted_item = BENCHMARK_ITEMS[3].upper().replace(" ", " |\n")
    rows = [
        (1, f"{LONG_TEXT} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[0]}"),
        (2, f"{reformatted_item} {BENCHMARK_ITEMS[4]}"),
        (3, "Yes, sir"),
        (4, "Yes no sir"),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (5, None),
        (6, ""),
        (7, "?"),
        (None, "yes sir"),
    ]
    result_df = with_benchmark_matches(
        documents(spark, rows + EDGE_CASE_ROWS),
        benchmark(spark, items),
        block_chars=block_chars,
    )
    results = result_df.select("doc_id", "matches").collect()
    matches_by_doc = {doc_id: matches for doc_id, matches in results if matches}
    assert len(results) == len(rows + EDGE_CASE_ROWS)
    assert {
        doc_id: [match.item_id for match in doc_matches]
        for doc_id, doc_matches in matches_by_doc.items()
    } == {1: [0], 2: [3, 4], 3: [None]}
    assert tuple(matches_by_doc[1][0]) == (
        0,
        1.0,
        len(LONG_TEXT) + 1,
        len(LONG_TEXT) + len(BENCHMARK_ITEMS[0]),
        True,
    )


def test_drop_contaminated_preserves_columns_and_duplicates(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[1]), (2, None), (2, None)])
    assert (
        drop_contaminated(
            docs_df, benchmark(spark, [(1, BENCHMARK_ITEMS[1])])
        ).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEMS[1])])
        ).count()
        == 0
    )
    for items in ([], [(1, "...")]):
        assert (
            drop_contaminated(
                documents(spark, [(1, BENCHMARK_ITEMS[1])]), benchmark(spark, items)
            ).count()
            == 1
        )
