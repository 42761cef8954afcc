import random
import re
from collections import Counter

import pytest
import xxhash

from reelwright.llm.components import connected_components
from reelwright.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    reference_connected_components,
    replace_word,
)
from tests.support import make_df


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def test_groups_match_brute_force_including_edge_cases(spark):
    rows = [
        (n, replace_word(generate_text(n % 6, 300), n, "edit")) for n in range(60)
    ] + EDGE_CASE_ROWS
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, lambda left, right: distance(left, right) <= 3
    )
    assert 6 < len(set(roots)) < 40
    expected = [
        (doc_id, fp, rows[root][0])
        for (doc_id, _), fp, root in zip(rows, fingerprints, roots)
    ]
    assert Counter(
        map(tuple, near_duplicate_groups(documents(spark, rows)).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("blocks, bucket_size", [(6, 1024), (4, 60)])
def test_skewed_buckets_lose_no_edges(spark, blocks, bucket_size):
    rng = random.Random(0)
    centre = rng.getrandbits(64) | 1 << 63
    fingerprints = sorted(
        {
            to_signed_int64(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), 3 + n % 2))
            )
            for n in range(400)
        }
    )
    roots = reference_connected_components(
        fingerprints, lambda left, right: distance(left, right) <= 3
    )
    assert 1 < len(set(roots)) < 300
    components_df = hamming_components(
        make_df(spark, "fingerprint bigint", [(fp,) for fp in fingerprints]),
        3,
        blocks,
        bucket_size,
    )
    assert dict(components_df.collect()) == {
        fp: fingerprints[root] for fp, root in zip(fingerprints, roots)
    }


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(1).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(200, 260)),
        (900, 200),
        (500, 500),
        (None, 3),
    ]
    expected = {node: min(path) for node in path if node != min(path)} | dict.fromkeys(
        [900, *range(201, 260)], 200
    )
    assert sorted(
        connected_components(make_df(spark, "a int, b int", edges)).collect()
    ) == sorted(expected.items())


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1).upper()),
        (None, generate_text(1)),
        (5, generate_text(2)),
        (5, generate_text(2)),
        (5, generate_text(3)),
    ]
    input_df = documents(spark, [*rows, (8, None), (7, ""), (None, generate_text(4))])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [
        (2, generate_text(1).upper()),
        (5, generate_text(2)),
        (5, generate_text(3)),
        (7, ""),
        (None, generate_text(4)),
    ]
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
