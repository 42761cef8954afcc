import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelwright.llm.jobs import audit_manifest
from reelwright.llm.merkle import Manifest, build_manifest, compute_root_from_proof
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
EDGE_CASE_ROWS = [
    (-4, None, None, None, None),
    (None, None, "en", 0, ""),
    (1, "", "-", 1, "-"),
    (2, "*", "en", 3, "é\n😀"),
    (3, "😀", "de", 5, LONG_TEXT),
    (4, "\uffff", "de", 5, "a\nb"),
    (4, "\uffff", "de", 5, "a\nb"),
    (4, "\uffff", "de", 5, "other"),
]


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: the left and right sibling hashes at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_index, position in enumerate(positions):
            start = position - position % arity
            proofs[leaf_index].append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        positions = [position // arity for position in positions]
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return (doc_id, leaf hash, subroot, root, proof) for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            reference_leaf_hash(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_tree([reference_leaf_hash(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row[0], reference_leaf_hash(row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_corpus_df(spark, rows):
    df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3))
    return df.withColumns(
        dict.fromkeys(["leaf", "tree", "digest", "seen", "node"], F.lit("extra"))
    )


def make_rows_by_source(*sizes: int) -> list[tuple]:
    return [
        (7 * n + source, f"s{source}", "en", n, f"{n}")
        for source, size in enumerate(sizes)
        for n in range(size)
    ]


def collect_proofs(manifest: Manifest) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    )


@pytest.mark.parametrize(
    "rows, arity",
    [
        (EDGE_CASE_ROWS + make_rows_by_source(2200, 729, 730, 3, 2, 1), 3),
        (
            [(n, f"s{n}", None, None, None) for n in range(1100)]
            + make_rows_by_source(40),
            2,
        ),
        (make_rows_by_source(10), 3),
        (make_rows_by_source(1), 3),
    ],
    ids=["uneven sources", "many sources", "one source", "one row"],
)
def test_proofs_match_reference_tree(spark, rows, arity):
    manifest = build_manifest(make_corpus_df(spark, rows), arity=arity)
    assert collect_proofs(manifest) == Counter(reference_proofs(rows, arity))
    assert manifest.proofs().filter(
        compute_root_from_proof("leaf", "proof") == manifest.root
    ).count() == len(rows)


def test_persisted_manifest_detects_updated_deleted_and_inserted_rows(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(n, "web", "en", 3, f"a\n{n}") for n in range(10, 30)]
    build_manifest(make_corpus_df(spark, rows), str(tmp_path))
    updates = {
        10: (10, "web", "en", 3, "a10"),
        11: (11, "web", None, 3, "a\n11"),
        None: (None, None, "en", 0, None),
    }
    current_rows = [updates.get(row[0], row) for row in rows if row[0] != 12] + [
        (99, "web", "en", 3, "new")
    ]
    manifest = Manifest.read(spark, str(tmp_path))

    audit_rows = audit_manifest(manifest, make_corpus_df(spark, current_rows)).collect()
    assert len(audit_rows) == len(rows) and {
        row.doc_id for row in audit_rows if not row.verified
    } == {10, 11, 12, None}
    proofs = {
        leaf: proof for doc_id, leaf, *_, proof in reference_proofs(rows) if doc_id != 4
    }
    for row in audit_rows:
        if row.doc_id not in (4, 12):
            node = (
                reference_leaf_hash(updates[row.doc_id])
                if row.doc_id in updates
                else row.leaf
            )
            for left, right in proofs[row.leaf]:
                node = sha256_hex(left, node, right)
            assert (row.folded_root, row.proof_sha256) == (
                node,
                sha256_hex(*map("".join, proofs[row.leaf])),
            )
    assert [row.folded_root for row in audit_rows if row.doc_id == 12] == [None]
    assert {
        row.doc_id
        for row in manifest.unlisted(make_corpus_df(spark, current_rows)).collect()
    } == {10, 11, 99, None}


def test_handles_empty_input(spark):
    manifest = build_manifest(make_corpus_df(spark, []))
    assert (
        manifest.root is None
        and manifest.verify(make_corpus_df(spark, EDGE_CASE_ROWS)).collect() == []
    )
