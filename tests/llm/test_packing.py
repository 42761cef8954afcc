import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwright.llm.packing import OpenBins, assemble_sequences, pack_pieces
from reelwright.llm.tokens import tokenize_documents, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, sample_tables_path


def reference_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    """Return each piece's offset under best-fit packing, using a linear scan of the open bins' fill levels."""
    fill_levels, offsets = [], []
    for length in lengths:
        offset = max(
            (used for used in fill_levels if used + length <= capacity), default=0
        )
        if offset or len(fill_levels) == max_open_bins:
            fill_levels.remove(offset or max(fill_levels))
        fill_levels += [offset + length] * (offset + length < capacity)
        offsets.append(offset)
    return offsets


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    fill_levels = Counter()
    for length, expected in zip(
        lengths, reference_best_fit(lengths, 20, max_open_bins)
    ):
        bin_id, offset = bins.place(length)
        assert (
            offset == expected == fill_levels[bin_id] and bins.n_open <= max_open_bins
        )
        fill_levels[bin_id] += length


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="length"):
        OpenBins(20, 2).place(length)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    edge_case_texts = [
        "It's  ΟΔΟΣ İ e \u0301\x1c1,5\u2003x",
        "a<|endoftext|> b",
        "a " * 98 + "a",
        "a " * 99 + "a",
    ]
    edge_case_texts += ["so...it's ~ a.b?!~ Σa.Σ end", ".starts"]
    rows = [*enumerate(edge_case_texts), *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), 100)):
            expected[
                doc_id,
                piece,
                start,
                len(token_ids[start : start + 100]),
                token_ids[start : start + 100].tobytes(),
            ] += 1
    assert (
        Counter(
            map(
                tuple,
                tokenize_documents(
                    documents(spark, rows), resolve_tokenizer_path(name), 100, 1
                ).collect(),
            )
        )
        == expected
    )


def test_packing_is_contiguous_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, min(512, 1 + int(rng.lognormvariate(4.3, 1)))) for n in range(5000)] + [
        (None, 7)
    ] * 3
    pieces_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, length bigint", rows)
    ).selectExpr("*", "'old' AS offset")
    single_partition, multi_partition = (
        Counter(
            map(
                tuple,
                pack_pieces(df, 512, 256)
                .select("sequence_id", "offset", "length", "doc_id")
                .collect(),
            )
        )
        for df in (pieces_df.repartition(1), pieces_df.repartition(7))
    )
    assert single_partition == multi_partition and Counter(
        (doc_id, length) for *_, length, doc_id in single_partition.elements()
    ) == Counter(rows)
    fill_levels = defaultdict(int)
    for sequence_id, offset, length, _ in sorted(
        single_partition.elements(), key=lambda row: row[:2]
    ):
        assert offset == fill_levels[sequence_id] <= 512 - length
        fill_levels[sequence_id] += length
    assert len(fill_levels) <= 1.01 * sum(fill_levels.values()) / 512


def test_default_settings_close_bins_with_little_wasted_capacity(spark):
    sizes = pq.read_table(
        f"{sample_tables_path('sf0.1')}/documents.parquet", columns=["n_chars"]
    )["n_chars"].to_pylist()
    pieces_df = make_df(
        spark,
        "doc_id bigint, length bigint",
        [(n, size // 3 % 4096 + 1) for n, size in enumerate(sizes)],
    )
    fill_levels = dict(
        pack_pieces(pieces_df, 4096).groupBy("sequence_id").sum("length").collect()
    )
    # A stream ends with at most 256 open bins, so any additional partially filled bins were closed early.
    partial_bins_per_stream = Counter(
        sequence_id >> 32
        for sequence_id, length in fill_levels.items()
        if length < 4096
    )
    assert partial_bins_per_stream[0] > 256 and len(fill_levels) <= 1.001 * math.ceil(
        sum(fill_levels.values()) / 4096
    )


def test_sequences_contain_each_piece_at_its_offset(spark):
    corpus_df = documents(spark, [(n, generate_text(n, 5 + n)) for n in range(40)])
    packed_df = pack_pieces(
        tokenize_documents(
            corpus_df, resolve_tokenizer_path("word_bpe_49k.json"), 64, 1
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.offset in sequence.offsets
        )
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 64


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_documents(
                documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 64, 1
            ),
            64,
        ).collect()
        == []
    )
