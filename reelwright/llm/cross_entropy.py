"""Score documents by how much better a target language model predicts them than a background model does.

This is the cross-entropy difference of Moore and Lewis (2010). Both models are interpolated word n-gram
models with the same order, smoothing and vocabulary. The background is the whole corpus and the target is a
subset of it. Background counts are scaled down to the target's size so that corpus size favours neither model.
Punctuation marks count as words, since they are often the only sign of low-quality text.

The n-gram counts are sharded and never collected on one machine. Documents are partitioned into blocks. Each
block sends one pre-aggregated count per distinct n-gram to the shard that owns it and receives the corpus totals
in return. Even the most frequent bigram is therefore shuffled once per block rather than once per occurrence,
and ``relay`` combines the partial counts at each hop.

The vocabulary, which contains every word that occurs at least twice, is also sharded. Only the common words are
broadcast; each block looks up the ids of its remaining words from the shards that own them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    mix,
    parent_indices,
    encode_varint_lists,
    decode_varint_lists,
)
from reelwright.llm.relay import plan_fanouts, route_requests
from reelwright.llm.text import (
    iter_decoded_chunks,
    limit_batch_bytes,
    map_texts,
    slice_by_size,
    to_utf8_bytes,
    extract_words,
)
from reelwright.operators.frames import union_all
from reelwright.operators.joins import salted_join
from reelwright.sources.scratch import materialize

# Reserved token ids, followed by common words in descending frequency and then rare words. Zero means "no token".
_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_MIN_COUNT = 2
# An n-gram key bit-packs its token ids. If they do not fit, it is a hash with a flag bit that no packed key sets.
_PACKED_BITS = 62
_HASHED_KEY_FLAG = 1 << _PACKED_BITS
_BYTES_PER_COUNT_BATCH = 16 << 20
_REQUESTS_SCHEMA = "block bigint, shard bigint, words array<bigint>"
_RARE_IDS_SCHEMA = "block bigint, shard bigint, rare_ids binary"
_COUNTS_SCHEMA = (
    "block bigint, shard bigint, gaps binary, target binary, background binary"
)
_TOTALS_SCHEMA = "block bigint, shard bigint, target binary, background binary"
_LOSSES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


@dataclass(frozen=True)
class NGramSettings:
    """Settings shared by the target and background models.

    ``prior`` is the smoothing weight, in pseudo-counts, given to the next lower-order estimate.
    Words that make up at least ``broadcast_share`` of the corpus are broadcast, so there are at most
    ``1 / broadcast_share`` of them. ``block_tokens`` sets the approximate number of tokens per task, and
    ``fan_out`` limits how many shards a task sends to. These last three settings do not affect the result.
    """

    order: int = 2
    broadcast_share: float = 1e-6
    prior: float = 1000.0
    block_tokens: int = 600_000
    fan_out: int = 512

    def __post_init__(self):
        if not 1 <= self.order <= 3 or self.broadcast_share < 1e-6 or self.prior <= 0:
            raise ValueError(
                "order must be from 1 to 3, broadcast_share at least 1e-6, and prior positive"
            )
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slice_by_size(batch["text"], _BYTES_PER_COUNT_BATCH):
            hashes = np.concatenate(
                [
                    extract_words(chunk, punctuation=True).hashes
                    for chunk in iter_decoded_chunks(texts)
                ]
            )
            words, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"word": words, "n": counts})


@dataclass(frozen=True)
class _Vocabulary:
    """Hashes of the common words (most frequent first) and the rare words. ``size`` is their combined count."""

    common: pd.Index
    rare: DataFrame
    size: int


def _build_vocabulary(
    documents: DataFrame, broadcast_share: float
) -> tuple[_Vocabulary, int]:
    """Return the vocabulary of words that occur at least twice, and the total word count of the corpus."""
    limit_batch_bytes(documents.sparkSession)
    partial_counts = documents.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        _count_words, "word bigint, n bigint"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    in_vocab = F.col("n") >= _MIN_COUNT
    n_words, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(in_vocab)
    ).first()
    is_common = F.col("n") >= broadcast_share * n_words
    common = (
        counts.where(in_vocab & is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    rare = counts.where(in_vocab & ~is_common).select("word")
    return _Vocabulary(pd.Index(common["word"].to_numpy()), rare, vocab_size), n_words


def _encode(texts: Sequence[str], common: pd.Index) -> pa.StructArray:
    """Varint-encode each text's token ids followed by an end token. The most frequent words take one byte.

    Words missing from ``common`` are provisionally encoded as unknown; ``pending`` lists their hashes in text order.
    """
    words = extract_words(texts, punctuation=True)
    hashes = words.hashes.view(np.int64)
    indices = common.get_indexer(hashes)
    ids = np.insert(
        np.where(indices < 0, _UNKNOWN, indices + _FIRST_WORD), words.bounds[1:], _END
    )
    pending_positions = np.flatnonzero(indices < 0)
    pending = to_list_array(
        np.searchsorted(pending_positions, words.bounds), hashes[pending_positions]
    )
    n_tokens = np.diff(words.bounds) + 1
    return to_struct_array(
        tokens=encode_varint_lists(sizes_to_offsets(n_tokens), ids),
        pending=pending,
        n_tokens=n_tokens,
    )


def _deduplicate_pending_words(
    lists: pa.ChunkedArray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words in ``lists``, sorted by shard and hash, and each occurrence's index into them."""
    words, codes = np.unique(pc.list_flatten(lists).to_numpy(), return_inverse=True)
    by_shard = np.argsort(words % n_shards, kind="stable")
    return words[by_shard], np.argsort(by_shard)[codes]


def _merge_word_requests(
    rows: pa.Table, block: int, n_shards: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    words, indices = _deduplicate_pending_words(rows["words"], n_shards)
    shards, shard_starts = np.unique(words % n_shards, return_index=True)
    lists = to_list_array(np.append(shard_starts, len(words)), words)
    requests = pa.table(
        {"block": np.full(len(shards), block), "shard": shards, "words": lists}
    )
    return (
        requests,
        sizes_to_offsets(pc.list_value_length(rows["words"]).to_numpy()),
        indices,
    )


def _lookup_rare_ids(
    encoded: DataFrame, vocabulary: _Vocabulary, fanouts: Sequence[int]
) -> DataFrame:
    """Look up the ids of pending words, returning one row per block and shard. Words seen only once stay unknown."""
    first_id = _FIRST_WORD + len(vocabulary.common)
    n_shards = math.prod(fanouts)

    def build_requests(rows: pa.Table) -> pa.Table:
        return _merge_word_requests(rows, rows["block"][0].as_py(), fanouts[0])[0]

    def lookup_in_shard(requests: pa.Table, shard_vocab: pa.Table) -> pa.Table:
        offsets = sizes_to_offsets(pc.list_value_length(requests["words"]).to_numpy())
        indices = pd.Index(np.sort(shard_vocab["word"].to_numpy())).get_indexer(
            pc.list_flatten(requests["words"]).to_numpy()
        )
        # Ids are interleaved across shards, so no shard needs to know how many words the others own.
        ids = (
            first_id
            + indices * n_shards
            + requests["shard"].to_numpy()[parent_indices(offsets)]
        )
        packed = encode_varint_lists(offsets, np.where(indices < 0, _UNKNOWN, ids))
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], "rare_ids": packed}
        )

    def resolve_requests(requests: DataFrame) -> DataFrame:
        sharded_vocab = vocabulary.rare.withColumn(
            "shard", F.pmod("word", F.lit(n_shards))
        )
        return (
            requests.groupBy("shard")
            .cogroup(sharded_vocab.groupBy("shard"))
            .applyInArrow(lookup_in_shard, _RARE_IDS_SCHEMA)
        )

    word_requests = (
        encoded.selectExpr("block", "pending AS words")
        .groupBy("block")
        .applyInArrow(build_requests, _REQUESTS_SCHEMA)
    )
    return materialize(
        route_requests(word_requests, fanouts, _merge_word_requests, resolve_requests)
    )


def _compute_ngram_keys(
    contexts: np.ndarray, ids: np.ndarray, id_bits: int
) -> np.ndarray:
    """Return the n-gram key for each (context, token) pair. The empty context has key zero."""
    keys = contexts << id_bits | ids
    overflow = np.flatnonzero((contexts >= _HASHED_KEY_FLAG) | (ids >= 1 << id_bits))
    hashes = mix(
        mix(contexts[overflow].view(np.uint64)) + ids[overflow].view(np.uint64)
    )
    keys[overflow] = hashes.view(np.int64) & (_HASHED_KEY_FLAG - 1) | _HASHED_KEY_FLAG
    return keys


class _ShardedNGrams:
    """Distinct n-grams sorted by shard. ``place`` maps each input index to its sorted position."""

    def __init__(self, ngrams: np.ndarray, n_shards: int):
        shards = (mix(ngrams.view(np.uint64)) % np.uint64(n_shards)).astype(np.int64)
        by_shard = np.lexsort((ngrams, shards))
        self.keys = ngrams[by_shard]
        self.shards = shards[by_shard]
        self.place = np.empty(len(ngrams), np.int32)
        self.place[by_shard] = np.arange(len(ngrams))

    def with_counts(
        self, block: int, target: np.ndarray, background: np.ndarray
    ) -> pa.Table:
        """Return one row per shard with its delta-encoded n-gram keys and their target and background counts."""
        shards, shard_starts = np.unique(self.shards, return_index=True)
        deltas = np.diff(self.keys, prepend=0)
        deltas[shard_starts] = self.keys[shard_starts]
        lists = {"gaps": deltas, "target": target, "background": background}
        columns = {
            name: encode_varint_lists(np.append(shard_starts, len(deltas)), values)
            for name, values in lists.items()
        }
        return pa.table(
            {"block": np.full(len(shards), block), "shard": shards, **columns}
        )


class _TokenBlock:
    """The tokens of a block of documents and their distinct n-grams of all orders, sorted by shard.

    Input rows with null tokens either flag the block's target documents or carry the ids of its pending words.
    This avoids separate joins against the token data.
    """

    def __init__(self, rows: pa.Table, order: int, n_shards: int, id_bits: int):
        documents = rows.filter(rows["tokens"].is_valid())
        metadata = rows.filter(rows["tokens"].is_null())
        target_rows = metadata.filter(metadata["shard"].is_null())
        rare_id_rows = metadata.filter(metadata["shard"].is_valid())
        is_target = pc.is_in(
            documents["doc_id"], target_rows["doc_id"].combine_chunks()
        )
        self.documents = {
            "doc_id": documents["doc_id"],
            "in_target": is_target,
            "n_tokens": documents["n_tokens"],
        }
        self.bounds, ids = decode_varint_lists(documents["tokens"])
        _, rare_ids = decode_varint_lists(rare_id_rows.sort_by("shard")["rare_ids"])
        ids[ids == _UNKNOWN] = rare_ids[
            _deduplicate_pending_words(documents["pending"], n_shards)[1]
        ]
        self.owners = parent_indices(self.bounds)
        self.in_target = is_target.to_numpy()[self.owners]

        contexts = np.zeros_like(ids)
        start_context = 0
        codes = []
        ngrams = []
        for _ in range(order):
            keys = _compute_ngram_keys(contexts, ids, id_bits)
            order_codes, order_ngrams = pd.factorize(keys)
            codes.append(order_codes + sum(map(len, ngrams)))
            ngrams.append(order_ngrams)
            # Pad the context of each document's first word with end tokens.
            contexts = np.roll(keys, 1)
            start_context = start_context << id_bits | _END
            contexts[self.bounds[:-1]] = start_context
        self.grams = _ShardedNGrams(np.concatenate(ngrams), n_shards)
        # For each order, the index into ``self.grams`` of the n-gram that ends at each token.
        self.places = [self.grams.place[order_codes] for order_codes in codes]

    def counts(self, block: int) -> pa.Table:
        n_keys = len(self.grams.keys)
        target = sum(
            np.bincount(indices[self.in_target], minlength=n_keys)
            for indices in self.places
        )
        return self.grams.with_counts(
            block,
            target,
            sum(np.bincount(indices, minlength=n_keys) for indices in self.places),
        )

    def repeats(self) -> Iterator[np.ndarray]:
        """Yield, for each order, the within-document count of the n-gram that ends at each token."""
        for indices in self.places:
            pair_codes, _ = pd.factorize(self.owners * len(self.grams.keys) + indices)
            yield np.bincount(pair_codes)[pair_codes]

    def losses(
        self,
        counts: Sequence[np.ndarray],
        n_tokens: np.ndarray,
        vocab_size: int,
        prior: float,
    ) -> np.ndarray:
        """Return each document's loss in bits per token, given per-token n-gram counts by order and the corpus size."""
        doc_starts = self.bounds[:-1]
        doc_ends = self.bounds[1:] - 1
        probability = (counts[0] + 1) / (n_tokens + vocab_size)
        for lower_order, higher_order in zip(counts, counts[1:]):
            # A context's count is that of the preceding lower-order n-gram; document starts use the end token's count.
            context_counts = np.roll(lower_order, 1)
            context_counts[doc_starts] = counts[0][doc_ends]
            probability = (higher_order + prior * probability) / (
                context_counts + prior
            )
        return -np.add.reduceat(np.log2(probability), doc_starts) / np.diff(self.bounds)


def _summed(
    counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sum counts by n-gram. Return the row offsets, n-gram codes, distinct n-grams and target/background totals."""
    offsets, deltas = decode_varint_lists(counts["gaps"])
    prefix_sums = sizes_to_offsets(deltas)
    codes, ngrams = pd.factorize(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    )
    totals = [
        np.bincount(codes, decode_varint_lists(counts[name])[1]).astype(np.int64)
        for name in ("target", "background")
    ]
    return offsets, codes, ngrams, totals


def _merge_counts(
    counts: pa.Table, block: int, n_shards: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    offsets, codes, ngrams, totals = _summed(counts)
    sharded = _ShardedNGrams(ngrams, n_shards)
    by_shard = np.argsort(sharded.place)
    return (
        sharded.with_counts(block, *(total[by_shard] for total in totals)),
        offsets,
        sharded.place[codes],
    )


def _aggregate_corpus_counts(counts: DataFrame) -> DataFrame:
    """Replace each block's counts with the totals across all blocks."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        offsets, codes, _, totals = _summed(rows)
        target, background = (
            encode_varint_lists(offsets, total[codes]) for total in totals
        )
        return pa.table(
            {
                "block": rows["block"],
                "shard": rows["shard"],
                "target": target,
                "background": background,
            }
        )

    return counts.groupBy("shard").applyInArrow(aggregate_shard, _TOTALS_SCHEMA)


def _materialize_blocks(
    documents: DataFrame, common: pd.Index, n_blocks: int
) -> DataFrame:
    tokens = map_texts(
        "text",
        "tokens binary, pending array<bigint>, n_tokens bigint",
        partial(_encode, common=common),
    )
    # Hash the row position to balance blocks regardless of ids and texts. Scores do not depend on block assignment.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
    encoded = documents.select(F.col("doc_id").cast("bigint"), tokens.alias("encoded"))
    return materialize(encoded.select("doc_id", "encoded.*", block.alias("block")))


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    settings: NGramSettings = NGramSettings(),
) -> DataFrame:
    """Score each (doc_id, text) row against the target documents listed in the doc_id column of ``target_ids``.

    Returns doc_id, in_target, n_tokens (words plus the end token), target_loss and background_loss in bits per
    token, and ``score`` (target_loss minus background_loss). Lower scores are closer to the target. Scoring is
    leave-one-out: a document's own counts are excluded from both models so that they cannot bias its score. Words
    that occur only once in the corpus all map to the unknown token.

    A null or blank text consists of just the end token. Duplicate rows are each counted and scored. Rows with a
    null doc_id are never in the target. Extra columns are ignored. If the target is empty, all scores are 0, and
    empty input produces empty output.
    """
    vocabulary, n_words = _build_vocabulary(documents, settings.broadcast_share)
    n_blocks = max(1, -(-(n_words + documents.count()) // settings.block_tokens))
    encoded = _materialize_blocks(documents, vocabulary.common, n_blocks)
    fanouts = plan_fanouts(n_blocks, settings.fan_out)
    target_rows = salted_join(
        encoded.drop("tokens"),
        target_ids.select("doc_id").distinct(),
        ["doc_id"],
        ["block"],
    )
    corpora = {"target": materialize(target_rows), "background": encoded}
    corpus_sizes = {
        model: rows.agg(F.sum("n_tokens")).first()[0] or 0
        for model, rows in corpora.items()
    }
    block_rows = union_all(
        [*corpora.values(), _lookup_rare_ids(encoded, vocabulary, fanouts)]
    )
    n_ids = vocabulary.size + _FIRST_WORD - 1
    # Reserve one extra bit, since unevenly sized shards leave gaps in the id range.
    id_bits = min(n_ids.bit_length() + 1, _PACKED_BITS // settings.order)

    def count_ngrams(rows: pa.Table) -> pa.Table:
        return _TokenBlock(rows, settings.order, fanouts[0], id_bits).counts(
            rows["block"][0].as_py()
        )

    def score_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = _TokenBlock(rows, settings.order, fanouts[0], id_bits)
        totals = totals.sort_by("shard")
        doc_lengths = np.diff(block.bounds)
        doc_counts = list(block.repeats())
        result = dict(block.documents)
        for model, in_corpus in (("target", block.in_target), ("background", True)):
            _, corpus_counts = decode_varint_lists(totals[model])
            scale = corpus_sizes["target"] / max(corpus_sizes[model], 1)
            leave_one_out_counts = [
                scale * (corpus_counts[indices] - doc_count * in_corpus)
                for indices, doc_count in zip(block.places, doc_counts)
            ]
            n_tokens = scale * (
                corpus_sizes[model] - doc_lengths[block.owners] * in_corpus
            )
            result[f"{model}_loss"] = block.losses(
                leave_one_out_counts, n_tokens, n_ids, settings.prior
            )
        return pa.table(result)

    counts = block_rows.groupBy("block").applyInArrow(count_ngrams, _COUNTS_SCHEMA)
    totals = route_requests(counts, fanouts, _merge_counts, _aggregate_corpus_counts)
    losses = (
        block_rows.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score_block, _LOSSES_SCHEMA)
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
