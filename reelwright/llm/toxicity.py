"""Toxicity scoring with multiple-instance learning: train on document labels and score individual sentences.

A document is toxic if any sentence is, so its score is the noisy-OR of its sentence scores and a small leak
term, which accounts for labels that no sentence explains. A sentence's score is ``1 - exp(-evidence)``, where
the evidence is the sum of the non-negative weights of its distinct words and their stems. Adding non-toxic
text therefore never lowers a document's score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    parent_indices,
    positions_in_runs,
)
from reelwright.llm.text import (
    iter_decoded_chunks,
    iter_code_points,
    map_texts,
    text_offsets,
    to_utf8_bytes,
    extract_words,
)
from reelwright.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SENTENCE_TERMINATORS = [ord(char) for char in "\n.!?。！？"]
_MAX_SENTENCE_WORDS = 64
# A feature is selected if it occurs in at least two toxic documents, its rate in toxic documents is at least twice
# its rate in clean ones, and a G-test finds the difference significant at the 1% level.
_MIN_DOCUMENTS = 2
_MIN_LIFT = 2
_MIN_G_STATISTIC = 6.63


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and hyperparameters for training a toxicity model.

    The sample contains whole documents, up to ``sample_rows`` rows and ``sample_bytes`` of text per label.
    The model has ``2**bucket_bits`` weights, and ``penalty`` is the L1 regularization strength.
    """

    sample_rows: int = 8_000
    sample_bytes: int = 32 << 20
    bucket_bits: int = 22
    penalty: float = 0.5
    iterations: int = 400
    seed: int = 0


@dataclass(frozen=True)
class _SentenceFeatures:
    """Sentence spans for a batch of texts, and a feature matrix with one column per distinct word of each sentence."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    sentence_of_word: np.ndarray


def _extract_sentence_features(
    texts: Sequence[str], bucket_bits: int
) -> _SentenceFeatures:
    """Extract hashed features per sentence, splitting at sentence terminators or after ``_MAX_SENTENCE_WORDS`` words."""
    words = extract_words(texts, _STEM_LENGTHS)
    doc_indices = parent_indices(words.bounds)
    terminator_positions = [
        offset + np.flatnonzero(np.isin(code_points, _SENTENCE_TERMINATORS))
        for offset, code_points in iter_code_points(texts)
    ]
    is_sentence_start = np.zeros(len(doc_indices) + 1, bool)
    is_sentence_start[
        np.searchsorted(
            words.starts + text_offsets(texts)[doc_indices],
            np.concatenate(terminator_positions),
        )
    ] = True
    is_sentence_start = positions_in_runs(is_sentence_start) % _MAX_SENTENCE_WORDS == 0
    sentence_offsets = np.flatnonzero(is_sentence_start)
    sentence_indices = np.cumsum(is_sentence_start[:-1]) - 1

    is_first_occurrence = ~pd.Index(
        words.hashes + sentence_indices.astype(np.uint64)
    ).duplicated()
    hashes = np.vstack([words.hashes, words.stems])[:, is_first_occurrence]
    feature_types = np.arange(len(hashes), dtype=np.uint64)[:, None]
    features = (
        (hashes + feature_types) * HASH_MULTIPLIER >> np.uint64(64 - bucket_bits)
    ).astype(np.intp)
    first_word = sentence_offsets[:-1]
    last_word = sentence_offsets[1:] - 1
    return _SentenceFeatures(
        doc_indices[first_word],
        words.starts[first_word],
        words.ends[last_word],
        features,
        sentence_indices[is_first_occurrence],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with a weight per hashed word or stem, and a leak term added to every document's evidence."""

    weights: np.ndarray
    leak: float

    def predict(
        self, texts: Sequence[str], sentence_threshold: float
    ) -> pa.StructArray:
        sentences = _extract_sentence_features(
            texts, len(self.weights).bit_length() - 1
        )
        word_evidence = self.weights.take(sentences.features).sum(axis=0)
        evidence = np.bincount(
            sentences.sentence_of_word, word_evidence, len(sentences.owners)
        )
        sentence_scores = -np.expm1(-evidence)
        # Noisy-OR: one minus the product of (1 - sentence score), computed in log space.
        scores = -np.expm1(
            -self.leak - np.bincount(sentences.owners, evidence, len(texts))
        )
        is_offending = sentence_scores >= sentence_threshold
        spans = to_struct_array(
            start=sentences.starts[is_offending],
            end=sentences.ends[is_offending],
            score=sentence_scores[is_offending],
        )
        offending = to_list_array(
            sizes_to_offsets(
                np.bincount(sentences.owners[is_offending], minlength=len(texts))
            ),
            spans,
        )
        return to_struct_array(score=scores, offending=offending)


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> list[pa.ChunkedArray]:
    """Sample clean and toxic texts by a hash of doc_id. Only the sampled ids are joined to the corpus."""
    sample_key = F.xxhash64("doc_id", F.lit(config.seed))
    clean, toxic = (
        labels.where(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(config.sample_rows)
        for label in (0, 1)
    )
    sampled = documents.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    texts = materialize(
        sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    # Collects only one row per sampled id to the driver.
    sizes = (
        texts.select(
            "toxic", sample_key.alias("draw"), F.length("text").alias("n_bytes")
        )
        .toPandas()
        .sort_values("draw")
    )

    def collect_within_budget(label: int) -> pa.ChunkedArray:
        label_sizes = sizes[
            (sizes.toxic == label) & (sizes.n_bytes <= config.sample_bytes)
        ]
        max_sample_key = max(
            label_sizes.draw[
                label_sizes.n_bytes.astype(np.int64).cumsum() <= config.sample_bytes
            ],
            default=None,
        )
        within_budget = (
            (F.col("toxic") == label)
            & (sample_key <= F.lit(max_sample_key))
            & (F.length("text") <= config.sample_bytes)
        )
        return texts.where(within_budget).select("text").distinct().toArrow()["text"]

    return [collect_within_budget(0), collect_within_budget(1)]


def _iter_feature_counts(
    texts: pa.ChunkedArray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, feature, occurrence count in the text's sentences) arrays for each chunk of texts."""
    start = 0
    for chunk in iter_decoded_chunks(texts):
        sentences = _extract_sentence_features(chunk, bucket_bits)
        doc_indices = start + sentences.owners[sentences.sentence_of_word]
        packed_keys, counts = np.unique(
            doc_indices << bucket_bits | sentences.features, return_counts=True
        )
        yield packed_keys >> bucket_bits, packed_keys & ((1 << bucket_bits) - 1), counts
        start += len(chunk)


def _count_features(
    texts: pa.ChunkedArray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency and its total occurrence count across sentences."""
    doc_freq, occurrences = np.zeros((2, 1 << bucket_bits), np.int32)
    for _, features, counts in _iter_feature_counts(texts, bucket_bits):
        np.add.at(doc_freq, features, np.int32(1))
        np.add.at(occurrences, features, counts.astype(np.int32))
    return doc_freq, occurrences


def _select_toxic_features(
    clean: pa.ChunkedArray, toxic: pa.ChunkedArray, bucket_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the features associated with toxicity, and their occurrence counts in toxic and clean documents."""
    (toxic_doc_freq, toxic_counts), (clean_doc_freq, clean_counts) = _count_features(
        toxic, bucket_bits
    ), _count_features(clean, bucket_bits)
    toxic_fraction = len(toxic) / (len(toxic) + len(clean))
    features = np.flatnonzero(toxic_doc_freq >= _MIN_DOCUMENTS)
    observed = np.stack([toxic_doc_freq[features], clean_doc_freq[features]])
    expected = np.outer([toxic_fraction, 1 - toxic_fraction], observed.sum(axis=0))
    g_statistic = 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / expected), axis=0
    )
    has_min_lift = observed[0] / toxic_fraction >= _MIN_LIFT * observed[1] / (
        1 - toxic_fraction
    )
    features = features[has_min_lift & (g_statistic >= _MIN_G_STATISTIC)]
    return features, toxic_counts[features], clean_counts[features]


def _fit(
    clean: pa.ChunkedArray,
    toxic: pa.ChunkedArray,
    clean_weight: float,
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Maximize the noisy-OR likelihood of the document labels with expectation-maximization (EM).

    The E-step distributes responsibility for each toxic document across its features in proportion to their
    evidence. The M-step sets each weight to its responsibility per occurrence. Words that only co-occur with
    toxic terms are explained away. The log-likelihood is concave, so the initial values do not matter.
    """
    selected_features, toxic_counts, clean_counts = _select_toxic_features(
        clean, toxic, config.bucket_bits
    )
    feature_to_column = np.full(1 << config.bucket_bits, -1, np.int32)
    feature_to_column[selected_features] = np.arange(len(selected_features))
    coo_chunks = (
        np.stack([doc_indices, feature_to_column[features], counts], dtype=np.int32)[
            :, feature_to_column[features] >= 0
        ]
        for doc_indices, features, counts in _iter_feature_counts(
            toxic, config.bucket_bits
        )
    )
    rows, columns, counts = np.concatenate(list(coo_chunks), axis=1)
    exposure = toxic_counts + clean_weight * clean_counts + config.penalty

    coefficients = np.full(len(selected_features), 0.01)
    leak = 0.01
    for _ in range(config.iterations):
        evidence = counts * coefficients[columns]
        scores = -np.expm1(-leak - np.bincount(rows, evidence, len(toxic)))
        coefficients = (
            np.bincount(columns, evidence / scores[rows], len(selected_features))
            / exposure
        )
        leak = (1 + np.sum(leak / scores)) / (
            1 + len(toxic) + clean_weight * len(clean)
        )
        is_active = coefficients[columns] > 1e-9
        rows, columns, counts = rows[is_active], columns[is_active], counts[is_active]
    weights = np.zeros(1 << config.bucket_bits, np.float32)
    weights[selected_features] = coefficients
    return ToxicityModel(weights, round(leak, 12))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on documents (doc_id, text) and their labels (doc_id, toxic).

    Labels other than 0 and 1 and rows with a null id are ignored. An id with both labels is treated as toxic,
    an id with several texts uses the lexicographically greatest, and identical texts are deduplicated. If
    either class is missing, the model scores all texts 0.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = _sample_training_texts(documents, doc_labels, config)
    if not len(clean) or not len(toxic):
        return ToxicityModel(np.zeros(2, np.float32), 0.0)
    # The minority class is oversampled, so reweight to the original class ratio to keep the scores calibrated.
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    return _fit(
        clean,
        toxic,
        (label_counts[0] / len(clean)) / (label_counts[1] / len(toxic)),
        config,
    )


def score_toxicity(
    text: Column | str, model: ToxicityModel, sentence_threshold: float = 0.5
) -> Column:
    """Return a struct of the document ``score`` and the ``offending`` sentences that score at or above the threshold.

    Each sentence has a score and zero-based code point offsets, from the ``start`` of its first word to the
    ``end`` of its last. Null or empty text has no sentences, so its score comes from the leak term alone.
    """
    return_type = (
        "score double, offending array<struct<start bigint, end bigint, score double>>"
    )
    return map_texts(
        text, return_type, lambda texts: model.predict(texts, sentence_threshold)
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below the threshold, preserving all columns and any duplicate rows."""
    return documents.where(score_toxicity("text", model)["score"] < threshold)
