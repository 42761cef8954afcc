"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is trained on
a bounded sample and has a fixed size. Inference is a single pass over the full texts with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import HASH_MULTIPLIER, to_struct_array
from reelwright.llm.text import (
    iter_code_points,
    fold_case_and_mask,
    map_texts,
    text_offsets,
)

UNDETERMINED = "und"
_MAX_SUBWORD_LENGTH = 4
_MIN_SNIPPET_LENGTH = 12
_BATCH_SIZE = 32
_MIN_STEPS = 400
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Hyperparameters for training a language identification model.

    Texts are split into passages of ``passage_chars`` characters, and at most ``sample_rows`` passages are sampled,
    balanced across languages. 20% of the sample is held out for calibration, unless that would be fewer than
    ``min_calibration_rows`` rows. The model has ``2**bucket_bits`` embeddings. A text is rejected unless its
    calibrated score exceeds ``min_score``; 0.5 rejects predictions that are more likely wrong than right.
    """

    sample_rows: int = 20_000
    passage_chars: int = 400
    min_calibration_rows: int = 20
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 1.0
    min_score: float = 0.5
    seed: int = 0


def _hash_subwords(points: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of the subword starting at each position, one row per length; 0 means no subword.

    Subwords are the character n-grams of a word, including its leading and trailing word boundaries.
    """
    n_points = len(points)
    letters = np.pad(fold_case_and_mask(points, "LM"), (1, _MAX_SUBWORD_LENGTH))
    in_word = letters != 0
    buckets = np.zeros((_MAX_SUBWORD_LENGTH, n_points), np.intp)
    hashes = np.ones(n_points, np.uint64)
    interior_in_word = np.ones(n_points, bool)
    for last in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> np.uint64(29))) + letters[last : last + n_points]
        ) * HASH_MULTIPLIER
        if last >= 2:
            interior_in_word &= in_word[last - 1 : last - 1 + n_points]
        valid = (
            interior_in_word
            if last >= 2
            else in_word[:n_points] | in_word[last : last + n_points]
        )
        np.multiply(
            (hashes >> np.uint64(64 - bucket_bits)).view(np.intp),
            valid,
            out=buckets[last],
        )
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its calibration parameters.

    Each row of ``table`` holds a bucket's embedding, a flag that is 1 if the bucket was seen in training, and a
    constant 1 used to count subwords. Logits are multiplied by ``sharpness`` (the inverse temperature), which is
    scaled down for texts with fewer than ``full_evidence`` subwords.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    full_evidence: float = 1.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def measure(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword coverage (the fraction seen in training) and subword count."""
        starts = text_offsets(texts)
        sums = np.zeros((len(texts), self.table.shape[1]))
        for offset, points in iter_code_points(texts):
            vectors = np.zeros((len(points), self.table.shape[1]), np.float32)
            for buckets in _hash_subwords(points, len(self.table).bit_length() - 1):
                vectors += self.table.take(buckets, axis=0)
            first = np.searchsorted(starts, offset, "right") - 1
            end = np.searchsorted(starts, offset + len(points))
            sums[first:end] += np.add.reduceat(
                vectors, np.maximum(starts[first:end] - offset, 0), dtype=np.float64
            )
        means = sums / np.maximum(sums[:, -1:], 1)
        return means[:, :-2] @ self.weights, means[:, -2], sums[:, -1]

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        length_factor = (
            np.minimum(n_subwords / self.full_evidence, 1) ** self.length_power
        )
        return _softmax(logits * (self.sharpness * length_factor)[:, None])

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        logits, coverage, n_subwords = self.measure(texts)
        probabilities = self.probabilities(logits, n_subwords)
        scorable = np.array(
            [bool(self.languages) and any(map(str.isalpha, text)) for text in texts]
        )
        predictions = np.array([*self.languages, UNDETERMINED])[
            np.where(scorable, probabilities.argmax(axis=1), -1)
        ]
        scores = np.where(scorable, probabilities.max(axis=1), 0).round(9)
        rejected = (
            ~scorable | (scores <= self.min_score) | (coverage < self.min_familiarity)
        )
        return to_struct_array(lang_pred=predictions, score=scores, rejected=rejected)


def _sample_passages(
    labelled_df: DataFrame, settings: LanguageTrainingSettings
) -> list[tuple[str, str]]:
    """Return a hash-based sample of (language, passage) pairs, stratified by language."""
    size = settings.passage_chars
    n_passages = F.ceil(F.length("text") / size).cast("int")
    valid_df = labelled_df.filter("lang IS NOT NULL AND text != ''")
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(F.sum(n_passages))
        .limit(settings.sample_rows + 1)
        .collect()
    )
    if len(lang_counts) > settings.sample_rows:
        raise ValueError(
            f"there are more languages than the {settings.sample_rows} rows of the sample"
        )
    if not lang_counts:
        return []
    quota = settings.sample_rows / len(lang_counts)
    sampling_rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, quota / count)
        )
    )

    def assign_priority(index: Column) -> Column:
        uniform = F.pmod(F.xxhash64("identity", index), F.lit(1 << 52)) / (1 << 52)
        return F.struct(
            (uniform / sampling_rates[F.col("lang")]).alias("priority"),
            index.alias("number"),
        )

    def extract_passage(entry: Column) -> Column:
        return entry.withField(
            "passage", F.substring("text", entry["number"] * size + 1, size)
        )

    selected = F.filter(
        F.transform(F.sequence(F.lit(0), n_passages - 1), assign_priority),
        lambda x: x["priority"] < 1,
    )
    texts = valid_df.select(
        "lang",
        "text",
        F.xxhash64("doc_id", "text", F.lit(settings.seed)).alias("identity"),
    )
    passages = texts.select(
        "lang", F.inline(F.transform(selected, extract_passage))
    ).filter(F.col("passage").rlike(r"\p{L}"))
    sample_df = (
        passages.drop("number")
        .distinct()
        .orderBy("priority", "lang", "passage")
        .limit(settings.sample_rows)
    )
    return sorted({(row.lang, row.passage) for row in sample_df.collect()})


def _sample_snippet_lengths(
    lengths: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample snippet lengths log-uniformly between the minimum snippet length and the full passage length."""
    min_lengths = np.minimum(lengths, _MIN_SNIPPET_LENGTH)
    return np.rint(
        min_lengths * (lengths / min_lengths) ** rng.random(len(lengths))
    ).astype(int)


def _fit_sgd(
    passages: Sequence[str],
    labels: np.ndarray,
    languages: tuple[str, ...],
    settings: LanguageTrainingSettings,
) -> LanguageModel:
    """Minimise the log loss on random snippets using SGD with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    chunks = (
        _hash_subwords(points, settings.bucket_bits).astype(np.int32)
        for _, points in iter_code_points(passages)
    )
    subwords = np.concatenate(list(chunks), axis=1)
    starts = text_offsets(passages)
    # Initialise embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(size=(settings.dimensions, len(languages))).astype(np.float32)
    seen = np.zeros(len(embeddings), np.float32)
    n_steps = max(_MIN_STEPS, settings.epochs * len(passages) // _BATCH_SIZE)
    for step in range(n_steps):
        batch = rng.integers(len(passages), size=_BATCH_SIZE)
        lengths = _sample_snippet_lengths(starts[batch + 1] - starts[batch], rng)
        offsets = rng.integers(starts[batch], starts[batch + 1] - lengths + 1)
        snippets = np.concatenate(
            [subwords[:, offset : offset + n] for offset, n in zip(offsets, lengths)],
            axis=1,
        )
        buckets, columns = np.unique(snippets.ravel(), return_inverse=True)
        flat_indices = (
            np.tile(np.repeat(np.arange(_BATCH_SIZE), lengths), _MAX_SUBWORD_LENGTH)
            * len(buckets)
            + columns
        )
        counts = np.bincount(
            flat_indices, minlength=_BATCH_SIZE * len(buckets)
        ).reshape(_BATCH_SIZE, -1) * (buckets != 0)
        frequencies = (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)

        means = frequencies @ embeddings[buckets]
        errors = _softmax(means @ weights)
        errors[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        learning_rate = settings.learning_rate * (1 - step / n_steps)
        embeddings[buckets] -= learning_rate * frequencies.T @ (errors @ weights.T)
        weights -= learning_rate * means.T @ errors / _BATCH_SIZE
        seen[buckets] = 1
    if len(languages) < settings.dimensions:
        # Averaging commutes with the linear layer, so fold it into the embeddings to sum fewer columns at inference.
        embeddings = embeddings @ weights
        weights = np.eye(len(languages))
    table = np.column_stack([embeddings, seen, np.ones_like(seen)])
    table[0] = 0
    return LanguageModel(languages, table, weights, min_score=settings.min_score)


def _calibrate(
    model: LanguageModel,
    passages: Sequence[str],
    labels: np.ndarray,
    settings: LanguageTrainingSettings,
) -> LanguageModel:
    """Fit the temperature and the minimum subword coverage on snippets of held-out passages."""
    lengths = _sample_snippet_lengths(
        np.array([len(text) for text in passages]), np.random.default_rng(settings.seed)
    )
    logits, coverage, n_subwords = model.measure(
        [text[:n] for text, n in zip(passages, lengths)]
    )
    # Label smoothing keeps the inverse temperature finite when every snippet is classified correctly.
    smoothing = 1 / (len(passages) + 2)
    targets = (labels[:, None] == np.arange(len(model.languages))) * (
        1 - smoothing
    ) + smoothing / len(model.languages)
    trials = (
        replace(
            model,
            sharpness=sharpness,
            length_power=power,
            full_evidence=max(n_subwords.max(), 1),
        )
        for sharpness, power in product(
            np.geomspace(0.25, 16, 25), (0, 0.25, 0.5, 0.75, 1)
        )
    )
    model = max(
        trials,
        key=lambda trial: np.sum(
            targets * np.log(trial.probabilities(logits, n_subwords) + 1e-300)
        ),
    )
    return replace(model, min_familiarity=np.quantile(coverage, 0.05) / 2)


def train_language_model(
    labelled_df: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
) -> LanguageModel:
    """Train a model from doc_id, text and lang columns; doc_id is only used to seed the sampling.

    Rows with a null lang or no letters are ignored, and duplicate rows count once. With no training data, the
    model predicts ``und`` for every text. With too few passages, calibration is skipped.
    """
    sample = _sample_passages(labelled_df, settings)
    if not sample:
        return LanguageModel((), np.zeros((2, 3), np.float32), np.zeros((1, 1)))
    languages, labels = np.unique([lang for lang, _ in sample], return_inverse=True)
    passages = np.array([passage for _, passage in sample], object)
    order = np.random.default_rng(settings.seed).permutation(len(sample))
    n_holdout = int(len(sample) * _CALIBRATION_FRACTION)
    holdout_idx, train_idx = np.split(
        order, [n_holdout if n_holdout >= settings.min_calibration_rows else 0]
    )
    model = _fit_sgd(
        passages[train_idx], labels[train_idx], tuple(languages.tolist()), settings
    )
    return (
        _calibrate(model, passages[holdout_idx], labels[holdout_idx], settings)
        if len(holdout_idx)
        else model
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Classify the full text and return a struct of lang_pred, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if its score is too low or too few of its subwords were seen in training, as with an unseen
    script; lang_pred still holds the most likely language. Null texts and texts with no letters get ``und`` with
    a score of 0 and are rejected. Ties are broken alphabetically by language.
    """
    return map_texts(
        text, "lang_pred string, score double, rejected boolean", model.predict
    )


def filter_identified_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows whose language prediction is not rejected, preserving all columns and duplicate rows."""
    return documents.filter(~predict_language("text", model)["rejected"])
