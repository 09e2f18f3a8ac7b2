"""Identify languages with a linear softmax over averaged hashed subword embeddings, with calibrated rejection.

Based on Joulin et al., "Bag of tricks for efficient text classification". Subwords are UTF-8 byte n-grams of length
two to four within a word and its surrounding spaces, so no script-specific tokenizer is needed.
"""

import string
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_binary_array,
    ranges,
    row_sums,
)
from farehouse.llm.frames import SLICE_BYTES, with_arrow_columns
from farehouse.llm.samples import collect_sample, sample_labelled_texts
from farehouse.llm.words import build_folding_table, to_padded_bytes

UNDETERMINED = "und"

_LETTERS = build_folding_table(string.ascii_lowercase)
_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 17
# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language identification model.

    Attributes:
        max_texts, max_bytes: size limits for the labelled sample, split equally across languages.
        steps_per_language, batch: each gradient descent step uses ``batch`` random text spans.
        precision: the target accuracy of accepted predictions on held-out spans.
    """

    max_texts: int = 4000
    max_bytes: int = 24 << 20
    dimensions: int = 16
    steps_per_language: int = 120
    batch: int = 48
    learning_rate: float = 1.0
    precision: float = 0.99


def _hash_subwords(data: np.ndarray) -> np.ndarray:
    """Return a hash bucket per subword length and position, except the last three positions. 0 means no subword."""
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    is_letter = data != ord(" ")
    first = is_letter[:-3]
    second = is_letter[1:-2]
    third = is_letter[2:-1]
    valid_masks = first | second, second, second & third
    hashes = [
        (windows & np.uint32((1 << 8 * n) - 1)) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
        for n in _SUBWORD_BYTES
    ]
    return np.stack(
        [(buckets + 1) * is_valid for buckets, is_valid in zip(hashes, valid_masks)],
        dtype=np.int64,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Attributes:
        embeddings: one column per subword hash bucket. ``output`` has one column per entry in ``languages``.
        sharpness, growth: logits are scaled by sharpness * subwords ** growth, since a longer text is better evidence.
        min_score: predictions below this probability are rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each full text."""
        data, offsets = to_padded_bytes(texts, _LETTERS)
        sums = np.zeros((len(self.embeddings), len(texts)))
        counts = np.zeros(len(texts), np.int64)
        for start in range(0, offsets[-1], SLICE_BYTES):
            slice_offsets = np.clip(offsets - start, 0, SLICE_BYTES)
            for buckets in _hash_subwords(data[start : start + SLICE_BYTES + 3]):
                sums += [
                    row_sums(dimension.take(buckets), slice_offsets, np.float32)
                    for dimension in self.embeddings
                ]
                counts += row_sums(buckets != 0, slice_offsets, np.int32)
        return (sums / np.maximum(counts, 1)).T @ self.output, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.sharpness * counts[:, None] ** self.growth)


class _SpanSampler:
    """Samples random word- to paragraph-length spans from labelled texts, balanced across languages."""

    def __init__(self, texts: pa.Array, labels: np.ndarray) -> None:
        self._data, self._bounds = flatten_binary_array(texts)
        self._classes = labels
        self._random = np.random.default_rng(0)
        self._chances = 1 / np.bincount(labels)[labels]

    def draw(self, count: int) -> tuple[pa.Array, np.ndarray]:
        indices = self._random.choice(
            len(self._classes), count, p=self._chances / self._chances.sum()
        )
        sizes = self._bounds[indices + 1] - self._bounds[indices]
        lengths = np.minimum(
            sizes, (2 ** self._random.uniform(3, 9, count)).astype(np.int64)
        )
        starts = self._bounds[indices] + self._random.integers(sizes - lengths + 1)
        return (
            to_binary_array(
                self._data[ranges(starts, lengths)], counts_to_offsets(lengths)
            ),
            self._classes[indices],
        )


def _fit_sgd(
    sampler: _SpanSampler, languages: list[str], config: TrainingConfig
) -> LanguageModel:
    """Minimize cross-entropy with stochastic gradient descent, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((config.dimensions, (1 << _BUCKET_BITS) + 1), np.float32)
    output = np.random.default_rng(0).normal(size=(config.dimensions, len(languages)))
    steps = config.steps_per_language * len(languages)
    for learning_rate in np.linspace(config.learning_rate, 0, steps, endpoint=False):
        texts, labels = sampler.draw(config.batch)
        data, offsets = to_padded_bytes(texts, _LETTERS)
        buckets = _hash_subwords(data).T.ravel()
        valid_indices = np.flatnonzero(buckets)
        buckets = buckets[valid_indices]
        offsets = np.searchsorted(valid_indices, offsets * len(_SUBWORD_BYTES))
        counts = np.diff(offsets)
        hidden = row_sums(
            embeddings.take(buckets, 1), offsets, np.float32
        ) / np.maximum(counts, 1)
        error = _softmax(hidden.T @ output)
        error[np.arange(len(labels)), labels] -= 1
        for dimension, update in zip(
            embeddings, -learning_rate * (output @ error.T) / np.maximum(counts, 1)
        ):
            np.add.at(dimension, buckets, np.repeat(update.astype(np.float32), counts))
        output -= learning_rate * hidden @ error / config.batch
    # Only the output layer's column space matters. With few languages, it has fewer dimensions to average.
    basis, output = np.linalg.qr(output)
    return LanguageModel(languages, (basis.T @ embeddings).astype(np.float32), output)


def _calibrate(
    model: LanguageModel, sampler: _SpanSampler, precision: float
) -> LanguageModel:
    """Scale the logits to minimize held-out log loss, then choose a score threshold for the target ``precision``."""
    texts, labels = sampler.draw(4000)
    logits, counts = model.logits(texts)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, counts)[np.arange(len(labels)), labels]
            + 1e-3
        ).sum()

    grid = product(np.geomspace(0.02, 8, 27), (0, 0.25, 0.5))
    model = min(
        (replace(model, sharpness=scale, growth=exponent) for scale, exponent in grid),
        key=log_loss,
    )
    scores = model.probabilities(logits, counts).max(axis=1)
    score_order = np.argsort(-scores)
    accuracy = np.cumsum((logits.argmax(axis=1) == labels)[score_order]) / np.arange(
        1, len(labels) + 1
    )
    cutoff = np.flatnonzero(
        accuracy >= min(precision, accuracy[len(accuracy) // 2 :].max())
    )[-1]
    return replace(model, min_score=max(float(scores[score_order[cutoff]]), 0.5))


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, holding out a fifth of each language's sample for calibration.

    Rows with a null in either column are ignored. If no rows remain, the model labels every text as undetermined.
    """
    sample = collect_sample(
        sample_labelled_texts(docs, "lang", config.max_texts, config.max_bytes)
    )
    if not len(sample):
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    is_holdout = np.zeros(len(sample), bool)
    for language in range(len(languages)):
        is_holdout[np.flatnonzero(labels == language)[4::5]] = True
    train_sampler = _SpanSampler(texts.filter(~is_holdout), labels[~is_holdout])
    holdout_sampler = (
        _SpanSampler(texts.filter(is_holdout), labels[is_holdout])
        if is_holdout.any()
        else train_sampler
    )
    return _calibrate(
        _fit_sgd(train_sampler, languages.tolist(), config),
        holdout_sampler,
        config.precision,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language prediction columns for the full ``text``, replacing existing columns with the same names.

    ``lang_pred`` is the most likely language, with ties broken by code point order, and ``lang_score`` is its
    calibrated probability. ``lang_rejected`` flags scores below the model's threshold. Null texts and texts without
    letters are labelled 'und', scored 0 and rejected. Rows are processed independently, with no shuffle.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> tuple:
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        )
        if model.languages:
            probs = model.probabilities(*model.logits(texts))[valid_indices]
            predictions[valid_indices], scores[valid_indices] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return (
            names[predictions],
            scores,
            (predictions < 0) | (scores < model.min_score),
        )

    inputs = ["text", F.col("text").rlike(r"\p{L}")]
    return with_arrow_columns(
        docs,
        predict_batch,
        inputs,
        "lang_pred string, lang_score double, lang_rejected boolean",
        1 << 17,
    )
