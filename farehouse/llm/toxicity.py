"""Score toxicity with a bidirectional GRU over overlapping sliding windows of each text's words.

Each word is represented both as a whole word and as character n-grams, so that unseen variants of a known insult
are recognised. Both have a learned embedding and an *evidence* feature: the log-count ratio of toxic to clean texts
(Wang and Manning, "Baselines and bigrams"). During training, these ratios are computed out of fold to avoid target
leakage, so the network learns how reliable they are on unseen texts.

Labels apply to whole texts, so each training pass reselects and trains on the highest-scoring window of each text.
A text's score starts from its maximum window logit. Other toxic windows add to it with fitted weights, which separates
repeated mild abuse from a single mild word. Clean windows carry no negative weight, so length cannot hide an insult.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm import gru
from farehouse.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    row_sums,
    run_starts,
)
from farehouse.llm.boosting import sigmoid
from farehouse.llm.frames import to_numpy_columns, with_arrow_columns
from farehouse.llm.samples import collect_sample, sample_labelled_texts
from farehouse.llm.words import (
    LOW_BYTE_MASKS,
    Words,
    sliding_uint64_view,
    build_folding_table,
    lower_case,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 24

_LETTERS_AND_DIGITS = build_folding_table(string.ascii_lowercase + string.digits)
_NGRAM_BYTES = 6
# Scales down large log-count ratios so that the GRU gates do not saturate.
_EVIDENCE_SCALE = 0.4
_EXCESS_SCALE = 2
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_texts, max_bytes: size limits of the labelled sample, split evenly between the classes.
        min_uses: the minimum frequency for a word or character n-gram to enter the vocabulary.
        prior_uses: pseudo-counts that smooth the log-count ratios towards the base rate. Each yields
            one feature: a large value reflects confidence, a small one class purity.
        word_dropout: the fraction of training windows with word-level ratios zeroed, so that n-grams are learned too.
        label_noise: the probability that a clean text is labelled toxic. Limits the influence of mislabelled texts.
    """

    max_texts: int = 3000
    max_bytes: int = 16 << 20
    embedding: int = 4
    hidden: int = 8
    folds: int = 8
    min_uses: int = 3
    prior_uses: tuple[float, ...] = (10.0, 1.0)
    passes: int = 3
    steps_per_pass: int = 80
    batch: int = 64
    learning_rate: float = 0.01
    embedding_rate: float = 0.01
    word_dropout: float = 0.5
    label_noise: float = 0.005


class _WindowedTexts:
    """Texts encoded as sliding windows of word ids. The id after the last distinct word is the padding id.

    Attributes:
        keys: the hash of each distinct word, and the byte n-grams of these words including surrounding spaces.
        run_bounds, window_bounds: offsets of each distinct word's n-grams, and of each text's windows.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(lower_case(texts), _LETTERS_AND_DIGITS)
        codes, hashes = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[codes] = np.arange(len(codes))
        padded_lengths = words.ends[occurrence_idx] - words.starts[occurrence_idx] + 2
        ngram_counts = np.maximum(padded_lengths - _NGRAM_BYTES + 1, 1)
        ngrams = sliding_uint64_view(words.data)[
            ranges(words.starts[occurrence_idx] - 1, ngram_counts)
        ]
        self.keys = hashes, ngrams & np.repeat(
            LOW_BYTE_MASKS[np.minimum(padded_lengths, _NGRAM_BYTES)], ngram_counts
        )
        self.run_bounds = counts_to_offsets(ngram_counts)

        # Align the last window with the end of its text. An empty text still gets one window.
        max_offsets = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = -(-max_offsets // STRIDE_WORDS) + 1
        text_idx = counts_to_row_indices(counts)
        offsets = np.minimum(
            ranges(np.zeros_like(counts), counts) * STRIDE_WORDS, max_offsets[text_idx]
        )
        self._firsts = words.bounds[text_idx] + offsets
        self._ends = words.bounds[text_idx + 1]
        self._codes = np.append(codes, len(hashes)).astype(np.int32)
        self._word_counts = words.counts
        self.window_bounds = counts_to_offsets(counts)

    def windows(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the word ids of the selected windows, one column per window."""
        positions = self._firsts[indices] + np.arange(WINDOW_WORDS)[:, None]
        return self._codes[np.where(positions < self._ends[indices], positions, -1)]

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        return np.lexsort((scores, counts_to_row_indices(np.diff(self.window_bounds))))[
            self.window_bounds[1:] - 1
        ]

    def summary(self, logits: np.ndarray, baseline: float) -> np.ndarray:
        """Pool window logits into per-text features: the maximum, three excesses over ``baseline`` and a bias term.

        The excesses are those of the next two windows after non-maximum suppression, and the mean over all windows.
        """

        def scale_excess(values: np.ndarray) -> np.ndarray:
            return np.tanh(np.maximum(values - baseline, 0) / _EXCESS_SCALE)

        text_idx = counts_to_row_indices(np.diff(self.window_bounds))
        remaining = logits.astype(float)
        top_logits = []
        for _ in range(3):
            top_windows = self.worst_windows(remaining)
            top_logits.append(remaining[top_windows])
            remaining[
                np.abs(self._firsts - self._firsts[top_windows][text_idx])
                < WINDOW_WORDS
            ] = -np.inf
        mean = row_sums(scale_excess(logits), self.window_bounds, float) / np.diff(
            self.window_bounds
        )
        return np.stack(
            [
                top_logits[0],
                *map(scale_excess, top_logits[1:]),
                mean,
                np.ones(len(mean)),
            ],
            axis=1,
        )

    def uses(self, is_toxic: np.ndarray) -> list[pd.DataFrame]:
        """Count words and n-grams in clean (0) and toxic (1) texts. Each word counts at most once per text."""
        pairs = np.sort(
            counts_to_row_indices(self._word_counts) << 32 | self._codes[:-1]
        )
        text_idx, word_ids = np.divmod(pairs[run_starts(pairs)], 1 << 32)
        word_freqs = np.bincount(
            2 * word_ids + is_toxic[text_idx], minlength=2 * len(self.keys[0])
        )
        word_freqs = word_freqs.astype(np.int32).reshape(-1, 2)
        ngram_freqs = (
            pd.DataFrame(np.repeat(word_freqs, np.diff(self.run_bounds), axis=0))
            .groupby(self.keys[1])
            .sum()
        )
        return [pd.DataFrame(word_freqs, self.keys[0]), ngram_freqs]


def _sum_fold_counts(fold_counts: list[pd.DataFrame]) -> pd.DataFrame:
    """Sum counts by key across folds, one fold at a time to avoid holding a second copy of them in memory."""
    keys = np.concatenate([fold.index for fold in fold_counts])
    keys.sort()
    keys = keys[run_starts(keys)]
    sums = np.zeros((len(keys), 2), np.int32)
    for fold in fold_counts:
        sums[np.searchsorted(keys, fold.index)] += fold.to_numpy()
    return pd.DataFrame(sums, keys)


class _Vocabulary:
    """A word or n-gram vocabulary with log-count ratios and embeddings. The last entry is for unknown tokens."""

    def __init__(self, fold_counts: list[pd.DataFrame], config: TrainingConfig) -> None:
        counts = _sum_fold_counts(fold_counts)
        self._prior = np.outer(
            config.prior_uses,
            (counts.sum().to_numpy() + 1) / (counts.to_numpy().sum() + 2),
        )
        self._counts = counts[counts.sum(axis=1) >= config.min_uses]
        self._min_uses = config.min_uses
        self.embeddings = np.zeros(
            (config.embedding, len(self._counts) + 1), np.float32
        )
        self.evidence = self.evidence_without(counts[:0])

    def entries(self, keys: np.ndarray) -> np.ndarray:
        return self._counts.index.get_indexer(keys)

    def evidence_without(self, fold: pd.DataFrame) -> np.ndarray:
        counts = self._counts.to_numpy(copy=True)
        indices = self.entries(fold.index.to_numpy())
        counts[indices[indices >= 0]] -= fold.to_numpy()[indices >= 0]
        log_clean, log_toxic = np.log1p(counts[:, None] / self._prior).T
        log_ratios = (
            _EVIDENCE_SCALE
            * np.maximum(log_toxic - log_clean, 0)
            * (counts.sum(axis=1) >= self._min_uses)
        )
        return np.pad(log_ratios, [(0, 0), (0, 1)]).astype(np.float32, order="C")


class _WordFeatures:
    """The network's input features for each distinct word in a set of windowed texts."""

    def __init__(
        self,
        corpus: _WindowedTexts,
        vocabs: list[_Vocabulary],
        log_ratios: list[np.ndarray],
    ) -> None:
        self.reading, (self._words, self._runs) = corpus, vocabs
        self._word_entries, self._run_entries = (
            np.append(vocab.entries(keys), -1).astype(np.int32)
            for vocab, keys in zip(vocabs, corpus.keys)
        )
        self._run_bounds = np.append(corpus.run_bounds, len(self._run_entries)).astype(
            np.int32
        )
        self._run_counts = np.diff(self._run_bounds)
        max_ngram_ratios = np.maximum.reduceat(
            log_ratios[1].take(self._run_entries, 1), corpus.run_bounds, axis=1
        )
        self.evidence = np.vstack(
            [max_ngram_ratios, log_ratios[0].take(self._word_entries, 1)]
        )

    def vectors(self, word_ids: np.ndarray | None = None) -> np.ndarray:
        """Return one row per word (all by default): word and n-gram embeddings, then n-gram and word log-count ratios."""
        indices, ngrams = (
            (slice(None), self._run_entries)
            if word_ids is None
            else (word_ids, self._runs_of(word_ids))
        )
        ngram_embeddings = self._means(
            self._runs.embeddings.take(ngrams, 1), self._run_counts[indices]
        )
        word_embeddings = self._words.embeddings.take(self._word_entries[indices], 1)
        return np.vstack(
            [word_embeddings, ngram_embeddings, self.evidence[:, indices]]
        ).T.copy()

    def nudge(self, word_ids: np.ndarray, deltas: np.ndarray) -> None:
        """Update the embeddings that :meth:`vectors` uses for these words. Unknown-token embeddings stay zero."""
        size = len(self._words.embeddings)
        counts = self._run_counts[word_ids]
        ngram_deltas = np.repeat(
            deltas[:, size : 2 * size] / counts[:, None].astype(np.float32),
            counts,
            axis=0,
        )
        targets = (self._words, self._word_entries[word_ids], deltas), (
            self._runs,
            self._runs_of(word_ids),
            ngram_deltas,
        )
        for vocab, indices, updates in targets:
            for dimension, update in zip(vocab.embeddings, updates.T):
                np.add.at(dimension, indices, update)
                dimension[-1] = 0

    def _runs_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self._run_entries[
            ranges(self._run_bounds[word_ids], self._run_counts[word_ids])
        ]

    @staticmethod
    def _means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return row_sums(values, counts_to_offsets(counts), np.float32) / counts.astype(
            np.float32
        )


def _window_logits(weights: gru.Weights, features: _WordFeatures) -> np.ndarray:
    vectors = features.vectors()
    starts = range(0, features.reading.window_bounds[-1], _WINDOW_BATCH_SIZE)
    batches = (
        features.reading.windows(slice(start, start + _WINDOW_BATCH_SIZE))
        for start in starts
    )
    return np.concatenate(
        [gru.forward(weights, vectors.take(windows, 0).mT)[0] for windows in batches]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained GRU with a logistic regression ``head`` over each text's pooled window logits.

    ``ordinary`` is the baseline logit: the maximum window logit of most clean texts is below it.
    ``weights`` is None if the training data had only one class, in which case every text gets the same score.
    """

    head: np.ndarray
    lexicons: list[_Vocabulary] | None = None
    weights: gru.Weights | None = None
    ordinary: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.weights is None:
            return sigmoid(np.full(len(texts), self.head[-1]))
        features = _WordFeatures(
            _WindowedTexts(texts),
            self.lexicons,
            [vocab.evidence for vocab in self.lexicons],
        )
        return sigmoid(
            features.reading.summary(
                _window_logits(self.weights, features), self.ordinary
            )
            @ self.head
        )


def _loss_gradients(
    logits: np.ndarray, is_toxic: np.ndarray, label_noise: float
) -> np.ndarray:
    """Return the log loss gradient with respect to each logit, allowing for noise in the toxic labels."""
    probs = sigmoid(logits)
    return probs - is_toxic * probs / (probs + label_noise * (1 - probs) + 1e-9)


def _train(
    folds: list[_WordFeatures], labels: list[np.ndarray], config: TrainingConfig
) -> gru.Weights:
    """Train the GRU and embeddings. The first pass selects windows by log-count ratio, as the GRU is still untrained."""
    rng = np.random.default_rng(0)
    weights = gru.init_weights(
        2 * config.embedding + len(folds[0].evidence), config.hidden, rng
    )
    optimiser = gru.Adam(weights)
    total_steps = config.passes * config.steps_per_pass
    scores = [
        (fold.evidence**4).sum(axis=0)[fold.reading.windows(slice(None))].sum(axis=0)
        for fold in folds
    ]
    for step in range(total_steps):
        if step % config.steps_per_pass == 0:
            scores = (
                [_window_logits(weights, fold) for fold in folds] if step else scores
            )
            top_windows = [
                fold.reading.worst_windows(window_scores)
                for fold, window_scores in zip(folds, scores)
            ]
        fold_idx = step % len(folds)
        batch = rng.integers(len(labels[fold_idx]), size=config.batch)
        word_ids = folds[fold_idx].reading.windows(top_windows[fold_idx][batch]).ravel()
        vectors = (
            folds[fold_idx].vectors(word_ids).reshape(WINDOW_WORDS, len(batch), -1)
        )
        vectors[
            :, rng.random(len(batch)) < config.word_dropout, -len(config.prior_uses) :
        ] = 0
        logits, backward = gru.forward(weights, vectors.mT)
        grads, input_grads = backward(
            _loss_gradients(logits, labels[fold_idx][batch], config.label_noise)
            / len(batch)
        )
        optimiser.step(grads, config.learning_rate * min(1, 2 - 2 * step / total_steps))
        folds[fold_idx].nudge(
            word_ids, -config.embedding_rate * input_grads.mT.reshape(len(word_ids), -1)
        )
    return weights


def _fit_head(
    features: np.ndarray, is_toxic: np.ndarray, label_noise: float
) -> np.ndarray:
    """Fit a logistic regression with non-negative weights, regularised towards a prior where every toxic window counts."""
    prior = np.array([1.0, 2, 2, 4, 0])
    l2 = np.array([10, 0.3, 0.3, 0.3, 0.01])
    head = prior
    step = np.linalg.inv(features.T @ features / 4 + np.diag(l2))
    for _ in range(500):
        head = head - step @ (
            features.T @ _loss_gradients(features @ head, is_toxic, label_noise)
            + l2 * (head - prior)
        )
        head[:-1] = np.maximum(head[:-1], 0)
    return head


def fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model to in-memory texts. The sample ``weights`` give how many texts of its class each one represents."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.array([np.inf if is_toxic.any() else -np.inf]))
    fold_rows = np.array_split(np.arange(len(texts)), min(config.folds, len(texts)))
    corpora = [_WindowedTexts(texts.take(rows)) for rows in fold_rows]
    labels = [is_toxic[rows] for rows in fold_rows]
    counts = [corpus.uses(fold_labels) for corpus, fold_labels in zip(corpora, labels)]
    vocabs = [_Vocabulary(list(fold_counts), config) for fold_counts in zip(*counts)]
    folds = [
        _WordFeatures(
            corpus,
            vocabs,
            [
                vocab.evidence_without(held_out)
                for vocab, held_out in zip(vocabs, counts.pop(0))
            ],
        )
        for corpus in corpora
    ]
    gru_weights = _train(folds, labels, config)
    scored_folds = [(fold.reading, _window_logits(gru_weights, fold)) for fold in folds]
    max_logits = np.concatenate(
        [logits[corpus.worst_windows(logits)] for corpus, logits in scored_folds]
    )
    baseline = float(np.quantile(max_logits[~is_toxic], 0.8))
    pooled_features = np.vstack(
        [corpus.summary(logits, baseline) for corpus, logits in scored_folds]
    )
    head = _fit_head(pooled_features, is_toxic, config.label_noise)
    # Prior correction: shift the intercept from the balanced sample's odds to those of all labelled texts.
    head[-1] += np.log(weights[is_toxic].mean() / weights[~is_toxic].mean())
    return ToxicityModel(head, vocabs, gru_weights, baseline)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to a bounded sample of the texts labelled in ``labels`` (doc_id, toxic: 1 or 0).

    Null texts and labels are ignored. Every text scores 0 if there are no toxic examples, and 1 if all are toxic.
    """
    sample = collect_sample(
        sample_labelled_texts(docs, "toxic", config.max_texts, config.max_bytes, labels)
    )
    sample_labels, weights = to_numpy_columns(sample, "label", "weight")
    return fit_on_texts(
        sample["text"].combine_chunks(), sample_labels > 0, weights, config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add or replace ``column`` with the probability that ``text`` is toxic, based on all of its windows.

    A null or empty text is scored as one empty window. Rows are scored independently, with no shuffle.
    """
    return with_arrow_columns(
        docs,
        lambda texts: (model.scores(texts),),
        ["text"],
        f"{column} double",
        2 << 20,
    )
