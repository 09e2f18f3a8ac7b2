"""Score document quality with two heuristic rules and boosted trees trained on text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    to_list_array,
    counts_to_row_indices,
    find_duplicate_indices,
    row_sums,
    run_starts,
    hash_uint64,
)
from farehouse.llm.boosting import BoostingConfig, Forest, fit_forest
from farehouse.llm.frames import to_numpy_columns, with_arrow_columns
from farehouse.llm.samples import collect_sample, sample_labelled_texts
from farehouse.llm.words import Words, text_bytes, window_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Monotonic constraint on the score for each feature: decreasing (-1), increasing (1) or unconstrained (0).
DIRECTIONS = {
    "words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "byte_entropy": 0,
    "letter_share": 1,
    "closed_line_share": 1,
    "distinct_word_share": 1,
    "capital_share": -1,
    "digit_share": -1,
    "symbol_share": -1,
    "exclamation_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "stutter_share": -1,
}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Count non-blank lines, those that duplicate an earlier line, and those ending in terminal punctuation."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum([line.rstrip()[-1] in b'.?!"' for line in lines]),
    )


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    window_starts, counts = words.windows(REPEAT_WINDOW)
    salts = np.repeat(hash_uint64(np.arange(len(counts), dtype=np.uint64)), counts)
    duplicate_starts = window_starts[
        find_duplicate_indices(
            window_hashes(hashes, REPEAT_WINDOW)[window_starts] ^ salts
        )
    ]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[duplicate_starts + offset] = True
    return row_sums(is_covered, words.bounds)


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts and model features over each full text, keyed by name."""
    words = Words(texts)
    hashes = words.hashes()
    offsets = words.text_bounds
    byte_counts = np.array(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    lines, duplicate_lines, punctuated_lines = np.array(
        [_line_counts(text) for text in text_bytes(texts)]
    ).T
    sorted_word_keys = np.sort(
        counts_to_row_indices(words.counts).view(np.uint64) << 44 | hashes >> 20
    )
    is_consecutive_repeat = ~run_starts(hashes)
    is_consecutive_repeat[words.bounds[:-1][words.counts > 0]] = False

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    non_ascii_chars = byte_counts[:, 0xC0:].sum(axis=1)
    chars = (
        byte_counts[:, :0x80].sum(axis=1)
        + non_ascii_chars
        - count_chars(string.whitespace)
    )
    repeated_words = _count_repeated_words(words, hashes)
    byte_probs = byte_counts / np.diff(offsets)[:, None]
    per_char, per_word, per_line = (
        1 / np.maximum(total, 1) for total in (chars, words.counts, lines)
    )
    return {
        "n_words": words.counts,
        "word_chars": chars,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": duplicate_lines,
        "n_repeat_words": repeated_words,
        "words": words.counts,
        "word_length": chars * per_word,
        "words_per_line": words.counts * per_line,
        "byte_entropy": -(byte_probs * np.log2(byte_probs + (byte_probs == 0))).sum(
            axis=1
        ),
        "letter_share": (count_chars(string.ascii_letters) + non_ascii_chars)
        * per_char,
        "closed_line_share": punctuated_lines * per_line,
        "distinct_word_share": row_sums(run_starts(sorted_word_keys), words.bounds)
        * per_word,
        "capital_share": count_chars(string.ascii_uppercase) * per_char,
        "digit_share": count_chars(string.digits) * per_char,
        "symbol_share": count_chars(SYMBOLS) * per_char,
        "exclamation_share": count_chars("!") * per_char,
        "duplicate_line_share": duplicate_lines * per_line,
        "repeated_word_share": repeated_words * per_word,
        "stutter_share": row_sums(is_consecutive_repeat, words.bounds) * per_word,
    }


def _build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([stats[name] for name in DIRECTIONS], axis=1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 1 << 30,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit trees to ``labels`` (doc_id, quality: 1 good, 0 bad), on a sample of at most ``max_texts`` and ``max_bytes``.

    Features are computed on executors, so no text is collected to the driver. With no labels, the model rejects nothing.
    """

    def extract_features(texts: pa.Array) -> tuple[pa.Array]:
        return (
            to_list_array(
                _build_feature_matrix(compute_text_stats(texts)).ravel(),
                np.arange(len(texts) + 1) * len(DIRECTIONS),
            ),
        )

    sample = sample_labelled_texts(docs, "quality", max_texts, max_bytes, labels)
    sample = collect_sample(
        with_arrow_columns(
            sample, extract_features, ["text"], "features array<double>"
        ).drop("text")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(DIRECTIONS))
    )
    targets, weights = to_numpy_columns(sample, "label", "weight")
    return fit_forest(
        features,
        (targets > 0).astype(float),
        weights,
        list(DIRECTIONS.values()),
        config,
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add counts, a quality score and filter flags for the full ``text``, replacing columns of the same names.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in any 5-gram that occurs more than once in the text.
    * ``base_failed``: fewer than 10 words, or more than 20% repeated. A null or empty text has zero counts and fails.
    * ``quality_score`` from the model, and ``kept`` if it is at least ``min_score`` and no rule failed.

    Each row is scored independently, with no shuffle.
    """

    def score_batch(texts: pa.Array) -> tuple:
        stats = compute_text_stats(texts)
        word_counts = stats["n_words"]
        score = model.probabilities(_build_feature_matrix(stats))
        failed = (word_counts < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
        )
        return (
            *(stats[name] for name in _COUNT_COLUMNS),
            failed,
            score,
            ~failed & (score >= min_score),
        )

    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return with_arrow_columns(
        docs,
        score_batch,
        ["text"],
        f"{counts_schema}, base_failed boolean, quality_score double, kept boolean",
    )
