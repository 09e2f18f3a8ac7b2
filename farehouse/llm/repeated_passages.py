"""Deduplicate passages across the corpus by streaming documents against a per-shard FM-index.

1. :mod:`passage_routes` finds candidate pairs: a document piece and a source piece that it may duplicate.
2. Source pieces are hash-partitioned into shards, and each shard builds a compressed FM-index of its words.
3. Candidate pieces are streamed against the index. Backward search computes their matching statistics, and a span is
   emitted where the match length reaches the threshold and the first occurrence is earlier in the corpus.

Fingerprints are only used to route pieces to shards. Removal is based on exact word matches in the index.
Documents with no part in any match are filtered out before each join to avoid shuffling their text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import counts_to_offsets, counts_to_row_indices, ranges
from farehouse.llm.fm_index import UNKNOWN, FMIndex
from farehouse.llm.frames import (
    to_numpy_columns,
    count_partitions,
    slices,
    split_by_bloom_filter,
    stored,
    unique_column_name,
    with_arrow_columns,
    with_lookup,
)
from farehouse.llm.passage_routes import (
    NEIGHBOURING_PIECES,
    WINDOWS_PER_PIECE,
    find_routes,
)
from farehouse.llm.words import Words, text_bytes

_STREAM_BYTES = 4 << 20
_SPAN_COLUMNS = ("doc_id", "variant", "start", "end")


def _variant_key(docs: DataFrame) -> Column:
    """Return a key that distinguishes texts sharing an id, or a constant 0 to reduce shuffle size if ids are unique."""
    ids = docs.select(F.col("doc_id").cast("long")).dropna()
    if ids.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return F.lit(0).cast("long")
    return F.pmod(F.xxhash64("text"), F.lit(1 << 24))


def _first_word_offset(piece_ids: np.ndarray) -> np.ndarray:
    return (piece_ids & 0xFFFFFFFF) * WINDOWS_PER_PIECE


def _assign_pieces_to_shards(routes: DataFrame, n_shards: int) -> DataFrame:
    """Collect each document's piece-to-shard assignments, flagged as ``indexed``, ``streamed`` or both."""
    shard_expr = f"pmod(xxhash64(source_doc_id, source_piece div {NEIGHBOURING_PIECES}), {n_shards}) AS shard"
    unpivot_expr = "stack(2, source_doc_id, source_piece, true, doc_id, piece, false) AS (doc_id, piece, is_source)"
    return (
        routes.selectExpr(shard_expr, unpivot_expr)
        .groupBy("doc_id", "piece", "shard")
        .agg(
            F.bool_or("is_source").alias("indexed"),
            F.bool_or(~F.col("is_source")).alias("streamed"),
        )
        .groupBy("doc_id", F.shiftright("piece", 32).alias("variant"))
        .agg(
            F.collect_list(F.struct("piece", "shard", "indexed", "streamed")).alias(
                "visits"
            )
        )
    )


def _extract_pieces(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    ):
        words = Words(docs["text"])
        assignments = pa.RecordBatch.from_struct_array(docs["visits"].flatten())
        doc_indices = counts_to_row_indices(
            pc.list_value_length(docs["visits"]).to_numpy()
        )
        starts = words.bounds[doc_indices] + _first_word_offset(
            assignments["piece"].to_numpy()
        )
        ends = np.minimum(
            starts + WINDOWS_PER_PIECE + width - 1, words.bounds[doc_indices + 1]
        )
        texts = [
            words.passage(start, end) if start < end else b""
            for start, end in zip(starts, ends)
        ]
        yield assignments.append_column(
            "doc_id", docs["doc_id"].take(doc_indices)
        ).append_column("text", pa.array(texts))


class _PieceSequence:
    """The concatenated words of several pieces, with a separator after each piece.

    Attributes:
        words: the words of the distinct texts only, so duplicates are searched once.
        distinct_at: maps each position in the full sequence to its position in the deduplicated sequence.
    """

    def __init__(self, pieces: pa.Table) -> None:
        texts = pieces["text"].combine_chunks().dictionary_encode()
        self.words = Words(texts.dictionary)
        text_indices = texts.indices.to_numpy()
        lengths = self.words.counts + 1
        self.distinct_at = ranges(
            counts_to_offsets(lengths)[text_indices], lengths[text_indices]
        )
        self._doc_ids, self._pieces = to_numpy_columns(pieces, "doc_id", "piece")
        self._starts = counts_to_offsets(lengths[text_indices])
        self._piece_at = counts_to_row_indices(lengths[text_indices])

    def separated(self, symbols: pa.Array, separator: int) -> np.ndarray:
        return np.insert(symbols.to_numpy(), self.words.bounds[1:], separator)

    def in_corpus(self, positions: np.ndarray) -> np.ndarray:
        """Map positions to corpus locations, with one (doc_id, variant, word offset) column per position."""
        piece_indices = self._piece_at[positions]
        piece_ids = self._pieces[piece_indices]
        return np.stack(
            [
                self._doc_ids[piece_indices],
                piece_ids >> 32,
                _first_word_offset(piece_ids) + positions - self._starts[piece_indices],
            ]
        )


def _precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each column of ``left`` is lexicographically less than the same column of ``right``."""
    is_less = np.zeros(left.shape[1], bool)
    for left_row, right_row in zip(left[::-1], right[::-1]):
        is_less = (left_row < right_row) | ((left_row == right_row) & is_less)
    return is_less


def _deduplicate_pieces(pieces: pa.Table) -> pa.Table:
    """Deduplicate pieces by text, keeping the first occurrence and preserving order."""
    text_indices = (
        pieces["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return pieces.take(np.sort(np.unique(text_indices, return_index=True)[1]))


def _search_shard(pieces: pa.Table, width: int) -> pa.Table:
    """Find spans of streamed pieces whose windows occur in an indexed piece at an earlier corpus position."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    indexed_sequence = _PieceSequence(
        _deduplicate_pieces(pieces.filter(pieces["indexed"]))
    )
    query_pieces = pieces.filter(pieces["streamed"])
    encoded_words = indexed_sequence.words.spellings().dictionary_encode()
    index = FMIndex(
        indexed_sequence.separated(
            encoded_words.indices, len(encoded_words.dictionary)
        ),
        width,
    )

    spans = []
    for row_slice in slices(query_pieces["text"], _STREAM_BYTES):
        query = _PieceSequence(query_pieces[row_slice])
        symbols = pc.index_in(
            query.words.spellings(), encoded_words.dictionary
        ).fill_null(UNKNOWN)
        match_lengths, rows = index.matching_statistics(
            query.separated(symbols, UNKNOWN)
        )
        is_full_match = match_lengths >= width
        first_occurrences = np.zeros_like(rows)
        first_occurrences[is_full_match] = index.first_occurrence(rows[is_full_match])
        ends = np.flatnonzero(is_full_match[query.distinct_at])
        starts = ends - width + 1
        starts = starts[
            _precedes(
                indexed_sequence.in_corpus(first_occurrences[query.distinct_at[ends]]),
                query.in_corpus(starts),
            )
        ]
        is_span_start = np.diff(starts, prepend=-width - 1) > width
        first_windows = query.in_corpus(starts[is_span_start])
        last_windows = query.in_corpus(starts[np.roll(is_span_start, -1)])
        spans.append(np.vstack([first_windows, last_windows[2] + width]))
    return pa.table(list(np.hstack(spans)), _SPAN_COLUMNS)


def _find_spans(
    docs: DataFrame,
    variant: Column,
    min_words: int,
    pieces_per_shard: int = 4096,
    windows_per_task: int = 1 << 20,
) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"), variant.alias("variant"), "text"
    ).dropna()
    routes = stored(find_routes(texts, min_words, windows_per_task))
    candidate_docs, _ = split_by_bloom_filter(
        texts, routes.selectExpr("stack(2, doc_id, source_doc_id) AS doc_id")
    )
    assigned_docs = candidate_docs.join(
        _assign_pieces_to_shards(
            routes, count_partitions(routes.count(), pieces_per_shard)
        ),
        ["doc_id", "variant"],
    )
    pieces = assigned_docs.dropDuplicates(["doc_id", "variant"]).mapInArrow(
        partial(_extract_pieces, width=min_words),
        "piece long, shard long, indexed boolean, streamed boolean, doc_id long, text binary",
    )
    schema = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    return stored(
        pieces.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, min_words), schema
        )
    )


def repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    pieces_per_shard: int = 4096,
    windows_per_task: int = 1 << 20,
) -> DataFrame:
    """Return the word spans ``[start, end)`` covered by windows of ``min_words`` words that also occur earlier.

    An earlier occurrence has a smaller ``doc_id``, or a smaller offset in the same text. Spans may overlap.
    ``variant`` distinguishes different texts that share an id. ``pieces_per_shard`` and ``windows_per_task`` limit
    task memory and do not affect which words are covered.
    """
    return _find_spans(
        docs, _variant_key(docs), min_words, pieces_per_shard, windows_per_task
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    words, flat_spans = Words(texts), spans.flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            np.minimum(
                doc_offsets + flat_spans.field(name).to_numpy(), len(words.starts)
            ),
            minlength=len(words.starts) + 1,
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = np.diff(np.searchsorted(np.flatnonzero(is_removed), words.bounds))

    output_texts = text_bytes(texts)
    for doc_index in np.flatnonzero(n_removed):
        doc_start, doc_end = words.bounds[doc_index : doc_index + 2]
        run_bounds = doc_start + np.flatnonzero(
            np.diff(is_removed[doc_start:doc_end], prepend=True, append=True)
        )
        retained_runs = zip(
            words.starts[run_bounds[::2]],
            words.starts.take(run_bounds[1::2], mode="clip"),
            run_bounds[1::2],
        )
        segments = (
            words.data[start : stop if run_end < doc_end else words.ends[doc_end - 1]]
            for start, stop, run_end in retained_runs
        )
        output_texts[doc_index] = b"".join(segments).rstrip()
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return (
        pa.array(output_texts, pa.binary(), mask=is_null).view(pa.string()),
        words.counts,
        n_removed,
    )


def _trim_documents(
    docs: DataFrame, min_words: int, n_words: str, n_removed: str, **sizes: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate rows with repeated spans removed and both counts added, and the remaining rows unchanged."""
    variant = _variant_key(docs)
    spans = _find_spans(docs, variant, min_words, **sizes)
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    lookup_col = unique_column_name(docs, "found")
    candidate_docs, unchanged_docs = split_by_bloom_filter(docs, spans)
    docs_with_spans = with_lookup(
        candidate_docs,
        {"doc_id": F.col("doc_id"), "variant": variant},
        spans_by_doc,
        lookup_col,
    )
    schema = f"text string, {n_words} long, {n_removed} long"
    return (
        with_arrow_columns(
            docs_with_spans, _remove_spans, ["text", F.col(lookup_col).spans], schema
        ).drop(lookup_col),
        unchanged_docs,
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, **sizes: int
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs earlier in the corpus.

    Windows are matched against the original input. Adds or overwrites ``n_words`` (the count before removal) and
    ``n_removed``; all rows and other columns are preserved. Retained words keep their trailing whitespace, and modified
    texts are trimmed. All other texts are unchanged, including null or empty texts and those with a null ``doc_id``,
    which are excluded from matching. Rows with the same id and text count as one document and get the same result.
    Different texts that share an id are ordered by hash.
    """
    trimmed_docs, unchanged_docs = _trim_documents(
        docs, min_words, "n_words", "n_removed", **sizes
    )
    unchanged_with_counts = with_arrow_columns(
        unchanged_docs, lambda texts: (Words(texts).counts,), ["text"], "n_words long"
    )
    return trimmed_docs.union(
        unchanged_with_counts.withColumn("n_removed", F.lit(0).cast("long"))
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, **sizes: int
) -> DataFrame:
    """Like :func:`remove_repeated_passages`, but add no columns and drop rows whose words are all removed."""
    n_words = unique_column_name(docs, "n_words")
    n_removed = unique_column_name(docs, "n_removed")
    trimmed_docs, unchanged_docs = _trim_documents(
        docs, min_words, n_words, n_removed, **sizes
    )
    return (
        trimmed_docs.filter(f"{n_removed} = 0 OR {n_removed} < {n_words}")
        .drop(n_words, n_removed)
        .union(unchanged_docs)
    )
