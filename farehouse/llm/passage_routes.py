"""Find which parts of a corpus must be compared, to avoid sending every document to every shard.

Documents are split into overlapping chunks, or *pieces*, so that each word window is fully contained in exactly one.
A piece is keyed by ``doc_id`` and ``piece``, whose low 32 bits hold its index and whose high bits, the ``variant``,
distinguish texts that share an id. A *route* links a piece to a source piece, at the same or an earlier position,
from which it may duplicate a passage.

Within tasks, windows and routes are integer arrays with one record per column. The first field is the bucketing key.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    counts_to_row_indices,
    find_duplicate_indices,
    run_starts,
    hash_uint64,
)
from farehouse.llm.frames import (
    to_numpy_columns,
    count_partitions,
    slices,
    stored,
    total_text_bytes,
)
from farehouse.llm.words import Words, window_hashes

WINDOWS_PER_PIECE = 128
# Number of consecutive pieces that share a shard, so that a duplicate spanning two of them is streamed only once.
NEIGHBOURING_PIECES = 16

_ROUTE_COLUMNS = ("doc_id", "piece", "source_doc_id", "source_piece")
_PACKET_SCHEMA = "bucket long, lane long, holds_routes boolean, template binary, varying long, content binary"
_NO_WINDOWS = np.zeros((3, 0), np.int64)
_NO_ROUTES = np.zeros((5, 0), np.int64)
# Approximate number of a window's occurrences routed to the same earlier one. Limits skew from common passages.
_FAN_IN = 256
_BYTES_PER_WORD = 6
# Fingerprints are larger than the compressed texts, so each pass rereads the texts and writes only its subset to disk.
_PASSES = 2


def _pack(records: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode records as packets split at ``offsets``. The payload holds the varying bytes; a template holds the rest.

    All packets are sliced from one array, so the time and space per record do not depend on the number of packets.
    """
    rows = np.ascontiguousarray(records.T).view(np.uint8)
    diff_mask = np.bitwise_or.reduce(records ^ records[:, :1], axis=1).view(np.uint8)
    # Always include one byte, so that the record count can be derived from the payload length.
    varying = np.union1d([0], np.flatnonzero(diff_mask))
    num_packets = len(offsets) - 1
    return {
        "template": pa.repeat(rows[:1].tobytes(), num_packets),
        "varying": pa.repeat(int((1 << varying).sum()), num_packets),
        "content": to_binary_array(
            rows.take(varying, 1).ravel(), offsets * len(varying)
        ).cast(pa.binary()),
    }


def _unpack(packets: pa.Table, num_fields: int) -> np.ndarray:
    """Decode packets from :func:`_pack` into records. Packets with the same varying-byte mask are decoded together."""
    chunks = [np.zeros((num_fields, 0), np.int64)]
    masks = packets["varying"].to_numpy()
    for mask in np.unique(masks):
        matching_packets = packets.filter(masks == mask)
        varying = np.flatnonzero(mask >> np.arange(8 * num_fields) & 1)
        templates, _ = flatten_binary_array(
            matching_packets["template"].combine_chunks()
        )
        content, offsets = flatten_binary_array(
            matching_packets["content"].combine_chunks()
        )
        rows = np.repeat(
            templates.reshape(-1, 8 * num_fields),
            np.diff(offsets) // len(varying),
            axis=0,
        )
        rows[:, varying] = content.reshape(-1, len(varying))
        chunks.append(np.ascontiguousarray(rows.view(np.int64).T))
    return np.hstack(chunks)


def _windows(batch: pa.RecordBatch, width: int, share: int, shares: int) -> np.ndarray:
    """Return a (fingerprint, doc_id, piece) record for each window whose fingerprint is in hash partition ``share``."""
    words = Words(batch["text"])
    starts, counts = words.windows(width)
    fingerprints = window_hashes(words.hashes(), width)[starts].view(np.int64)
    selected = np.flatnonzero((fingerprints >> 32).astype(np.uint8) % shares == share)
    doc_idx = counts_to_row_indices(counts)[selected]
    doc_ids, variants = to_numpy_columns(batch, "doc_id", "variant")
    pieces = (variants << 32)[doc_idx] + (
        starts[selected] - words.bounds[doc_idx]
    ) // WINDOWS_PER_PIECE
    return np.stack([fingerprints[selected], doc_ids[doc_idx], pieces])


def _coalesce_arrays(
    chunks: Iterable[np.ndarray], min_columns: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays horizontally into batches of at least ``min_columns`` columns. The last may be smaller."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= min_columns:
            combined, buffer, count = np.hstack(buffer), [], 0
            yield combined
    if count:
        yield np.hstack(buffer)


def _hash_records(records: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each record."""
    hashes = np.zeros(records.shape[1], np.uint64)
    for values in records:
        hashes = hash_uint64(hashes + values.view(np.uint64))
    return hashes


def _link_windows(windows: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the routes between duplicate windows, keyed by window bucket, and the indices of the routed windows.

    Each occurrence is routed to the closest preceding anchor piece, or else to the first occurrence. Anchors are sampled
    by hashing the piece key, so a near duplicate's windows share a few sources, whichever other copies contain them.
    """
    duplicate_idx = find_duplicate_indices(windows[0].view(np.uint64))
    duplicate_idx = duplicate_idx[np.lexsort(windows.take(duplicate_idx, 1)[::-1])]
    fingerprints, doc_ids, pieces = windows.take(duplicate_idx, 1)
    is_first = run_starts(fingerprints)
    is_anchor = (
        _hash_records(np.stack([doc_ids, pieces // NEIGHBOURING_PIECES])) % _FAN_IN == 0
    )
    repeats = np.flatnonzero(~is_first)
    source_idx = duplicate_idx[
        np.maximum.accumulate(np.arange(len(duplicate_idx)) * (is_first | is_anchor))[
            repeats - 1
        ]
    ]
    order = np.argsort(duplicate_idx[repeats])
    routed_idx = duplicate_idx[repeats][order]
    endpoints = windows[1:].take(routed_idx, 1), windows[1:].take(source_idx[order], 1)
    return np.vstack([windows[0, routed_idx] % buckets, *endpoints]), routed_idx


def _partition_records(records: np.ndarray, buckets: int, span: int) -> pa.Table:
    """Partition ``records`` into packets by bucket.

    Each packet covers ``span`` buckets and is salted with one of ``span`` values in ``lane``, so that each
    (bucket, lane) group receives about one bucket's worth of data.
    """
    partition_ids = (records[0] % buckets // span).astype(
        np.min_scalar_type(buckets // span)
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(run_starts(partition_ids[order]))
    salt = int(hash_uint64(records.sum(axis=1).view(np.uint64)).sum() % span)
    return pa.table(
        {
            "bucket": partition_ids[order[starts]].astype(np.int64),
            "lane": np.full(len(starts), salt),
            "holds_routes": np.full(len(starts), len(records) == len(_NO_ROUTES)),
            **_pack(records.take(order, 1), np.append(starts, len(order))),
        }
    )


def _deduplicate_routes(routes: np.ndarray) -> np.ndarray:
    routes = routes.compress(run_starts(*routes), 1)
    routes = routes.take(np.argsort(_hash_records(routes)), 1)
    return routes.compress(run_starts(*routes), 1)


def _forward_windows(
    windows: np.ndarray, found: np.ndarray, buckets: int, span: int
) -> pa.Table:
    """Forward each window to the next shuffle stage, or its route if one has been found.

    Both are keyed by the window's bucket, so no data is lost if a retried task sees its rows in a different order,
    regardless of which attempt's output a bucket reads.
    """
    new_routes, routed_idx = _link_windows(windows, buckets)
    unmatched_packets = _partition_records(
        np.delete(windows, routed_idx, 1), buckets, span
    )
    return pa.concat_tables(
        [
            unmatched_packets,
            _partition_records(np.hstack([found, new_routes]), buckets, span),
        ]
    )


def _partition_routes(
    windows: np.ndarray, found: np.ndarray, buckets: int, span: int
) -> pa.Table:
    """Deduplicate routes and repartition by piece, since a passage's windows yield the same route in many buckets."""
    found = _deduplicate_routes(
        np.hstack([found, _link_windows(windows, buckets)[0]])[1:]
    )
    return _partition_records(
        np.vstack([_hash_records(found[:2]).view(np.int64) % buckets, found]),
        buckets,
        span,
    )


def _open(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into windows and routes."""
    (holds_routes,) = to_numpy_columns(packets, "holds_routes")
    windows = packets.filter(~holds_routes)
    routes = packets.filter(holds_routes)
    return _unpack(windows, len(_NO_WINDOWS)), _unpack(routes, len(_NO_ROUTES))


def _process_packets(
    packets: DataFrame,
    handler: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    return packets.groupBy("bucket", "lane").applyInArrow(
        lambda group: handler(*_open(group)), schema
    )


def _routes_from_windows(
    texts: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
    windows_per_task: int,
    fan_out: int,
) -> DataFrame:
    """Return the distinct routes for the windows that ``extract_windows`` produces from each batch of ``texts``."""
    spans = [1]
    while spans[0] * fan_out < buckets:
        spans.insert(0, spans[0] * fan_out)

    def generate_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            extract_windows(batch[row_slice])
            for batch in batches
            for row_slice in slices(batch["text"])
        )
        for windows in _coalesce_arrays(chunks, windows_per_task):
            yield from _forward_windows(
                windows, _NO_ROUTES, buckets, spans[0]
            ).to_batches()

    packets = texts.mapInArrow(generate_packets, _PACKET_SCHEMA)
    for step, step_spans in ((_forward_windows, spans[1:]), (_partition_routes, spans)):
        for span in step_spans:
            packets = _process_packets(
                packets, partial(step, buckets=buckets, span=span), _PACKET_SCHEMA
            )
    schema = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    return _process_packets(
        packets,
        lambda _, found: pa.table(list(_deduplicate_routes(found[1:])), _ROUTE_COLUMNS),
        schema,
    )


def find_routes(
    texts: DataFrame, width: int, windows_per_task: int, fan_out: int = 4096
) -> DataFrame:
    """Return the distinct routes between the pieces of ``texts`` (doc_id, variant, text).

    Every window whose 64-bit fingerprint has occurred before yields a route from its piece to one with an earlier
    occurrence. Each task first deduplicates its own windows, so it shuffles a common window only once. The remaining
    windows are shuffled in compact packets, at about eleven bytes per window. A task writes at most ``fan_out`` packets
    to keep them large; additional shuffle stages are used when there are more buckets than that.

    Fingerprints are partitioned by value across passes, so identical windows are processed together. Each pass's routes
    are materialized, and its packets freed, before the next pass starts.
    """
    buckets = count_partitions(
        total_text_bytes(texts), _BYTES_PER_WORD * windows_per_task
    )
    shares, route_dfs = min(_PASSES, buckets), []
    for share in range(shares):
        extract_windows = partial(_windows, width=width, share=share, shares=shares)
        route_dfs.append(
            stored(
                _routes_from_windows(
                    texts,
                    extract_windows,
                    count_partitions(buckets, shares),
                    windows_per_task,
                    fan_out,
                )
            )
        )
    return reduce(DataFrame.union, route_dfs).distinct()
