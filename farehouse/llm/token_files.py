"""Token files for training: concatenated token ids with Elias-Fano encoded document boundaries.

A token folder contains shards in ascending order of ``doc_id``:

* ``<shard>.ids``: the token ids of its documents, as little-endian unsigned integers of 2 or 4 bytes.
* ``<shard>.idx``: a magic number, the byte width, and two Elias-Fano sequences: boundaries and ``doc_id`` values.
* ``manifest/``: a Parquet table with each ``shard``, its ``doc_id`` range, its counts and its ``start`` token offset.

Each task attempt writes to unique file names, and Spark commits only one attempt's rows to the manifest, so files from
uncommitted attempts are never read. The folder must be on storage that PyArrow can open from every executor.
"""

import re
import uuid
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehouse.llm import elias_fano
from farehouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    flatten_binary_array,
    run_starts,
)
from farehouse.llm.frames import count_partitions, slices, stored, total_text_bytes
from farehouse.llm.words import Words, text_bytes
from farehouse.operators.running import running_total
from farehouse.sources.landing import resolve_filesystem
from farehouse.storage import files

_MAGIC = b"TOKEF1"
_MANIFEST_SCHEMA = "shard string, task int, number int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_ENCODE_BYTES = 3 << 20
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_BYTES = 32
_READ_TOKENS = 1 << 20
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that encodes without special tokens, padding or truncation."""

    def __init__(self, path: str | Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, offsets = flatten_binary_array(
            pa.array(map(self._encode_text, text_bytes(texts)), pa.large_binary())
        )
        return data.view(np.uint32), offsets // 4

    def _encode_text(self, text: bytes) -> bytes:
        return array(
            "I",
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        ).tobytes()


class WordEncoder(TextEncoder):
    """Caching encoder for tokenizers that drop whitespace and split letters from punctuation.

    Produces the same ids as :class:`TextEncoder` several times faster. Token ids of short words are cached. Words of
    Latin letters go directly to the tokenizer's model, using a per-character table in place of the normalizer and
    pre-tokenizer.
    """

    def __init__(self, path: str | Path) -> None:
        super().__init__(path)
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
        }
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, cache = Words(texts), self._known
        dict_encoded = words.spellings().dictionary_encode()
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        encodings = [
            cache.get(word) or self._learn(word)
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        data, offsets = flatten_binary_array(
            pa.array(encodings, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.uint32), offsets[words.bounds] // 4

    def _learn(self, word: bytes) -> bytes:
        cache = self._known
        match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = self._encode_text(word)
        elif suffix_length := len(match[2]):
            letters = word[:-suffix_length]
            punctuation = word[-suffix_length:]
            ids = (cache.get(letters) or self._learn(letters)) + (
                cache.get(punctuation) or self._learn(punctuation)
            )
        else:
            tokens = self._tokenizer.model.tokenize(match[1].translate(self._spelling))
            ids = array("I", [token.id for token in tokens]).tobytes()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            cache[word] = ids
        return ids


class _PickledEncoder:
    """Unpickles as the wrapped encoder. A plain broadcast would fail for a class that executors cannot import."""

    def __init__(self, encoder: TextEncoder) -> None:
        self._encoder = encoder

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._encoder),)


def _write_shard(
    folder: str, width: int, chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> dict:
    """Write ``chunks`` (doc_id values, token counts and tokens) as a new shard and return its metadata."""
    filesystem, base_path = resolve_filesystem(folder)
    name = uuid.uuid4().hex
    doc_ids = []
    token_counts = []
    with filesystem.open_output_stream(f"{base_path}/{name}.ids") as stream:
        for chunk_doc_ids, chunk_counts, tokens in chunks:
            stream.write(tokens.astype(f"<u{width}"))
            doc_ids.append(chunk_doc_ids)
            token_counts.append(chunk_counts)
    doc_ids = np.concatenate(doc_ids)
    boundaries = counts_to_offsets(np.concatenate(token_counts))
    with filesystem.open_output_stream(f"{base_path}/{name}.idx") as stream:
        stream.write(
            _MAGIC
            + bytes([width])
            + elias_fano.encode(boundaries)
            + elias_fano.encode(doc_ids)
        )
    stats = {"n_docs": len(doc_ids), "n_tokens": boundaries[-1]}
    return {
        "shard": name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        **stats,
    }


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    shared: Broadcast[TextEncoder],
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder = shared.value

    def encode_batch(docs: pa.RecordBatch) -> tuple:
        tokens, offsets = encoder.encode(docs["text"])
        return (
            docs["doc_id"].to_numpy().copy(),
            np.diff(offsets) + 1,
            np.insert(tokens, offsets[1:], end_id),
        )

    width = 2 if max(encoder.greatest_id, end_id) < 1 << 16 else 4
    chunk_bytes = min(_ENCODE_BYTES, shard_bytes)
    chunks = enumerate(
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], chunk_bytes)
    )
    for shard_index, shard_chunks in groupby(
        chunks, lambda chunk: chunk[0] * chunk_bytes // (2 * shard_bytes)
    ):
        shard_metadata = _write_shard(
            folder, width, (encode_batch(docs) for _, docs in shard_chunks)
        )
        shard_position = {
            "shard": None,
            "task": np.int32(TaskContext.get().partitionId()),
            "number": np.int32(shard_index),
        }
        yield pa.RecordBatch.from_pylist([shard_position | shard_metadata])


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write a new token folder and return its manifest.

    A null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    Rows that share an id are all written, ordered by text hash. Other columns are ignored.
    Each shard covers about ``shard_bytes`` of text, or less if executors would otherwise be idle.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, folder)

    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    total_bytes = total_text_bytes(docs)
    min_partitions = min(
        count_partitions(total_bytes, _ENCODE_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    n_partitions = max(count_partitions(total_bytes, shard_bytes), min_partitions)
    sort_keys = "doc_id", F.xxhash64("text")
    # Broadcast the encoder so each worker loads it once for all tasks. Every tokenizer load leaks a few megabytes.
    broadcast_encoder = spark.sparkContext.broadcast(_PickledEncoder(encoder))
    write_partition = partial(
        _write_shards,
        folder=folder,
        shared=broadcast_encoder,
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    try:
        shards = stored(
            docs.repartitionByRange(n_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
    finally:
        broadcast_encoder.destroy()

    shards_with_totals = running_total(
        shards, [], ["task", "number"], F.col("n_tokens"), band=F.expr("task div 1024")
    )
    manifest = shards_with_totals.selectExpr(
        *shards.drop("task", "number").columns, "running_total - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class TokenShard:
    """Random-access shard reader for training data loaders. Only the encoded index is held in memory."""

    def __init__(self, folder: str, name: str) -> None:
        self._storage, base_path = resolve_filesystem(folder)
        self._path = f"{base_path}/{name}.ids"
        with self._storage.open_input_stream(f"{base_path}/{name}.idx") as stream:
            index = stream.readall()
        if not index.startswith(_MAGIC):
            raise ValueError(f"{name}.idx in {folder} is no token index")
        self._width = index[len(_MAGIC)]
        sequences = index[len(_MAGIC) + 1 :]
        self.boundaries = elias_fano.EliasFano(sequences)
        self.doc_ids = elias_fano.EliasFano(sequences[self.boundaries.nbytes :])

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``. The range may cross document boundaries."""
        with self._storage.open_input_file(self._path) as file:
            data = file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}", end - start)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        doc_index = bisect_left(
            range(len(self)), doc_id, key=lambda i: self.doc_ids.take(np.array([i]))[0]
        )
        if (
            doc_index == len(self)
            or self.doc_ids.take(np.array([doc_index]))[0] != doc_id
        ):
            raise KeyError(doc_id)
        return self.tokens(*self.boundaries.take(np.array([doc_index, doc_index + 1])))


def _read_shards(
    batches: Iterable[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = TokenShard(folder, entry["shard"])
        for doc_indices in np.array_split(
            np.arange(len(shard)), count_partitions(len(shard), 1 << 16)
        ):
            batch_starts = np.flatnonzero(
                run_starts(shard.boundaries.take(doc_indices) // _READ_TOKENS)
            )
            for batch_indices in np.split(doc_indices, batch_starts[1:]):
                boundaries = shard.boundaries.take(
                    np.append(batch_indices, batch_indices[-1] + 1)
                )
                tokens = shard.tokens(boundaries[0], boundaries[-1]).astype("<i4")
                offsets = boundaries - boundaries[0]
                token_ids = (
                    to_binary_array(tokens.view(np.uint8), 4 * offsets)
                    if packed
                    else to_list_array(tokens, offsets)
                )
                starts = entry["start"] + boundaries[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids.take(batch_indices),
                        "start": starts,
                        "token_ids": token_ids,
                    }
                )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Spark's
    built-in functions can hash the packed form, which avoids a second Python worker per task.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_shards, folder=folder, packed=packed), schema
    )
