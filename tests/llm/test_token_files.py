import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehouse.llm import elias_fano, queries
from farehouse.llm.bpe import tokenizer_file
from farehouse.llm.token_files import (
    TextEncoder,
    TokenShard,
    WordEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    make_random_text,
    read_texts_by_id,
)


def compute_expected_layout(
    texts: dict[int, str | None], vocabulary: str, end_id: int
) -> dict[int, tuple[int, list[int]]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(vocabulary)))
    start = 0
    result = {}
    for doc_id in sorted(texts):
        result[doc_id] = start, [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            end_id,
        ]
        start += len(result[doc_id][1])
    return result


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), min_size=1).map(
        sorted
    )
)
def test_elias_fano_round_trips_sorted_integers(values):
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert encoded.take(np.arange(len(values))).tolist() == values


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(elias_fano.encode(boundaries)) / len(boundaries) < 2.1 + np.log2(
        1000
    )


@pytest.mark.parametrize(
    "vocabulary, kind, end_id",
    [("word_bpe_49k.json", WordEncoder, 2), ("byte_bpe_50k.json", TextEncoder, 70_000)],
)
def test_edge_case_texts_round_trip_in_order_across_shards(
    spark, tmp_path, vocabulary, kind, end_id
):
    texts = {
        (-7) ** (n % 20) + n: text
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(make_random_text(n, 100) for n in range(40))]
        )
    }
    docs = make_df(spark, [*texts.items(), (None, "left out")]).withColumn(
        "start", F.lit("clash")
    )
    output_dir = str(tmp_path / "token files %41")
    encoder = kind(tokenizer_file(vocabulary))
    manifest = write_token_files(
        docs, output_dir, encoder, end_id, shard_bytes=10_000
    ).collect()
    expected = compute_expected_layout(texts, vocabulary, end_id)
    assert len(manifest) > 3
    assert (
        collect_by_id(read_token_files(spark, output_dir), "start", "token_ids")
        == expected
    )
    last_doc_id = manifest[-1].last_doc_id
    assert (
        TokenShard(output_dir, manifest[-1].shard).document(last_doc_id).tolist()
        == expected[last_doc_id][1]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, encoder, end_id)


def test_word_encoder_matches_text_encoder():
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(0x180)),
        *"aest  '.," * 30,
        "\u0301",
        "Σ",
        "<|endoftext|>",
    ]
    texts = pa.array(["".join(rng.choices(alphabet, k=200)) for _ in range(300)])
    word_encoded, text_encoded = (
        encoder_cls(tokenizer_file("word_bpe_49k.json")).encode(texts)
        for encoder_cls in (WordEncoder, TextEncoder)
    )
    assert all(map(np.array_equal, word_encoded, text_encoded))


def test_duplicate_rows_are_written_and_orphan_files_are_ignored(spark, tmp_path):
    (tmp_path / "lost-attempt.ids").write_bytes(b"\x01\x00")
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    write_token_files(
        make_df(spark, [(5, "a"), (5, "a"), (3, "a")]), str(tmp_path), encoder, 2
    )
    assert sorted(
        row[:2] for row in read_token_files(spark, str(tmp_path)).collect()
    ) == [(3, 0), (5, 2), (5, 4)]


def test_query_matches_reference_tokenizer(spark, small_corpus_dir):
    layout = compute_expected_layout(
        read_texts_by_id(small_corpus_dir), "word_bpe_49k.json", 2
    )
    expected = {
        doc_id: (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, (start, ids) in layout.items()
    }
    assert (
        collect_by_id(
            queries.token_file_contents(spark, small_corpus_dir),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_encoder_is_loaded_once_per_worker(spark, tmp_path):
    load_log = tmp_path / "loads"
    output_dir = str(tmp_path / "tokens")

    class LoadTrackingEncoder(WordEncoder):
        def __setstate__(self, state: dict) -> None:
            vars(self).update(state)
            with load_log.open("a") as file:
                file.write(f"{os.getpid()}\n")

    cores = spark.sparkContext.defaultParallelism
    texts = {n: make_random_text(n, 100) for n in range(8 * cores)}
    encoder = LoadTrackingEncoder(tokenizer_file("word_bpe_49k.json"))
    manifest = write_token_files(
        make_df(spark, list(texts.items())), output_dir, encoder, 2, shard_bytes=1000
    )
    worker_pids = load_log.read_text().split()
    assert manifest.count() > 3 * cores
    assert len(worker_pids) == len(set(worker_pids))
    assert collect_by_id(
        read_token_files(spark, output_dir), "start", "token_ids"
    ) == compute_expected_layout(texts, "word_bpe_49k.json", 2)


def test_query_reads_and_checksums_with_one_python_worker_per_task(
    spark, tmp_path, capsys
):
    make_df(spark, [(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    contents = queries.token_file_contents(spark, str(tmp_path))
    contents.explain()
    assert re.findall(r"\w*(?:Python|Arrow|Pandas)\w*", capsys.readouterr().out) == [
        "MapInArrow"
    ]
    assert contents.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_packed_ids_use_four_bytes_regardless_of_stored_width(spark, tmp_path, end_id):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    write_token_files(
        make_df(spark, list(texts.items())), str(tmp_path), encoder, end_id
    )
    layout = compute_expected_layout(texts, "word_bpe_49k.json", end_id)
    expected = {
        doc_id: (start, np.array(ids, "<u4").tobytes())
        for doc_id, (start, ids) in layout.items()
    }
    assert (
        collect_by_id(
            read_token_files(spark, str(tmp_path), packed=True), "start", "token_ids"
        )
        == expected
    )
