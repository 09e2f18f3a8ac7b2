import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm import corpus, queries
from farehouse.llm.bpe import SPLIT_PATTERN, TreeEncoder, decode_tokens, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    read_texts_by_id,
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return corpus.load_multilingual_ranks()


@pytest.fixture(scope="module")
def encoders(ranks):
    return TreeEncoder(ranks), make_tiktoken_encoding(ranks)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(text=st.text())
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, text):
    assert encoders[0].encode(text) == encoders[1].encode_ordinary(text)


@pytest.mark.parametrize("seed", range(8))
def test_boundary_merges_match_tiktoken_for_random_rank_orders(seed):
    rng = random.Random(seed)
    merged = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(50))
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *merged])
    }
    encoder = TreeEncoder(ranks)
    reference = make_tiktoken_encoding(ranks)
    for text in [
        "a" * 1001,
        *("".join(rng.choices("ab", k=rng.randint(1, 200))) for _ in range(60)),
    ]:
        assert encoder.encode(text) == reference.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", "-", " ", "ha", "漢"])
def test_long_periodic_runs_do_not_take_quadratic_time(encoders, unit):
    text = " " + unit * 30_001
    assert encoders[0].encode(text) == encoders[1].encode_ordinary(text)


def test_edge_case_and_long_texts_round_trip(spark, ranks, encoders):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(random.Random(0).choices("abc漢", k=30_000)),
        "a b " * 70_000,
    ]
    docs = documents(spark, texts).withColumns(
        {"token_ids": F.lit("old"), "computed": F.lit(7)}
    )
    result = collect_by_id(
        decode_tokens(encode_texts(docs, ranks), ranks),
        "token_ids",
        "decoded",
        "computed",
    )
    assert result == {
        n: (encoders[1].encode_ordinary(text or ""), (text or "").encode(), 7)
        for n, text in enumerate(texts)
    }


def test_unknown_ids_decode_to_the_replacement_character(spark, ranks):
    df = make_df(
        spark,
        [(0, None), (1, [ranks[b"a"], None, -1, 10**6])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_by_id(decode_tokens(df, ranks), "decoded") == {
        0: b"",
        1: "a\ufffd\ufffd\ufffd".encode(),
    }


def test_query_matches_tiktoken(spark, small_corpus_dir, encoders):
    expected = {}
    for doc_id, text in read_texts_by_id(small_corpus_dir).items():
        ids = np.array(encoders[1].encode_ordinary(text), "<u4")
        expected[doc_id] = (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
    result = queries.byte_pair_encoding(spark, small_corpus_dir)
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected
