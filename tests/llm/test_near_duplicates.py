import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.arrays import counts_to_offsets, hash_uint64
from farehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from farehouse.llm.superminhash import signatures
from farehouse.llm.union_find import merge_forests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_random_text,
    read_texts_by_id,
)


def cluster_by_brute_force(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and roots[a] != roots[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_with_early_stopping_match_full_permutations():
    size, counts = 12, [1, 0, 3, 200, 20]
    elements = hash_uint64(np.arange(sum(counts), dtype=np.uint64))
    offsets = counts_to_offsets(counts)
    expected = np.full((len(counts), size), np.iinfo(np.int64).max)
    for row, start, end in zip(expected, offsets, offsets[1:]):
        for i in range(start, end):
            slots = list(range(size))
            for rank in range(size):
                hash_value = int(hash_uint64(elements[i : i + 1], rank)[0])
                swap_index = rank + (hash_value % 2**24) * (size - rank) // 2**24
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                row[slots[rank]] = min(
                    row[slots[rank]], rank * 2**40 + hash_value // 2**24
                )
    assert (signatures(elements, offsets, size) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials, size = 500, 64
    unions = hash_uint64(np.arange(trials * 20, dtype=np.uint64)).reshape(trials, 20)
    left, right = (
        signatures(sets.ravel(), np.arange(trials + 1) * 15, size)
        for sets in (unions[:, :15], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / size


def test_merge_forests_resolves_long_chain_to_one_root(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (101, 100)
    ] * 2
    merged = merge_forests(make_df(spark, edges, "node long, parent long"))
    assert sorted(map(tuple, merged.collect())) == [
        *((node, 0) for node in range(1, 40)),
        (101, 100),
    ]


def test_skewed_buckets_split_into_small_blocks_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(make_random_text(0, 60), rng.randrange(7), rng)
        for _ in range(120)
    ] + [make_random_text(1, 60)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c d",
        make_random_text(2, 30_000),
        make_random_text(2, 29_000),
    ]
    rng.shuffle(texts)
    result = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(shingle_words=2, block_shingles=2000)
    )
    assert collect_by_id(
        result, "n_shingles", "component_id", "kept"
    ) == cluster_by_brute_force(dict(enumerate(texts)), 2)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = make_random_text(0, 100)
    other = make_random_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, f"{text} more"),
        (2, other),
        (3, other),
        (4, None),
        (5, None),
    ]
    docs = make_df(spark, rows).withColumns(
        {"dropped_id": F.lit(1), "kept": F.lit(False)}
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted((row.doc_id for row in result.collect()), key=str) == [
        1,
        1,
        4,
        5,
        None,
    ]


def test_query_matches_brute_force_clustering(spark, small_corpus_dir):
    result = queries.near_duplicate_documents(spark, small_corpus_dir)
    assert collect_by_id(
        result, "n_shingles", "component_id", "kept"
    ) == cluster_by_brute_force(read_texts_by_id(small_corpus_dir), 2)
