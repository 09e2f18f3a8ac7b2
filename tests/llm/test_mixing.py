from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.mixing import MixtureConfig, plan_mixture
from farehouse.llm.schedule import Schedule, capped_targets, permute
from tests.llm.corpora import make_df, read_table_rows, split_words

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"big": 1, "small": 4, None: 1}
SMALL_BLOCKS = MixtureConfig(block_tokens=16, shard_blocks=8)


def make_numbered_text(doc_id: int, num_words: int) -> str:
    return " ".join(f"{doc_id}:{i}" for i in range(num_words))


ROWS = [
    *((n, "big", make_numbered_text(n, 10 + n)) for n in range(30)),
    (30, "big", make_numbered_text(30, 700)),
    (31, "small", make_numbered_text(31, 45)),
    *[(32, None, make_numbered_text(32, 150))] * 2,
    (None, None, make_numbered_text(33, 100)),
    (34, "small", None),
    (35, "small", " "),
    (36, "unwanted", make_numbered_text(36, 20)),
]


def test_targets_are_capped_and_excess_is_redistributed_by_weight():
    assert capped_targets([10, 100, 890, 0], [3, 2, 1, 5], 1000, 3) == [30, 300, 670, 0]
    assert capped_targets([10, 990], [1, 0], 1000, 3) == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_every_key_gives_a_permutation(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 16 or orders[0] != orders[1]


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    schedule = Schedule(
        np.array([50_000, 9000, 70]), np.array([20_003, 20_000, 0]), 4, 100, seed=1
    )
    counts = np.array(
        [schedule.source_counts(shard)[1] for shard in range(schedule.shards)]
    )
    assert counts.sum(axis=0).tolist() == [5001, 5000, 0]
    assert (counts.sum(axis=1)[:-1] == 100).all()
    assert 3 < counts[:-1, 0].std() < 10


def test_mixture_blocks_documents_and_usage_are_consistent(spark):
    docs = make_df(spark, ROWS, SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("size", "use", "identity")}
    )
    mixture = plan_mixture(docs, WEIGHTS, SMALL_BLOCKS)
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    mixed_docs = mixture.documents()
    assert len(usage) == len(ROWS) and mixed_docs.columns == docs.columns
    assert {row.source: row.target for row in usage} == {
        "big": 882.5,
        "small": 135,
        None: 882.5,
        "unwanted": 0,
    }

    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        word for row in mixed_docs.collect() for word in split_words(row.text)
    )
    for source in WEIGHTS:
        rows = [row for row in usage if row.source == source]
        lengths = [len(block.tokens) for block in blocks if block.source == source]
        assert sum(row.taken for row in rows) == sum(lengths) == round(rows[0].target)
        assert max(lengths) == 16 and sum(length < 16 for length in lengths) <= 3
    assert all(row.taken <= 3 * row.size for row in usage)
    assert sorted(8 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert Counter(
        plan_mixture(docs.repartition(5), WEIGHTS, SMALL_BLOCKS).usage().collect()
    ) == Counter(usage)


def test_query_meets_every_source_target(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    rows = queries.source_mixture(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for _, _, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    tokens_per_weight = max(
        target / (i % 3 + 1) for i, (_, _, target) in enumerate(sources)
    )
    for i, (source, size, target) in enumerate(sources):
        assert target == pytest.approx(min(tokens_per_weight * (i % 3 + 1), 3 * size))
        assert sum(row.taken for row in rows if row.source == source) == round(target)
