import hashlib
import random
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm import frames, queries
from farehouse.llm.fm_index import UNKNOWN, FMIndex
from farehouse.llm.passage_routes import (
    _NO_ROUTES,
    _link_windows,
    _open,
    _forward_windows,
    find_routes,
)
from farehouse.llm.repeated_passages import (
    _search_shard,
    drop_repeated_passages,
    remove_repeated_passages,
)
from farehouse.session import with_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_random_text,
    read_texts_by_id,
    split_words,
)


def compute_expected_words(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return retained_words


@pytest.mark.parametrize(
    "alphabet, depth", [(1, 3), (2, 1), (2, 7), (3, 20), (40, 5), (200, 20)]
)
def test_matching_statistics_and_first_occurrences_match_brute_force(alphabet, depth):
    rng = np.random.default_rng(alphabet + depth)
    text = np.unique(rng.zipf(1.3, 400) % alphabet, return_inverse=True)[1]
    text = np.concatenate([text, text[50:150]])
    stream = np.concatenate(
        [text[30:260], rng.integers(UNKNOWN, text.max() + 1, 200), text[-90:]]
    )
    index = FMIndex(text, depth)
    lengths, rows = index.matching_statistics(stream)

    haystack = bytes(text.tolist())
    needles = bytes((stream % 256).tolist())
    expected_lengths = [
        max(
            length
            for length in range(min(depth, end) + 1)
            if needles[end - length : end] in haystack
        )
        for end in range(1, len(stream) + 1)
    ]
    assert lengths.tolist() == expected_lengths
    full_matches = np.flatnonzero(lengths == depth)
    assert index.first_occurrence(rows[full_matches]).tolist() == [
        haystack.find(needles[i + 1 - depth : i + 1]) for i in full_matches
    ]


def test_fm_index_is_smaller_than_suffix_array():
    text = np.unique(
        np.random.default_rng(0).zipf(1.3, 100_000) % 5000, return_inverse=True
    )[1]
    assert FMIndex(text, 20).nbytes < 4 * len(text)


@pytest.mark.parametrize("width", [1, 6])
def test_removal_across_small_shards_matches_sequential_scan(spark, width):
    rng = random.Random(width)
    common = make_random_text(0, 300)
    texts = [
        f"{make_random_text(n, rng.randrange(400), 4)} {common[: rng.randrange(1500)]}"
        for n in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[make_random_text(99, 30)] * 600,
        make_random_text(7, 20_000, 6),
    ]
    result = remove_repeated_passages(
        documents(spark, texts), width, pieces_per_shard=300, windows_per_task=5000
    )
    expected = compute_expected_words(dict(enumerate(texts)), width)
    for doc_id, (text, n_words, n_removed) in collect_by_id(
        result, "text", "n_words", "n_removed"
    ).items():
        assert split_words(text) == expected[doc_id]
        assert (n_words, n_removed) == (
            len(split_words(texts[doc_id])),
            n_words - len(expected[doc_id]),
        )
        assert n_removed or text == texts[doc_id]


def test_routes_are_preserved_across_multi_stage_shuffle(spark):
    docs = documents(
        spark, [make_random_text(n % 30, 100) for n in range(60)]
    ).withColumn("variant", F.lit(0).cast("long"))
    routes = find_routes(docs, 20, windows_per_task=300, fan_out=3)
    assert sorted(map(tuple, routes.collect())) == [
        (n + 30, 0, n, 0) for n in range(30)
    ]


def test_bucket_receives_all_its_windows_regardless_of_batching():
    windows = np.array([[5, 6, 7, 5, 6, 7], [1, 1, 1, 2, 2, 2], [0] * 6])
    for batches in ([windows], np.hsplit(windows, 2)):
        payloads = pa.concat_tables(
            _forward_windows(batch, _NO_ROUTES, buckets=3, span=1) for batch in batches
        )
        for bucket in range(3):
            pending_windows, routes = _open(
                payloads.filter(payloads["bucket"].to_numpy() == bucket)
            )
            assert sorted([*pending_windows[1], *routes[1]]) == [1, 2]


def test_near_duplicate_windows_link_to_few_sources():
    doc_ids, fingerprints = np.nonzero(
        np.random.default_rng(0).random((5000, 128)) < 0.8
    )
    routes, _ = _link_windows(
        np.stack([fingerprints, doc_ids, np.zeros_like(doc_ids)]), buckets=1
    )
    assert routes.shape[1] == len(doc_ids) - 128 and (routes[3] < routes[1]).all()
    assert len(np.unique(routes[1] << 32 | routes[3])) < 5 * 5000


def test_window_payload_size_is_independent_of_bucket_count():
    indices = np.arange(50_000)
    windows = np.stack(
        [
            np.random.default_rng(0).integers(-(2**63), 2**63, len(indices)),
            indices // 500 - 9,
            indices % 4,
        ]
    )
    few_buckets, many_buckets = (
        _forward_windows(windows, _NO_ROUTES, buckets, span=1) for buckets in (4, 4000)
    )
    assert sum(map(len, many_buckets["content"].to_pylist())) == sum(
        map(len, few_buckets["content"].to_pylist())
    )
    assert sorted(_open(many_buckets)[0].T.tolist()) == sorted(windows.T.tolist())


def test_duplicate_chunks_are_searched_once_and_get_separate_spans(monkeypatch):
    query_sizes = []
    search = FMIndex.matching_statistics
    monkeypatch.setattr(
        FMIndex,
        "matching_statistics",
        lambda *args: query_sizes.append(len(args[1])) or search(*args),
    )
    chunk = {
        "piece": 0,
        "indexed": True,
        "streamed": True,
        "text": make_random_text(1, 100).encode(),
    }
    spans = _search_shard(
        pa.Table.from_pylist([{"doc_id": doc_id, **chunk} for doc_id in range(50)]), 20
    )
    assert [tuple(span.values()) for span in spans.to_pylist()] == [
        (doc_id, 0, 0, 100) for doc_id in range(1, 50)
    ]
    assert query_sizes == [101]


def get_shuffle_bytes(plan) -> int:
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


@pytest.fixture
def measured_cut(spark, monkeypatch) -> Callable:
    """Return a function that runs an operator and reports each document's remaining words and shuffle bytes per step.

    Automatic broadcast joins and AQE are disabled so that joins run as they would at scale.
    """
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    shuffle_bytes = []
    materialize = frames.materialize

    def materialize_with_metrics(df: DataFrame) -> DataFrame:
        df.collect()
        shuffle_bytes.append(get_shuffle_bytes(df._jdf.queryExecution().executedPlan()))
        return materialize(df)

    def run(
        operator: Callable, texts: dict[int, str], **operator_kwargs: int
    ) -> tuple[dict, list[int]]:
        docs = make_df(with_settings(spark, shuffle_join_conf), list(texts.items()))
        remaining_texts = collect_by_id(
            materialize_with_metrics(operator(docs, 20, **operator_kwargs)), "text"
        )
        return {
            doc_id: split_words(text) for doc_id, text in remaining_texts.items()
        }, shuffle_bytes

    monkeypatch.setattr(frames, "materialize", materialize_with_metrics)
    return run


@pytest.mark.parametrize("operator", [drop_repeated_passages, remove_repeated_passages])
def test_texts_without_a_shared_passage_are_not_shuffled(measured_cut, operator):
    # Use long, random synthetic words so that the texts would dominate the shuffle size if they were shuffled.
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(rng.randbytes(100).hex() for _ in range(25))
        for doc_id in range(200)
    }
    texts[200] = f"{texts[7]} and more"
    remaining_words, shuffle_bytes = measured_cut(operator, texts)
    assert remaining_words == compute_expected_words(texts, 20)
    assert sum(shuffle_bytes) < sum(map(len, texts.values())) / 10


def test_each_step_shuffles_only_a_fraction_of_fingerprints(measured_cut):
    texts = {
        doc_id: f"{make_random_text(doc_id, 999)} {make_random_text(1000 + doc_id % 50, 20)}"
        for doc_id in range(100)
    }
    remaining_words, shuffle_bytes = measured_cut(
        drop_repeated_passages, texts, windows_per_task=20_000
    )
    assert remaining_words == compute_expected_words(texts, 20)
    assert max(shuffle_bytes) < 6 * 100 * 1000


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, " x\ta b c\ny  z "),
        (2, "p q r"),
        (3, "p q r"),
        (-4, None),
    ]
    docs = make_df(spark, rows).withColumns(
        {"found": F.lit("f"), "variant": F.lit("v"), "n_words": F.lit("n")}
    )
    result = drop_repeated_passages(docs, 3)
    assert result.columns == docs.columns
    expected = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\ty  z"),
        (2, "p q r"),
        (-4, None),
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        ((*row, "f", "v", "n") for row in expected), key=str
    )


def test_modified_and_unmodified_rows_have_the_same_column_order(spark):
    docs = documents(spark, ["a b c", "a b c d e"]).select(
        F.lit("r").alias("n_removed"), "text", "doc_id"
    )
    result = remove_repeated_passages(docs, 3)
    assert result.columns == ["n_removed", "text", "doc_id", "n_words"]
    assert sorted(map(tuple, result.collect())) == [
        (0, "a b c", 0, 3),
        (3, "d e", 1, 5),
    ]


def test_query_matches_sequential_scan(spark, corpus_dir):
    texts = read_texts_by_id(corpus_dir)
    expected = {
        doc_id: (
            len(split_words(texts[doc_id])) - len(words),
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, words in compute_expected_words(texts, 20).items()
    }
    assert (
        collect_by_id(
            queries.repeated_passage_removal(spark, corpus_dir),
            "n_removed",
            "kept_sha256",
        )
        == expected
    )
