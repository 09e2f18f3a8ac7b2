import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from farehouse.llm import corpus, queries
from farehouse.llm.boosting import BoostingConfig, fit_forest
from farehouse.llm.quality import fit_quality_model, score_quality
from farehouse.specs import statement
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_random_text,
    read_texts_by_id,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_stats(texts: dict[int, str | None]) -> dict[int, tuple]:
    connection = duckdb.connect().register(
        "documents", pa.table({"doc_id": list(texts), "text": list(texts.values())})
    )
    return {
        row[0]: row[1:]
        for row in connection.sql(statement("text_statistics")).fetchall()
    }


def test_monotonic_constraints_hold_on_non_monotonic_data():
    features = np.random.default_rng(0).uniform(size=(2000, 3))
    labels = (
        features[:, 0]
        + np.sin(12 * features[:, 0]) / 3
        - features[:, 1]
        + features[:, 2]
        > 0.5
    ).astype(float)

    def compute_margin_deltas(constraints: list[int], feature_index: int) -> np.ndarray:
        forest = fit_forest(
            features,
            labels,
            np.ones(len(labels)),
            constraints,
            BoostingConfig(trees=25),
        )
        assert ((forest.margins(features) > 0) == labels).mean() > 0.8
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(forest.margins(grid).reshape(40, 50))

    assert compute_margin_deltas([0, 0, 0], 0).min() < 0
    assert (
        compute_margin_deltas([1, -1, 0], 0).min() >= -1e-12
        and compute_margin_deltas([1, -1, 0], 1).max() <= 1e-12
    )


def test_edge_case_stats_match_reference_and_filtering_is_rule_based_without_labels(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a #1\n\n \n \na #1\r\na #1\n<b>|",
        f"{make_random_text(1, 10)} {make_random_text(2, 80)} {make_random_text(1, 10)}",
        make_random_text(3, 50_000, 12),
    ]
    docs = documents(spark, texts).withColumns(
        {"kept": F.lit("clash"), "quality": F.lit(0)}
    )
    model = fit_quality_model(
        docs, make_df(spark, [(3, None), (None, 0), (0, 0)], "doc_id long, quality int")
    )
    scored_docs = score_quality(docs, model)
    assert collect_by_id(scored_docs, *COUNTS) == compute_reference_stats(
        dict(enumerate(texts))
    )
    assert all(
        kept != failed
        for kept, failed in collect_by_id(scored_docs, "kept", "base_failed").values()
    )


def test_model_is_accurate_on_held_out_labels(spark, corpus_dir):
    docs, labels = (
        corpus.read(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter(~corpus.is_held_out()))
    results = collect_by_id(
        score_quality(docs.join(labels.filter(corpus.is_held_out()), "doc_id"), model),
        "quality",
        "quality_score",
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (score >= 0.5) == label
                    for quality, score in results.values()
                    if quality == label
                ]
            )
            >= 0.85
        )


def test_query_matches_reference_sql(spark, small_corpus_dir):
    assert collect_by_id(
        queries.document_quality(spark, small_corpus_dir), *COUNTS
    ) == compute_reference_stats(read_texts_by_id(small_corpus_dir))
