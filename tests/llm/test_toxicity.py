import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farehouse.llm import corpus, gru, queries
from farehouse.llm.toxicity import (
    TrainingConfig,
    _Vocabulary,
    fit_on_texts,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_random_text,
    read_table_rows,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = gru.forward(weights, inputs)[1](logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        base_logits = gru.forward(weights, inputs)[0]
        values += perturbation
        assert (
            gru.forward(weights, inputs)[0] - base_logits
        ) @ logit_grads == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_detects_short_insult_anywhere_in_long_text(spark, corpus_dir):
    clean_ids = {
        row["doc_id"]
        for row in read_table_rows(corpus_dir, "labels")
        if row["toxic"] == 0
    }
    docs = read_table_rows(corpus_dir, "documents")
    clean = " ".join(
        doc["text"]
        for doc in docs
        if doc["doc_id"] in clean_ids and doc["lang"] == "en"
    )[:60_000]
    # Synthetic insult built from words that the sample labels mark as toxic.
    insult = " stupid and worthless idiot "
    texts = [
        *EDGE_CASE_TEXTS,
        clean,
        insult + clean,
        clean[:30_001] + insult + clean[30_001:],
        clean + insult.upper(),
    ]
    scored = score_toxicity(
        documents(spark, texts).withColumn("toxicity", F.lit("clash")),
        corpus.train_corpus_toxicity_model(spark, corpus_dir),
    )
    scores = [score for _, score in sorted(collect_by_id(scored, "toxicity").items())]
    assert all(0 <= score < corpus.TOXICITY_THRESHOLD for score in scores[:-3])
    assert all(corpus.TOXICITY_THRESHOLD <= score <= 1 for score in scores[-3:])


def test_detects_unseen_uppercase_variant_of_toxic_word():
    # The toxic word and the invalid UTF-8 bytes are both synthetic.
    texts = [
        make_random_text(n, 40) + (f" grémböld{n} " if n % 2 else "")
        for n in range(120)
    ]
    model = fit_on_texts(
        pa.array(texts), np.arange(120) % 2 == 1, np.ones(120), TrainingConfig(passes=1)
    )
    unseen = pa.array(
        [
            f"{make_random_text(200, 40)} GRÉMBÖLDISH!".encode(),
            make_random_text(201, 40).encode() + b"\xff",
        ]
    ).view(pa.string())
    assert (model.scores(unseen) >= corpus.TOXICITY_THRESHOLD).tolist() == [True, False]


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(
        docs,
        make_df(spark, [(0, 1), (3, 0), (3, 0), (4, None)], "doc_id long, toxic int"),
    )
    assert set(collect_by_id(score_toxicity(docs, model), "toxicity").values()) == {0}


def test_query_recall_and_false_positive_rate_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(corpus_dir, "labels")
    }
    rows = [
        row
        for row in queries.document_toxicity(spark, corpus_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id]]) >= 0.8
    assert np.mean([row.predicted for row in rows if not labels[row.doc_id]]) <= 0.03


def test_vocabulary_does_not_duplicate_fold_counts_in_memory():
    folds = [
        pd.DataFrame(np.ones((20_000, 2), np.int32), np.arange(20_000, dtype=np.uint64))
    ] * 32
    tracemalloc.start()
    try:
        vocabulary = _Vocabulary(folds, TrainingConfig())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert vocabulary.entries(np.array([7, 20_000], np.uint64)).tolist() == [7, -1]
    assert peak_bytes < 32 * 20_000 * 16
