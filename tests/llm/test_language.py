import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import corpus, queries
from farehouse.llm.language import fit_language_model, identify_language
from farehouse.llm.samples import sample_labelled_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_random_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_language_model(
        corpus.read(spark, corpus_dir, "documents").where(~corpus.is_held_out())
    )


def test_sample_respects_size_limits_and_includes_every_class(spark):
    rows = [
        (n, make_random_text(n % 400, 20), "rare" if n < 3 else "common")
        for n in range(800)
    ] + [(0, None, "x"), (1, "y", None)]
    docs = make_df(spark, rows, "doc_id long, text string, lang string")
    sample = sample_labelled_texts(docs, "lang", max_texts=40, max_bytes=3000).collect()
    assert len(sample) <= 40 and sum(len(row.text) for row in sample) <= 3000
    totals = {
        label: sum(row.weight for row in sample if row.label == label)
        for label in {row.label for row in sample}
    }
    assert totals == pytest.approx({"rare": 3, "common": 400})


def test_short_text_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, corpus_dir, model
):
    held_out = corpus.read(spark, corpus_dir, "documents").where(corpus.is_held_out())
    snippets = held_out.select(
        "lang",
        F.explode(
            F.expr("transform(sequence(1, 12), n -> substr(text, 40 * n, 3 * n))")
        ).alias("text"),
    )
    predictions = (
        identify_language(snippets, model).where("lang_pred != 'und'").toPandas()
    )
    is_correct = predictions.lang == predictions.lang_pred
    assert predictions.lang_score.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[~predictions.lang_rejected].mean()
        > 0.95
        > is_correct[predictions.lang_rejected].mean()
    )


def test_handles_edge_case_and_long_texts(spark, corpus_dir, model):
    german = max(
        (
            row["text"]
            for row in read_table_rows(corpus_dir, "documents")
            if row["lang"] == "de"
        ),
        key=len,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 34 🙂",
        "the and of " * 500 + german * (1_500_000 // len(german)),
    ]
    docs = documents(spark, texts).withColumn("lang_pred", F.lit(1))
    result = collect_by_id(
        identify_language(docs, model), "lang_pred", "lang_score", "lang_rejected"
    )
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert result[doc_id][0] in model.languages and 0 < result[doc_id][1] <= 1
        else:
            assert result[doc_id] == ("und", 0, True)
    assert result[len(texts) - 1][0] == "de"


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    expected = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(expected)
    assert (
        np.mean([row.lang_pred == expected[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
