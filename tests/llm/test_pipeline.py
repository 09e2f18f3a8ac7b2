from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from farehouse.llm import corpus, queries
from farehouse.llm.frames import stored
from farehouse.session import run_concurrently
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, split_words

QUERIES = (
    queries.page_main_text,
    queries.repeated_passage_removal,
    queries.byte_pair_encoding,
    queries.near_duplicate_documents,
    queries.nearest_embeddings,
    queries.document_quality,
    queries.token_file_contents,
    queries.document_languages,
    queries.source_mixture,
    queries.document_toxicity,
    corpus_pipeline.run,
)


def test_each_stage_transforms_its_target_documents(spark, corpus_dir):
    original = make_random_text(1, 300)
    passage = make_random_text(2, 60)
    input_texts = {
        # Synthetic toxic text, built from words that the sample labels flag.
        -1: f"{make_random_text(3, 30)} stupid worthless idiot {make_random_text(4, 30)}",
        -9: original,
        -8: original.upper(),
        -7: f"{original} with a tail",
        -6: f"{make_random_text(5, 100)} {passage}",
        -5: f"{passage}\n{make_random_text(6, 100)}",
        **dict(enumerate(EDGE_CASE_TEXTS, -100)),
    }
    rows = [*input_texts.items(), (-9, original), (None, "no id")]
    table = pa.table(
        {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    )
    docs = spark.createDataFrame(table).selectExpr(
        "*", "string(NULL) AS source", "0L AS n_chars", "'x' AS toxicity"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stored(stage(spark, docs, corpus_dir))
        assert name == "byte_pair_encoding" or docs.dtypes == input_docs.dtypes
        outputs[name] = docs.collect()

    ids = {name: {row.doc_id for row in rows} for name, rows in outputs.items()}
    assert {*input_texts, None} - ids["toxicity"] == {-1}
    assert ids["toxicity"] - ids["near_duplicates"] == {-8, -7, -96}
    deduped = {row.doc_id: row.text for row in outputs["repeated_passages"]}
    assert (deduped[-9], deduped[-6], deduped[-5]) == (
        original,
        input_texts[-6],
        make_random_text(6, 100),
    )
    words = {
        name: Counter(word for row in outputs[name] for word in split_words(row.text))
        for name in list(outputs)[2:4]
    }
    assert words["source_mixing"] == words["repeated_passages"]
    tokens_by_id = {
        rank: token for token, rank in corpus.load_multilingual_ranks().items()
    }
    decoded = [
        b"".join(map(tokens_by_id.get, row.token_ids)).decode()
        for row in outputs["byte_pair_encoding"]
    ]
    assert sorted(decoded) == sorted(row.text for row in outputs["source_mixing"])
    assert all(row.is_lossless for row in outputs["byte_pair_encoding"])


def test_empty_tables_give_empty_results(spark, small_corpus_dir, tmp_path):
    for table in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(f"{small_corpus_dir}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )

    def run_query(query) -> list:
        return query(spark, str(tmp_path)).collect()

    assert run_concurrently(
        spark, [partial(run_query, query) for query in QUERIES]
    ) == [[]] * len(QUERIES)
