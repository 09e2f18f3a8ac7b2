"""Queries that apply each corpus operator to a full corpus table, replacing large outputs with digests."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import corpus
from farehouse.llm.bpe import encode_and_decode, tokenizer_file
from farehouse.llm.frames import with_arrow_columns
from farehouse.llm.language import fit_language_model, identify_language
from farehouse.llm.main_text import extract_main_text
from farehouse.llm.mixing import plan_mixture
from farehouse.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from farehouse.llm.neighbours import build_index
from farehouse.llm.quality import fit_quality_model, score_quality
from farehouse.llm.repeated_passages import remove_repeated_passages
from farehouse.llm.token_files import WordEncoder, read_token_files, write_token_files
from farehouse.llm.toxicity import score_toxicity
from farehouse.storage.scratch import create_scratch_folder


def _with_digest(df: DataFrame, digest_fn: Callable, digest_ddl: str) -> DataFrame:
    """Add ``n_tokens`` and a digest of ``token_ids`` encoded as little-endian unsigned 32-bit integers."""

    def count_and_digest(token_lists: pa.Array) -> tuple[list, list]:
        token_ids = [row.values.to_numpy().astype("<u4") for row in token_lists]
        return list(map(len, token_ids)), list(map(digest_fn, token_ids))

    return with_arrow_columns(
        df, count_and_digest, ["token_ids"], f"n_tokens long, {digest_ddl}"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(corpus.read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus and hash each document's remaining text."""
    docs = remove_repeated_passages(
        corpus.read(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    kept_sha256 = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return docs.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level vocabulary, and hash both results."""
    docs = encode_and_decode(
        corpus.read(spark, data_dir, "documents"), corpus.load_multilingual_ranks()
    )
    docs = docs.select(
        "doc_id", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )
    docs = _with_digest(
        docs, lambda ids: hashlib.sha256(ids).hexdigest(), "ids_sha256 string"
    )
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 2-word shingles and a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        corpus.read(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and a tree model trained on the labels."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality_model(docs, corpus.read(spark, data_dir, "labels"))
    )
    return scored.select(*scored.drop("text", "quality_score").columns, "quality_score")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to scratch space, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark)
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    write_token_files(
        corpus.read(spark, data_dir, "documents"), folder, encoder, end_id=2
    )
    docs = read_token_files(spark, folder, packed=True)
    return docs.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = corpus.read(spark, data_dir, "documents").withColumn(
        "held_out", corpus.is_held_out()
    )
    docs = identify_language(docs, fit_language_model(docs.filter("NOT held_out")))
    return docs.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_score AS score",
        "lang_rejected AS rejected",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture with source weights 1, 2, 3."""
    usage = plan_mixture(
        corpus.read(spark, data_dir, "documents"), corpus.cyclic_weights
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained without the held-out labels."""
    docs = score_toxicity(
        corpus.read(spark, data_dir, "documents"),
        corpus.train_corpus_toxicity_model(spark, data_dir),
        "score",
    )
    predicted = (F.col("score") >= corpus.TOXICITY_THRESHOLD).cast("int")
    return docs.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
