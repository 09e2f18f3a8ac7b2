"""Turn raw documents into training tokens: filter toxicity, deduplicate documents and passages, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import corpus
from farehouse.llm.bpe import encode_and_decode
from farehouse.llm.frames import stored, unique_column_name
from farehouse.llm.mixing import plan_mixture
from farehouse.llm.near_duplicates import drop_near_duplicates
from farehouse.llm.repeated_passages import drop_repeated_passages
from farehouse.llm.toxicity import score_toxicity


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the corpus labels."""
    score_col = unique_column_name(docs, "toxicity")
    scored = score_toxicity(
        docs, corpus.train_corpus_toxicity_model(spark, sf_dir), score_col
    )
    return scored.filter(F.col(score_col) < corpus.TOXICITY_THRESHOLD).drop(score_col)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, Jaccard threshold 0.8), keeping the lowest ID in each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that occurred earlier. Drop a document only if this removes all its words."""
    return _with_char_count(drop_repeated_passages(docs, min_words=20))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3.

    A document appears once for each time it is sampled. Documents with no words are never sampled.
    """
    return _with_char_count(plan_mixture(docs, corpus.cyclic_weights).documents())


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, a token count and a lossless round-trip flag. Null text has no tokens."""
    encoded = encode_and_decode(docs, corpus.load_multilingual_ranks())
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "is_lossless": is_lossless,
    }
    return encoded.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mixing", mixed_sources),
    ("byte_pair_encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in shared scratch storage."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
