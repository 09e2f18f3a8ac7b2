"""Corpus table readers and defaults shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.bpe import read_ranks, tokenizer_file
from farehouse.llm.toxicity import ToxicityModel, fit_toxicity_model

TOXICITY_THRESHOLD = 0.3

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``, ``pages`` or ``embeddings``.

    Also lowers the Arrow batch size unless the session already sets it. Spark's default suits short rows; with text
    columns, every Python operator would hold several copies of a 64 MB batch off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of documents whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity_model(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def load_multilingual_ranks() -> dict[bytes, int]:
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def cyclic_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [i % 3 + 1 for i in range(len(sources))]
