"""Synthetic corpora and helpers for the LLM tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "no\u00a0break\u2003here \x1c\x00 é 漢字 🙂 İ J\u030c",
    "  It's 12,345.6 -- we'll  see\n\n\n  <|endoftext|> x ",
    "x" * 5000,
    "la " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    return spark.createDataFrame(table, schema).coalesce(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in df.select("doc_id", *columns).collect()
    }
