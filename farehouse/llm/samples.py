"""Size-limited samples of labelled texts for training classifiers."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import stored

MAX_CLASSES = 4096


def hash_to_unit_interval(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def sample_labelled_texts(
    docs: DataFrame,
    label_col: str,
    max_texts: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return a stratified sample of distinct, untruncated texts with their ``label`` and sample ``weight``.

    ``label_col`` is read from ``labels``, joined on ``doc_id``, or from ``docs`` if ``labels`` is omitted. Rows with a
    null label or text are dropped. Each class gets an equal share of ``max_texts`` and ``max_bytes``, and ``weight`` is
    the inverse of its sampling fraction. Texts are selected by their hash, returned as ``key``, so the sample is
    deterministic. For unsampled texts, only hashes and sizes are shuffled.
    """
    texts = docs.filter(F.col("text").isNotNull())
    metadata_cols = F.xxhash64("text").alias("key"), F.octet_length("text").alias(
        "size"
    )
    if labels is None:
        labelled = texts.select(*metadata_cols, label_col)
    else:
        labelled = texts.select(*metadata_cols, "doc_id").join(
            labels.select("doc_id", label_col), "doc_id"
        )
    labelled = stored(
        labelled.select("key", "size", F.col(label_col).alias("label"))
        .dropna()
        .distinct()
    )

    class_counts = dict(
        labelled.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} classes")
    n_classes = max(len(class_counts), 1)
    fraction_entries = [
        F.lit(value)
        for label, total in class_counts.items()
        for value in (label, 2 * max_texts / n_classes / total)
    ]
    candidates = (
        labelled.filter(
            hash_to_unit_interval("key")
            < F.create_map(fraction_entries)[F.col("label")]
        )
        if class_counts
        else labelled
    )

    selected = []
    sample_counts = Counter()
    sample_bytes = Counter()
    for key, size, label in (
        candidates.orderBy("key", "label").limit(4 * max_texts).collect()
    ):
        if (
            sample_counts[label] < max_texts // n_classes
            and sample_bytes[label] + size <= max_bytes // n_classes
        ):
            sample_counts[label] += 1
            sample_bytes[label] += size
            selected.append((key, label))
    rows = [
        {
            "key": key,
            "label": label,
            "weight": class_counts[label] / sample_counts[label],
        }
        for key, label in selected
    ]
    schema = f"key long, label {labelled.schema['label'].dataType.simpleString()}, weight double"
    sample_keys = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows) if rows else [], schema
    )
    return (
        texts.select(metadata_cols[0], "text")
        .join(F.broadcast(sample_keys), "key")
        .distinct()
    )


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a :func:`sample_labelled_texts` result to the driver in a deterministic pseudorandom order."""
    return (
        sample.toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
        .combine_chunks()
    )
