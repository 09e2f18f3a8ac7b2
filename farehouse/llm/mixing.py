"""Mix sources to target weights, in shuffled shards of fixed-length blocks. A token is a word here.

The documents of each source are concatenated in random order and split into blocks. A :class:`Schedule` assigns a
block to every slot of every output shard, and a join on block number fills the slots. Only the list of sources is
collected to the driver; token offsets within a large source are computed in parallel over hash ranges.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import (
    count_partitions,
    stored,
    unique_column_name,
    with_arrow_columns,
    with_lookup,
)
from farehouse.llm.schedule import Schedule, capped_targets
from farehouse.llm.words import Words, text_bytes
from farehouse.operators.frames import join_null_safe
from farehouse.operators.running import running_total

MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixtureConfig:
    """Size and sharding settings for a mixture.

    Attributes:
        share: the mixture's token count as a multiple of the total across all sources.
        max_epochs: maximum number of passes over a source. No token is sampled more often than this, rounded up.
    """

    share: float = 1.0
    max_epochs: float = 3
    block_tokens: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


def _row_fingerprint() -> Column:
    """Return a struct of two 64-bit hashes that fingerprints a row by id, source and text."""
    hashes = F.xxhash64("doc_id"), F.xxhash64("source"), F.xxhash64("text")
    return F.struct(F.xxhash64(*hashes[:2]).alias("origin"), hashes[2].alias("content"))


def _extract_spans(texts: pa.Array, spans: pa.Array) -> tuple[pa.Array]:
    """Extract one excerpt per span list: the whole text if fully covered, else the merged spans joined by newlines."""
    words, excerpts = Words(texts), []
    for offset, count, text, span_lists in zip(
        words.bounds, words.counts, text_bytes(texts), spans.to_pylist()
    ):
        excerpts.append([])
        for span_list in span_lists:
            starts = {span["start"] for span in span_list}
            ends = {span["end"] for span in span_list}
            merged_spans = list(zip(sorted(starts - ends), sorted(ends - starts)))
            passages = (
                words.passage(offset + start, offset + end)
                for start, end in merged_spans
            )
            excerpts[-1].append(
                text if merged_spans == [(0, count)] else b"\n".join(passages)
            )
    return (pa.array(excerpts, pa.list_(pa.binary())).view(pa.list_(pa.string())),)


@dataclass(frozen=True)
class Mixture:
    """A planned mixture of ``docs``.

    Attributes:
        sources: each ``source`` with its ``source_number``, ``source_size`` and ``target``.
        layout: each row of ``docs`` with its ``size`` and its token ``offset`` within its source.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    schedule: Schedule

    def spans(self) -> DataFrame:
        """Return the token range [``start``, ``end``) of each document in the block at each shard and slot."""
        schedule = self.schedule
        block_size = self.schedule.block_tokens
        spark = self.docs.sparkSession

        def generate_slots(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(schedule.slots(shard))
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        shards = spark.range(
            schedule.shards,
            numPartitions=count_partitions(
                schedule.shards * schedule.shard_blocks, 1 << 18
            ),
        )
        slots = shards.mapInArrow(
            generate_slots,
            "shard long, slot long, source_number long, epoch long, block long, length long",
        )
        blocks = F.expr(
            f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size}))"
        )
        doc_blocks = self.layout.filter("size > 0").withColumn("block", blocks)
        # Force a sort-merge join: Spark estimates the size of slots from the shard count and would broadcast it.
        joined = doc_blocks.join(slots.hint("merge"), ["source_number", "block"])
        start = f"greatest(block * {block_size} - offset, 0)"
        end = f"least(block * {block_size} + length - offset, size)"
        return (
            joined.withColumns({"start": F.expr(start), "end": F.expr(end)})
            .filter("start < end")
            .drop("length")
        )

    def usage(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target and tokens ``taken`` (including repeats) for each row."""
        join_keys = ["source_number", "offset", "size"]
        token_counts = (
            self.spans()
            .groupBy(join_keys)
            .agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
        )
        df = self.layout.join(token_counts, join_keys, "left").join(
            F.broadcast(self.sources), "source_number"
        )
        return df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture as rows of ``docs``: one per sampled document and epoch, with only the sampled text."""
        df, usage_col = self._with_excerpts(self.docs, ["epoch"])
        return df.drop(usage_col)

    def blocks(self) -> DataFrame:
        """Return the mixture as training sequences: ``shard``, ``slot``, ``source`` and the block's ``tokens``."""
        df, usage_col = self._with_excerpts(
            self.docs.select("doc_id", "source", "text"), ["shard", "slot"]
        )
        segment = F.struct(
            f"{usage_col}.offset",
            F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0).alias(
                "tokens"
            ),
        )
        tokens = F.flatten(F.sort_array(F.collect_list(segment)).tokens)
        return df.groupBy(f"{usage_col}.shard", f"{usage_col}.slot", "source").agg(
            tokens.alias("tokens")
        )

    def _with_excerpts(
        self, docs: DataFrame, group_cols: list[str]
    ) -> tuple[DataFrame, str]:
        """Return one row per use of a document, with its excerpt as ``text``, and the name of the usage struct column.

        Duplicate rows are distinguished by offset. ``docs`` is deduplicated before the lookup, so duplicates never
        accumulate in a single group.
        """
        span_list = F.collect_list(F.struct("start", "end")).alias("spans")
        spans = self.spans().groupBy("identity", "offset", *group_cols).agg(span_list)
        usages = spans.groupBy("identity", "offset").agg(
            F.collect_list(F.struct("offset", *group_cols, "spans")).alias("uses")
        )
        key_col, lookup_col, excerpts_col, usage_col = (
            unique_column_name(docs, name)
            for name in ("identity", "found", "cut", "use")
        )
        distinct_docs = docs.withColumn(key_col, _row_fingerprint()).dropDuplicates(
            [key_col]
        )
        df = with_lookup(
            distinct_docs, {"identity": F.col(key_col)}, usages, lookup_col
        ).filter(F.col(lookup_col).isNotNull())
        df = with_arrow_columns(
            df,
            _extract_spans,
            ["text", F.col(f"{lookup_col}.uses.spans")],
            f"{excerpts_col} array<string>",
        )
        pairs = F.arrays_zip(
            F.col(f"{lookup_col}.uses").alias(usage_col),
            F.col(excerpts_col).alias("text"),
        )
        other_cols = [df[f"`{name}`"] for name in docs.columns if name != "text"]
        return (
            df.select(*other_cols, F.inline(pairs)).select(
                *(f"`{name}`" for name in docs.columns), usage_col
            ),
            usage_col,
        )


def plan_mixture(
    docs: DataFrame, weights: Weights, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Plan a mixture of ``docs`` (doc_id, source, text) in which each source meets its target, to the nearest token.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that returns a weight
    for each source, given in code point order. Null is a separate source and sorts last. Null or empty texts have size
    0 and are never sampled. Duplicate rows and rows with a null id are treated like any other row. Empty input gives an
    empty mixture. The plan depends only on the rows and the seed, not on partitioning.
    """
    fingerprinted = docs.select(
        "doc_id", "source", "text", _row_fingerprint().alias("identity")
    )
    doc_sizes = stored(
        with_arrow_columns(
            fingerprinted, lambda texts: (Words(texts).counts,), ["text"], "size long"
        ).drop("text")
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources to weigh; group them first"
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[column] for row in totals] for column in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if any(weight < 0 for weight in source_weights):
        raise ValueError("weights must not be negative")
    targets = capped_targets(
        sizes, source_weights, config.share * sum(sizes), config.max_epochs
    )
    sources = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "source": names,
                "source_number": range(len(names)),
                "source_size": sizes,
                "target": targets,
            }
        ),
        f"source {doc_sizes.schema['source'].dataType.simpleString()}, source_number long, source_size long, target double",
    )

    numbered = join_null_safe(
        doc_sizes, F.broadcast(sources.select("source", "source_number")), ["source"]
    ).drop("source")
    shuffled = numbered.withColumn("turn", F.xxhash64("identity", F.lit(config.seed)))
    hash_range = F.shiftright("turn", 63 - max(counts, default=0).bit_length() // 2)
    layout = running_total(
        shuffled, ["source_number"], ["turn", "identity"], F.col("size"), hash_range
    ).selectExpr(
        "doc_id", "identity", "source_number", "size", "running_total - size AS offset"
    )
    token_budgets = np.rint(targets).astype(np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64),
        token_budgets,
        config.block_tokens,
        config.shard_blocks,
        config.seed,
    )
    return Mixture(docs, sources, stored(layout), schedule)
