"""Group near-duplicate documents by shingle set, using SuperMinHash, LSH banding, verification and union-find.

Candidate pairs are never materialized, since their number is quadratic in the size of a near-duplicate group. Instead,
documents that share an LSH bucket are assigned to blocks of bounded size. Each task compares full shingle sets within
one block or between two, skipping pairs that its union-find has already connected.

1. Deduplicate documents with identical shingle sets into one candidate.
2. Assign each candidate to a primary block with its closest candidates. This resolves almost all buckets.
3. Where a bucket still spans several groups, compare its members outside the largest group with all its other members.

Any two documents that share a bucket are therefore either compared or already connected. No bucket is truncated.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import to_list_array, counts_to_offsets, ranges, row_sums
from farehouse.llm.frames import (
    to_numpy_columns,
    stored,
    unique_column_name,
    with_arrow_columns,
    with_group_aggregates,
)
from farehouse.llm.superminhash import band_keys, shingle_sets, signatures
from farehouse.llm.union_find import DisjointSets, merge_forests

# Per-document overhead added to the shingle count, which bounds the number of short documents in a block.
_DOCUMENT_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity for a match, as an integer percentage so that the comparison is exact.
        bands, rows: the shape of a signature. A pair with similarity s shares no bucket with a probability of about
            (1 - s ** rows) ** bands: by default 3 in a million at 0.8, and 2 in a billion at 0.85.
        block_shingles: approximate number of shingles per block. Does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    block_shingles: int = 1 << 18


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        keys = band_keys(
            signatures(shingles, offsets, config.bands * config.rows), config.bands
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        return (
            np.diff(offsets),
            digests,
            to_list_array(keys.ravel(), np.arange(len(offsets)) * config.bands),
        )

    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_arrow_columns(
        docs, sketch_batch, ["text"], schema, slice_bytes=1 << 19
    ).drop("text")


def _find_shared_buckets(candidates: DataFrame) -> DataFrame:
    """Return one row per member of each multi-member bucket, with the bucket's ``lowest`` id and total ``load``."""
    entries = candidates.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        f"n_shingles + {_DOCUMENT_WEIGHT} AS weight",
    )
    agg_exprs = (
        "min(doc_id) AS lowest",
        "sum(weight) AS load",
        "count(*) > 1 AS is_shared",
    )
    return with_group_aggregates(
        entries, "bucket", *agg_exprs, having="is_shared"
    ).drop("is_shared")


def _assign_blocks(
    docs: DataFrame, blocking_key: Column, config: SimilarityConfig
) -> DataFrame:
    """Add a ``block`` column, hashing each blocking key's rows into as many blocks as their ``weight`` requires."""
    num_blocks_expr = f"ceil(sum(weight) / {config.block_shingles}) AS parts"
    docs = with_group_aggregates(
        docs.withColumn("family", blocking_key), "family", num_blocks_expr
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("doc_id", "family"), "parts"))
    return docs.withColumn("block", block).drop("family", "parts")


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare documents within one block or between two, and return a union-find forest of the merged groups."""
    shingles, offsets = shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    )
    codes, unique_shingles = pd.factorize(shingles)
    sizes, blocks, groups = np.diff(offsets), *to_numpy_columns(tile, "block", "group")
    group_ids, group_indices = np.unique(groups, return_inverse=True)
    union_find = DisjointSets(len(group_ids))
    is_present = np.zeros(len(unique_shingles), bool)

    small_block, large_block = sorted(
        (np.flatnonzero(blocks == blocks[0]), np.flatnonzero(blocks != blocks[0])),
        key=len,
    )
    for doc in small_block if small_block.size else large_block[:-1]:
        candidates = large_block if small_block.size else large_block[doc + 1 :]
        min_sizes = np.minimum(sizes[candidates], sizes[doc])
        max_sizes = np.maximum(sizes[candidates], sizes[doc])
        is_unconnected = union_find.find(group_indices[candidates]) != union_find.find(
            group_indices[[doc]]
        )
        candidates = candidates[
            is_unconnected & (100 * min_sizes >= config.percent * max_sizes)
        ]
        if not candidates.size:
            continue
        doc_codes = codes[offsets[doc] : offsets[doc + 1]]
        is_present[doc_codes] = True
        overlap = row_sums(
            is_present[codes[ranges(offsets[candidates], sizes[candidates])]],
            counts_to_offsets(sizes[candidates]),
        )
        is_present[doc_codes] = False
        is_match = (overlap > 0) & (
            100 * overlap >= config.percent * (sizes[doc] + sizes[candidates] - overlap)
        )
        union_find.unite(group_indices[np.append(candidates[is_match], doc)])

    roots = group_ids[union_find.find(np.arange(len(group_ids)))]
    return pa.table(
        {"node": group_ids[roots != group_ids], "parent": roots[roots != group_ids]}
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each document (doc_id, group) in a ``block`` with those in its ``facing`` block and return the edges."""
    tiles = assignments.join(texts, "doc_id").selectExpr(
        "least(block, facing) AS low",
        "greatest(block, facing) AS high",
        "block",
        "group",
        "text",
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _link_tile(tile, config), "node long, parent long"
    )


def _initial_block_assignments(
    primary_blocks: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign documents to their primary blocks. Members of oversized buckets get a second one to connect the blocks."""
    oversized = primary_blocks.where(F.col("fullest.load") > config.block_shingles)
    assignments = primary_blocks.unionByName(
        _assign_blocks(oversized, F.col("fullest.bucket"), config)
    )
    return assignments.selectExpr(
        "doc_id", "doc_id AS group", "block", "block AS facing"
    )


def _find_unresolved_members(
    members: DataFrame, primary_blocks: DataFrame, forest: DataFrame
) -> DataFrame:
    """Return members of buckets that span several groups and several primary blocks, with the ``largest`` group."""
    doc_groups = primary_blocks.join(
        forest.toDF("doc_id", "parent"), "doc_id", "left"
    ).selectExpr("doc_id", "block AS home", "coalesce(parent, doc_id) AS group")
    members = members.join(
        with_group_aggregates(doc_groups, "group", "count(*) AS size"), "doc_id"
    )
    agg_exprs = (
        "max(struct(size, group)) AS largest",
        "min(group) != max(group) AND min(home) != max(home) AS is_open",
    )
    return with_group_aggregates(
        members, "bucket", *agg_exprs, having="is_open"
    ).selectExpr(
        "bucket",
        "doc_id",
        "weight",
        "group",
        "largest",
        "group != largest.group AS is_stray",
    )


def _remaining_block_assignments(
    unresolved: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair members outside a bucket's largest group with every block of that bucket.

    These minority members get dedicated blocks, which keeps the number of block pairs small.
    """
    docs = unresolved.groupBy("doc_id").agg(
        F.max("weight").alias("weight"),
        F.xxhash64(F.max("largest"), F.bool_or("is_stray")).alias("kin"),
    )
    members = stored(
        unresolved.join(
            _assign_blocks(docs, F.col("kin"), config).select("doc_id", "block"),
            "doc_id",
        )
    )
    blocks = members.groupBy("bucket", F.col("block").alias("facing")).agg(
        F.bool_or("is_stray").alias("has_stray")
    )
    minority_members = members.where("is_stray").join(blocks, "bucket")
    majority_members = members.where("NOT is_stray").join(
        blocks.where("has_stray"), "bucket"
    )
    return (
        minority_members.union(majority_members)
        .select("doc_id", "group", "block", "facing")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``kept`` per row.

    Texts that are null or have no words never match. Neither do rows with a null id, which are kept with a null
    component. Rows that share an id count as one document and can match on any of their texts. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(_compute_sketches(docs, config))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    agg_exprs = "min(doc_id) AS parent", "max(doc_id) AS highest"
    exact_duplicates = with_group_aggregates(
        valid_sketches, "digest", *agg_exprs, having="parent != highest"
    )
    duplicate_edges = exact_duplicates.where("doc_id != parent").selectExpr(
        "doc_id AS node", "parent"
    )
    candidates = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *(F.first(name).alias(name) for name in ("n_shingles", "buckets")),
    )

    members = stored(_find_shared_buckets(candidates))
    doc_bucket_stats = members.groupBy("doc_id").agg(
        F.max("weight").alias("weight"),
        F.min("lowest").alias("lowest"),
        F.max(F.struct("load", "bucket")).alias("fullest"),
    )
    primary_blocks = stored(_assign_blocks(doc_bucket_stats, F.col("lowest"), config))
    texts = stored(docs.join(primary_blocks, "doc_id", "left_semi").distinct())
    forest = merge_forests(
        _verify_candidates(
            _initial_block_assignments(primary_blocks, config), texts, config
        ).union(duplicate_edges)
    )

    unresolved = stored(_find_unresolved_members(members, primary_blocks, forest))
    if not unresolved.isEmpty():
        forest = merge_forests(
            forest.union(
                _verify_candidates(
                    _remaining_block_assignments(unresolved, config), texts, config
                )
            )
        )
    return sketches.join(forest.toDF("doc_id", "parent"), "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, doc_id) AS component_id",
        "parent IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all their columns."""
    dropped_id_col = unique_column_name(docs, "dropped_id")
    dropped_ids = (
        near_duplicate_groups(docs, config)
        .where("NOT kept")
        .select(F.col("doc_id").alias(dropped_id_col))
    )
    return docs.join(dropped_ids, F.col("doc_id") == F.col(dropped_id_col), "left_anti")
