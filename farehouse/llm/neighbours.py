"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (Chen et al., "SPANN").

Only the centroids and their graph are held in memory. Each vector is assigned to its nearest centroid's posting list,
or to several lists if it is near a boundary. A query traverses the graph, selects the lists within a pruning ratio of
its nearest centroid's distance, and is shuffled to them. The ratio is tuned to reach a target recall on sampled queries.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import counts_to_row_indices, position_in_run, run_starts
from farehouse.llm.centroids import CentroidGraph, fit_balanced_centroids, unit
from farehouse.llm.frames import count_partitions, slices, stored
from farehouse.llm.samples import hash_to_unit_interval
from farehouse.storage.table import create_empty_df

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RATIOS = 1 + np.geomspace(0.01, 1e4, 128)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building a vector index.

    Attributes:
        list_size, max_lists: one posting list is created per ``list_size`` vectors. Beyond ``max_lists``, lists grow.
        max_sample: maximum number of vectors used to fit the centroids. All vectors are still indexed.
        copies, boundary_ratio: a vector is replicated to at most ``copies`` lists, within this ratio of its nearest
            centroid's distance.
        part_rows: approximate limit on both the vectors and the queries that a task compares. Does not affect results.
    """

    list_size: int = 256
    max_lists: int = 8192
    max_sample: int = 131_072
    copies: int = 4
    boundary_ratio: float = 1.2
    part_rows: int = 4096


def _filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return df if dimensions is None else df.filter(F.size("embedding") == dimensions)


def _directions(rows: pa.Table | pa.RecordBatch, dtype=np.float64) -> np.ndarray:
    values = pa.chunked_array(rows["embedding"]).combine_chunks().flatten().to_numpy()
    return unit(values.astype(np.float64).reshape(len(rows), -1)).astype(
        dtype, copy=False
    )


def _sample(df: DataFrame, total_rows: int, sample_size: int) -> pa.Table:
    sampled = df.filter(
        hash_to_unit_interval("vec_id", "embedding")
        < 2 * sample_size / max(total_rows, 1)
    )
    return (
        sampled.orderBy(F.xxhash64("embedding", "vec_id")).limit(sample_size).toArrow()
    )


def _build_postings(
    df: DataFrame, assign_lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Replicate each row for every posting ``list`` that ``assign_lists`` returns for its unit vector."""

    def generate_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["embedding"], 1 << 17)
        ):
            row_indices, list_ids = assign_lists(_directions(chunk, np.float32))
            for indices in np.array_split(
                np.arange(len(list_ids)), count_partitions(len(list_ids), 1 << 13)
            ):
                yield chunk.take(row_indices[indices]).append_column(
                    "list", pa.array(list_ids[indices], pa.int64())
                )

    return df.mapInArrow(
        generate_postings, df.withColumn("list", F.lit(None).cast("long")).schema
    )


def _find_top_k(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in ``vectors``, excluding its own id.

    A matrix product shortlists candidates, which are then rescored pairwise so that identical vectors tie exactly.
    """
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(queries) or not len(vectors):
        return results[0]
    vec_ids = vectors["vec_id"].to_numpy()
    candidates = _directions(vectors)
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids, query_vectors = batch["vec_id"].to_numpy(), _directions(batch)
        approx_scores = np.where(
            query_ids[:, None] == vec_ids, -np.inf, query_vectors @ candidates.T
        )
        kth = max(len(vec_ids) - k, 0)
        query_idx, vec_idx = np.nonzero(
            approx_scores > np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
        )
        pair_chunks = np.array_split(
            np.arange(len(query_idx)), count_partitions(len(query_idx), 1 << 13)
        )
        scores = np.concatenate(
            [
                (query_vectors[query_idx[chunk]] * candidates[vec_idx[chunk]]).sum(
                    axis=1
                )
                for chunk in pair_chunks
            ]
        )
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        top_k = order[position_in_run(run_starts(query_idx[order])) < k]
        results.append(
            pa.table(
                [query_ids[query_idx[top_k]], vec_ids[vec_idx[top_k]], scores[top_k]],
                schema=results[0].schema,
            )
        )
    return pa.concat_tables(results)


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` neighbours per query, deduplicating vectors found in several lists.

    Spark applies the rank limit within each task before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``vectors`` (vec_id, embedding), their materialized ``postings`` (with ``list``) and the centroid graph."""

    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph | None
    dimensions: int
    settings: IndexConfig

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float | None = None,
        recall: float = 0.97,
    ) -> DataFrame:
        """Return the approximate top ``k`` for each of ``queries`` (vec_id, embedding): query_id, rank, vec_id, score.

        The score is the exact cosine similarity in double precision; ties go to the smaller id. A query never matches
        its own id. Queries are validated like indexed vectors, and those that share an id share one ranking. If no
        ``ratio`` is given, it is tuned to reach ``recall``.
        """
        queries = _filter_valid_vectors(queries, self.dimensions)
        graph = self.graph
        if graph is None:
            return _rank_neighbours(
                create_empty_df(queries.sparkSession, _RESULT_SCHEMA), k
            )
        ratio = ratio or self.fit_ratio(queries, k, recall)[0]

        def assign_lists(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            probed_lists = [
                graph.search(vector, ratio, k + 1) for vector in unit_vectors
            ]
            return counts_to_row_indices(
                [len(list_ids) for list_ids in probed_lists]
            ), np.concatenate(probed_lists)

        # Among any number of identical vectors, only the k + 1 smallest ids can appear in a result.
        row_number = F.row_number().over(
            Window.partitionBy("list", "embedding").orderBy("vec_id")
        )
        postings = stored(
            self.postings.withColumn("place", row_number)
            .filter(F.col("place") <= k + 1)
            .drop("place")
        )
        probes = stored(_build_postings(queries, assign_lists))
        query_tiles = self._in_tiles(probes, postings, "across", "down")
        posting_tiles = self._in_tiles(postings, probes, "down", "across")
        return _rank_neighbours(
            query_tiles.cogroup(posting_tiles).applyInArrow(
                lambda left, right: _find_top_k(left, right, k), _RESULT_SCHEMA
            ),
            k,
        )

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact nearest neighbours for a small set of queries, using one brute-force scan."""

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k(queries, pa.table(batch), k).to_batches()

        return _rank_neighbours(self.vectors.mapInArrow(scan, _RESULT_SCHEMA), k)

    def fit_ratio(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 200
    ) -> tuple[float, float]:
        """Return the smallest pruning ratio that reaches ``recall`` on a query sample, and its measured recall."""
        queries = _filter_valid_vectors(queries, self.dimensions)
        sample = _sample(queries, queries.count(), max_queries)
        true_postings = self.postings.join(
            F.broadcast(self.exact_search(sample, k)), "vec_id"
        )
        ground_truth = (
            true_postings.groupBy("query_id", "vec_id")
            .agg(F.collect_set("list"))
            .collect()
        )
        if not ground_truth:
            return float(_RATIOS[-1]), 1.0
        query_vectors = dict(
            zip(sample["vec_id"].to_pylist(), _directions(sample, np.float32))
        )

        def measure_recall(ratio: float) -> float:
            probed_lists = {
                query_id: set(self.graph.search(vector, ratio, k + 1).tolist())
                for query_id, vector in query_vectors.items()
            }
            return float(
                np.mean(
                    [
                        not probed_lists[query_id].isdisjoint(list_ids)
                        for query_id, _, list_ids in ground_truth
                    ]
                )
            )

        ratio = float(
            _RATIOS[
                bisect_left(_RATIOS, recall, hi=len(_RATIOS) - 1, key=measure_recall)
            ]
        )
        return ratio, measure_recall(ratio)

    def _in_tiles(
        self, df: DataFrame, other_df: DataFrame, split_axis: str, replicate_axis: str
    ):
        """Hash-partition each list's rows on one axis and replicate them per partition of ``other_df`` on the other."""
        num_partitions = F.ceil(F.count("*") / self.settings.part_rows)
        for axis, side in ((split_axis, df), (replicate_axis, other_df)):
            df = df.join(
                F.broadcast(side.groupBy("list").agg(num_partitions.alias(axis))),
                "list",
            )
        df = df.withColumn(split_axis, F.pmod(F.xxhash64("vec_id"), split_axis))
        df = df.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )
        return df.toDF(*df.columns).groupBy("list", "across", "down")


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> VectorIndex:
    """Index every valid row of ``vectors`` (vec_id, embedding). Other columns are ignored and rows are deduplicated.

    A row is skipped if its id is null, or if its vector is null, empty, zero, has a null or non-finite component,
    or differs from the most common length. An empty index returns no results.
    """
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, total_rows = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    vectors = _filter_valid_vectors(vectors, dimensions).distinct()
    if not total_rows:
        return VectorIndex(vectors, vectors, None, 0, config)
    vectors = stored(vectors)
    sample = _directions(
        _sample(vectors, vectors.count(), config.max_sample), np.float32
    )
    graph = CentroidGraph(
        fit_balanced_centroids(
            sample,
            min(count_partitions(total_rows, config.list_size), config.max_lists),
        )
    )
    postings = _build_postings(
        vectors,
        lambda unit_vectors: graph.closure(
            unit_vectors, config.copies, config.boundary_ratio
        ),
    )
    return VectorIndex(vectors, stored(postings), graph, dimensions, config)
