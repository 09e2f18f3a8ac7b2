import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.centroids import CentroidGraph, fit_balanced_centroids, unit
from farehouse.llm.neighbours import IndexConfig, build_index
from tests.llm.corpora import make_df, read_table_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        cosines = (
            (matrix * query).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(query)
        )
        expected_ids = [
            vec_id for vec_id in ids[np.lexsort((ids, -cosines))] if vec_id != query_id
        ][:k]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [cosines[ids == row.vec_id][0] for row in rows], abs=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(expected_ids))
    return hits / k / len(query_ids)


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    points = unit(
        np.vstack([rng.normal(3, 1, (4000, 8)), rng.normal(0, 1, (2000, 8))])
    ).astype(np.float32)
    graph = CentroidGraph(fit_balanced_centroids(points, 200))
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 2.5 * len(points) / 200
    assert (
        np.mean(
            [graph.search(point, 1.0, 1)[0] for point in points[::30]] == nearest[::30]
        )
        > 0.98
    )
    replica_counts = np.bincount(graph.closure(points, 4, 1.5)[0])
    assert (
        len(replica_counts) == len(points)
        and replica_counts.min() == 1
        and 1 < replica_counts.max() <= 4
    )


def test_search_handles_many_duplicate_vectors_in_split_posting_lists(spark):
    points = np.random.default_rng(1).normal(size=(900, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, list(vectors.items()), SCHEMA)
    results = (
        build_index(df, IndexConfig(list_size=20, part_rows=16))
        .search(df.filter("vec_id % 10 = 0"), 3)
        .collect()
    )
    assert compute_recall(results, vectors, list(range(0, 900, 10)), 3) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == [3, 6, 9]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [0.0, -1e-300]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = make_df(
        spark, [*valid, *enumerate(invalid, 3), (None, [1.0, 0.0])], SCHEMA
    ).withColumn("list", F.lit("clash"))
    results = sorted(row[:3] for row in build_index(df).search(df, 5).collect())
    assert results == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]


def test_query_meets_recall_target(spark, samples):
    data_dir = str(samples / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    results = queries.nearest_embeddings(spark, data_dir).collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
        >= 0.9
    )
