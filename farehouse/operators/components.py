"""Connected components and proximity clustering."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import floor_div
from farehouse.storage.scratch import materialize

_COLUMNS_PER_BLOCK = 65_536
_BANDS_PER_CELL = 4096


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected ``edges`` (a, b) with a representative node of its ``component``.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    Reseeding the hash each time shrinks even long chains by a constant factor, so the iteration
    count is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    contractions = []
    edges = materialize(edges.filter("a != b").select("a", "b"))
    for seed in count():
        if edges.isEmpty():
            break
        ranked_a, ranked_b = (
            f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS id)"
            for endpoint in "ab"
        )
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({ranked_a}, {ranked_b}) AS low"
        )
        node_mapping = materialize(
            endpoints.groupBy("node").agg(F.min("low").id.alias("component"))
        )
        contractions.append(node_mapping)
        for endpoint in "ab":
            edges = (
                edges.join(node_mapping.toDF(endpoint, "component"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = edges.toDF("node", "component").limit(0)
    for node_mapping in reversed(contractions):
        labels = node_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _drop_isolated_points(points: DataFrame) -> DataFrame:
    """Drop points with no other point in the same or an adjacent grid column, which is the common case.

    ``kind`` is hashed to reduce shuffle size; a hash collision only retains extra candidates.
    """
    hashed_points = points.withColumn("kind_hash", F.xxhash64("kind"))
    grid_column = F.col("column")
    block_window = Window.partitionBy(
        "kind_hash", floor_div(grid_column, _COLUMNS_PER_BLOCK)
    ).orderBy(grid_column)
    has_neighbour = (F.lag(grid_column).over(block_window) == grid_column - 1) | (
        F.lead(grid_column).over(block_window) == grid_column + 1
    )
    at_block_edge = F.pmod(grid_column, F.lit(_COLUMNS_PER_BLOCK)).isin(
        0, _COLUMNS_PER_BLOCK - 1
    )
    candidate_keys = (
        hashed_points.groupBy("kind_hash", "column")
        .count()
        .withColumn("crowded", (F.col("count") > 1) | has_neighbour | at_block_edge)
        .filter("crowded")
        .select("kind_hash", "column")
    )
    return hashed_points.join(
        materialize(candidate_keys), ["kind_hash", "column"], "left_semi"
    ).drop("kind_hash")


def _cell_key_sql(column: str = "column", row: str = "row") -> str:
    return f"struct(kind, {column} AS column, {row} AS row)"


def _build_cell_edges(points: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (a, b) between adjacent cells with points within ``max_distance``, without a self-join.

    Each (near) cell is compared with an adjacent (far) cell in four directions. The y axis is oriented
    so that the far cell is never lower, and far points are shifted back by ``max_distance`` on both
    axes. The cells are connected if a far point is then at or below a near point on both axes, which
    is checked by sweeping along x with a running minimum of far y. The sweep runs within bands of x
    and then across bands, so dense cells are distributed over many tasks.
    """
    pair_keys = ("kind", "column", "row", "right", "up")
    sweep_points = (
        points.groupBy("kind", "column", "row", "x")
        .agg(F.min("y").alias("low"), F.max("y").alias("high"))
        .selectExpr(
            "*", "inline(array((1, -1), (1, 0), (1, 1), (0, 1))) AS (right, up)"
        )
        .selectExpr("*", "explode(array(0, 1)) AS far")
        .selectExpr(
            "kind",
            "column - far * right AS column",
            "row - far * up AS row",
            "right",
            "up",
            "far",
            f"x - far * {max_distance}L AS x",
            f"if(far = 1, least(up * low, up * high) - {max_distance}L, NULL) AS far_y",
            "if(far = 0, greatest(up * low, up * high), NULL) AS near_y",
        )
        .withColumn("band", floor_div("x", max_distance // _BANDS_PER_CELL + 1))
    )
    band_window = (
        Window.partitionBy("band", *pair_keys)
        .orderBy("x", F.desc("far"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_bands_window = (
        Window.partitionBy(*pair_keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sweep_points.withColumn(
            "linked", F.min("far_y").over(band_window) <= F.col("near_y")
        )
        .groupBy("band", *pair_keys)
        .agg(
            F.bool_or("linked").alias("linked"),
            F.min("far_y").alias("far_y"),
            F.max("near_y").alias("near_y"),
        )
        .withColumn(
            "linked",
            F.col("linked")
            | (F.min("far_y").over(prior_bands_window) <= F.col("near_y")),
        )
        .filter("linked")
        .dropDuplicates(pair_keys)
        .selectExpr(
            f"{_cell_key_sql()} AS a",
            f"{_cell_key_sql('column + right', 'row + up')} AS b",
        )
    )


def cluster_by_proximity(
    points: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Cluster points that share ``keys``, transitively linking those within ``max_distance`` on both axes.

    ``points`` must have a unique ``id`` and integer ``x`` and ``y``, and is scanned twice. Returns ``id``,
    ``group_id`` (the cluster's minimum id) and ``group_size`` for clusters of two or more points. Points
    are assigned to grid cells small enough that all points in a cell are linked. Connected components
    then run on the cells, which keeps the cost linear regardless of point density.
    """
    grid_cols = [
        floor_div("x", max_distance + 1).alias("column"),
        floor_div("y", max_distance + 1).alias("row"),
    ]
    candidates = materialize(
        _drop_isolated_points(
            points.select("id", "x", "y", F.struct(*keys).alias("kind"), *grid_cols)
        )
    )
    cell_members = candidates.selectExpr("id", f"{_cell_key_sql()} AS node")
    cells = materialize(
        cell_members.groupBy("node")
        .agg(F.min("id").alias("least_id"), F.count("*").alias("points"))
        .join(
            connected_components(_build_cell_edges(candidates, max_distance)),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = cells.groupBy("component").agg(
        F.min("least_id").alias("group_id"), F.sum("points").alias("group_size")
    )
    clustered_cells = cells.join(clusters.filter("group_size > 1"), "component")
    return cell_members.join(clustered_cells, "node").select(
        "id", "group_id", "group_size"
    )
