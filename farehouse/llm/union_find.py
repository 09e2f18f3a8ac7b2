"""In-memory and distributed union-find. The smallest member of a set is its root."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import stored


class DisjointSets:
    """Disjoint sets over the integers in ``range(size)``, each initially a singleton."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member, applying path compression."""
        roots = self._parent[members]
        while ((parents := self._parent[roots]) != roots).any():
            roots = parents
        self._parent[members] = roots
        return roots

    def unite(self, members: np.ndarray) -> None:
        roots = self.find(members)
        self._parent[roots] = roots.min()


def merge_forests(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its connected component's root as ``parent``. Edges must point to smaller nodes.

    In each iteration a node with several parents keeps the smallest and attaches the others to it (union), and every
    node is repointed to its grandparent (path compression). Rows are grouped by child, never by root, so a large
    component causes no data skew. Every iteration is materialized.
    """
    edges = stored(edges.select("node", "parent"))
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("low"))
        union_edges = (
            edges.join(min_parents, "node")
            .filter("parent != low")
            .selectExpr("parent", "low", "true")
            .distinct()
        )
        compressed_edges = min_parents.join(
            min_parents.toDF("low", "above"), "low", "left"
        ).selectExpr(
            "node", "coalesce(above, low) AS parent", "above IS NOT NULL AS changed"
        )
        edges = stored(compressed_edges.union(union_edges))
        if not edges.filter("changed").count():
            return edges.drop("changed")
