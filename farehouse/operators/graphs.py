"""Stationary probabilities and shortest paths over an edge list of ``source``, ``target`` and ``weight``.

Both algorithms iterate a join and an aggregation until convergence. Results are materialized to
shared storage every few iterations, which keeps the query plan small and limits recomputation
after an executor failure to those iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.storage.scratch import materialize

_STEPS_PER_QUERY = 8


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, follow_prob: float
) -> DataFrame:
    """Build the random walk's transition probabilities (``chance``).

    Teleports go through a virtual null node to avoid a transition between every pair of nodes. That
    node has a self-loop with probability 0.5 to prevent oscillation. Every other node also gets a
    zero-probability self-loop, so each iteration can read the node's previous score.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", f"{follow_prob}D * weight / leaving AS chance"
    )
    to_virtual_sql = f"node, NULL, if(leaving IS NULL, 1, 1 - {follow_prob}D)"
    from_virtual_sql = f"NULL, node, 0.5D / {max(nodes.count(), 1)}"
    teleport_transitions = nodes.join(
        out_weights, F.expr("node = source"), "left"
    ).selectExpr(f"stack(3, {to_virtual_sql}, {from_virtual_sql}, node, node, 0D)")
    return edge_transitions.union(teleport_transitions).union(
        nodes.sparkSession.sql("SELECT NULL, NULL, 0.5D")
    )


def stationary_scores(
    nodes: DataFrame, edges: DataFrame, follow_prob: float, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``, its stationary probability in a random walk.

    With probability ``follow_prob`` (the damping factor), the walk follows an edge chosen by weight.
    Otherwise, and always from dangling nodes, it teleports to a random node. ``edges`` must only
    reference ``nodes`` and be cheap to rescan. Iteration stops once the total absolute change in
    scores over one step is below ``tolerance``.
    """
    if not 0 <= follow_prob < 1:
        raise ValueError(
            f"a walk settles only if follow is at least 0 and below 1, not {follow_prob}"
        )
    transitions = materialize(_build_transitions(nodes, edges, follow_prob))
    scores = nodes.sparkSession.sql("SELECT NULL AS node, 1D AS score")
    residual = 1.0
    while residual >= tolerance:
        for _ in range(_STEPS_PER_QUERY):
            scores = (
                scores.join(transitions, F.expr("node <=> source"))
                .groupBy(F.expr("target AS node"))
                .agg(
                    F.expr("sum(score * chance) AS score"),
                    F.expr("max(if(source <=> target, score, 0)) AS before"),
                )
            )
        scores = materialize(scores)
        (residual,) = scores.selectExpr("sum(abs(score - before))").first()
    node_scores = scores.filter("node IS NOT NULL")
    return node_scores.select(
        "node",
        (F.col("score") / node_scores.agg(F.sum("score")).scalar()).alias("score"),
    )


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the minimum ``length`` from each ``origin`` to each reachable ``node``, breaking ties by fewest ``hops``.

    ``origins`` lists the start nodes. ``edges`` must have non-negative weights and be cheap to rescan.
    """
    # Zero-cost self-loops carry the paths found so far into the next iteration.
    self_loops = (
        origins.union(edges.select("target"))
        .distinct()
        .selectExpr("node", "node", "0D", "0")
    )
    transitions = materialize(
        edges.selectExpr(
            "source", "target", "double(weight) AS weight", "1 AS hop"
        ).union(self_loops)
    )
    paths = origins.selectExpr(
        "node AS origin", "node", "struct(0D AS length, 0 AS hops) AS best"
    )
    for num_iterations in count(_STEPS_PER_QUERY, _STEPS_PER_QUERY):
        for _ in range(_STEPS_PER_QUERY):
            paths = (
                paths.join(transitions, F.expr("node = source"))
                .groupBy("origin", F.expr("target AS node"))
                .agg(
                    F.expr(
                        "min(struct(best.length + weight AS length, best.hops + hop AS hops)) AS best"
                    )
                )
            )
        paths = materialize(paths)
        # A path's hop count equals the iteration count only if the last iteration improved it.
        if paths.filter(F.col("best.hops") == num_iterations).isEmpty():
            return paths.select("origin", "node", "best.*")
