"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feedloom.storage.scratch import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``src``, ``dst``) with its ``component``, a representative node.

    Each iteration ranks the nodes randomly and merges each into the lowest-ranked of itself and its neighbours. The
    graph shrinks by a constant factor in expectation, so even a long chain takes a logarithmic number of iterations.
    No adjacency lists are built, and each iteration is materialized to keep query plans short. Nodes with only
    self-loops are excluded.
    """
    return materialize_result(lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = materialize(edges.filter("src != dst"))
    merges = []
    while not edges.isEmpty():
        incident_edges = edges.selectExpr(
            "explode(array(src, dst)) AS node", "src", "dst"
        )
        rank_exprs = {
            end: f"struct(xxhash64({len(merges)}, {end}) AS rank, {end} AS node)"
            for end in ("src", "dst")
        }
        leader = expr(
            f"min(least({rank_exprs['src']}, {rank_exprs['dst']})).node AS leader"
        )
        leaders = materialize(incident_edges.groupBy("node").agg(leader))
        merges.append(leaders)
        src_relabeled = edges.join(leaders, col("src") == col("node")).selectExpr(
            "leader AS src", "dst"
        )
        contracted = src_relabeled.join(leaders, col("dst") == col("node")).filter(
            "src != leader"
        )
        edges = contracted.selectExpr(
            "least(src, leader) AS src", "greatest(src, leader) AS dst"
        )
        edges = materialize(edges.distinct())

    labels = edges.selectExpr("src AS node", "dst AS component")
    for leaders in reversed(merges):
        next_labels = labels.withColumnRenamed("node", "leader")
        labels = leaders.join(next_labels, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels
