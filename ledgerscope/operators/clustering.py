"""Cluster the nodes of an undirected graph by iterative contraction.

Edges are rows of two distinct nodes `a` and `b`. Each pass merges nodes into a smaller graph, so
the number of passes grows with the logarithm of the graph's size, not with its diameter.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from ledgerscope.operators.skew import HotKeys, fits_in_broadcast, salted_join
from ledgerscope.sources.scratch import materialize, materialize_measuring


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with a `group` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): in each pass, every node is
    relabelled with the ID that has the lowest hash among itself and its neighbours.
    """
    graph, edge_count = materialize_measuring(_to_simple_graph(edges), F.count("*"))
    passes = []
    for seed in count():
        a_key, b_key = (
            struct(xxhash64(lit(seed), c), col(c).alias("name")) for c in "ab"
        )
        label = F.min(least(a_key, b_key))["name"]
        merges = (
            _symmetrize_edges(graph)
            .groupBy(col("a").alias("node"))
            .agg(label.alias("group"))
        )
        passes.append(materialize(merges))
        graph, edge_count = materialize_measuring(
            _contract_graph(graph, passes[-1]).filter(col("a") != col("b")),
            F.count("*"),
        )
        if not edge_count:
            break
    return _compose_passes(passes)


def modularity_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Label each `node` in `edges` with a community `group`, keeping most edges within groups.

    Communities are merged greedily until a pass improves modularity by less than `min_gain`. Each
    community is always connected.
    """
    graph, edge_count = materialize_measuring(_to_simple_graph(edges), F.count("*"))
    if not edge_count:
        return graph.select(col("a").alias("node"), col("b").alias("group"))
    total_degree = 2.0 * edge_count
    modularity = F.sum(
        col("inner") / total_degree - (col("degree") / total_degree) ** 2
    )
    passes, best_score = [], -math.inf
    while True:
        merges, score = materialize_measuring(
            _choose_merges(graph, total_degree), modularity
        )
        if score < best_score:
            passes[-1] = passes[-1].withColumn("group", col("node"))
        if score < best_score + min_gain:
            return _compose_passes(passes)
        best_score = score
        passes.append(merges.select("node", "group"))
        graph = materialize(_contract_graph(graph, passes[-1]))


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.select(*endpoints).distinct().withColumn("weight", lit(1).cast("long"))


def _symmetrize_edges(graph: DataFrame) -> DataFrame:
    return graph.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"), "weight")


def _choose_merges(graph: DataFrame, total_degree: float) -> DataFrame:
    """Return each node's target `group`, weighted `degree` and internal degree (`inner`).

    Each node proposes a merge with its most densely connected neighbour, if that would improve
    modularity. It moves only if no other node proposes to it, so its target never moves. In a
    mutual proposal, only the node with the smaller (degree, ID) can move.
    """
    directed_edges = _symmetrize_edges(graph)
    degrees = directed_edges.groupBy("b").agg(F.sum("weight").alias("b_degree"))
    is_external = col("a") != col("b")
    neighbour = struct(
        (col("weight") / col("b_degree")).alias("density"),
        xxhash64(least("a", "b"), greatest("a", "b")).alias("tie_break"),
        col("b_degree").alias("degree"),
        col("b").alias("node"),
    )
    best = col("best")
    proposals = materialize(
        salted_join(directed_edges, degrees, ["b"], spread_by=["a"])
        .groupBy(col("a").alias("node"))
        .agg(
            F.sum("weight").alias("degree"),
            F.sum(when(is_external, 0).otherwise(col("weight"))).alias("inner"),
            F.max(when(is_external, neighbour)).alias("best"),
        )
        .withColumn(
            "target", when(best["density"] * total_degree > col("degree"), best["node"])
        )
    )
    incoming_proposals = (
        proposals.filter(col("target").isNotNull())
        .groupBy("target")
        .agg(F.count("*").alias("suitors"), F.min("node").alias("suitor"))
        .withColumnRenamed("target", "node")
    )
    is_smaller = struct("degree", "node") < struct("best.degree", "best.node")
    is_mutual_only = (col("suitors") == 1) & (col("suitor") == col("target"))
    should_move = col("suitors").isNull() | (is_mutual_only & is_smaller)
    group = coalesce(when(should_move, col("target")), "node")
    return proposals.join(incoming_proposals, "node", "left").select(
        "node", group.alias("group"), "degree", "inner"
    )


def _contract_graph(graph: DataFrame, merges: DataFrame) -> DataFrame:
    """Contract each group into a single node, summing the weights of parallel edges."""
    labelled = graph
    for key in ("a", "b"):
        groups = merges.select(
            col("node").alias(key), col("group").alias(f"{key}_group")
        )
        hot_keys = HotKeys(graph, [key])
        labelled = salted_join(
            labelled, groups, [key], spread_by=["a", "b"], hot=hot_keys
        )
    return labelled.groupBy(
        least("a_group", "b_group").alias("a"),
        greatest("a_group", "b_group").alias("b"),
    ).agg(F.sum("weight").alias("weight"))


def _compose_passes(passes: list[DataFrame]) -> DataFrame:
    """Compose the per-pass mappings to map each original node to its final group.

    Passes too large to broadcast are composed in reverse order, so that each join is only as
    large as its own pass.
    """
    labels, *remaining = passes
    while remaining and fits_in_broadcast(remaining[0]):
        labels = _apply_merges(labels, remaining.pop(0))
    return _apply_merges(labels, _compose_passes(remaining)) if remaining else labels


def _apply_merges(labels: DataFrame, merges: DataFrame) -> DataFrame:
    group_mapping = merges.select(
        col("node").alias("group"), col("group").alias("next_group")
    )
    return salted_join(
        labels, group_mapping, ["group"], "left", spread_by=["node"]
    ).select("node", coalesce("next_group", "group").alias("group"))
