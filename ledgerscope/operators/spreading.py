"""Iterative label propagation over a directed graph, run to convergence."""

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct

from ledgerscope.operators.skew import repeated_join, salted_join
from ledgerscope.sources.scratch import materialize, materialize_measuring, release

# Most of a payment network is reached in about a dozen hops. What remains after that is long chains.
SHORTCUTS_FROM_ITERATION = 14
# Shortcuts are only an optimization, so nodes with more outgoing paths than this are skipped.
MAX_SHORTCUTS_PER_NODE = 8

Combine = Callable[[Column, Column], Column]


def propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, offer: Combine, chain: Combine
) -> DataFrame:
    """Return the minimum `label` that reaches each `node` from the seeds, over paths of any length.

    In each iteration, nodes whose label just decreased send messages to their neighbours. Long
    chains are traversed with shortcuts built by path doubling. Each iteration stays materialized
    until the next one is, so plans stay short and a lost executor costs at most one iteration.

    Args:
        seeds: the initial `node` and `label` rows.
        edges: `source`, `target` and the edge attribute `passage`, such as a length.
        offer: computes the message from the source's label and the edge attribute; null sends none.
        chain: combines the attributes of two consecutive edges; null if they form no valid path.
    """
    edges = materialize(edges)
    message_columns = [col("target").alias("node"), offer(col("label"), col("passage"))]
    labels = seeds.limit(0)
    messages = seeds
    shortcuts = iter(())
    with repeated_join(
        edges, ["source"], spread_by=["target", "passage"]
    ) as join_edges:
        for iteration in count(1):
            previous_labels = labels
            labels, num_updated = materialize_measuring(
                _update_labels(labels, messages), count_if("fell")
            )
            release(previous_labels)
            if not num_updated:
                break
            sources = labels.withColumnRenamed("node", "source")
            messages = join_edges(sources.filter("fell")).select(message_columns)
            if (paths := next(shortcuts, None)) is not None:
                messages = messages.union(
                    paths.join(sources, "source").select(message_columns)
                )
            if iteration == SHORTCUTS_FROM_ITERATION:
                visited = labels.select(col("node").alias("target"))
                remaining_edges = salted_join(
                    edges, visited, ["target"], "left_anti", spread_by=["source"]
                )
                shortcuts = _iter_shortcut_paths(materialize(remaining_edges), chain)
    release(edges)
    return labels.drop("fell")


def _update_labels(labels: DataFrame, messages: DataFrame) -> DataFrame:
    """Take the minimum of each node's label and messages; `fell` flags new or decreased labels."""
    label = F.min("label")
    min_message = F.min("offered")
    is_updated = min_message.isNotNull() & coalesce(min_message < label, lit(True))
    return (
        labels.select("node", "label")
        .unionByName(
            messages.toDF("node", "offered").dropna(), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(least(label, min_message).alias("label"), is_updated.alias("fell"))
    )


def _iter_shortcut_paths(edges: DataFrame, chain: Combine) -> Iterator[DataFrame]:
    """Yield non-backtracking paths of 2, 4, 8 ... edges through nodes with a low out-degree."""
    paths = edges.withColumns({"first_stop": col("target"), "last_stop": col("source")})
    previous_paths = edges
    while True:
        low_degree_nodes = (
            paths.groupBy("source")
            .count()
            .filter(col("count") <= MAX_SHORTCUTS_PER_NODE)
        )
        paths = salted_join(
            paths,
            low_degree_nodes,
            ["source"],
            "left_semi",
            spread_by=["target", "passage"],
        )
        heads = paths.select(col("target").alias("joint"), struct("*").alias("head"))
        tails = paths.select(col("source").alias("joint"), struct("*").alias("tail"))
        path_attr = chain(col("head.passage"), col("tail.passage"))
        route = struct(path_attr.alias("passage"), "head.first_stop", "tail.last_stop")
        paths, num_paths = materialize_measuring(
            salted_join(heads, tails, ["joint"], spread_by=["head"])
            .filter(
                (col("head.last_stop") != col("tail.first_stop"))
                & path_attr.isNotNull()
            )
            .groupBy("head.source", "tail.target")
            .agg(F.min(route).alias("route"))
            .select("source", "target", "route.*"),
            F.count("*"),
        )
        release(previous_paths)
        previous_paths = paths
        if not num_paths:
            return
        yield paths
