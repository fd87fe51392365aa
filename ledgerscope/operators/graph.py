"""PageRank and cycle detection on a directed edge list with `source` and `target` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, struct

from ledgerscope.operators.skew import HotKeys, repeated_join, salted_join
from ledgerscope.sources.scratch import materialize, materialize_measuring, release


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `rank` of each `node`, given distinct edges with a positive `weight`.

    Ranks sum to 1. Each is a uniform base rank plus the contributions `received` along incoming
    edges. The base rank redistributes all mass not propagated along edges, which handles dangling
    nodes. Each iteration stays materialized until the next one is, so a lost executor costs at
    most one iteration.
    """
    edges = materialize(edges)
    nodes, node_count = materialize_measuring(
        edges.select(explode(array("source", "target")).alias("source")).distinct(),
        count("*"),
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    transition_prob = col("weight").cast("double") / col("sent").cast("double")
    transitions = materialize(
        salted_join(edges, out_weights, ["source"], spread_by=["target"]).select(
            "source", "target", (transition_prob * damping).alias("share")
        )
    )

    def compute_rank(contrib_sum: float | None) -> Column:
        return coalesce("received", lit(0.0)) + (1 - (contrib_sum or 0)) / max(
            node_count, 1
        )

    contribs, contrib_sum = nodes.limit(0).withColumn("received", lit(0.0)), 0.0
    with repeated_join(
        transitions, ["source"], spread_by=["target"]
    ) as join_transitions:
        for _ in range(iterations if node_count else 0):
            previous = contribs
            contribs, contrib_sum = materialize_measuring(
                join_transitions(contribs, "left")
                .groupBy("target")
                .agg(F.sum(col("share") * compute_rank(contrib_sum)).alias("received"))
                .withColumnRenamed("target", "source"),
                F.sum("received"),
            )
            release(previous)
    release(edges, transitions)
    return nodes.join(contribs, "source", "left").select(
        col("source").alias("node"), compute_rank(contrib_sum).alias("rank")
    )


def find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return each cycle `first` -> `second` -> `third` -> `first` exactly once.

    Edges must be distinct, with no self-loops. Each cycle is found from its lowest-degree node, by
    pairing only that node's edges to and from higher-degree nodes. No node has more than
    sqrt(2 * edges) such neighbours, and a hub has almost none.
    """
    edges = edges.select("source", "target")
    degree_ranks = (
        edges.select(explode(array("source", "target")).alias("node"))
        .groupBy("node")
        .agg(struct(count("*"), "node"))
    )
    ranked = edges
    for key in ("source", "target"):
        endpoint_ranks = degree_ranks.toDF(key, f"{key}_rank")
        hot_keys = HotKeys(edges, [key])
        ranked = salted_join(
            ranked, endpoint_ranks, [key], spread_by=edges.columns, hot=hot_keys
        )
    is_ascending = col("source_rank") < col("target_rank")
    ranked = materialize(ranked.select("source", "target", is_ascending.alias("rises")))

    out_edges = (
        ranked.filter("rises").select("source", "target").toDF("first", "second")
    )
    in_edges = (
        ranked.filter(~col("rises")).select("source", "target").toDF("third", "first")
    )
    paths = out_edges.join(in_edges, "first").filter(col("second") != col("third"))
    closing = edges.toDF("second", "third")
    return salted_join(
        paths, closing, closing.columns, "left_semi", spread_by=["first"]
    )
