"""Connected components, each identified by its smallest node id."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from ledgerscope.llm.support.frames import stage
from ledgerscope.sources.scratch import release


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its `root`, the smallest node in its component.

    `links` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. No step increases the edge count, and each joins two
    materialized tables, so adaptive query execution can split partitions skewed by hub nodes.
    """
    src_col, dst_col = links.columns
    links = stage(_canonicalize_edges(links, src_col, dst_col))
    for star_step in cycle([_large_star, _small_star]):
        nodes = stage(_neighbourhoods(links))
        if nodes.filter("unsettled").agg(count("*")).first()[0] == 0:
            release(links)
            return nodes.select("node", "root")
        previous_links = links
        links = stage(star_step(links, nodes))
        release(previous_links, nodes)


def min_per_component(values: DataFrame, roots: DataFrame) -> DataFrame:
    """Given (node, value) rows, return each linked `node` with its component's minimum, `least`."""
    joined = stage(values.toDF("node", "value").join(roots, "node"))
    min_values = stage(joined.groupBy("root").agg(F.min("value").alias("least")))
    return joined.join(min_values, "root").select("node", "least")


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory.

    Nodes are numbered `0 .. num_nodes - 1`; `src` and `dst` hold the edge endpoints.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _canonicalize_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = (
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    )
    return links.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _neighbourhoods(links: DataFrame) -> DataFrame:
    """Return each node's candidate `root` and whether it has yet to converge.

    A node is `unsettled` if it has multiple neighbours and at least one is smaller than itself.
    """
    min_neighbour = F.min("neighbour")
    return (
        links.select(
            stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
        )
        .groupBy("node")
        .agg(
            least("node", min_neighbour).alias("root"),
            ((min_neighbour < col("node")) & (count("*") > 1)).alias("unsettled"),
        )
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return _canonicalize_edges(
        links.join(nodes, col("low") == col("node")), "high", "root"
    )


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    endpoint = when(col("low") == col("root"), col("high")).otherwise(col("low"))
    joined = links.join(nodes, col("high") == col("node"))
    return _canonicalize_edges(joined.withColumn("moved", endpoint), "moved", "root")
