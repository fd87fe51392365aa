"""Find near-duplicate embeddings by linking pairs that meet a cosine similarity threshold.

A graph is built for each overlapping shard, and each vector's adjacency lists are merged. Every
vector then queries nearby shards with a greedy search from the medoids, followed by a range
expansion. Candidates are verified in double precision. Links are counted and merged into
components within each task, so large near-duplicate clusters are never materialized as pairs.
Finally, recall is estimated against a brute-force search.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    flatten,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerscope.llm.support.arrays import segment_ids
from ledgerscope.llm.support.batches import list_array, value_lengths, slice_batches
from ledgerscope.llm.support.components import (
    min_per_component,
    find_local_roots,
    find_component_roots,
)
from ledgerscope.llm.support.frames import stage
from ledgerscope.llm.vectors.graph import (
    SEARCH_BATCH_SIZE,
    build_adjacency,
    build_graph,
    expand_range,
    greedy_search,
    find_medoids,
    pair_cosines,
)
from ledgerscope.llm.vectors.shards import (
    HOME,
    VISITOR,
    cogroup_in_chunks,
    assign_shards,
    unit_vectors,
)
from ledgerscope.sources.scratch import release

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for the near-duplicate graph search.

    Attributes:
        cosine: minimum cosine similarity for two vectors to be linked.
        shard_size: maximum number of vectors per graph.
        degree: maximum number of edges per node and shard after pruning.
        alpha: pruning factor that controls how long the retained edges may be.
        beam: beam width of the greedy search.
        reach: radius within which shards are searched, as a fraction of the maximum link distance.
        audit_queries: number of vectors, sampled by hash, to check against brute force.
        min_recall: recall below which the search is retried with double the beam and reach.
    """

    cosine: float = 0.98
    shard_size: int = 2000
    degree: int = 20
    alpha: float = 1.2
    beam: int = 20
    reach: float = 0.4
    audit_queries: int = 2000
    min_recall: float = 0.97


def find_near_duplicates(
    embeddings: DataFrame, config: GraphSearchConfig | None = None
) -> DataFrame:
    """Find near-duplicates within each label, given rows of `vec_id`, `embedding` and `label`.

    Returns for each row: `vec_id`; `n_links`, the number of other rows linked to it;
    `component_id`, the smallest id in its connected component; `kept`, whether `component_id`
    equals `vec_id`; and `audited_recall`, the estimated recall of the run.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other. A null `vec_id` is linked as usual but ignored when choosing the component id.
    """
    config = config or GraphSearchConfig()
    row_keys = stage(_with_dedup_keys(embeddings).select("vec_id", "key"))
    points = stage(_distinct_points(embeddings))
    while True:
        search_results = stage(_search(points, config))
        counts = stage(
            search_results.groupBy("point").agg(F.sum("links").alias("links"))
        )
        recall = _estimate_recall(points, counts, config)
        if recall >= config.min_recall or config.beam >= config.shard_size:
            break
        _log.warning(
            "recall %.3f with a beam of %d; searching wider", recall, config.beam
        )
        config = replace(config, beam=2 * config.beam, reach=2 * config.reach)
        release(search_results, counts)

    roots = find_component_roots(search_results.select("point", "root"))
    components = min_per_component(points.select("point", "first_id"), roots)
    linked = components.select(
        col("node").alias("point"), "least", lit(1).alias("linked")
    )
    # A vector matched by another query has at least one link, even if its own search found none.
    link_count = greatest("links", "linked") + col("copies") - 1
    summary = stage(
        points.join(counts, "point")
        .join(linked, "point", "left")
        .select(
            "key",
            link_count.alias("links"),
            coalesce("least", "first_id").alias("least"),
        )
    )
    component_id = coalesce("least", "vec_id")
    return row_keys.join(summary, "key", "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _with_dedup_keys(embeddings: DataFrame) -> DataFrame:
    """Add an exact-duplicate `key` and a blocking key, `cell`, within which rows may be linked."""
    key = struct(
        *[xxhash64(lit(n), "label", "embedding").alias(f"hash{n}") for n in (0, 1)]
    )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid, key).alias("key"),
        xxhash64("label", size("embedding")).alias("cell"),
        col("embedding").alias("vector"),
    )


def _distinct_points(embeddings: DataFrame) -> DataFrame:
    return (
        _with_dedup_keys(embeddings)
        .where(col("key").isNotNull())
        .groupBy("key", "cell")
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("point", monotonically_increasing_id())
    )


def _search(points: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return per-shard results: a `point`, its link count (`links`) and its local `root`."""
    radius = config.reach * math.sqrt(2 - 2 * config.cosine)
    assignments = assign_shards(
        points.drop("key", "first_id"), config.shard_size, radius
    )
    members = assignments.where(col("role") != VISITOR)
    num_partitions = max(math.ceil(2 * members.count() / config.shard_size), 1)
    graph = stage(
        members.repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda shard: _build_shard_graph(shard, config),
            "point long, neighbours array<long>",
        )
        .groupBy("point")
        .agg(array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"))
    )
    nodes = stage(assignments.join(graph, "point"))
    release(assignments, graph)
    return cogroup_in_chunks(nodes, nodes.where(col("role") != VISITOR)).applyInArrow(
        lambda queries, shard: _search_shard(queries, shard, config),
        "point long, links long, root long",
    )


def _build_shard_graph(shard: pa.Table, config: GraphSearchConfig) -> pa.Table:
    shard = shard.sort_by("point")
    vectors = unit_vectors(shard).astype(np.float32)
    points = shard["point"].to_numpy()
    adjacency = build_graph(vectors, config.degree, config.beam, config.alpha)
    neighbours = list_array(
        points[adjacency[adjacency >= 0]], (adjacency >= 0).sum(axis=1)
    )
    return pa.table({"point": points, "neighbours": neighbours})


def _search_shard(
    queries: pa.Table, shard: pa.Table, config: GraphSearchConfig
) -> pa.Table:
    """Search one shard and return each point's link count and local component root.

    A link is counted only in its target's home shard, so it counts once per endpoint.
    """
    if not len(queries):
        return pa.table(
            dict.fromkeys(("point", "links", "root"), np.zeros(0, np.int64))
        )
    shard = shard.sort_by("point")
    member_ids = pd.Index(shard["point"].to_numpy())
    query_ids = queries["point"].to_numpy()
    vectors_f64 = unit_vectors(shard)
    queries_f64 = unit_vectors(queries)
    vectors = vectors_f64.astype(np.float32)
    edges = _incoming_edges(shard, member_ids)
    adjacency = build_adjacency(
        len(shard), *edges, np.bincount(edges[0]).max(initial=1)
    )
    entry_points = np.hstack(
        [
            np.tile(find_medoids(vectors), (len(queries), 1)),
            build_adjacency(
                len(queries), *_incoming_edges(queries, member_ids), config.degree
            ),
        ]
    )
    link_weights = shard["copies"].to_numpy() * (shard["role"].to_numpy() == HOME)
    points = np.union1d(member_ids, query_ids)
    member_pos = np.searchsorted(points, member_ids)
    query_pos = np.searchsorted(points, query_ids)
    link_counts = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))

    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        query_vectors = queries_f64[batch].astype(np.float32)
        visited = greedy_search(
            vectors, adjacency, query_vectors, entry_points[batch], config.beam
        )
        # Widen the range because the path to a match may pass through a node below the threshold.
        in_range = expand_range(
            vectors, edges, query_vectors, visited, 2 * config.cosine - 1.0001
        )
        query, node = np.nonzero(in_range & (query_pos[batch, None] != member_pos))
        verified = (
            pair_cosines(queries_f64[batch], query, vectors_f64, node) >= config.cosine
        )
        query = query_pos[batch][query[verified]]
        node = node[verified]
        np.add.at(link_counts, query, link_weights[node])
        roots = find_local_roots(len(points), roots[query], roots[member_pos[node]])[
            roots
        ]
    return pa.table({"point": points, "links": link_counts, "root": points[roots]})


def _incoming_edges(rows: pa.Table, member_ids: pd.Index) -> np.ndarray:
    """Return row indices and member indices for the `neighbours` that are in `member_ids`."""
    neighbours = rows["neighbours"].combine_chunks()
    targets = member_ids.get_indexer(neighbours.flatten().to_numpy())
    return np.array([segment_ids(value_lengths(neighbours)), targets])[:, targets >= 0]


def _estimate_recall(
    points: DataFrame, counts: DataFrame, config: GraphSearchConfig
) -> float:
    """Return the mean recall of a sample against brute force, or 1 if it has no true links."""
    sample = (
        points.join(counts, "point")
        .orderBy("key")
        .limit(config.audit_queries)
        .toArrow()
    )
    cells = sample["cell"].to_numpy()
    min_cosine = config.cosine

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sample), np.int64)
        for batch in slice_batches(batches, "vector", 1 << 17):
            for cell in np.intersect1d(cells, batch["cell"].to_numpy()):
                candidates = pa.table(batch).filter(batch["cell"].to_numpy() == cell)
                queries = sample.filter(cells == cell)
                is_match = (
                    unit_vectors(queries) @ unit_vectors(candidates).T >= min_cosine
                )
                is_match &= (
                    queries["point"].to_numpy()[:, None]
                    != candidates["point"].to_numpy()
                )
                totals[cells == cell] += is_match @ candidates["copies"].to_numpy()
        yield pa.record_batch(
            {"row": np.flatnonzero(totals), "links": totals[totals > 0]}
        )

    true_counts = (
        points.mapInArrow(count_links, "row long, links long")
        .groupBy("row")
        .sum("links")
        .collect()
    )
    recalls = [
        sample["links"][row].as_py() / true_count for row, true_count in true_counts
    ]
    return float(np.mean(recalls)) if recalls else 1.0
