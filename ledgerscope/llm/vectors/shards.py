"""Partition vectors into overlapping clusters of bounded size.

Oversized cells are split recursively with k-means. Each vector has one primary cell (`HOME`). It is
also replicated to the second-nearest cell (`MEMBER`), which connects the shard graphs, and routed
as a query only (`VISITOR`) to every cell whose boundary is within its search radius, `reach`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ledgerscope.llm.support.arrays import mix64
from ledgerscope.llm.support.batches import list_array
from ledgerscope.llm.support.frames import stage
from ledgerscope.sources.scratch import release

HOME, MEMBER, VISITOR = range(3)

_MAX_CLUSTERS = 256
_SAMPLE_PER_CLUSTER = 64
_ITERATIONS = 8
_ROWS_PER_TASK = 5_000


def unit_vectors(rows: pa.Table) -> np.ndarray:
    """Return the `vector` column as a float64 matrix with L2-normalised rows."""
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(rows), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cluster_centres(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit at most `num_clusters` unit-length centres with spherical k-means."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:num_clusters]]
    for _ in range(_ITERATIONS):
        sums = 1e-6 * centres
        np.add.at(sums, (vectors @ centres.T).argmax(axis=1), vectors)
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def assign_shards(points: DataFrame, shard_size: int, radius: float) -> DataFrame:
    """Assign points to shards, returning one row for each final `cell` and `role` of a point.

    Input rows need a unique `point`, a `vector` and an initial `cell`. No final cell has more than
    `shard_size` members. Centres are fitted on a hash-based sample of about 64 members per
    cluster, but every row is assigned.
    """
    assigned = points.withColumns(
        {"role": lit(HOME).cast("long"), "reach": lit(radius)}
    )
    is_member = col("role") != VISITOR
    while True:
        oversized = stage(
            assigned.where(is_member)
            .groupBy("cell")
            .count()
            .where(col("count") > shard_size)
        )
        if not oversized.count():
            return assigned
        num_clusters = least(ceil(3 * col("count") / shard_size), lit(_MAX_CLUSTERS))
        hash_bucket = pmod(xxhash64("cell", "point"), "count")
        centres = stage(
            assigned.where(is_member)
            .join(oversized.withColumn("clusters", num_clusters), "cell")
            .where(hash_bucket < _SAMPLE_PER_CLUSTER * col("clusters"))
            .groupBy("cell")
            .applyInArrow(_fit_centres, "cell long, centres array<double>")
        )
        cogrouped = cogroup_in_chunks(
            assigned.join(oversized, "cell", "left_semi"), centres
        )
        routed = cogrouped.applyInArrow(_route_to_clusters, assigned.schema)
        previous = assigned
        assigned = stage(
            routed.unionByName(assigned.join(oversized, "cell", "left_anti"))
        )
        release(previous, oversized, centres)


def cogroup_in_chunks(rows: DataFrame, shared: DataFrame) -> PandasCogroupedOps:
    """Split each cell's `rows` into bounded chunks, each cogrouped with its `shared` rows."""
    chunks = stage(
        rows.groupBy("cell").agg(ceil(count("*") / _ROWS_PER_TASK).alias("parts"))
    )
    chunk_id = pmod(xxhash64("point"), "parts")
    all_chunk_ids = explode(sequence(lit(0), col("parts") - 1))
    # Set the partition count explicitly, or AQE would coalesce partitions by their small byte size.
    num_partitions = chunks.agg(F.sum("parts")).first()[0] or 1
    left, right = (
        df.join(chunks, "cell")
        .select(
            *[col(name).alias(name) for name in df.columns], chunk_expr.alias("part")
        )
        .repartition(num_partitions, "cell", "part")
        .groupBy("cell", "part")
        for df, chunk_expr in ((rows, chunk_id), (shared, all_chunk_ids))
    )
    return left.cogroup(right)


def _fit_centres(sample: pa.Table) -> pa.Table:
    centres = cluster_centres(
        unit_vectors(sample.sort_by("point")), sample["clusters"][0].as_py()
    )
    return pa.table(
        {
            "cell": sample["cell"][:1],
            "centres": list_array(centres.ravel(), [centres.size]),
        }
    )


def _route_to_clusters(rows: pa.Table, fitted_centres: pa.Table) -> pa.Table:
    rows = rows.drop_columns("part")
    if not len(rows):
        return rows
    vectors = unit_vectors(rows)
    centres = (
        fitted_centres["centres"][0].values.to_numpy().reshape(-1, vectors.shape[1])
    )
    parent_cell = rows["cell"][:1].to_numpy().view(np.uint64)
    cells = mix64(mix64(parent_cell) + np.arange(1, len(centres) + 1, dtype=np.uint64))
    # Break ties by hash so that even vectors with the same direction are split across cells.
    jitter = mix64(rows["point"].to_numpy().view(np.uint64)[:, None] ^ cells) * 1e-31
    cosines = vectors @ centres.T
    nearest, second_nearest = np.argsort(jitter - cosines, axis=1)[:, :2].T
    row_idx = np.arange(len(rows))
    role = rows["role"].to_numpy()
    radius = rows["reach"].to_numpy()

    centre_dists = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))[nearest]
    boundary_dists = (
        np.maximum(cosines[row_idx, nearest, None] - cosines, 0) / centre_dists
    )
    roles = np.where(boundary_dists <= radius[:, None], VISITOR, -1)
    roles[row_idx[role == HOME], second_nearest[role == HOME]] = MEMBER
    roles[row_idx, nearest] = role
    row, cell = np.nonzero(roles >= 0)
    # Boundaries at different levels are roughly orthogonal, so their squared distances add up.
    new_radius = np.sqrt(
        np.maximum(radius[row] ** 2 - boundary_dists[row, cell] ** 2, 0)
    )
    updates = {
        "cell": cells[cell].view(np.int64),
        "role": roles[row, cell],
        "reach": new_radius,
    }
    return pa.table(
        {name: rows[name].take(row) for name in rows.column_names} | updates
    )
