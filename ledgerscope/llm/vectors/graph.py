"""Build and search the Vamana proximity graph of one shard (Subramanya et al., 2019).

Vectors are L2-normalised and distances are `1 - cosine`. Nodes are row indices, and adjacency lists
are stored as a matrix padded with -1. Searches are batched and advance one hop per iteration.
"""

import numpy as np

from ledgerscope.llm.support.arrays import is_run_start, concat_ranges
from ledgerscope.llm.vectors.shards import cluster_centres

SEARCH_BATCH_SIZE = 512

_NUM_MEDOIDS = 8
_PAIR_BATCH_SIZE = 1 << 14


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the search entry points: the global medoid and the medoids of a few clusters."""
    centres = np.vstack([vectors.mean(axis=0), cluster_centres(vectors, _NUM_MEDOIDS)])
    return np.unique((vectors @ centres.T).argmax(axis=0))


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Refine a random graph in two passes; the second keeps the long edges that `alpha` allows."""
    num_nodes = len(vectors)
    medoids = find_medoids(vectors)
    offsets = 1 + np.random.default_rng(0).permutation(num_nodes - 1)[:degree]
    adjacency = np.full((num_nodes, degree), -1)
    adjacency[:, : len(offsets)] = (np.arange(num_nodes)[:, None] + offsets) % num_nodes
    batches = np.array_split(np.arange(num_nodes), -(-num_nodes // SEARCH_BATCH_SIZE))
    for pass_alpha in (1.0, alpha):
        for nodes in batches:
            seeds = np.tile(medoids, (len(nodes), 1))
            visited = greedy_search(vectors, adjacency, vectors[nodes], seeds, beam)
            candidates = np.hstack([visited, adjacency[nodes]])
            adjacency[nodes] = robust_prune(
                vectors, nodes, candidates, degree, pass_alpha
            )
        sources, slots = np.nonzero(adjacency >= 0)
        incoming = build_adjacency(
            num_nodes, adjacency[sources, slots], sources, degree
        )
        for nodes in batches:
            candidates = np.hstack([adjacency[nodes], incoming[nodes]])
            adjacency[nodes] = robust_prune(
                vectors, nodes, candidates, degree, pass_alpha
            )
    return adjacency


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours for each node.

    Repeatedly select the nearest candidate and prune the candidates that are at least `alpha`
    times closer to it than to the node.
    """
    row_idx = np.arange(len(nodes))
    candidate_vectors = vectors[candidates]
    distances = 1 - (candidate_vectors @ vectors[nodes, :, None])[..., 0]
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    pairwise = alpha**2 * (1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1))
    neighbours = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        best = candidates[row_idx, nearest]
        neighbours[:, slot] = np.where(
            np.isfinite(distances[row_idx, nearest]), best, -1
        )
        distances[
            (pairwise[row_idx, nearest] <= distances) | (candidates == best[:, None])
        ] = np.inf
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search for each query and return the expanded nodes.

    A search stops once its `beam` nearest candidates have all been expanded.
    """
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    # The beam holds the distances of the nearest nodes, and which of them are yet to be expanded.
    distances = np.full((len(queries), beam), np.inf, np.float32)
    frontier = np.full((len(queries), beam), -1)
    active = np.arange(len(queries))
    candidates = seeds
    visited = []
    while len(active):
        new_distances = (
            1 - (vectors.take(candidates, axis=0) @ queries[active, :, None])[..., 0]
        )
        new_distances[seen[active[:, None], candidates]] = np.inf
        seen[active[:, None], candidates] = True
        distances = np.hstack([distances, new_distances])
        frontier = np.hstack(
            [frontier, np.where(new_distances < np.inf, candidates, -1)]
        )
        row_idx = np.arange(len(active))
        nearest = row_idx[:, None], distances.argpartition(beam, axis=1)[:, :beam]
        distances = distances[nearest]
        frontier = frontier[nearest]

        best = row_idx, np.where(frontier >= 0, distances, np.inf).argmin(axis=1)
        expanded, frontier[best] = frontier[best], -1
        visited.append(np.full(len(queries), -1))
        visited[-1][active] = expanded
        is_active = expanded >= 0
        active = active[is_active]
        distances = distances[is_active]
        frontier = frontier[is_active]
        candidates = adjacency[expanded[is_active]]
    return np.column_stack(visited)


def expand_range(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_cos: float,
) -> np.ndarray:
    """Return a query-by-node mask of the in-range nodes reachable from `seeds`.

    Runs a breadth-first search along `edges` in both directions, expanding only nodes whose cosine
    similarity to the query is at least `min_cos`.
    """
    neighbours = np.zeros((len(vectors), len(vectors)), bool)
    neighbours[edges[0], edges[1]] = neighbours[edges[1], edges[0]] = True
    neighbours = np.packbits(neighbours, axis=1)
    in_range, frontier = np.zeros((2, len(queries), len(vectors)), bool)
    frontier[np.nonzero(seeds >= 0)[0], seeds[seeds >= 0]] = True
    seen = frontier.copy()
    while frontier.any():
        query_idx, node_idx = np.nonzero(frontier)
        is_match = pair_cosines(queries, query_idx, vectors, node_idx) >= min_cos
        query_idx, node_idx, frontier[:] = (
            query_idx[is_match],
            node_idx[is_match],
            False,
        )
        in_range[query_idx, node_idx] = True
        run_starts = np.flatnonzero(is_run_start(query_idx))
        for i, nodes in zip(
            query_idx[run_starts], np.split(node_idx, run_starts)[1:], strict=True
        ):
            frontier[i] = np.unpackbits(
                np.bitwise_or.reduce(neighbours[nodes]), count=len(vectors)
            )
        frontier &= ~seen
        seen |= frontier
    return in_range


def pair_cosines(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products of `a[a_idx]` and `b[b_idx]` in batches."""
    slices = (
        slice(i, i + _PAIR_BATCH_SIZE)
        for i in range(0, len(a_idx) + 1, _PAIR_BATCH_SIZE)
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", a[a_idx[s]], b[b_idx[s]]) for s in slices]
    )


def build_adjacency(
    count: int, sources: np.ndarray, targets: np.ndarray, width: int
) -> np.ndarray:
    """Build padded adjacency lists for `count` nodes, keeping the first `width` targets of each."""
    order = np.argsort(sources, kind="stable")
    slots = concat_ranges(0, np.bincount(sources, minlength=count))
    order = order[slots < width]
    slots = slots[slots < width]
    adjacency = np.full((count, width), -1)
    adjacency[sources[order], slots] = targets[order]
    return adjacency
